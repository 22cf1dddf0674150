"""Writing pages to WARC archives and reading archives back, damaged ones too.

Archives are gzip files with one member per record.  The reader checks every
record (gzip checksum, version line, headers, length, digest).  After a failed
check it searches for the next gzip member or version line that begins a valid
record, goes on from there, and reports the bytes in between as a gap.  A member
can hold several records; what could be decompressed of a damaged one is searched
in the same way.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_CHUNK = 1 << 16
_OUTPUT_BYTES = 8 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_TEXT, _LONG = pa.string(), pa.int64()
_SCHEMA = pa.schema(
    {"archive": _TEXT, "offset": _LONG, "length": _LONG, "error": _TEXT, "record_id": _TEXT, "record_type": _TEXT}
    | {"target_uri": _TEXT, "refers_to": _TEXT, "payload_digest": _TEXT, "payload_bytes": _LONG, "payload": pa.binary()}
)


class Entry(NamedTuple):
    """A record, or a gap if ``error`` is set: then the bytes could not be read."""

    offset: int
    length: int
    error: str | None = None
    record_id: str | None = None
    record_type: str | None = None
    target_uri: str | None = None
    refers_to: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def contradicts(declared: str, data: bytes) -> bool:
    """Whether a labelled digest (``sha1:...``) is not that of ``data``.

    The value can be hexadecimal or base32.  A digest with an unknown label or
    encoding contradicts nothing.
    """
    label, _, value = declared.partition(":")
    name = label.strip().lower().replace("-", "")
    if name not in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512"):
        return False
    digest, value = hashlib.new(name, data).digest(), value.strip().rstrip("=").upper()
    known = digest.hex().upper(), base64.b32encode(digest).decode().rstrip("=")
    return len(value) in map(len, known) and value not in known


def format_record(record_id: str, uri: str, payload: bytes, date: str, refers_to: str | None = None) -> bytes:
    """One WARC record, not compressed; with ``refers_to``, a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", uri),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """``data`` as a gzip member whose last byte is zero.

    A member ends with its length, low byte first.  From 16 MiB on the last
    byte may not be zero, so an empty member follows.
    """
    member = _gzip(data)
    return member if member[-1] == 0 else member + _gzip(b"")


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def read_archive(data: bytes) -> Iterator[Entry]:
    """Every valid record of an archive, and a gap for each run of other bytes.

    Records and gaps inside a gzip member have the member's offset and length.
    A member that cannot be decompressed to its end gives its valid records and
    then a gap.
    """
    return _entries(data, packed=True)


def _entries(data: bytes, packed: bool) -> Iterator[Entry]:
    """The entries of ``data``, which can hold gzip members if ``packed``."""
    at, gap, error = 0, None, ""
    while at < len(data):
        entries, end, failed = [], at + 1, None
        try:
            if packed and data.startswith(_MEMBER, at):
                entries, end, failed = _read_member(data, at)
            else:
                entries, end = _read_record(data, at)
        except ValueError as wrong:
            failed = str(wrong)
        if gap is not None and (entries or not failed):
            yield Entry(gap, at - gap, error)
            gap = None
        yield from entries
        if not failed:
            at = end
            continue
        if gap is None:
            gap, error = at, failed
        # A member that is cut off can run on into the next one.
        found = [data.find(_MEMBER, at + 1) if packed else -1, data.find(_VERSION, end)]
        at = min((i for i in found if i >= 0), default=len(data))
    if gap is not None:
        yield Entry(gap, len(data) - gap, error)


def _read_member(data: bytes, at: int) -> tuple[list[Entry], int, str | None]:
    """The entries of the gzip member at ``at``, its end, and why it could not be read to its end."""
    content, end, failed = _unpack(data, at)
    entries = list(_entries(content, packed=False))
    valid = [entry for entry in entries if not entry.error]
    if not valid and (failed or entries):
        raise ValueError(failed or entries[0].error)
    return [entry._replace(offset=at, length=end - at) for entry in (valid if failed else entries)], end, failed


def _unpack(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """What the gzip member at ``at`` holds up to its end or its first fault, where that is, and the fault."""
    unpacker, parts, end, step = zlib.decompressobj(31), [], at, _CHUNK
    while not unpacker.eof:
        if end >= len(data):
            return b"".join(parts), len(data), "gzip member is cut off"
        try:
            parts.append(unpacker.decompress(data[end : end + step]))
        except zlib.error as failed:
            if step == 1:
                return b"".join(parts), end, str(failed)
            # The chunk's output is lost, so it is read again byte by byte.
            unpacker, step = zlib.decompressobj(31), 1
            for start in range(at, end, _CHUNK):
                unpacker.decompress(data[start : start + _CHUNK])
            continue
        end += step
    return b"".join(parts), min(end, len(data)) - len(unpacker.unused_data), None


def _read_record(data: bytes, at: int) -> tuple[list[Entry], int]:
    """The record at ``at`` and its end."""
    head_end = data.find(b"\r\n\r\n", at)
    if not data.startswith(_VERSION, at) or head_end < 0:
        raise ValueError("no WARC record begins here")
    headers = _headers(data[at:head_end])
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("record without a length")
    start = head_end + 4
    stop = start + int(headers["content-length"])
    if data[stop : stop + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    block = data[start:stop]
    if contradicts(headers.get("warc-block-digest", ""), block):
        raise ValueError("block digest differs")
    kind, http, payload, size = headers.get("warc-type"), b"", block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
    declared = headers.get("warc-payload-digest", "")
    digest = declared.removeprefix("sha1:") or None
    if kind == "revisit":
        payload, size = None, int(length) if (length := _headers(http).get("content-length", "")).isdecimal() else None
    elif digest is None:
        digest = sha1_base32(payload)
    elif contradicts(declared, payload) and "transfer-encoding" not in _headers(http):  # some digests are of the decoded payload
        raise ValueError("payload digest differs")
    name = lambda key: headers[key].strip("<>") if key in headers else None
    entry = Entry(
        at, stop + 4 - at, None, name("warc-record-id"), kind, headers.get("warc-target-uri"),
        name("warc-refers-to"), digest, size, payload,
    )
    return [entry], stop + 4


def _headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def write_archives(pages: DataFrame, path: str, key: Column, uri: Column, text: Column, date: dt.datetime | None = None) -> None:
    """Write one record per row as ``*.txt`` gzip archives under the new folder ``path``.

    The record id is ``urn:page:`` and the row's key.  Of rows with equal
    payloads (the text in UTF-8; NULL is empty), that with the smallest key holds
    the payload and the others are revisits of it.  Keys should be unique;
    a NULL key gives an empty one.  An empty table gives an empty folder.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(key.alias("key"), F.coalesce(uri, F.lit("")).alias("uri"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.sha1("text"))
    groups = rows.groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
    repeated = groups.where("copies > 1").select("digest", "first")

    @F.pandas_udf("binary")
    def record(keys, uris, texts, firsts):
        return pd.Series(
            [
                # The writer ends each row with a zero byte, which is the member's own last byte.
                gzip_member(
                    format_record(
                        f"urn:page:{key}", uri, text.encode(), stamp, None if first is None or first == key else f"urn:page:{first}"
                    )
                )[:-1]
                for key, uri, text, first in zip(keys, uris, texts, firsts)
            ]
        )

    text_of = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    records = rows.join(repeated, "digest", "left").select(
        record(text_of("key"), "uri", "text", F.col("first").cast("string")).cast("string").alias("value")
    )
    records.write.text(path, lineSep="\x00")


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record and per gap of all archives under ``path``.

    Gaps have an ``error`` and no record; filter on it to get either.  Offsets
    and lengths are in bytes of the archive.  A revisit has the digest and size
    of the payload that it refers to, but no payload.  Digests are as the archive
    declares them, without the label ``sha1:``.

    A task holds one archive at a time as a whole, and Spark reads no binary file
    over 2 GB, so larger archives have to be cut first.
    """

    def read(batches):
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for entry in read_archive(content.as_py()):
                    rows.append((archive, *(entry if with_payload else entry._replace(payload=None))))
                    size += len(rows[-1][-1] or b"") + 200
                    if size > _OUTPUT_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(read, from_arrow_schema(_SCHEMA))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(zip(*rows), _SCHEMA.types)], schema=_SCHEMA)
