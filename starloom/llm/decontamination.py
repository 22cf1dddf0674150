"""Finding passages of benchmark items in documents.

All windows of words of the benchmark's questions and answers form one
Aho-Corasick automaton.  Each document is normalised and scanned once, whatever
the number of windows, and the words that were hit are mapped back to their
place in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.blocks import in_blocks

_SPACE = ord(" ")
#: What an automaton takes for each character of its items, as measured with windows of 13 words.
_BYTES_A_CHAR = 500
#: Byte by byte: A-Z in lower case, digits and non-ASCII kept, all else a blank.
#: The length stays the same, so positions hold for the original text too.
_NORMAL = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)
_FINDINGS = (
    "struct<words: int, hits: array<struct<first_word: int, last_word: int, start: int, end: int>>, items: array<string>>"
)


def normalized_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_NORMAL).split()


def build_automaton(items, window: int):
    """An automaton over all windows of ``(item id, text)`` pairs; None if there are none."""
    import ahocorasick

    found: dict[bytes, tuple[int, set[str]]] = {}
    for item, text in items:
        words = normalized_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            found.setdefault(b" %s " % b" ".join(part), (len(part), set()))[1].add("" if item is None else str(item))
    automaton = ahocorasick.Automaton()
    for passage, value in found.items():
        automaton.add_word(passage.decode("latin-1"), value)
    automaton.make_automaton()
    return automaton if found else None


def find_passages(text: str | None, automaton) -> tuple[int, list[tuple[int, int]], set[str]]:
    """The number of words, the hit ranges of words (merged, in order) and the items found."""
    words = normalized_words(text)
    if automaton is None or not words:
        return len(words), [], set()
    line = b" %s " % b" ".join(words)
    blanks, ranges, items = None, [], set()
    for end, (length, owners) in automaton.iter(line.decode("latin-1")):
        if blanks is None:
            blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == _SPACE)
        last = int(np.searchsorted(blanks, end)) - 1
        ranges.append((last - length + 1, last))
        items |= owners
    return len(words), merged(ranges), items


def merged(ranges) -> list[tuple[int, int]]:
    """Overlapping and adjacent ranges joined, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def original_spans(text: str, ranges) -> list[tuple[int, int]]:
    """Where ranges of words start and end in the text, in characters."""
    raw = text.encode()
    is_word = np.frombuffer(raw.translate(_NORMAL), np.uint8) != _SPACE
    edges = np.flatnonzero(np.diff(np.concatenate([[False], is_word, [False]]).astype(np.int8)))
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    return [(int(characters[edges[2 * a]]), int(characters[edges[2 * b + 1]])) for a, b in ranges]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    one_in: int = 20,
    output_col: str = "contamination",
    automaton_bytes: int = 512 << 20,
) -> DataFrame:
    """Add a struct column that tells which benchmark items a text contains.

    A passage is ``window`` consecutive words of an item, or the whole item if
    it is shorter.  The struct holds ``words`` (of the document), ``hits``
    (ranges of hit words with their start and end characters in the original
    text), ``items`` (ids whose passages occur, as sorted strings), ``hit_words``
    and ``contaminated`` (some words are hit, and at least one in ``one_in``).

    All rows and columns stay; a column named ``output_col`` is replaced.  NULL
    and empty texts have no words.  Items without words match nothing, a NULL
    item id is the empty string, and repeated items count once.  The benchmark
    is shipped to the tasks in blocks whose automaton takes about
    ``automaton_bytes`` in each Python worker (a million characters by default,
    or one item if that is longer).  A set that fits in one block takes one scan,
    a larger one takes a scan for each.
    """
    found = F.lit(None).cast(_FINDINGS)
    for block in in_blocks(items.select(item_id_col, item_text_col), automaton_bytes // _BYTES_A_CHAR):
        shipped = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in block])

        @F.arrow_udf(_FINDINGS)
        def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            automaton = build_automaton(shipped.value, window)
            for texts, earlier in batches:
                rows = []
                for text, before in zip(texts.to_pylist(), earlier.to_pylist()):
                    words, ranges, owners = find_passages(text, automaton)
                    if before:
                        ranges = merged(ranges + [(hit["first_word"], hit["last_word"]) for hit in before["hits"]])
                        owners |= set(before["items"])
                    spans = original_spans(text, ranges) if ranges else []
                    hits = [
                        {"first_word": a, "last_word": b, "start": start, "end": end}
                        for (a, b), (start, end) in zip(ranges, spans)
                    ]
                    rows.append({"words": words, "hits": hits, "items": sorted(owners)})
                yield pa.array(rows, earlier.type)

        found = scan(docs[text_col], found)

    found_col = "_passages"
    hit_words = F.aggregate(
        F.col(f"{found_col}.hits"), F.lit(0), lambda total, hit: total + hit["last_word"] - hit["first_word"] + 1
    )
    scanned = docs.withColumn(found_col, found)
    return scanned.withColumn(
        output_col,
        F.struct(
            f"{found_col}.*",
            hit_words.alias("hit_words"),
            ((hit_words > 0) & (hit_words * one_in >= F.col(f"{found_col}.words"))).alias("contaminated"),
        ),
    ).drop(found_col)
