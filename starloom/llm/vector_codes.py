"""Compressing vectors to a few bytes each, by product quantisation.

Vectors of whole numbers are cut into parts of equal length.  Each part position
has a codebook, and a part is replaced by the number of its nearest entry.  The
codebooks are fitted in rounds: assign every part to its nearest entry, then move
each entry to the mean of its parts.

Most parts keep their entry from one round to the next, which bounds prove
without a search: the distance to the own entry is at most so much, that to any
other at least so much.  All earlier codebooks are kept, and each bound knows the
round in which it was measured.  It is widened by how far entries now are from
where they stood then, which is never more than the sum of their single moves.
Only parts whose bounds meet are measured against all entries again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import stage

#: Components larger than this could overflow exact sums of squares.
_LARGEST = 1 << 26
#: For each part: its entry, the distances to it and to the next nearest, and their rounds.
_BOUNDS = np.dtype([("entry", "u1"), ("near_round", "u1"), ("far_round", "u1"), ("near", "<f4"), ("far", "<f4")])
#: Bounds are stored in single precision, this much on the safe side.
_SLACK = 1e-6


class Compressed(NamedTuple):
    """``codes``: ``id``, ``code`` (a byte for each part) and ``error`` (squared distance).

    ``codebooks`` are whole numbers by part, entry and position within the part.
    """

    codes: DataFrame
    codebooks: np.ndarray


class Assignment:
    """Assigns parts to the latest of a codebook's versions, from bounds on earlier ones."""

    def __init__(self, versions: np.ndarray):
        self.entries = versions[-1]
        self.round = len(versions) - 1
        #: How far each entry is from where it stood in each round.
        self.moved = np.sqrt(((versions - self.entries).astype(float) ** 2).sum(axis=2))
        others = np.where(np.eye(len(self.entries), dtype=bool), 0, self.moved[:, None, :])
        self.others_moved = others.max(axis=2)
        self.measured = 0

    def assign(self, parts: np.ndarray, bounds: np.ndarray) -> None:
        """Update ``bounds`` to the nearest entries; of equally near ones, the first."""
        entry = bounds["entry"]
        if self.round:
            far = bounds["far"] - self.others_moved[bounds["far_round"], entry]
            open_ = np.flatnonzero(bounds["near"] + self.moved[bounds["near_round"], entry] >= far)
            near = np.sqrt(self.distances(parts[open_], entry[open_])) * (1 + _SLACK)
            bounds["near"][open_], bounds["near_round"][open_] = near, self.round
            open_ = open_[near >= far[open_]]
        else:
            open_ = np.arange(len(parts))
        self.measured += len(open_)
        squares = ((parts[open_, None, :] - self.entries) ** 2).sum(axis=2)
        entry[open_] = squares.argmin(axis=1)
        nearest = np.sort(squares, axis=1)
        bounds["near"][open_] = np.sqrt(nearest[:, 0]) * (1 + _SLACK)
        bounds["far"][open_] = np.sqrt(nearest[:, 1]) * (1 - _SLACK) if len(self.entries) > 1 else np.inf
        bounds["near_round"][open_] = bounds["far_round"][open_] = self.round

    def distances(self, parts: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Exact squared distances of parts to their entries."""
        return ((parts - self.entries[entry]) ** 2).sum(axis=1)


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Compressed:
    """Fit codebooks to all vectors and encode each of them.

    Components become whole numbers, ``floor(scale * x)``, so that results are
    exact and do not depend on the order of rows.  A codebook starts as that part
    of the vectors with the ``entries`` smallest ids (NULL ids last, equal ids by
    vector), and has fewer entries if there are fewer vectors.  An entry without
    parts stays where it is.

    Vectors that are NULL or hold NULL or non-finite components are left out.
    Repeated rows count each time, and other columns are ignored.  Without
    vectors there are no codes and the codebooks are empty.  Vectors whose
    lengths differ or are no multiple of ``parts``, and components beyond 2**26
    after scaling, raise an error.
    """
    spark = vectors.sparkSession
    whole = F.expr("forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    source = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].cast("array<double>").alias("vector")).where(whole)
    first = source.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    code_schema = T.StructType([source.schema["id"], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    if not first:
        return Compressed(spark.createDataFrame([], code_schema), np.zeros((parts, 0, 0), dtype=np.int64))
    length = len(first[0]["vector"])
    if not length or length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    starts = _whole_numbers(np.concatenate([row["vector"] for row in first]), length, scale)
    history = [starts.reshape(len(first), parts, -1).swapaxes(0, 1)]

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            if set(np.diff(column.offsets.to_numpy())) - {length}:
                raise ValueError(f"vectors must all have {length} components, as the first one has")
            found = _whole_numbers(column.flatten().to_numpy(), length, scale)
            bounds = np.zeros((len(found), parts), dtype=_BOUNDS)
            yield _batch(id=batch.column("id"), vector=_binary(found.astype("<i4")), bounds=_binary(bounds))

    state_schema = T.StructType(
        [source.schema["id"], T.StructField("vector", T.BinaryType()), T.StructField("bounds", T.BinaryType())]
    )
    state = source.mapInArrow(numbers, state_schema)
    for _ in range(rounds):
        # A lost executor's share is assigned again from the rounds before it.
        assigned = state.mapInArrow(_assigned(np.array(history)), state_schema).persist(StorageLevel.MEMORY_AND_DISK)
        history.append(_means(assigned, history[-1]))
        state.unpersist()
        state = assigned
    codes = stage(state.mapInArrow(_encoded(np.array(history)), code_schema), "codes")
    state.unpersist()
    return Compressed(codes, history[-1])


def _whole_numbers(components: np.ndarray, length: int, scale: int) -> np.ndarray:
    found = np.floor(np.asarray(components, dtype=float) * scale)
    if len(found) and np.abs(found).max() > _LARGEST:
        raise ValueError(f"a component lies beyond {_LARGEST} after scaling")
    return found.astype(np.int64).reshape(-1, length)


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    width = rows.dtype.itemsize * rows.shape[1]
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows.tobytes())]).cast(pa.binary())


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    """The reverse of :func:`_binary`; the result can be written to."""
    return np.frombuffer(bytearray(b"".join(column.to_pylist())), dtype=dtype).reshape(len(column), -1)


def _parts(batch: pa.RecordBatch, count: int) -> np.ndarray:
    """The batch's vectors by part, row and position."""
    return _matrix(batch.column("vector"), "<i4").astype(np.int64).reshape(len(batch), count, -1).swapaxes(0, 1)


def _assigned(history: np.ndarray):
    """Assign a state's vectors to the newest codebooks."""

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Assignment(history[:, part]) for part in range(history.shape[1])]
        for batch in filter(len, batches):
            bounds = _matrix(batch.column("bounds"), _BOUNDS)
            for part, (book, found) in enumerate(zip(books, _parts(batch, len(books)))):
                book.assign(found, bounds[:, part])
            yield _batch(id=batch.column("id"), vector=batch.column("vector"), bounds=_binary(bounds))

    return assigned


def _encoded(history: np.ndarray):
    """Assign a state's vectors a last time; return their entries and errors."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Assignment(history[:, part]) for part in range(history.shape[1])]
        for batch in filter(len, batches):
            bounds, error = _matrix(batch.column("bounds"), _BOUNDS), np.zeros(len(batch), dtype=np.int64)
            for part, (book, found) in enumerate(zip(books, _parts(batch, len(books)))):
                book.assign(found, bounds[:, part])
                error += book.distances(found, bounds["entry"][:, part])
            yield _batch(id=batch.column("id"), code=_binary(bounds["entry"]), error=pa.array(error))

    return encoded


def _means(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's mean over its parts, rounded down; tasks send one row for each position."""
    parts, entries, width = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in filter(len, batches):
            entry = _matrix(batch.column("bounds"), _BOUNDS)["entry"]
            for part, found in enumerate(_parts(batch, parts)):
                np.add.at(sums[part], entry[:, part], np.pad(found, ((0, 0), (0, 1)), constant_values=1))
        places = np.flatnonzero(sums)
        yield _batch(place=pa.array(places), total=pa.array(sums.ravel()[places]))

    found = assigned.mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    sums = np.zeros((parts, entries, width + 1), dtype=object)
    for row in found.collect():
        sums.flat[row["place"]] = int(row["total"])
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books).astype(np.int64)
