"""Packing examples into training sequences of bounded size.

Vector bin packing: every sequence has three limits (tokens, segments and
loss-bearing tokens), every example demands some of each.  An open sequence
takes the waiting example whose demand has the largest dot product with the
room that is left, so examples that use up what is plentiful go first.  When
no waiting example fits whole, the head of one is cut off to fill the rest.

Each task packs the rows of its own partition and holds a bounded number of
waiting examples, so nothing is shuffled and memory does not grow with the
corpus.  Only the last sequences of a task can stay partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.llm.vocabulary import encoder, read_ranks

_OUTPUT_BYTES = 8 << 20


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


class Example(NamedTuple):
    """An encoded example; tokens from ``loss_from`` on bear loss.

    While part of it waits, only that part's ids are held: those from ``first`` on,
    out of ``tokens``.
    """

    key: object
    ids: np.ndarray
    loss_from: int = 0
    first: int = 0
    tokens: int | None = None


class Piece(NamedTuple):
    """The tokens ``start`` to ``stop`` of an example, placed at ``offset`` of a sequence."""

    example: Example
    start: int
    stop: int
    sequence: int
    offset: int

    @property
    def ids(self) -> np.ndarray:
        return self.example.ids[self.start - self.example.first : self.stop - self.example.first]


class Packer:
    """Packs a stream of examples, holding at most ``waiting`` of them."""

    def __init__(self, limits: Limits, waiting: int = 512):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self.demand = np.empty((waiting, 3))
        self.pool: list[tuple[Example, int, int]] = []
        self.sequence = 0

    @staticmethod
    def _stop(example: Example, start: int, stop: int, room: np.ndarray) -> int:
        """How far from ``start``, up to ``stop``, an example can go within ``room``."""
        free_of_loss = max(0, example.loss_from - start)
        return int(min(stop, start + room[0], start + free_of_loss + room[2]))

    def _wait(self, at: int, example: Example, start: int, stop: int) -> None:
        self.demand[at] = stop - start, 1, max(0, stop - max(start, example.loss_from))
        self.pool[at : at + 1] = [(example, start, stop)]

    def add(self, example: Example) -> Iterator[Piece]:
        start, tokens = 0, len(example.ids)
        while start < tokens:
            stop = self._stop(example, start, tokens, self.limits)
            if stop - start == self.limits[0]:
                yield Piece(example, start, stop, self.sequence, 0)
                self.sequence += 1
            else:
                if len(self.pool) == len(self.demand):
                    yield from self._fill()
                part = example._replace(ids=example.ids[start:stop].copy(), first=start, tokens=tokens)
                self._wait(len(self.pool), part, start, stop)
            start = stop

    def finish(self) -> Iterator[Piece]:
        while self.pool:
            yield from self._fill()

    def _fill(self) -> Iterator[Piece]:
        """Fill the next sequence from the waiting examples."""
        room, offset = self.limits.copy(), 0
        while self.pool and room[0] >= 1 and room[1] >= 1:
            demand = self.demand[: len(self.pool)]
            score = np.where((demand <= room).all(axis=1), demand @ (room / self.limits**2), -1.0)
            best = int(score.argmax())
            if score[best] < 0:
                best = int(demand[:, 0].argmax())
            example, start, stop = self.pool[best]
            cut = self._stop(example, start, stop, room)
            if cut == start:
                break
            yield Piece(example, start, cut, self.sequence, offset)
            offset += cut - start
            room -= cut - start, 1, max(0, cut - max(start, example.loss_from))
            if cut < stop:
                self._wait(best, example, cut, stop)
            else:
                last = self.pool.pop()
                if best < len(self.pool):
                    self._wait(best, *last)
        self.sequence += 1


def pack_examples(
    docs: DataFrame,
    limits: Limits = Limits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    separator: int = 0,
    vocabulary: str | None = None,
) -> DataFrame:
    """Encode every row and pack the token ids into sequences.

    A row's ids are those of its prompt (if a column is named; prompts bear no
    loss), of its text, and the separator id.  NULL and empty texts count as
    empty, so such a row is its separator alone; NULL or repeated ids are
    packed like any other.  Other columns are ignored.

    Returns one row per piece: ``id`` (the row's id), ``start`` (the row's
    tokens before the piece), ``ids`` (the piece's token ids as little-endian
    unsigned 32-bit integers), ``example_tokens`` (of the whole row),
    ``sequence_id`` and ``offset`` (the piece's place in its sequence).  Every
    token lies in exactly one piece.  An empty table gives no rows.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    prompt = docs[prompt_col] if prompt_col else F.lit("")
    source = docs.select(
        docs[id_col].alias("id"),
        F.coalesce(prompt, F.lit("")).alias("prompt"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
    )
    schema = T.StructType(
        [
            T.StructField("id", source.schema["id"].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("example_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )

    types = to_arrow_schema(schema).types

    def pack(batches):
        encode = encoder(ranks.value)
        packer = Packer(limits)
        first = TaskContext.get().partitionId() << 33
        rows, size = [], 0

        def examples():
            for batch in batches:
                for key, prompt, text in zip(*batch.columns):
                    before = encode(prompt.as_py())
                    ids = np.concatenate([before, encode(text.as_py()), [separator]])
                    yield Example(key.as_py(), ids.astype("<u4"), len(before))

        def pieces():
            for example in examples():
                yield from packer.add(example)
            yield from packer.finish()

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(zip(*rows), types)], names=schema.names)

        for piece in pieces():
            example = piece.example
            tokens = example.tokens or len(example.ids)
            rows.append((example.key, piece.start, piece.ids.tobytes(), tokens, first + piece.sequence, piece.offset))
            size += 4 * (piece.stop - piece.start) + 64
            if size >= _OUTPUT_BYTES:
                yield batch_of(rows)
                rows, size = [], 0
        if rows:
            yield batch_of(rows)

    return source.mapInArrow(pack, schema)
