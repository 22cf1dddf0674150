"""Reading a small table in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row


def in_blocks(table: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    """The table's rows in lists of about ``block_chars`` characters at most.

    The driver holds one block at a time.  There is always a first block, which
    is empty if the table is.
    """
    block, size = [], 0
    for row in table.toLocalIterator():
        if block and size >= block_chars:
            yield block
            block, size = [], 0
        block.append(row)
        size += sum(len(value) for value in row if isinstance(value, str)) + 1
    yield block
