"""Source databases: a named set of tables, each read as a DataFrame.

A source exposes ``table_names()`` and ``read(name)``.  Two kinds are
provided:

* :class:`ParquetFolderSource` – one ``<prefix><name>.parquet`` file or
  folder per table, for example a database exported as parquet;
* :class:`SqliteSource` – a SQLite file read in parallel through the
  ``sqlite`` Python data source (:mod:`starloom.sources.sqlite`).

Any other Spark-readable database fits the same shape, for example
``spark.read.jdbc(url, table, column, lower, upper, numPartitions)``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starloom.sources import fs


class MissingTableError(KeyError):
    """A requested table is not in the source."""


@dataclass
class ParquetFolderSource:
    """Tables stored as ``<folder>/<prefix><name>.parquet``.

    ``others`` names tables that share the folder and prefix but belong to no
    database; they can be read but are not listed.
    """

    spark: SparkSession
    folder: str
    prefix: str = ""
    others: tuple[str, ...] = ()

    def table_names(self) -> list[str]:
        names = []
        for entry, _ in fs.list_dir(self.spark, self.folder):
            if not entry.endswith(".parquet") or not entry.startswith(self.prefix):
                continue
            names.append(entry[len(self.prefix): -len(".parquet")])
        return sorted(set(names) - set(self.others))

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{self.prefix}{name}.parquet"

    def read(self, name: str) -> DataFrame:
        path = self.path(name)
        if not fs.exists(self.spark, path):
            raise MissingTableError(f"table {name!r} not found at {path}")
        return self.spark.read.parquet(path)


@dataclass
class SqliteSource:
    """Tables of a SQLite file visible at the same path to every executor."""

    spark: SparkSession
    path: str
    partitions: int = 8

    def table_names(self) -> list[str]:
        from starloom.sources.sqlite import sqlite_table_names

        return sqlite_table_names(self.path)

    def read(self, name: str) -> DataFrame:
        from starloom.sources.sqlite import read_sqlite_table

        if name not in self.table_names():
            raise MissingTableError(f"table {name!r} not in {self.path}")
        return read_sqlite_table(self.spark, self.path, name, self.partitions)


#: Feeds delivered beside the two store databases.
MUSIC_FEEDS = ("customer_update",)
GOODS_FEEDS = ("customer_updates", "web_customers", "web_purchases")


def store_sources(spark: SparkSession, folder: str) -> dict[str, ParquetFolderSource]:
    """The two store databases of a folder: ``music_*`` and ``goods_*`` tables."""
    return {
        "music": ParquetFolderSource(spark, folder, "music_", MUSIC_FEEDS),
        "goods": ParquetFolderSource(spark, folder, "goods_", GOODS_FEEDS),
    }


def scan_table(source, name: str) -> DataFrame:
    """Read one whole table with its declared schema, every row exactly once.

    The read is split across tasks by the source (parquet row groups, SQLite
    rowid ranges), never by a driver-side loop.
    """
    return source.read(name)


@dataclass
class JdbcSource:
    """Tables of a database reachable over JDBC, read in parallel.

    ``partition_columns`` maps a table to a numeric column; its minimum and
    maximum are fetched with one pushed-down query, and the table is then
    read as ``partitions`` ranges of that column (rows with a NULL value go
    to the first range, as Spark's JDBC reader does).  Tables without a
    partition column are read by a single task.  The JDBC driver must be on
    the cluster's class path.
    """

    spark: SparkSession
    url: str
    tables: list
    properties: dict = field(default_factory=dict)
    partition_columns: dict = field(default_factory=dict)
    partitions: int = 8

    def table_names(self) -> list[str]:
        return list(self.tables)

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise MissingTableError(f"table {name!r} is not listed for {self.url}")
        quoted = '"' + name.replace('"', '""') + '"'
        column = self.partition_columns.get(name)
        if column is None:
            return self.spark.read.jdbc(self.url, quoted, properties=self.properties)
        bounds = self.spark.read.jdbc(
            self.url, f'(SELECT min("{column}") AS lo, max("{column}") AS hi FROM {quoted}) b',
            properties=self.properties,
        ).first()
        if bounds is None or bounds["lo"] is None:
            return self.spark.read.jdbc(self.url, quoted, properties=self.properties)
        return self.spark.read.jdbc(
            self.url, quoted, column=column, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
            numPartitions=self.partitions, properties=self.properties,
        )
