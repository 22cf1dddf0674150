"""The raw layer: source tables landed with cleaned names and parsed dates.

Landing reads each table of a source database, normalises its column names,
parses its date and time text (unparseable values become NULL and the row
stays) and replaces the landed table.  Rows landed per table are counted
during the write.  Only the list of table names lives on the driver; each
table is one Spark job of scan, clean and write fused into one stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.clean import clean_raw_table, normalized_name
from starloom.session import run_concurrently
from starloom.sources import store
from starloom.sources.databases import MissingTableError, ParquetFolderSource, store_sources

#: Prefixes of the two store databases in the raw layer.
MUSIC_PREFIX = "chinook"
GOODS_PREFIX = "nw"


def landed_name(prefix: str, table: str, template: str = "{prefix}_raw_{table}") -> str:
    """Name of a landed table: the template with the table name normalised."""
    return template.format(prefix=prefix, table=normalized_name(table))


def land_tables(
    source,
    prefix: str,
    target: str,
    tables: Sequence[str] | None = None,
    template: str = "{prefix}_raw_{table}",
    tokens: Sequence[str] = ("date", "time"),
    formats: Sequence[str] = (),
) -> list[tuple[str, int]]:
    """Land tables of ``source`` under ``target`` and return rows per table.

    ``tables=None`` lands every table the source lists except ``sqlite_*``
    ones; a listed table that does not exist raises
    :class:`MissingTableError`.  Each landed table replaces the previous one
    (schema and rows) at ``<target>/<landed name>``.
    """
    names = source.table_names() if tables is None else list(tables)
    available = set(source.table_names())
    todo = []
    for table in names:
        if table.startswith("sqlite_") and tables is None:
            continue
        if table not in available:
            raise MissingTableError(f"table {table!r} is not in the source")
        todo.append(table)

    def land(table: str):
        name = landed_name(prefix, table, template)
        cleaned = clean_raw_table(source.read(table), tokens=tokens, formats=formats)
        run = store.publish_tables(source.spark, f"{target.rstrip('/')}/{name}", {"data": cleaned})
        return name, run.row_counts["data"]

    return run_concurrently([lambda t=t: land(t) for t in todo])


def report_frame(spark: SparkSession, rows: Sequence[tuple[str, int]]) -> DataFrame:
    """A (table_name, row_count) report from rows counted during writes."""
    return spark.createDataFrame(list(rows), "table_name string, row_count bigint")


def ingest_store_databases(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Land every table of both store databases as ``{prefix}_raw_{table}``."""
    sources = store_sources(spark, folder)
    rows = land_tables(sources["music"], MUSIC_PREFIX, target)
    rows += land_tables(sources["goods"], GOODS_PREFIX, target)
    return report_frame(spark, rows)


def read_landed(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Current version of a landed table."""
    return store.read_published(spark, f"{target.rstrip('/')}/{name}", "data")


@dataclass
class RawLayer(Mapping):
    """Raw tables by landed name, either landed or cleaned on the fly.

    ``RawLayer.from_sources`` applies the landing clean-up lazily to the
    source tables (no write), so a job can run straight from the sources;
    ``RawLayer.from_landed`` reads a landed raw layer.
    """

    spark: SparkSession
    loaders: dict = field(default_factory=dict)
    _cache: dict = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name not in self.loaders:
                raise MissingTableError(name)
            self._cache[name] = self.loaders[name]()
        return self._cache[name]

    def __contains__(self, name) -> bool:
        return name in self.loaders

    def __iter__(self):
        return iter(self.loaders)

    def __len__(self) -> int:
        return len(self.loaders)

    @classmethod
    def from_sources(cls, spark: SparkSession, sources: Mapping[str, object]) -> "RawLayer":
        """``sources`` maps a raw prefix (``chinook``, ``nw``) to a source."""
        loaders = {}
        for prefix, source in sources.items():
            for table in source.table_names():
                if table.startswith("sqlite_"):
                    continue
                loaders[landed_name(prefix, table)] = (
                    lambda s=source, t=table: clean_raw_table(s.read(t))
                )
        return cls(spark, loaders)

    @classmethod
    def from_store_folder(cls, spark: SparkSession, folder: str) -> "RawLayer":
        sources = store_sources(spark, folder)
        return cls.from_sources(spark, {MUSIC_PREFIX: sources["music"], GOODS_PREFIX: sources["goods"]})

    @classmethod
    def from_landed(cls, spark: SparkSession, target: str, names: Sequence[str]) -> "RawLayer":
        loaders = {n: (lambda n=n: read_landed(spark, target, n)) for n in names}
        return cls(spark, loaders)


def source_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One store table as delivered (``music_*`` or ``goods_*``), uncleaned."""
    prefix, _, rest = table.partition("_")
    return ParquetFolderSource(spark, folder, prefix + "_").read(rest)
