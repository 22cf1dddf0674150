"""Parallel SQLite reader as a Spark Python data source.

The schema comes from the declared column types (integer to ``bigint``, real
and numeric to ``double``, blob to ``binary``, everything else to
``string``).  A table is split into ``partitions`` rowid ranges; each task
opens the file read-only and reads its range, so every row is read exactly
once.  Rows are handed to Spark as Arrow record batches of ``batch_rows``
rows; a stored value that does not fit its column's declared type fails the
read.  Tables declared ``WITHOUT ROWID`` are read by a single task.  The
file must be reachable at the same path from every executor.
"""

from __future__ import annotations

import sqlite3
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def sqlite_table_names(path: str) -> list[str]:
    """User tables of a SQLite file: views and ``sqlite_*`` tables excluded."""
    with _connect(path) as con:
        rows = con.execute(
            "SELECT name FROM sqlite_master WHERE type = 'table' ORDER BY name"
        ).fetchall()
    return [r[0] for r in rows if not r[0].startswith("sqlite_")]


def _spark_type(declared: str) -> str:
    t = (declared or "").upper()
    if "INT" in t:
        return "bigint"
    if any(k in t for k in ("REAL", "FLOA", "DOUB", "NUMERIC", "DECIMAL")):
        return "double"
    if "BLOB" in t:
        return "binary"
    return "string"


def sqlite_schema(path: str, table: str) -> str:
    """Spark DDL for a table, from its declared column types."""
    with _connect(path) as con:
        cols = con.execute(f"PRAGMA table_info({_quote(table)})").fetchall()
    return ", ".join(f"`{c[1]}` {_spark_type(c[2])}" for c in cols)


def _rowid_name(con: sqlite3.Connection, table: str) -> str | None:
    """A name of the table's row number that none of its own columns hides; None if it has none."""
    columns = {row[1].lower() for row in con.execute(f"PRAGMA table_info({_quote(table)})")}
    name = next((name for name in ("rowid", "_rowid_", "oid") if name not in columns), None)
    if name is None:
        return None
    try:
        con.execute(f"SELECT {name} FROM {_quote(table)} LIMIT 1").fetchall()
        return name
    except sqlite3.OperationalError:
        return None


class _RowidRange(InputPartition):
    """A half-open range ``[lo, hi)`` of the row number ``name``; ``None`` reads the whole table."""

    def __init__(self, lo: int | None, hi: int | None, name: str = "rowid"):
        super().__init__((lo, hi))
        self.name = name
        self.lo = lo
        self.hi = hi


def _plan_ranges(path: str, table: str, wanted: int) -> list[_RowidRange]:
    with _connect(path) as con:
        name = _rowid_name(con, table)
        if name is None:
            return [_RowidRange(None, None)]
        lo, hi = con.execute(f"SELECT min({name}), max({name}) FROM {_quote(table)}").fetchone()
    if lo is None:
        return [_RowidRange(0, 1)]
    step = max(-(-(hi - lo + 1) // wanted), 1)
    return [_RowidRange(s, min(s + step, hi + 1), name) for s in range(lo, hi + 1, step)]


class SqliteReader(DataSourceReader):
    """Reads one table; each partition is a rowid range."""

    def __init__(self, options: dict, schema):
        self.path = options["path"]
        self.table = options["table"]
        self.wanted = max(int(options.get("partitions", "8")), 1)
        self.batch_rows = max(int(options.get("batch_rows", "65536")), 1)
        self.schema = schema

    def partitions(self):
        return _plan_ranges(self.path, self.table, self.wanted)

    def read(self, partition: _RowidRange):
        import pyarrow as pa

        arrow_types = {"bigint": pa.int64(), "double": pa.float64(), "binary": pa.binary(), "string": pa.string()}
        fields = [(f.name, arrow_types[f.dataType.simpleString()]) for f in self.schema.fields]
        arrow_schema = pa.schema(fields)
        sql = f"SELECT * FROM {_quote(self.table)}"
        params: tuple = ()
        if partition.lo is not None:
            sql += f" WHERE {partition.name} >= ? AND {partition.name} < ?"
            params = (partition.lo, partition.hi)
        with _connect(self.path) as con:
            cur = con.execute(sql, params)
            while True:
                rows = cur.fetchmany(self.batch_rows)
                if not rows:
                    break
                columns = list(zip(*rows))
                arrays = [pa.array(list(col), type=t) for col, (_, t) in zip(columns, fields)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


class SqliteDataSource(DataSource):
    """``spark.read.format("sqlite").option("path", p).option("table", t)``."""

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def schema(self) -> str:
        return sqlite_schema(self.options["path"], self.options["table"])

    def reader(self, schema) -> DataSourceReader:
        return SqliteReader(self.options, schema)


def register(spark: SparkSession) -> None:
    """Register the ``sqlite`` data source with the session."""
    spark.dataSource.register(SqliteDataSource)


def read_sqlite_table(spark: SparkSession, path: str, table: str, partitions: int = 8) -> DataFrame:
    """Read one SQLite table in ``partitions`` parallel rowid ranges."""
    register(spark)
    return (
        spark.read.format("sqlite")
        .option("path", path)
        .option("table", table)
        .option("partitions", str(partitions))
        .load()
    )
