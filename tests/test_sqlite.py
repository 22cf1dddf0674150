import sqlite3

from starloom.plans.raw import land_tables
from starloom.sources.databases import SqliteSource
from starloom.sources import store


def _make_db(path):
    con = sqlite3.connect(path)
    con.executescript(
        """
        CREATE TABLE "Order Details" (OrderID INTEGER, UnitPrice REAL, Quantity INTEGER, OrderDate TEXT);
        CREATE TABLE Empty (a INTEGER, b TEXT);
        CREATE TABLE Pic (id INTEGER PRIMARY KEY, img BLOB);
        CREATE TABLE Keyed (k TEXT PRIMARY KEY, v INTEGER) WITHOUT ROWID;
        CREATE TABLE sqlitex (a INTEGER);
        CREATE VIEW v_orders AS SELECT * FROM "Order Details";
        """
    )
    rows = [(i, i * 0.5, i % 3, "2021-03-04" if i % 2 else "junk") for i in range(1, 101)]
    con.executemany('INSERT INTO "Order Details" VALUES (?, ?, ?, ?)', rows)
    con.execute('DELETE FROM "Order Details" WHERE OrderID BETWEEN 20 AND 40')
    con.executemany("INSERT INTO Pic VALUES (?, ?)", [(1, b"\x00\x01"), (5, None)])
    con.executemany("INSERT INTO Keyed VALUES (?, ?)", [("x", 1), ("y", 2)])
    con.execute("INSERT INTO sqlitex VALUES (1)")
    con.commit()
    con.close()


def test_sqlite_tables_read_in_parallel_exactly_once(spark, scratch):
    path = scratch + "/db.sqlite"
    _make_db(path)
    src = SqliteSource(spark, path, partitions=7)
    assert "v_orders" not in src.table_names()
    details = src.read("Order Details")
    assert details.rdd.getNumPartitions() > 1
    ids = [r.OrderID for r in details.collect()]
    assert sorted(ids) == [i for i in range(1, 101) if not 20 <= i <= 40]
    assert src.read("Empty").count() == 0
    assert src.read("Keyed").count() == 2
    assert sorted((r.id, r.img) for r in src.read("Pic").collect()) == [(1, bytearray(b"\x00\x01")), (5, None)]


def test_sqlite_ingest_names_and_cleaning(spark, scratch):
    path = scratch + "/db.sqlite"
    _make_db(path)
    report = dict(land_tables(SqliteSource(spark, path), "nw", scratch + "/raw"))
    assert "nw_raw_order_details" in report and "nw_raw_sqlitex" in report
    assert not any(n.startswith("nw_raw_sqlite_") for n in report)
    landed = store.read_published(spark, scratch + "/raw/nw_raw_order_details", "data")
    assert landed.columns == ["orderid", "unitprice", "quantity", "orderdate"]
    assert dict(landed.dtypes)["orderdate"] == "timestamp_ntz"
    assert landed.count() == report["nw_raw_order_details"] == 79


def test_sqlite_batches_and_type_mismatch(spark, scratch):
    import pytest
    from pyspark.errors import PySparkException

    from starloom.sources.sqlite import read_sqlite_table, register

    path = scratch + "/typed.sqlite"
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE t (id INTEGER, price REAL, note TEXT)")
    con.executemany("INSERT INTO t VALUES (?, ?, ?)", [(i, i / 4, None if i % 5 else f"n{i}") for i in range(1000)])
    con.execute("CREATE TABLE bad (id INTEGER)")
    # A value stored against its declared type, which SQLite allows.
    con.execute("INSERT INTO bad VALUES ('not a number')")
    con.commit()
    con.close()
    register(spark)
    small_batches = (spark.read.format("sqlite").option("path", path).option("table", "t")
                     .option("partitions", "3").option("batch_rows", "64").load())
    rows = small_batches.collect()
    assert len(rows) == 1000 and sorted(r.id for r in rows) == list(range(1000))
    assert sum(1 for r in rows if r.note is not None) == 200
    with pytest.raises(PySparkException):
        read_sqlite_table(spark, path, "bad").collect()


def test_landed_names_and_sqlite_sequence_skipped(spark, scratch):
    from starloom.plans.raw import landed_name

    assert landed_name("cnk", "Invoice", "{prefix}_{table}") == "cnk_invoice"
    assert landed_name("nw", "Order Details") == "nw_raw_order_details"
    path = scratch + "/seq.sqlite"
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE Invoice (InvoiceId INTEGER PRIMARY KEY AUTOINCREMENT, InvoiceDate TEXT)")
    con.executemany("INSERT INTO Invoice (InvoiceDate) VALUES (?)", [("2021-01-01",), ("n/a",)])
    con.commit()
    assert "sqlite_sequence" in [r[0] for r in con.execute("SELECT name FROM sqlite_master WHERE type='table'")]
    con.close()
    source = SqliteSource(spark, path)
    assert source.table_names() == ["Invoice"]
    report = dict(land_tables(source, "cnk", scratch + "/raw", template="{prefix}_{table}"))
    assert report == {"cnk_invoice": 2}


def test_sqlite_tables_with_a_column_named_like_the_row_number(spark, scratch):
    path = scratch + "/names.sqlite"
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE some (RowId TEXT, v INTEGER)")
    con.execute("CREATE TABLE every (rowid TEXT, _rowid_ TEXT, oid TEXT)")
    con.executemany("INSERT INTO some VALUES (?, ?)", [("same", i) for i in range(50)])
    con.executemany("INSERT INTO every VALUES (?, ?, ?)", [("a", "b", "c")] * 3)
    con.commit()
    con.close()
    src = SqliteSource(spark, path, partitions=4)
    assert sorted(r.v for r in src.read("some").collect()) == list(range(50))
    assert src.read("some").rdd.getNumPartitions() == 4
    assert src.read("every").count() == 3
