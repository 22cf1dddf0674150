import os

import pytest

from starloom.operators import joins
from starloom.plans.transforms import run_sql_transforms, transform_files
from starloom.sources import store


def test_files_run_in_string_order(spark, scratch):
    sql_dir = os.path.join(scratch, "sql")
    os.makedirs(sql_dir)
    with open(os.path.join(sql_dir, "2_b.sql"), "w") as fh:
        fh.write("CREATE TABLE b AS SELECT n * 10 AS m FROM a")
    with open(os.path.join(sql_dir, "10_a.sql"), "w") as fh:
        fh.write("""-- not the end; a comment
            DROP TABLE IF EXISTS a; CREATE TABLE a (n BIGINT, mark STRING);
            INSERT INTO a SELECT id, ';' FROM src WHERE id < 2;
            INSERT INTO a SELECT id, 'late' FROM src WHERE id >= 2; -- the end""")
    with open(os.path.join(sql_dir, "notes.txt"), "w") as fh:
        fh.write("not sql")
    assert transform_files(spark, sql_dir) == ["10_a.sql", "2_b.sql"]
    run = run_sql_transforms(spark, sql_dir, {"src": spark.range(3)}, scratch + "/out")
    assert sorted(r.m for r in run.read("b").collect()) == [0, 10, 20]
    assert run.row_counts == {"a": 3, "b": 3} and spark.catalog.currentDatabase() == "default"


def test_failed_file_publishes_nothing(spark, scratch):
    sql_dir = os.path.join(scratch, "sql")
    os.makedirs(sql_dir)
    with open(os.path.join(sql_dir, "1_a.sql"), "w") as fh:
        fh.write("CREATE TABLE a AS SELECT id FROM src")
    first = run_sql_transforms(spark, sql_dir, {"src": spark.range(2)}, scratch + "/out")
    with open(os.path.join(sql_dir, "2_b.sql"), "w") as fh:
        fh.write("CREATE TABLE b AS SELECT id FROM a; INSERT INTO b SELECT no_such_column FROM a")
    with pytest.raises(Exception):
        run_sql_transforms(spark, sql_dir, {"src": spark.range(5)}, scratch + "/out")
    assert store.current_run(spark, scratch + "/out") == first.run_id


def test_files_run_in_more_tasks_the_more_rows_there_are(spark, scratch, monkeypatch):
    monkeypatch.setattr(joins, "LINES_PER_TASK", 10)
    sql_dir = os.path.join(scratch, "sql")
    os.makedirs(sql_dir)
    with open(os.path.join(sql_dir, "1_a.sql"), "w") as fh:
        fh.write("""CREATE TABLE a AS SELECT *, spark_partition_id() AS task
            FROM (SELECT id % 400 AS k, count(*) AS n FROM src GROUP BY id % 400)""")
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"]
    before = [spark.conf.get(name) for name in names]
    made = run_sql_transforms(spark, sql_dir, {"src": spark.range(1000)}, scratch + "/out").read("a").collect()
    assert sorted((r.k, r.n) for r in made) == [(k, 3 if k < 200 else 2) for k in range(400)]
    assert len({r.task for r in made}) > 50
    assert [spark.conf.get(name) for name in names] == before
