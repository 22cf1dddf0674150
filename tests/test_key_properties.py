from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.operators.keys import assign_surrogate_keys

ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "B", "ä", ""])), st.one_of(st.none(), st.integers(-3, 3))),
    max_size=40,
)


def _sort_key(row):
    g, v = row
    return (g is not None, (g or "").encode("utf-8"), v is not None, v or 0)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 6), start=st.integers(1, 50))
def test_keys_are_dense_and_ordered(spark, rows, parts, start):
    df = spark.createDataFrame(rows, "g string, v long").repartition(parts)
    got = sorted(assign_surrogate_keys(df, "k", ["g"], start=start).collect(), key=lambda r: r.k)
    assert [r.k for r in got] == list(range(start, start + len(rows)))
    assert [(r.g, r.v) for r in got] == sorted(rows, key=_sort_key)
