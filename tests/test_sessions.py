"""Visits from events that arrive late, repeatedly and over restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from starloom.streaming.sessions import current_sessions, maintain_sessions
from starloom.streaming.sources import stream_table

GAP = 600


def _expected(events) -> set[tuple]:
    visits = []
    for event_id, user, ts, kind in sorted((e for e in events if e[1] is not None and e[2] is not None), key=lambda e: (e[1], e[2])):
        if not visits or visits[-1][0][1] != user or ts - visits[-1][-1][2] > dt.timedelta(seconds=GAP):
            visits.append([])
        visits[-1].append((event_id, user, ts, kind))
    return {
        (v[0][1], v[0][2], v[-1][2], len({e[0] for e in v}), len({e[0] for e in v if e[3] == "purchase"})) for v in visits
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_visits_do_not_depend_on_arrival(spark, scratch, seed):
    dice = random.Random(seed)
    start = dt.datetime(1969, 12, 31, 20)
    at = lambda: start + dt.timedelta(seconds=dice.randrange(40000), microseconds=dice.choice([0, 0, 1]))
    kinds = ["purchase", "view", None, "Purchase"]
    events = [(i, dice.choice([1, 1, 1, 2, 3, None]), dice.choice([at(), at(), at(), None]), dice.choice(kinds)) for i in range(200)]
    events += [(900, 7, start, "view"), (901, 7, start + dt.timedelta(seconds=GAP), "view")]  # just one visit
    events += [(902, 8, start, "view"), (903, 8, start + dt.timedelta(seconds=GAP, microseconds=1), "view")]  # two visits
    events += [(i, user, at(), dice.choice(kinds)) for i, user, _, _ in events[:80]]  # sent again with another time and type
    events += dice.sample(events, 60)
    dice.shuffle(events)
    os.makedirs(f"{scratch}/in")
    for batch in range(3):
        part = spark.createDataFrame(events[batch::3], "event_id long, user_id long, ts timestamp_ntz, event_type string")
        part.coalesce(1).write.parquet(f"{scratch}/part{batch}")
        name = next(f for f in os.listdir(f"{scratch}/part{batch}") if f.endswith(".parquet"))
        os.link(f"{scratch}/part{batch}/{name}", f"{scratch}/in/events{batch}.parquet")
        maintain_sessions(stream_table(spark, f"{scratch}/in", "events*.parquet", part.schema), f"{scratch}/sink", f"{scratch}/state", GAP)
        arrived = [event for i in range(batch + 1) for event in events[i::3]]
        assert {tuple(row) for row in current_sessions(spark, f"{scratch}/sink", GAP).collect()} == _expected(arrived)
    # A batch written again after a failure changes nothing.
    for name in ("slots", "sent_again"):
        again = spark.read.parquet(f"{scratch}/sink/{name}").where("batch_id = 1").collect()
        schema = spark.read.parquet(f"{scratch}/sink/{name}").schema
        spark.createDataFrame(again, schema).write.mode("append").parquet(f"{scratch}/sink/{name}")
    assert {tuple(row) for row in current_sessions(spark, f"{scratch}/sink", GAP).collect()} == _expected(events)
