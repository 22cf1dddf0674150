from starloom.operators.hierarchy import ancestor_pairs, chain_tops, rollup_to_ancestors


def _brute_chain(parents, start):
    path, cur = [start], start
    while True:
        p = parents[cur]
        if p is None:
            return cur, len(path) - 1, False
        if p not in parents:
            return cur, len(path) - 1, True
        if p in path:
            return cur, len(path) - 1, True
        path.append(p)
        cur = p


# Made-up reporting lines: a tree, a broken link, a cycle and a path into it.
EDGES = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 9), (9, 7), (10, 7), (11, 11)]


def test_chain_tops_match_brute_force(spark):
    df = spark.createDataFrame(EDGES, "id long, boss long")
    parents = dict(EDGES)
    got = {r.id: (r.top, r.depth, r.broken) for r in chain_tops(df, "id", "boss").collect()}
    assert got == {e: _brute_chain(parents, e) for e, _ in EDGES}


def test_rollup_counts_each_descendant_once(spark):
    df = spark.createDataFrame(EDGES, "id long, boss long")
    values = spark.createDataFrame([(e, float(e)) for e, _ in EDGES] + [(4, 1.0)], "id long, amount double")
    got = {r.id: (r.own, r.team, r.team_size) for r in rollup_to_ancestors(df, "id", "boss", values, "amount").collect()}
    pairs = {(r.d, r.a) for r in ancestor_pairs(df, "id", "boss").collect()}
    own = {e: float(e) + (1.0 if e == 4 else 0.0) for e, _ in EDGES}
    for e, _ in EDGES:
        below = [d for d, a in pairs if a == e]
        assert got[e] == (own[e], own[e] + sum(own[d] for d in below), 1 + len(below))
    assert got[1] == (1.0, 11.0, 4)
