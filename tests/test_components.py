"""Connected components on chains, cycles, hubs and odd edges."""

from lexigraph.operators.graph import connected_components


def _components(spark, edges, nodes=None):
    e = spark.createDataFrame(edges, "src long, dst long")
    n = None if nodes is None else spark.createDataFrame([(x,) for x in nodes], "node long")
    return {r["node"]: r["component"] for r in connected_components(e, n).collect()}


def test_long_chain_resolves(spark):
    order = [(i * 7919) % 1009 for i in range(1009)]
    got = _components(spark, list(zip(order, order[1:])))
    assert got == {i: 0 for i in range(1009)}


def test_separate_groups_loops_repeats_and_isolated_nodes(spark):
    edges = [(5, 3), (3, 5), (5, 3), (9, 9), (None, 4), (7, 8), (8, 6), (6, 7)] + [(100, i) for i in range(101, 140)]
    got = _components(spark, edges, [1, 3, None])
    want = {1: 1, 3: 3, 5: 3, 9: 9, 6: 6, 7: 6, 8: 6} | {i: 100 for i in range(100, 140)}
    assert got == want


def test_no_edges(spark):
    assert _components(spark, [], []) == {}
