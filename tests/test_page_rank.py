"""PageRank against a dense solution, and the entities of triples."""

import numpy as np
import pytest

from lexigraph.operators.graph import page_rank


def dense(edges):
    """PageRank by solving its equations."""
    nodes = sorted({n for e in edges for n in e})
    chance = np.zeros((len(nodes), len(nodes)))
    for a, b in set(edges):
        chance[nodes.index(b), nodes.index(a)] = 1
    out = chance.sum(axis=0)
    chance = np.where(out > 0, chance / np.maximum(out, 1), 1 / len(nodes))
    rank = np.linalg.solve(np.eye(len(nodes)) - 0.85 * chance, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, rank))


@pytest.mark.parametrize("edges", [
    [("a", "b"), ("b", "c"), ("c", "a"), ("a", "a"), ("c", "d"), ("d", "e"), ("x", "e"), ("a", "b")],
    [("hub", f"leaf{i}") for i in range(30)],
    [(f"n{i * 7 % 20}", f"n{i * i % 20}") for i in range(60)],
], ids=["cycles", "star", "dense"])
def test_importance_solves_the_equations(spark, edges):
    rows = page_rank(spark.createDataFrame(edges, "src string, dst string")).collect()
    want = dense(edges)
    assert {r.node: r.importance for r in rows} == pytest.approx(want, rel=1e-6)
    assert sum(r.importance for r in rows) == pytest.approx(1)
    assert {r.node: (r.n_in, r.n_out) for r in rows} == {
        n: (len({a for a, b in edges if b == n}), len({b for a, b in edges if a == n})) for n in want}
