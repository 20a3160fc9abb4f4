"""Vector searches against brute force."""

import math

import numpy as np
import pytest

from lexigraph.llm import exact_topk, nearest_vectors, vector_blocks

SCHEMA = "vec_id long, embedding array<float>, id string, vector int, score float"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1, 0.5) for i, v in vectors], SCHEMA)


def _odd(rng, n, width=16):
    vectors = [(i, [float(x) for x in np.float32(rng.normal(size=width) / 4)]) for i in range(n)]
    same = vectors[3][1]
    vectors += [(n + i, same) for i in range(40)]
    vectors += [(n + 50, None), (n + 60, [0.0] * width), (n + 61, [math.nan] * width), (n + 62, [math.inf] * width),
                (n + 63, [None] * width), (n + 64, []), (n + 80, [1.0, 2.0]), (n + 81, [2.0, 1.0])]
    return vectors


def _brute(vectors, score, zero_counts, k=20):
    live = [(i, np.array(v, float)) for i, v in vectors
            if v and None not in v and np.isfinite(v).all() and (zero_counts or any(v))]
    out = {}
    for q, a in live:
        if q % 20 == 0:
            ranked = sorted((-score(a, b), i) for i, b in live if i != q and len(a) == len(b))[:k]
            if ranked:
                out[q] = [(i, -s) for s, i in ranked]
    return out


def _found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


@pytest.mark.parametrize("shard,block", [(8192, 16384), (300, 11)])
def test_exact_scores(spark, monkeypatch, shard, block):
    monkeypatch.setattr(vector_blocks.best_per_query, "__defaults__", (shard, block))
    vectors = _odd(np.random.default_rng(1), 900)
    df = _table(spark, vectors)
    got = _found(exact_topk.highest_scores(df, df.where("vec_id % 20 = 0")))
    assert got == _brute(vectors, lambda a, b: int(np.floor(64 * a) @ np.floor(64 * b)), True)


def test_blocks_are_skipped():
    rows = np.repeat(np.arange(100.0), 128)[:, None] * [1, 1]
    index = exact_topk.BlockIndex(rows)
    scored = []
    index.rows = type("Counted", (np.ndarray,), {"__getitem__": lambda s, i: scored.append(len(np.atleast_1d(i))) or np.ndarray.__getitem__(s, i)}).__call__(rows.shape)
    index.rows[...] = rows
    index.best(np.ones(2), np.arange(len(rows)), -1, 20)
    assert sum(scored) < 1000


def test_radius_search_finds_every_code():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 256, (3000, 4), np.uint8)
    for radius in (0, 3, 7, 11):
        index = nearest_vectors.SubstringIndex(codes, radius)
        for code in codes[:20]:
            want = np.flatnonzero(np.bitwise_count(codes ^ code).sum(axis=1) <= radius)
            assert (index.within_radius(code) == want).all()


def test_nearest_recall_and_scores(spark):
    vectors = _odd(np.random.default_rng(3), 4000, 32)
    df = _table(spark, vectors)
    got = _found(nearest_vectors.nearest(df, df.where("vec_id % 20 = 0"), sample=1000))
    want = _brute(vectors, lambda a, b: float(a @ b), False)
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits / sum(map(len, want.values())) >= 0.9
    by_id = dict(vectors)
    assert all(abs(s - np.dot(np.array(by_id[q], float), by_id[i])) < 1e-9 for q in got for i, s in got[q])


def test_empty_tables(spark):
    none = _table(spark, [])
    assert nearest_vectors.nearest(none, none).count() == 0
    assert exact_topk.highest_scores(none, none).count() == 0
