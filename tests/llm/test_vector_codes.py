"""Vector codes against a plain version of the same rounds on made-up vectors."""

import math

import numpy as np

from lexigraph.llm import vector_codes as V


def naive(rows, parts, entries, rounds):
    """{row number: (code, error)} and codebooks of (id, vector) rows, all whole-number arithmetic."""
    whole = [np.array([math.floor(4096 * x) for x in v], np.int64).reshape(parts, -1) for _, v in rows]
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, whole[i].reshape(-1).tolist()))[:entries]
    books = [[whole[i][p].copy() for i in first] for p in range(parts)]

    def assign(v, p):
        far = [int(((v[p] - e) ** 2).sum()) for e in books[p]]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        for p in range(parts):
            owner = [assign(v, p)[0] for v in whole]
            books[p] = [sum(m) // len(m) if (m := [v[p] for v, o in zip(whole, owner) if o == e]) else books[p][e] for e in range(len(first))]
    found = [[assign(v, p) for p in range(parts)] for v in whole]
    return [([e for e, _ in f], sum(d for _, d in f)) for f in found], books


def test_matches_plain_rounds(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16))
    vectors = [(centres[i % 6] + rng.normal(size=16) * 0.3).astype(np.float32).tolist() for i in range(300)]
    rows = [(1000 - i, v) for i, v in enumerate(vectors)] + [(5, vectors[0])] * 40 + [(None, vectors[1])]
    odd = [(1, None), (2, [1.0] * 15 + [None]), (3, [1.0] * 15 + [float("nan")]), (4, [float("-inf")] * 16), (2000, [0.5] * 8), (6, [])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id long, embedding array<float>, code string, entry int")
    coded, books = V.compress_vectors(table, parts=4, entries=5, rounds=3)
    want, want_books = naive(rows, 4, 5, 3)
    assert [b.tolist() for b in books] == [[e.tolist() for e in b] for b in want_books]
    key = lambda r: (r[0] or 0, r[1], r[2])
    assert sorted(((r["vec_id"], r["code"], r["error"]) for r in coded.collect()), key=key) == sorted(((i, *w) for (i, _), w in zip(rows, want)), key=key)
    assert coded.columns == ["vec_id", "embedding", "entry", "code", "error"]


def test_few_rows_none_and_uneven_parts(spark):
    table = spark.createDataFrame([(2, [0.5, 0.25, 1e300]), (1, [0.0, 0.0, 0.0])], "vec_id long, embedding array<double>")
    coded, books = V.compress_vectors(table, parts=2, entries=16, rounds=2)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == {1: ([0, 0], 0), 2: ([1, 1], 0)}
    assert books[1].tolist() == [[0, 0], [V.LARGEST, 0]]
    none, books = V.compress_vectors(table.limit(0), parts=2)
    assert none.count() == 0 and V.codebook_text(books) == ""


def test_only_parts_that_change_entry_are_shuffled(spark, capsys):
    rows = spark.range(100).selectExpr("id __row", "array(0) members", "0 position", "int(id % 7) entry", "0 salt", "struct(int(id % 5) entry) now")
    after = V.after_moves(rows.repartition(4).checkpoint(), 4)
    after.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Union") < plan.index("Exchange") and after.rdd.getNumPartitions() == 4
    assert sorted((r["__row"], r["entry"]) for r in after.collect()) == [(i, i % 5) for i in range(100)]
