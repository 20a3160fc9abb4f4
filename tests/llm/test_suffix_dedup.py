"""Removed strings against a scan of all strings of 100 bytes."""

import random

import numpy as np
import pytest

from lexigraph.llm import suffix_dedup as S


def naive(rows, length=100):
    seen, out = set(), []
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(raw[i:i + length])
        out.append((doc, len(raw), int(gone.sum()), bytes(b for b, g in zip(raw, gone) if not g)))
    return sorted(out, key=str)


def _rows():
    rng = random.Random(9)
    words = ["alpha", "beta", "é", "gamma", "\U0001d11e", "delta\n", "of", "the", "\0", "x"]
    passage = [" ".join(rng.choices(words, k=rng.randint(15, 60))) for _ in range(8)]
    common = "a line of boilerplate that every document repeats but that has fewer than 100 bytes"
    rows = []
    for i in range(90):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) + str(rng.random()) if rng.random() < 0.6 else rng.choice(passage) for _ in range(rng.randint(0, 5))]
        rows.append((900 - 7 * i, common.join(parts)))
    rows += [(1, "ab" * 400), (2, "z" * 99), (3, "z" * 99), (4, "z" * 100), (5, "z" * 101), (6, None), (7, ""), (8, "\0" * 150),
             (-5, rows[3][1]), (None, rows[4][1]), (9, passage[0] * 3), (9, passage[0] * 3)]
    return rows


@pytest.mark.parametrize("sizes", [{}, {"group_bytes": 3000, "bucket_bytes": 9000, "batch_strings": 500, "crowded": 6}])
def test_matches_scan_of_all_strings(spark, sizes):
    rows = _rows()
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, group string, removed int")
    got = S.remove_repeated_strings(df, **sizes).collect()
    for r in got:
        assert all(a["end"] < b["start"] for a, b in zip(r["removed"], r["removed"][1:]))
    assert sorted(((r["doc_id"], r["n_bytes"], sum(x["end"] - x["start"] for x in r["removed"]), bytes(r["kept"])) for r in got), key=str) == naive(rows)


def test_levels_stay_few():
    rng = np.random.default_rng(1)
    levels, seen = S.SuffixLevels(), set()
    for _ in range(60):
        batch = np.array([str(x).encode() for x in rng.integers(0, 4000, 100)], "S8")
        want = []
        for s in batch:
            want.append(s in seen)
            seen.add(s)
        assert levels.add(batch).tolist() == want
        assert len(levels.levels) <= 12


def test_empty_table(spark):
    assert S.remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
