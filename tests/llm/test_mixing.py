"""Mixing keeps every row and stays within one block of the target."""

from collections import Counter
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from lexigraph.llm import mixing as M


@settings(deadline=None, max_examples=60)
@given(st.lists(st.floats(0.001, 100), min_size=1, max_size=12))
def test_deviation_is_below_one_block(weights):
    given_weights = {str(i): Fraction(w) for i, w in enumerate(weights)}
    total = sum(given_weights.values())
    slots = M.period_slots(given_weights, 500)
    served = Counter()
    for t, (source, k, slot) in enumerate(slots, 1):
        assert slot == t - 1 and k == served[source]
        served[source] += 1
        assert t > 500 or all(abs(served[s] - t * w / total) < 1 for s, w in given_weights.items())
    assert served.keys() == given_weights.keys()


def test_many_sources_leave_a_large_weight_whole(spark):
    rows = [(i, "large", 100) for i in range(900)] + [(1000 + i, f"s{i}", 100) for i in range(300)]
    weights = {"large": 0.3} | {f"s{i}": 0.7 / 300 for i in range(300)}
    df = spark.createDataFrame(rows, "doc_id long, source string, n_chars int")
    got = M.in_mixed_order(M.interleave(df, weights, block_size=100, period=10)).collect()
    assert len(got) == len(rows)
    large = 0
    for t, row in enumerate(got[:400], 1):
        large += row["source"] == "large"
        assert abs(large - 0.3 * t) < 1.001


def test_rows_are_kept_and_shares_hold(spark, monkeypatch):
    monkeypatch.setattr(M, "GROUP_DOCS", 50)
    rows = [(i, "hot" if i % 3 else "cold", 10, "x") for i in range(1500)]
    df = spark.createDataFrame(rows, "doc_id long, source string, n_chars int, mix_slot string")
    got = M.in_mixed_order(M.interleave(df, {"hot": 1, "cold": 1}, block_size=100, period=10)).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(1500))
    assert [r["mix_slot"] for r in got] == sorted(r["mix_slot"] for r in got)
    half = Counter(r["source"] for r in got[:900])
    assert abs(half["hot"] - half["cold"]) <= 10
    again = M.in_mixed_order(M.interleave(df.repartition(7), {"hot": 1, "cold": 1}, block_size=100, period=10)).collect()
    assert got == again


def test_large_corpora_have_larger_blocks(spark, monkeypatch):
    monkeypatch.setattr(M, "MOST_BLOCKS", 20)
    df = spark.createDataFrame([(i, "ab"[i % 2], 10) for i in range(400)], "doc_id long, source string, n_chars int")
    got = M.in_mixed_order(M.interleave(df, {"a": 1, "b": 1}, block_size=10, period=4)).collect()
    assert len({r["mix_slot"] for r in got}) == 20 and len(got) == 400
    ahead = 0
    for r in got:
        ahead += 10 if r["source"] == "a" else -10
        assert abs(ahead) <= 200


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (None, "a", 5), (2, "a", -4), (3, "b", 10 ** 9), (4, "b", 1), (5, "", 3)]
    df = spark.createDataFrame(rows, "doc_id long, source string, n_chars long")
    got = M.interleave(df, {"a": 1, "": 2, "absent": 5}).collect()
    assert sorted(map(str, (r[:3] for r in got))) == sorted(map(str, rows))
    assert all((r["mix_slot"] is None) == (r["source"] == "b") for r in got)
    assert M.interleave(df.limit(0)).count() == 0
