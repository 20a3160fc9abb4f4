"""Repeated lines and sentences against a plain scan in document order."""

import random

import pytest

from lexigraph.llm import line_dedup as L


def naive(rows, min_bytes):
    """{(id, text): set of removed code points}, from whole unit texts compared one by one."""
    seen, out = {}, {}
    for i, text in sorted(set(rows), key=lambda r: r[0]):
        gone = set()
        for start, end, key in L.text_units(text or "", min_bytes):
            doc, first_end = seen.setdefault(key, ((i, text, start), end))
            if doc != (i, text, start):
                gone |= set(range(max(start, first_end) if doc[:2] == (i, text) else start, end))
        out[i, text] = gone
    return out


@pytest.mark.parametrize("min_bytes", [1, 30, 100])
def test_matches_plain_scan(spark, min_bytes):
    rng = random.Random(2)
    lines = [f"Line  {i} é of a shared text. And {i % 7} more!" for i in range(40)] + ["short one", "", "  ", "LINE 1 é of a shared text.", "Ha! Ha! Ha! Ha!"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 12)))) for i in range(80)] + [(99, None), (98, "")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, removed string, digest int")
    got = L.without_repeated_lines(df, min_bytes).join(df.select("doc_id", df["text"].alias("before")), "doc_id").collect()
    want = naive(rows, min_bytes)
    assert len(got) == len(rows)
    for r in got:
        places = [(s["start"], s["end"]) for s in r["removed"]]
        assert all(a[1] <= b[0] for a, b in zip(places, places[1:]))
        full = r["before"] or ""
        letters = lambda points: {p for p in points if not full[p].isspace()}
        gone = letters({p for a, b in places for p in range(a, b)})
        assert gone == letters(want[r["doc_id"], r["before"]])
        assert "".join((r["text"] or "").split()) == "".join(c for p, c in enumerate(full) if p not in gone and not c.isspace())
        assert (r["text"] is None) == (r["before"] is None)


PASSAGE = "The river runs past seven old mills. Every mill has a wheel of oak, and each wheel turns with the water. Nobody knows who built them."


def _texts(spark, rows):
    return [(r["doc_id"], r["text"]) for r in L.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "text").collect()]


def test_passages_in_mid_line_go_and_chance_repeats_stay(spark):
    short = "All rights reserved"
    rows = [(1, f"{short}\n{PASSAGE}"), (2, f"{short}\nSomething else comes first. {PASSAGE} This comes last.\nEnd"), (3, f"{short}\nNo copy here.")]
    assert _texts(spark, rows) == [rows[0], (2, f"{short}\nSomething else comes first. This comes last.\nEnd"), rows[2]]


def test_unspaced_scripts_count_by_bytes(spark):
    line = "版权所有未经许可不得转载本站全部内容包括文字图片以及其他任何形式的资料"
    assert _texts(spark, [(1, f"{line}\n一"), (2, f"{line}\n二")]) == [(1, f"{line}\n一"), (2, "二")]


def test_shared_ids_missing_ids_and_empty_table(spark):
    other = "keep this sentence whole please"
    rows = [(7, f"{PASSAGE}\none"), (7, f"{other}\n{PASSAGE}\ntwo"), (8, other), (8, other), (None, PASSAGE), (None, other)]
    got = _texts(spark, rows)
    assert got[:2] == [(None, ""), (None, other)] and got[4:] == [(8, other)] * 2
    # One of the two documents with id 7 keeps the passage, and neither loses anything else.
    assert sorted(t.replace(PASSAGE + "\n", "") for _, t in got[2:4]) == sorted(["one", f"{other}\ntwo"])
    assert sum(PASSAGE in t for _, t in got[2:4]) == 1
    assert L.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
