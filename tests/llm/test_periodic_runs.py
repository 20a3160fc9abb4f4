"""Runs of repeating words against a direct search, on made-up word sequences."""

import random

import numpy as np
import pytest

from lexigraph.llm import periodic_runs as P


def naive(words, min_length=6, min_periods=4):
    """{(start, end): smallest period} of all maximal runs, by comparing words that are q apart for every q."""
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(min_length, min_periods * q):
                found.setdefault((start, i + q), q)
            i += 1
    return found


def made_up(rng, size):
    words = []
    for _ in range(rng.randrange(size)):
        unit = [f"w{rng.randrange(rng.choice([1, 2, 3, 30]))}" for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 20, 35]))]
        words += unit * rng.choice([1, 1, 2, 4, 5, 9, 20])
        words += unit[:rng.randrange(len(unit) + 1)] if rng.random() < 0.4 else []
    return words


@pytest.mark.parametrize("seed", range(150))
def test_runs_match_direct_search(seed):
    rng = random.Random(seed)
    texts = [made_up(rng, 8) for _ in range(rng.randrange(1, 5))]
    if len(texts) > 2:
        texts[-1] = texts[0]
    words, want, names = [], set(), {}
    for i, text in enumerate(texts):
        want |= {(s + len(words), e + len(words), q) for (s, e), q in naive(text).items()}
        words += [names.setdefault(w, len(names)) for w in text] + [-1 - i]
    assert {tuple(r) for r in P.find_runs(np.array(words, np.int64)).tolist()} == want


def test_long_texts_of_one_word_or_few():
    one = np.append(np.zeros(300_000, np.int64), -1)
    assert P.find_runs(one).tolist() == [[0, 300_000, 1]]
    rng = np.random.default_rng(1)
    line = np.arange(50)
    mixed = np.concatenate([*(rng.permutation(line) for _ in range(500)), *[line] * 2000, [-1]])
    start, end, period = P.find_runs(mixed)[0].tolist()
    assert (end - start >= 100_000, period) == (True, 50)


def test_documents(spark):
    texts = ["a b  c a b\tc a b c a b c d", "go go go go go go", "go go go go go", None, "", " \n", "é x é x é x é x é x é x", "a b " * 5000]
    rows = [(i, t, "x", 2) for i, t in enumerate(texts)] + [(0, texts[1], "y", 3), (None, texts[0], None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string, id int")
    got = sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in P.word_runs(table).collect()), key=lambda r: (r[0] is None, r))
    abc = ([(0, 12, 3)], "a b c d")
    assert got == [
        (0, [(0, 6, 1)], "go"), (0, *abc), (1, [(0, 6, 1)], "go"), (2, [], "go go go go go"), (3, [], ""), (4, [], ""), (5, [], ""),
        (6, [(0, 6, 1)], "é x"), (7, [(0, 10000, 2)], "a b"), (None, *abc)]
    assert P.word_runs(table.limit(0)).count() == 0


def test_digests_of_runs(spark):
    from hashlib import sha256

    from lexigraph.llm.queries import run_digests

    table = spark.createDataFrame([(1, "x x x x x x y a b a b a b a b a"), (2, "plain words")], "doc_id long, text string")
    one, two = run_digests(table).orderBy("doc_id").collect()
    hexed = lambda t: sha256(t.encode()).hexdigest()
    assert tuple(one) == (1, 2, 7, 9, 2, 4500, hexed("0,6,1\n7,9,2\n"), hexed("x y a b"))
    assert tuple(two) == (2, 0, None, None, None, None, hexed(""), hexed("plain words"))
