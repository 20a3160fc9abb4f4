"""Fingerprints and groups against a brute-force version on made-up texts."""

import random
import re

import numpy as np
import pytest
import xxhash

from lexigraph.llm import simhash_dedup as S


def naive_fingerprint(text, width=3):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    grams = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def naive_groups(codes, radius=2):
    """codes: {id: fingerprint}; the smallest id reachable from each."""
    group = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= radius and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_masks_cover_every_difference():
    for radius in (1, 2, 3):
        masks = S.covering_masks(radius)
        rng = random.Random(radius)
        for _ in range(3000):
            diff = sum(1 << b for b in rng.sample(range(64), radius))
            hit = [m for m in masks if m & diff == 0]
            assert hit
            free = ~hit[0] & (2 ** 64 - 1)
            assert any(b & diff == 0 for b in S.block_masks(free, radius))


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(vocab, k=rng.choice([5, 60, 400]))) for _ in range(25)]
    texts = []
    for t in base:
        texts.append(t)
        for _ in range(4):
            w = t.split()
            w[rng.randrange(len(w))] = "changed"
            texts.append(" ".join(w))
    texts += ["", None, " \t\n", "One", "one", "a b", "Été  x Y", "x " * 5000, "x " * 5000, base[0], base[0]]
    rows = [(1000 - i, t, "s", 7) for i, t in enumerate(texts)]
    got = S.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, component string, fingerprint int")).collect()
    codes = {i: naive_fingerprint(t) for i, t, *_ in rows}
    assert {r["doc_id"]: r["fingerprint"] & (2 ** 64 - 1) for r in got} == codes
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in got} == naive_groups(codes)


@pytest.mark.parametrize("crowded", [512, 3])
def test_crowded_buckets_lose_no_link(spark, monkeypatch, crowded):
    monkeypatch.setattr(S, "CROWDED", crowded)
    rng = np.random.default_rng(3)
    centre = int(rng.integers(0, 2 ** 63))
    codes = {centre}
    for _ in range(250):
        codes.add(centre ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 7), replace=False)))
    codes = sorted(codes)
    links = S.linked_fingerprints(spark.createDataFrame([(c,) for c in codes], "fingerprint long"), 2).collect()
    assert all((a ^ b) != 0 for a, b in links)
    root = {c: c for c in codes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[find(a)] = find(b)
    got = {}
    for c in codes:
        got.setdefault(find(c), set()).add(c)
    want = naive_groups({c: c for c in codes})
    expected = {}
    for c, g in want.items():
        expected.setdefault(g, set()).add(c)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, expected.values()))


def test_links_do_not_depend_on_the_order_of_rows(spark):
    rng = np.random.default_rng(4)
    centre = int(rng.integers(0, 2 ** 62))
    codes = sorted({centre ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5), replace=False)) for _ in range(400)})
    found = set()
    for seed in range(4):
        order = [int(c) for c in np.random.default_rng(seed).permutation(codes)]
        rows = spark.createDataFrame([(c,) for c in order], "fingerprint long").repartition(seed + 1)
        found.add(frozenset(map(tuple, S.linked_fingerprints(rows, 2).collect())))
    assert len(found) == 1


def test_empty_table(spark):
    assert S.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
