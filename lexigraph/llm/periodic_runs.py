"""Passages in which the same words repeat over and over, found on compressed texts.

A run is a stretch of words with a period: words that far apart are equal.
Texts are compressed first.  Pairs of neighbouring words that recur become
rules, then pairs of rules, most frequent first, until no pair recurs.  A run
crosses the seam between the two halves of the smallest rule that holds it, or
a seam that no rule covers.  So each rule's seam is searched once, what is
found there counts for all places where the rule was used, and stretches that
lie inside a longer one of the same period are dropped at the end.

A run of four or more periods that crosses a seam has two equal periods next
to each other on one side of it.  Candidates for these come from equal hashes
of 1, 2, 4, 8... words; every run is then measured on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.text_batches import slices

# Shortest run in words, and fewest repetitions of its period.
MIN_LENGTH = 6
MIN_PERIODS = 4

# Up to this gram length, periods are tried one by one; beyond it, equal grams are looked up in an index.
_TRIED = 8


class Seams(NamedTuple):
    """Places between two words, each with the stretch [lo, hi) in which runs across it are searched."""

    at: np.ndarray
    lo: np.ndarray
    hi: np.ndarray


class Grammar(NamedTuple):
    """Rules of a compressed word sequence: their seams where first used, all uses, and seams outside rules."""

    seams: Seams
    used_rule: np.ndarray
    used_at: np.ndarray
    top: np.ndarray


def compress(words: np.ndarray) -> Grammar:
    """Replace recurring pairs of neighbours by rules, many pairs at a time.

    In each round a pair is replaced where it is more frequent than both pairs
    that overlap it, so the most frequent pair goes first everywhere.
    """
    symbols, starts = words.astype(np.int64), np.arange(len(words) + 1)
    symbols = symbols - symbols.min(initial=0)
    fresh = int(symbols.max(initial=0)) + 1
    known_keys, known_rules = np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, lo, hi, used_rule, used_at, n_rules = [], [], [], [], [], 0
    alive = np.ones(max(len(symbols) - 1, 0), bool)
    while alive.any():
        spots = np.flatnonzero(alive)
        keys, kind, count = np.unique(symbols[spots] << 32 | symbols[spots + 1], return_inverse=True, return_counts=True)
        rank = np.full(len(symbols) + 1, -1)  # place i holds the pair that begins at symbol i - 1
        again = count[kind] > 1
        rank[spots[again] + 1] = (count * len(keys) + np.arange(len(keys)))[kind[again]]
        # Overlapping uses of one pair (x x x x) form a stretch, in which every other place is replaced.
        first = np.flatnonzero(np.diff(rank, prepend=-2))
        best = rank[first]
        wins = (best > np.append(-1, best[:-1])) & (best > np.append(best[1:], -1))
        sizes = np.diff(np.append(first, len(rank)))
        offset = np.arange(len(rank)) - np.repeat(first, sizes)
        chosen = np.flatnonzero(np.repeat(wins, sizes) & (offset % 2 == 0)) - 1
        if not len(chosen):
            break
        pair = symbols[chosen] << 32 | symbols[chosen + 1]
        new, where = np.unique(pair, return_index=True)
        slot = np.searchsorted(known_keys, new)
        unknown = np.append(known_keys, -1)[slot] != new
        new, where, slot = new[unknown], where[unknown], slot[unknown]
        known_keys, known_rules = np.insert(known_keys, slot, new), np.insert(known_rules, slot, n_rules + np.arange(len(new)))
        rule = known_rules[np.searchsorted(known_keys, pair)]
        n_rules += len(new)
        at.append(starts[chosen[where] + 1])
        lo.append(starts[chosen[where]])
        hi.append(starts[chosen[where] + 2])
        used_rule.append(rule)
        used_at.append(starts[chosen])

        symbols[chosen] = fresh + rule
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[chosen] = True
        recurs = np.append(rank[1:-1] >= 0, False)
        symbols, changed, recurs = symbols[keep], changed[keep], recurs[keep]
        starts = np.append(starts[:-1][keep], starts[-1])
        # Pairs of old symbols only get rarer, so those that did not recur never will.
        alive = (recurs | changed)[:-1] | changed[1:]
    join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    return Grammar(Seams(join(at), join(lo), join(hi)), join(used_rule), join(used_at), starts[1:-1])


def _common(words: np.ndarray, x: np.ndarray, y: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from places x and y on, going by ``step`` (1 or -1), ``limit`` at most."""
    n, live = np.zeros(len(x), np.int64), np.flatnonzero(limit > 0)
    for k in range(32):
        live = live[words[x[live] + step * k] == words[y[live] + step * k]]
        n[live] = k + 1
        live = live[limit[live] > k + 1]
        if not len(live):
            return n
    for i in live:
        size = 64
        while n[i] < limit[i]:
            size = min(2 * size, limit[i] - n[i])
            span = np.arange(n[i], n[i] + size) * step
            differ = words[x[i] + span] != words[y[i] + span]
            if differ.any():
                n[i] += differ.argmax()
                break
            n[i] += size
    return n


class _GramIndex:
    """Places of equal grams, as sorted keys of (gram, place)."""

    def __init__(self, grams: np.ndarray, places: np.ndarray):
        self.size = len(grams) + 1
        _, kind, count = np.unique(grams[places], return_inverse=True, return_counts=True)
        again = count[kind] > 1
        self.kind = np.full(len(grams), -1)
        self.kind[places[again]] = kind[again]
        self.keys = np.sort(kind[again] * self.size + places[again])

    def within(self, anchors: np.ndarray, near: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the anchor, place) of every equal gram in [near, far) for each anchor."""
        base = self.kind[anchors] * self.size
        begin = np.searchsorted(self.keys, base + np.clip(near, 0, self.size - 1))
        end = np.searchsorted(self.keys, base + np.clip(far, 0, self.size - 1))
        n = np.where(self.kind[anchors] < 0, 0, np.maximum(end - begin, 0))
        which = np.repeat(np.arange(len(anchors)), n)
        return which, self.keys[begin[which] + np.arange(len(which)) - (np.cumsum(n) - n)[which]] % self.size


def runs_across(words: np.ndarray, seams: Seams, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Rows (seam, start, end, period) of all long enough runs that cross a seam, as far as its stretch goes.

    A period can come with its multiples.  ``min_periods`` must be 4 or more.
    """
    at, lo, hi = seams
    done = {1: at.copy(), -1: at.copy()}  # how far the runs found so far reach from each seam
    grams = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    places, found, w = np.arange(len(words)), [np.zeros((0, 4), np.int64)], 1
    while True:
        room = np.flatnonzero(hi - lo >= max(min_length, min_periods * w))
        if not len(room) or not len(places):
            break
        index = _GramIndex(grams, places) if w > _TRIED else None
        for side in (1, -1):
            edge = hi if side == 1 else lo
            open_ = room[(np.abs(edge - at)[room] >= 2 * w) & (np.abs(done[side] - at)[room] < 4 * w - 2)]
            anchor = at[open_] if side == 1 else at[open_] - w
            if index is None:
                tried = []
                for q in range(w, 2 * w):
                    fits = np.flatnonzero(np.abs(edge - at)[open_] >= 2 * q)
                    fits = fits[grams[anchor[fits]] == grams[anchor[fits] + side * q]]
                    tried.append(np.stack([open_[fits], np.full(len(fits), q)]))
                seam, period = np.concatenate(tried, axis=1)
            else:
                near, far = (anchor + w, anchor + 2 * w) if side == 1 else (anchor - 2 * w + 1, anchor - w + 1)
                which, place = index.within(anchor, near, far)
                seam, period = open_[which], np.abs(place - anchor[which])
            # The first of two equal periods beside the seam, given by its grams at both ends.
            inside = (np.abs(edge - at)[seam] >= 2 * period) & (np.abs(done[side] - at)[seam] < 2 * period)
            seam, period = seam[inside], period[inside]
            other = at[seam] + (period - w if side == 1 else -period)
            equal = grams[other] == grams[other + side * period]
            seam, period = seam[equal], period[equal]
            base = at[seam] - (0 if side == 1 else period)
            end = base + period + _common(words, base, base + period, hi[seam] - base - period, 1)
            start = base - _common(words, base - 1, base + period - 1, base - lo[seam], -1)
            if side == 1:
                np.maximum.at(done[1], seam, end)
            else:
                np.minimum.at(done[-1], seam, start)
            long = (start < at[seam]) & (end > at[seam]) & (end - start >= np.maximum(min_length, min_periods * period))
            found.append(np.stack([seam, start, end, period], axis=1)[long])
        if index is not None:
            places = places[index.kind[places] >= 0]
        places = places[places + 2 * w <= len(words)]
        grams = (grams[:-w] ^ grams[:-w] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + grams[w:] if len(grams) > w else grams[:0]
        w *= 2
    return np.concatenate(found)


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Rows (start, end, period) of all maximal runs, by start, then period.

    ``words`` are numbers below 2**31.  Texts are put one after another, each
    followed by a number that occurs nowhere else.
    """
    grammar = compress(words)
    of_rules = runs_across(words, grammar.seams, min_length, min_periods)
    breaks = np.flatnonzero(words < 0)
    text = np.searchsorted(breaks, grammar.top)
    lo, hi = np.append(-1, breaks)[text] + 1, np.append(breaks, len(words))[text]
    inner = (grammar.top > lo) & (grammar.top < hi)
    of_top = runs_across(words, Seams(grammar.top[inner], lo[inner], hi[inner]), min_length, min_periods)

    order = np.argsort(grammar.used_rule, kind="stable")
    rules, places = grammar.used_rule[order], grammar.used_at[order]
    begin, end = (np.searchsorted(rules, of_rules[:, 0], side) for side in ("left", "right"))
    which = np.repeat(np.arange(len(of_rules)), end - begin)
    shift = places[begin[which] + np.arange(len(which)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin)] - grammar.seams.lo[of_rules[which, 0]]
    moved = of_rules[which, 1:] + shift[:, None] * [1, 1, 0]
    return _maximal(np.concatenate([moved, of_top[:, 1:]]), len(words) + 1)


def _maximal(runs: np.ndarray, size: int) -> np.ndarray:
    """Drop stretches inside a longer one of the same period, and multiples of a run's smallest period."""
    start, end, period = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))].T
    reach = np.maximum.accumulate(end + period * size)
    longest = np.append(True, (end + period * size)[1:] > reach[:-1])[:len(end)]
    runs = np.stack([start, end, period], axis=1)[longest]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def word_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) of every document.

    Words are separated by ASCII white space and numbered from 0.  ``runs``
    lists (start, length, period) by start, then period, where ``period`` is a
    run's smallest one.  ``collapsed`` has the words that are left when each
    run keeps its first period only, joined by single spaces.  A null text
    counts as empty and gives no runs and an empty text.  Each row gets its own
    result, whatever its id; other columns are ignored.
    """
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = [(t or "").encode().split() for t in part.column("text").to_pylist()]
            numbers: dict[bytes, int] = {}
            sizes = np.array([len(t) + 1 for t in texts])
            ends = np.cumsum(sizes)
            words = np.fromiter(
                (n for i, t in enumerate(texts) for n in (*(numbers.setdefault(w, len(numbers)) for w in t), -1 - i)), np.int64, int(ends[-1]))
            found = find_runs(words, min_length, min_periods)
            owner = np.searchsorted(ends, found[:, 0], "right")
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, found[:, 0] + found[:, 2], 1)
            np.add.at(dropped, found[:, 1], -1)
            kept = np.cumsum(dropped) == 0
            collapsed = []
            for text, begin, end in zip(texts, ends - sizes, ends - 1):
                keep = kept[begin:end]
                collapsed.append(b" ".join(text if keep.all() else [text[i] for i in np.flatnonzero(keep)]).decode())
            fields = [found[:, 0] - (ends - sizes)[owner], found[:, 1] - found[:, 0], found[:, 2]]
            offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
            runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(f, pa.int64()) for f in fields], fields=list(runs_type.value_type)))
            yield pa.RecordBatch.from_arrays([part.column("id"), runs, pa.array(collapsed, pa.string())], ["id", "runs", "collapsed"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(run, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)
