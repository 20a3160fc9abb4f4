"""Removal of long byte strings that occur earlier in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier
in the corpus: in a document with a smaller id, or further up in the same one.

Suffixes are compared with a family of suffix arrays of growing size.  A batch
of texts gets a suffix array of its own, is scanned side by side with the
arrays of earlier batches for long matches, and arrays of like size are merged,
so their number stays logarithmic.

To do that on many machines, every string of ``length`` bytes has an anchor:
the part of ``GRAM`` bytes in it with the smallest hash.  Equal strings have
equal anchors, so the suffixes that can match meet in one bucket, which keeps
an index family of its own.  Strings in a row share an anchor, and anchors that
occur only once need no comparison, so most of the text never leaves its place:

1. Documents form groups of a few megabytes.  Each sends its anchors' hashes to
   their buckets, which answer with those that occur more than once.
2. Each group sends the text around these anchors, each distinct piece once.
   Strings around a crowded anchor travel singly, by their own hash, so a
   phrase that is common everywhere does not fill one bucket.
3. The buckets' index families tell which strings occur earlier, and each group
   cuts its documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.text_batches import utf8

LENGTH = 100
GRAM = 40
# Text bytes of a group of documents.
GROUP_BYTES = 4 << 20
# Text bytes around anchors that a bucket holds.
BUCKET_BYTES = 3 << 20
# Strings that a suffix array starts with.
BATCH_STRINGS = 1 << 18
# Occurrences from which an anchor's strings are dealt singly.
CROWDED = 2_000
_CHUNK = 1 << 16
_ODD = 0x9E3779B97F4A7C15


def gram_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every place, built by doubling."""
    part = raw.astype(np.uint64) + np.uint64(1)
    whole, done, width = None, 0, 1
    while True:
        if size & width:
            if whole is None:
                whole, done = part, width
            else:
                whole = part[:len(part) - done] * np.uint64(pow(_ODD, done, 2 ** 64)) + whole[width:]
                done += width
        if 2 * width > size:
            break
        part = part[:-width] * np.uint64(pow(_ODD, width, 2 ** 64)) + part[width:]
        width *= 2
    whole = whole * np.uint64(0xBF58476D1CE4E5B9)
    return whole ^ (whole >> np.uint64(31))


def _chunk_anchors(raw: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor place, anchor hash) of the string from every place of a chunk."""
    hashes = gram_hashes(raw, gram)
    low = np.uint64(2 ** 20 - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - gram + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    at = (least & low).astype(np.int64)
    return at, hashes[at]


class Runs:
    """Strings of a group of texts, in runs of neighbours that share an anchor.

    Run i covers the strings from ``start[i]`` up to ``stop[i]`` (exclusive) and
    has the anchor hash ``key[i]``.  Places count bytes over the whole group.
    """

    def __init__(self, raw: np.ndarray, ends: np.ndarray, length: int, gram: int):
        starts, stops, keys = [], [], []
        for lo in range(0, len(raw) - length + 1, _CHUNK):
            at, key = _chunk_anchors(raw[lo:lo + _CHUNK + length - 1], length, gram)
            first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            starts.append(first + lo)
            stops.append(np.append(first[1:], len(at)) + lo)
            keys.append(key[first])
        start, stop, key = map(np.concatenate, (starts, stops, keys)) if starts else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
        # Strings stay within a document: a run over its end splits into the parts before and after.
        begins = np.concatenate([[0], ends[:-1]])
        first = np.searchsorted(ends, start, "right")
        last = np.searchsorted(ends, stop - 1, "right")
        parts = last - first + 1
        run = np.repeat(np.arange(len(start)), parts)
        doc = first[run] + np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts)
        start, stop = np.maximum(start[run], begins[doc]), np.minimum(stop[run], ends[doc] - length + 1)
        keep = start < stop
        self.start, self.stop, self.key, self.doc = start[keep], stop[keep], key[run][keep], doc[keep]
        self.text, self.length = raw.tobytes(), length

    def piece(self, i: int) -> bytes:
        """The text that the strings of run i cover."""
        return self.text[self.start[i]:self.stop[i] + self.length - 1]

    def copies(self) -> np.ndarray:
        """Whether an earlier run of the group covers the same text."""
        order = np.argsort(self.key, kind="stable")
        same = self.key[order][1:] == self.key[order][:-1]
        twice = np.zeros(len(order) + 1, bool)
        twice[:-1][1:] |= same
        twice[:-2][:len(same)] |= same
        out, seen = np.zeros(len(order), bool), set()
        for i in np.sort(order[twice[:-1]]).tolist():
            piece = self.piece(i)
            if piece in seen:
                out[i] = True
            else:
                seen.add(piece)
        return out


class SuffixLevels:
    """Sorted arrays of strings; each is more than twice as long as the next."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, strings: np.ndarray) -> np.ndarray:
        """Index a batch; returns which of its strings occurred before, in it or in earlier batches."""
        order = np.argsort(strings, kind="stable")
        array = strings[order]
        known = np.concatenate([[False], array[1:] == array[:-1]])
        fresh = np.flatnonzero(~known)
        heads = array[fresh]
        found = np.zeros(len(heads), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, heads), len(level) - 1)
            found |= level[at] == heads
        known[fresh] = found
        new = heads[~found]
        while self.levels and len(self.levels[-1]) <= 2 * len(new):
            new = np.sort(np.concatenate([self.levels.pop(), new]), kind="stable")
        if len(new):
            self.levels.append(new)
        out = np.empty(len(known), bool)
        out[order] = known
        return out


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every (start, size), in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _merge(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted places as runs (first, last + 1)."""
    new = np.concatenate([[True], places[1:] != places[:-1] + 1]) if len(places) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    return places[first], places[np.append(first[1:], len(places)) - 1] + 1 if len(first) else places


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def remove_repeated_strings(
    docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", gram: int = GRAM,
    group_bytes: int = GROUP_BYTES, bucket_bytes: int = BUCKET_BYTES, batch_strings: int = BATCH_STRINGS, crowded: int = CROWDED,
) -> DataFrame:
    """(id, n_bytes, removed, kept) of every document.

    ``removed`` lists the (start, end) of each stretch of removed bytes in the
    UTF-8 text, and ``kept`` holds the other bytes.  All strings are judged on
    the input, not on what is left of it.  A null text counts as empty.  Ids are
    whole numbers; a row without one comes before all others, and rows with
    equal ids follow the order of their texts.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    volume = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_groups = 1 + volume // group_bytes
    # At most length / (mean run) + 1 times the text lies around anchors, if all of it repeats.
    n_buckets = 1 + 3 * volume // bucket_bytes
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    grouped = texts.withColumn("group", F.pmod(F.xxhash64("doc"), F.lit(n_groups))).repartition(parts, "group")

    def runs_of(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, Runs]:
        table = table.sort_by([("doc", "ascending"), ("text", "ascending")]) if table.num_rows else table
        if table["doc"].null_count:
            table = pa.concat_tables([table.filter(table["doc"].is_null()), table.filter(table["doc"].is_valid())])
        raw, at = utf8(table["text"].combine_chunks() if table["text"].num_chunks != 1 else table["text"].chunk(0))
        return table, raw, at[1:], Runs(raw, at[1:], length, gram)

    def dealt(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(buckets, kind="stable")
        cuts = np.flatnonzero(np.diff(buckets[order])) + 1
        for rows in np.split(order, cuts):
            if len(rows):
                yield int(buckets[rows[0]]), rows

    def send_keys(key: tuple, table: pa.Table) -> pa.Table:
        keys, counts = np.unique(runs_of(table)[3].key, return_counts=True)
        out = [(b, keys[r].tobytes(), counts[r].astype(np.int32).tobytes()) for b, r in dealt(keys % np.uint64(n_buckets))]
        return pa.table({
            "bucket": pa.array([o[0] for o in out], pa.int64()), "group": pa.array([key[0].as_py()] * len(out), pa.int64()),
            "keys": pa.array([o[1] for o in out], pa.binary()), "counts": pa.array([o[2] for o in out], pa.binary())})

    def answer_keys(table: pa.Table) -> pa.Table:
        keys, counts = _joined(table["keys"], np.uint64), _joined(table["counts"], np.int32)
        distinct, place = np.unique(keys, return_inverse=True)
        total = np.bincount(place, counts)[place]
        ends = np.cumsum([len(k) // 8 for k in table["keys"].to_pylist()])
        pick = lambda wanted: [keys[a:b][wanted[a:b]].tobytes() for a, b in zip([0, *ends[:-1]], ends)]
        return pa.table({
            "group": table["group"], "repeated": pa.array(pick((total > 1) & (total <= crowded)), pa.binary()),
            "crowded": pa.array(pick(total > crowded), pa.binary())})

    def send_pieces(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table, raw, _, runs = runs_of(table)
        original = ~runs.copies()
        some = np.flatnonzero(original & np.isin(runs.key, _joined(answers["repeated"], np.uint64)))
        common = np.flatnonzero(original & np.isin(runs.key, _joined(answers["crowded"], np.uint64)))
        single = _ranges(runs.start[common], (runs.stop - runs.start)[common])
        start = np.concatenate([runs.start[some], single])
        count = np.concatenate([(runs.stop - runs.start)[some], np.ones(len(single), np.int64)])
        own = np.repeat(runs.doc[common], (runs.stop - runs.start)[common])
        doc = table["doc"].fill_null(-2 ** 63).to_numpy()[np.concatenate([runs.doc[some], own])]
        whole = np.array([hash_of(runs.text[p:p + length]) for p in single.tolist()], np.uint64)
        out = []
        for bucket, rows in dealt(np.concatenate([runs.key[some], whole]) % np.uint64(n_buckets)):
            text = raw[_ranges(start[rows], count[rows] + length - 1)]
            out.append((bucket, doc[rows].tobytes(), start[rows].tobytes(), count[rows].tobytes(), text.tobytes()))
        columns = [pa.array([o[i] for o in out], pa.binary()) for i in range(1, 5)]
        return pa.table([pa.array([o[0] for o in out], pa.int64()), pa.array([key[0].as_py()] * len(out), pa.int64()), *columns],
                        names=["bucket", "group", "docs", "starts", "counts", "text"])

    def find_earlier(table: pa.Table) -> pa.Table:
        doc, start, count = (_joined(table[c], np.int64) for c in ("docs", "starts", "counts"))
        text = _joined(table["text"], np.uint8)
        group = np.repeat(table["group"].to_numpy(), [len(d) // 8 for d in table["docs"].to_pylist()])
        offset = np.cumsum(count + length - 1) - (count + length - 1)
        order = np.lexsort((start, doc))
        strings = np.lib.stride_tricks.sliding_window_view(text, length)
        levels, found = SuffixLevels(), []
        batches = np.cumsum(count[order]) // batch_strings
        for rows in np.split(order, np.flatnonzero(np.diff(batches)) + 1):
            batch = np.ascontiguousarray(strings[_ranges(offset[rows], count[rows])]).view(f"S{length}").ravel()
            known = levels.add(batch)
            found.append((np.repeat(group[rows], count[rows])[known], _ranges(start[rows], count[rows])[known]))
        group, place = map(np.concatenate, zip(*found))
        out = [(g, *map(np.ndarray.tobytes, _merge(np.sort(place[r])))) for g, r in dealt(group)]
        return pa.table({"group": pa.array([o[0] for o in out], pa.int64()), "first": pa.array([o[1] for o in out], pa.binary()),
                         "last": pa.array([o[2] for o in out], pa.binary())})

    def cut(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        table, raw, ends, runs = runs_of(table)
        copies = runs.copies()
        change = np.zeros(len(raw) + 1, np.int32)
        for first, last in ((_joined(known["first"], np.int64), _joined(known["last"], np.int64)), (runs.start[copies], runs.stop[copies])):
            np.add.at(change, first, 1)
            np.add.at(change, last + length - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        begins = np.concatenate([[0], ends[:-1]])
        removed, kept = [], []
        for a, b in zip(begins, ends):
            places = np.flatnonzero(gone[a:b])
            removed.append([{"start": int(s), "end": int(e)} for s, e in zip(*_merge(places))] if len(places) else [])
            kept.append(raw[a:b][~gone[a:b]].tobytes())
        return pa.table({"id": table["doc"], "n_bytes": pa.array(ends - begins, pa.int64()),
                         "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), "kept": pa.array(kept, pa.binary())})

    keys = grouped.groupBy("group").applyInArrow(send_keys, "bucket long, group long, keys binary, counts binary")
    answers = keys.groupBy("bucket").applyInArrow(answer_keys, "group long, repeated binary, crowded binary")
    pieces = grouped.groupBy("group").cogroup(answers.repartition(parts, "group").groupBy("group")).applyInArrow(
        send_pieces, "bucket long, group long, docs binary, starts binary, counts binary, text binary")
    earlier = pieces.groupBy("bucket").applyInArrow(find_earlier, "group long, first binary, last binary")
    result = grouped.groupBy("group").cogroup(earlier.repartition(parts, "group").groupBy("group")).applyInArrow(
        cut, "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
    return result.withColumnRenamed("id", id_col)


def hash_of(string: bytes) -> int:
    """64 bits of a string's BLAKE2 digest."""
    return int.from_bytes(hashlib.blake2b(string, digest_size=8).digest())
