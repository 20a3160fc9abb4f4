"""Near-duplicate documents by SimHash, found with covering hash tables.

Every document gets a 64-bit fingerprint: the bitwise majority of the hashes
of its word shingles.  Two documents are linked when their fingerprints differ
in at most ``radius`` bits, and the result names each document's connected
group.

The candidate search is exact.  Bit i carries a non-zero vector v(i) of
``radius + 1`` bits, and there is one table for each non-zero vector a, whose
key keeps the bits with <a, v(i)> = 1.  For any ``radius`` differing bits some
a is orthogonal to all their vectors, so two fingerprints within the radius
agree on the whole key of that table.

A crowded bucket (texts that differ in a few words share most bits) is split
again: the bits outside its key fall into ``radius + 4`` blocks, and every
choice of four blocks gives a sub-bucket.  Two fingerprints within the radius
agree on at least four blocks, and a sub-bucket can't hold more than
2^(bits of ``radius`` blocks) fingerprints, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.text_batches import slices
from lexigraph.operators.graph import connected_components
from lexigraph.runtime import cut_lineage

SEED = 42
BITS = 64
# Fingerprints of a bucket that are compared directly; fuller buckets are split.
CROWDED = 512
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str | None, width: int) -> bytes:
    """Big-endian XXH64 digests of the text's word shingles, repeats included.

    A-Z are lower-cased, words end at ASCII white space, and a text with fewer
    words than ``width`` is one shingle.  No words: no digests.
    """
    words = (text or "").encode().lower().split()
    if len(words) > width:
        grams = map(b" ".join, zip(*(words[i:] for i in range(width))))
    else:
        grams = [b" ".join(words)] if words else []
    return b"".join(map(xxhash.xxh64_digest, grams, repeat(SEED)))


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One fingerprint per run of ``sizes[i]`` hashes: a bit is set if over half of them set it.

    Eight counters share a 64-bit lane, so runs are summed in parts of 255.
    """
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    n = sizes[full]
    parts = -(-n // 255)
    owner = np.repeat(np.arange(len(n)), parts)
    first_part = np.cumsum(parts) - parts
    starts = (np.cumsum(n) - n)[owner] + 255 * (np.arange(len(owner)) - first_part[owner])
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        for byte in range(8):
            ones = np.add.reduceat(((lanes >> np.uint64(8 * byte)) & np.uint64(255)).astype(np.int64), first_part)
            out[full] |= (2 * ones > n).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprints(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every document; the fingerprint is the unsigned value's signed twin.

    A null text counts as empty and gets fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            digests = [shingle_hashes(t, width) for t in part.column("text").to_pylist()]
            sizes = np.array([len(d) // 8 for d in digests], np.int64)
            found = majority_bits(np.frombuffer(b"".join(digests), ">u8").astype(np.uint64), sizes)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that fingerprints within ``radius`` bits agree under at least one."""
    vectors = range(1, 2 ** (radius + 1))
    return [
        sum(1 << i for i in range(BITS) if (a & vectors[i % len(vectors)]).bit_count() % 2)
        for a in vectors
    ]


def block_masks(free: int, radius: int) -> list[int]:
    """Masks of four of the ``radius + 4`` blocks that the set bits of ``free`` are dealt to."""
    bits = [i for i in range(BITS) if free >> i & 1]
    blocks = [sum(1 << i for i in bits[k::radius + 4]) for k in range(radius + 4)]
    return [sum(chosen) for chosen in combinations(blocks, 4)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _links_of_bucket(codes: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """A spanning star for every group of linked fingerprints of one bucket, the same for the same sorted codes."""
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= radius
    label = np.arange(len(codes))
    while True:
        least = np.where(near, label[None, :], len(codes)).min(axis=1)
        least = least[least]
        if (least == label).all():
            break
        label = least
    for i in np.flatnonzero(label != np.arange(len(codes))):
        yield int(codes[i]), int(codes[label[i]])


def linked_fingerprints(codes: DataFrame, radius: int) -> DataFrame:
    """(src, dst): links that connect all fingerprints within ``radius`` bits of each other.

    ``codes`` has distinct ``fingerprint`` values.  Each bucket contributes a
    spanning forest of its links, never all its pairs.
    """
    masks = covering_masks(radius)
    keys = F.explode(F.array(*(
        F.struct(F.lit(t).alias("tab"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for t, m in enumerate(masks)
    )))
    rows = codes.select("fingerprint", keys.alias("k")).select("fingerprint", "k.tab", "k.key")
    shared = rows.groupBy("tab", "key").count().where("count > 1")
    held = rows.join(shared, ["tab", "key"])

    whole = F.array(F.struct(F.lit(-1).alias("sub"), F.lit(0).cast("long").alias("rest")))
    pieces = F.lit(None)
    for t, m in enumerate(masks):
        choices = F.array(*(
            F.struct(F.lit(i).alias("sub"), F.col("fingerprint").bitwiseAND(F.lit(_signed(b))).alias("rest"))
            for i, b in enumerate(block_masks(~m & (2 ** BITS - 1), radius))
        ))
        pieces = F.when(F.col("tab") == t, choices).otherwise(pieces)
    buckets = (
        held.withColumn("s", F.explode(F.when(F.col("count") > CROWDED, pieces).otherwise(whole)))
        .groupBy("tab", "key", "s.sub", "s.rest").agg(F.array_sort(F.collect_list("fingerprint")).alias("codes"))
        .where(F.size("codes") > 1).select("codes")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                pair for codes in batch.column("codes")
                for pair in _links_of_bucket(codes.values.to_numpy(zero_copy_only=False), radius)
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["src", "dst"]
            )

    return buckets.mapInArrow(run, "src long, dst long").distinct()


def near_duplicate_groups(
    docs: DataFrame, width: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``radius`` differing bits, the document's own included.  Equal
    fingerprints collapse before the search, so a large group of copies costs
    one row there.  Documents without words share fingerprint zero and are
    linked like any others; a row without an id keeps a null id and joins its
    group.  An empty table gives an empty result.  Other columns are ignored.
    """
    marked = cut_lineage(fingerprints(docs, width, id_col, text_col))
    codes = cut_lineage(marked.groupBy("fingerprint").agg(F.min(id_col).alias("least_id")))
    links = cut_lineage(linked_fingerprints(codes, radius))
    groups = connected_components(links)
    placed = codes.join(groups, codes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    classes = cut_lineage(placed.join(least, "component").select("fingerprint", "component_id"))
    return marked.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")
