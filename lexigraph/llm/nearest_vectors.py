"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: signs after learned rotations.  A code is split
into substrings of 8 bits, each with an index from value to rows.  Codes within
r bits of each other agree within r // m bits in at least one of m substrings,
so looking up all near values of every substring finds each code within the
radius.  The found rows are then ranked by their exact inner product.

Rotations and radius are learned from a bounded sample; every row is indexed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.vector_blocks import best_per_query, top, usable_vectors

# Rows that rotations and radius are learned from, at most (give or take the spread of a hash).
SAMPLE_ROWS = 10_000
# Bits of a code, in multiples of the vector length.
CODE_BITS = 256
# Share of true neighbours in the sample that the radius must take in.
COVERAGE = 0.98
_NEAR_BYTES = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


@dataclass
class CodeModel:
    """Centre, rotations (one matrix, a column a bit) and search radius of binary codes."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Packed codes, one row of bytes a vector."""
        size = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.packbits((vectors / size - self.centre) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, k: int, bits: int = CODE_BITS, seed: int = 7) -> CodeModel:
    """Fit rotations by iterative quantisation, and the radius that takes in true neighbours.

    Each rotation starts at random and is turned, a few times, to bring the
    vectors close to the corners of a cube.
    """
    rng = np.random.default_rng(seed)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centre = unit.mean(axis=0)
    moved, width = unit - centre, sample.shape[1]
    turns = []
    for _ in range(-(-max(bits, width) // width)):
        turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(10):
            left, _, right = np.linalg.svd(moved.T @ np.sign(moved @ turn))
            turn = left @ right
        turns.append(turn)
    model = CodeModel(centre, np.hstack(turns), 0)
    asked = rng.choice(len(sample), min(300, len(sample)), replace=False)
    codes = model.codes(sample)
    apart = []
    for i in asked:
        score = sample @ sample[i]
        score[i] = -np.inf
        near = np.argsort(-score)[:min(k, len(sample) - 1)]
        apart.append(np.bitwise_count(codes[near] ^ codes[i]).sum(axis=1))
    apart = np.concatenate(apart) if apart else np.zeros(0)
    model.radius = int(np.quantile(apart, COVERAGE)) + 1 if len(apart) else model.rotation.shape[1]
    return model


class SubstringIndex:
    """For each 8-bit substring and value, the set of rows with a near value, as a bitmap."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        within = _NEAR_BYTES <= radius // codes.shape[1]
        self.near = np.stack([np.packbits(within[:, codes[:, j]], axis=1) for j in range(codes.shape[1])])

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """Rows whose code is at most ``radius`` bits from ``code``."""
        hit = np.bitwise_or.reduce(self.near[np.arange(len(code)), code], axis=0)
        rows = np.flatnonzero(np.unpackbits(hit, count=len(self.codes)))
        apart = np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int64)
        return rows[apart <= self.radius]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", sample: int = SAMPLE_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found, by largest inner product.

    Both tables have an id and a vector; a row is never its own neighbour.
    Vectors that are null, empty, zero, or hold a null or non-finite component
    take no part.  Ties go to the smaller id.  Where a radius finds fewer than
    ``k`` rows in a shard, all rows of the shard are ranked.  Ids are unique.
    """
    def filled(table: DataFrame) -> DataFrame:
        return usable_vectors(table, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))

    base, asked = filled(vectors), filled(queries)
    share = min(1.0, sample / max(1, vectors.count()))
    picked = base.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_000)) < round(share * 1_000_000)).toPandas()
    models = {}
    for length, rows in picked.groupby(picked["vector"].map(len)):
        if len(rows) > k:
            models[length] = learn_codes(np.stack(rows.sort_values("id")["vector"]), k)
    model_of = vectors.sparkSession.sparkContext.broadcast(models)

    def search(ids, rows, query_ids, wanted, k):
        model = model_of.value.get(rows.shape[1])
        index = model and SubstringIndex(model.codes(rows), model.radius)
        codes = model and model.codes(wanted)
        out = []
        for i, query in enumerate(wanted):
            found = index.within_radius(codes[i]) if model else np.arange(len(ids))
            if len(found) <= k:
                found = np.arange(len(ids))
            found = found[ids[found] != query_ids[i]]
            score = (rows[found] * query).sum(axis=1)
            best = top(score, ids[found], k)
            out.append((np.full(len(best), i), found[best], score[best]))
        return tuple(map(np.concatenate, zip(*out)))

    return best_per_query(base, asked, search, k, "double")
