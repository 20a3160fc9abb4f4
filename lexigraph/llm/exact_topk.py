"""Exact highest inner products by block-at-a-time pruning.

Components of a vector are its terms, with whole-number weights.  Rows form
blocks in id order, and each block keeps the largest and smallest weight of
every term.  For a query these give an upper bound on any score in a block.
Blocks are scored from the highest bound down, straight from their rows, until
the next bound is below the k-th score found.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.vector_blocks import best_per_query, top, usable_vectors

BLOCK_ROWS = 128
# Whole numbers up to this size are exact as doubles.
_EXACT = 2.0 ** 53


class BlockIndex:
    """Rows in blocks, with the largest and smallest weight of each term in a block."""

    def __init__(self, rows: np.ndarray, block_rows: int = BLOCK_ROWS):
        self.rows = rows
        self.starts = np.arange(0, len(rows), block_rows)
        self.ends = np.append(self.starts[1:], len(rows))
        self.most = np.maximum.reduceat(rows, self.starts, axis=0)
        self.least = np.minimum.reduceat(rows, self.starts, axis=0)

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """No row of a block scores more than its bound."""
        return self.most @ np.maximum(query, 0) + self.least @ np.minimum(query, 0)

    def best(self, query: np.ndarray, ids: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of the ``k`` highest scores, ties to the smaller id, without the row ``own_id``."""
        bound = self.bounds(query)
        order = np.argsort(-bound, kind="stable")
        rows, scores = np.zeros(0, np.int64), np.zeros(0, self.rows.dtype)
        step = 1
        at = 0
        while at < len(order):
            if len(rows) == k:
                if bound[order[at]] < scores[-1]:
                    break
                # Equal bounds may still hold a smaller id.
            chosen = np.sort(order[at:at + step])
            if len(rows) == k:
                chosen = chosen[bound[chosen] >= scores[-1]]
            new = np.concatenate([np.arange(self.starts[b], self.ends[b]) for b in chosen])
            new = new[ids[new] != own_id]
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.rows[new] @ query])
            kept = top(scores, ids[rows], k)
            rows, scores = rows[kept], scores[kept]
            at, step = at + step, min(2 * step, 16)
        return rows, scores


def highest_scores(
    vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of floor(scale * component).

    The result is exact.  A row never scores against itself.  Vectors that are
    null, empty, or hold a null or non-finite component take no part.  Ties go
    to the smaller id.  Ids are unique, and scores must fit 64-bit integers.
    """
    def whole(table: DataFrame) -> DataFrame:
        return usable_vectors(table, id_col, vector_col).withColumn(
            "vector", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("double")))

    def search(ids, rows, query_ids, wanted, k):
        largest = max(np.abs(rows).max(), 1) * max(np.abs(wanted).max(), 1) * rows.shape[1]
        if largest >= _EXACT:
            rows, wanted = rows.astype(np.int64), wanted.astype(np.int64)
        index = BlockIndex(rows)
        found = [index.best(query, ids, own, k) for query, own in zip(wanted, query_ids)]
        which = np.repeat(np.arange(len(found)), [len(r) for r, _ in found])
        return which, np.concatenate([r for r, _ in found]), np.concatenate([s for _, s in found]).astype(np.int64)

    return best_per_query(whole(vectors), whole(queries), search, k, "long")
