"""Search of a set of query vectors against all vectors of a table, block by block.

Vectors are dealt to shards of bounded size by a hash of their id, queries to
blocks, and each pair of shard and block is searched by one call.  It returns
the best of the shard for every query of the block; the best over all shards
follow from those.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8_192
QUERY_ROWS = 16_384

# (shard ids, shard vectors, query ids, query vectors, k) -> (query index, row index, score)
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of rows with an id whose vector is filled and finite, as doubles."""
    vector = F.col(vector_col).cast("array<double>")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & ~odd)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    lists = column.combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def best_per_query(
    vectors: DataFrame, queries: DataFrame, search: Search, k: int, score_type: str,
    shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest scores, ties to the smaller id.

    ``vectors`` and ``queries`` have columns ``id`` and ``vector``.  Vectors of
    different lengths never meet.
    """
    length = F.size("vector").alias("length")
    n, nq = vectors.count(), queries.count()
    shards, blocks = 1 + n // shard_rows, 1 + nq // query_rows
    place = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    base = vectors.select(place(shards).alias("shard"), every(blocks).alias("block"), length, "id", "vector")
    asked = queries.select(every(shards).alias("shard"), place(blocks).alias("block"), length, "id", "vector")

    def run(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        if not rows.num_rows or not wanted.num_rows:
            found = (np.zeros(0, np.int64),) * 3
            ids = qids = np.zeros(0, np.int64)
        else:
            rows = rows.sort_by("id")
            ids, qids = rows["id"].to_numpy(), wanted["id"].to_numpy()
            found = search(ids, matrix(rows["vector"]), qids, matrix(wanted["vector"]), k)
        q, row, score = found
        return pa.table({"query_id": qids[q], "vec_id": ids[row], "score": pa.array(score).cast(pa.int64() if score_type == "long" else pa.float64())})

    keys = ["shard", "block", "length"]
    found = base.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(run, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]
