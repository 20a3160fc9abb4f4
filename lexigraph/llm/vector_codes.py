"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

A codebook for each part position is learned with Lloyd's algorithm on whole
numbers.  Parts live with the entry they are assigned to: the table of parts
is partitioned by (position, entry, salt), each partition adds up its resident
members for the new entries, and in the next shuffle only parts whose nearest
entry changed move.  The salt spreads a crowded entry over many partitions.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.runtime import scratch_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Whole-number components are held to this size, so that squared distances of long vectors fit 64 bits.
LARGEST = 1 << 26

_OWNER = ("position", "entry", "salt")


def _rows(lists: pa.Array) -> np.ndarray:
    """An array of equally long lists as a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(np.int64)


def nearest_entry(codebooks: list[np.ndarray]) -> Column:
    """struct(entry, distance) of ``members`` under the codebook of ``position``: least squared distance, then index."""

    @F.arrow_udf("struct<entry:int,distance:long>")
    def nearest(position: pa.Array, members: pa.Array) -> pa.Array:
        entry, distance = np.zeros(len(members), np.int32), np.zeros(len(members), np.int64)
        if len(members):
            parts, place = _rows(members), position.to_numpy()
            for p in np.unique(place):
                mine = np.flatnonzero(place == p)
                away = np.stack([((parts[mine] - e) ** 2).sum(axis=1) for e in codebooks[p]])
                entry[mine] = away.argmin(axis=0)
                distance[mine] = away.min(axis=0)
        return pa.StructArray.from_arrays([pa.array(entry), pa.array(distance)], ["entry", "distance"])

    # Spark would work out a deterministic function again for every use of its result.
    return nearest.asNondeterministic()("position", "members")


def resident_sums(residents: DataFrame, width: int) -> DataFrame:
    """(position, entry, n, total): members of each entry and the sums of their ``width`` components, added up where they live."""
    totals = F.array(*(F.sum(F.col("members")[i].cast("long")) for i in range(width))).alias("total")
    return residents.groupBy("position", "entry").agg(F.count(F.lit(1)).alias("n"), totals)


def settle(table: DataFrame, n_tasks: int) -> DataFrame:
    """Move parts to the partition of their entry."""
    return table.select("__row", "members", *_OWNER).repartition(n_tasks, *_OWNER)


def after_moves(now: DataFrame, n_tasks: int) -> DataFrame:
    """Residents after a round: only parts whose nearest entry (``now``) changed are shuffled, the others stay where they are."""
    stay = now.where(F.col("now.entry") == F.col("entry")).select("__row", "members", *_OWNER)
    moved = now.where(F.col("now.entry") != F.col("entry")).withColumn("entry", F.col("now.entry"))
    return stay.unionByName(settle(moved, n_tasks)).coalesce(n_tasks)


def codebook_text(codebooks: list[np.ndarray]) -> str:
    """All components as decimal numbers joined by commas, by part, entry and place."""
    return ",".join(str(x) for book in codebooks for x in book.reshape(-1).tolist())


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, list[np.ndarray]]:
    """(table, codebooks): the table with ``code``, the entry of each part, and ``error``, the summed squared distances.

    Each component x counts as floor(scale * x), at most ``LARGEST`` in size.
    Codebooks start from the vectors with the smallest ids, without an id last,
    ties by components; with fewer vectors than ``entries`` they are shorter.
    Rows whose vector is null, empty, or has a null or non-finite component are
    left out, and so are rows whose vector has another length than the one with
    the smallest id.  If ``parts`` does not divide the length, zeros fill up the
    last part.  Repeated rows count each.  Existing columns ``code`` and
    ``error`` are replaced.
    """
    spark = vectors.sparkSession
    whole = F.transform(vector_col, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    kept = (
        vectors.drop("code", "error").where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & F.coalesce(usable, F.lit(False)))
        .select(F.monotonically_increasing_id().alias("__row"), F.struct("*").alias("__all"), whole.alias("__whole"))
    )
    # Row numbers hold once they are written.
    path = scratch_dir(spark, "vectors")
    kept.write.parquet(path)
    order = F.col("__all")[id_col]
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = spark.read.parquet(path)
    first = kept.orderBy(order.asc_nulls_last(), "__whole").limit(1).select(F.size("__whole")).collect()
    length = first[0][0] if first else parts
    width = -(-length // parts)

    filling = F.array_repeat(F.lit(0), width * parts - length)
    kept = kept.where(F.size("__whole") == length).withColumn("__whole", F.concat("__whole", filling))
    seeds = kept.orderBy(order.asc_nulls_last(), "__whole").limit(entries).select("__whole").collect()
    start = np.array([r[0] for r in seeds], np.int64).reshape(len(seeds), parts, width)
    codebooks = [start[:, p].copy() for p in range(parts)]
    if not seeds:
        return kept.select("__all.*", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), codebooks

    pieces = F.explode(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.struct(
        p.alias("position"), F.slice("__whole", p * width + 1, F.lit(width)).alias("members"))))
    # Enough salts that even one entry of one position spreads over every task.
    salt = F.pmod(F.xxhash64("__row"), F.lit(n_tasks)).cast("int")
    cut = kept.select("__row", salt.alias("salt"), pieces.alias("p")).select("__row", "salt", "p.*")

    residents = settle(cut.withColumn("entry", nearest_entry(codebooks)["entry"]), n_tasks).checkpoint()
    for k in range(rounds):
        if k:
            residents = after_moves(now, n_tasks).checkpoint()
        for r in resident_sums(residents, width).collect():
            codebooks[r["position"]][r["entry"]] = np.array(r["total"], np.int64) // r["n"]
        now = residents.withColumn("now", nearest_entry([b.copy() for b in codebooks]))
    path = scratch_dir(spark, "codes")
    now.groupBy("__row").agg(
        F.array_sort(F.collect_list(F.struct("position", "now.entry")))["entry"].alias("code"), F.sum("now.distance").alias("error"),
    ).write.parquet(path)
    codes = spark.read.parquet(path)
    return kept.join(codes, "__row").select("__all.*", "code", "error"), codebooks


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of ``codebook_text`` in lower-case hex."""
    return hashlib.sha256(codebook_text(codebooks).encode()).hexdigest()
