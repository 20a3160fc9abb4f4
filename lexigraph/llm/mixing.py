"""Interleaving sources to target weights by Pfair scheduling.

Each source's documents form blocks of equal text volume.  With weight w, the
source's block k is released at slot k / w and due by slot (k + 1) / w (rounded
down and up), and each slot takes the released block that is due first.  Every
source then stays within one block of its share at any point, until the first
source runs out; the others go on in their slots.

Weights are used as given, without rounding.  The order is worked out for as
many slots as there are blocks, so a source runs out before it ends; what is
left then follows the same order again, by arithmetic.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Characters of a block, at least.
BLOCK_SIZE = 100_000
# Blocks whose order is worked out; a larger corpus has larger blocks.
MOST_BLOCKS = 500_000
# Slots after which the order repeats, at least; more blocks make it longer.
PERIOD = 10_000
# Slots up to which the order is sent to every task instead of being shuffled.
SENT_SLOTS = 1_000_000
# Documents of a source that are summed in one group.
GROUP_DOCS = 5_000
# Without given weights, a source's weight is its size to this power.
FLATTEN = 0.5


def period_slots(weights: Mapping[str, float], period: int) -> list[tuple[str, int, int]]:
    """(source, block, slot) of the first ``period`` slots by earliest deadline first.

    Sources whose weight earns them no slot by then get one each after these.
    Sources without weight get none.
    """
    exact = {s: Fraction(w) for s, w in sorted(weights.items()) if w > 0}
    scale = lcm(*(w.denominator for w in exact.values()))
    parts = {s: int(w * scale) for s, w in exact.items()}
    total = sum(parts.values())
    # One block of each source waits at a time: for its release, then for its turn.
    released = [(0, s, 0) for s in parts]
    due: list[tuple[int, str, int]] = []
    out = []
    for slot in range(period if parts else 0):
        while released and released[0][0] <= slot:
            _, source, k = heapq.heappop(released)
            heapq.heappush(due, (-(-(k + 1) * total // parts[source]), source, k))
        _, source, k = heapq.heappop(due)
        out.append((source, k, slot))
        heapq.heappush(released, ((k + 1) * total // parts[source], source, k + 1))
    served = {source for source, _, _ in out}
    return out + [(s, 0, period + i) for i, s in enumerate(s for s in parts if s not in served)]


def interleave(
    docs: DataFrame, weights: Mapping[str, float] | None = None, block_size: int = BLOCK_SIZE, period: int = PERIOD,
    id_col: str = "doc_id", source_col: str = "source", size_col: str = "n_chars",
) -> DataFrame:
    """The table with columns ``mix_slot``, ``mix_block`` and ``mix_offset``; sort by slot and offset to read the mix.

    Every row is kept once.  Within a source rows follow a hash of the id.  A
    row belongs to the block in which it begins, so a row longer than a block
    takes the slots it covers.  ``weights`` maps sources to relative weights
    and defaults to the square root of their size; sources that it leaves out
    or gives no weight come after all others (null slot, sorted last).  Rows
    without a source form the source ``""``; a null or negative size counts as
    zero.  Columns of the three names are replaced.
    """
    spark = docs.sparkSession
    sized = docs.drop("mix_slot", "mix_block", "mix_offset").withColumns({
        "__source": F.coalesce(F.col(source_col).cast("string"), F.lit("")),
        "__size": F.greatest(F.coalesce(F.col(size_col).cast("long"), F.lit(0)), F.lit(0)),
        "__order": F.xxhash64(id_col),
    })
    totals = {r["__source"]: (r["n"], r["size"]) for r in sized.groupBy("__source").agg(
        F.count(F.lit(1)).alias("n"), F.sum("__size").alias("size")).collect()}
    if weights is None:
        weights = {s: max(1, size) ** FLATTEN for s, (_, size) in totals.items()}
    block_size = max(block_size, -(-sum(size for _, size in totals.values()) // MOST_BLOCKS))
    blocks = sum(size // block_size + 1 for _, size in totals.values())
    slots = period_slots({s: w for s, w in weights.items() if s in totals}, max(period, blocks))
    length = len(slots)

    # A source of any size is summed in groups: totals first, then places within each.
    groups = 1 + max((n for n, _ in totals.values()), default=0) // GROUP_DOCS
    grouped = sized.withColumn("__group", F.pmod("__order", F.lit(groups)))
    earlier = Window.partitionBy("__source").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    bases = grouped.groupBy("__source", "__group").agg(F.sum("__size").alias("__total")).select(
        "__source", "__group", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__base"))
    before = Window.partitionBy("__source", "__group").orderBy("__order", id_col).rowsBetween(Window.unboundedPreceding, -1)
    placed = grouped.withColumn("__within", F.coalesce(F.sum("__size").over(before), F.lit(0))).join(bases, ["__source", "__group"])

    # The order has a row for each slot, so for each block and not for each document.
    columns = [*zip(*slots)] or [(), (), ()]
    order = spark.createDataFrame(pa.table({
        "__source": pa.array(columns[0], pa.string()), "__k": pa.array(columns[1], pa.int64()), "__slot": pa.array(columns[2], pa.int64())}))
    order = F.broadcast(order) if length <= SENT_SLOTS else order
    quota = spark.createDataFrame(list(Counter(columns[0]).items()), "__source string, __quota long")
    block = F.floor((F.col("__base") + F.col("__within")) / block_size)
    mixed = (
        placed.withColumn("mix_offset", F.col("__base") + F.col("__within")).withColumn("mix_block", block)
        .join(F.broadcast(quota), "__source", "left").withColumn("__k", F.col("mix_block") % F.col("__quota"))
        .join(order, ["__source", "__k"], "left")
        .withColumn("mix_slot", F.floor(F.col("mix_block") / F.col("__quota")) * length + F.col("__slot"))
    )
    return mixed.select(*(F.col(f"`{c}`") for c in docs.columns if c not in ("mix_slot", "mix_block", "mix_offset")), "mix_slot", "mix_block", "mix_offset")


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """Sort interleaved rows by slot, across and within partitions."""
    last = F.coalesce("mix_slot", F.lit(2 ** 62))
    return mixed.withColumn("mix_slot", last).orderBy("mix_slot", "mix_offset")
