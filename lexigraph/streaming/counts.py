"""Streaming counts with restartable state.

Both jobs read new files from a landing folder with the Structured
Streaming file source, whose checkpoint records every file it has taken, so
a stop and restart neither loses nor recounts a file.  Counts live in the
query's state store; each micro-batch publishes only the keys it changed,
as one partition ``batch_id=N`` of an output table, written with overwrite
so that a replayed batch rewrites the same partition.  The current value
of a key is its value in the latest batch that changed it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexigraph.functions import text as TX
from lexigraph.sources import biomed as B

TEXTS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("modified", T.TimestampNTZType()),
])
PAYLOADS_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("format", T.StringType()),
    T.StructField("request", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])


def _publisher(out_dir: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    return publish


def _run(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publisher(out_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_values(spark: SparkSession, out_dir: str, keys: list[str], value: str) -> DataFrame:
    """The latest published value of every key."""
    changes = spark.read.parquet(out_dir)
    return changes.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def run_word_counts(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Consume all files now in ``landing_dir`` into the running word counts, then stop."""
    reader = spark.readStream.schema(TEXTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    texts = reader.parquet(landing_dir)
    counts = texts.select(F.explode(TX.split_words("content")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    _run(counts, out_dir, checkpoint)


def word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(word, n) as last published."""
    return current_values(spark, out_dir, ["word"], "n")


def run_mention_counts(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Consume all payload files now in ``landing_dir`` into distinct-mention counts, then stop.

    A mention is (pmid, start, end, type, concept_id); the first copy of a
    tuple is kept in the deduplication state and later copies, from any
    payload, are dropped before counting.
    """
    reader = spark.readStream.schema(PAYLOADS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    payloads = reader.parquet(landing_dir)
    mentions = B.pubtator_mentions(payloads).select("pmid", "start", "end", "type", "concept_id")
    distinct = mentions.dropDuplicates(["pmid", "start", "end", "type", "concept_id"])
    counts = distinct.groupBy("type", "concept_id").agg(F.count(F.lit(1)).alias("n"))
    _run(counts, out_dir, checkpoint)


def mention_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(type, concept_id, n) as last published; a null concept_id is its own group."""
    changes = spark.read.parquet(out_dir)
    latest = changes.groupBy("type", "concept_id").agg(F.max_by("n", "batch_id").alias("n"))
    return latest
