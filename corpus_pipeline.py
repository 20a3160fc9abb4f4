"""Preparation of a document corpus for training, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a table.  All but the last
return the columns of ``documents``, so their output is a corpus again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import language_id, mixing, personal_data, piece_codec, queries, simhash_dedup
from lexigraph.runtime import scratch_dir
from lexigraph.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised: no text, no letter, or no labels to learn from."""
    # The whole row stands for its id, so that rows with no id or a shared one get their own result.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = language_id.identify(rows, language_id.fit(docs), id_col="row")
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Documents without an id come after all others.  Documents that share an id
    but have different texts are told apart.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.md5(F.col("text").cast("binary")).alias("digest"))
    keyed = docs.withColumn("__key", key)
    groups = simhash_dedup.near_duplicate_groups(keyed, width=3, radius=2, id_col="__key")
    first = groups.where(F.col("__key").eqNullSafe(F.col("component_id"))).select("__key").distinct()
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(docs)
    kind = docs.schema["n_chars"].dataType
    return masked.withColumn("n_chars", F.length("text").cast(kind)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in the order of the mix, sources weighed by the square root of their size."""
    # The whole row goes along, so that no column of its own is taken for a place in the mix.
    rows = docs.select("doc_id", "source", "n_chars", F.struct(*docs.columns).alias("row"))
    return mixing.in_mixed_order(mixing.interleave(rows)).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its piece ids, and add each document's place in the mix.

    Files are not read back in the order of their rows; sorting by ``mix_slot``
    and ``mix_offset`` restores the mix.  Columns of these names and ``pieces``
    are replaced.
    """
    pieces = piece_codec.PieceCodec(spark, queries.piece_model()).encode("text")
    mixed = mixing.in_mixed_order(mixing.interleave(docs))
    return mixed.select(*(c for c in docs.columns if c not in ("text", "pieces", "mix_slot", "mix_offset")), pieces.alias("pieces"), "mix_slot", "mix_offset")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known languages", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written below the checkpoint folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
