"""Jobs over the documents and embeddings tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import exact_topk, language_id, line_dedup, mixing, nearest_vectors, periodic_runs, personal_data, piece_codec, simhash_dedup, suffix_dedup, token_counts, vector_codes, web_archives
from lexigraph.runtime import bounded_broadcast, saved, scratch_dir
from lexigraph.sources.tables import read_table


# File name of the SentencePiece model in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"


def piece_model() -> str:
    """Path of the SentencePiece model file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Slot of every document in a mix that weighs sources by the square root of their size."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", F.length("text").alias("n_chars"))
    return mixing.interleave(docs)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without lines that an earlier document or line has, and what was removed."""
    return line_dedup.without_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text again."""
    codec = piece_codec.PieceCodec(spark, piece_model())
    encoded = read_table(spark, sf_dir, "documents").select("doc_id", "text", codec.encode("text").alias("pieces"))
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", codec.decode("pieces").eqNullSafe(F.col("text")).alias("restored"))


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier, as counts and a digest."""
    cut = suffix_dedup.remove_repeated_strings(read_table(spark, sf_dir, "documents"), length=100)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return cut.select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_vectors.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def highest_embedding_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest whole-number scores for every twentieth embedding, exactly."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return exact_topk.highest_scores(vectors, vectors.where("vec_id % 20 = 0"), k=20, scale=64)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents"), piece_model())


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the four fifths that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of personal data in every document, with counts and a digest of the base kinds."""
    base = [k.name for k in personal_data.KINDS if k.base]
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    of_base = F.filter("findings", lambda f: f["kind"].isin(base))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, base),
        F.sha2(personal_data.findings_text(of_base), 256).alias("base_sha256"),
        personal_data.findings_text(F.col("findings")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint (hex) and near-duplicate group: 3-word shingles, 2 bits."""
    groups = simhash_dedup.near_duplicate_groups(read_table(spark, sf_dir, "documents"), width=3, radius=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight-part code of every embedding, its error, and the error of all embeddings with its label."""
    coded, codebooks = vector_codes.compress_vectors(read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding", "label"))
    coded = coded.select(
        "vec_id", "label", "error", F.lower(F.array_join(F.transform("code", lambda e: F.lpad(F.hex(e), 2, "0")), "")).alias("code"))
    totals = saved(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(bounded_broadcast(totals), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's record after writing all pages to web archives and reading these back, in the order of their index."""
    pages = read_table(spark, sf_dir, "pages")
    folder = scratch_dir(spark, "archives")
    web_archives.write_archives(pages, folder)
    index = web_archives.capture_index(web_archives.read_archives(spark, folder, with_payload=False))
    kind = pages.schema["page_id"].dataType
    return index.select(
        web_archives.record_key(F.col("record_id")).cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        web_archives.record_key(F.col("refers_to")).cast(kind).alias("refers_to"), "url_key", "index_part", "index_row")


def run_digests(docs: DataFrame) -> DataFrame:
    """Runs of repeating words in every document: their number, the longest one, and digests of all runs and of what is left."""
    found = periodic_runs.word_runs(docs)
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("by"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    lines = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return found.withColumn("longest", F.when(F.size("runs") > 0, longest)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.by")).alias("length"), "longest.period",
        F.floor(-F.col("longest.by") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
