"""Term features: n-grams, term frequencies, IDF, TF-IDF, per-term scores.

A term is whatever the caller counts: words, lemmas or n-grams.  All rows of
a term share one IDF, so scores per term come from a single aggregate of the
term frequencies.  Only weights per (file, term) need a join; both of its
sides are saved first, so that a hot term (say `the`, in every file) is split
by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions import text as T
from lexigraph.runtime import saved

HASH_BUCKETS = 1 << 20
# Characters of text whose terms one task counts.
TASK_CHARACTERS = 4_000_000


def by_file(texts: DataFrame) -> DataFrame:
    """(file_id, content) with all rows of a file in one task, so that its terms are counted where they are made.

    This moves the texts instead of their terms, which are many times larger.
    """
    characters = texts.agg(F.sum(F.length("content"))).first()[0] or 0
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, 1 + characters // TASK_CHARACTERS)
    return texts.select("file_id", "content").repartition(tasks, "file_id")


def file_terms(texts: DataFrame, id_col: str = "file_id", text_col: str = "content") -> DataFrame:
    """(file_id, term) per space-split word occurrence."""
    return texts.select(F.col(id_col).alias("file_id"), F.explode(T.split_words(text_col)).alias("term"))


def term_frequencies(terms: DataFrame) -> DataFrame:
    """(file_id, term, tf)."""
    return terms.groupBy("file_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def file_ngrams(texts: DataFrame, n: int) -> DataFrame:
    """(file_id, term) per window of ``n`` space-split words; a shorter file gives one window."""
    words = texts.select("file_id", T.split_words("content").alias("w"))
    return words.select("file_id", F.explode(ngrams(F.col("w"), n)).alias("g")).select("file_id", F.col("g.gram").alias("term"))


def term_scores(tf: DataFrame, texts: DataFrame) -> DataFrame:
    """(term, idf, score_last, score_max, score_sum) with idf = ln((N + 1) / (df + 1)).

    Scores are tf * idf in the file with the greatest id, at most, and in
    sum.  N counts every row of ``texts``, empty files too; the cross join is
    to that single number.
    """
    per_term = tf.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.max_by("tf", "file_id").alias("last"), F.max("tf").alias("most"), F.sum("tf").alias("total"))
    n_docs = texts.agg(F.count(F.lit(1)).alias("n_docs"))
    idf = F.log((F.col("n_docs") + 1) / (F.col("df") + 1))
    return per_term.crossJoin(n_docs).withColumn("idf", idf).select(
        "term", "idf", (F.col("last") * F.col("idf")).alias("score_last"), (F.col("most") * F.col("idf")).alias("score_max"),
        (F.col("total") * F.col("idf")).alias("score_sum"),
    )


def tfidf(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """(file_id, term, tf, idf, tfidf) of the (file_id, term) occurrences ``terms`` in ``texts``.

    Both tables are saved in order of terms: like terms side by side compress
    well, in the files and again when they are shuffled.
    """
    tf = saved(term_frequencies(terms).sortWithinPartitions("term"), "term-frequencies")
    idf = saved(term_scores(tf, texts).select("term", "idf").sortWithinPartitions("term"), "term-idf")
    return tf.join(idf, "term").select("file_id", "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf"))


def top_terms(scores: DataFrame, k: int = 20, score_col: str = "score_last") -> DataFrame:
    """(rank, term, score): distinct pairs by score descending, ties by term.

    ``orderBy(...).limit(k)`` plans as a top-k per partition and one merge.
    """
    top = (
        scores.select("term", F.col(score_col).alias("score")).distinct()
        .orderBy(F.desc("score"), F.asc("term")).limit(k)
    )
    w = Window.orderBy(F.desc("score"), F.asc("term"))
    return top.select(F.row_number().over(w).alias("rank"), "term", "score")


def attach_term_scores(texts: DataFrame) -> DataFrame:
    """(file_id, pos, term, score): every word occurrence with its last-wins score."""
    scores = term_scores(term_frequencies(file_terms(by_file(texts))), texts).select("term", F.col("score_last").alias("score"))
    occ = texts.select("file_id", F.posexplode(T.split_words("content")).alias("pos", "term"))
    return occ.join(saved(scores, "term-scores"), "term").select("file_id", "pos", "term", "score")


def hashed_term_frequencies(texts: DataFrame, num_buckets: int = HASH_BUCKETS) -> DataFrame:
    """(file_id, bucket, tf) with terms hashed into ``num_buckets`` buckets.

    The bucket is ``pmod(xxhash64(term), num_buckets)``: deterministic, the
    same on every executor and independent of partitioning.
    """
    terms = file_terms(texts)
    bucket = F.pmod(F.xxhash64("term"), F.lit(num_buckets)).cast("int")
    return terms.groupBy("file_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("tf"))


def ngrams(words_col, n: int, partial: bool = True):
    """Windows of ``n`` words as (idx, gram, size) structs.

    ``words_col`` should be a column reference (not an expression), so the
    word list is computed once per row rather than once per window.  With
    ``partial``, a list shorter than ``n`` (but not empty) gives one window
    holding all its words.
    """
    w = words_col
    size = F.size(w)
    full = F.transform(
        F.sequence(F.lit(0), size - n),
        lambda i: F.struct(
            i.alias("idx"), F.array_join(F.slice(w, i + 1, n), " ").alias("gram"), F.lit(n).alias("size")
        ),
    )
    empty = F.array().cast("array<struct<idx:int,gram:string,size:int>>")
    short = F.array(F.struct(F.lit(0).alias("idx"), F.array_join(w, " ").alias("gram"), size.alias("size")))
    return (
        F.when(size >= n, full)
        .when((size > 0) & F.lit(partial), short)
        .otherwise(empty)
    )


def ngrams_upto(texts: DataFrame, max_n: int = 3) -> DataFrame:
    """(file_id, n, idx, gram, size) for n = 1..max_n, shorter first."""
    w = F.col("w")

    def tagged(n: int):
        return F.transform(
            ngrams(w, n),
            lambda s: F.struct(F.lit(n).alias("n"), s.idx.alias("idx"), s.gram.alias("gram"), s.size.alias("size")),
        )

    per_n = F.flatten(F.array(*[tagged(n) for n in range(1, max_n + 1)]))
    return (
        texts.select("file_id", T.split_words("content").alias("w"))
        .select("file_id", F.explode(per_n).alias("g"))
        .select("file_id", "g.n", "g.idx", "g.gram", "g.size")
    )
