"""TF-IDF jobs: weights of words, lemmas and word pairs, per-term scores, top terms, n-grams, hashed counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import annotate as A
from lexigraph.operators import features as FE
from lexigraph.plans.corpus_reports import WORDS_SQL_EXPR, materialize
from lexigraph.sources.tables import Tables
from lexigraph.sources.text_files import write_lines

TFIDF_WEIGHTS_SQL = f"""
WITH terms AS (SELECT file_id, unnest({WORDS_SQL_EXPR}) AS term FROM texts),
tf AS (SELECT file_id, term, count(*)::BIGINT AS tf FROM terms GROUP BY file_id, term),
n AS (SELECT count(*) AS n FROM texts),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT file_id, tf.term, tf, ln((n + 1) / (df + 1)) AS idf, tf * ln((n + 1) / (df + 1)) AS tfidf
FROM tf JOIN df USING (term), n
"""


def tfidf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of every (file, word) pair: tf times smoothed idf."""
    texts = Tables(spark, base_dir).texts
    return FE.tfidf(FE.file_terms(FE.by_file(texts)), texts)


def tfidf_lemma_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of every (file, lemma) pair, so that all forms of a word count as one term."""
    t = Tables(spark, base_dir)
    lemmas = A.lemmatize(A.tokens(t.texts), t.senses, t.inflections)
    return FE.tfidf(lemmas.select("file_id", F.col("lemma").alias("term")), t.texts)


TERM_SCORES_SQL = f"""
WITH w AS ({TFIDF_WEIGHTS_SQL})
SELECT term, arg_max(tfidf, file_id) AS score_last, max(tfidf) AS score_max, sum(tfidf) AS score_sum
FROM w GROUP BY term
"""


def _word_scores(texts: DataFrame) -> DataFrame:
    return FE.term_scores(FE.term_frequencies(FE.file_terms(FE.by_file(texts))), texts)


def term_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """One score per term: last document wins, plus maximum and sum."""
    return _word_scores(Tables(spark, base_dir).texts).drop("idf")


TFIDF_TOP_TERMS_SQL = f"""
WITH s AS (SELECT DISTINCT term, score_last AS score FROM ({TERM_SCORES_SQL}))
SELECT row_number() OVER (ORDER BY score DESC, term ASC)::INTEGER AS rank, term, score
FROM s ORDER BY score DESC, term ASC LIMIT 20
"""


def tfidf_top_terms(spark: SparkSession, base_dir: str, k: int = 20, out_dir: str | None = None) -> DataFrame:
    """The 20 highest last-wins scores, written as ``term score`` lines."""
    top = FE.top_terms(_word_scores(Tables(spark, base_dir).texts), k)
    result, root = materialize(top, "tfidf_top_terms", out_dir)
    write_lines(
        result.orderBy("rank").select(F.format_string("(%s,%s)", "term", "score").alias("line")),
        os.path.join(root, "lines"),
    )
    return result


ATTACH_TERM_SCORES_SQL = f"""
WITH s AS (SELECT term, score_last AS score FROM ({TERM_SCORES_SQL})),
occ AS (SELECT file_id, (i - 1)::INTEGER AS pos, w[i] AS term
        FROM (SELECT file_id, w, generate_subscripts(w, 1) AS i FROM (SELECT file_id, {WORDS_SQL_EXPR} AS w FROM texts)))
SELECT file_id, pos, occ.term, score FROM occ JOIN s USING (term)
"""


def attach_term_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word occurrence with its term's last-wins TF-IDF score."""
    return FE.attach_term_scores(Tables(spark, base_dir).texts)


def hashed_term_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term frequencies per file in 2^20 hashed buckets."""
    return FE.hashed_term_frequencies(Tables(spark, base_dir).texts)


NGRAMS_UPTO_SQL = f"""
WITH w AS (SELECT file_id, {WORDS_SQL_EXPR} AS w FROM texts),
ns AS (SELECT * FROM (VALUES (1), (2), (3)) t(n)),
full_windows AS (
  SELECT file_id, n, (i - 1)::INTEGER AS idx,
         CASE n WHEN 1 THEN w[i] WHEN 2 THEN w[i] || ' ' || w[i + 1]
                ELSE w[i] || ' ' || w[i + 1] || ' ' || w[i + 2] END AS gram,
         n AS size
  FROM (SELECT file_id, w, n, unnest(range(1, len(w) - n + 2)) AS i FROM w, ns WHERE len(w) >= n)),
short_windows AS (
  SELECT file_id, n, 0 AS idx, array_to_string(w, ' ') AS gram, len(w)::INTEGER AS size
  FROM w, ns WHERE len(w) > 0 AND len(w) < n)
SELECT file_id, n::INTEGER AS n, idx, gram, size::INTEGER AS size FROM full_windows
UNION ALL SELECT file_id, n::INTEGER, idx, gram, size FROM short_windows
"""


def ngrams_upto(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 1-, 2- and 3-word windows of every file, shorter first."""
    return FE.ngrams_upto(Tables(spark, base_dir).texts, 3)


TFIDF_PAIR_WEIGHTS_SQL = f"""
WITH tf AS (SELECT file_id, gram AS term, count(*)::BIGINT AS tf FROM ({NGRAMS_UPTO_SQL}) WHERE n = 2 GROUP BY ALL),
idf AS (SELECT term, ln(((SELECT count(*) FROM texts) + 1) / (count(*) + 1)) AS idf FROM tf GROUP BY term)
SELECT file_id, term, tf, idf, tf * idf AS tfidf FROM tf JOIN idf USING (term)
"""


def tfidf_pair_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of every (file, pair of neighbouring words)."""
    texts = Tables(spark, base_dir).texts
    return FE.tfidf(FE.file_ngrams(FE.by_file(texts), 2), texts)


NGRAM_TFIDF_SQL = f"""
WITH tf AS (SELECT file_id, gram, count(*)::BIGINT AS tf FROM ({NGRAMS_UPTO_SQL}) GROUP BY ALL),
idf AS (SELECT gram, ln(((SELECT count(*) FROM texts) + 1) / (count(*) + 1)) AS idf FROM tf GROUP BY gram)
SELECT file_id, gram, tf, idf, tf * idf AS tfidf FROM tf JOIN idf USING (gram)
"""


def ngram_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weight of every one- to three-word phrase in every file."""
    texts = Tables(spark, base_dir).texts
    grams = FE.ngrams_upto(FE.by_file(texts), 3).select("file_id", F.col("gram").alias("term"))
    return FE.tfidf(grams, texts).withColumnRenamed("term", "gram")
