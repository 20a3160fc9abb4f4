"""Corpus jobs over the ``texts`` table: counts, lines, sentences, tokens.

Each job takes the session and the folder holding the input tables and
returns one DataFrame.  Jobs whose result is also exported write their text
lines to a folder (``out_dir``, or a fresh one under the checkpoint root) and
return the table read back from a Parquet copy, so the export and the result
come from one computation.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named after the tables; the test suite compares both engines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import corpus as C
from lexigraph.runtime import output_dir
from lexigraph.sources.tables import Tables
from lexigraph.sources.text_files import write_pairs

# DuckDB fragments shared by the SQL statements below.
WORDS_SQL_EXPR = (
    "CASE WHEN content = '' THEN [''] WHEN rtrim(content, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(content, ' '), ' ') END"
)
SENTENCES_SQL_EXPR = (
    "list_filter(list_transform(string_split(regexp_replace(content, '([.!?])([ \\t\\n\\x0B\\f\\r])', "
    "'\\1' || chr(10) || '\\2', 'g'), chr(10)), lambda p: trim(p, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), "
    "lambda p: p <> '')"
)
TOKEN_SQL_PATTERN = "[\\p{L}\\p{Nd}]+|[^\\p{L}\\p{Nd} \\t\\n\\x0B\\f\\r]"


def materialize(df: DataFrame, name: str, out_dir: str | None = None) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet under a run folder and read it back.

    The written table cuts the lineage (it survives lost executors) and lets
    exports and the returned result share one computation.
    """
    spark = df.sparkSession
    root = out_dir or output_dir(spark, name)
    table = os.path.join(root, "table")
    df.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table), root


CORPUS_WORD_COUNTS_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({WORDS_SQL_EXPR}) AS word FROM texts)
GROUP BY word
"""


def corpus_word_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Space-split word counts over every corpus file, exported as ``(word,n)`` lines."""
    counts = C.word_counts(Tables(spark, base_dir).texts)
    result, root = materialize(counts, "corpus_word_counts", out_dir)
    write_pairs(result, os.path.join(root, "lines"), "word", "n")
    return result


DISTINCT_CHAR_COUNT_SQL = """
SELECT count(DISTINCT ch)::BIGINT AS n
FROM (SELECT unnest(string_split(content, '')) AS ch FROM texts WHERE content <> '')
"""


def distinct_char_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct characters across all corpus files."""
    return C.distinct_char_count(Tables(spark, base_dir).texts)


CORPUS_SIZE_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS files,
       count(*) FILTER (WHERE trim(content, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '')::BIGINT AS empty_files,
       coalesce(sum(length(content)), 0)::BIGINT AS chars,
       coalesce(sum(len({WORDS_SQL_EXPR})), 0)::BIGINT AS words
FROM texts
"""


def corpus_size_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, whitespace-only files, code points and space-split words."""
    return C.corpus_size_summary(Tables(spark, base_dir).texts)


SPLIT_SENTENCES_SQL = f"""
SELECT file_id, (i - 1)::INTEGER AS sent_idx, s[i] AS sentence
FROM (SELECT file_id, s, generate_subscripts(s, 1) AS i
      FROM (SELECT file_id, {SENTENCES_SQL_EXPR} AS s FROM texts))
"""


def split_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every corpus file as ordered, trimmed sentences."""
    return C.sentences(Tables(spark, base_dir).texts)


TOKENIZE_SQL = f"""
WITH sents AS ({SPLIT_SENTENCES_SQL}),
toks AS (SELECT file_id, sent_idx, regexp_extract_all(sentence, '{TOKEN_SQL_PATTERN}') AS t FROM sents)
SELECT file_id, sent_idx, (i - 1)::INTEGER AS tok_idx, t[i] AS token
FROM (SELECT file_id, sent_idx, t, generate_subscripts(t, 1) AS i FROM toks)
"""


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word and punctuation tokens of every sentence."""
    return C.tokenize(C.sentences(Tables(spark, base_dir).texts))


TOKEN_AT_SQL = f"""
WITH sents AS ({SPLIT_SENTENCES_SQL}),
toks AS (SELECT file_id, sent_idx, regexp_extract_all(sentence, '{TOKEN_SQL_PATTERN}') AS t FROM sents)
SELECT file_id, sent_idx, t[3] AS token FROM toks WHERE len(t) > 2
"""


def token_at(spark: SparkSession, base_dir: str, i: int = 2) -> DataFrame:
    """The token at position ``i`` (0-based) of every long-enough sentence."""
    return C.token_at(C.sentences(Tables(spark, base_dir).texts), i)


COPULA_SQL_PATTERN = "([A-Za-z]+) (is|was|are) (?:(?:the|a|an) )?([A-Za-z]+)"

EXTRACT_TRIPLES_SQL = f"""
WITH sents AS ({SPLIT_SENTENCES_SQL}),
m AS (SELECT file_id, sent_idx,
             regexp_extract_all(sentence, '{COPULA_SQL_PATTERN}', 1) AS s,
             regexp_extract_all(sentence, '{COPULA_SQL_PATTERN}', 2) AS p,
             regexp_extract_all(sentence, '{COPULA_SQL_PATTERN}', 3) AS o
      FROM sents)
SELECT file_id, sent_idx, (i - 1)::INTEGER AS match_idx, s[i] AS subject, p[i] AS predicate, o[i] AS object
FROM (SELECT *, generate_subscripts(s, 1) AS i FROM m)
"""


def extract_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copula triples (argument, is/was/are, argument) of every sentence."""
    return C.extract_triples(C.sentences(Tables(spark, base_dir).texts))


TRIPLES_PER_SENTENCE_SQL = f"""
WITH sents AS ({SPLIT_SENTENCES_SQL})
SELECT file_id, sent_idx, len(regexp_extract_all(sentence, '{COPULA_SQL_PATTERN}'))::BIGINT AS n FROM sents
"""


def triples_per_sentence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copula triples per sentence, sentences without any included."""
    return C.triples_per_sentence(C.sentences(Tables(spark, base_dir).texts))


FILTER_LINES_BY_KEYWORDS_SQL = """
SELECT file_id, (i - 1)::INTEGER AS line_idx, l[i] AS line
FROM (SELECT file_id, l, generate_subscripts(l, 1) AS i
      FROM (SELECT file_id, string_split(content, chr(10)) AS l FROM texts))
WHERE contains(l[i], 'trained') OR contains(l[i], 'epoch') OR contains(l[i], 'batch')
   OR contains(l[i], 'learning rate') OR contains(l[i], 'accuracy') OR contains(l[i], 'model')
   OR contains(l[i], '.h5')
"""


def filter_lines_by_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines mentioning training terms, kept before triple extraction."""
    return C.filter_lines_by_keywords(Tables(spark, base_dir).texts)


REMOVE_STOPWORDS_SQL = f"""
SELECT file_id, (i - 1)::INTEGER AS pos, w[i] AS word
FROM (SELECT file_id, w, generate_subscripts(w, 1) AS i
      FROM (SELECT file_id, {WORDS_SQL_EXPR} AS w FROM texts))
WHERE w[i] NOT IN ('the', 'of', 'and', 'to', 'a', 'in') AND NOT contains(w[i], ',')
"""


def remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus word stream without stop words and comma-bearing tokens."""
    return C.remove_stopwords(Tables(spark, base_dir).texts)


LEXICON_COVERAGE_SQL = f"""
WITH toks AS (
  SELECT lower(w) AS token FROM (SELECT unnest({WORDS_SQL_EXPR}) AS w FROM texts)
  WHERE length(lower(w)) > 1),
counts AS (SELECT token, count(*)::BIGINT AS n FROM toks GROUP BY token),
lem AS (SELECT DISTINCT lemma FROM senses)
SELECT token, n, CASE WHEN lemma IS NULL THEN 0 ELSE n END::BIGINT AS n_in_lexicon
FROM counts LEFT JOIN lem ON token = lemma
"""


def lexicon_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each normalised word and how many the lexicon knows."""
    t = Tables(spark, base_dir)
    return C.lexicon_coverage(t.texts, t.senses)


TERM_RARITY_SQL = f"""
WITH toks AS (
  SELECT lower(w) AS term FROM (SELECT unnest({WORDS_SQL_EXPR}) AS w FROM texts)
  WHERE length(lower(w)) > 1),
counts AS (SELECT term, count(*)::BIGINT AS count FROM toks GROUP BY term),
total AS (SELECT sum(count) AS t FROM counts)
SELECT term, count, ln((t + 1) / (count + 1)) AS score FROM counts, total
"""


def term_rarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rarity of each normalised word, every token being its own document."""
    return C.term_rarity(Tables(spark, base_dir).texts)
