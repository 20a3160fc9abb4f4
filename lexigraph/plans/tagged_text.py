"""Jobs over tagged and lemmatized tokens: relations, their graph, lemma counts and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import annotate as A
from lexigraph.operators import features as FE
from lexigraph.operators import relations as R
from lexigraph.sources.tables import Tables

EXTRACT_RELATIONS_SQL = r"""
WITH k AS (SELECT *, CASE WHEN regexp_full_match(tag, 'CD|DT|PRP\$?|JJ.*|NN.*') THEN 'a'
                          WHEN regexp_full_match(tag, 'IN|MD|RP|TO|RB.*|VB.*') THEN 'r' ELSE 'x' END AS kind
           FROM annotated_tokens),
runs AS (SELECT *, row_number() OVER (PARTITION BY doc_id, sent_idx ORDER BY tok_idx)
                   - row_number() OVER (PARTITION BY doc_id, sent_idx, kind ORDER BY tok_idx) AS run FROM k),
ph AS (SELECT doc_id, sent_idx, kind, min(tok_idx) AS start, string_agg(word, ' ' ORDER BY tok_idx) AS text,
              bool_or(CASE kind WHEN 'a' THEN tag = 'PRP' OR tag LIKE 'NN%' WHEN 'r' THEN tag LIKE 'VB%' ELSE false END) AS ok
       FROM runs GROUP BY doc_id, sent_idx, kind, run),
t AS (SELECT doc_id, sent_idx, start, text AS subject, lead(text) OVER w AS predicate, lead(text, 2) OVER w AS object,
             kind || lead(kind) OVER w || lead(kind, 2) OVER w AS kinds, ok AND lead(ok) OVER w AND lead(ok, 2) OVER w AS ok
      FROM ph WINDOW w AS (PARTITION BY doc_id, sent_idx ORDER BY start))
SELECT doc_id, sent_idx, (row_number() OVER (PARTITION BY doc_id, sent_idx ORDER BY start) - 1)::INTEGER AS triple_idx,
       subject, predicate, object
FROM t WHERE kinds = 'ara' AND ok
"""


def extract_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    """(argument, relation phrase, argument) triples with any verb, from every tagged sentence."""
    found = R.extract_relations(Tables(spark, base_dir).annotated_tokens)
    return found.select("doc_id", "sent_idx", "triple_idx", "subject", "predicate", "object")


SCORE_RELATIONS_SQL = f"""
WITH r AS ({EXTRACT_RELATIONS_SQL}),
c AS (SELECT lower(predicate) AS phrase, count(DISTINCT (lower(subject), lower(object)))::BIGINT AS n_pairs FROM r GROUP BY phrase)
SELECT r.*, n_pairs, n_pairs / (n_pairs + {R.EVEN_PAIRS}) AS confidence FROM r JOIN c ON lower(predicate) = phrase
"""


def score_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confidence of every relation triple, from how many different pairs its phrase links."""
    return R.score_relations(R.extract_relations(Tables(spark, base_dir).annotated_tokens))


def generalise_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relations of the text lifted to the lexicon's taxonomy: which kinds of things do what to which."""
    t = Tables(spark, base_dir)
    return R.generalise_relations(R.extract_relations(t.annotated_tokens), t.senses, t.pointers)


def text_knowledge_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Concepts linked by verbs, each link with the number of triples and documents that support it."""
    return R.relation_graph(R.extract_relations(Tables(spark, base_dir).annotated_tokens))


LEMMA_POS_COUNTS_SQL = """
WITH t AS (SELECT lower(lemma) AS lemma, lower(tag) AS pos FROM annotated_tokens WHERE length(lemma) > 1)
SELECT lemma, pos, count(*)::BIGINT AS n,
       (CASE WHEN lemma IN (SELECT lemma FROM senses) THEN count(*) ELSE 0 END)::BIGINT AS n_in_lexicon
FROM t GROUP BY lemma, pos
"""


def lemma_pos_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each lemma occurs under each tag, and whether the lexicon knows it."""
    t = Tables(spark, base_dir)
    return A.lemma_pos_counts(t.annotated_tokens, t.senses)


LEMMA_TFIDF_SQL = """
WITH tf AS (SELECT doc_id, lemma, count(*)::BIGINT AS tf FROM annotated_tokens WHERE lemma IS NOT NULL GROUP BY ALL),
idf AS (SELECT lemma, ln(((SELECT count(DISTINCT doc_id) FROM annotated_tokens) + 1) / (count(*) + 1)) AS idf FROM tf GROUP BY lemma)
SELECT doc_id, lemma, tf, idf, tf * idf AS tfidf FROM tf JOIN idf USING (lemma)
"""


def lemma_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weight of every lemma in every annotated document."""
    tokens = Tables(spark, base_dir).annotated_tokens
    terms = tokens.where(F.col("lemma").isNotNull()).select(F.col("doc_id").alias("file_id"), F.col("lemma").alias("term"))
    weights = FE.tfidf(terms, tokens.select("doc_id").distinct())
    return weights.withColumnsRenamed({"file_id": "doc_id", "term": "lemma"})
