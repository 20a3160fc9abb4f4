"""Corpus and TF-IDF jobs against their DuckDB statements, on the sf0.01 tables."""

import math

import pytest

from compare import assert_same
from lexigraph.plans import corpus_reports as CR
from lexigraph.plans import term_weights as TW

CASES = [
    (CR.corpus_word_counts, CR.CORPUS_WORD_COUNTS_SQL),
    (CR.distinct_char_count, CR.DISTINCT_CHAR_COUNT_SQL),
    (CR.corpus_size_summary, CR.CORPUS_SIZE_SUMMARY_SQL),
    (CR.split_sentences, CR.SPLIT_SENTENCES_SQL),
    (CR.tokenize, CR.TOKENIZE_SQL),
    (CR.token_at, CR.TOKEN_AT_SQL),
    (CR.extract_triples, CR.EXTRACT_TRIPLES_SQL),
    (CR.triples_per_sentence, CR.TRIPLES_PER_SENTENCE_SQL),
    (CR.filter_lines_by_keywords, CR.FILTER_LINES_BY_KEYWORDS_SQL),
    (CR.remove_stopwords, CR.REMOVE_STOPWORDS_SQL),
    (CR.lexicon_coverage, CR.LEXICON_COVERAGE_SQL),
    (CR.term_rarity, CR.TERM_RARITY_SQL),
    (TW.tfidf_weights, TW.TFIDF_WEIGHTS_SQL),
    (TW.tfidf_pair_weights, TW.TFIDF_PAIR_WEIGHTS_SQL),
    (TW.term_scores, TW.TERM_SCORES_SQL),
    (TW.tfidf_top_terms, TW.TFIDF_TOP_TERMS_SQL),
    (TW.attach_term_scores, TW.ATTACH_TERM_SCORES_SQL),
    (TW.ngrams_upto, TW.NGRAMS_UPTO_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)
