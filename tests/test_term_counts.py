"""Terms are counted where their file is, and weigh the same however files are dealt out."""

from math import isclose, log

from lexigraph.operators import features as FE


def test_only_texts_are_shuffled_to_count_terms(spark):
    texts = spark.createDataFrame([(1, "a b a"), (1, "a"), (2, "b"), (None, "c"), (3, None)], "file_id long, content string")
    tf = FE.term_frequencies(FE.file_terms(FE.by_file(texts)))
    assert sorted(map(tuple, tf.collect()), key=str) == [(1, "a", 3), (1, "b", 1), (2, "b", 1), (None, "c", 1)]
    assert tf._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1
    weights = {(r.file_id, r.term): r.tfidf for r in FE.tfidf(FE.file_terms(FE.by_file(texts)), texts).collect()}
    assert len(weights) == 4 and isclose(weights[1, "a"], 3 * log(6 / 2)) and isclose(weights[2, "b"], log(6 / 3))
