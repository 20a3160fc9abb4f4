"""The context tagger: held-out accuracy, the decoder against all tag sequences, odd input."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from lexigraph.operators import tag_model as M
from lexigraph.sources.tables import Tables

SCHEMA = "doc_id long, sent_idx int, tok_idx int, word string, tag string"


def test_tags_of_other_documents_are_predicted(spark, sf_dir):
    annotated = Tables(spark, sf_dir).annotated_tokens
    tagged = M.tag_by_context(annotated)
    place = ["doc_id", "sent_idx", "tok_idx", "word"]
    both = annotated.join(tagged, place).withColumn("fold", M.fold_of())
    usual = M.counts_elsewhere(annotated.withColumn("fold", M.fold_of())).groupBy("fold", "word").agg(
        F.max_by("tag", F.struct("n", "tag")).alias("usual"))
    right = lambda c: F.count_if(F.col("tag") == F.col(c)) / F.count(F.lit(1))
    row = both.join(usual, ["fold", "word"], "left").agg(F.count(F.lit(1)).alias("n"), right("predicted").alias("model"), right("usual").alias("usual")).first()
    assert row.n == annotated.count()
    assert row.model > 0.97 and row.model > row.usual


def test_best_sequences_equal_an_exhaustive_search():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5, 3, 4])
    scores, follow = rng.normal(size=(lengths.sum(), 3)), rng.normal(size=(4, 3))
    starts = np.cumsum(lengths) - lengths
    got = M.best_sequences(scores, starts, lengths, follow)
    for start, n in zip(starts, lengths):
        def value(tags):
            before = (3, *tags[:-1])
            return sum(scores[start + i, t] + follow[b, t] for i, (b, t) in enumerate(zip(before, tags)))

        assert tuple(got[start:start + n]) == (max(itertools.product(range(3), repeat=int(n)), key=value) if n else ())


def test_context_decides_between_tags_of_a_word(spark):
    # Made-up sentences: "run" is a noun after "the" and a verb after "they".
    rows = []
    for doc in range(40):
        for sent, words in enumerate(([("the", "DT"), ("run", "NN")], [("they", "PRP"), ("run", "VBP")])):
            rows += [(doc, sent, i, w, t) for i, (w, t) in enumerate(words)]
    tagged = M.tag_by_context(spark.createDataFrame(rows, SCHEMA))
    assert {(r.sent_idx, r.word, r.predicted) for r in tagged.collect()} == {
        (0, "the", "DT"), (0, "run", "NN"), (1, "they", "PRP"), (1, "run", "VBP")}


def test_odd_tokens(spark):
    rows = [(1, 0, 0, "a", "DT"), (1, 0, 0, "a", "DT"), (1, 0, 1, None, "NN"), (1, None, 0, "", None), (None, 0, 0, "b" * 50_000, "NN")]
    tagged = M.tag_by_context(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, ((r.doc_id, r.sent_idx, r.tok_idx, r.word) for r in tagged))) == sorted(str(r[:4]) for r in rows)
    assert {r.predicted for r in tagged} <= {"DT", "NN"}
    untagged = spark.createDataFrame([(1, 0, 0, "a", None)], SCHEMA)
    assert [r.predicted for r in M.tag_by_context(untagged).collect()] == [None]
    assert M.tag_by_context(untagged.limit(0)).count() == 0
