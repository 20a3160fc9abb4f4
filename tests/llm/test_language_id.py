"""Held-out accuracy, mixtures and odd rows of the language identifier."""

import os

import numpy as np
from pyspark.sql import functions as F

from lexigraph.llm import language_id as L
from lexigraph.llm import queries


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = queries.document_languages(spark, folder)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang", "text")
    assert got.count() == docs.count()
    both = got.where("held_out").join(docs, "doc_id").where("lang is not null and length(text) > 40")
    right, n = both.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def _model(spark, rows):
    # Made-up sentences stand for two languages.
    return L.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_mixture_and_odd_texts(spark):
    a, b = "the thing with that there and then", "der das und nicht eine schule auch"
    model = _model(spark, [(i, (a, b)[i % 2] * 3, "ab"[i % 2]) for i in range(20)] + [(50, None, "a"), (51, a, None)])
    assert model.languages == ["a", "b"]
    texts = [a, f"{a} {b} " * 40, b * 2000, None, "", "12 34 !!", "— …", "中", a]
    rows = [(i, t, 0.5, "x") for i, t in enumerate(texts)] + [(None, b, 0.1, None)]
    got = {r["doc_id"]: r for r in L.identify(spark.createDataFrame(rows, "doc_id long, text string, score double, id string"), model).collect()}
    assert len(got) == len(rows)
    assert [got[i]["lang_pred"] for i in (0, 2, 3, 4, 5, 6, 8, None)] == ["a", "b", "und", "und", "und", "und", "a", "b"]
    assert got[7]["lang_pred"] in "ab"
    assert set(got[1]["languages"]) == {"a", "b"} and abs(got[1]["score"] - 0.5) < 0.1
    assert got[0]["languages"] == {"a": 1.0} and got[3]["languages"] == {} and got[3]["score"] == 0


def test_no_languages(spark):
    model = _model(spark, [(1, "text", None)])
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert [r["lang_pred"] for r in L.identify(docs, model).collect()] == ["und"]
    assert L.identify(docs.limit(0), model).count() == 0


def test_shares_add_up():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 50, 40)
    shares = L.language_shares(rng.normal(0, 5, (6, sizes.sum())), sizes)
    assert np.allclose(shares.sum(axis=0), 1, atol=1e-4)
