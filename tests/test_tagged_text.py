"""Jobs over tagged tokens: against their DuckDB statements, and small hand-made cases."""

import re

import pytest

from pyspark.sql import functions as F

from compare import assert_same
from lexigraph.operators import relations as R
from lexigraph.plans import tagged_text as TT
from lexigraph.plans import term_weights as TW

CASES = [
    (TT.extract_relations, TT.EXTRACT_RELATIONS_SQL),
    (TT.score_relations, TT.SCORE_RELATIONS_SQL),
    (TT.lemma_pos_counts, TT.LEMMA_POS_COUNTS_SQL),
    (TT.lemma_tfidf, TT.LEMMA_TFIDF_SQL),
    (TW.ngram_tfidf, TW.NGRAM_TFIDF_SQL),
]
SCHEMA = "doc_id long, sent_idx int, tok_idx int, word string, lemma string, tag string"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, job, sql):
    assert assert_same(job(spark, sf_dir), sf_dir, sql) > 0


def tagged(spark, *sentences):
    """Tokens of sentences written as word/lemma/tag; an empty lemma or tag is null."""
    return spark.createDataFrame([
        (doc, 0, i, *(x or None for x in token.split("/")))
        for doc, sentence in enumerate(sentences) for i, token in enumerate(sentence.split())
    ], SCHEMA)


def test_phrases_become_triples(spark):
    found = R.extract_relations(tagged(
        spark,
        "The/the/DT model/model/NN was/be/VBD trained/train/VBN on/on/IN it/it/PRP ././.",
        "We/we/PRP see/see/VBP data/data/NNS beat/beat/VBP noise/noise/NN",
        "Models/model/NNS ,/,/, run/run/VBP code/code/NN",
        "Models/model/NNS of/of/IN code/code/NN",
        "Models/model/NNS x/x/ run/run/VBP code/code/NN",
    ))
    rows = [(r.doc_id, r.triple_idx, r.subject, r.predicate, r.object) for r in found.orderBy("doc_id", "triple_idx").collect()]
    assert rows == [
        (0, 0, "The model", "was trained on", "it"),
        (1, 0, "We", "see", "data"),
        (1, 1, "data", "beat", "noise"),
    ]


def test_graph_joins_cases_and_counts_documents(spark):
    graph = R.relation_graph(R.extract_relations(tagged(
        spark,
        "The/the/DT models/model/NNS were/be/VBD trained/train/VBN on/on/IN our/our/PRP$ data/data/NN",
        "Model/Model/NNP trained/train/VBD Data//NNP",
        "Models/model/NNS do/do/VBP Not/not/RB train/train/VB data/data/NNS",
        "They/they/PRP train/train/VBP data/data/NNS",
    )))
    rows = sorted(tuple(r) for r in graph.collect())
    assert rows == [("model", "train", "data", False, 2, 2), ("model", "train", "data", True, 1, 1)]


def test_no_tokens_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert R.relation_graph(R.extract_relations(empty)).count() == 0


def test_chance_phrases_score_below_real_relations(spark):
    scored = R.score_relations(R.extract_relations(tagged(
        spark,
        *(f"Models/model/NNS use/use/VBP {x}/{x}/NNS" for x in ("images", "words", "numbers")),
        "models/model/NNS USE/use/VBP Images/image/NNS",
        *["Cats/cat/NNS greet/greet/VBP dogs/dog/NNS"] * 5,
    ))).collect()
    found = {r.predicate: (r.n_pairs, r.confidence) for r in scored}
    assert len(scored) == 9
    assert {p: n for p, (n, _) in found.items()} == {"use": 3, "USE": 3, "greet": 1}
    assert 0 < found["greet"][1] < found["use"][1] == found["USE"][1] < 1


def test_relations_are_lifted_to_kinds(spark):
    senses = spark.createDataFrame(
        [("dog", "n", 1, "dog1"), ("dog", "n", 2, "other"), ("cat", "n", 1, "cat1"), ("chase", "v", 1, "chase1")],
        "lemma string, pos string, sense_no int, synset_id string")
    # Two ways lead from a dog to an animal.
    pointers = spark.createDataFrame(
        [("dog1", "@", "pet"), ("pet", "@", "animal"), ("dog1", "@", "animal"), ("cat1", "@", "animal"), ("other", "@", "thing")],
        "src string, relation string, dst string")
    rows = R.generalise_relations(R.extract_relations(tagged(
        spark,
        "The/the/DT Dog/dog/NN chased/chase/VBD a/a/DT cat/cat/NN",
        "Cats/cat/NNS chase/chase/VBP dogs/dog/NNS ././. Dogs/dog/NNS chase/chase/VBP cats/cat/NNS",
        "Dogs/dog/NNS chase/chase/VBP stones/stone/NNS",
    )), senses, pointers).collect()
    found = {(r.subject_synset, r.object_synset): (r.n, r.n_docs) for r in rows}
    assert {r.relation for r in rows} == {"chase"} and len(rows) == len(found)
    assert found == {
        ("dog1", "cat1"): (2, 2), ("dog1", "animal"): (2, 2), ("pet", "cat1"): (2, 2), ("pet", "animal"): (2, 2),
        ("animal", "cat1"): (2, 2), ("animal", "animal"): (3, 2),
        ("cat1", "dog1"): (1, 1), ("cat1", "pet"): (1, 1), ("cat1", "animal"): (1, 1), ("animal", "dog1"): (1, 1), ("animal", "pet"): (1, 1),
    }


def test_lifted_triples_stay_in_place_until_the_totals(spark):
    senses = spark.createDataFrame([("dog", "n", 1, "dog1"), ("cat", "n", 1, "cat1")], "lemma string, pos string, sense_no int, synset_id string")
    pointers = spark.createDataFrame([("dog1", "@", "animal")], "src string, relation string, dst string")
    # The second sentence comes twice in its document; the third has a noun without a lemma.
    tokens = tagged(spark, "Dogs/dog/NNS chase/chase/VBP cats/cat/NNS", "Dogs/dog/NNS chase/chase/VBP cats/cat/NNS", "Dogs/dog/NNS chase/chase/VBP cat//NN")
    again = tokens.where("doc_id = 1").withColumn("sent_idx", F.lit(1)).select(tokens.columns)
    lifted = R.generalise_relations(R.extract_relations(tokens.unionByName(again)), senses, pointers)
    assert {(r.subject_synset, r.object_synset, r.n, r.n_docs) for r in lifted.collect()} == {("dog1", "cat1", 4, 3), ("animal", "cat1", 4, 3)}
    plan = lifted._jdf.queryExecution().sparkPlan().toString() + lifted._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*_synset[^)]*doc_id", plan)
