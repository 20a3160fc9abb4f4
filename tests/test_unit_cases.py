"""Hand-made cases for the column functions and operators, odd rows included."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexigraph.functions import text as T
from lexigraph.operators import features as FE
from lexigraph.operators import graph as G
from lexigraph.operators import lexicon as L
from lexigraph.operators import ontology as O


def _col_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", expr(F.col("v")).alias("o")).orderBy("i").collect()]


def java_split(s):
    parts = s.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if s == "":
        return [""]
    if parts == [""]:
        return []
    return parts


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=" ab\n\t", max_size=8), min_size=1, max_size=40))
def test_split_words_matches_java_split(spark, values):
    assert _col_values(spark, values, T.split_words) == [java_split(v) for v in values]


def test_split_words_fixed_cases(spark):
    assert _col_values(spark, [" a  b  ", "", "  ", "a\nb"], T.split_words) == [["", "a", "", "b"], [""], [], ["a\nb"]]


def test_camel_case_and_cleaning(spark):
    assert _col_values(spark, ["has a top score", "v1.2", "is v1.2", "uses mRNA", "a;is x"], T.camel_case) == [
        "hasaTopScore", "v1.2", "isV12", "usesMRNA", "a;isx",
    ]
    assert _col_values(spark, ["a/b(1),c"], T.sanitize_identifier) == ["a_b_1_,c"]
    assert _col_values(spark, ["model", "models", "theModel"], lambda c: T.substitute_name(c, F.lit("net.txt"))) == [
        "net.txt", "net.txts", "theModel",
    ]
    assert _col_values(spark, ["net.txt", "atxt"], T.strip_extension) == ["net", "atxt"]


def test_idf_and_scores(spark):
    texts = spark.createDataFrame([(1, "a a b"), (2, "a c c"), (3, "a c")], "file_id long, content string")
    w = {(r.file_id, r.term): r for r in FE.tfidf(FE.file_terms(texts), texts).collect()}
    assert abs(w[(1, "a")].idf) < 1e-12
    assert abs(w[(1, "b")].idf - math.log(4 / 2)) < 1e-9
    assert abs(w[(2, "c")].tfidf - 2 * math.log(4 / 3)) < 1e-9
    s = {r.term: r for r in FE.term_scores(FE.term_frequencies(FE.file_terms(texts)), texts).collect()}
    assert abs(s["c"].score_last - math.log(4 / 3)) < 1e-9
    assert abs(s["c"].score_max - 2 * math.log(4 / 3)) < 1e-9


def test_closure_terminates_on_a_cycle(spark):
    e = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "src string, dst string")
    got = {(r.src, r.dst): r.depth for r in G.transitive_closure(e, 20).collect()}
    assert got[("a", "c")] == 2 and got[("a", "a")] == 3 and len(got) == 9


def test_defined_classes_both_ways(spark):
    facts = spark.createDataFrame(
        [("x", "rdf:type", "P", None, None), ("x", "r", "u", None, None), ("x", "s", "v", None, None),
         ("y", "rdf:type", "E", None, None), ("z", "rdf:type", "P", None, None), ("z", "r", "u", None, None)],
        "subject string, predicate string, object string, datatype string, lang string",
    )
    axioms = spark.createDataFrame(
        [("subclass", "M", "P", None, None, None), ("equivalent", "E", "P", None, None, None),
         ("has_value", "E", None, "r", "u", None), ("has_value", "E", None, "s", "v", None)],
        "kind string, cls string, super_cls string, predicate string, value string, comment string",
    )
    got = {tuple(r) for r in O.classify_defined(facts, axioms).collect()}
    assert got == {("x", "rdf:type", "E"), ("y", "rdf:type", "P"), ("y", "r", "u"), ("y", "s", "v")}


def test_label_fallbacks(spark):
    facts = spark.createDataFrame(
        [("e1", "rdfs:label", "cs label", "cs"), ("e1", "rdfs:label", "plain", None),
         ("e2", "rdfs:label", "de label", "de"), ("e2", "rdfs:label", " padded ", None),
         ("e3", "rdfs:label", "nur de", "de"), ("e4", "rdfs:label", "english", "EN")],
        "subject string, predicate string, object string, lang string",
    )
    got = {r.subject: (r.label, r.lang_used) for r in O.localized_labels(facts, ["en", "cs"]).collect()}
    assert got == {"e1": ("cs label", "cs"), "e2": (" padded ", None), "e3": (None, None), "e4": ("english", "en")}


def test_iri_parts_first_separator(spark):
    facts = spark.createDataFrame([("x#y#z", "p", "xyz", None)], "subject string, predicate string, object string, datatype string")
    got = {tuple(r) for r in O.iri_parts(facts, "#").collect()}
    assert got == {("x#y#z", "x", "y#z")}


def test_base_forms_exceptions_rules_and_blocks(spark):
    senses = spark.createDataFrame(
        [("ax", "n", 1, "n1", 1), ("axis", "n", 1, "n2", 1), ("box", "n", 1, "n3", 1), ("glass", "n", 1, "n4", 1),
         ("box_car", "n", 1, "n5", 1), ("car", "n", 1, "n6", 1)],
        "lemma string, pos string, sense_no int, synset_id string, word_no int",
    )
    inflections = spark.createDataFrame(
        [("n", "axes", "ax", 1), ("n", "axes", "axis", 2)], "pos string, form string, base string, rank int"
    )
    words = spark.createDataFrame([("axes",), ("boxes",), ("glass",), ("boxes_cars",), ("as",)], "word string")
    got = {(r.word, r.pos, r.base, r.rank) for r in L.base_forms(words, senses, inflections).collect()}
    assert got == {("axes", "n", "ax", 1), ("axes", "n", "axis", 2), ("boxes", "n", "box", 1), ("boxes_cars", "n", "box_car", 1)}


def test_compound_adverbs_have_no_base_by_rule(spark):
    senses = spark.createDataFrame(
        [("well-known", "r", 1, "r1", 1), ("well-known", "a", 1, "a1", 1)], "lemma string, pos string, sense_no int, synset_id string, word_no int")
    inflections = spark.createDataFrame([("r", "best", "well", 1), ("a", "best", "well", 1)], "pos string, form string, base string, rank int")
    words = spark.createDataFrame([("best-known",), ("best",)], "word string")
    got = {tuple(r) for r in L.base_forms(words, senses, inflections).collect()}
    assert got == {("best-known", "a", "well-known", 1), ("best", "a", "well", 1), ("best", "r", "well", 1)}
