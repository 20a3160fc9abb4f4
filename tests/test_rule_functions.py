"""Functions in rule bodies, patterns over facts and declared entities, on small made-up facts."""

import pytest
from pyspark.sql import functions as F

from lexigraph.operators import ontology as O
from lexigraph.plans import ontology_queries as OQ

SCHEMA = "subject string, predicate string, object string, datatype string, lang string"
AXIOMS = "kind string, cls string, super_cls string, predicate string, value string"


def facts(spark, *rows):
    return spark.createDataFrame([(*r, None) for r in rows], SCHEMA)


def test_unregistered_function_is_rejected(spark):
    rule = O.Rule(7, (O.Atom("kg:a", ("?x", "?y")), O.Atom("fn:missing", ("?y",))), (O.Atom("kg:b", ("?x", "?y")),))
    with pytest.raises(ValueError, match="rule 7 calls the unregistered function fn:missing"):
        O.derive_once(facts(spark, ("kg:x", "kg:a", "kg:y", None)), [rule], {})


def test_function_name_must_look_like_a_call(spark):
    with pytest.raises(ValueError, match="must start with"):
        O.check_calls([], {"kg:double": OQ.at_least})


def test_bound_variable_is_tested_not_overwritten(spark):
    rule = O.Rule(1, (O.Atom("kg:stem", ("?x", "?p")), O.Atom("fn:split", ("?x", "_", "?p", "?i"))), (O.Atom("kg:rest", ("?x", "?i")),))
    given = facts(
        spark, ("ab_1_2", "kg:stem", "ab", "xsd:string"), ("cd_3", "kg:stem", "other", "xsd:string"), ("ef", "kg:stem", "ef", "xsd:string"))
    got = [tuple(r)[:4] for r in O.derive_once(given, [rule], {"fn:split": OQ.split_name}).collect()]
    assert got == [("ab_1_2", "kg:rest", "1_2", "xsd:string")]


def test_only_decimal_numbers_compare(spark):
    values = [" 0.93 ", "0.9", "0.89", "n/a", "1e3", "+2", "", "."]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    holds, _ = OQ.at_least(F.col("v"), F.lit("0.9"))
    assert [r.v for r in df.where(holds).collect()] == [" 0.93 ", "0.9", "+2"]


def test_own_functions_take_part_in_inference(spark):
    rules = spark.createDataFrame(
        [(1, [("kg:score", ["?x", "?v"]), ("fn:atLeast", ["?v", "0.5"])], [("rdf:type", ["?x", "kg:Good"])])],
        "rule_id int, body array<struct<predicate string, args array<string>>>, head array<struct<predicate string, args array<string>>>")
    axioms = spark.createDataFrame([("subclass", "kg:Good", "kg:Thing", None, None)], AXIOMS)
    given = facts(spark, ("kg:a", "kg:score", "0.7", "xsd:double"), ("kg:b", "kg:score", "0.2", "xsd:double"))
    closure, _ = O.materialize_facts(given, axioms, rules, 2026, functions={"fn:atLeast": OQ.at_least})
    assert {(r.subject, r.object) for r in closure.where("predicate = 'rdf:type'").collect()} == {("kg:a", "kg:Good"), ("kg:a", "kg:Thing")}


def test_entities_have_kinds_and_stated_classes(spark):
    given = facts(
        spark, ("kg:a", "rdf:type", "kg:T", None), ("kg:a", "rdf:type", "kg:S", None), ("kg:a", "kg:likes", "kg:b", None),
        ("kg:a", "kg:likes", "5", "xsd:integer"), ("kg:a", "rdfs:label", "A", "xsd:string"))
    axioms = spark.createDataFrame([("has_value", "kg:D", None, "kg:role", "kg:chief")], AXIOMS)
    got = {(r.name, r.kind): r.classes for r in O.declare_entities(given, axioms).collect()}
    assert got == {
        ("kg:T", "class"): None, ("kg:S", "class"): None, ("kg:D", "class"): None,
        ("kg:a", "individual"): ["kg:S", "kg:T"], ("kg:b", "individual"): [], ("kg:chief", "individual"): [],
        ("kg:likes", "object_property"): None, ("kg:likes", "data_property"): None, ("kg:role", "object_property"): None,
    }
