"""What is derived for one question equals that part of the full closure.  The knowledge base is made up for the test."""

import pytest

from naive_inference import closure
from lexigraph.operators import demand as D
from lexigraph.operators import ontology as O

FACTS = {(*f, None, None) for f in [
    ("a", "rdf:type", "Dog"), ("a", "owl:sameAs", "b"), ("b", "likes", "c"), ("c", "rdf:type", "Cat"), ("d", "chases", "c"), ("d", "rdf:type", "Hound"),
    ("Hound", "owl:sameAs", "Tracker"), ("x", "near", "y"), ("y", "near", "z"), ("c", "home", "farm"), ("e", "rdf:type", "FarmCat"), ("e", "colour", "red")]}
AXIOMS = [
    ("subclass", "Dog", "Animal", None, None), ("subclass", "Cat", "Animal", None, None), ("subclass", "Tracker", "Dog", None, None),
    ("equivalent", "FarmCat", "Cat", None, None), ("has_value", "FarmCat", None, "home", "farm")]
RULES = [
    (1, [("near", ["?a", "?b"]), ("near", ["?b", "?c"])], [("near", ["?a", "?c"])]),
    (2, [("likes", ["?a", "?b"]), ("rdf:type", ["?b", "FarmCat"])], [("friend", ["?a", "?b"]), ("rdf:type", ["?a", "Friendly"])]),
    (3, [("chases", ["?a", "?b"]), ("rdf:type", ["?b", "?k"])], [("chasesKind", ["?a", "?k"])])]
ATOM = "array<struct<predicate:string,args:array<string>>>"


@pytest.mark.parametrize("predicates, classes", [(["near"], []), (["friend"], ["Dog"]), (["chasesKind"], []), ([], ["Friendly"])])
def test_answers_equal_the_full_closure(spark, predicates, classes):
    named = [(i, *([{"predicate": p, "args": a} for p, a in side] for side in sides)) for i, *sides in RULES]
    full = closure(set(FACTS), AXIOMS, named, 2026)
    got = D.answer_facts(
        spark.createDataFrame(sorted(FACTS), "subject string, predicate string, object string, datatype string, lang string"),
        spark.createDataFrame(AXIOMS, "kind string, cls string, super_cls string, predicate string, value string"),
        spark.createDataFrame(RULES, f"rule_id int, body {ATOM}, head {ATOM}"), predicates, classes).collect()
    asked = lambda p, o: p in predicates or (p == O.RDF_TYPE and o in classes)
    want = {f: f in FACTS for f in full if asked(f[1], f[2])}
    assert want and {tuple(r)[:5]: r["asserted"] for r in got if asked(r["predicate"], r["object"])} == want
    assert len(got) < len(full)


def test_demand_follows_rules_and_definitions():
    program = [O.Rule(i, *(tuple(O.Atom(p, tuple(a)) for p, a in side) for side in sides)) for i, *sides in RULES]
    axioms = [dict(zip(("kind", "cls", "super_cls", "predicate", "value"), a)) for a in AXIOMS]
    assert D.trace_demand(["near"], [], axioms, program) == D.Demand({"near", O.SAME_AS}, set())
    need = D.trace_demand(["friend"], [], axioms, program)
    assert (need.predicates, need.classes) == ({"friend", "likes", "home", O.SAME_AS}, {"FarmCat", "Cat"})
    assert D.trace_demand(["chasesKind"], [], axioms, program).all_types
