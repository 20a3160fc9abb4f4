"""Knowledge-base jobs: SQL statements where SQL states them, else a plain-Python fixpoint."""

import pytest

from compare import assert_same
from naive_inference import closure, load
from lexigraph.operators import ontology as O
from lexigraph.plans import ontology_queries as OQ
from lexigraph.sources.tables import Tables

SQL_NAMES = [
    "infer_types", "classify_defined", "same_individuals", "localized_labels", "list_rules",
    "iri_parts", "person_ages", "facts_text_roundtrip", "rule_functions", "declare_entities", "load_ontology_document",
]


@pytest.mark.parametrize("name", SQL_NAMES)
def test_job_matches_sql(spark, sf_dir, name):
    assert_same(getattr(OQ, name)(spark, sf_dir), sf_dir, getattr(OQ, name.upper() + "_SQL"))


@pytest.fixture(scope="module")
def expected_closure(request):
    from conftest import data_dir

    facts, axioms, rules = load(data_dir("sf0.01"))
    return facts, closure(facts, axioms, rules, OQ.AS_OF)


def test_apply_rules_matches_naive_fixpoint(spark, sf_dir, expected_closure):
    asserted, want = expected_closure
    got = OQ.apply_rules(spark, sf_dir).collect()
    rows = {(r.subject, r.predicate, r.object, r.datatype, r.lang): r.asserted for r in got}
    assert len(rows) == len(got)
    assert set(rows) == want
    assert all(flag == (fact in asserted) for fact, flag in rows.items())


def test_closure_queries_match_naive_fixpoint(spark, sf_dir, expected_closure):
    asserted, want = expected_closure
    t = Tables(spark, sf_dir)
    closure, lineage = O.materialize_facts(t.facts, t.class_axioms, t.rules, this_year=OQ.AS_OF)
    closure = closure.cache()
    types = {(s, o) for s, p, o, _, _ in want if p == "rdf:type"}
    got = {(r.cls, r.individual) for r in O.instances_of(closure, OQ.SELECTED_CLASSES).collect()}
    assert got == {(c, x) for x, c in types if c in OQ.SELECTED_CLASSES}
    got = {(r.subject, r.cls) for r in O.types_of(closure).collect()}
    assert got == types
    got = {(r.subject, r.object, r.datatype, r.lang) for r in O.property_values(closure, OQ.LOCATION_PROPERTY).collect()}
    assert got == {(s, o, d, lg) for s, p, o, d, lg in want if p == OQ.LOCATION_PROPERTY}
    regions = {x for x, c in types if c == OQ.REGION_CLASS}
    objs = spark.createDataFrame([(r,) for r in sorted(regions)], "object string")
    got = {(r.object, r.subject) for r in O.inverse_values(closure, OQ.LOCATION_PROPERTY, objs).collect()}
    assert got == {(o, s) for s, p, o, _, _ in want if p == OQ.LOCATION_PROPERTY and o in regions}
    projects = {x for x, c in types if c == OQ.PROJECT_CLASS}
    got = {(r.subject, r.predicate, r.object) for r in O.describe_individuals(closure, OQ.PROJECT_CLASS).collect()}
    assert got == {(s, p, o) for s, p, o, _, _ in want if s in projects and p != "rdf:type"}
    spo = {(s, p, o) for s, p, o, _, _ in want}
    cands = spark.createDataFrame(
        [("kg:x_missing", "rdf:type", "kg:Person")] + [(s, p, o) for s, p, o in sorted(spo)[:50]],
        "subject string, predicate string, object string",
    )
    for r in O.entailed(closure, cands).collect():
        assert r.entailed == ((r.subject, r.predicate, r.object) in spo)
    rows = lineage.collect()
    got = {(r.subject, r.predicate, r.object, r.datatype, r.lang) for r in rows}
    assert len(got) == len(rows)
    assert got == want - asserted
    assert all(r["round"] >= 1 and r.premises for r in rows)


def test_graph_pattern_matches_naive_join(spark, sf_dir, expected_closure):
    _, want = expected_closure
    links = {}
    for s, p, o, _, _ in want:
        links.setdefault(p, set()).add((s, o))
    types = links["rdf:type"]
    accuracy = {}
    for model, value in links["kg:hasAccuracy"]:
        if value.strip().replace(".", "", 1).isdigit():
            accuracy[model] = max(accuracy.get(model, 0.0), float(value))
    expected = {
        (author, region, project, model, accuracy.get(model))
        for project, model in links["kg:produces"] if (project, "kg:Project") in types and (model, "kg:TunedModel") in types
        for other, author in links["kg:hasAuthor"] if other == project
        for person, region in links["kg:locatedIn"] if person == author and (region, "kg:Region") in types
    }
    got = [tuple(r) for r in OQ.answer_graph_pattern(spark, sf_dir).collect()]
    assert expected and len(got) == len(expected) and set(got) == expected


def test_entailed_job_candidates(spark, sf_dir):
    rows = OQ.entailed(spark, sf_dir).collect()
    per_subject = {}
    for r in rows:
        per_subject.setdefault(r.subject, []).append(r)
    assert per_subject and all(len(v) == len(OQ.CANDIDATE_REGIONS) + 1 for v in per_subject.values())


def test_round_limit_raises(spark, sf_dir):
    t = Tables(spark, sf_dir)
    with pytest.raises(RuntimeError):
        O.materialize_facts(t.facts, t.class_axioms, t.rules, this_year=OQ.AS_OF, max_rounds=1)
