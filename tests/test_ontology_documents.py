"""Ontology documents come back as they were written, odd values included.  The odd rows are made up for the test."""

from lexigraph.sources import ontology_reader as R
from lexigraph.sources.ontology_document import ontology_lines, write_ontology_document
from lexigraph.sources.tables import Tables

FACT, AXIOM = "subject string, predicate string, object string, datatype string, lang string", "kind string, cls string, super_cls string, predicate string, value string, comment string"
RULE = "rule_id int, body array<struct<predicate:string,args:array<string>>>, head array<struct<predicate:string,args:array<string>>>"


def _back(spark, tmp_path, facts, axioms, rules):
    write_ontology_document(ontology_lines(facts, axioms, rules), str(tmp_path))
    return R.read_ontology_document(spark, f"{tmp_path}/document")


def _rows(df, *columns):
    return sorted((tuple(str(v) if v is not None else None for v in r) for r in df.select(*columns).distinct().collect()), key=lambda r: [x or "" for x in r])


def test_odd_values_survive(spark, tmp_path):
    text = ' a "b" \\ c\\\n(d) \\"\r\n"\nClassAssertion(kg:A kg:b)\n\t^^x@y é '
    facts = spark.createDataFrame([
        ("kg:x", "kg:note", text, "xsd:string", None), ("kg:x", "kg:note", "", "xsd:string", None), ("kg:x", "kg:size", "n/a", "xsd:integer", None),
        ("kg:x", "rdfs:label", " padded ", "xsd:string", "EN"), ("kg:x", "rdfs:comment", "kg:y", None, None), ("kg:x", "rdfs:comment", "kg:y", "xsd:string", None),
        ("kg:x", "rdf:type", "kg:A", None, None), ("kg:x", "owl:sameAs", "odd name (1)", None, None), ("odd \"name\n2", "kg:link", "é:ü", None, None),
        ("", "kg:link", "<http://a.example/b>", None, None), ("kg:x", "rdf:type", "5", "xsd:integer", None), ("kg:x", "kg:note", "\n", "odd type", None),
        ("kg:x", "kg:note", '"', "xsd:string", None), ("kg:x", "kg:note", "\\", "xsd:string", None)] * 2, FACT)
    axioms = spark.createDataFrame([
        ("subclass", "kg:A", "kg:B", None, None, None), ("subclass", "kg:A", "kg:C", None, None, ""), ("subclass", "kg:A", "kg:D", None, None, 'a\n"b"'),
        ("equivalent", "kg:E", "kg:B", None, None, "why"), ("equivalent", "kg:F", "kg:B", None, None, None), ("has_value", "kg:E", None, "kg:p", "kg:v", None),
        ("has_value", "kg:E", None, "kg:q", "odd value", None), ("has_value", "kg:G", None, "kg:p", "kg:v", None)], AXIOM)
    silent = spark.createDataFrame([("subclass", "kg:A", None, None, None, None), ("has_value", "kg:E", None, "kg:p", None, None)], AXIOM)
    rules = spark.createDataFrame([(1, [
        ("rdf:type", ["?x", "kg:A"]), ("rdf:type", ["?x", "?c"]), ("fn:atLeast", ["?v", "0.9"]), ("kg:p", ["?odd name", "kg:v"]), ("builtin:thisYear", ["?t"])],
        [("kg:q", ["?x", 'a "b"']), ("owl:sameAs", ["?x", "?v"])])], RULE)
    document = _back(spark, tmp_path, facts, axioms.unionByName(silent), rules)
    columns = ("subject", "predicate", "object", "datatype", "lang")
    assert _rows(R.facts_of(document), *columns) == _rows(facts, *columns)
    assert _rows(R.class_axioms_of(document), *axioms.columns) == _rows(axioms, *axioms.columns)
    assert R.rules_of(document).collect() == rules.collect()


def test_tables_come_back(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
        document = _back(spark, tmp_path, t.facts, t.class_axioms, t.rules)
        facts = t.facts.selectExpr("subject", "predicate", "object", "if(lang is null, datatype, 'xsd:string') datatype", "lang")
        assert _rows(R.facts_of(document), *facts.columns) == _rows(facts, *facts.columns)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert _rows(R.rules_of(document), "body", "head") == _rows(t.rules, "body", "head")


def test_documents_of_other_programs(spark, tmp_path):
    (tmp_path / "o.ofn").write_text("""Prefix(:=<http://a.example/#>)
Prefix( ex: = <http://b.example/> )

Ontology(<http://a.example/>
Declaration(Class(:Person))
SubClassOf(<http://b.example/Student> <http://a.example/#Person>)
SubClassOf(:Person ObjectSomeValuesFrom(:knows :Person))
  ClassAssertion(ex:Student <http://c.example/ann>)
AnnotationAssertion(rdfs:label ex:Student "two
lines")
)
""")
    rows = R.read_ontology_document(spark, str(tmp_path)).select("kind", "subject", "object", "datatype").collect()
    assert {tuple(r) for r in rows} == {
        ("subclass", "ex:Student", ":Person", None), ("fact", "http://c.example/ann", "ex:Student", None), ("fact", "ex:Student", "two\nlines", "xsd:string")}
