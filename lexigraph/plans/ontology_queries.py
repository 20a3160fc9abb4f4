"""Knowledge-base jobs: inference, closure queries, labels, rules, exports.

Jobs over inferred facts run the inference loop first, with the current year
fixed to ``AS_OF`` so results do not depend on the clock.  Jobs that ask about
some properties and classes only derive no more than their answer needs.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import demand, explanations
from lexigraph.operators import ontology as O
from lexigraph.operators import triples as TR
from lexigraph.plans.corpus_reports import materialize
from lexigraph.runtime import output_dir, scratch_dir
from lexigraph.sources.facts_text import read_facts_text, write_facts_text
from lexigraph.sources import ontology_reader as OR
from lexigraph.sources.ontology_document import ontology_lines, write_ontology_document
from lexigraph.sources.tables import Tables

# The current year the rule function binds in the registered jobs.
AS_OF = 2026
# Classes, property and regions the registered closure queries ask about.
SELECTED_CLASSES = ("kg:Agent", "kg:Artifact", "kg:NorthResearcher", "kg:ChildOfMarriedParents", "kg:EvaluatedModel")
LOCATION_PROPERTY = "kg:locatedIn"
REGION_CLASS = "kg:Region"
PROJECT_CLASS = "kg:Project"
PERSON_CLASS = "kg:Person"
CANDIDATE_REGIONS = (
    "kg:region_north", "kg:region_south", "kg:region_east", "kg:region_west", "kg:region_central", "kg:region_isles",
)
CANDIDATE_CLASS = "kg:ChildOfMarriedParents"
PREFERRED_LANGS = ("en", "cs")
ACCURACY_PROPERTY = "kg:hasAccuracy"
# Authors from a region, their projects and the tuned models those made.
AUTHORS_OF_MODELS = (
    O.Atom(O.RDF_TYPE, ("?project", PROJECT_CLASS)),
    O.Atom("kg:produces", ("?project", "?model")),
    O.Atom(O.RDF_TYPE, ("?model", "kg:TunedModel")),
    O.Atom("kg:hasAuthor", ("?project", "?author")),
    O.Atom(LOCATION_PROPERTY, ("?author", "?region")),
    O.Atom(O.RDF_TYPE, ("?region", REGION_CLASS)),
)
# Rules over registered functions: parts of project names, and models of high accuracy.
FUNCTION_RULES = (
    O.Rule(1, (O.Atom(O.RDF_TYPE, ("?x", PROJECT_CLASS)), O.Atom("fn:iriParts", ("?x", "_", "?p", "?i"))),
           (O.Atom("kg:hasStem", ("?x", "?p")), O.Atom("kg:hasId", ("?x", "?i")))),
    O.Rule(2, (O.Atom(ACCURACY_PROPERTY, ("?x", "?v")), O.Atom("fn:atLeast", ("?v", "0.9"))),
           (O.Atom(O.RDF_TYPE, ("?x", "kg:AccurateModel")),)),
)


def closure_and_lineage(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, base_dir)
    return O.materialize_facts(t.facts, t.class_axioms, t.rules, this_year=AS_OF)


def needed_closure(spark: SparkSession, base_dir: str, predicates: Sequence[str] = (), classes: Sequence[str] = ()) -> DataFrame:
    """The closure's facts of the given predicates and classes; others can be missing."""
    t = Tables(spark, base_dir)
    return demand.answer_facts(t.facts, t.class_axioms, t.rules, predicates, classes, this_year=AS_OF)


def apply_rules(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every fact that follows from assertions, class axioms and rules, written as a table."""
    closure, _ = closure_and_lineage(spark, base_dir)
    result, _ = materialize(closure, "apply_rules", out_dir)
    return result


def explain_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One justification per inferred fact: first round, rule and premises."""
    _, lineage = closure_and_lineage(spark, base_dir)
    return lineage


def full_explanations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why each individual belongs to each of its inferred classes, down to stated facts."""
    t = Tables(spark, base_dir)
    return explanations.explain_types(t.facts, t.class_axioms, t.rules, this_year=AS_OF)


def instances_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct and inferred members of the selected classes."""
    return O.instances_of(needed_closure(spark, base_dir, classes=SELECTED_CLASSES), SELECTED_CLASSES)


def property_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """All values of the location property, derived ones included."""
    return O.property_values(needed_closure(spark, base_dir, [LOCATION_PROPERTY]), LOCATION_PROPERTY)


def inverse_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which individuals are located in each region, derived links included."""
    closure = needed_closure(spark, base_dir, [LOCATION_PROPERTY], [REGION_CLASS])
    regions = closure.where((F.col("predicate") == O.RDF_TYPE) & (F.col("object") == REGION_CLASS)).select(
        F.col("subject").alias("object")
    )
    return O.inverse_values(closure, LOCATION_PROPERTY, regions)


def types_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every class of every individual, flagged asserted or inferred."""
    return O.types_of(needed_closure(spark, base_dir, [O.RDF_TYPE]))


def describe_individuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every object and data value of every project."""
    closure, _ = closure_and_lineage(spark, base_dir)
    return O.describe_individuals(closure, PROJECT_CLASS)


def entailed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each person is located in each region, and whether they are a child of married parents."""
    closure = needed_closure(spark, base_dir, [LOCATION_PROPERTY], [CANDIDATE_CLASS])
    persons = Tables(spark, base_dir).facts.where((F.col("predicate") == O.RDF_TYPE) & (F.col("object") == PERSON_CLASS)).select(
        "subject"
    ).distinct()
    located = persons.select(
        "subject", F.lit(LOCATION_PROPERTY).alias("predicate"),
        F.explode(F.array(*[F.lit(r) for r in CANDIDATE_REGIONS])).alias("object"),
    )
    typed = persons.select("subject", F.lit(O.RDF_TYPE).alias("predicate"), F.lit(CANDIDATE_CLASS).alias("object"))
    return O.entailed(closure, located.unionByName(typed))


def answer_graph_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which authors from which region built which tuned models, and how accurate those are."""
    types, links = ([a for a in AUTHORS_OF_MODELS if (a.predicate == O.RDF_TYPE) == is_type] for is_type in (True, False))
    closure = needed_closure(spark, base_dir, [ACCURACY_PROPERTY, *(a.predicate for a in links)], [a.args[1] for a in types])
    accuracy = O.greatest_number(closure, ACCURACY_PROPERTY).withColumnsRenamed({"subject": "model", "value": "accuracy"})
    return O.match_pattern(closure, AUTHORS_OF_MODELS).join(accuracy, "model", "left").select(
        "author", "region", "project", "model", "accuracy")


def split_name(name: Column, separator: Column, before: Column | None, after: Column | None):
    """Rule function: binds the text before and after the first separator; fails without one."""
    at = F.position(separator, name)
    left, right = F.substring(name, F.lit(1), at - 1), F.substr(name, at + F.length(separator))
    return at > 0, {2: (left, "xsd:string"), 3: (right, "xsd:string")}


def at_least(value: Column, least: Column):
    """Rule function: holds for a decimal number that is no smaller than ``least``."""
    return O.decimal_number(value) >= least.cast("double"), {}


RULE_FUNCTIONS_SQL = r"""
WITH f AS (SELECT DISTINCT subject AS x, predicate, object, trim(object) AS v FROM facts),
p AS (SELECT x, instr(x, '_') AS i FROM f WHERE predicate = 'rdf:type' AND object = 'kg:Project' AND instr(x, '_') > 0)
SELECT DISTINCT x AS subject, 'kg:hasStem' AS predicate, substr(x, 1, i - 1) AS object, 'xsd:string' AS datatype FROM p
UNION SELECT x, 'kg:hasId', substr(x, i + 1), 'xsd:string' FROM p
UNION SELECT x, 'rdf:type', 'kg:AccurateModel', NULL FROM f
WHERE predicate = 'kg:hasAccuracy' AND regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND try_cast(v AS DOUBLE) >= 0.9
"""


def rule_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts derived by rules that call functions registered here."""
    functions = {"fn:iriParts": split_name, "fn:atLeast": at_least}
    return O.derive_once(Tables(spark, base_dir).facts, FUNCTION_RULES, functions).select(
        "subject", "predicate", "object", "datatype")


DECLARE_ENTITIES_SQL = """
WITH own AS (SELECT predicate, datatype FROM facts WHERE NOT regexp_matches(predicate, '^(rdf|rdfs|owl):')),
e AS (
  SELECT cls AS name, 'class' AS kind FROM class_axioms UNION SELECT super_cls, 'class' FROM class_axioms
  UNION SELECT object, 'class' FROM facts WHERE predicate = 'rdf:type'
  UNION SELECT subject, 'individual' FROM facts
  UNION SELECT object, 'individual' FROM facts WHERE datatype IS NULL AND predicate <> 'rdf:type'
  UNION SELECT value, 'individual' FROM class_axioms
  UNION SELECT predicate, 'object_property' FROM own WHERE datatype IS NULL
  UNION SELECT predicate, 'object_property' FROM class_axioms WHERE NOT regexp_matches(predicate, '^(rdf|rdfs|owl):')
  UNION SELECT predicate, 'data_property' FROM own WHERE datatype IS NOT NULL),
t AS (SELECT subject AS name, list_sort(list(DISTINCT object)) AS cs FROM facts WHERE predicate = 'rdf:type' GROUP BY subject)
SELECT name, kind, CASE WHEN kind = 'individual' THEN coalesce(cs, []) END AS classes
FROM e LEFT JOIN t USING (name) WHERE name IS NOT NULL
"""


def declare_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every class, individual and property in use, individuals with their classes."""
    t = Tables(spark, base_dir)
    return O.declare_entities(t.facts, t.class_axioms)


_SUBCLASS_CLOSURE_SQL = """
sc_e AS (SELECT DISTINCT cls AS src, super_cls AS dst FROM class_axioms WHERE kind = 'subclass'),
sc(src, dst) AS (SELECT src, dst FROM sc_e UNION SELECT sc.src, sc_e.dst FROM sc JOIN sc_e ON sc.dst = sc_e.src)"""

INFER_TYPES_SQL = f"""
WITH RECURSIVE {_SUBCLASS_CLOSURE_SQL},
types AS (SELECT DISTINCT subject AS individual, object AS cls FROM facts WHERE predicate = 'rdf:type'),
allt AS (SELECT individual, cls FROM types UNION SELECT individual, sc.dst FROM types JOIN sc ON sc.src = types.cls)
SELECT individual, cls, (individual, cls) IN (SELECT (individual, cls) FROM types) AS asserted FROM allt
"""


def infer_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every individual with all superclasses of its asserted classes."""
    t = Tables(spark, base_dir)
    return O.infer_types(t.facts, t.class_axioms)


CLASSIFY_DEFINED_SQL = f"""
WITH RECURSIVE {_SUBCLASS_CLOSURE_SQL},
types AS (SELECT DISTINCT subject, object AS cls FROM facts WHERE predicate = 'rdf:type'),
allt AS (SELECT subject, cls FROM types UNION SELECT subject, sc.dst FROM types JOIN sc ON sc.src = types.cls),
bases AS (SELECT cls, super_cls AS base FROM class_axioms WHERE kind = 'equivalent'),
conds AS (SELECT DISTINCT cls, predicate, value FROM class_axioms WHERE kind = 'has_value'),
need AS (SELECT cls, count(*) AS need FROM conds GROUP BY cls),
met AS (SELECT f.subject, c.cls, count(*) AS got
        FROM (SELECT DISTINCT subject, predicate, object FROM facts) f JOIN conds c ON c.predicate = f.predicate AND c.value = f.object
        GROUP BY ALL),
fwd AS (SELECT DISTINCT a.subject, 'rdf:type' AS predicate, b.cls AS object
        FROM allt a JOIN bases b ON a.cls = b.base JOIN met m ON m.subject = a.subject AND m.cls = b.cls
        JOIN need n ON n.cls = b.cls WHERE m.got = n.need),
back AS (SELECT t.subject, 'rdf:type' AS predicate, b.base AS object FROM types t JOIN bases b USING (cls)
         UNION SELECT t.subject, c.predicate, c.value FROM types t JOIN conds c USING (cls)),
d AS (SELECT * FROM fwd UNION SELECT * FROM back)
SELECT subject, predicate, object FROM d
WHERE (subject, predicate, object) NOT IN (SELECT (subject, predicate, object) FROM facts)
"""


def classify_defined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts derived through defined classes, both ways, not already asserted."""
    t = Tables(spark, base_dir)
    return O.classify_defined(t.facts, t.class_axioms)


SAME_INDIVIDUALS_SQL = """
WITH RECURSIVE e AS (SELECT subject AS a, object AS b FROM facts WHERE predicate = 'owl:sameAs'
                     UNION SELECT object, subject FROM facts WHERE predicate = 'owl:sameAs'),
reach(a, b) AS (SELECT a, b FROM e UNION SELECT reach.a, e.b FROM reach JOIN e ON reach.b = e.a)
SELECT a AS individual, least(a, min(b)) AS canonical FROM reach GROUP BY a
"""


def same_individuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Individuals stated identical, each with the smallest name of its group."""
    return O.same_individuals(Tables(spark, base_dir).facts)


LOCALIZED_LABELS_SQL = """
WITH l AS (SELECT subject, object AS label,
                  CASE WHEN lang IS NULL THEN 3 WHEN lower(lang) = 'en' THEN 1 WHEN lower(lang) = 'cs' THEN 2 END AS prio,
                  lower(lang) AS lang_used
           FROM facts WHERE predicate = 'rdfs:label'),
best AS (SELECT subject, arg_min(label, (prio, label)) AS label, arg_min(lang_used, (prio, label)) AS lang_used
         FROM l WHERE prio IS NOT NULL GROUP BY subject)
SELECT s.subject, label, lang_used FROM (SELECT DISTINCT subject FROM l) s LEFT JOIN best USING (subject)
"""


def localized_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each entity's label in the first preferred language (en, then cs), else its untagged label."""
    return O.localized_labels(Tables(spark, base_dir).facts, PREFERRED_LANGS)


LIST_RULES_SQL = """
SELECT rule_id,
       array_to_string(list_transform(body, lambda a: a.predicate || '(' || array_to_string(a.args, ', ') || ')'), ' ^ ')
       || ' -> ' ||
       array_to_string(list_transform(head, lambda a: a.predicate || '(' || array_to_string(a.args, ', ') || ')'), ' ^ ')
       AS text
FROM rules
"""


def list_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rules in readable text."""
    return O.list_rules(Tables(spark, base_dir).rules)


IRI_PARTS_SQL = """
WITH n AS (SELECT subject AS name FROM facts UNION SELECT object FROM facts WHERE datatype IS NULL)
SELECT name, substr(name, 1, instr(name, ':') - 1) AS prefix, substr(name, instr(name, ':') + 1) AS local
FROM n WHERE instr(name, ':') > 0
"""


def iri_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every entity name split at its first `:` into prefix and local part."""
    return O.iri_parts(Tables(spark, base_dir).facts, ":")


PERSON_AGES_SQL = f"""
SELECT DISTINCT subject, trim(object)::INTEGER AS birth_year, ({AS_OF} - trim(object)::INTEGER)::INTEGER AS age
FROM facts WHERE predicate = 'kg:hasBirthYear' AND regexp_matches(trim(object), '^[+-]?[0-9]+$')
"""


def person_ages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each individual's age from its stated birth year, as of the fixed current year."""
    return O.person_ages(Tables(spark, base_dir).facts, AS_OF)


FACTS_TEXT_ROUNDTRIP_SQL = "SELECT subject, predicate, object, datatype, lang FROM facts"


def facts_text_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Facts written one per line with escapes and read back unchanged."""
    path = os.path.join(out_dir or scratch_dir(spark, "facts_text"), "facts")
    write_facts_text(Tables(spark, base_dir).facts, path)
    return read_facts_text(spark, path)


def write_ontology(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entities, class axioms, assertions and rules as one functional-syntax document."""
    t = Tables(spark, base_dir)
    lines = ontology_lines(t.facts, t.class_axioms, t.rules)
    root = out_dir or output_dir(spark, "write_ontology")
    write_ontology_document(lines, os.path.join(root, "ontology"))
    return spark.read.parquet(os.path.join(root, "ontology", "lines"))


LOAD_ONTOLOGY_DOCUMENT_SQL = f"""
SELECT DISTINCT 'fact' AS kind, subject, predicate, object, CASE WHEN lang IS NULL THEN datatype ELSE 'xsd:string' END AS datatype, lang, NULL AS comment
FROM facts
UNION SELECT kind, cls, NULL, super_cls, NULL, NULL, comment FROM class_axioms WHERE kind <> 'has_value' AND super_cls IS NOT NULL
UNION SELECT kind, cls, predicate, value, NULL, NULL, NULL FROM class_axioms WHERE kind = 'has_value' AND predicate IS NOT NULL AND value IS NOT NULL
UNION SELECT 'rule', NULL, NULL, text, NULL, NULL, NULL FROM ({LIST_RULES_SQL})
"""


def load_ontology_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts, class axioms and rules of an ontology document as one table of statements.

    The document is written from the stored tables first.  A rule is its readable text.
    """
    t = Tables(spark, base_dir)
    folder = write_ontology_document(ontology_lines(t.facts, t.class_axioms, t.rules), scratch_dir(spark, "ontology"))
    document = OR.read_ontology_document(spark, os.path.join(folder, "document"))
    rules = O.list_rules(OR.rules_of(document)).select(F.lit("rule").alias("kind"), F.col("text").alias("object"))
    return document.where("kind <> 'rule'").drop("body", "head").unionByName(rules, allowMissingColumns=True).distinct()


def build_ontology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extracted triples as declared individuals and properties, assertions and class axioms with full IRIs."""
    t = Tables(spark, base_dir)
    kg = TR.knowledge_graph(t.triples, t.texts)
    return O.build_ontology(kg, t.class_axioms)
