"""Ontology documents in OWL 2 functional syntax.

Every fact, axiom and rule renders to one line independently, so the
document is a union of per-row projections; one global sort by (section,
line) orders it, and the text sink writes the sorted partitions in order.
Only quoted values can hold a line feed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Namespaces of the prefixes used in names (the W3C ones are standard).
DEFAULT_PREFIXES = {
    "kg": "http://lexigraph.example.org/kg#",
    "rdf": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "rdfs": "http://www.w3.org/2000/01/rdf-schema#",
    "owl": "http://www.w3.org/2002/07/owl#",
    "xsd": "http://www.w3.org/2001/XMLSchema#",
    "var": "urn:swrl:var#",
    "builtin": "http://lexigraph.example.org/builtin#",
    "fn": "http://lexigraph.example.org/function#",
}
# Names that can't stand as prefixed names are written under this one, percent-encoded.
NAME_SPACE = "urn:lexigraph:name:"
# Prefixes that mark a rule atom as a function call.
FUNCTION_PREFIXES = ("builtin:", "fn:")
ATOM_TYPE = T.StructType([T.StructField("predicate", T.StringType()), T.StructField("args", T.ArrayType(T.StringType()))])
DEFAULT_ONTOLOGY_IRI = "http://lexigraph.example.org/kg"
ANNOTATION_PREDICATES = ("rdfs:label", "rdfs:comment")
# Document sections, in output order.
SECTION_PREFIX, SECTION_OPEN, SECTION_DECLARATIONS, SECTION_AXIOMS, SECTION_ASSERTIONS, SECTION_RULES, SECTION_CLOSE = range(7)


def quoted(c: Column) -> Column:
    """A functional-syntax string literal."""
    return F.concat(F.lit('"'), F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"')), F.lit('"'))


def _is_plain(name: Column) -> Column:
    return name.rlike(rf"^({'|'.join(DEFAULT_PREFIXES)}):[\p{{L}}\p{{N}}_][\p{{L}}\p{{N}}_.-]*$")


def entity(name: Column | str) -> Column:
    """A name as it stands in a document."""
    name = F.col(name) if isinstance(name, str) else name
    return F.when(_is_plain(name), name).otherwise(F.concat(F.lit(f"<{NAME_SPACE}"), F.url_encode(name), F.lit(">")))


def literal(value: Column, datatype: Column, lang: Column) -> Column:
    """A quoted value with its language, else its datatype."""
    return (
        F.when(lang.isNotNull(), F.concat(quoted(value), F.lit("@"), F.url_encode(lang)))
        .when(datatype.isNotNull(), F.concat(quoted(value), F.lit("^^"), entity(datatype)))
        .otherwise(quoted(value))
    )


def _axiom(kind: str, *parts: Column | str) -> Column:
    """``kind(part part ...)``; parts given by column name are names of entities, null parts are left out."""
    return F.concat(F.lit(f"{kind}("), F.concat_ws(" ", *(entity(p) if isinstance(p, str) else p for p in parts)), F.lit(")"))


def _line(section: int, text: Column) -> Column:
    return F.struct(F.lit(section).alias("section"), text.alias("line"))


def _is_function(atom: Column) -> Column:
    return F.substring_index(atom["predicate"], ":", 1).isin(*(p.removesuffix(":") for p in FUNCTION_PREFIXES))


def _property_kind(atom: Column, body: Column) -> Column:
    """DataProperty when the atom's value also goes into or comes out of a function of the rule, else ObjectProperty."""
    values = F.flatten(F.transform(F.filter(body, _is_function), lambda x: x["args"]))
    is_data = F.coalesce(F.array_contains(values, F.get(atom["args"], 1)), F.lit(False))
    return F.when(is_data, F.lit("DataProperty")).otherwise(F.lit("ObjectProperty"))


def _rule_atoms(side: Column, body: Column) -> Column:
    def arg(a):
        variable = F.concat(F.lit("Variable("), entity(F.concat(F.lit("var:"), F.substr(a, F.lit(2)))), F.lit(")"))
        return F.when(a.startswith("?"), variable).when(_is_plain(a), a).otherwise(quoted(a))

    def atom(x):
        args = F.transform(x["args"], arg)
        of_class = (x["predicate"] == "rdf:type") & (F.size(x["args"]) == 2) & ~F.get(x["args"], 1).startswith("?")
        kind = (
            F.when(of_class, F.lit("ClassAtom"))
            .when(_is_function(x), F.lit("BuiltInAtom"))
            .otherwise(F.concat(_property_kind(x, body), F.lit("Atom")))
        )
        head = F.when(of_class, entity(F.get(x["args"], 1))).otherwise(entity(x["predicate"]))
        rest = F.when(of_class, F.slice(args, 1, 1)).otherwise(args)
        return F.concat(kind, F.lit("("), F.array_join(F.concat(F.array(head), rest), " "), F.lit(")"))

    return F.array_join(F.transform(side, atom), " ")


def ontology_lines(
    facts: DataFrame, class_axioms: DataFrame, rules: DataFrame,
    prefixes: dict[str, str] | None = None, iri: str = DEFAULT_ONTOLOGY_IRI,
) -> DataFrame:
    """(section, line) rows of the document; facts are taken as a set."""
    spark = facts.sparkSession
    prefixes = prefixes or DEFAULT_PREFIXES
    head = spark.createDataFrame(
        [(SECTION_PREFIX, f"Prefix({p}:=<{ns}>)") for p, ns in sorted(prefixes.items())]
        + [(SECTION_OPEN, f"Ontology(<{iri}>"), (SECTION_CLOSE, ")")],
        "section int, line string",
    )
    f = facts.select("subject", "predicate", "object", "datatype", "lang").dropna(subset=["subject", "predicate", "object"]).distinct()
    is_ind = F.col("datatype").isNull() & F.col("lang").isNull()
    annotation = F.col("predicate").isin(*ANNOTATION_PREDICATES)
    value = F.when(is_ind, entity("object")).otherwise(literal(F.col("object"), F.col("datatype"), F.col("lang")))
    fact_line = (
        F.when(is_ind & (F.col("predicate") == "rdf:type"), _axiom("ClassAssertion", "object", "subject"))
        .when(is_ind & (F.col("predicate") == "owl:sameAs"), _axiom("SameIndividual", "subject", "object"))
        .when(annotation, _axiom("AnnotationAssertion", "predicate", "subject", value))
        .when(is_ind, _axiom("ObjectPropertyAssertion", "predicate", "subject", value))
        .otherwise(_axiom("DataPropertyAssertion", "predicate", "subject", value))
    )
    declarations = f.select(F.explode(F.array(
        _line(SECTION_DECLARATIONS, _axiom("Declaration", _axiom("NamedIndividual", "subject"))),
        F.when(F.col("predicate") == "rdf:type", _line(SECTION_DECLARATIONS, _axiom("Declaration", _axiom("Class", "object")))),
        F.when(~F.col("predicate").isin("rdf:type", "owl:sameAs") & ~annotation,
               _line(SECTION_DECLARATIONS, F.when(is_ind, _axiom("Declaration", _axiom("ObjectProperty", "predicate")))
                     .otherwise(_axiom("Declaration", _axiom("DataProperty", "predicate"))))),
    )).alias("l")).where(F.col("l").isNotNull()).select("l.*")
    assertions = f.select(F.lit(SECTION_ASSERTIONS).alias("section"), fact_line.alias("line"))

    stated = class_axioms.where(F.col("cls").isNotNull())
    note = F.when(F.col("comment").isNotNull(), F.concat(F.lit("Annotation(rdfs:comment "), quoted(F.col("comment")), F.lit(")")))
    sub = stated.where((F.col("kind") == "subclass") & F.col("super_cls").isNotNull()).select(
        F.lit(SECTION_AXIOMS).alias("section"), _axiom("SubClassOf", note, "cls", "super_cls").alias("line"))
    conds = stated.where((F.col("kind") == "has_value") & F.col("predicate").isNotNull() & F.col("value").isNotNull()).groupBy("cls").agg(
        F.array_sort(F.collect_set(_axiom("ObjectHasValue", "predicate", "value"))).alias("c"))
    defined = stated.where((F.col("kind") == "equivalent") & F.col("super_cls").isNotNull())
    base = F.when(F.col("c").isNull(), entity("super_cls")).otherwise(_axiom("ObjectIntersectionOf", "super_cls", F.array_join("c", " ")))
    eq = defined.join(conds, "cls", "left").select(
        F.lit(SECTION_AXIOMS).alias("section"), _axiom("EquivalentClasses", note, "cls", base).alias("line"))
    # Conditions of a class without a definition hold for its members all the same.
    alone = conds.join(defined, "cls", "left_anti").select("cls", F.explode("c").alias("c")).select(
        F.lit(SECTION_AXIOMS).alias("section"), _axiom("SubClassOf", "cls", F.col("c")).alias("line"))
    class_decl = class_axioms.select(F.explode(F.array("cls", "super_cls")).alias("c")).where(F.col("c").isNotNull()).select(
        F.lit(SECTION_DECLARATIONS).alias("section"), _axiom("Declaration", _axiom("Class", "c")).alias("line")
    )
    rule_lines = rules.select(
        F.lit(SECTION_RULES).alias("section"),
        F.concat(F.lit("DLSafeRule(Body("), _rule_atoms(F.col("body"), F.col("body")), F.lit(") Head("), _rule_atoms(F.col("head"), F.col("body")),
                 F.lit("))")).alias("line"),
    )
    # Properties that only rules give values to are declared too.
    derived = rules.select("body", F.explode("head").alias("x")).where(
        ~F.col("x.predicate").isin("rdf:type", "owl:sameAs") & ~_is_function(F.col("x"))
    ).select(
        F.lit(SECTION_DECLARATIONS).alias("section"),
        F.concat(F.lit("Declaration("), _property_kind(F.col("x"), F.col("body")), F.lit("("), entity("x.predicate"), F.lit("))")).alias("line"),
    )
    return (
        head.unionByName(declarations).unionByName(derived).unionByName(class_decl).unionByName(sub).unionByName(eq).unionByName(alone)
        .unionByName(assertions).unionByName(rule_lines).distinct()
    )


def write_ontology_document(lines: DataFrame, path: str) -> str:
    """Sort the lines by section and text; keep them as Parquet and as the text document."""
    ordered = lines.orderBy("section", "line")
    ordered.write.mode("overwrite").parquet(os.path.join(path, "lines"))
    lines.sparkSession.read.parquet(os.path.join(path, "lines")).orderBy("section", "line").select(
        F.col("line").alias("value")
    ).write.mode("overwrite").text(os.path.join(path, "document"))
    return path
