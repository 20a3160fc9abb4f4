"""Reading of ontology documents in OWL 2 functional syntax.

A document is read line by line, so a large file is shared among tasks.  A
literal may hold line feeds: a line continues the one before if an odd number
of quotation marks stands before it in the file.  Each axiom is then parsed
on its own.  Axioms begin on lines of their own.
"""

from __future__ import annotations

import re
from urllib.parse import unquote_plus

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexigraph.runtime import saved
from lexigraph.sources.ontology_document import ATOM_TYPE, NAME_SPACE

_TOKEN = re.compile(r'\s*(?:(?P<text>"(?:[^"\\]|\\.)*")(?:@(?P<lang>[^\s()]*)|\^\^(?P<type><[^>]*>|[^\s()]+))?|(?P<name><[^>]*>|[^\s()"]+)|(?P<mark>[()]))', re.S)
STATEMENT_TYPE = T.StructType([
    *(T.StructField(name, T.StringType()) for name in ("kind", "subject", "predicate", "object", "datatype", "lang", "comment")),
    T.StructField("body", T.ArrayType(ATOM_TYPE)), T.StructField("head", T.ArrayType(ATOM_TYPE)),
])


class Literal(str):
    """A quoted value with its datatype and language."""

    datatype: str = "xsd:string"
    lang: str | None = None


def parse_expression(text: str, prefixes: dict[str, str]) -> list:
    """Nested lists [operator, argument...]; names are prefixed where a prefix is declared, quoted values are ``Literal``."""
    def name(token: str) -> str:
        if not token.startswith("<"):
            return token
        iri = token[1:-1]
        if iri.startswith(NAME_SPACE):
            return unquote_plus(iri[len(NAME_SPACE):])
        fits = [(len(space), short) for short, space in prefixes.items() if iri.startswith(space)]
        return f"{max(fits)[1]}:{iri[max(fits)[0]:]}" if fits else iri

    stack: list[list] = [[]]
    for m in _TOKEN.finditer(text):
        if m["mark"] == "(":
            stack.append([stack[-1].pop()])
        elif m["mark"] == ")":
            if len(stack) == 1:
                break
            done = stack.pop()
            stack[-1].append(done)
        elif m["text"] is not None:
            value = Literal(re.sub(r"\\(.)", r"\1", m["text"][1:-1], flags=re.S))
            value.datatype, value.lang = name(m["type"] or "xsd:string"), None if m["lang"] is None else unquote_plus(m["lang"])
            stack[-1].append(value)
        else:
            stack[-1].append(name(m["name"]))
    return stack[0]


def _atom(expression: list) -> dict:
    kind, *rest = expression
    plain = ["?" + a[1].removeprefix("var:") if isinstance(a, list) else str(a) for a in rest]
    if kind == "ClassAtom":
        return {"predicate": "rdf:type", "args": [plain[1], plain[0]]}
    return {"predicate": plain[0], "args": plain[1:]}


def statements(axiom: list) -> list[dict]:
    """What one parsed axiom states, as rows of ``STATEMENT_TYPE``; declarations and unknown axioms state nothing here."""
    kind, *parts = axiom
    notes = [p for p in parts if isinstance(p, list) and p[0] == "Annotation"]
    comment = next((str(p[2]) for p in notes if p[1] == "rdfs:comment"), None)
    parts = [p for p in parts if p not in notes]

    def fact(subject: str, predicate: str, value: str) -> dict:
        typed = isinstance(value, Literal)
        return {"kind": "fact", "subject": subject, "predicate": predicate, "object": str(value),
                "datatype": value.datatype if typed else None, "lang": value.lang if typed else None}

    def condition(cls: str, expression: list) -> dict:
        return {"kind": "has_value", "subject": cls, "predicate": expression[1], "object": str(expression[2])}

    if kind == "ClassAssertion":
        return [fact(parts[1], "rdf:type", parts[0])]
    if kind == "SameIndividual":
        return [fact(parts[0], "owl:sameAs", other) for other in parts[1:]]
    if kind in ("ObjectPropertyAssertion", "DataPropertyAssertion", "AnnotationAssertion"):
        return [fact(parts[1], parts[0], parts[2])]
    if kind == "SubClassOf":
        if isinstance(parts[1], list):
            return [condition(parts[0], parts[1])] if parts[1][0] == "ObjectHasValue" else []
        return [{"kind": "subclass", "subject": parts[0], "object": parts[1], "comment": comment}]
    if kind == "EquivalentClasses":
        members = parts[1][1:] if isinstance(parts[1], list) else parts[1:]
        return [{"kind": "equivalent", "subject": parts[0], "object": m, "comment": comment} for m in members if not isinstance(m, list)] + [
            condition(parts[0], m) for m in members if isinstance(m, list) and m[0] == "ObjectHasValue"]
    if kind == "DLSafeRule":
        sides = {p[0]: [_atom(a) for a in p[1:]] for p in parts}
        return [{"kind": "rule", "body": sides.get("Body", []), "head": sides.get("Head", [])}]
    return []


def _whole_lines(spark: SparkSession, path: str) -> DataFrame:
    """(value): lines of all files, those that a quoted line feed divides put together again."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"))
    bare = F.regexp_replace("value", r"\\.", "")
    lines = lines.withColumn("marks", F.length(bare) - F.length(F.replace(bare, F.lit('"'))))
    lines = saved(lines, "document-lines")
    # What earlier splits of a file hold is summed first, one row for each split.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("file", "block").orderBy("place")
    before = lines.groupBy("file", "block").agg(F.sum("marks").alias("marks")).select(
        "file", "block", F.coalesce(F.sum("marks").over(earlier), F.lit(0)).alias("before"))
    seen = F.coalesce(F.sum("marks").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("before")
    begun = lines.join(before, ["file", "block"]).withColumn("begins", seen % 2 == 0)
    own = F.last(F.when(F.col("begins"), F.col("place")), ignorenulls=True).over(inside)
    begun = begun.withColumn("first", own)
    carried = begun.groupBy("file", "block").agg(F.max("first").alias("latest")).select(
        "file", "block", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    whole = begun.join(carried, ["file", "block"]).withColumn("axiom", F.coalesce("first", "carried"))
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "value")))["value"]
    return whole.groupBy("file", "axiom").agg(F.array_join(parts, "\n").alias("value")).select("value")


def read_ontology_document(spark: SparkSession, path: str) -> DataFrame:
    """Distinct statements of the document in ``path``, a file or a folder of its parts.

    Columns: kind, subject, predicate, object, datatype, lang, comment, body and
    head.  Kinds are ``fact``, ``subclass``, ``equivalent``, ``has_value`` and
    ``rule``; columns that a kind does not use are null.  A value in quotation
    marks without a datatype is an ``xsd:string``.  Declarations give no row, as
    facts and axioms name their entities themselves.
    """
    declared = r"^\s*Prefix\(\s*([^:\s]*):\s*=\s*<([^>]*)>\s*\)"
    found = spark.read.text(path).where(F.col("value").rlike(declared)).select(*(F.regexp_extract("value", declared, k) for k in (1, 2)))
    prefixes = {short: space for short, space in found.collect()}

    @F.pandas_udf(T.ArrayType(STATEMENT_TYPE))
    def parse(lines: pd.Series) -> pd.Series:
        empty = dict.fromkeys(STATEMENT_TYPE.names)
        found = (parse_expression(line, prefixes) for line in lines)
        return pd.Series([[empty | s for e in expressions if isinstance(e, list) for s in statements(e)] for expressions in found])

    return _whole_lines(spark, path).select(F.explode(parse("value")).alias("s")).select("s.*").distinct()


def facts_of(document: DataFrame) -> DataFrame:
    """The facts table of a document."""
    return document.where("kind = 'fact'").select("subject", "predicate", "object", "datatype", "lang")


def class_axioms_of(document: DataFrame) -> DataFrame:
    """The class-axioms table of a document."""
    condition = F.col("kind") == "has_value"
    return document.where(F.col("kind").isin("subclass", "equivalent", "has_value")).select(
        "kind", F.col("subject").alias("cls"), F.when(~condition, F.col("object")).alias("super_cls"), "predicate",
        F.when(condition, F.col("object")).alias("value"), "comment")


def rules_of(document: DataFrame) -> DataFrame:
    """The rules table of a document; rules are numbered from 1 in the order of their text."""
    rules = document.where("kind = 'rule'").select("body", "head")
    order = Window.orderBy(F.to_json(F.struct("body", "head")))
    return rules.select(F.row_number().over(order).alias("rule_id"), "body", "head")
