"""One-assertion-per-line text format for facts.

A line holds the five fact fields separated by TAB.  A null field is the two
characters ``\\N``; any other value is written with ``\\`` ``"`` TAB CR LF
escaped as ``\\\\`` ``\\"`` ``\\t`` ``\\r`` ``\\n``, so a raw TAB always
separates fields and a line never breaks inside a value.  Escaped values can
never read as ``\\N``, because a literal backslash is always doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIELDS = ("subject", "predicate", "object", "datatype", "lang")
NULL_FIELD = "\\N"
# Escape sequences: character in the value and its second escape character.
ESCAPES = (("\\", "\\"), ('"', '"'), ("\t", "t"), ("\r", "r"), ("\n", "n"))


def encode_field(c: Column) -> Column:
    out = c
    for raw, code in ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit("\\" + code))
    return F.when(c.isNull(), F.lit(NULL_FIELD)).otherwise(out)


def decode_field(c: Column) -> Column:
    """Inverse of :func:`encode_field`, one escape sequence or character at a time."""
    pieces = F.regexp_extract_all(c, F.lit(r"(?s)\\.|[^\\]"), 0)
    mapping = F.create_map(*[x for raw, code in ESCAPES for x in (F.lit("\\" + code), F.lit(raw))])
    decoded = F.array_join(F.transform(pieces, lambda p: F.coalesce(F.try_element_at(mapping, p), p)), "")
    return F.when(c == NULL_FIELD, F.lit(None).cast("string")).otherwise(decoded)


def write_facts_text(facts: DataFrame, path: str) -> str:
    line = F.concat_ws("\t", *[encode_field(F.col(f)) for f in FIELDS])
    facts.select(line.alias("value")).write.mode("overwrite").text(path)
    return path


def read_facts_text(spark: SparkSession, path: str) -> DataFrame:
    parts = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path).select(
        *[decode_field(F.get(parts, i)).alias(f) for i, f in enumerate(FIELDS)]
    )
