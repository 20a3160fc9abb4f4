"""XML files that hold many records each, read in splits.

Spark's text source cuts a file at the opening tag of its records, so a large
uncompressed file is read by several tasks and every record comes out as one
row.  What stands between two opening tags belongs to one record only, so a
record that is cut off or damaged takes no other along.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexigraph.sources.biomed import bioc_passages

ARTICLE_TAG = "PubmedArticle"
ARTICLE_TYPE = T.StructType([
    T.StructField("pmid", T.StringType()), T.StructField("version", T.IntegerType()), T.StructField("journal", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("sections", T.ArrayType(T.StringType())),
])


def read_xml_records(spark: SparkSession, path: str, tag: str) -> DataFrame:
    """(file, xml): every element ``tag`` of the files in ``path``, from its opening to its closing tag.

    Records without a closing tag are left out; others can still be malformed.
    Files are UTF-8, compressed ones are read by one task each.  Inside a record
    no element's name may begin with ``tag``.
    """
    closing = rf"(?s)^(?=[\s/>])(.*</{re.escape(tag)}\s*>)"
    pieces = spark.read.option("lineSep", f"<{tag}").option("recursiveFileLookup", "true").text(path)
    body = F.regexp_extract("value", closing, 1)
    return pieces.select(F.col("_metadata.file_path").alias("file"), body.alias("body")).where(F.col("body") != "").select(
        "file", F.concat(F.lit(f"<{tag}"), "body").alias("xml"))


def _whole_text(node: ET.Element | None) -> str | None:
    return None if node is None else "".join(node.itertext())


def parse_article(xml: str | None) -> dict | None:
    """Fields of one article record; None if it is not a well-formed one."""
    try:
        root = ET.fromstring(xml or "")
    except ET.ParseError:
        return None
    if root.tag != ARTICLE_TAG:
        return None
    pmid = root.find("MedlineCitation/PMID")
    version = "" if pmid is None else pmid.get("Version", "").strip()
    whole = re.fullmatch(r"[+-]?[0-9]{1,10}", version)
    version = int(version) if whole and abs(int(version)) < 1 << 31 else None
    article = root.find("MedlineCitation/Article")
    found = (lambda path: None) if article is None else article.find
    return {
        "pmid": _whole_text(pmid), "version": version, "journal": _whole_text(found("Journal/Title")), "title": _whole_text(found("ArticleTitle")),
        "sections": [] if article is None else [_whole_text(e) for e in article.findall("Abstract/AbstractText")],
    }


@F.pandas_udf(ARTICLE_TYPE)
def article_fields(xml: pd.Series) -> pd.DataFrame:
    """Fields of each article record, all null for a malformed one."""
    empty = dict.fromkeys(ARTICLE_TYPE.names)
    parsed = pd.DataFrame([parse_article(x) or empty for x in xml], columns=ARTICLE_TYPE.names, dtype=object)
    return parsed.astype({"version": "Int32"})


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """(pmid, version, journal, title, sections) of every well-formed article record in article-set files.

    ``sections`` holds the texts of the abstract, empty without one.  A text
    is all character data of its element: inline markup goes, its text stays.
    Repeated deliveries of an article are all kept.
    """
    parsed = read_xml_records(spark, path, ARTICLE_TAG).select(article_fields("xml").alias("a"))
    return parsed.where(F.col("a.sections").isNotNull()).select("a.*")


def read_bioc_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, doc_id, passage_idx, passage_type, offset, text, n_annotations) of all documents in BioC collection files."""
    documents = read_xml_records(spark, path, "document").select(
        F.col("file").alias("payload_id"), F.lit("BioC").alias("format"), F.concat(F.lit("<collection>"), "xml", F.lit("</collection>")).alias("body"))
    return bioc_passages(documents).withColumnRenamed("payload_id", "file").drop("doc_idx").select(
        "file", "doc_id", "passage_idx", "passage_type", "offset", "text", "n_annotations")
