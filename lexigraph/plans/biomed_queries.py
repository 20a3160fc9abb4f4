"""Biomedical jobs: abstracts, current deliveries, annotation responses, concept tagging."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.plans.corpus_reports import materialize
from lexigraph.runtime import output_dir, saved
from lexigraph.sources import biomed as B
from lexigraph.sources.tables import Tables
from lexigraph.sources.text_files import write_pairs


def medline_abstracts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every abstract section of every well-formed record; malformed records go to quarantine."""
    parsed = saved(B.parse_abstracts(Tables(spark, base_dir).medline), "parsed-records")
    root = out_dir or output_dir(spark, "medline_abstracts")
    B.medline_quarantine(parsed).write.mode("overwrite").parquet(os.path.join(root, "quarantine"))
    result, _ = materialize(B.section_rows(parsed), "medline_abstracts", root)
    return result


MEDLINE_LATEST_VERSIONS_SQL = """
SELECT pmid, arg_max(article_id, (version, received, article_id)) AS article_id,
       max(version) AS version, arg_max(received, (version, received, article_id)) AS received,
       count(*)::BIGINT AS deliveries
FROM medline GROUP BY pmid
"""


def medline_latest_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current delivery per article number.

    Deliveries are merged year by year of receipt into a table of current
    records keyed by pmid, written anew for each year.  Deliveries without a
    date form the first batch.
    """
    medline = Tables(spark, base_dir).medline.select("article_id", "pmid", "version", "received")
    year = F.coalesce(F.year("received"), F.lit(0))
    current = None
    for y in sorted(r["y"] for r in medline.select(year.alias("y")).distinct().collect()):
        current = saved(B.merge_deliveries(current, medline.where(year == y), y), "current-records")
    return B.current_records(B.merge_deliveries(None, medline, 0) if current is None else current)


PUBTATOR_DOCUMENTS_SQL = """
WITH p AS (SELECT payload_id, regexp_split_to_array(body, '\\n(?:[ \\t\\r]*\\n)+') AS blocks FROM payloads WHERE format = 'PubTator'),
k AS (SELECT payload_id, blk, row_number() OVER (PARTITION BY payload_id ORDER BY i) - 1 AS doc_idx
      FROM (SELECT payload_id, unnest(blocks) AS blk, generate_subscripts(blocks, 1) AS i FROM p)
      WHERE len(list_filter(string_split(blk, chr(10)), lambda l: regexp_matches(l, '^[^|]*\\|[ta]\\|'))) > 0),
f AS (SELECT payload_id, doc_idx,
             list_filter(string_split(blk, chr(10)), lambda l: regexp_matches(l, '^[^|]*\\|t\\|'))[1] AS tl,
             list_filter(string_split(blk, chr(10)), lambda l: regexp_matches(l, '^[^|]*\\|a\\|'))[1] AS al
      FROM k)
SELECT payload_id, doc_idx::INTEGER AS doc_idx,
       coalesce(regexp_extract(tl, '^([^|]*)\\|t\\|', 1), regexp_extract(al, '^([^|]*)\\|a\\|', 1)) AS pmid,
       CASE WHEN tl IS NOT NULL THEN substr(tl, length(regexp_extract(tl, '^[^|]*\\|t\\|')) + 1) END AS title,
       CASE WHEN al IS NOT NULL THEN substr(al, length(regexp_extract(al, '^[^|]*\\|a\\|')) + 1) END AS abstract
FROM f
"""


def pubtator_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title and abstract of each article block in line-format responses."""
    return B.pubtator_documents(Tables(spark, base_dir).payloads)


MENTION_LINES_SQL = """
SELECT payload_id, f[1] AS pmid, f[4] AS mention, f[5] AS type, CASE WHEN len(f) = 6 THEN f[6] END AS concept_id
FROM (SELECT payload_id, string_split(line, chr(9)) AS f
      FROM (SELECT payload_id, unnest(string_split(body, chr(10))) AS line FROM payloads WHERE format = 'PubTator'))
WHERE len(f) IN (5, 6)
"""

PUBTATOR_MENTION_COUNTS_SQL = f"""
SELECT mention, count(*)::BIGINT AS n FROM ({MENTION_LINES_SQL}) GROUP BY mention
"""


def pubtator_mention_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mention lines per surface text, written as `(mention,n)` lines."""
    counts = B.mention_counts(B.pubtator_mentions(Tables(spark, base_dir).payloads))
    result, root = materialize(counts, "pubtator_mention_counts", out_dir)
    write_pairs(result, os.path.join(root, "lines"), "mention", "n")
    return result


def bioc_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of structured-XML responses."""
    return B.bioc_passages(Tables(spark, base_dir).payloads)


JSON_DOCUMENTS_SQL = """
WITH j AS (SELECT payload_id, json_transform('[' || body || ']',
             '[{"sourcedb":"VARCHAR","sourceid":"VARCHAR","text":"VARCHAR","denotations":[{"id":"VARCHAR","span":{"begin":"BIGINT","end":"BIGINT"},"obj":"VARCHAR"}]}]') AS docs
           FROM payloads WHERE format = 'JSON' AND json_valid('[' || body || ']')),
d AS (SELECT payload_id, docs[i] AS d, (i - 1)::INTEGER AS idx FROM (SELECT *, generate_subscripts(docs, 1) AS i FROM j))
SELECT payload_id, idx, d.sourcedb, d.sourceid, d.text,
       coalesce(list_transform(d.denotations, lambda x: {'id': x.id, 'begin': x.span."begin", 'end': x.span."end", 'obj': x.obj}),
                []) AS denotations
FROM d
"""


def json_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every object of comma-separated JSON responses without brackets."""
    return B.json_documents(Tables(spark, base_dir).payloads)


SELECT_ABSTRACTS_BY_ID_SQL = """
WITH ids AS (SELECT DISTINCT unnest(string_split(regexp_extract(request, 'pmids=(.*)$', 1), ',')) AS pmid FROM payloads)
SELECT article_id, pmid, version FROM medline WHERE pmid IN (SELECT pmid FROM ids)
"""


def select_abstracts_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored records of every article number requested from the annotation service."""
    t = Tables(spark, base_dir)
    return B.select_records_by_id(t.medline, t.payloads)


def tag_concepts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary concept mentions in abstract sections, overlaps settled."""
    t = Tables(spark, base_dir)
    sections = B.medline_abstracts(t.medline)
    return B.tag_concepts(sections, B.concept_dictionary(t.payloads))


def concept_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentences of current abstracts that mention two concepts together."""
    t = Tables(spark, base_dir)
    sections = saved(B.medline_abstracts(B.latest_deliveries(t.medline)), "current-sections")
    return B.concept_evidence(sections, B.tag_concepts(sections, B.concept_dictionary(t.payloads)))


def annotation_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity mentions of all annotation responses in one table, each distinct mention once."""
    return B.distinct_mentions(B.all_mentions(Tables(spark, base_dir).payloads))


def concept_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Concepts mentioned in the same articles, with the strength of each link."""
    return B.concept_network(B.all_mentions(Tables(spark, base_dir).payloads))
