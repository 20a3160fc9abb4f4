"""Biomedical jobs: SQL statements where DuckDB can parse the format, else plain-Python parsers."""

import re
import xml.dom.minidom
from datetime import datetime

import duckdb
import pytest

from compare import assert_same
from lexigraph.plans import biomed_queries as BQ
from lexigraph.sources import biomed as B

SQL_NAMES = [
    "medline_latest_versions", "pubtator_documents", "pubtator_mention_counts", "json_documents",
    "select_abstracts_by_id",
]


@pytest.mark.parametrize("name", SQL_NAMES)
def test_job_matches_sql(spark, sf_dir, name):
    assert_same(getattr(BQ, name)(spark, sf_dir), sf_dir, getattr(BQ, name.upper() + "_SQL"))


def _text(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(_text(c) for c in node.childNodes)


def _children(node, tag):
    return [c for c in node.childNodes if c.nodeType == c.ELEMENT_NODE and c.tagName == tag]


def expected_sections(base_dir):
    rows = duckdb.connect().execute(f"SELECT article_id, pmid, xml FROM read_parquet('{base_dir}/medline.parquet')").fetchall()
    out, bad = set(), set()
    for article_id, pmid, x in rows:
        try:
            doc = xml.dom.minidom.parseString(x)
        except Exception:
            bad.add(article_id)
            continue
        node = doc.documentElement
        for tag in ("MedlineCitation", "Article", "Abstract"):
            found = _children(node, tag)
            if not found:
                node = None
                break
            node = found[0]
        if node is None:
            continue
        for i, e in enumerate(_children(node, "AbstractText")):
            label = e.getAttribute("Label") if e.hasAttribute("Label") else None
            out.add((article_id, pmid, i, label, _text(e)))
    return out, bad


def test_medline_abstracts_match_dom_parser(spark, sf_dir):
    want, bad = expected_sections(sf_dir)
    got = {tuple(r) for r in BQ.medline_abstracts(spark, sf_dir).collect()}
    assert got == want
    quarantined = {r.article_id for r in B.medline_quarantine(B.parse_abstracts(spark.read.parquet(f"{sf_dir}/medline.parquet"))).collect()}
    assert quarantined == bad


def test_bioc_passages_match_dom_parser(spark, sf_dir):
    rows = duckdb.connect().execute(
        f"SELECT payload_id, body FROM read_parquet('{sf_dir}/payloads.parquet') WHERE format = 'BioC'"
    ).fetchall()
    want = set()
    for pid, body in rows:
        try:
            doc = xml.dom.minidom.parseString(body.encode())
        except Exception:
            continue
        for d, document in enumerate(_children(doc.documentElement, "document")):
            doc_id = _text(_children(document, "id")[0]) if _children(document, "id") else None
            for p, passage in enumerate(_children(document, "passage")):
                types = [_text(i) for i in _children(passage, "infon") if i.getAttribute("key") == "type"]
                off = _children(passage, "offset")
                txt = _children(passage, "text")
                want.add((pid, d, p, doc_id, types[0] if types else None, int(_text(off[0])) if off else None,
                          _text(txt[0]) if txt else None, len(_children(passage, "annotation"))))
    got = {tuple(r) for r in BQ.bioc_passages(spark, sf_dir).collect()}
    assert got == want and want


def test_tag_concepts_match_scan(spark, sf_dir):
    sections, _ = expected_sections(sf_dir)
    bodies = duckdb.connect().execute(
        f"SELECT body FROM read_parquet('{sf_dir}/payloads.parquet') WHERE format = 'PubTator'"
    ).fetchall()
    dictionary = set()
    for (body,) in bodies:
        for line in body.split("\n"):
            f = line.split("\t")
            if len(f) == 6:
                dictionary.add((f[3], f[4], f[5]))
    alnum = re.compile(r"\w")

    def is_alnum(ch):
        return bool(alnum.match(ch)) and ch != "_"

    want = set()
    for article_id, _, idx, _, text in sections:
        spans = set()
        for mention, _, _ in dictionary:
            if not mention:
                continue
            start = text.find(mention)
            while start >= 0:
                end = start + len(mention)
                if (start == 0 or not is_alnum(text[start - 1])) and (end == len(text) or not is_alnum(text[end])):
                    spans.add((start, end))
                start = text.find(mention, start + 1)
        kept = {
            (s, e) for s, e in spans
            if not any((s2 <= s and e2 >= e and (s2, e2) != (s, e)) for s2, e2 in spans)
            and not any((e2 - s2 == e - s and s2 < s < e2) for s2, e2 in spans)
        }
        for mention, typ, cid in dictionary:
            for s, e in kept:
                if text[s:e] == mention:
                    want.add((article_id, idx, s, e, mention, typ, cid))
    got = {tuple(r) for r in BQ.tag_concepts(spark, sf_dir).collect()}
    assert got == want and want


def test_replayed_and_late_deliveries_change_nothing(spark):
    kind = "article_id long, pmid string, version int, received timestamp_ntz"
    day = lambda n: datetime(2020, 1, n)
    first = spark.createDataFrame([(1, "a", 2, day(2)), (2, "b", 1, day(1)), (3, None, 1, None)], kind)
    late = spark.createDataFrame([(4, "a", 1, day(9)), (5, "b", 1, day(3))], kind)
    once = B.merge_deliveries(B.merge_deliveries(None, first, 1), late, 2)
    again = B.merge_deliveries(B.merge_deliveries(once, first, 1), late, 2)
    want = {("a", 1, 2, day(2), 2), ("b", 5, 1, day(3), 2), (None, 3, 1, None, 1)}
    assert {tuple(r) for r in B.current_records(once).collect()} == want
    assert {tuple(r) for r in B.current_records(again).collect()} == want


def test_stretches_of_text_are_never_broadcast(spark, sf_dir):
    plan = BQ.tag_concepts(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "BroadcastExchange" not in plan
