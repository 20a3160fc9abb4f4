"""Mentions of all annotation formats and the network of their concepts."""

import json
import xml.etree.ElementTree as ET
from collections import defaultdict
from itertools import combinations

from lexigraph.plans import biomed_queries as BQ
from lexigraph.sources import biomed as B
from lexigraph.sources.tables import Tables

BIOC = (
    "<collection><document><id>7</id><passage><annotation><infon key='type'>Gene</infon><infon key='identifier'>G1</infon>"
    "<location offset='0' length='4'/><text>a&amp;bc</text></annotation><annotation><infon key='type'>Gene</infon>"
    "<location offset='x' length='4'/><text>lost</text></annotation></passage></document></collection>"
)
JSON = '{"sourcedb":"P","sourceid":"7","text":"a&bc \\u00e9 d","denotations":[{"id":"1","span":{"begin":0,"end":4},"obj":"Gene:G1"},{"id":"2","span":{"begin":5,"end":6},"obj":"Drug:C:2"}]}'


def payloads(spark, *rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "payload_id long, format string, body string")


def test_formats_agree_on_one_mention(spark):
    # Made-up annotation responses, some of them broken on purpose.
    given = payloads(
        spark, ("PubTator", "7|t|a&bc\n7\t0\t4\ta&bc\tGene\tG1\n7\t0\t4\ta&bc\tGene\tG1\n7\t9\t12\todd\tGene\n7\tx\t4\tbad\tGene\tG1"),
        ("BioC", BIOC), ("JSON", JSON), ("BioC", "<collection>"), ("JSON", "service error"), ("PubTator", ""), ("JSON", None))
    got = {tuple(r) for r in B.distinct_mentions(B.all_mentions(given)).collect()}
    assert got == {
        ("7", 0, 4, "a&bc", "Gene", "G1", 3), ("7", 9, 12, "odd", "Gene", None, 1), ("7", 5, 6, "\u00e9", "Drug", "C:2", 1),
    }


def plain_mentions(rows):
    """(payload, six values) of every mention, read with the standard library."""
    for r in rows:
        if r.format == "PubTator":
            for f in (line.split("\t") for line in r.body.split("\n")):
                if len(f) in (5, 6) and f[1].isdigit() and f[2].isdigit():
                    yield r.payload_id, (f[0], int(f[1]), int(f[2]), f[3], f[4], (f[5] if len(f) == 6 else "") or None)
        elif r.format == "BioC":
            try:
                root = ET.fromstring(r.body)
            except ET.ParseError:
                continue
            for doc in root.iter("document"):
                for a in doc.iter("annotation"):
                    info = {i.get("key"): i.text for i in a.iter("infon")}
                    start, size = (int(a.find("location").get(k)) for k in ("offset", "length"))
                    yield r.payload_id, (doc.findtext("id"), start, start + size, a.findtext("text"), info["type"], info.get("identifier") or None)
        else:
            try:
                docs = json.loads("[" + r.body + "]")
            except ValueError:
                continue
            for doc in docs:
                for d in doc["denotations"]:
                    start, end = d["span"]["begin"], d["span"]["end"]
                    kind, _, concept = d["obj"].partition(":")
                    yield r.payload_id, (doc["sourceid"], start, end, doc["text"][start:end], kind, concept or None)


def test_jobs_match_plain_parsing(spark, sf_dir):
    stated, articles = defaultdict(set), defaultdict(set)
    for payload, mention in plain_mentions(Tables(spark, sf_dir).payloads.collect()):
        stated[mention].add(payload)
        if mention[-1] is not None:
            articles[mention[0]].add(mention[-1])
    got = [tuple(r) for r in BQ.annotation_mentions(spark, sf_dir).collect()]
    assert len(got) == len(stated) and set(got) == {(*m, len(p)) for m, p in stated.items()}

    single, pairs = defaultdict(int), defaultdict(int)
    for concepts in articles.values():
        for c in concepts:
            single[c] += 1
        for pair in combinations(sorted(concepts), 2):
            pairs[pair] += 1
    rows = BQ.concept_network(spark, sf_dir).collect()
    assert {(r.concept_a, r.concept_b): r.n_articles for r in rows} == dict(pairs) and len(rows) == len(pairs) > 0
    assert all(abs(r.lift - r.n_articles * len(articles) / (single[r.concept_a] * single[r.concept_b])) < 1e-9 for r in rows)
