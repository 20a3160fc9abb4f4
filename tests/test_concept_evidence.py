"""Sentences that mention two concepts: places of sentences, and hand-made sections."""

from pyspark.sql import functions as F

from lexigraph.functions import text as TX
from lexigraph.sources import biomed as B

SECTION = "article_id long, section_idx int, pmid string, text string"
MENTION = "article_id long, section_idx int, start int, end int, concept_id string"


def test_sentences_keep_their_places(spark):
    texts = [" One. Two!  Three?\n\nFour 5.5 six.\r\n", "", "\n", None, "no end", "A.\tB", "é ü. 中 文. "]
    sections = spark.createDataFrame([(i, 0, "p", t) for i, t in enumerate(texts)], SECTION)
    found = B.section_sentences(sections).collect()
    want = sections.select("article_id", F.posexplode(TX.split_sentences("text"))).collect()
    assert sorted((r.article_id, r.sent_idx, r.sentence) for r in found) == sorted(tuple(r) for r in want)
    assert all(texts[r.article_id][r.start:r.end] == r.sentence for r in found)


def test_pairs_need_one_sentence(spark):
    text = "TP1 binds TP2 and TP1. TP3 does not. TP1 binds TP3"
    sections = spark.createDataFrame([(1, 0, "p1", text)] * 2, SECTION)
    names = [(i, i + 3, text[i:i + 3].lower()) for i in range(len(text)) if text[i:i + 2] == "TP"]
    # One mention reaches over the end of a sentence, one has no concept.
    names += [(18, 26, "wide"), (0, 3, "")]
    found = B.concept_evidence(sections, spark.createDataFrame([(1, 0, *n) for n in names], MENTION))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("tp1", "tp2", "p1", 0, 0, "TP1 binds TP2 and TP1."), ("tp1", "tp3", "p1", 0, 2, "TP1 binds TP3")]


def test_only_the_current_delivery_counts(spark):
    rows = [(1, "a", 1, "2020"), (2, "a", 2, "2019"), (3, "a", 2, "2019"), (4, "b", None, None), (4, "b", None, None)]
    found = B.latest_deliveries(spark.createDataFrame(rows, "article_id long, pmid string, version int, received string"))
    assert sorted(r.article_id for r in found.collect()) == [3, 4, 4]
