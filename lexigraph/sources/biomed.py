"""Biomedical record formats: Medline XML, annotation-service responses.

Record-level XML parsing is the one per-row step that Spark's built-in
functions cannot express here: ``from_xml`` keeps only the last text node of
an element with inline markup, and ``xpath`` needs a constant path and
fails the whole task on a malformed record.  It is therefore an
Arrow-batched pandas UDF around the standard-library parser, one record per
row, with no state between rows; everything around it (exploding sections,
dictionaries, joins, counts) is DataFrame work.

The line format (PubTator) and the JSON format are parsed with native
string and JSON functions.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexigraph.functions import text as TX
from lexigraph.runtime import saved

SECTION_TYPE = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("text", T.StringType()),
]))
PASSAGE_TYPE = T.ArrayType(T.StructType([
    T.StructField("doc_idx", T.IntegerType()),
    T.StructField("passage_idx", T.IntegerType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("passage_type", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("n_annotations", T.IntegerType()),
]))
DENOTATION_SCHEMA = "array<struct<id:string,span:struct<begin:bigint,end:bigint>,obj:string>>"
# One annotation of a BioC collection; offset and length are text as found.
ANNOTATION_TYPE = T.ArrayType(T.StructType([
    T.StructField(name, T.StringType()) for name in ("pmid", "offset", "length", "mention", "type", "concept_id")
]))
JSON_DOCUMENTS_SCHEMA = f"array<struct<sourcedb:string,sourceid:string,text:string,denotations:{DENOTATION_SCHEMA}>>"
ABSTRACT_PATH = ("MedlineCitation", "Article", "Abstract")


def _abstract_sections(xml: str | None):
    """Sections of one record; None when it is not well-formed XML."""
    if xml is None:
        return None
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None
    node = root if root.tag == "PubmedArticle" else None
    if node is None:
        return []
    for tag in ABSTRACT_PATH:
        node = node.find(tag)
        if node is None:
            return []
    return [{"label": e.get("Label"), "text": "".join(e.itertext())} for e in node.findall("AbstractText")]


@F.pandas_udf(SECTION_TYPE)
def abstract_sections(xml: pd.Series) -> pd.Series:
    """AbstractText sections of each Medline record; null for malformed XML."""
    return xml.map(_abstract_sections)


def _bioc_passages(body: str | None):
    if body is None:
        return None
    try:
        root = ET.fromstring(body.encode("utf-8"))
    except ET.ParseError:
        return None
    out = []
    docs = root.findall("document") if root.tag == "collection" else []
    for d, doc in enumerate(docs):
        doc_id = doc.findtext("id")
        for p, passage in enumerate(doc.findall("passage")):
            ptype = next((i.text or "" for i in passage.findall("infon") if i.get("key") == "type"), None)
            offset = passage.findtext("offset")
            try:
                offset = int(offset.strip()) if offset is not None else None
            except ValueError:
                offset = None
            out.append({
                "doc_idx": d, "passage_idx": p, "doc_id": doc_id, "passage_type": ptype, "offset": offset,
                "text": passage.findtext("text"), "n_annotations": len(passage.findall("annotation")),
            })
    return out


@F.pandas_udf(PASSAGE_TYPE)
def bioc_passage_list(body: pd.Series) -> pd.Series:
    """Passages of each BioC collection; null for malformed XML."""
    return body.map(_bioc_passages)


def _bioc_annotations(body: str | None):
    if body is None:
        return None
    try:
        root = ET.fromstring(body.encode("utf-8"))
    except ET.ParseError:
        return None
    out = []
    for doc in root.findall("document") if root.tag == "collection" else []:
        pmid = doc.findtext("id")
        for note in doc.iterfind("passage/annotation"):
            infons = {i.get("key"): i.text for i in note.findall("infon")}
            at = note.find("location")
            at = {} if at is None else at.attrib
            out.append({
                "pmid": pmid, "offset": at.get("offset"), "length": at.get("length"), "mention": note.findtext("text"),
                "type": infons.get("type"), "concept_id": infons.get("identifier"),
            })
    return out


@F.pandas_udf(ANNOTATION_TYPE)
def bioc_annotation_list(body: pd.Series) -> pd.Series:
    """Annotations of each BioC collection; null for malformed XML."""
    return body.map(_bioc_annotations)


# ---------------------------------------------------------------- Medline

def parse_abstracts(medline: DataFrame) -> DataFrame:
    """(article_id, pmid, sections, broken): each record's sections, or its XML if it is not well-formed."""
    parsed = medline.select("article_id", "pmid", "xml", abstract_sections("xml").alias("sections"))
    return parsed.select("article_id", "pmid", "sections", F.when(F.col("sections").isNull(), F.col("xml")).alias("broken"))


def section_rows(parsed: DataFrame) -> DataFrame:
    """(article_id, pmid, section_idx, label, text) of parsed records."""
    return parsed.where(F.col("sections").isNotNull()).select(
        "article_id", "pmid", F.posexplode("sections").alias("section_idx", "sec")
    ).select("article_id", "pmid", F.col("section_idx").cast("int"), "sec.label", "sec.text")


def medline_abstracts(medline: DataFrame) -> DataFrame:
    """(article_id, pmid, section_idx, label, text) of every well-formed record."""
    return section_rows(parse_abstracts(medline))


def medline_quarantine(parsed: DataFrame) -> DataFrame:
    """(article_id, pmid, xml) of parsed records that are not well-formed XML."""
    return parsed.where(F.col("sections").isNull()).select("article_id", "pmid", F.col("broken").alias("xml"))


def latest_deliveries(medline: DataFrame) -> DataFrame:
    """The current delivery of each article: highest version, then latest receipt, then largest id.

    Only keys are grouped; the records meet them in a join.
    """
    key = F.struct("version", "received", "article_id")
    latest = medline.groupBy("pmid").agg(F.max(key).alias("latest"))
    same = medline["pmid"].eqNullSafe(latest["pmid"]) & F.struct(*(medline[c] for c in ("version", "received", "article_id"))).eqNullSafe(latest["latest"])
    return medline.join(latest, same, "left_semi")


def merge_deliveries(current: DataFrame | None, batch: DataFrame, batch_no: int) -> DataFrame:
    """Merge a numbered batch of deliveries into the table of current records, keyed by ``pmid``.

    ``latest`` is the delivery with the highest version, then the latest
    receipt, then the largest id, so a late lower version replaces nothing.
    ``counts`` holds each batch's deliveries under its number, so a batch
    merged again changes nothing either.
    """
    rows = batch.groupBy("pmid").agg(
        F.max(F.struct("version", "received", "article_id")).alias("latest"), F.count(F.lit(1)).alias("n")
    ).select("pmid", "latest", F.create_map(F.lit(batch_no), F.col("n")).alias("counts"))
    if current is None:
        return rows
    others = current.withColumn("counts", F.map_filter("counts", lambda b, _: b != batch_no))
    return others.unionByName(rows).groupBy("pmid").agg(
        F.max("latest").alias("latest"), F.map_from_entries(F.flatten(F.collect_list(F.map_entries("counts")))).alias("counts"))


def current_records(current: DataFrame) -> DataFrame:
    """(pmid, article_id, version, received, deliveries) of the table of current records."""
    deliveries = F.aggregate(F.map_values("counts"), F.lit(0).cast("long"), lambda total, n: total + n)
    return current.select("pmid", "latest.article_id", "latest.version", "latest.received", deliveries.alias("deliveries"))


# ---------------------------------------------------------------- PubTator

def _lines(body: Column) -> Column:
    return F.split(body, "\n", -1)


def pubtator_documents(payloads: DataFrame) -> DataFrame:
    """(payload_id, doc_idx, pmid, title, abstract) of each blank-line-separated block."""
    pt = payloads.where(F.col("format") == "PubTator")
    blocks = F.split(F.col("body"), r"\n(?:[ \t\r]*\n)+", -1)
    text_line = r"^[^|]*\|[ta]\|"
    kept = F.filter(blocks, lambda b: F.exists(_lines(b), lambda ln: ln.rlike(text_line)))
    per_block = pt.select("payload_id", F.posexplode(kept).alias("doc_idx", "block"))

    def field(kind: str, group: int) -> Column:
        first = F.get(F.filter(_lines(F.col("block")), lambda ln: ln.rlike(rf"^[^|]*\|{kind}\|")), 0)
        return F.regexp_extract(first, rf"(?s)^([^|]*)\|{kind}\|(.*)$", group)

    title_line = F.get(F.filter(_lines(F.col("block")), lambda ln: ln.rlike(r"^[^|]*\|t\|")), 0)
    abstract_line = F.get(F.filter(_lines(F.col("block")), lambda ln: ln.rlike(r"^[^|]*\|a\|")), 0)
    return per_block.select(
        "payload_id", F.col("doc_idx").cast("int"),
        F.coalesce(F.when(title_line.isNotNull(), field("t", 1)), field("a", 1)).alias("pmid"),
        F.when(title_line.isNotNull(), field("t", 2)).alias("title"),
        F.when(abstract_line.isNotNull(), field("a", 2)).alias("abstract"),
    )


def pubtator_mentions(payloads: DataFrame) -> DataFrame:
    """(payload_id, pmid, start, end, mention, type, concept_id) from 5- or 6-field TAB lines.

    Each line is parsed on its own, so a line without a concept id leaves
    ``concept_id`` null and shifts nothing else.
    """
    pt = payloads.where(F.col("format") == "PubTator")
    lines = pt.select("payload_id", F.explode(_lines(F.col("body"))).alias("line"))
    f = F.split(F.col("line"), "\t", -1)
    ok = F.size(f).isin(5, 6)
    return lines.where(ok).select(
        "payload_id",
        F.get(f, 0).alias("pmid"),
        F.when(F.get(f, 1).rlike("^[0-9]+$"), F.get(f, 1)).try_cast("int").alias("start"),
        F.when(F.get(f, 2).rlike("^[0-9]+$"), F.get(f, 2)).try_cast("int").alias("end"),
        F.get(f, 3).alias("mention"),
        F.get(f, 4).alias("type"),
        F.get(f, 5).alias("concept_id"),
    )


def mention_counts(mentions: DataFrame) -> DataFrame:
    """(mention, n): mention lines per surface text, type ignored."""
    return mentions.groupBy("mention").agg(F.count(F.lit(1)).alias("n"))


def concept_dictionary(payloads: DataFrame) -> DataFrame:
    """(mention, type, concept_id): distinct entries of 6-field mention lines."""
    return pubtator_mentions(payloads).where(F.col("concept_id").isNotNull()).select(
        "mention", "type", "concept_id"
    ).distinct()


# ---------------------------------------------------------------- BioC and JSON

def bioc_passages(payloads: DataFrame) -> DataFrame:
    """(payload_id, doc_idx, passage_idx, doc_id, passage_type, offset, text, n_annotations)."""
    b = payloads.where(F.col("format") == "BioC").select("payload_id", bioc_passage_list("body").alias("p"))
    return b.where(F.col("p").isNotNull()).select("payload_id", F.explode("p").alias("x")).select("payload_id", "x.*")


def json_documents(payloads: DataFrame) -> DataFrame:
    """(payload_id, idx, sourcedb, sourceid, text, denotations) of every object of every body."""
    j = payloads.where(F.col("format") == "JSON").select(
        "payload_id",
        F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), JSON_DOCUMENTS_SCHEMA).alias("docs"),
    )
    empty = F.array().cast("array<struct<id:string,begin:bigint,end:bigint,obj:string>>")
    return j.where(F.col("docs").isNotNull()).select("payload_id", F.posexplode("docs").alias("idx", "d")).select(
        "payload_id", F.col("idx").cast("int"), "d.sourcedb", "d.sourceid", "d.text",
        F.coalesce(
            F.transform("d.denotations", lambda x: F.struct(
                x["id"].alias("id"), x["span"]["begin"].alias("begin"), x["span"]["end"].alias("end"), x["obj"].alias("obj")
            )),
            empty,
        ).alias("denotations"),
    )


# ---------------------------------------------------------------- mentions of all formats

def _whole_number(c: Column) -> Column:
    """A text of digits as bigint; null for anything else."""
    text = F.trim(c)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text).try_cast("bigint")


def all_mentions(payloads: DataFrame) -> DataFrame:
    """(payload_id, pmid, start, end, mention, type, concept_id) from responses in any of the three formats.

    Offsets count characters and ``end`` is exclusive.  Mentions whose offsets
    are no integers are left out, as are bodies that do not parse.  A missing
    or empty concept id is null.
    """
    fields = F.split(F.col("line"), "\t", -1)
    lines = payloads.where(F.col("format") == "PubTator").select("payload_id", F.explode(_lines(F.col("body"))).alias("line"))
    by_line = lines.where(F.size(fields).isin(5, 6)).select(
        "payload_id", F.get(fields, 0).alias("pmid"), _whole_number(F.get(fields, 1)).alias("start"), _whole_number(F.get(fields, 2)).alias("end"),
        F.get(fields, 3).alias("mention"), F.get(fields, 4).alias("type"), F.get(fields, 5).alias("concept_id"))

    notes = payloads.where(F.col("format") == "BioC").select("payload_id", F.explode(bioc_annotation_list("body")).alias("a"))
    offset = _whole_number(F.col("a.offset"))
    bioc = notes.select(
        "payload_id", "a.pmid", offset.alias("start"), F.try_add(offset, _whole_number(F.col("a.length"))).alias("end"),
        "a.mention", "a.type", "a.concept_id")

    spans = json_documents(payloads).select("payload_id", F.col("sourceid").alias("pmid"), "text", F.explode("denotations").alias("d"))
    kind = F.substring_index("d.obj", ":", 1)
    json = spans.select(
        "payload_id", "pmid", F.col("d.begin").alias("start"), F.col("d.end").alias("end"),
        F.substring("text", (F.col("d.begin") + 1).cast("int"), (F.col("d.end") - F.col("d.begin")).cast("int")).alias("mention"),
        kind.alias("type"), F.substr("d.obj", F.length(kind) + 2).alias("concept_id"))

    found = by_line.unionByName(bioc).unionByName(json).where(F.col("start").isNotNull() & F.col("end").isNotNull())
    return found.withColumn("concept_id", F.nullif("concept_id", F.lit("")))


def distinct_mentions(mentions: DataFrame) -> DataFrame:
    """Each distinct mention once, with ``n_payloads``, the number of responses that state it."""
    return mentions.groupBy("pmid", "start", "end", "mention", "type", "concept_id").agg(
        F.count_distinct("payload_id").alias("n_payloads"))


def concept_network(mentions: DataFrame) -> DataFrame:
    """(concept_a, concept_b, n_articles, lift) of concepts that share an article.

    ``lift`` compares the shared articles with those expected if concepts were
    spread at random.  Pairs are formed within one article's distinct
    concepts and summed per task before they are shuffled.
    """
    held = saved(mentions.where(F.col("concept_id").isNotNull() & F.col("pmid").isNotNull()).groupBy("pmid").agg(
        F.array_sort(F.collect_set("concept_id")).alias("concepts")), "article-concepts")
    first = held.select(F.posexplode("concepts").alias("i", "concept_a"), "concepts")
    pairs = first.select("concept_a", F.explode(F.slice("concepts", F.col("i") + 2, F.size("concepts"))).alias("concept_b"))
    counts = held.select(F.explode("concepts").alias("concept")).groupBy("concept").agg(F.count(F.lit(1)).alias("n"))
    total = held.agg(F.count(F.lit(1)).alias("total"))
    of = lambda side: counts.withColumnsRenamed({"concept": f"concept_{side}", "n": f"n_{side}"})
    linked = pairs.groupBy("concept_a", "concept_b").agg(F.count(F.lit(1)).alias("n_articles"))
    lift = F.col("n_articles").cast("double") * F.col("total") / (F.col("n_a").cast("double") * F.col("n_b"))
    return linked.join(of("a"), "concept_a").join(of("b"), "concept_b").crossJoin(total).select(
        "concept_a", "concept_b", "n_articles", lift.alias("lift"))


# ---------------------------------------------------------------- ids and concepts

def requested_ids(payloads: DataFrame) -> DataFrame:
    """(pmid): distinct ids after ``pmids=`` in every request path."""
    ids = F.split(F.regexp_extract("request", r"pmids=(.*)$", 1), ",", -1)
    return payloads.select(F.explode(ids).alias("pmid")).distinct()


def select_records_by_id(medline: DataFrame, payloads: DataFrame) -> DataFrame:
    """(article_id, pmid, version) of every delivery of a requested article."""
    return medline.join(requested_ids(payloads), "pmid", "left_semi").select("article_id", "pmid", "version")


ALNUM = r"^[\p{L}\p{N}]$"


def tag_concepts(sections: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(article_id, section_idx, start, end, mention, type, concept_id) of dictionary matches.

    Candidates are the stretches of a text that are as long as some mention
    and have no letter or digit on either side.  They meet the dictionary in
    an equi-join on the whole stretch; the text itself is never shuffled.
    Stretches outgrow the compressed records they come from, by which a join
    would judge their size, so the joins are told not to broadcast them.
    Overlaps are settled with window functions over each section's spans:
    a span goes when an earlier-sorted span reaches at least as far (strict
    containment), or when the previous span of the same length overlaps it.
    """
    entries = dictionary.where(F.length("mention") > 0).select("mention", "type", "concept_id")
    # One number per length, however many mentions there are.
    lengths = F.array(*(F.lit(r["n"]) for r in entries.select(F.length("mention").alias("n")).distinct().collect())).cast("array<int>")
    chars, edge = F.col("chars"), F.col("edge")
    split = sections.where(F.length("text") > 0).select("article_id", "section_idx", TX.characters("text").alias("chars"))
    # edge[i] tells whether a mention may begin after, or end before, character i (from 1); both ends of the text count.
    split = split.select("*", F.concat(
        F.array(F.lit(True)), F.transform(chars, lambda c: ~c.rlike(ALNUM)), F.array(F.lit(True))).alias("edge"))
    starts = F.filter(F.sequence(F.lit(1), F.size(chars)), lambda at: F.get(edge, at - 1))
    stretches = F.flatten(F.transform(starts, lambda at: F.transform(
        F.filter(lengths, lambda n: F.coalesce(F.get(edge, at + n), F.lit(False))),
        lambda n: F.struct((at - 1).alias("start"), (at - 1 + n).alias("end"), TX.substring_at(chars, at, n).alias("mention")),
    )))
    cand = split.select("article_id", "section_idx", F.explode(stretches).alias("s")).select("article_id", "section_idx", "s.*").join(
        entries.hint("merge"), "mention").select("article_id", "section_idx", "start", "end", "mention", "type", "concept_id")
    spans = cand.select("article_id", "section_idx", "start", "end").distinct()
    by_start = Window.partitionBy("article_id", "section_idx").orderBy(F.col("start"), F.col("end").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    same_len = Window.partitionBy("article_id", "section_idx", (F.col("end") - F.col("start"))).orderBy("start")
    kept = spans.select(
        "*",
        F.max("end").over(by_start).alias("reach"),
        F.lag("end").over(same_len).alias("prev_end"),
    ).where(
        (F.col("reach").isNull() | (F.col("reach") < F.col("end")))
        & (F.col("prev_end").isNull() | (F.col("prev_end") <= F.col("start")))
    ).select("article_id", "section_idx", "start", "end")
    return cand.join(kept.hint("merge"), ["article_id", "section_idx", "start", "end"], "left_semi")


def section_sentences(sections: DataFrame) -> DataFrame:
    """(article_id, section_idx, sent_idx, start, end, sentence) with the places of the trimmed sentences.

    ``start`` and ``end`` count characters of the section's text from 0, ``end`` exclusive.
    """
    space = F.lit(TX.WHITESPACE)
    pieces = sections.select("article_id", "section_idx", F.posexplode(TX.sentence_pieces("text")).alias("i", "piece"))
    before = Window.partitionBy("article_id", "section_idx").orderBy("i")
    length = F.length("piece")
    placed = pieces.select(
        "article_id", "section_idx", "i", F.trim("piece", space).alias("sentence"),
        (F.sum(length).over(before) - F.length(F.ltrim("piece", space))).cast("int").alias("start")).where("sentence <> ''")
    return placed.select(
        "article_id", "section_idx", (F.row_number().over(before) - 1).alias("sent_idx"), "start",
        (F.col("start") + F.length("sentence")).alias("end"), "sentence")


def concept_evidence(sections: DataFrame, mentions: DataFrame) -> DataFrame:
    """(concept_a, concept_b, pmid, section_idx, sent_idx, sentence) of sentences that mention both concepts.

    A mention belongs to the last sentence that begins at or before it, and
    counts if it also ends there; one pass over each section in order finds it.
    Pairs are formed within one sentence's distinct concepts.  Repeated
    deliveries and mentions change nothing.
    """
    sections = sections.dropDuplicates(["article_id", "section_idx"])
    sentences = saved(section_sentences(sections).join(
        sections.select("article_id", "section_idx", "pmid"), ["article_id", "section_idx"]), "section-sentences")
    place = ["article_id", "section_idx"]
    named = mentions.where(F.col("concept_id") != "").select(*place, "start", "end", "concept_id", F.lit(None).cast("int").alias("sent_idx"))
    begins = sentences.select(*place, "start", "end", F.lit(None).cast("string").alias("concept_id"), "sent_idx")
    # Null concepts, the sentences themselves, sort before the mentions that begin at the same place.
    in_order = Window.partitionBy(*place).orderBy("start", F.col("concept_id").asc_nulls_first())
    current = F.last(F.when(F.col("sent_idx").isNotNull(), F.struct("sent_idx", "end")), ignorenulls=True).over(in_order)
    held = begins.unionByName(named).withColumn("s", current).where(F.col("concept_id").isNotNull() & (F.col("end") <= F.col("s.end")))
    concepts = held.groupBy(*place, F.col("s.sent_idx").alias("sent_idx")).agg(F.array_sort(F.collect_set("concept_id")).alias("concepts"))
    first = concepts.where(F.size("concepts") > 1).select(*place, "sent_idx", F.posexplode("concepts").alias("i", "concept_a"), "concepts")
    pairs = first.select(*place, "sent_idx", "concept_a", F.explode(F.slice("concepts", F.col("i") + 2, F.size("concepts"))).alias("concept_b"))
    return pairs.join(sentences, [*place, "sent_idx"]).select("concept_a", "concept_b", "pmid", "section_idx", "sent_idx", "sentence")
