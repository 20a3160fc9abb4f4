"""Removal of lines and sentences that repeat across a corpus.

Texts are cut into lines and sentences.  A unit is one of them, together with
as many before it as make ``MIN_BYTES`` bytes, so that short stock sentences
count only as part of a longer passage.  Units are normalised and hashed, the
digests are grouped over the whole corpus, and only the earliest place of each
digest (by document id, then position) stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.text_batches import slices
from lexigraph.runtime import saved

# Shortest unit in UTF-8 bytes after normalising; bytes let scripts without spaces count fully.
MIN_BYTES = 100

_BREAK = re.compile(r"(?<=[.!?])\s+|(?<=[。！？])\s*|\n")


def sentence_places(text: str) -> list[tuple[int, int]]:
    """(start, end) in code points of every line, and of every sentence inside a line; blank ones are left out."""
    cuts = [0]
    for gap in _BREAK.finditer(text):
        cuts += gap.span()
    cuts.append(len(text))
    return [(a, b) for a, b in zip(cuts[::2], cuts[1::2]) if text[a:b].strip()]


def text_units(text: str, min_bytes: int = MIN_BYTES) -> Iterator[tuple[int, int, str]]:
    """(start, end, normalised text) of every unit, one for each sentence that has enough text up to its end."""
    places = sentence_places(text)
    keys = [" ".join(text[a:b].lower().split()) for a, b in places]
    sizes = [len(k.encode()) for k in keys]
    for last, (_, end) in enumerate(places):
        first, size = last, sizes[last]
        while size < min_bytes and first:
            first -= 1
            size += 1 + sizes[first]
        if size >= min_bytes:
            yield places[first][0], end, " ".join(keys[first:last + 1])


def unit_digests(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """(doc, version, start, end, digest) of every unit of a table (doc, version, text).

    Places are code points from 0.  Units that differ only in case or white
    space have equal 128-bit digests.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            owner, starts, ends, digests = [], [], [], []
            for i, text in enumerate(part.column("text").to_pylist()):
                for start, end, key in text_units(text or "", min_bytes):
                    owner.append(i)
                    starts.append(start)
                    ends.append(end)
                    digests.append(xxhash.xxh3_128_digest(key.encode()))
            rows = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays([
                part.column("doc").take(rows), part.column("version").take(rows),
                pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(digests, pa.binary()),
            ], ["doc", "version", "start", "end", "digest"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc {kind}, version long, start long, end long, digest binary")


def cut_places(text: str, places: list[dict]) -> tuple[str, list[dict]]:
    """The text without the given places, and the places made disjoint.

    A place that begins a line takes the white space after it along, its line
    feed included; any other leaves the line feed.
    """
    gone: list[dict] = []
    for p in sorted(places, key=lambda p: (p["start"], p["end"])):
        start = max(p["start"], gone[-1]["end"]) if gone else p["start"]
        if start >= p["end"]:
            continue
        if gone and p["kept_in"] == gone[-1]["kept_in"] and not text[gone[-1]["end"]:start].strip():
            gone[-1]["end"] = p["end"]
        else:
            gone.append({"start": start, "end": p["end"], "kept_in": p["kept_in"]})
    kept, at, last = [], 0, "\n"
    for p in gone:
        if at < p["start"]:
            kept.append(text[at:p["start"]])
            last = text[p["start"] - 1]
        at = p["end"]
        while text[at:at + 1].isspace() and text[at] != "\n":
            at += 1
        if last == "\n" and text[at:at + 1] == "\n":
            at += 1
    kept.append(text[at:])
    return "".join(kept), gone


def without_repeated_lines(docs: DataFrame, min_bytes: int = MIN_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The table with repeated lines and sentences taken out of the text, and a column ``removed``.

    ``removed`` lists what was taken out as disjoint (start, end, kept_in):
    the place in the original text, in code points, and the document that
    keeps it.  Units below ``min_bytes`` bytes stay, and so does a passage's
    first short sentence if a long one follows it.  Null texts stay null.  Rows
    with equal ids but different texts are told apart, equal rows count as one
    document, and rows without an id rank after all others.  An existing
    column ``removed`` is replaced.
    """
    version = F.xxhash64(F.col(text_col).cast("string"))
    units = saved(unit_digests(docs.select(F.col(id_col).alias("doc"), version.alias("version"), F.col(text_col).cast("string").alias("text")), min_bytes), "units")
    rank = F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "version", "start")
    first = (
        units.groupBy("digest").agg(F.min(F.struct(*(rank[c].alias(c) for c in ("unnamed", "doc", "version", "start")), "end")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "first")
    )
    # Both sides come from files, so that adaptive execution can split the digest of a very common unit.
    again = units.join(saved(first, "first-units"), "digest")
    same_text = F.col("doc").eqNullSafe(F.col("first.doc")) & (F.col("version") == F.col("first.version"))
    # A unit that overlaps the place it repeats leaves that place whole.
    begin = F.when(same_text, F.greatest("start", "first.end")).otherwise(F.col("start"))
    repeats = (
        again.where(~(same_text & (F.col("start") == F.col("first.start"))))
        .groupBy("doc", "version").agg(F.collect_set(F.struct(begin.alias("start"), "end", F.col("first.doc").alias("kept_in"))).alias("__places"))
        .select(F.col("doc").alias("__doc"), F.col("version").alias("__version"), "__places")
    )
    places = repeats.schema["__places"].dataType.simpleString()

    @F.pandas_udf(f"text string, removed {places}")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(t, []) if p is None else cut_places(t, list(p)) for t, p in zip(texts, found)], columns=["text", "removed"])

    joined = docs.drop("removed").join(repeats, F.col(id_col).eqNullSafe(F.col("__doc")) & (version == F.col("__version")), "left")
    return joined.withColumn("__rest", cut(F.col(text_col).cast("string"), "__places")).select(
        *(F.col("__rest.text").alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "removed"), "__rest.removed")
