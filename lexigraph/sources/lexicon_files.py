"""Lexical-database files (WordNet layout) read into lexicon tables.

A dictionary folder holds ``index.<pos>`` and ``data.<pos>`` for noun, verb,
adj and adv, ``<pos>.exc`` exception lists, ``frames.vrb`` (generic frame
number and template), ``sents.vrb`` (example sentence number and template)
and ``sentidx.vrb`` (verb sense key and its sentence numbers).  Lines that
start with a space are licence header lines and are skipped; spaces at line
ends are dropped.  Word counts, lexical ids of data lines and pointer word
numbers are hexadecimal, all else is decimal, as the format prescribes.

``read_dictionary`` reads a folder into lines and ``lexicon_tables`` parses lines
of any origin with native string functions.  The tables come back as DataFrames:

- ``synsets(synset_id, pos, lex_file, gloss, words)``
- ``senses(lemma, pos, sense_no, synset_id, word_no)``
- ``pointers(src, relation, dst, src_word, dst_word)``
- ``inflections(pos, form, base, rank)``
- ``verb_frames(synset_id, word_no, kind, template)``; an example sentence
  listed for every member of a synset is given for the whole synset
  (``word_no`` 0).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_POS = {"noun": "n", "verb": "v", "adj": "a", "adv": "r"}
# Data file that holds the synsets of a type; satellite adjectives share that of adjectives.
POS_FILE = {"n": "noun", "v": "verb", "a": "adj", "s": "adj", "r": "adv"}
# Adjective markers that may follow a word in a data line.
ADJ_MARKER = r"\((a|p|ip)\)$"


# Every file of a dictionary folder.
FILE_NAMES = tuple(f"{kind}.{name}" for kind in ("data", "index") for name in FILE_POS) + tuple(
    f"{name}.exc" for name in FILE_POS) + ("frames.vrb", "sents.vrb", "sentidx.vrb")


def _choose(mapping: dict[str, str], key: Column) -> Column:
    return F.create_map(*(F.lit(x) for pair in mapping.items() for x in pair))[key]


def read_dictionary(spark: SparkSession, dict_dir: str) -> DataFrame:
    """(name, line) of every file in a dictionary folder."""
    files = [spark.read.text(os.path.join(dict_dir, name)).select(F.lit(name).alias("name"), F.col("value").alias("line")) for name in FILE_NAMES]
    return reduce(DataFrame.unionByName, files)


def file_lines(files: DataFrame) -> DataFrame:
    """(name, line) of whole files (name, content)."""
    return files.select("name", F.explode(F.split("content", "\n", -1)).alias("line"))


def _content(lines: DataFrame, kind: Column) -> DataFrame:
    """(name, value) of the lines of some files, without notices, empty lines and spaces at line ends."""
    return lines.where(kind & ~F.col("line").startswith(" ")).select("name", F.rtrim("line").alias("value")).where(F.col("value") != "")


def _hex(c: Column) -> Column:
    return F.when(c.rlike("^[0-9a-fA-F]+$"), F.conv(c, 16, 10)).cast("int")


def _int(c: Column) -> Column:
    """A decimal field as int; null when the field is not a number."""
    return F.when(c.rlike("^[0-9]+$"), c).cast("int")


def _tok(t: Column, i) -> Column:
    return F.get(t, i if isinstance(i, Column) else F.lit(i))


def read_data(lines: DataFrame) -> DataFrame:
    """One row per data line: synset fields, words with lex ids, pointers and frames."""
    lines = _content(lines, F.col("name").startswith("data.")).select(F.substring_index("name", ".", -1).alias("file"), "value")
    head = F.substring_index(F.col("value"), " | ", 1)
    gloss = F.expr("substring(value, length(substring_index(value, ' | ', 1)) + 4)")
    t = F.split(head, " ", -1)
    rows = lines.select("file", t.alias("t"), gloss.alias("gloss"))
    w_cnt = _hex(_tok(F.col("t"), 3))
    rows = rows.select("file", "t", "gloss", w_cnt.alias("w"))
    p_at = F.col("w") * 2 + 4
    rows = rows.select("file", "t", "gloss", "w", _int(_tok(F.col("t"), p_at)).alias("p"))
    words = F.transform(
        F.sequence(F.lit(0), F.col("w") - 1),
        lambda i: F.struct(
            (i + 1).alias("word_no"),
            F.regexp_replace(_tok(F.col("t"), i * 2 + 4), ADJ_MARKER, "").alias("word"),
            _hex(_tok(F.col("t"), i * 2 + 5)).alias("lex_id"),
        ),
    )
    ptrs = F.transform(
        F.sequence(F.lit(0), F.col("p") - 1),
        lambda j: F.struct(
            _tok(F.col("t"), p_at + 1 + j * 4).alias("relation"),
            _tok(F.col("t"), p_at + 2 + j * 4).alias("dst_offset"),
            _tok(F.col("t"), p_at + 3 + j * 4).alias("dst_pos"),
            _hex(F.substring(_tok(F.col("t"), p_at + 4 + j * 4), 1, 2)).alias("src_word"),
            _hex(F.substring(_tok(F.col("t"), p_at + 4 + j * 4), 3, 2)).alias("dst_word"),
        ),
    )
    f_at = p_at + 1 + F.col("p") * 4
    n_frames = F.when(F.size("t") > f_at, _int(_tok(F.col("t"), f_at))).otherwise(F.lit(0))
    frames = F.transform(
        F.sequence(F.lit(0), n_frames - 1),
        lambda k: F.struct(
            _int(_tok(F.col("t"), f_at + 2 + k * 3)).alias("f_num"),
            _hex(_tok(F.col("t"), f_at + 3 + k * 3)).alias("word_no"),
        ),
    )
    empty_ptrs = F.when(F.col("p") > 0, ptrs).otherwise(F.array().cast("array<struct<relation:string,dst_offset:string,dst_pos:string,src_word:int,dst_word:int>>"))
    empty_frames = F.when(n_frames > 0, frames).otherwise(F.array().cast("array<struct<f_num:int,word_no:int>>"))
    return rows.select(
        "file",
        F.concat(_tok(F.col("t"), 2), _tok(F.col("t"), 0)).alias("synset_id"),
        _tok(F.col("t"), 0).alias("offset"),
        _tok(F.col("t"), 2).alias("pos"),
        _int(_tok(F.col("t"), 1)).alias("lex_file"),
        "gloss",
        words.alias("words"),
        empty_ptrs.alias("pointers"),
        empty_frames.alias("frames"),
    )


def read_index(lines: DataFrame) -> DataFrame:
    """(file, lemma, sense_no, offset) from the index files."""
    t = F.split(F.col("value"), " ", -1)
    offsets = F.slice(t, _int(_tok(t, 3)) + 7, _int(_tok(t, 2)))
    return _content(lines, F.col("name").startswith("index.")).select(
        F.substring_index("name", ".", -1).alias("file"), _tok(t, 0).alias("lemma"), F.posexplode(offsets).alias("i", "offset")
    ).select("file", "lemma", (F.col("i") + 1).alias("sense_no"), "offset")


def read_exceptions(lines: DataFrame) -> DataFrame:
    """(pos, form, base, rank) from the exception lists."""
    t = F.split(F.col("value"), " +", -1)
    return _content(lines, F.col("name").endswith(".exc")).select(
        _choose(FILE_POS, F.substring_index("name", ".", 1)).alias("pos"), _tok(t, 0).alias("form"),
        F.posexplode(F.slice(t, F.lit(2), F.size(t))).alias("i", "base"),
    ).select("pos", "form", "base", (F.col("i") + 1).alias("rank"))


def _numbered(lines: DataFrame, name: str) -> DataFrame:
    return _content(lines, F.col("name") == name).select(
        _int(F.substring_index("value", " ", 1)).alias("num"),
        F.ltrim(F.expr("substring(value, length(substring_index(value, ' ', 1)) + 2)")).alias("template"),
    )


def lexicon_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """The five lexicon tables from the (name, line) rows of a dictionary's files.

    A pointer names its target by file and offset; the target's own line tells
    its type, so satellite adjectives are found under either letter.
    """
    data = read_data(lines)
    synsets = data.select(
        "synset_id", "pos", "lex_file", "gloss", F.transform("words", lambda w: w["word"]).alias("words")
    )
    members = data.select("file", "offset", "synset_id", "pos", "lex_file", F.explode("words").alias("w")).select(
        "file", "offset", "synset_id", "pos", "lex_file", "w.word_no", F.lower("w.word").alias("lemma"), "w.lex_id"
    )
    index = read_index(lines)
    senses = index.join(members, ["file", "offset", "lemma"]).select("lemma", "pos", "sense_no", "synset_id", "word_no")
    targets = data.select(F.col("file").alias("dst_file"), F.col("offset").alias("dst_offset"), F.col("synset_id").alias("dst"))
    pointers = data.select(F.col("synset_id").alias("src"), F.explode("pointers").alias("p")).select(
        "src", "p.*", _choose(POS_FILE, F.col("p.dst_pos")).alias("dst_file")
    ).join(targets, ["dst_file", "dst_offset"], "left").select(
        "src", "relation", F.coalesce("dst", F.concat("dst_pos", "dst_offset")).alias("dst"), "src_word", "dst_word")
    inflections = read_exceptions(lines)

    generic = data.select("synset_id", F.explode("frames").alias("f")).join(
        _numbered(lines, "frames.vrb"), F.col("f.f_num") == F.col("num")
    ).select("synset_id", F.col("f.word_no").alias("word_no"), F.lit("frame").alias("kind"), "template")
    sentidx = _content(lines, F.col("name") == "sentidx.vrb").select(
        F.substring_index("value", " ", 1).alias("key"),
        F.split(F.expr("substring(value, length(substring_index(value, ' ', 1)) + 2)"), ",", -1).alias("nums"),
    )
    key_parts = F.split(F.col("key"), "[%:]", -1)
    by_key = sentidx.select(
        F.lower(F.get(key_parts, 0)).alias("lemma"), _int(F.get(key_parts, 2)).alias("lex_file"),
        _int(F.get(key_parts, 3)).alias("lex_id"), F.explode("nums").alias("num"),
    )
    verb_members = members.where(F.col("file") == "verb")
    per_word = by_key.join(verb_members, ["lemma", "lex_file", "lex_id"]).select(
        "synset_id", "word_no", _int(F.col("num")).alias("num")
    ).join(_numbered(lines, "sents.vrb"), "num")
    size = verb_members.groupBy("synset_id").agg(F.count(F.lit(1)).alias("size"))
    covered = per_word.groupBy("synset_id", "template").agg(F.count_distinct("word_no").alias("k")).join(size, "synset_id")
    whole = covered.where(F.col("k") == F.col("size")).select("synset_id", "template")
    sentences = (
        whole.select("synset_id", F.lit(0).alias("word_no"), "template")
        .unionByName(per_word.join(whole, ["synset_id", "template"], "left_anti").select("synset_id", "word_no", "template"))
        .select("synset_id", "word_no", F.lit("sentence").alias("kind"), "template")
    )
    return {
        "synsets": synsets,
        "senses": senses,
        "pointers": pointers,
        "inflections": inflections,
        "verb_frames": generic.unionByName(sentences),
    }
