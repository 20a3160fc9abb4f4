"""Raw lexical-database files against a plain reading of their lines."""

import json
from collections import defaultdict

from lexigraph.plans import lexicon_queries as LQ
from lexigraph.sources.lexicon_files import file_lines, lexicon_tables
from lexigraph.sources.tables import Tables

POS_FILE = {"n": "noun", "v": "verb", "a": "adj", "s": "adj", "r": "adv"}


def plain_synsets(files):
    """Synsets by file and offset: (id, words, pointer fields, gloss)."""
    out = {}
    for name in set(POS_FILE.values()):
        for line in files[f"data.{name}"].split("\n"):
            if not line or line.startswith("  "):
                continue
            head, _, gloss = line.partition(" | ")
            t = head.split(" ")
            n_words = int(t[3], 16)
            words = [t[4 + 2 * i].partition("(")[0] for i in range(n_words)]
            at = 4 + 2 * n_words
            pointers = [t[at + 1 + 4 * i: at + 5 + 4 * i] for i in range(int(t[at]))]
            out[name, t[0]] = (t[2] + t[0], words, pointers, gloss.rstrip())
    return out


def test_job_returns_all_five_tables(spark, small_dir):
    files = {r.name: r.content for r in Tables(spark, small_dir).lexicon_files.collect()}
    synsets = plain_synsets(files)
    got = defaultdict(list)
    for r in LQ.load_lexicon_files(spark, small_dir).collect():
        got[r.table].append(json.loads(r.row))
    assert set(got) == {"synsets", "senses", "pointers", "inflections", "verb_frames"}

    assert sorted((r["synset_id"], r["words"], r["gloss"]) for r in got["synsets"]) == sorted((i, w, g) for i, w, _, g in synsets.values())
    wanted = sorted(
        (i, symbol, synsets[POS_FILE[pos], offset][0], int(places[:2], 16), int(places[2:], 16))
        for i, _, pointers, _ in synsets.values() for symbol, offset, pos, places in pointers)
    assert sorted((r["src"], r["relation"], r["dst"], r["src_word"], r["dst_word"]) for r in got["pointers"]) == wanted

    senses = set()
    for name in set(POS_FILE.values()):
        for t in (line.split() for line in files[f"index.{name}"].split("\n") if line and not line.startswith("  ")):
            for k, offset in enumerate(t[len(t) - int(t[2]):]):
                synset, words, _, _ = synsets[name, offset]
                senses.add((t[0], synset, k + 1, [w.lower() for w in words].index(t[0]) + 1))
    assert {(r["lemma"], r["synset_id"], r["sense_no"], r["word_no"]) for r in got["senses"]} == senses and len(got["senses"]) == len(senses)
    exceptions = sum(len(line.split()) - 1 for name in set(POS_FILE.values()) for line in files[f"{name}.exc"].split("\n") if line.strip())
    assert len(got["inflections"]) == exceptions


def test_frames_sentences_and_satellites(spark):
    # A made-up dictionary of two verbs and two adjectives.
    files = {
        "data.verb": "  1 notice\n00000010 36 v 02 Zap 0 zop a 000 02 + 01 00 + 02 02 | to zap  \n",
        "index.verb": "zap v 1 0 1 0 00000010  \nzop v 1 0 1 0 00000010  \n",
        "data.adj": "00000010 00 a 01 big(p) 0 001 & 00000050 a 0000 | large | wide\n00000050 00 s 01 huge 0 001 & 00000010 s 0000 | very big\n",
        "index.adj": "big a 1 1 & 1 0 00000010\nhuge a 1 1 & 1 0 00000050\n",
        "verb.exc": "zapt zap zop \n", "frames.vrb": "1  Something ----s\n2  Somebody ----s\n", "sents.vrb": "7 They %s it\n8 We %s\n",
        "sentidx.vrb": "zap%2:36:00:: 7,8\nzop%2:36:10:: 7 \n",
    }
    tables = lexicon_tables(file_lines(spark.createDataFrame(list(files.items()), "name string, content string")))
    rows = {name: sorted(tuple(r) for r in table.collect()) for name, table in tables.items()}
    assert [(r[0], r[2]) for r in rows["pointers"]] == [("a00000010", "s00000050"), ("s00000050", "a00000010")]
    assert rows["senses"] == [("big", "a", 1, "a00000010", 1), ("huge", "s", 1, "s00000050", 1), ("zap", "v", 1, "v00000010", 1), ("zop", "v", 1, "v00000010", 2)]
    assert rows["inflections"] == [("v", "zapt", "zap", 1), ("v", "zapt", "zop", 2)]
    assert [(r[0], r[3]) for r in rows["synsets"]] == [("a00000010", "large | wide"), ("s00000050", "very big"), ("v00000010", "to zap")]
    assert rows["verb_frames"] == [
        ("v00000010", 0, "frame", "Something ----s"), ("v00000010", 0, "sentence", "They %s it"),
        ("v00000010", 1, "sentence", "We %s"), ("v00000010", 2, "frame", "Somebody ----s")]
