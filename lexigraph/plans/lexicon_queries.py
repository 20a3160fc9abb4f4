"""Lexicon jobs: the corpus vocabulary looked up in the lexical graph.

Every job reads ``texts`` (or ``triples``) for its words and the fixed-size
lexicon tables.  The ``*_SQL`` constants state the same results in DuckDB
SQL; recursive CTEs stand in for the closure loops.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import lexicon as L
from lexigraph.plans.corpus_reports import materialize
from lexigraph.runtime import output_dir
from lexigraph.sources.lexicon_files import file_lines, lexicon_tables
from lexigraph.sources.tables import Tables, read_table, table_path
from lexigraph.sources.text_files import write_lines

# Corpus vocabulary: distinct lower-cased runs of ASCII letters, `_`, `-`.
VOCAB_SQL = "SELECT DISTINCT lower(unnest(regexp_extract_all(content, '[A-Za-z_-]+'))) AS word FROM texts"
LETTER_VOCAB_SQL = "SELECT DISTINCT lower(unnest(regexp_extract_all(content, '[A-Za-z]+'))) AS word FROM texts"
MERGED_SENSES_SQL = "SELECT lemma, CASE WHEN pos = 's' THEN 'a' ELSE pos END AS pos, sense_no, synset_id, word_no FROM senses"
POS_RANK_SQL = "CASE pos WHEN 'n' THEN 1 WHEN 'v' THEN 2 WHEN 'a' THEN 3 ELSE 4 END"
BEST_POS_ALL_SQL = f"""
SELECT lemma, pos, senses FROM (
  SELECT lemma, pos, senses, row_number() OVER (PARTITION BY lemma ORDER BY senses DESC, {POS_RANK_SQL}) AS r
  FROM (SELECT lemma, pos, count(*) AS senses FROM ({MERGED_SENSES_SQL}) GROUP BY lemma, pos)) WHERE r = 1
"""


def _closure_sql(relations: str, name: str = "r") -> str:
    return f"""{name}_e AS (SELECT DISTINCT src, dst FROM pointers WHERE relation IN ({relations})),
{name}_walk(src, dst, depth) AS (
  SELECT src, dst, 1 FROM {name}_e
  UNION SELECT w.src, e.dst, w.depth + 1 FROM {name}_walk w JOIN {name}_e e ON w.dst = e.src WHERE w.depth < 20),
{name} AS (SELECT src, dst, min(depth)::INTEGER AS depth FROM {name}_walk GROUP BY src, dst)"""


def _vocab(spark: SparkSession, base_dir: str, letters_only: bool = False) -> tuple[Tables, DataFrame]:
    t = Tables(spark, base_dir)
    return t, L.corpus_vocabulary(t.texts, letters_only)


PARTS_OF_SPEECH_SQL = f"""
SELECT DISTINCT word, pos FROM ({VOCAB_SQL}) w JOIN ({MERGED_SENSES_SQL}) s ON w.word = s.lemma
"""


def parts_of_speech(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every part of speech the lexicon gives each corpus word."""
    t, w = _vocab(spark, base_dir)
    return L.parts_of_speech(w, t.senses)


BEST_POS_SQL = f"""
SELECT lemma AS word, pos, senses FROM ({BEST_POS_ALL_SQL}) WHERE lemma IN ({VOCAB_SQL})
"""


def best_pos(spark: SparkSession, base_dir: str) -> DataFrame:
    """One part of speech per corpus word: the one with most senses."""
    t, w = _vocab(spark, base_dir)
    return L.best_pos(w, t.senses)


GLOSSES_SQL = f"""
SELECT lemma AS word, s.pos, sense_no, synset_id, gloss
FROM senses s JOIN synsets USING (synset_id) WHERE lemma IN ({VOCAB_SQL})
"""


def glosses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Definitions of every sense of every corpus word."""
    t, w = _vocab(spark, base_dir)
    return L.glosses(w, t.senses, t.synsets)


SYNONYMS_SQL = f"""
WITH own AS (SELECT * FROM ({MERGED_SENSES_SQL}) WHERE lemma IN ({VOCAB_SQL})),
cand AS (SELECT o.lemma, o.pos, s.lemma AS synonym, min(o.sense_no) AS k
         FROM own o JOIN senses s USING (synset_id) WHERE s.lemma <> o.lemma GROUP BY ALL)
SELECT lemma AS word, pos, rank::INTEGER AS rank, synonym
FROM (SELECT *, row_number() OVER (PARTITION BY lemma, pos ORDER BY k, synonym) AS rank FROM cand)
WHERE rank <= 10
"""


def synonyms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten synonyms per corpus word and part of speech."""
    t, w = _vocab(spark, base_dir)
    return L.synonyms(w, t.senses)


ANNOTATE_SYNONYMS_SQL = f"""
WITH best AS ({BEST_POS_ALL_SQL}),
cand AS (SELECT o.lemma, o.pos, s.lemma AS synonym, min(o.sense_no) AS k
         FROM ({MERGED_SENSES_SQL}) o JOIN senses s USING (synset_id) WHERE s.lemma <> o.lemma GROUP BY ALL),
lists AS (SELECT lemma, list_slice(list(synonym ORDER BY k, synonym), 1, 10) AS synonyms
          FROM cand JOIN best USING (lemma, pos) GROUP BY lemma),
w AS (SELECT file_id, CASE WHEN content = '' THEN [''] WHEN rtrim(content, ' ') = '' THEN []::VARCHAR[]
                      ELSE string_split(rtrim(content, ' '), ' ') END AS w FROM texts),
occ AS (SELECT file_id, (i - 1)::INTEGER AS pos_idx, w[i] AS word FROM (SELECT file_id, w, generate_subscripts(w, 1) AS i FROM w))
SELECT file_id, pos_idx, word, coalesce(synonyms, []::VARCHAR[]) AS synonyms
FROM occ JOIN best ON occ.word = best.lemma LEFT JOIN lists ON occ.word = lists.lemma
"""


def annotate_synonyms(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every corpus word occurrence with up to ten synonyms under its best POS, as `word:a,b` lines."""
    t = Tables(spark, base_dir)
    result, root = materialize(L.annotate_synonyms(t.texts, t.senses), "annotate_synonyms", out_dir)
    write_lines(
        result.select(F.concat("word", F.lit(":"), F.array_join("synonyms", ",")).alias("line")),
        os.path.join(root, "lines"),
    )
    return result


TAXONOMY_NEIGHBOURS_SQL = f"""
WITH best AS ({BEST_POS_ALL_SQL}),
own AS (SELECT s.lemma AS word, s.synset_id AS src FROM ({MERGED_SENSES_SQL}) s JOIN best USING (lemma, pos)
        WHERE s.lemma IN ({VOCAB_SQL})),
hop AS (SELECT src, dst, CASE WHEN relation IN ('@', '@i') THEN 'hypernym' ELSE 'hyponym' END AS direction
        FROM pointers WHERE relation IN ('@', '@i', '~', '~i'))
SELECT DISTINCT word, direction, dst AS synset_id, m.lemma AS related
FROM own JOIN hop USING (src) JOIN senses m ON m.synset_id = hop.dst
"""


def taxonomy_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hop hypernyms and hyponyms of each corpus word under its best POS."""
    t, w = _vocab(spark, base_dir)
    return L.taxonomy_neighbours(w, t.senses, t.pointers)


RELATED_WORDS_SQL = f"""
WITH own AS (SELECT lemma AS word, pos, synset_id AS src, word_no AS k FROM senses WHERE lemma IN ({VOCAB_SQL})),
direct AS (SELECT word, pos, relation, dst, dst_word FROM own JOIN pointers p USING (src)
           WHERE relation NOT IN ('@', '@i', '~', '~i', '$') AND (src_word = 0 OR src_word = k)),
heads AS (SELECT word, pos, p.dst AS head FROM own JOIN pointers p USING (src) WHERE own.pos = 's' AND relation = '&'),
ant AS (SELECT word, pos, relation, p.dst, p.dst_word FROM heads JOIN pointers p ON p.src = heads.head WHERE relation = '!'),
allp AS (SELECT * FROM direct UNION ALL SELECT * FROM ant)
SELECT DISTINCT word, allp.pos, relation, m.lemma AS related
FROM allp JOIN senses m ON m.synset_id = allp.dst AND (allp.dst_word = 0 OR allp.dst_word = m.word_no)
WHERE m.lemma <> word
"""


def related_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hop lexical relations outside the taxonomy for each corpus word."""
    t, w = _vocab(spark, base_dir)
    return L.related_words(w, t.senses, t.pointers)


COORDINATE_TERMS_SQL = f"""
WITH own AS (SELECT lemma AS word, pos, synset_id AS s FROM senses WHERE lemma IN ({VOCAB_SQL})),
sib AS (SELECT word, own.pos, d.dst AS t FROM own
        JOIN pointers u ON u.src = own.s AND u.relation = '@'
        JOIN pointers d ON d.src = u.dst AND d.relation = '~' WHERE d.dst <> own.s)
SELECT DISTINCT word, sib.pos, m.lemma AS sibling FROM sib JOIN senses m ON m.synset_id = sib.t WHERE m.lemma <> word
"""


def coordinate_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sister terms of each corpus word."""
    t, w = _vocab(spark, base_dir)
    return L.coordinate_terms(w, t.senses, t.pointers)


RELATION_CLOSURE_SQL = f"""
WITH RECURSIVE {_closure_sql("'@', '@i'")}
SELECT src, dst, depth FROM r
"""


def relation_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transitive hypernym closure with the fewest hops per ancestor."""
    return L.relation_closure(Tables(spark, base_dir).pointers)


_PAIR_HOPS_SQL = f"""
WITH RECURSIVE {_closure_sql("'@', '@i'")},
nouns AS (SELECT DISTINCT lemma FROM senses WHERE pos = 'n'),
pairs AS (SELECT DISTINCT lower(trim(subject)) AS a, lower(trim(object)) AS b FROM triples
          WHERE lower(trim(subject)) IN (SELECT lemma FROM nouns) AND lower(trim(object)) IN (SELECT lemma FROM nouns)),
ns AS (SELECT lemma AS word, synset_id AS src FROM senses WHERE pos = 'n'),
anc AS (SELECT src, dst, min(depth) AS depth FROM
        (SELECT src, dst, depth FROM r UNION ALL SELECT DISTINCT src, src, 0 FROM ns) GROUP BY src, dst),
wa AS (SELECT word, dst AS ancestor, min(depth) AS d FROM ns JOIN anc USING (src) GROUP BY word, dst),
hops AS (SELECT a, b, x.ancestor, (x.d + y.d)::INTEGER AS hops
         FROM pairs JOIN wa x ON x.word = pairs.a JOIN wa y ON y.word = pairs.b AND y.ancestor = x.ancestor)
"""

WORD_DISTANCE_SQL = _PAIR_HOPS_SQL + """
SELECT a, b, h::INTEGER AS hops, CASE WHEN h IS NULL THEN 1.0 ELSE h / (h + 1) END::DOUBLE AS distance
FROM pairs LEFT JOIN (SELECT a, b, min(hops) AS h FROM hops GROUP BY a, b) USING (a, b)
"""


def word_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Taxonomy distance between the noun subject and object of each triple."""
    t = Tables(spark, base_dir)
    return L.word_distance(t.triples, t.senses, t.pointers)


COMMON_PARENTS_SQL = _PAIR_HOPS_SQL + """
SELECT a, b, ancestor, hops FROM (SELECT *, min(hops) OVER (PARTITION BY a, b) AS m FROM hops) WHERE hops = m
"""


def common_parents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared ancestors at minimum distance for each noun pair of the triples."""
    t = Tables(spark, base_dir)
    return L.common_parents(t.triples, t.senses, t.pointers)


PART_HIERARCHY_SQL = f"""
WITH RECURSIVE {_closure_sql("'@', '@i'", "hy")},
{_closure_sql("'%p', '%m', '%s'", "me")},
{_closure_sql("'#p', '#m', '#s'", "ho")},
own AS (SELECT lemma AS word, synset_id AS s FROM senses WHERE pos = 'n' AND lemma IN ({VOCAB_SQL})),
starts AS (SELECT word, s AS start FROM own UNION SELECT word, hy.dst FROM own JOIN hy ON hy.src = own.s)
SELECT DISTINCT word, 'meronym' AS direction, me.dst AS synset_id FROM starts JOIN me ON me.src = starts.start
UNION
SELECT DISTINCT word, 'holonym', ho.dst FROM own JOIN ho ON ho.src = own.s
"""


def part_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transitive parts (inherited through hypernyms) and wholes of each corpus noun."""
    t, w = _vocab(spark, base_dir)
    return L.part_hierarchy(w, t.senses, t.pointers)


COMPOUND_WORDS_SQL = f"""
WITH p AS (SELECT lemma, unnest(string_split_regex(lemma, '[-_]')) AS part, len(string_split_regex(lemma, '[-_]')) AS np
           FROM (SELECT DISTINCT lemma FROM senses))
SELECT DISTINCT word, lemma FROM p JOIN ({LETTER_VOCAB_SQL}) w ON p.part = w.word WHERE np >= 2 AND lemma <> word
"""


def compound_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon compounds that hold a corpus word as a component."""
    t, w = _vocab(spark, base_dir, letters_only=True)
    return L.compound_words(w, t.senses)


VERB_SENSE_GROUPS_SQL = f"""
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM pointers WHERE relation = '$'
                     UNION SELECT dst, src FROM pointers WHERE relation = '$'),
reach(a, b) AS (SELECT a, b FROM e UNION SELECT reach.a, e.b FROM reach JOIN e ON reach.b = e.a),
comp AS (SELECT a AS synset_id, least(a, min(b)) AS component FROM reach GROUP BY a),
v AS (SELECT lemma AS word, sense_no, synset_id FROM senses WHERE pos = 'v' AND lemma IN ({VOCAB_SQL}))
SELECT word, sense_no, synset_id,
       (min(sense_no) OVER (PARTITION BY word, coalesce(component, synset_id)))::INTEGER AS "group"
FROM v LEFT JOIN comp USING (synset_id)
"""


def verb_sense_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Senses of each corpus verb grouped by transitive verb-group links."""
    t, w = _vocab(spark, base_dir)
    return L.verb_sense_groups(w, t.senses, t.pointers)


VERB_FRAMES_FOR_WORDS_SQL = f"""
WITH v AS (SELECT lemma AS word, sense_no, synset_id, word_no AS k FROM senses WHERE pos = 'v' AND lemma IN ({VOCAB_SQL})),
app AS (SELECT word, sense_no, kind, template FROM v JOIN verb_frames f USING (synset_id)
        WHERE (f.word_no = 0 OR f.word_no = k) AND kind IN ('sentence', 'frame')),
hs AS (SELECT word, sense_no, bool_or(kind = 'sentence') AS has FROM app GROUP BY ALL)
SELECT DISTINCT word, sense_no, kind, CASE WHEN kind = 'sentence' THEN replace(template, '%s', word) ELSE template END AS text
FROM app JOIN hs USING (word, sense_no) WHERE (kind = 'sentence') = has
"""


def verb_frames_for_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Example sentences of each corpus verb sense, else its generic frames."""
    t, w = _vocab(spark, base_dir)
    return L.verb_frames_for_words(w, t.senses, t.verb_frames)


SPELLING_VARIANTS_SQL = """
WITH raw AS (SELECT DISTINCT unnest(regexp_split_to_array(content, '[ \\t\\n\\x0B\\f\\r]+')) AS t FROM texts),
toks AS (SELECT DISTINCT regexp_replace(t, '^[,;:!?()"'']+|[,;:!?()"'']+$', '', 'g') AS token FROM raw),
forms AS (SELECT token, 'as_is' AS variant, lower(token) AS form FROM toks
  UNION ALL SELECT token, 'underscore_to_hyphen', replace(lower(token), '_', '-') FROM toks
  UNION ALL SELECT token, 'hyphen_to_underscore', replace(lower(token), '-', '_') FROM toks
  UNION ALL SELECT token, 'no_separators', replace(replace(lower(token), '_', ''), '-', '') FROM toks
  UNION ALL SELECT token, 'no_dots', replace(lower(token), '.', '') FROM toks)
SELECT DISTINCT token, variant, form AS lemma FROM forms WHERE token <> '' AND form IN (SELECT lemma FROM senses)
"""


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus tokens matched to lemmas through hyphen, underscore and dot variants."""
    t = Tables(spark, base_dir)
    return L.spelling_variants(t.texts, t.senses)


FAMILIARITY_SQL = f"""
WITH grid AS (SELECT word, pos FROM ({VOCAB_SQL}), (VALUES ('n'), ('v'), ('a'), ('r')) p(pos)),
c AS (SELECT lemma, pos, count(*) AS n FROM ({MERGED_SENSES_SQL}) GROUP BY lemma, pos)
SELECT word, grid.pos, coalesce(n, 0)::BIGINT AS senses,
       (CASE WHEN coalesce(n, 0) = 0 THEN 0 WHEN n = 1 THEN 1 WHEN n = 2 THEN 2 WHEN n <= 4 THEN 3
             WHEN n <= 8 THEN 4 WHEN n <= 16 THEN 5 WHEN n <= 32 THEN 6 ELSE 7 END)::INTEGER AS band
FROM grid LEFT JOIN c ON c.lemma = grid.word AND c.pos = grid.pos
"""


def familiarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sense-count band of each corpus word for each of the four parts of speech."""
    t, w = _vocab(spark, base_dir)
    return L.familiarity(w, t.senses)


_RULES_VALUES = ", ".join(
    f"({i}, '{p}', '{suf}', '{rep}')" for i, (p, suf, rep) in enumerate(L.SUFFIX_RULES)
)

BASE_FORMS_SQL = f"""
WITH w AS ({VOCAB_SQL}),
lp AS (SELECT DISTINCT lemma, pos FROM ({MERGED_SENSES_SQL})),
grid AS (SELECT word, pos FROM w, (VALUES ('n'), ('v'), ('a'), ('r')) p(pos)),
rules AS (SELECT * FROM (VALUES {_RULES_VALUES}) r(rule_no, pos, suf, rep)),
rest AS (SELECT * FROM grid WHERE pos <> 'r' AND NOT EXISTS (SELECT 1 FROM inflections i WHERE i.form = grid.word AND i.pos = grid.pos)),
simple AS (SELECT word AS form, pos FROM rest WHERE NOT regexp_matches(word, '[-_]')),
comp AS (SELECT word, pos, string_split_regex(word, '[-_]') AS parts, regexp_extract_all(word, '[-_]') AS seps
         FROM rest WHERE regexp_matches(word, '[-_]')),
cparts AS (SELECT word, pos, seps, i, parts[i] AS part FROM (SELECT *, generate_subscripts(parts, 1) AS i FROM comp)),
forms AS (SELECT form, pos FROM simple UNION SELECT part, pos FROM cparts),
st AS (SELECT form, pos,
              CASE WHEN pos = 'n' AND suffix(form, 'ful') THEN left(form, length(form) - 3) ELSE form END AS stem,
              CASE WHEN pos = 'n' AND suffix(form, 'ful') THEN 'ful' ELSE '' END AS tail
       FROM forms WHERE pos IN ('n', 'v', 'a')
         AND NOT (pos = 'n' AND NOT suffix(form, 'ful') AND (suffix(form, 'ss') OR length(form) <= 2))),
cand AS (SELECT form, st.pos, rule_no, left(stem, length(stem) - length(suf)) || rep AS c, stem, tail
         FROM st JOIN rules ON rules.pos = st.pos AND suffix(stem, suf)),
rr AS (SELECT form, pos, arg_min(c || tail, rule_no) AS reduced FROM cand
       WHERE c <> stem AND EXISTS (SELECT 1 FROM lp WHERE lp.lemma = cand.c AND lp.pos = cand.pos) GROUP BY form, pos),
pieces AS (SELECT cparts.*, coalesce(i1.base, rr.reduced, part) AS piece FROM cparts
           LEFT JOIN (SELECT * FROM inflections WHERE rank = 1) i1 ON i1.form = cparts.part AND i1.pos = cparts.pos
           LEFT JOIN rr ON rr.form = cparts.part AND rr.pos = cparts.pos),
rebuilt AS (SELECT word, pos, string_agg(CASE WHEN i > 1 THEN seps[i - 1] ELSE '' END || piece, '' ORDER BY i) AS base
            FROM pieces GROUP BY word, pos)
SELECT form AS word, pos, base, rank::INTEGER AS rank FROM inflections i JOIN w ON w.word = i.form
UNION ALL SELECT form, pos, reduced, 1 FROM rr WHERE (form, pos) IN (SELECT form, pos FROM simple)
UNION ALL SELECT word, pos, base, 1 FROM rebuilt
  WHERE base <> word AND EXISTS (SELECT 1 FROM lp WHERE lp.lemma = rebuilt.base AND lp.pos = rebuilt.pos)
"""


def base_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon base forms of inflected corpus words."""
    t, w = _vocab(spark, base_dir)
    return L.base_forms(w, t.senses, t.inflections)


def load_lexicon_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw lexical-database files loaded into the five lexicon tables.

    Each table is written as ``<name>.parquet``, so the folder can serve every
    job here.  The result holds all their rows: (table, row), a row as JSON.
    """
    root = out_dir or output_dir(spark, "load_lexicon_files")
    loaded = []
    for name, table in lexicon_tables(file_lines(Tables(spark, base_dir).lexicon_files)).items():
        table.write.mode("overwrite").parquet(table_path(root, name))
        rows = read_table(spark, root, name)
        loaded.append(rows.select(F.lit(name).alias("table"), F.to_json(F.struct(*rows.columns)).alias("row")))
    return reduce(DataFrame.unionByName, loaded)
