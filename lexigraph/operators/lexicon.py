"""Lexical-graph lookups for whole corpus vocabularies.

Each operator takes a table of words (usually the distinct vocabulary of a
corpus, which grows with the data) and the lexicon tables (``senses``,
``synsets``, ``pointers``, ``inflections``, ``verb_frames``), which have a
fixed size.  The vocabulary side is never broadcast; joins to lexicon-sized
tables are left to the planner, which broadcasts them once adaptive
execution has measured them.  Per-word groups (senses of one word, members
of one synset) are bounded by the lexicon, not by the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions import text as T
from lexigraph.operators.graph import connected_components, transitive_closure

# Parts of speech in tie-break order (most preferred first).
POS_ORDER = ("n", "v", "a", "r")
# Taxonomy relations: hypernym, instance hypernym, hyponym, instance hyponym.
HYPERNYM_RELATIONS = ("@", "@i")
HYPONYM_RELATIONS = ("~", "~i")
# Relations that related_words leaves out (taxonomy and verb groups).
NON_TAXONOMY_EXCLUDED = ("@", "@i", "~", "~i", "$")
# Meronym (part, member, substance) and holonym relation symbols.
MERONYM_RELATIONS = ("%p", "%m", "%s")
HOLONYM_RELATIONS = ("#p", "#m", "#s")
MAX_DEPTH = 20

# Suffix rules of base-form reduction, in the order they are tried:
# (pos, suffix, replacement).
SUFFIX_RULES = (
    ("n", "s", ""), ("n", "ses", "s"), ("n", "xes", "x"), ("n", "zes", "z"),
    ("n", "ches", "ch"), ("n", "shes", "sh"), ("n", "men", "man"), ("n", "ies", "y"),
    ("v", "s", ""), ("v", "ies", "y"), ("v", "es", "e"), ("v", "es", ""),
    ("v", "ed", "e"), ("v", "ed", ""), ("v", "ing", "e"), ("v", "ing", ""),
    ("a", "er", ""), ("a", "est", ""), ("a", "er", "e"), ("a", "est", "e"),
)
# Characters stripped from both ends of a token before spelling matching.
TOKEN_EDGE_PUNCTUATION = ",;:!?()\"'"


# ---------------------------------------------------------------- vocabularies

def corpus_vocabulary(texts: DataFrame, letters_only: bool = False) -> DataFrame:
    """(word): distinct lower-cased runs of ASCII letters, `_` and `-`.

    With ``letters_only`` the runs hold ASCII letters only.  Each file row
    first reduces its runs to a distinct set, so the shuffle carries at most
    one vocabulary per file before the global distinct.
    """
    runs = T.ascii_letter_words("content") if letters_only else T.lexicon_words("content")
    return texts.select(F.explode(F.array_distinct(runs)).alias("word")).distinct()


def merged_pos(col: str = "pos"):
    """Satellite adjectives (`s`) read as adjectives (`a`)."""
    return F.when(F.col(col) == "s", F.lit("a")).otherwise(F.col(col))


def pos_priority(col: str = "pos"):
    """Higher is preferred: n > v > a > r."""
    expr = F.lit(0)
    for i, p in enumerate(reversed(POS_ORDER), start=1):
        expr = F.when(F.col(col) == p, F.lit(i)).otherwise(expr)
    return expr


def word_senses(words: DataFrame, senses: DataFrame) -> DataFrame:
    """senses rows whose lemma is in ``words``, with the lemma as ``word``."""
    return senses.join(words.select(F.col("word").alias("lemma")), "lemma", "left_semi").withColumnRenamed(
        "lemma", "word"
    )


def synset_members(senses: DataFrame) -> DataFrame:
    """(synset_id, member_no, member): lemmas of each synset with their word number."""
    return senses.select("synset_id", F.col("word_no").alias("member_no"), F.col("lemma").alias("member")).distinct()


# ---------------------------------------------------------------- senses

def parts_of_speech(words: DataFrame, senses: DataFrame) -> DataFrame:
    """(word, pos) for every POS the lexicon gives a word; `s` counts as `a`."""
    return word_senses(words, senses).select("word", merged_pos().alias("pos")).distinct()


def pos_sense_counts(senses: DataFrame) -> DataFrame:
    """(lemma, pos, senses): senses rows per lemma and merged POS."""
    return senses.groupBy("lemma", merged_pos().alias("pos")).agg(F.count(F.lit(1)).alias("senses"))


def best_pos_of_lemmas(senses: DataFrame) -> DataFrame:
    """(lemma, pos, senses): the POS with most senses, ties in the order n, v, a, r."""
    counts = pos_sense_counts(senses)
    best = counts.groupBy("lemma").agg(
        F.max(F.struct("senses", pos_priority().alias("prio"), "pos")).alias("b")
    )
    return best.select("lemma", F.col("b.pos").alias("pos"), F.col("b.senses").alias("senses"))


def best_pos(words: DataFrame, senses: DataFrame) -> DataFrame:
    """(word, pos, senses) for each word that is a lemma."""
    return (
        best_pos_of_lemmas(senses).withColumnRenamed("lemma", "word")
        .join(words, "word", "left_semi")
    )


def glosses(words: DataFrame, senses: DataFrame, synsets: DataFrame) -> DataFrame:
    """(word, pos, sense_no, synset_id, gloss) for every sense of every word."""
    return word_senses(words, senses).join(synsets.select("synset_id", "gloss"), "synset_id").select(
        "word", "pos", "sense_no", "synset_id", "gloss"
    )


def familiarity(words: DataFrame, senses: DataFrame) -> DataFrame:
    """(word, pos, senses, band) for the four POS of every word.

    Bands: 0, 1, 2, 3-4, 5-8, 9-16, 17-32, over 32 senses.
    """
    grid = words.select("word", F.explode(F.array(*[F.lit(p) for p in POS_ORDER])).alias("pos"))
    counts = pos_sense_counts(senses).withColumnRenamed("lemma", "word")
    n = F.coalesce(F.col("senses"), F.lit(0)).cast("bigint")
    band = (
        F.when(n == 0, 0).when(n == 1, 1).when(n == 2, 2).when(n <= 4, 3)
        .when(n <= 8, 4).when(n <= 16, 5).when(n <= 32, 6).otherwise(7)
    )
    return grid.join(counts, ["word", "pos"], "left").select("word", "pos", n.alias("senses"), band.alias("band"))


# ---------------------------------------------------------------- synonyms

def synonym_candidates(own: DataFrame, senses: DataFrame) -> DataFrame:
    """(lemma, pos, synonym, key_sense) for the lemmas of ``own`` (a senses subset).

    A synonym shares a synset with a sense of the lemma under the merged
    POS; ``key_sense`` is the smallest linking sense number.
    """
    mine = own.select("lemma", merged_pos().alias("pos"), "sense_no", "synset_id")
    others = senses.select("synset_id", F.col("lemma").alias("synonym"))
    return (
        mine.join(others, "synset_id")
        .where(F.col("synonym") != F.col("lemma"))
        .groupBy("lemma", "pos", "synonym").agg(F.min("sense_no").alias("key_sense"))
    )


def synonyms(words: DataFrame, senses: DataFrame, k: int = 10) -> DataFrame:
    """(word, pos, rank, synonym): up to ``k`` per word and POS, by sense then spelling."""
    own = senses.join(words.select(F.col("word").alias("lemma")), "lemma", "left_semi")
    w = Window.partitionBy("lemma", "pos").orderBy("key_sense", "synonym")
    return (
        synonym_candidates(own, senses).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        .select(F.col("lemma").alias("word"), "pos", F.col("rank").cast("int").alias("rank"), "synonym")
    )


def best_pos_synonym_lists(senses: DataFrame, k: int = 10) -> DataFrame:
    """(word, synonyms): each lemma's first ``k`` synonyms under its best POS.

    One row per lemma of the lexicon (a fixed-size table), the list ordered
    by the smallest linking sense number, then spelling; possibly empty.
    """
    best = best_pos_of_lemmas(senses).select("lemma", "pos")
    cand = synonym_candidates(senses, senses).join(best, ["lemma", "pos"], "left_semi")
    lists = cand.groupBy("lemma").agg(
        F.array_sort(F.collect_list(F.struct("key_sense", "synonym"))).alias("c")
    )
    empty = F.array().cast("array<string>")
    return best.join(lists, "lemma", "left").select(
        F.col("lemma").alias("word"),
        F.coalesce(F.transform(F.slice("c", 1, k), lambda s: s["synonym"]), empty).alias("synonyms"),
    )


def annotate_synonyms(texts: DataFrame, senses: DataFrame, k: int = 10) -> DataFrame:
    """(file_id, pos_idx, word, synonyms) for every space-split occurrence that is a lemma.

    The per-lemma lists are computed once over the lexicon and joined to the
    occurrences on the word, an equi-join against a lexicon-sized table.
    """
    occ = texts.select("file_id", F.posexplode(T.split_words("content")).alias("pos_idx", "word"))
    return occ.join(best_pos_synonym_lists(senses, k), "word").select("file_id", "pos_idx", "word", "synonyms")


# ---------------------------------------------------------------- pointers

def taxonomy_neighbours(words: DataFrame, senses: DataFrame, pointers: DataFrame) -> DataFrame:
    """(word, direction, synset_id, related) one hop up and down under the best POS."""
    best = best_pos(words, senses).select("word", "pos")
    own = word_senses(words, senses).select("word", merged_pos().alias("pos"), F.col("synset_id").alias("src"))
    own = own.join(best, ["word", "pos"], "left_semi")
    direction = (
        F.when(F.col("relation").isin(*HYPERNYM_RELATIONS), F.lit("hypernym"))
        .when(F.col("relation").isin(*HYPONYM_RELATIONS), F.lit("hyponym"))
    )
    hops = pointers.where(F.col("relation").isin(*HYPERNYM_RELATIONS, *HYPONYM_RELATIONS)).select(
        "src", F.col("dst").alias("synset_id"), direction.alias("direction")
    )
    members = senses.select("synset_id", F.col("lemma").alias("related"))
    return own.join(hops, "src").join(members, "synset_id").select(
        "word", "direction", "synset_id", "related"
    ).distinct()


def pointer_targets(hops: DataFrame, senses: DataFrame) -> DataFrame:
    """Resolve (dst, dst_word) to lemmas: all members for 0, else that member."""
    members = synset_members(senses).withColumnRenamed("synset_id", "dst")
    return hops.join(members, "dst").where((F.col("dst_word") == 0) | (F.col("dst_word") == F.col("member_no")))


def related_words(words: DataFrame, senses: DataFrame, pointers: DataFrame) -> DataFrame:
    """(word, pos, relation, related): one-hop relations outside the taxonomy.

    Word-level pointers apply only to their source word; a satellite sense
    also takes the antonyms of the head synsets it reaches by `&`.
    """
    own = word_senses(words, senses).select("word", "pos", F.col("synset_id").alias("src"), F.col("word_no").alias("k"))
    ptr = pointers.select("src", "relation", "dst", "src_word", "dst_word")
    direct = own.join(ptr.where(~F.col("relation").isin(*NON_TAXONOMY_EXCLUDED)), "src").where(
        (F.col("src_word") == 0) | (F.col("src_word") == F.col("k"))
    ).select("word", "pos", "relation", "dst", "dst_word")
    heads = own.where(F.col("pos") == "s").join(
        ptr.where(F.col("relation") == "&").select("src", F.col("dst").alias("head")), "src"
    ).select("word", "pos", "head")
    head_antonyms = heads.join(
        ptr.where(F.col("relation") == "!").select(F.col("src").alias("head"), "relation", "dst", "dst_word"), "head"
    ).select("word", "pos", "relation", "dst", "dst_word")
    resolved = pointer_targets(direct.unionByName(head_antonyms), senses)
    return (
        resolved.where(F.col("member") != F.col("word"))
        .select("word", "pos", "relation", F.col("member").alias("related"))
        .distinct()
    )


def coordinate_terms(words: DataFrame, senses: DataFrame, pointers: DataFrame) -> DataFrame:
    """(word, pos, sibling): other members of the hyponyms of each direct hypernym."""
    own = word_senses(words, senses).select("word", "pos", F.col("synset_id").alias("s"))
    up = pointers.where(F.col("relation") == "@").select(F.col("src").alias("s"), F.col("dst").alias("h"))
    down = pointers.where(F.col("relation") == "~").select(F.col("src").alias("h"), F.col("dst").alias("t"))
    sibs = own.join(up, "s").join(down, "h").where(F.col("t") != F.col("s"))
    members = senses.select(F.col("synset_id").alias("t"), F.col("lemma").alias("sibling"))
    return sibs.join(members, "t").where(F.col("sibling") != F.col("word")).select(
        "word", "pos", "sibling"
    ).distinct()


def hypernym_edges(pointers: DataFrame) -> DataFrame:
    """(src, dst) child-to-parent edges, instance links included."""
    return pointers.where(F.col("relation").isin(*HYPERNYM_RELATIONS)).select("src", "dst")


def relation_closure(pointers: DataFrame, relations=HYPERNYM_RELATIONS, max_depth: int = MAX_DEPTH) -> DataFrame:
    """(src, dst, depth) reachable by 1..max_depth edges of ``relations``."""
    edges = pointers.where(F.col("relation").isin(*relations)).select("src", "dst")
    return transitive_closure(edges, max_depth).select("src", "dst", F.col("depth").cast("int").alias("depth"))


def reflexive_ancestors(closure: DataFrame, synsets: DataFrame) -> DataFrame:
    """(src, dst, depth) of the closure plus (x, x, 0) for every synset in ``synsets.synset_id``."""
    self_rows = synsets.select(F.col("synset_id").alias("src"), F.col("synset_id").alias("dst"), F.lit(0).alias("depth"))
    return self_rows.unionByName(closure).groupBy("src", "dst").agg(F.min("depth").alias("depth"))


def noun_pairs_of_triples(triples: DataFrame, senses: DataFrame) -> DataFrame:
    """(a, b): distinct lower-cased, trimmed subject and object that are both noun lemmas."""
    nouns = senses.where(F.col("pos") == "n").select(F.col("lemma")).distinct()
    pairs = triples.select(F.lower(F.trim("subject")).alias("a"), F.lower(F.trim("object")).alias("b")).distinct()
    return (
        pairs.join(nouns.withColumnRenamed("lemma", "a"), "a", "left_semi")
        .join(nouns.withColumnRenamed("lemma", "b"), "b", "left_semi")
        .select("a", "b")
    )


def pair_ancestor_hops(pairs: DataFrame, senses: DataFrame, pointers: DataFrame) -> DataFrame:
    """(a, b, ancestor, hops): fewest hops of each pair through each shared ancestor.

    Ancestors are first reduced to the fewest edges per (word, ancestor), a
    table bounded by the lexicon; pairs then meet them in two equi-joins.
    """
    noun_senses = senses.where(F.col("pos") == "n").select(F.col("lemma").alias("word"), F.col("synset_id").alias("src"))
    anc = reflexive_ancestors(relation_closure(pointers), noun_senses.select(F.col("src").alias("synset_id")).distinct())
    word_anc = noun_senses.join(anc, "src").groupBy("word", F.col("dst").alias("ancestor")).agg(
        F.min("depth").alias("d")
    )
    a_side = word_anc.select(F.col("word").alias("a"), "ancestor", F.col("d").alias("da"))
    b_side = word_anc.select(F.col("word").alias("b"), "ancestor", F.col("d").alias("db"))
    return (
        pairs.join(a_side, "a").join(b_side, ["b", "ancestor"])
        .select("a", "b", "ancestor", (F.col("da") + F.col("db")).cast("int").alias("hops"))
    )


def word_distance(triples: DataFrame, senses: DataFrame, pointers: DataFrame) -> DataFrame:
    """(a, b, hops, distance) for the noun pairs of the triples."""
    pairs = noun_pairs_of_triples(triples, senses)
    best = pair_ancestor_hops(pairs, senses, pointers).groupBy("a", "b").agg(F.min("hops").alias("hops"))
    h = F.col("hops")
    return pairs.join(best, ["a", "b"], "left").select(
        "a", "b", h.cast("int").alias("hops"),
        F.when(h.isNull(), F.lit(1.0)).otherwise(h / (h + 1)).cast("double").alias("distance"),
    )


def common_parents(triples: DataFrame, senses: DataFrame, pointers: DataFrame) -> DataFrame:
    """(a, b, ancestor, hops) for the ancestors at each pair's minimum hops."""
    pairs = noun_pairs_of_triples(triples, senses)
    hops = pair_ancestor_hops(pairs, senses, pointers)
    w = Window.partitionBy("a", "b")
    return (
        hops.withColumn("m", F.min("hops").over(w)).where(F.col("hops") == F.col("m"))
        .select("a", "b", "ancestor", "hops")
    )


def part_hierarchy(words: DataFrame, senses: DataFrame, pointers: DataFrame) -> DataFrame:
    """(word, direction, synset_id): transitive meronyms (inherited) and holonyms."""
    own = word_senses(words, senses.where(F.col("pos") == "n")).select("word", F.col("synset_id").alias("s"))
    hyper = relation_closure(pointers).select(F.col("src").alias("s"), F.col("dst").alias("start"))
    starts = own.select("word", "s", F.col("s").alias("start")).unionByName(own.join(hyper, "s"))
    mero = relation_closure(pointers, MERONYM_RELATIONS).select(F.col("src").alias("start"), F.col("dst").alias("synset_id"))
    holo = relation_closure(pointers, HOLONYM_RELATIONS).select(F.col("src").alias("s"), F.col("dst").alias("synset_id"))
    meronyms = starts.select("word", "start").distinct().join(mero, "start").select(
        "word", F.lit("meronym").alias("direction"), "synset_id"
    )
    holonyms = own.join(holo, "s").select("word", F.lit("holonym").alias("direction"), "synset_id")
    return meronyms.unionByName(holonyms).distinct()


def compound_words(words: DataFrame, senses: DataFrame) -> DataFrame:
    """(word, lemma): lexicon compounds with the word as one `_`/`-` component.

    Compound lemmas are exploded into their parts, so the match is an
    equi-join on the part rather than a substring search.
    """
    lemmas = senses.select("lemma").distinct().select("lemma", F.split("lemma", "[-_]", -1).alias("parts"))
    parts = lemmas.where(F.size("parts") >= 2).select("lemma", F.explode(F.array_distinct("parts")).alias("word"))
    return parts.join(words, "word").where(F.col("lemma") != F.col("word")).select("word", "lemma").distinct()


def verb_sense_groups(words: DataFrame, senses: DataFrame, pointers: DataFrame) -> DataFrame:
    """(word, sense_no, synset_id, group) with senses linked through verb groups."""
    edges = pointers.where(F.col("relation") == "$").select("src", "dst")
    comp = connected_components(edges).select(F.col("node").alias("synset_id"), "component")
    verbs = word_senses(words, senses.where(F.col("pos") == "v")).select("word", "sense_no", "synset_id")
    joined = verbs.join(comp, "synset_id", "left").withColumn(
        "component", F.coalesce("component", "synset_id")
    )
    w = Window.partitionBy("word", "component")
    return joined.select(
        "word", "sense_no", "synset_id", F.min("sense_no").over(w).cast("int").alias("group")
    )


def verb_frames_for_words(words: DataFrame, senses: DataFrame, verb_frames: DataFrame) -> DataFrame:
    """(word, sense_no, kind, text): example sentences, else generic frames."""
    verbs = word_senses(words, senses.where(F.col("pos") == "v")).select("word", "sense_no", "synset_id", F.col("word_no").alias("k"))
    frames = verb_frames.select("synset_id", F.col("word_no").alias("fw"), "kind", "template")
    applying = verbs.join(frames, "synset_id").where(
        ((F.col("fw") == 0) | (F.col("fw") == F.col("k"))) & F.col("kind").isin("sentence", "frame")
    )
    w = Window.partitionBy("word", "sense_no")
    has_sentence = F.max(F.when(F.col("kind") == "sentence", 1).otherwise(0)).over(w) == 1
    text = F.when(F.col("kind") == "sentence", F.replace("template", F.lit("%s"), F.col("word"))).otherwise(F.col("template"))
    return (
        applying.withColumn("has_sentence", has_sentence)
        .where((F.col("kind") == "sentence") == F.col("has_sentence"))
        .select("word", "sense_no", "kind", text.alias("text"))
        .distinct()
    )


# ---------------------------------------------------------------- spelling

def spelling_variants(texts: DataFrame, senses: DataFrame) -> DataFrame:
    """(token, variant, lemma): tokens matched to lemmas through five spelling forms."""
    edge = "[" + "".join("\\" + c for c in TOKEN_EDGE_PUNCTUATION) + "]+"
    raw = texts.select(F.explode(F.array_distinct(F.split(F.col("content"), T.WS_CLASS + "+", -1))).alias("t"))
    toks = raw.select(F.regexp_replace("t", f"^{edge}|{edge}$", "").alias("token")).where(F.col("token") != "").distinct()
    low = F.lower("token")
    forms = F.array(
        F.struct(F.lit("as_is").alias("variant"), low.alias("form")),
        F.struct(F.lit("underscore_to_hyphen").alias("variant"), F.replace(low, F.lit("_"), F.lit("-")).alias("form")),
        F.struct(F.lit("hyphen_to_underscore").alias("variant"), F.replace(low, F.lit("-"), F.lit("_")).alias("form")),
        F.struct(F.lit("no_separators").alias("variant"), F.regexp_replace(low, "[-_]", "").alias("form")),
        F.struct(F.lit("no_dots").alias("variant"), F.replace(low, F.lit("."), F.lit("")).alias("form")),
    )
    cand = toks.select("token", F.explode(forms).alias("f")).select("token", "f.variant", F.col("f.form").alias("lemma"))
    lemmas = senses.select("lemma").distinct()
    return cand.join(lemmas, "lemma").select("token", "variant", "lemma").distinct()


def _rule_candidates(word, pos):
    """Array of (rule_no, candidate) for every suffix rule of ``pos`` that applies."""
    cands = []
    for i, (p, suffix, repl) in enumerate(SUFFIX_RULES):
        applies = (pos == p) & word.endswith(suffix)
        cand = F.concat(F.substring(word, F.lit(1), F.length(word) - len(suffix)), F.lit(repl))
        cands.append(F.when(applies, F.struct(F.lit(i).alias("rule_no"), cand.alias("cand"))))
    return F.filter(F.array(*cands), lambda s: s.isNotNull())


def rule_reductions(forms: DataFrame, lemma_pos: DataFrame) -> DataFrame:
    """(form, pos, reduced): the first suffix rule result that is a lemma under ``pos``.

    ``forms`` has (form, pos) with pos in n, v, a; noun forms ending in
    `ful` are reduced without it and get it back; nouns ending in `ss` or of
    at most two letters are left alone.
    """
    ful = (F.col("pos") == "n") & F.col("form").endswith("ful")
    stem = F.when(ful, F.expr("substring(form, 1, length(form) - 3)")).otherwise(F.col("form"))
    blocked = (F.col("pos") == "n") & ~ful & (F.col("form").endswith("ss") | (F.length("form") <= 2))
    staged = forms.where(F.col("pos").isin("n", "v", "a") & ~blocked).select(
        "form", "pos", stem.alias("stem"), F.when(ful, F.lit("ful")).otherwise(F.lit("")).alias("end")
    )
    cands = staged.select(
        "form", "pos", "stem", "end", F.explode(_rule_candidates(F.col("stem"), F.col("pos"))).alias("c")
    ).select("form", "pos", "stem", "end", "c.rule_no", "c.cand").where(F.col("cand") != F.col("stem"))
    hits = cands.join(lemma_pos.select(F.col("lemma").alias("cand"), "pos"), ["cand", "pos"], "left_semi")
    return hits.groupBy("form", "pos").agg(F.min_by(F.concat("cand", "end"), "rule_no").alias("reduced"))


def base_forms(words: DataFrame, senses: DataFrame, inflections: DataFrame) -> DataFrame:
    """(word, pos, base, rank): exceptions first, else suffix rules; compounds part by part.

    Adverbs only have exceptions, compound ones too.
    """
    lemma_pos = senses.select("lemma", merged_pos().alias("pos")).distinct()
    exc = inflections.select(F.col("form").alias("word"), "pos", "base", "rank")
    grid = words.select("word", F.explode(F.array(*[F.lit(p) for p in POS_ORDER])).alias("pos"))
    with_exc = grid.join(exc, ["word", "pos"])
    rest = grid.where(F.col("pos") != "r").join(exc.select("word", "pos").distinct(), ["word", "pos"], "left_anti")
    is_compound = F.col("word").rlike("[-_]")

    simple = rest.where(~is_compound)
    by_rule = rule_reductions(simple.select(F.col("word").alias("form"), "pos"), lemma_pos).select(
        F.col("form").alias("word"), "pos", F.col("reduced").alias("base"), F.lit(1).alias("rank")
    )

    compound = rest.where(is_compound).select(
        "word", "pos", F.split("word", "[-_]", -1).alias("parts"),
        F.regexp_extract_all("word", F.lit("[-_]"), 0).alias("seps"),
    )
    parts = compound.select("word", "pos", "seps", F.posexplode("parts").alias("i", "part"))
    distinct_parts = parts.select(F.col("part").alias("form"), "pos").distinct()
    part_exc = exc.where(F.col("rank") == 1).select(F.col("word").alias("form"), "pos", F.col("base").alias("reduced"))
    part_rules = rule_reductions(
        distinct_parts.join(part_exc.select("form", "pos"), ["form", "pos"], "left_anti"), lemma_pos
    )
    part_base = part_exc.join(distinct_parts, ["form", "pos"], "left_semi").unionByName(part_rules)
    reduced_parts = parts.join(part_base.withColumnRenamed("form", "part"), ["part", "pos"], "left").select(
        "word", "pos", "seps", "i", F.coalesce("reduced", "part").alias("piece")
    )
    rebuilt = reduced_parts.groupBy("word", "pos", "seps").agg(
        F.array_sort(F.collect_list(F.struct("i", "piece"))).alias("pieces")
    ).select(
        "word", "pos",
        F.aggregate(
            "pieces", F.lit(""),
            lambda acc, s: F.concat(
                acc, F.when(s["i"] > 0, F.get(F.col("seps"), s["i"] - 1)).otherwise(F.lit("")), s["piece"]
            ),
        ).alias("base"),
    )
    by_compound = rebuilt.where(F.col("base") != F.col("word")).join(
        lemma_pos.select(F.col("lemma").alias("base"), "pos"), ["base", "pos"], "left_semi"
    ).select("word", "pos", "base", F.lit(1).alias("rank"))

    return with_exc.select("word", "pos", "base", "rank").unionByName(by_rule).unionByName(by_compound).select(
        "word", "pos", "base", F.col("rank").cast("int").alias("rank")
    )
