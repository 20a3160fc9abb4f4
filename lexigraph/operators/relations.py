"""Relations between things, read from tagged tokens.

Tokens are (doc_id, sent_idx, tok_idx, word, lemma, tag) with Penn Treebank
tags.  A sentence is cut into phrases of one kind: arguments (nouns and what
goes with them), relations (verbs and what goes with them) and the rest.  An
argument, a relation and an argument in a row are a triple.  All steps are
windows and aggregates within a sentence, so they share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.operators import lexicon as L
from lexigraph.runtime import saved

ARGUMENT = r"^(CD|DT|PRP\$?|JJ.*|NN.*)$"
RELATION = r"^(IN|MD|RP|TO|RB.*|VB.*)$"
# Tags of the word that an argument, or a relation, is about.
ARGUMENT_HEAD = r"^(PRP|NN.*)$"
RELATION_HEAD = r"^VB"
PRONOUN = "PRP"
# A phrase that links this many different pairs is as likely a relation as chance.
EVEN_PAIRS = 5


def phrases(tokens: DataFrame) -> DataFrame:
    """(doc_id, sent_idx, start, kind, text, head, head_tag, negated): maximal runs of one kind.

    ``kind`` is ``argument``, ``relation`` or ``other``, which takes in null
    tags.  ``head`` is the lemma, or else the word, of the last token that can
    head the phrase; null if there is none.
    """
    tag = F.col("tag")
    kind = F.when(tag.rlike(ARGUMENT), "argument").when(tag.rlike(RELATION), "relation").otherwise("other")
    in_order = Window.partitionBy("doc_id", "sent_idx").orderBy("tok_idx")
    runs = tokens.withColumn("kind", kind).withColumn(
        "begins", (F.col("kind") != F.lag("kind", 1, "").over(in_order)).cast("int")
    ).withColumn("run", F.sum("begins").over(in_order))
    heads = ((F.col("kind") == "argument") & tag.rlike(ARGUMENT_HEAD)) | ((F.col("kind") == "relation") & tag.rlike(RELATION_HEAD))
    words = F.array_sort(F.collect_list(F.struct("tok_idx", "word")))
    head = F.max_by(F.struct(F.coalesce("lemma", "word").alias("lemma"), "tag"), F.when(heads, F.col("tok_idx")))
    return runs.groupBy("doc_id", "sent_idx", "run", "kind").agg(
        F.min("tok_idx").alias("start"), words.alias("words"), head.alias("h"),
        F.coalesce(F.bool_or(F.lower("word") == "not"), F.lit(False)).alias("negated"),
    ).select(
        "doc_id", "sent_idx", "start", "kind", F.array_join(F.transform("words", lambda w: w["word"]), " ").alias("text"),
        F.col("h.lemma").alias("head"), F.col("h.tag").alias("head_tag"), "negated",
    )


def extract_relations(tokens: DataFrame) -> DataFrame:
    """(doc_id, sent_idx, triple_idx, subject, predicate, object, heads, ...) of every triple.

    Each of the three phrases needs a head.  An argument may end one triple
    and begin the next.  ``subject_head``, ``relation_head`` and
    ``object_head`` are the heads; ``named`` tells that neither argument's head
    is a pronoun, ``negated`` that the relation holds `not`.
    """
    in_order = Window.partitionBy("doc_id", "sent_idx").orderBy("start")
    phrase = F.struct("kind", "text", "head", "head_tag", "negated")
    rows = phrases(tokens).select(
        "doc_id", "sent_idx", "start", phrase.alias("s"), F.lead(phrase, 1).over(in_order).alias("p"), F.lead(phrase, 2).over(in_order).alias("o"))

    def headed(part: str, kind: str) -> Column:
        return (F.col(f"{part}.kind") == kind) & F.col(f"{part}.head").isNotNull()

    found = rows.where(headed("s", "argument") & headed("p", "relation") & headed("o", "argument"))
    return found.select(
        "doc_id", "sent_idx", (F.row_number().over(in_order) - 1).alias("triple_idx"),
        F.col("s.text").alias("subject"), F.col("p.text").alias("predicate"), F.col("o.text").alias("object"),
        F.col("s.head").alias("subject_head"), F.col("p.head").alias("relation_head"), F.col("o.head").alias("object_head"),
        ((F.col("s.head_tag") != PRONOUN) & (F.col("o.head_tag") != PRONOUN)).alias("named"), F.col("p.negated").alias("negated"),
    )


def relation_graph(relations: DataFrame) -> DataFrame:
    """(subject, relation, object, negated, n, n_docs): lower-cased heads linked by verbs.

    ``n`` counts the triples behind a link and ``n_docs`` the documents they
    come from.  Triples about a pronoun are left out: it names nothing.
    """
    heads = [F.lower(f"{part}_head").alias(part) for part in ("subject", "relation", "object")]
    return relations.where("named").groupBy(*heads, "negated").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("doc_id").alias("n_docs"))


def score_relations(relations: DataFrame) -> DataFrame:
    """(doc_id, sent_idx, triple_idx, subject, predicate, object, n_pairs, confidence) of every triple.

    ``n_pairs`` counts the different (subject, object) pairs that the triple's
    phrase links anywhere, case ignored.  ``confidence`` grows with it from
    near 0 to 1: a phrase seen with one pair only is probably chance.

    Pairs are made distinct before they are counted, and both sides of the join
    are saved, so that a frequent phrase can be split among tasks.
    """
    triples = saved(relations.select(
        "doc_id", "sent_idx", "triple_idx", "subject", "predicate", "object", F.lower("predicate").alias("phrase")), "relations")
    pairs = triples.select("phrase", F.lower("subject").alias("subject"), F.lower("object").alias("object")).distinct()
    counts = saved(pairs.groupBy("phrase").agg(F.count(F.lit(1)).alias("n_pairs")), "relation-phrases")
    return triples.join(counts, "phrase").select(
        "doc_id", "sent_idx", "triple_idx", "subject", "predicate", "object", "n_pairs",
        (F.col("n_pairs") / (F.col("n_pairs") + EVEN_PAIRS)).alias("confidence"))


def noun_kinds(senses: DataFrame, pointers: DataFrame) -> DataFrame:
    """(lemma, synset): the synset of each noun's first sense and all that lie above it."""
    first = senses.where(F.col("pos") == "n").groupBy("lemma").agg(
        F.min(F.struct("sense_no", "synset_id"))["synset_id"].alias("src"))
    above = first.join(L.relation_closure(pointers), "src").select("lemma", F.col("dst").alias("synset"))
    return first.select("lemma", F.col("src").alias("synset")).unionByName(above).distinct()


def generalise_relations(relations: DataFrame, senses: DataFrame, pointers: DataFrame) -> DataFrame:
    """(subject_synset, relation, object_synset, negated, n, n_docs): which kinds of things do what to which.

    Every triple between two nouns counts once for each pair of kinds above its
    subject and its object.  Triples are counted per document first, then
    lifted on one side and added up before the other side is lifted.

    Triples are dealt out by document and relation while they are few.  All
    sums within a document then stay in place, and the many lifted rows are
    shuffled once, for the totals.  The number of partitions is given, since
    adaptive execution would size them by the rows before lifting.
    """
    kinds = saved(noun_kinds(senses, pointers), "noun-kinds")
    heads = [F.lower(f"{part}_head").alias(part) for part in ("subject", "relation", "object")]
    rest = ["relation", "negated", "doc_id"]
    partitions = int(relations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = relations.where("named").select(*heads, "negated", "doc_id").repartition(partitions, "doc_id", "relation")
    counts = dealt.groupBy("subject", "relation", "object", "negated", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    nouns = counts.join(kinds.select(F.col("lemma").alias("object")).distinct(), "object", "left_semi")
    for side, other in (("subject", "object"), ("object", "subject_synset")):
        lifted = nouns.join(kinds.select(F.col("lemma").alias(side), F.col("synset").alias(f"{side}_synset")), side)
        nouns = lifted.groupBy(f"{side}_synset", other, *rest).agg(F.sum("n").alias("n"))
    return nouns.groupBy("subject_synset", "relation", "object_synset", "negated").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_docs"))
