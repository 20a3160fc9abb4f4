"""A part-of-speech tagger that learns from annotated text and uses context.

Tokens are (doc_id, sent_idx, tok_idx, word, tag).  Documents are dealt to
folds, and each fold is tagged by what the other folds say:

- how likely a word has each tag.  A known word is judged by its own counts,
  a rare one also by words that look alike (same shape, same ending);
- how likely a tag follows another one.

The best tag sequence of a sentence is then found with Viterbi's algorithm.

Word statistics stay tables of the size of the vocabulary.  Only the counts of
neighbouring tags reach the driver: folds x tags x tags numbers, bounded by
the tag set, whatever the size of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.runtime import saved

FOLDS = 10
# Longest word ending that is compared.
ENDING = 5
# Weight of what shorter endings say against one word type with a longer one,
# and of what endings say against one occurrence of the word itself.
ENDING_PRIOR = 1.0
WORD_PRIOR = 0.5
# Added to every count of neighbouring tags.
SEQUENCE_PRIOR = 0.1


def fold_of(doc_id: str = "doc_id", folds: int = FOLDS) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(folds)).cast("int")


def looks(word: Column) -> Column:
    """Ways in which a word looks like others, from general to special; the last is the word itself."""
    shape = word
    for letters, sign in ((r"\p{Lu}+", "X"), (r"[\p{Ll}\p{Lo}]+", "x"), (r"\p{Nd}+", "0")):
        shape = F.regexp_replace(shape, letters, sign)
    low = F.lower(word)
    endings = [F.concat(F.lit(f"{n}:"), F.substring(shape, 1, 1), F.lit(":"), F.right(low, F.lit(n))) for n in range(1, ENDING + 1)]
    return F.array(F.concat(F.lit("s:"), shape), *endings, F.concat(F.lit("l:"), low), F.concat(F.lit("w:"), word))


def counts_elsewhere(tokens: DataFrame, folds: int = FOLDS) -> DataFrame:
    """(fold, word, tag, n): occurrences of a word under a tag outside each fold, if any."""
    by_fold = tokens.where(F.col("tag").isNotNull()).groupBy("word", "tag").agg(
        F.count(F.lit(1)).alias("total"), *(F.count_if(F.col("fold") == f).alias(f"in_{f}") for f in range(folds)))
    rest = F.array(*(F.col("total") - F.col(f"in_{f}") for f in range(folds)))
    return by_fold.select("word", "tag", F.posexplode(rest).alias("fold", "n")).where("n > 0")


def tag_chances(tokens: DataFrame, tags: list[str], folds: int = FOLDS) -> DataFrame:
    """(fold, word, chances): the chance of each tag, in the order of ``tags``, for every word of a fold.

    The estimate starts from equal chances and takes in one look after the
    other, each weighed by how often it was seen elsewhere.  Endings and shapes
    count every word once, so that frequent words do not speak for rare ones.
    """
    seen = counts_elsewhere(tokens, folds)
    special = F.col("look").rlike("^[lw]:")
    evidence = seen.select("fold", "tag", "n", F.explode(looks(F.col("word"))).alias("look")).groupBy("fold", "look").agg(
        F.array(*(F.sum(F.when(F.col("tag") == t, F.when(special, F.col("n")).otherwise(1)).otherwise(0)).cast("double") for t in tags)).alias("n"))
    wanted = tokens.select("fold", "word").distinct().select("fold", "word", F.posexplode(looks(F.col("word"))).alias("level", "look"))
    found = wanted.join(evidence, ["fold", "look"], "left").groupBy("fold", "word").agg(
        F.array_sort(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("level", "n")))).alias("steps"))
    equal = F.array_repeat(F.lit(1.0 / len(tags)), len(tags))

    def take_in(chance: Column, step: Column) -> Column:
        prior = F.when(step["level"] > ENDING, WORD_PRIOR).otherwise(ENDING_PRIOR)
        total = F.aggregate(step["n"], F.lit(0.0), lambda a, b: a + b) + prior
        return F.zip_with(step["n"], chance, lambda n, p: (n + prior * p) / total)

    return found.select("fold", "word", F.aggregate("steps", equal, take_in).alias("chances"))


def neighbour_counts(tokens: DataFrame, tags: list[str], folds: int = FOLDS) -> np.ndarray:
    """Counts [fold, tag before, tag] outside each fold; the last ``tag before`` is the start of a sentence."""
    number = {t: i for i, t in enumerate(tags)}
    in_order = Window.partitionBy("doc_id", "sent_idx").orderBy("tok_idx", "word", "tag")
    pairs = tokens.select("fold", "tag", F.lag("tag").over(in_order).alias("before"), F.row_number().over(in_order).alias("place"))
    counted = pairs.where(F.col("tag").isNotNull() & (F.col("before").isNotNull() | (F.col("place") == 1))).groupBy(
        "fold", "before", "tag").count()
    own = np.zeros((folds, len(tags) + 1, len(tags)))
    for r in counted.toLocalIterator():
        own[r["fold"], number.get(r["before"], len(tags)), number[r["tag"]]] = r["count"]
    return own.sum(axis=0) - own


def best_sequences(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """Best tag number of every token.

    ``scores`` [token, tag] are log scores of the tokens of many sentences, one
    sentence after the other; ``follow`` [tag before, tag] holds log chances,
    the start of a sentence last.  All sentences advance together.
    """
    out = np.zeros(len(scores), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    starts, lengths = starts[lengths > 0], lengths[lengths > 0]
    if not len(lengths):
        return out
    back = np.zeros(scores.shape, dtype=np.int16)
    best = follow[-1] + scores[starts]
    last = np.zeros(len(starts), dtype=np.int64)
    active = len(starts)
    for i in range(1, lengths[0] + 1):
        going = int(np.searchsorted(-lengths, -i, side="left"))
        last[going:active] = best[going:active].argmax(axis=1)
        active = going
        if not active:
            break
        ways = best[:active, :, None] + follow[None, :-1, :]
        at = starts[:active] + i
        back[at] = ways.argmax(axis=1)
        best[:active] = ways.max(axis=1) + scores[at]
    for i in range(lengths[0] - 1, -1, -1):
        active = int(np.searchsorted(-lengths, -i, side="left"))
        at = starts[:active] + i
        out[at] = last[:active]
        last[:active] = back[at, last[:active]]
    return out


def tag_by_context(annotated: DataFrame, folds: int = FOLDS) -> DataFrame:
    """(doc_id, sent_idx, tok_idx, word, predicted): a tag for every token, learned from other documents only.

    Tokens without a tag are tagged too, but teach nothing.  A null word is
    treated as an empty one and comes back as null.  Where no other fold has a
    tag (a single document, for example), all tags of the table are equally
    likely and the first one is taken.  A table without any tag gives nulls.
    """
    tokens = annotated.select(
        "doc_id", "sent_idx", "tok_idx", F.coalesce("word", F.lit("")).alias("word"), F.col("word").alias("written"), "tag",
        fold_of("doc_id", folds).alias("fold"))
    tags = sorted(r.tag for r in tokens.where(F.col("tag").isNotNull()).select("tag").distinct().toLocalIterator())
    if not tags:
        return annotated.select("doc_id", "sent_idx", "tok_idx", "word", F.lit(None).cast("string").alias("predicted"))
    counts = neighbour_counts(tokens, tags, folds) + SEQUENCE_PRIOR
    follow = np.log(counts / counts.sum(axis=2, keepdims=True))
    usual = np.log(counts.sum(axis=1) / counts.sum(axis=(1, 2))[:, None])
    # Saved, so that the words of a hot key can be split among tasks in the join.
    chances = saved(tag_chances(tokens, tags, folds), "word-tags")
    token = F.struct("tok_idx", "word", "written", "chances")
    sentences = tokens.join(chances, ["fold", "word"]).groupBy("doc_id", "sent_idx", "fold").agg(
        F.array_sort(F.collect_list(token)).alias("tokens")).select(
        "doc_id", "sent_idx", "fold", F.transform("tokens", lambda t: F.struct(t["tok_idx"], t["written"].alias("word"))).alias("tokens"),
        F.flatten(F.transform("tokens", lambda t: t["chances"])).alias("chances"))

    def decode(batches):
        names = pa.array(tags)
        for batch in batches:
            fold = batch["fold"].to_numpy(zero_copy_only=False)
            chances = batch["chances"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(tags))
            lengths = batch["tokens"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            starts = np.cumsum(lengths) - lengths
            best = np.zeros(len(chances), dtype=np.int64)
            for f in np.unique(fold):
                rows = np.repeat(fold == f, lengths)
                own = lengths[fold == f]
                best[rows] = best_sequences(np.log(chances[rows]) - usual[f], np.cumsum(own) - own, own, follow[f])
            offsets = pa.array(np.append(starts, lengths.sum()), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["sent_idx"], batch["tokens"], pa.ListArray.from_arrays(offsets, names.take(pa.array(best)))],
                names=["doc_id", "sent_idx", "tokens", "predicted"])

    kinds = dict(annotated.dtypes)
    schema = (f"doc_id {kinds['doc_id']}, sent_idx {kinds['sent_idx']}, "
              f"tokens array<struct<tok_idx: {kinds['tok_idx']}, word: string>>, predicted array<string>")
    tagged = sentences.mapInArrow(decode, schema)
    return tagged.select("doc_id", "sent_idx", F.inline(F.arrays_zip("tokens", "predicted"))).select(
        "doc_id", "sent_idx", "tokens.tok_idx", "tokens.word", "predicted")
