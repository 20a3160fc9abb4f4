"""Languages of documents as mixtures, inferred by expectation-maximisation.

A model holds, for every language, smoothed log probabilities of byte
trigrams (hashed, word borders included).  Each word of a document is drawn
from one of the document's languages, with the product of its trigram
probabilities as likelihood.  Expectation-maximisation estimates the
proportions, and the language set is the one with the best log-likelihood
less a penalty for every further language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.text_batches import SLICE_BYTES, slices, utf8

BUCKETS = 1 << 16
UNKNOWN = "und"
# Labelled documents that a model is fitted on, at most (give or take the spread of a hash).
TRAINING_DOCS = 100_000
# EM passes over a document's words.
PASSES = 8
# Log-likelihood that a further language must gain, in units of log(number of words).
PENALTY = 3.0
# A model takes 256 KB a language and is sent to every executor.
MAX_LANGUAGES = 1000


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(words per text, word codes, distinct lower-case words) without words that have no letter."""
    lists = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    ends = np.asarray(lists.offsets).astype(np.int64)
    coded = lists.values[ends[0]:ends[-1]].dictionary_encode()
    raw, at = utf8(coded.dictionary)
    before = np.zeros((2, len(raw) + 1), np.int64)
    np.cumsum([(raw >= 97) & (raw <= 122), raw >= 128], axis=1, out=before[:, 1:])
    plain, other = before[:, at[1:]] > before[:, at[:-1]]
    wanted = plain.copy()
    for i in np.flatnonzero(other & ~plain):
        wanted[i] = any(map(str.isalpha, coded.dictionary[int(i)].as_py()))
    codes = coded.indices.to_numpy(zero_copy_only=False)
    keep = wanted[codes] if len(codes) else np.zeros(0, bool)
    before = np.concatenate([[0], np.cumsum(keep)])
    return np.diff(before[ends - ends[0]]), codes[keep], coded.dictionary


def _trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of every trigram, trigrams per word); a word is framed by spaces."""
    raw, at = utf8(words)
    size = np.diff(at)
    framed = np.full(len(raw) + 2 * len(size), 32, np.uint32)
    framed[np.arange(len(raw)) + 2 * np.repeat(np.arange(len(size)), size) + 1] = raw
    gram = framed[:-2] | framed[1:-1] << 8 | framed[2:] << 16 if len(framed) > 2 else framed[:0]
    inside = np.ones(len(framed), bool)
    last = np.cumsum(size + 2)
    inside[last - 1] = inside[last - 2] = False
    return (gram[inside[:-2]] * np.uint32(2654435761)) >> np.uint32(16), size


class LanguageModel:
    """Log probabilities of trigram buckets, one row for each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.log_p = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Log-likelihood of each word (column) in each language (row)."""
        buckets, size = _trigrams(words)
        ends = np.cumsum(size)
        scores = np.empty((len(self.languages), len(size)))
        total = np.zeros(len(buckets) + 1)
        for k, log_p in enumerate(self.log_p):
            np.cumsum(log_p[buckets], dtype=np.float64, out=total[1:])
            scores[k] = total[ends] - total[ends - size]
        return scores


def fit(docs: DataFrame, sample: int = TRAINING_DOCS, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count trigrams by language over a sample of about ``sample`` labelled documents.

    The sample is drawn by a hash of the id, so it does not depend on the
    order or partitioning of the table.  Rows without text or label are ignored.
    """
    labelled = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")
    ).where("text is not null and lang is not null")
    share = min(1.0, sample / max(1, docs.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < round(share * 1_000_000)).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in slices(batches, "text"):
            sizes, codes, words = _words(part.column("text"))
            buckets, grams = _trigrams(words)
            langs = part.column("lang").dictionary_encode()
            of_word = np.repeat(langs.indices.to_numpy(zero_copy_only=False), sizes)
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                seen = np.bincount(codes[of_word == k], minlength=len(words))
                found = np.bincount(buckets, np.repeat(seen, grams), BUCKETS)
                totals[lang] = totals.get(lang, 0) + found
        for lang, n in totals.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(n[used])], ["lang", "bucket", "n"]
            )

    rows = chosen.mapInArrow(count, "lang string, bucket int, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    by_lang = rows.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts"))
    found = sorted(by_lang.limit(MAX_LANGUAGES + 1).collect(), key=lambda r: r["lang"])
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values; it should hold language codes")
    counts = np.zeros((len(found), BUCKETS))
    for k, row in enumerate(found):
        counts[k, [c["bucket"] for c in row["counts"]]] = [c["n"] for c in row["counts"]]
    return LanguageModel([r["lang"] for r in found], counts)


def _mixture(like: np.ndarray, sizes: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """EM from the given shares: new shares and log-likelihood of each document."""
    first = np.cumsum(sizes) - sizes
    for _ in range(PASSES):
        part = like * np.repeat(shares, sizes, axis=1)
        part /= part.sum(axis=0)
        shares = np.add.reduceat(part, first, axis=1) / sizes.astype(np.float32)
    seen = np.log((like * np.repeat(shares, sizes, axis=1)).sum(axis=0))
    return shares, np.add.reduceat(seen, first, dtype=np.float64)


def language_shares(scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Share of each language (row) in each document (column), zero outside the selected set.

    ``scores`` has a column of log-likelihoods for every word, ``sizes`` the
    words of each document, all above zero.  Languages join in the order of
    their share in the full mixture for as long as the penalised
    log-likelihood rises.
    """
    n_lang = len(scores)
    # A floor keeps one odd word from ruling a language out.
    scores = np.maximum(scores - scores.max(axis=0), -30).astype(np.float32)
    single = np.add.reduceat(scores, np.cumsum(sizes) - sizes, axis=1, dtype=np.float64)
    chosen = np.zeros(single.shape, np.float32)
    chosen[single.argmax(axis=0), np.arange(len(sizes))] = 1
    best = single.max(axis=0)
    # No mixture explains the words better than the best language of each word does.
    open_ = np.flatnonzero(best < -PENALTY * np.log(sizes + 1))
    if n_lang == 1 or not len(open_):
        return chosen
    of_doc = np.repeat(np.arange(len(sizes)), sizes)
    like = np.exp(scores[:, np.isin(of_doc, open_)])
    own = sizes[open_]
    full, _ = _mixture(like, own, np.full((n_lang, len(own)), 1 / n_lang, np.float32))
    order = np.argsort(-full, axis=0, kind="stable")
    for k in range(2, n_lang + 1):
        start = np.zeros(full.shape, np.float32)
        np.put_along_axis(start, order[:k], np.take_along_axis(full, order[:k], 0) + 1e-3, axis=0)
        shares, fits = _mixture(like, own, start / start.sum(axis=0))
        fits -= PENALTY * (k - 1) * np.log(own + 1)
        better = fits > best[open_]
        chosen[:, open_[better]], best[open_[better]] = shares[:, better], fits[better]
        if not better.any():
            break
        like = like[:, np.repeat(better, own)]
        open_, own, full, order = open_[better], own[better], full[:, better], order[:, better]
    return chosen


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, languages) of every document.

    ``languages`` maps each language of the selected set to its share of the
    words, ``lang_pred`` is the largest (the first by name on a tie) and
    ``score`` its share.  Texts that are null or have no letter get ``und``,
    0 and an empty map, as does every text when the model knows no language.
    Only the text is looked at.
    """
    names = np.array([*model.languages, UNKNOWN], object)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        width = len(known.languages)
        for part in slices(batches, "text", SLICE_BYTES // (1 + width // 8)):
            sizes, codes, words = _words(part.column("text"))
            shares = np.zeros((len(sizes), width + 1), np.float32)
            some = np.flatnonzero(sizes) if width else []
            if len(some):
                shares[some, :width] = language_shares(known.word_scores(words)[:, codes], sizes[some]).T
            else:
                some = np.zeros(0, np.int64)
            best = np.full(len(sizes), width)
            best[some] = shares[some].argmax(axis=1)
            row, col = np.nonzero(shares)
            at = np.searchsorted(row, np.arange(len(sizes) + 1)).astype(np.int32)
            score = np.clip(shares[np.arange(len(sizes)), best].astype(np.float64), 0, 1)
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(names[best], pa.string()), pa.array(score),
                pa.MapArray.from_arrays(pa.array(at), pa.array(names[col], pa.string()), pa.array(shares[row, col].astype(np.float64))),
            ], ["id", "lang_pred", "score", "languages"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, lang_pred string, score double, languages map<string,double>").withColumnRenamed("id", id_col)
