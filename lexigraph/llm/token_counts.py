"""Token counts of greedy longest-match word pieces, without building the pieces.

The vocabulary is a trie with failure links.  Where a word leaves the trie, the
link of the last node names the node that the rest of its text leads to once
the longest pieces are taken off, and how many pieces that are.  A word is
read once, from left to right, whatever its length.  A character that no piece
covers counts as one unknown piece, and the next piece begins after it.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.text_batches import slices

WORD_START = "▁"
# Words whose counts a task remembers.
REMEMBERED = 500_000


def model_pieces(path: str) -> list[str]:
    """The text pieces of a SentencePiece model file; the first piece of a word begins with ``WORD_START``."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [
        model.id_to_piece(i) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]


class PieceCounter:
    """Counts the word pieces of a word in time linear in its length."""

    HEAD, TAIL = 0, 1  # roots: before a word, and between two pieces of it

    def __init__(self, pieces: Iterable[str]):
        self.next: list[dict[str, int]] = [{}, {}]
        self.link: list[int] = [-1, -1]
        self.popped: list[int] = [0, 0]
        whole = set()
        for piece in pieces:
            node = self.HEAD if piece.startswith(WORD_START) else self.TAIL
            for char in piece:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    self.link.append(-1)
                    self.popped.append(0)
                node = self.next[node][char]
            whole.add(node)
        if WORD_START not in self.next[self.HEAD]:
            self.next[self.HEAD][WORD_START] = len(self.next)
            self.next.append({})
            self.link.append(-1)
            self.popped.append(0)
        # A single character is always a piece, known or not.
        whole.update(self.next[self.HEAD].values(), self.next[self.TAIL].values())
        queue = deque([self.HEAD, self.TAIL])
        while queue:
            parent = queue.popleft()
            for char, node in self.next[parent].items():
                queue.append(node)
                if node in whole:
                    self.link[node], self.popped[node] = self.TAIL, 1
                    continue
                at, count = self.link[parent], self.popped[parent]
                while at != self.TAIL and char not in self.next[at]:
                    count += self.popped[at]
                    at = self.link[at]
                if char in self.next[at]:
                    self.link[node], self.popped[node] = self.next[at][char], count
                else:
                    self.link[node], self.popped[node] = self.TAIL, count + 1

    def count(self, word: str) -> int:
        """Pieces of a word, with one for every character that the vocabulary can't spell."""
        after, link, popped = self.next, self.link, self.popped
        node, total = self.HEAD, 0
        for char in WORD_START + word:
            while node != self.TAIL and char not in after[node]:
                total += popped[node]
                node = link[node]
            if char in after[node]:
                node = after[node][char]
            else:
                total += 1
        while node != self.TAIL:
            total += popped[node]
            node = link[node]
        return total


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_tokens) of every document.

    Words end at white space.  Null and blank texts have no words and no
    tokens.  ``model_file`` is read on the driver.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(model_pieces(model_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, known = counter.value.count, {}
        for part in slices(batches, "text"):
            lists = pc.utf8_split_whitespace(part.column("text").fill_null(""))
            ends = np.asarray(lists.offsets).astype(np.int64)
            coded = lists.values[ends[0]:ends[-1]].dictionary_encode()
            words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
            filled = np.array([w != "" for w in words], np.int64)  # white space at either end leaves an empty word
            sizes = np.zeros(len(words), np.int64)
            if len(known) > REMEMBERED:
                known.clear()
            for i in np.flatnonzero(filled):
                word = words[i]
                if word not in known:
                    known[word] = count(word)
                sizes[i] = known[word]
            codes = coded.indices.to_numpy(zero_copy_only=False)
            at = ends - ends[0]
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[codes])])[at])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(total(filled)), pa.array(total(sizes))], ["id", "n_words", "n_tokens"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", id_col)
