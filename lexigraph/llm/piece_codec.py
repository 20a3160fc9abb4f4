"""SentencePiece encoding and decoding of whole columns by suffix-array matching.

The distinct words of a batch are laid end to end and their suffixes sorted.
Every piece of the vocabulary is looked up there by binary search, which gives
all places where it occurs.  These occurrences are the edges of a graph over
the text, and relaxing them in the order of their ends yields the encoding.

The models are byte-pair models: pieces come from merging the best-ranked pair
again and again.  A prefix's encoding ends in exactly one piece, the one that
merging leaves apart from the piece before it, and that is the test by which an
edge is relaxed.  So the result equals that of the merges themselves.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.text_batches import slices, utf8

SPACE = "▁"
# Text bytes that are matched at once.
SLICE_BYTES = 2 << 20
# Piece ids that are decoded at once.
SLICE_IDS = 1 << 19
# Words whose encodings an executor's Python process remembers, the first it meets.
REMEMBERED = 300_000
# Words whose graph is laid out at once; it takes about 3 KB a word.
GRAPH_WORDS = 25_000
_NEVER = np.iinfo(np.int64).max
_CACHE_BITS = 20


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every (start, size), in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class PieceModel:
    """Pieces of a byte-pair SentencePiece model, ready for matching.

    Inside, a space stands for the model's space sign.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.size, self.unknown = size, model.unk_id()
        self.text = [b""] * size
        self.bytes = np.full(256, self.unknown, np.int32)
        rank: dict[str, int] = {}
        normal = []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.text[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                normal.append(i)
                self.text[i] = piece.replace(SPACE, " ").encode()
        # Better scores merge first; a piece's rank is its place in that order.
        pieces = {model.id_to_piece(i): i for i in normal}
        order = {i: r for r, i in enumerate(sorted(normal, key=lambda i: (-model.get_score(i), i)))}
        merges: dict[tuple[int, int], int] = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                a, b = pieces.get(piece[:cut]), pieces.get(piece[cut:])
                if a is not None and b is not None:
                    merges[a, b] = i
        # The last merge of a piece, and that merge's rank; characters have none.
        self.formed = np.full(size + 1, -1, np.int64)
        self.left, self.right = np.zeros((2, size + 1), np.int64)
        reachable = []
        for piece, i in pieces.items():
            parts = [pieces.get(c, -1) for c in piece]
            last = None
            while len(parts) > 1:
                best = min(((order[merges[p]], k) for k, p in enumerate(zip(parts, parts[1:])) if p in merges), default=None)
                if best is None:
                    break
                k = best[1]
                last = parts[k], parts[k + 1]
                parts[k:k + 2] = [merges[last]]
            if parts == [i]:
                reachable.append(i)
                if last:
                    self.formed[i], self.left[i], self.right[i] = order[i], *last
        keys = np.array([a * (size + 1) + b for a, b in merges], np.int64)
        by_key = np.argsort(keys)
        self.merge_keys = np.append(keys[by_key], _NEVER)
        self.merge_rank = np.append(np.array([order[i] for i in merges.values()], np.int64)[by_key] if len(keys) else keys, _NEVER)
        # Pieces in text order, the short ones as numbers.
        self.length = np.array([len(t) for t in self.text] + [0], np.int64)
        self.flat = np.frombuffer(b"".join(self.text), np.uint8)
        self.offset = np.cumsum(self.length) - self.length
        ids = np.array(sorted(reachable, key=self.text.__getitem__), np.int64)
        self.short, self.long = ids[self.length[ids] <= 8], ids[self.length[ids] > 8]
        self.low = np.array([int.from_bytes(self.text[i].ljust(8, b"\0")) for i in self.short], np.uint64)
        self.high = np.array([int.from_bytes(self.text[i].ljust(8, b"\xff")) for i in self.short], np.uint64)
        self.long_heads = np.unique(np.array([int.from_bytes(self.text[i][:8]) for i in self.long], np.uint64))
        self.widest = int(self.length.max())
        used = set(b"".join(self.text[i] for i in normal))
        # Words can be encoded one by one if no piece runs on into the next one.
        self.by_word = not any(b" " in self.text[i].lstrip(b" ") for i in normal)
        self.alone = np.array([b < 128 and b not in used for b in range(256)])

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the pieces a and b apart where b follows a.

        Undoes the merges of both pieces, latest first, and looks for a merge
        across the border that would have come before.
        """
        out, open_ = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), _NEVER)
        while len(open_):
            key = a * (self.size + 1) + b
            at = np.searchsorted(self.merge_keys, key)
            rank = np.where(self.merge_keys[at] == key, self.merge_rank[at], _NEVER)
            joined = rank < limit
            out[open_[joined]] = False
            of_a, of_b = self.formed[a], self.formed[b]
            go = ~joined & ((of_a >= 0) | (of_b >= 0))
            later = of_a > of_b
            # Of equal merges the left one comes first.
            limit = np.where(later, of_a, of_b + 1)[go]
            a, b = np.where(later, self.right[a], a)[go], np.where(later, b, self.left[b])[go]
            open_ = open_[go]
        return out


class Encoder:
    """Encodes batches with a model, and remembers words and pairs it has seen."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.words: dict[bytes, bytes] = {}
        self.pairs = np.full(1 << _CACHE_BITS, -1, np.int64)

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * (self.model.size + 1) + b
        slot = ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        held = self.pairs[slot]
        new = np.flatnonzero(held >> 1 != key)
        if len(new):
            fresh = key[new] * 2 + self.model.apart(a[new], b[new])
            self.pairs[slot[new]] = fresh
            held[new] = fresh
        return (held & 1).astype(bool)

    def _edges(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, piece) of every occurrence of a piece in the text."""
        m = self.model
        padded = np.concatenate([raw, np.zeros(m.widest + 8, np.uint8)])
        head = padded.astype(np.uint64)
        for width in (1, 2, 4):
            head = head[:-width] << np.uint64(8 * width) | head[width:]
        head = head[:len(raw)]
        suffixes = np.argsort(head)
        ordered = head[suffixes]
        lo, hi = np.searchsorted(ordered, m.low), np.searchsorted(ordered, m.high, "right")
        starts, pieces = [suffixes[_ranges(lo, hi - lo)]], [np.repeat(m.short, hi - lo)]
        if len(m.long):
            near = np.searchsorted(m.long_heads, head)
            some = np.flatnonzero(m.long_heads[np.minimum(near, len(m.long_heads) - 1)] == head)
            wide = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, m.widest)[some]).view(f"S{m.widest}").ravel()
            order = np.argsort(wide)
            texts = [m.text[i] for i in m.long]
            lo = np.searchsorted(wide[order], np.array(texts, f"S{m.widest}"))
            hi = np.searchsorted(wide[order], np.array([t.ljust(m.widest, b"\xff") for t in texts], f"S{m.widest}"), "right")
            starts.append(some[order][_ranges(lo, hi - lo)])
            pieces.append(np.repeat(m.long, hi - lo))
        return np.concatenate(starts), np.concatenate(pieces)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """The piece ids of every word, as packed 32-bit numbers."""
        m = self.model
        raw = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        size = np.array([len(w) for w in words], np.int64)
        begin = np.cumsum(size + 1) - size - 1
        start, piece = self._edges(raw)
        # Characters without a piece of their own are edges to "unknown".
        lead = np.flatnonzero((raw & 0xC0) != 0x80)
        char = np.diff(np.append(lead, len(raw)))
        char_at = np.zeros(len(raw), np.int64)
        char_at[lead] = char
        spelled = np.zeros(len(raw), bool)
        spelled[start[m.length[piece] == char_at[start]]] = True
        odd = ~spelled[lead]
        odd &= ~np.isin(lead, begin + size)
        start = np.concatenate([start, lead[odd]])
        end = start + np.concatenate([m.length[piece], char[odd]])
        piece = np.concatenate([piece, np.full(odd.sum(), m.size)])
        offset = end - np.repeat(begin, size + 1)[start]
        order = np.argsort(offset.astype(np.uint16) if len(offset) and offset.max() < 1 << 16 else offset, kind="stable")
        start, end, piece, offset = start[order], end[order], piece[order], offset[order]
        last, came = np.full(len(raw) + 1, -1), np.zeros(len(raw) + 1, np.int64)
        last[begin] = m.size + 1
        for edges in np.split(np.arange(len(offset)), np.flatnonzero(np.diff(offset)) + 1):
            before = last[start[edges]]
            edges, before = edges[before >= 0], before[before >= 0]
            first = before == m.size + 1
            good = first.copy()
            inner = np.flatnonzero(~first)
            good[inner] = self._apart(before[inner], piece[edges[inner]])
            taken = edges[good]
            last[end[taken]], came[end[taken]] = piece[taken], start[taken]
        # Walk back from the end of every word; the places passed are the ends of its pieces.
        passed = np.zeros(len(raw) + 1, bool)
        at, stop = (begin + size)[size > 0], begin[size > 0]
        while len(at):
            passed[at] = True
            at = came[at]
            at, stop = at[at > stop], stop[at > stop]
        ends = np.flatnonzero(passed)
        ids = last[ends]
        wide = np.where(ids == m.size, ends - came[ends], 1)
        out = np.repeat(ids, wide)
        unknown = out == m.size
        out[unknown] = m.bytes[raw[_ranges(came[ends], wide)[unknown]]]
        cuts = np.concatenate([[0], np.cumsum(wide)])[np.searchsorted(ends, np.append(begin, len(raw)), "right")]
        packed = out.astype(np.int32).tobytes()
        return [packed[4 * a:4 * b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of piece ids; null stays null, an empty text has none."""
        m = self.model
        missing = texts.is_null()
        raw, at = utf8(pc.replace_substring(texts, SPACE, " "))
        size = np.diff(at)
        filled = np.flatnonzero(size)
        # Every text that isn't empty begins with a space.
        framed = np.full(len(raw) + len(filled), 32, np.uint8)
        framed[np.arange(len(raw)) + np.repeat(np.arange(len(filled)), size[filled]) + 1] = raw
        ends = np.cumsum(size + (size > 0))
        new = np.zeros(len(framed) + 1, bool)
        new[ends] = new[0] = True
        if m.by_word:
            blank, alone = framed == 32, m.alone[framed]
            new[1:-1] |= (blank[1:] & ~blank[:-1]) | alone[1:] | alone[:-1]
        cuts = np.flatnonzero(new)
        coded = pa.Array.from_buffers(
            pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(framed)]).dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.words.get, words))
        unseen = [i for i, ids in enumerate(found) if ids is None]
        if unseen:
            fresh = [words[i] for i in unseen]
            encoded = [ids for k in range(0, len(fresh), GRAPH_WORDS) for ids in self._encode_words(fresh[k:k + GRAPH_WORDS])]
            for i, ids in zip(unseen, encoded):
                found[i] = ids
            if len(self.words) < REMEMBERED:
                self.words.update(zip(fresh, encoded))
        count = np.fromiter(map(len, found), np.int64, len(found)) // 4
        codes = coded.indices.to_numpy(zero_copy_only=False)
        flat = np.frombuffer(b"".join(found), np.int32)
        ids = flat[_ranges((np.cumsum(count) - count)[codes], count[codes])] if len(codes) else flat
        total = np.concatenate([[0], np.cumsum(count[codes])])[np.searchsorted(cuts, np.concatenate([[0], ends]))]
        return pa.ListArray.from_arrays(pa.array(total.astype(np.int32)), pa.array(ids), mask=missing)


def decode_lists(model: PieceModel, lists: pa.Array) -> pa.Array:
    """The text of every list of piece ids; the space before the first word goes."""
    at = np.asarray(lists.offsets).astype(np.int64)
    ids = lists.values.to_numpy(zero_copy_only=False)[at[0]:at[-1]]
    ids = np.where((ids >= 0) & (ids < model.size), ids, model.size).astype(np.int64)
    size = model.length[ids]
    raw = model.flat[_ranges(model.offset[ids], size)]
    ends = np.concatenate([[0], np.cumsum(size)])[at - at[0]]
    spaced = np.flatnonzero(np.diff(ends))
    spaced = spaced[raw[ends[spaced]] == 32]
    raw = np.delete(raw, ends[spaced])
    ends[1:] -= np.cumsum(np.isin(np.arange(len(ends) - 1), spaced))
    text = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(raw)])
    try:
        text = text.cast(pa.string())
    except pa.ArrowInvalid:  # ids that no text has may spell broken characters
        text = pa.array([t.decode(errors="replace") for t in text.to_pylist()], pa.string())
    return pc.if_else(lists.is_valid(), text, None)


# Encoders of this process by codec, so that later tasks go on with what earlier ones learned.
_ENCODERS: dict[str, Encoder] = {}


def _encoder(name: str, model: PieceModel) -> Encoder:
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = Encoder(model)
    return _ENCODERS[name]


class PieceCodec:
    """Column functions that encode texts to piece ids and back."""

    def __init__(self, spark: SparkSession, model_file: str):
        model = spark.sparkContext.broadcast(PieceModel(model_file))
        name = uuid.uuid4().hex

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoder = _encoder(name, model.value)
            batch = pa.RecordBatch.from_arrays([texts], ["text"])
            parts = [encoder.encode(part.column("text")) for part in slices(iter([batch]), "text", SLICE_BYTES)]
            return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            ends, parts, start = np.asarray(ids.offsets)[1:], [], 0
            while start < len(ids):
                base = ends[start - 1] if start else ids.offsets[0].as_py()
                stop = max(start + 1, int(np.searchsorted(ends, base + SLICE_IDS, "right")))
                parts.append(decode_lists(model.value, ids.slice(start, stop - start)))
                start = stop
            return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        """Piece ids of each text.  Null stays null; an empty text has no pieces."""
        return self._encode(F.col(text).cast("string") if isinstance(text, str) else text.cast("string"))

    def decode(self, ids: Column | str) -> Column:
        """Text of each list of piece ids; control pieces and ids outside the model are left out."""
        return self._decode(ids)
