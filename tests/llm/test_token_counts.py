"""Token counts against the pieces that a greedy word-piece tokenizer builds."""

import random

from tokenizers.models import WordPiece

from lexigraph.llm import queries
from lexigraph.llm import token_counts as T


def _pieces_of(pieces, text):
    """The tokenizer, with every character of the text that may be unknown as a piece of its own."""
    vocab = {p: i for i, p in enumerate(dict.fromkeys(["<unk>", *pieces, T.WORD_START, *text]))}
    return WordPiece(vocab, unk_token="<unk>", max_input_chars_per_word=10 ** 9, continuing_subword_prefix="")


def test_small_vocabularies():
    rng = random.Random(4)
    for _ in range(60):
        pieces = {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 12))}
        pieces = sorted({T.WORD_START * rng.randint(0, 1) + p for p in pieces} | ({T.WORD_START} if rng.random() < 0.7 else set()))
        counter, plain = T.PieceCounter(pieces), _pieces_of(pieces, "abcd")
        for _ in range(80):
            word = "".join(rng.choices("abcd", [9, 9, 9, 1], k=rng.randint(1, 14)))
            assert counter.count(word) == len(plain.tokenize(T.WORD_START + word)), (pieces, word)


def test_unknown_characters_leave_the_rest_counted():
    counter = T.PieceCounter([T.WORD_START, T.WORD_START + "ab", "ab", "c"])
    assert [counter.count(w) for w in ("abab", "ab\U0001f600abc", "\U0001f600", "xxab", "ab" * 500 + "x")] == [2, 4, 2, 4, 501]


def test_documents(spark):
    texts = ["The engine counts  tokens.\n", "", None, " \t", "éèê 中文 \U0001d11e", "a" * 3000, "under" * 99 + " end", "x y", "x y"]
    rows = [(i, t, "n") for i, t in enumerate(texts)]
    got = T.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), queries.piece_model()).collect()
    plain = _pieces_of(T.model_pieces(queries.piece_model()), "".join(filter(None, texts)))
    assert {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in got} == {
        i: (len((t or "").split()), sum(len(plain.tokenize(T.WORD_START + w)) for w in (t or "").split())) for i, t in enumerate(texts)}
    assert T.count_tokens(spark.createDataFrame([], "doc_id long, text string"), queries.piece_model()).count() == 0
