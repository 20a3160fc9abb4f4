"""Encoding against the model's own merges, and back."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from lexigraph.llm import piece_codec, queries


@pytest.fixture(scope="module")
def model():
    return piece_codec.PieceModel(queries.piece_model())


@pytest.fixture(scope="module")
def own():
    return sentencepiece.SentencePieceProcessor(model_file=queries.piece_model())


def _texts():
    rng = random.Random(8)
    letters = "aaeeinorstlcd  ,.-'\n\t0123ABéèü中文я\0\U0001d11e▁"
    yield from ("".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(1500))
    yield from ("", " ", "   lead and  double  ", "a" * 3000, "internationalization of the implementation", "x\n\n\ny ", "Привет, мир! これは", None)


def test_equals_the_merges(model, own):
    texts = list(_texts())
    got = piece_codec.Encoder(model).encode(pa.array(texts, pa.string())).to_pylist()
    for text, ids in zip(texts, got):
        assert ids == (None if text is None else own.encode(text)), repr(text)


def test_documents_equal_the_merges_and_come_back(spark, own):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    got = queries.document_pieces(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r["restored"] and r["pieces"] == own.encode(texts[r["doc_id"]])


def test_odd_rows(spark):
    codec = piece_codec.PieceCodec(spark, queries.piece_model())
    df = spark.createDataFrame([(None, 1), ("", 2), (" two  spaces ", 3), (" two  spaces ", 3)], "text string, pieces int")
    got = df.select("text", codec.decode(codec.encode("text")).alias("back")).collect()
    assert all(r["text"] == r["back"] for r in got)
    assert df.limit(0).select(codec.encode("text")).count() == 0
    ids = spark.createDataFrame([([1, 2, 99999999, -4],), ([],), (None,)], "ids array<int>")
    assert [r[0] for r in ids.select(codec.decode("ids")).collect()] == ["", "", None]
