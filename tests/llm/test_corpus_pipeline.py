"""Each stage of the corpus pipeline on made-up documents with odd rows."""

import random

import corpus_pipeline as C

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _docs(spark):
    plain = "the thing with that there and then some other words that make up number"
    texts = [f"{plain} {i} {chr(97 + i) * 5} tail {i * i} end{i}" for i in range(12)]
    texts += [texts[0], None, "", "12 34", f"{plain} write to a.b@c.de now, please do", texts[3]]
    rows = [(i, t, "en" if i % 4 else None, f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1]], SCHEMA)


def test_stages(spark):
    docs = _docs(spark)
    out = {}
    for name, stage in C.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), stage(spark, docs, "").schema)
        out[name] = docs
    assert all(out[n].columns == ["doc_id", "text", "lang", "source", "n_chars"] for n, _ in C.STAGES[:-1])
    ids = lambda name: sorted(r["doc_id"] for r in out[name].select("doc_id").collect())
    assert ids("known languages") == sorted([*range(13), 1, 16, 17])
    assert ids("near duplicates") == [*range(12), 16]
    masked = {r["doc_id"]: r["text"] for r in out["personal data"].collect()}
    assert masked[16].endswith("write to <EMAIL> now, please do") and masked.keys() == set(ids("near duplicates"))
    assert ids("source mix") == ids("pieces") == ids("near duplicates")
    assert all(len(r["pieces"]) > 5 for r in out["pieces"].collect())


def test_empty_table(spark):
    docs = _docs(spark).limit(0)
    for _, stage in C.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_rows_without_an_id_or_with_a_shared_one_stay(spark):
    texts = [" ".join(random.Random(k).choices(["the", "and", "river", "stone", "green", "cloud", "paper", "seven", "light"], k=60)) for k in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[4]), (None, texts[4]), (None, "12 34"), (7, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    known = C.keep_known_languages(spark, docs, "")
    assert sorted(r["text"] for r in known.collect()) == sorted(t for _, t in rows[:7])
    kept = C.keep_one_of_near_duplicates(spark, known, "").collect()
    assert sorted((r["text"], r["doc_id"] or 0) for r in kept) == sorted([(texts[0], 0), (texts[1], 0), (texts[2], 7), (texts[3], 7), (texts[4], 8)])


def test_mix_can_be_read_from_several_files(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=6000)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    try:
        out = C.run(spark, str(tmp_path))
    finally:
        spark.conf.set(merge, before)
    assert len(out.inputFiles()) > 2
    rows = out.orderBy("mix_slot", "mix_offset").select("doc_id", "source", "n_chars").collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(60))
    ahead = 0
    for row in rows[:50]:
        ahead += row["n_chars"] if row["source"] == "a" else -row["n_chars"]
        assert abs(ahead) <= 200_000


def test_columns_with_clashing_names(spark):
    docs = _docs(spark).selectExpr("*", "'kept' mix_slot", "1 mix_offset", "'kept' pieces")
    mixed = C.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and {r["mix_slot"] for r in mixed.collect()} == {"kept"}
    out = C.encode_pieces(spark, mixed, "")
    assert out.columns == ["doc_id", "lang", "source", "n_chars", "pieces", "mix_slot", "mix_offset"] and out.count() == docs.count()
