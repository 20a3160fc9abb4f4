"""Laws for jobs whose exact output is left open: hashed frequencies and the ontology document."""

import re

import duckdb
from pyspark.sql import functions as F

from lexigraph.plans import ontology_queries as OQ
from lexigraph.plans import term_weights as TW
from lexigraph.plans.corpus_reports import WORDS_SQL_EXPR


def test_hashed_frequencies_keep_counts_and_collide_rarely(spark, sf_dir):
    hashed = TW.hashed_term_frequencies(spark, sf_dir)
    per_file = {r.file_id: (r.tf, r.buckets) for r in hashed.groupBy("file_id").agg(
        F.sum("tf").alias("tf"), F.count(F.lit(1)).alias("buckets")).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW texts AS SELECT * FROM read_parquet('{sf_dir}/texts.parquet')")
    want = dict((fid, (n, d)) for fid, n, d in con.execute(
        f"SELECT file_id, count(*), count(DISTINCT w) FROM (SELECT file_id, unnest({WORDS_SQL_EXPR}) AS w FROM texts) GROUP BY file_id"
    ).fetchall())
    assert set(per_file) == set(want)
    assert all(per_file[f][0] == want[f][0] and per_file[f][1] <= want[f][1] for f in want)
    assert sum(v[1] for v in per_file.values()) >= 0.99 * sum(v[1] for v in want.values())
    assert hashed.where((F.col("bucket") < 0) | (F.col("bucket") >= 1 << 20)).count() == 0


def test_ontology_document_shape(spark, sf_dir):
    lines = [r.line for r in OQ.write_ontology(spark, sf_dir).orderBy("section", "line").collect()]
    assert lines[0].startswith("Prefix(") and lines[-1] == ")"
    assert any(ln.startswith("Ontology(") for ln in lines)
    con = duckdb.connect()
    n_types = con.execute(
        f"SELECT count(DISTINCT (subject, object)) FROM read_parquet('{sf_dir}/facts.parquet') WHERE predicate = 'rdf:type'"
    ).fetchall()[0][0]
    assert sum(1 for ln in lines if ln.startswith("ClassAssertion(")) == n_types
    n_rules = con.execute(f"SELECT count(*) FROM read_parquet('{sf_dir}/rules.parquet')").fetchall()[0][0]
    assert sum(1 for ln in lines if ln.startswith("DLSafeRule(")) == n_rules


def test_properties_keep_one_kind_and_prefixes_are_declared(spark, sf_dir):
    lines = [r.line for r in OQ.write_ontology(spark, sf_dir).collect()]
    used = {kind: {m for ln in lines for m in re.findall(rf"{kind}(?:Atom|Assertion)?\((\S+?)[ )]", ln) if ":" in m}
            for kind in ("ObjectProperty", "DataProperty")}
    assert "kg:hasBirthYear" in used["DataProperty"]
    assert not used["ObjectProperty"] & used["DataProperty"]
    declared = {m for ln in lines for m in re.findall(r"^Prefix\((\w+):=", ln)}
    names = {n for kind in used.values() for n in kind} | {m for ln in lines for m in re.findall(r"BuiltInAtom\((\S+)", ln)}
    assert {n.split(":")[0] for n in names} <= declared


def test_relational_idf_equals_ml_idf(spark, sf_dir):
    from pyspark.ml.feature import IDF, CountVectorizer

    from lexigraph.functions import text as T
    from lexigraph.operators import features as FE

    texts = spark.read.parquet(f"{sf_dir}/texts.parquet")
    docs = texts.select(T.split_words("content").alias("w"))
    cv = CountVectorizer(inputCol="w", outputCol="tf", minDF=1.0, vocabSize=1 << 24).fit(docs)
    idf = IDF(inputCol="tf", outputCol="x").fit(cv.transform(docs)).idf.toArray()
    ml = dict(zip(cv.vocabulary, idf))
    ours = {r.term: r.idf for r in FE.tfidf(FE.file_terms(texts), texts).select("term", "idf").distinct().collect()}
    assert ours.keys() == ml.keys()
    assert all(abs(ours[t] - ml[t]) < 1e-9 for t in ours)
