"""The exports jobs write beside their results: text lines, quoted CSV tables, report folders."""

import os
from lexigraph.plans import biomed_queries as BQ
from lexigraph.plans import term_weights as TW


def test_top_term_lines(spark, sf_dir, tmp_path):
    out = str(tmp_path / "top")
    top = TW.tfidf_top_terms(spark, sf_dir, out_dir=out)
    assert top.count() == 20
    assert spark.read.text(os.path.join(out, "lines")).count() == 20


def test_medline_quarantine_is_written(spark, sf_dir, tmp_path):
    out = str(tmp_path / "medline")
    sections = BQ.medline_abstracts(spark, sf_dir, out)
    assert sections.count() > 0
    assert os.path.isdir(os.path.join(out, "quarantine"))
