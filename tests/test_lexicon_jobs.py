"""Lexicon jobs against their DuckDB statements, on the sf0.01 tables."""

import pytest

from compare import assert_same
from lexigraph.plans import lexicon_queries as LQ

NAMES = [
    "parts_of_speech", "best_pos", "glosses", "synonyms", "annotate_synonyms", "taxonomy_neighbours",
    "related_words", "coordinate_terms", "relation_closure", "word_distance", "common_parents",
    "part_hierarchy", "compound_words", "verb_sense_groups", "verb_frames_for_words",
    "spelling_variants", "familiarity", "base_forms",
]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf_dir, name):
    assert_same(getattr(LQ, name)(spark, sf_dir), sf_dir, getattr(LQ, name.upper() + "_SQL"))
