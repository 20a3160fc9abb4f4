"""Parquet input tables of the workload.

A folder holds one ``<name>.parquet`` per table.  Reading goes through the
Parquet source so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "texts", "medline", "payloads", "triples", "facts", "class_axioms", "rules",
    "senses", "synsets", "pointers", "inflections", "verb_frames", "annotated_tokens", "lexicon_files",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, d).texts`` reads ``d/texts.parquet``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
