"""A deduplicated triple store fed by extraction batches.

The store key is (doc_id, sent_idx, subject, predicate, object).  For each
key the stored row is the newest extraction: greatest ``extracted_at``,
then greater confidence (null lowest), then the smaller extractor name.
That choice is a maximum under a total order, so merging is associative,
commutative and idempotent: batches may come in any order, late rows
included, and a batch applied twice changes nothing.

Each applied batch writes a new version of the store under ``root`` and
then a commit marker naming the batch; a batch whose marker exists is
skipped, and a restarted run resumes from the latest committed version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KEY = ["doc_id", "sent_idx", "subject", "predicate", "object"]
COLUMNS = KEY + ["confidence", "extractor", "extracted_at"]


def newest_per_key(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy(*KEY).orderBy(
        F.col("extracted_at").desc_nulls_last(), F.col("confidence").desc_nulls_last(), F.col("extractor").asc_nulls_last()
    )
    return rows.select(*COLUMNS).withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


class TripleStore:
    """Versioned store folders ``v=<n>`` plus commit markers ``_commits/<batch>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _exists(self, p: str) -> bool:
        return self._fs.exists(self._path(p))

    def _commits(self) -> list[tuple[int, str]]:
        d = os.path.join(self.root, "_commits")
        if not self._exists(d):
            return []
        out = []
        for st in self._fs.listStatus(self._path(d)):
            name = st.getPath().getName()
            version, _, batch = name.partition("-")
            out.append((int(version), batch))
        return sorted(out)

    def committed_batches(self) -> set[str]:
        return {b for _, b in self._commits()}

    def latest_version(self) -> int | None:
        commits = self._commits()
        return commits[-1][0] if commits else None

    def current(self) -> DataFrame | None:
        v = self.latest_version()
        return None if v is None else self.spark.read.parquet(os.path.join(self.root, f"v={v}"))

    def apply(self, batch: DataFrame, batch_name: str) -> bool:
        """Merge one batch; returns False when it was already committed."""
        if batch_name in self.committed_batches():
            return False
        current = self.current()
        rows = batch.select(*COLUMNS)
        merged = newest_per_key(rows if current is None else current.unionByName(rows))
        version = (self.latest_version() or 0) + 1
        merged.write.mode("overwrite").parquet(os.path.join(self.root, f"v={version}"))
        marker = self._fs.create(self._path(os.path.join(self.root, "_commits", f"{version:010d}-{batch_name}")))
        marker.close()
        return True
