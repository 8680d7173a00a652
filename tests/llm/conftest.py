"""Small tables of texts with columns whose names the operators use themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

#: Names that must pass through the operators untouched.
CLASHES = ["id", "bits", "spans", "score", "row", "_row", "word", "n", "doc", "size", "shard", "taken", "component"]


@pytest.fixture(scope="session")
def table(spark):
    """Builds documents from (doc_id, text) or (doc_id, text, source) rows."""
    def build(rows, partitions=3):
        rows = [(*row, "web") if len(row) == 2 else row for row in rows]
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(partitions)
        return docs.select("*", F.lit("en").alias("lang"), F.length("text").cast("long").alias("n_chars"),
                           *(F.lit(f"own {name}").alias(name) for name in CLASHES))
    return build


@pytest.fixture(scope="session")
def stored(spark, table, tmp_path_factory):
    """The same, written to Parquet and read back."""
    def build(rows):
        path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
        table(rows).write.parquet(path)
        return spark.read.parquet(path)
    return build
