"""Stored tables that are replaced whole or not at all.

Each run writes its tables as plain Parquet, packed with zstd, into new folders,
``<root>/<table>/<run>``, and marks them as finished once all are written.
Readers take the last finished folder, so they see the complete previous or
the complete new contents, and a run that stops midway changes nothing.

One job at a time may write a table.  Old folders are left to the storage's
own lifecycle rules; nothing is deleted here.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from caclens.session import new_run_id, storage_root

#: Empty file that marks a finished folder.  Spark skips names that start with an underscore.
FINISHED = "_FINISHED"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _locate(self, path: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def write_all(self, tables: dict[str, DataFrame], partition_by: list[str] | None = None) -> dict[str, DataFrame]:
        """Store several tables; none changes unless all could be written. Returns the stored rows."""
        run = new_run_id()
        folders = {name: f"{self.root}/{name}/{run}" for name in tables}
        for name, df in tables.items():
            df.write.parquet(folders[name], partitionBy=partition_by, compression="zstd")
        for folder in folders.values():
            files, path = self._locate(f"{folder}/{FINISHED}")
            files.create(path).close()
        return {name: self.spark.read.parquet(folder) for name, folder in folders.items()}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        return self.write_all({name: df})[name]

    def folders(self, name: str) -> list[str]:
        """The finished folders of a table, oldest first."""
        files, path = self._locate(f"{self.root}/{name}/*/{FINISHED}")
        return sorted(found.getPath().getParent().toString() for found in files.globStatus(path) or [])

    def read(self, name: str) -> DataFrame | None:
        """The current rows of a table that each run replaces; None before the first."""
        folders = self.folders(name)
        return self.spark.read.parquet(folders[-1]) if folders else None

    def read_added(self, name: str) -> DataFrame | None:
        """The rows of a table to which each run adds; None before the first."""
        folders = self.folders(name)
        return self.spark.read.parquet(*folders) if folders else None


def dataset_key(source_dir: str) -> str:
    """A readable, collision-safe folder name for the tables derived from one landing folder."""
    norm = source_dir.rstrip("/")
    tail = re.sub(r"[^A-Za-z0-9]+", "_", norm.rsplit("/", 1)[-1])[-40:]
    return f"{tail}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"


def store_for(spark: SparkSession, source_dir: str) -> TableStore:
    """The table store holding what the jobs derive from one landing folder."""
    return TableStore(spark, f"{storage_root(spark)}/{dataset_key(source_dir)}")
