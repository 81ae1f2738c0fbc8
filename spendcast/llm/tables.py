"""Reading corpus tables and keeping intermediate ones in the shared work folder."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendcast.session import new_run_dir, ship_package


def release_memory() -> None:
    """Return memory that is free within this process to the system.

    Python workers live on after their task, so what they keep in reserve adds up.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work folder and read it back.

    Later steps then start from files that any executor can read, instead of
    recomputing the steps before them when an executor is lost.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one job, in a folder of their own that the job can clear."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder = spark, new_run_dir(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` of this job and read it back."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def clear(self) -> None:
        """Remove the folder.  No table that is still to be read may depend on it."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
