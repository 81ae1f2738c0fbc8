"""Readers for the raw tables, one dataset per table under a folder.

Tables are Parquet (``<name>.parquet``) by default.  Setting the session
option ``spendcast.source.format`` to ``csv`` makes every job read headered
CSV exports (``<name>.csv``) instead, with the same declared types.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.config import ACTIVITY_LOGS
from spendcast.sources.schemas import SCHEMAS


FORMAT_OPTION = "spendcast.source.format"


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def table_files(base_dir: str, name: str) -> str:
    """Pattern that a stream reads the Parquet table ``name`` by, be it a single file or a folder of files.

    Spark takes the plain path of a stream for a folder.
    """
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``name`` with its declared schema; a missing column or another type is an error."""
    fmt = spark.conf.get(FORMAT_OPTION, "parquet")
    if fmt == "csv":
        return read_csv_table(spark, table_path(base_dir, name, "csv"), name)
    path = table_path(base_dir, name)
    _require_columns(spark.read.parquet(path).columns, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _require_columns(found: list[str], path: str, name: str) -> None:
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in found]
    if missing:
        raise ValueError(f"{path} lacks columns {missing} of {name}")


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headered CSV export of table ``name`` and enforce its declared types.

    Columns are matched by header name, so column order in the file does not
    matter; each value is cast to its declared type, and a value that does not
    parse fails the job instead of turning into a silent null.  Extra columns
    are dropped; a missing declared column is an error.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    _require_columns(raw.columns, path, name)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_logs(spark: SparkSession, base_dir: str, names=ACTIVITY_LOGS) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}


def read_archives(spark: SparkSession, base_dir: str, names=ACTIVITY_LOGS) -> dict[str, DataFrame]:
    """The archived rows of each log, under the log's own name."""
    return {name: read_table(spark, base_dir, name.replace("_log", "_archive")) for name in names}


def table_versions(spark: SparkSession, base_dir: str, names: Iterable[str] = tuple(SCHEMAS)) -> tuple:
    """Path, size and modification time of every file of the given tables.

    Results kept for reuse carry this value, so they end with the data they
    were made from.  File contents are not read.
    """
    fmt = spark.conf.get(FORMAT_OPTION, "parquet")
    files = spark.read.format("binaryFile").load([table_path(base_dir, name, fmt) for name in names])
    rows = files.select("path", "length", "modificationTime").collect()
    return tuple(sorted(tuple(r) for r in rows))
