"""Daily tables maintained from logs read as streams.

Rows are deduplicated on ``seq`` with exact streaming state (a copy is
ignored however late it arrives) and aggregated per player and day in update
mode; no row is ever dropped for being late.  Each micro-batch appends the
keys it changed, with their new running values, to a changelog table under
``batch_id=<n>``.  A batch that is replayed after a failure rewrites only its
own partition (dynamic partition overwrite), so the sink is exactly-once, and
the checkpoint folder holds the progress and the state.  Readers take the
latest row per key.

Every few batches, all earlier ones are folded into a snapshot with one row
per key.  Readers start from the newest complete snapshot and skip the batches
in it.  Snapshots are only ever added, so a stop in the middle of one leaves the
table as it was, and folded batches can be removed by the table's own
retention rules.

State grows with the number of distinct ``seq`` values; the RocksDB state
store keeps it on local disk of the executors owning each state partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spendcast.config import FORECAST_WEEK, Week
from spendcast.functions.columns import counted, event_day
from spendcast.operators.cleaning import week_filter
from spendcast.sources.schemas import SCHEMAS


def read_log_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A log read as a stream of Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def daily_pay_updates(stream: DataFrame) -> DataFrame:
    """Running pay total and row count per player and calendar day, over all dates."""
    rows = stream.where(counted()).dropDuplicates(["seq"]).withColumn("day", event_day("dt"))
    return rows.groupBy("role_id", "day").agg(
        F.coalesce(F.sum("pay"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("pay_total"),
        F.count(F.lit(1)).alias("pay_rows"),
    )


# Batches between two snapshots of a changelog.
COMPACT_EVERY = 20
# Spark's readers pass over folders that begin with an underscore.
SNAPSHOTS = "_snapshots"

KEYS = ("role_id", "day")

CURRENCY_COLUMNS = ["use_t1", "use_t2", "use_t3", "use_t4"]


def currency_updates(stream: DataFrame, week: Week = FORECAST_WEEK) -> DataFrame:
    """Running count and sum of each currency per player and day of the week.

    Partial aggregation inside each micro-batch reduces a very active
    account to one row per partition before the state shuffle.
    """
    rows = stream.where(week_filter(week)).where(counted()).dropDuplicates(["seq"]).withColumn("day", event_day("dt"))
    aggs: list[Column] = []
    for c in CURRENCY_COLUMNS:
        aggs += [
            F.count(c).alias(f"{c}_day_count"),
            F.coalesce(F.sum(c), F.lit(0).cast("bigint")).cast("bigint").alias(f"{c}_day_sum"),
        ]
    return rows.groupBy("role_id", "day").agg(*aggs)


def newest_snapshot(spark: SparkSession, table_dir: str) -> tuple[str, int] | None:
    """Folder of the newest complete snapshot and the last batch folded into it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(f"{table_dir}/{SNAPSHOTS}")
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(root)] if files.exists(root) else []
    for name in sorted(names, reverse=True):
        if files.exists(hadoop.Path(root, f"{name}/_SUCCESS")):
            return f"{table_dir}/{SNAPSHOTS}/{name}", int(name.split("-")[0])
    return None


def _latest_rows(
    spark: SparkSession, schema: StructType, table_dir: str, keys: Sequence[str], until: int | None = None
) -> DataFrame:
    """The most recent row of every key, with its ``batch_id``; batches after ``until`` are left out."""
    schema = StructType([*schema, StructField("batch_id", LongType())])
    log = spark.read.schema(schema).parquet(table_dir)
    if until is not None:
        log = log.where(F.col("batch_id") <= until)
    snapshot = newest_snapshot(spark, table_dir)
    if snapshot:
        folder, through = snapshot
        log = log.where(F.col("batch_id") > through).unionByName(spark.read.schema(schema).parquet(folder))
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def compact_changelog(
    spark: SparkSession, schema: StructType, table_dir: str, through: int, keys: Sequence[str] = KEYS
) -> None:
    """Fold the batches up to ``through``, all of them complete, into a snapshot."""
    folder = f"{table_dir}/{SNAPSHOTS}/{through:012d}-{uuid.uuid4().hex[:8]}"
    _latest_rows(spark, schema, table_dir, keys, through).write.parquet(folder)


def changelog_writer(table_dir: str, keys: Sequence[str] = KEYS) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: append the batch's updated keys under their batch id.

    Batches before the current one are complete and never replayed, so that is when they are folded.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % COMPACT_EVERY == 0:
            compact_changelog(batch.sparkSession, batch.schema, table_dir, batch_id - 1, keys)
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table_dir)
        )

    return write


def run_to_end(updates: DataFrame, table_dir: str, checkpoint_dir: str, name: str | None = None) -> None:
    """Process everything available now, then stop; a rerun resumes from the checkpoint."""
    writer = updates.writeStream.outputMode("update").foreachBatch(changelog_writer(table_dir))
    if name:
        writer = writer.queryName(name)
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def read_latest(updates: DataFrame, table_dir: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Current table: the most recent row of every key in the changelog of ``updates``."""
    return _latest_rows(updates.sparkSession, updates.schema, table_dir, keys).drop("batch_id")
