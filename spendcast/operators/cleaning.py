"""Row rules shared by every job: which log rows count and which day they belong to.

A log row counts when it names a player and a time; copies of a row share its
``seq`` and count once.  Deduplication shuffles on ``seq``, which is unique
per event and therefore never skewed, even when one account produces a large
share of a log.  Week filters are written on the raw timestamp so Parquet
pushes them into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.config import ACTIVITY_LOGS, FORECAST_WEEK, Week
from spendcast.functions.columns import counted, event_day, ts_literal
from spendcast.sources.tables import read_table


def week_filter(week: Week, ts: str = "dt") -> Column:
    """``ts`` within the week, as a range on the raw timestamp (pushed to the scan)."""
    return (F.col(ts) >= ts_literal(week.start)) & (F.col(ts) < ts_literal(week.end_exclusive))


def counted_rows(log: DataFrame, key: str = "seq") -> DataFrame:
    """Rows with a player and a time, one copy per ``seq``."""
    return log.where(counted()).dropDuplicates([key])


def with_day(df: DataFrame, ts: str = "dt", name: str = "day") -> DataFrame:
    return df.withColumn(name, event_day(ts))


def week_rows(log: DataFrame, week: Week = FORECAST_WEEK) -> DataFrame:
    """Counted rows of ``log`` dated inside ``week``, with their event ``day``."""
    return with_day(counted_rows(log.where(week_filter(week))))


def read_week_rows(
    spark: SparkSession, base_dir: str, name: str, week: Week = FORECAST_WEEK
) -> DataFrame:
    return week_rows(read_table(spark, base_dir, name), week)


def read_counted(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Counted rows of a log over all dates."""
    return counted_rows(read_table(spark, base_dir, name))


def write_partitioned_by_day(df: DataFrame, path: str) -> None:
    """Write a cleaned log once, one folder per event day."""
    df.write.mode("errorifexists").partitionBy("day").parquet(path)


def read_back(written: DataFrame, path: str) -> DataFrame:
    """Read the files of ``written`` with its own schema, so that a table without rows stays a table."""
    return written.sparkSession.read.schema(written.schema).parquet(path).select(written.columns)


def dedupe_roster(roster: DataFrame) -> DataFrame:
    """One row per player; the earliest known creation time wins.

    Repeated rows and later re-registrations collapse into one row, so joins
    against the roster never multiply panel or window rows.
    """
    return roster.groupBy("role_id").agg(F.min("create_time").alias("create_time"))


def distinct_players(roster: DataFrame) -> DataFrame:
    return roster.select("role_id").distinct()


def unkeyable_rows(log: DataFrame, key: str = "seq") -> DataFrame:
    """Rows without a player or a time, one copy per ``seq``; :func:`counted_rows` has all others."""
    return log.where(~counted()).dropDuplicates([key])


def event_days_all_logs(
    spark: SparkSession, base_dir: str, logs=ACTIVITY_LOGS
) -> DataFrame:
    """Every counted row of every log with its event date, over all dates."""
    frames = [
        read_counted(spark, base_dir, name).select(
            F.lit(name).alias("log"), "seq", "role_id", "dt"
        )
        for name in logs
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
