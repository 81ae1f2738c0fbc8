"""Joins in time: the latest earlier row, and the interval that holds a moment.

Both split each key's rows into time buckets, so that a very active key is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.columns import epoch_seconds


def latest_before(
    left: DataFrame, right: DataFrame, key: str, time: str, order: str, columns: Sequence[str], bucket_seconds: int = 60
) -> DataFrame:
    """For every ``left`` row, the latest ``right`` row of the same key with an earlier ``time``.

    Returns ``left``'s ``order`` column, which must be unique, and the struct
    ``found`` with the matched row's ``time``, ``order`` and ``columns``, null where there
    is none.  Of several at the same time, the one with the highest ``order`` wins.
    ``time`` is a zone-less timestamp.

    Rows are compared one by one only within a bucket of ``bucket_seconds``.
    For earlier buckets, each key and bucket leaves one row, its last.
    """
    bucket = F.floor(epoch_seconds(time) / bucket_seconds)
    row = F.struct(time, order, *columns)
    # At equal times, the moments asked for come before the rows to be found.
    moments = left.select(key, bucket.alias("bucket"), time, F.lit(0).alias("kind"), order, F.lit(None).alias("row"))
    events = right.select(key, bucket.alias("bucket"), time, F.lit(1).alias("kind"), order, row.alias("row"))
    so_far = Window.partitionBy(key, "bucket").orderBy(time, "kind", order).rowsBetween(Window.unboundedPreceding, 0)
    near = events.unionByName(moments).withColumn("near", F.last("row", ignorenulls=True).over(so_far)).where("kind = 0")
    # The last row of each bucket, carried on to the next bucket of the key in which anything is asked.
    last = events.groupBy(key, "bucket").agg(F.max("row").alias("last"))
    asked = moments.select(key, "bucket").distinct().withColumn("last", F.lit(None))
    earlier = Window.partitionBy(key).orderBy("bucket").rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        last.unionByName(asked)
        .withColumn("carried", F.last("last", ignorenulls=True).over(earlier))
        .groupBy(key, "bucket")
        .agg(F.max("carried").alias("carried"))
    )
    return near.join(carried, [key, "bucket"], "left").select(order, F.coalesce("near", "carried").alias("found"))


def interval_at(
    left: DataFrame,
    intervals: DataFrame,
    key: str,
    moment: str,
    start: str,
    end: str,
    order: str,
    columns: Sequence[str],
    bucket_seconds: int = 3600,
) -> DataFrame:
    """For every ``left`` row, the interval of the same key that holds its ``moment``, ends included.

    All times are whole seconds.  Returns ``left``'s ``order`` column, which must be
    unique, and the struct ``found`` with the interval's ``start``, ``order`` and ``columns``;
    rows without an interval are left out.  Of several intervals, the one that
    starts last wins, then the highest ``order``.

    An interval is entered in every bucket that it touches between the first
    and the last moment asked for, so one of absurd length cannot grow without bound.
    """
    bounds = left.agg(F.coalesce(F.min(moment), F.lit(0)), F.coalesce(F.max(moment), F.lit(0))).first()
    moments = left.select(key, order, moment, F.floor(F.col(moment) / bucket_seconds).alias("bucket"))
    first = F.greatest(F.col(start), F.lit(bounds[0]))
    final = F.least(F.col(end), F.lit(bounds[1]))
    entered = (
        intervals.where((F.col(start) <= F.col(end)) & (F.col(start) <= bounds[1]) & (F.col(end) >= bounds[0]))
        .withColumn("bucket", F.explode(F.sequence(F.floor(first / bucket_seconds), F.floor(final / bucket_seconds))))
        .select(key, "bucket", F.struct(start, order, *columns).alias("found"), F.col(start).alias("_from"), F.col(end).alias("_to"))
    )
    return (
        moments.join(entered, [key, "bucket"])
        .where(F.col(moment).between(F.col("_from"), F.col("_to")))
        .groupBy(order)
        .agg(F.max("found").alias("found"))
    )
