"""Streaming and incremental tables: exact results, restarts without double counting."""

import os
import tempfile

from pyspark.sql import functions as F
from spendcast.plans import stream_jobs as sj
from spendcast.sources.schemas import SCHEMAS
from spendcast.streaming import daily_tables
from tests.helpers import assert_same_rows


def _stage(spark, base, name, folder, lo, hi, parts):
    # Test arrival: rows of one seq range written as a few files, in seq order.
    rows = spark.read.schema(SCHEMAS[name]).parquet(f"{base}/{name}.parquet").where(F.col("seq").between(lo, hi))
    rows.repartitionByRange(parts, "seq").sortWithinPartitions("seq").write.mode("append").parquet(folder)


def test_daily_spend_stream_restarts_exactly(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    src, table, cp = f"{work}/src", f"{work}/table", f"{work}/cp"
    bounds = spark.read.parquet(f"{odd_dir}/payment_log.parquet").agg(F.min("seq"), F.max("seq")).first()
    mid = (bounds[0] + bounds[1]) // 2
    _stage(spark, odd_dir, "payment_log", src, bounds[0], mid, 3)
    sj.stream_daily_spend(spark, src, table, cp, max_files_per_trigger=1)
    # The second arrival repeats a slice of the first one, as late copies.
    _stage(spark, odd_dir, "payment_log", src, mid - 20, bounds[1], 3)
    sj.stream_daily_spend(spark, src, table, cp, max_files_per_trigger=1)
    out = sj.stream_daily_spend(spark, src, table, cp, max_files_per_trigger=1)
    assert_same_rows(out, odd_dir, sj.STREAMING_DAILY_SPEND_SQL)


def test_compaction_keeps_the_table_and_shortens_reads(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(daily_tables, "COMPACT_EVERY", 2)
    work = tempfile.mkdtemp(prefix="stream-")
    src, table, cp = f"{work}/src", f"{work}/table", f"{work}/cp"
    bounds = spark.read.parquet(f"{odd_dir}/payment_log.parquet").agg(F.min("seq"), F.max("seq")).first()
    _stage(spark, odd_dir, "payment_log", src, *bounds, 6)
    out = sj.stream_daily_spend(spark, src, table, cp, max_files_per_trigger=1)
    assert_same_rows(out, odd_dir, sj.STREAMING_DAILY_SPEND_SQL)
    folder, through = daily_tables.newest_snapshot(spark, table)
    assert through >= 3
    # Only the snapshot and the batches after it are read.
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "(batch_id#" in plan and f"> {through})" in plan
    keys = spark.read.parquet(folder).groupBy("role_id", "day").count()
    assert keys.where("count > 1").count() == 0
    # A made-up snapshot that was stopped halfway: it has no success mark, so readers pass over it.
    spark.read.parquet(folder).limit(1).write.parquet(f"{table}/_snapshots/{through + 1:012d}-stopped")
    os.remove(f"{table}/_snapshots/{through + 1:012d}-stopped/_SUCCESS")
    assert daily_tables.newest_snapshot(spark, table) == (folder, through)
    again = sj.stream_daily_spend(spark, src, table, cp)
    assert_same_rows(again, odd_dir, sj.STREAMING_DAILY_SPEND_SQL)


def test_currency_stream_matches_batch(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    out = sj.stream_currency_features(
        spark, odd_dir, f"{work}/table", f"{work}/cp", file_glob="consume_log.parquet"
    )
    assert_same_rows(out, odd_dir, sj.STREAMING_CURRENCY_FEATURES_SQL)


def test_registered_streams(spark, sf001):
    assert_same_rows(sj.streaming_daily_spend(spark, sf001), sf001, sj.STREAMING_DAILY_SPEND_SQL)


def test_registered_streams_read_folders_of_files(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="folders-")
    for name in ("payment_log", "consume_log"):
        spark.read.schema(SCHEMAS[name]).parquet(f"{odd_dir}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    assert_same_rows(sj.streaming_daily_spend(spark, base), odd_dir, sj.STREAMING_DAILY_SPEND_SQL)
    assert_same_rows(sj.streaming_currency_features(spark, base), odd_dir, sj.STREAMING_CURRENCY_FEATURES_SQL)
    assert sj.spend_jump_alerts(spark, base).count() == sj.spend_jump_alerts(spark, odd_dir).count() > 0
