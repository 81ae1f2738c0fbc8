"""Tables that change, lack columns or have no rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spendcast.config import ACTIVITY_LOGS
from spendcast.models.boosting import BoostingSettings, boost
from spendcast.plans import data_jobs as dj
from spendcast.plans import stream_jobs as sj
from spendcast.sources.tables import read_table


def copy_tables(spark, source, change=lambda name, df: df):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("role_roster", "score_template", *ACTIVITY_LOGS):
        change(name, spark.read.parquet(f"{source}/{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_missing_column_is_an_error(spark, odd_dir):
    folder = copy_tables(spark, odd_dir, lambda name, df: df.drop("pay") if name == "payment_log" else df)
    with pytest.raises(ValueError, match="pay"):
        read_table(spark, folder, "payment_log")


@pytest.mark.parametrize("condition", ["false", "dt < '2025-02-01'"])
def test_jobs_without_rows(spark, odd_dir, condition):
    folder = copy_tables(spark, odd_dir, lambda name, df: df.where(condition) if name in ACTIVITY_LOGS else df)
    for name in ACTIVITY_LOGS:
        assert dj.clean_log(spark, folder, name).count() == 0
    outcomes = {(r["log"], r["outcome"]): r["rows"] for r in dj.ingest_game_logs(spark, folder).collect()}
    assert len(outcomes) == 18 and not any(outcomes.values())
    work = tempfile.mkdtemp(prefix="stream-")
    for job, log in ((sj.stream_daily_spend, "payment_log"), (sj.stream_currency_features, "consume_log")):
        assert job(spark, f"{folder}/{log}.parquet", f"{work}/{log}", f"{work}/{log}-progress").count() == 0
    panel = sj.incremental_daily_panel(spark, folder)
    assert panel.count() == dj.build_panel(spark, folder).count() > 0


def test_boosting_does_not_depend_on_partitions(spark):
    # Made-up rows, more than the sample that split points are chosen from.
    rows = spark.range(12000).select(
        F.col("id").alias("role_id"),
        F.array(*[(F.xxhash64("id", F.lit(i)) % 1000).cast("double") for i in range(5)]).alias("features"),
    )
    rows = rows.withColumn("y", F.col("features")[0] * 2 + F.abs(F.col("features")[1]))
    scores = []
    for parts, in_task in ((2, 100_000), (7, 100_000), (5, 5000)):
        settings = BoostingSettings(max_rounds=3, rows_per_task=in_task, store_every=2)
        model = boost(rows.repartition(parts), settings, "y").model
        scores.append({r["role_id"]: r["prediction"] for r in model.predict(rows).collect()})
    assert scores[0] == scores[1] == scores[2]
    assert len(set(scores[0].values())) > 10
