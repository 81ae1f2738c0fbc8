"""Checks around a delivered forecast: drift before, corrections and score after.

Each job has a function of plain DataFrames that does the work, and an entry
of ``(spark, table_folder)`` that feeds it from the other jobs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.config import FORECAST_WEEK, PRICE_TIERS, Week
from spendcast.functions.columns import snap_to_tier, ts_literal
from spendcast.operators.cleaning import read_week_rows, week_rows
from spendcast.operators.features import PANEL_FEATURES, daily_panel
from spendcast.plans.forecast_jobs import actual_vs_predicted, forecast_spend, predict_spend
from spendcast.sources.tables import read_logs, read_table


def drift_by_tier(valid: DataFrame, test: DataFrame) -> DataFrame:
    """Compare two windows' forecasts, each one column ``pay``, per nearest price tier.

    One row per tier: the number, share and mean of each window's forecasts in
    it, and the change of the share.  Shares are null for a window without
    forecasts, means for a tier without any.
    """
    counts = []
    for name, rows in (("valid", valid), ("test", test)):
        tiers = rows.select(snap_to_tier("pay").alias("tier"), F.col("pay").cast("double"))
        per_tier = tiers.groupBy("tier").agg(F.count(F.lit(1)).alias(f"{name}_players"), F.avg("pay").alias(f"{name}_mean"))
        total = tiers.agg(F.count(F.lit(1)).alias(f"{name}_all"))
        counts.append((name, per_tier, total))
    out = valid.sparkSession.createDataFrame([(t,) for t in PRICE_TIERS], "tier int")
    for name, per_tier, total in counts:
        players = F.coalesce(f"{name}_players", F.lit(0)).cast("bigint")
        out = (
            out.join(per_tier, "tier", "left")
            .crossJoin(F.broadcast(total))  # one row
            .withColumn(f"{name}_players", players)
            .withColumn(f"{name}_share", F.try_divide(players, F.col(f"{name}_all")))
        )
    return out.select(
        "tier",
        "valid_players",
        "test_players",
        "valid_share",
        "test_share",
        (F.col("test_share") - F.col("valid_share")).alias("share_change"),
        "valid_mean",
        "test_mean",
    )


def forecast_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts of the delivered window against those of the validation window, per price tier."""
    valid = actual_vs_predicted(spark, base_dir).select(F.col("predicted").alias("pay"))
    return drift_by_tier(valid, predict_spend(spark, base_dir).select("pay"))


def score_day(forecasts: DataFrame, payments: DataFrame) -> DataFrame:
    """Score ``forecasts(role_id, pay)`` against counted payment rows of the forecast day.

    A player without payments paid 0.  Players without a forecast and players
    whose refunds exceed their payments are counted apart; the errors and
    sums are over all others.
    """
    paid = payments.groupBy(F.col("role_id").cast("string").alias("payer")).agg(F.sum("pay").alias("paid"))
    rows = forecasts.join(paid, F.col("role_id").cast("string") == F.col("payer"), "left").select(
        F.col("pay").cast("double").alias("forecast"), F.coalesce("paid", F.lit(0)).cast("decimal(22,2)").alias("actual")
    )
    known = F.col("forecast").isNotNull()
    scored = known & (F.col("actual") >= 0)
    log_actual = F.when(scored, F.log1p(F.col("actual").cast("double")))
    error = log_actual - F.log1p("forecast")
    return rows.agg(
        F.count(F.when(scored, 1)).alias("scored"),
        F.count(F.when(known & (F.col("actual") < 0), 1)).alias("rejected"),
        F.count(F.when(~known, 1)).alias("unforecast"),
        F.sqrt(F.avg(error * error)).alias("rmsle"),
        F.sqrt(F.avg(log_actual * log_actual)).alias("zero_rmsle"),
        F.coalesce(F.sum(F.when(scored, F.col("actual"))), F.lit(0)).cast("decimal(22,2)").alias("actual_total"),
        F.coalesce(F.sum(F.when(scored, F.col("forecast"))), F.lit(0.0)).alias("forecast_total"),
    )


def score_forecast_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivered forecast against what players paid on the day after the week."""
    day = FORECAST_WEEK.end_exclusive
    return score_day(forecast_spend(spark, base_dir), read_week_rows(spark, base_dir, "payment_log", Week(day, day)))


def panel_corrections(early: DataFrame, full: DataFrame) -> DataFrame:
    """Panel values that differ between two panels of the same players and days.

    Null differs from every number.  Means count as equal within a relative
    1e-9, since their sums may be added in another order.
    """

    def change(name: str):
        before, after = F.col(f"before.{name}"), F.col(f"after.{name}")
        differs = ~before.eqNullSafe(after)
        if name.endswith("_mean"):
            close = F.abs(before - after) <= 1e-9 * F.greatest(F.abs(before), F.abs(after))
            differs = differs & ~F.coalesce(close, F.lit(False))
        value = F.struct(
            F.lit(name).alias("feature"), before.cast("double").alias("value_before"), after.cast("double").alias("value_after")
        )
        return F.when(differs, value)

    old = early.select("role_id", "day", F.struct(*PANEL_FEATURES).alias("before"))
    new = full.select("role_id", "day", F.struct(*PANEL_FEATURES).alias("after"))
    changes = F.array_compact(F.array(*[change(name) for name in PANEL_FEATURES]))
    return old.join(new, ["role_id", "day"]).select("role_id", "day", F.inline(changes))


def late_feature_corrections(spark: SparkSession, base_dir: str, as_of: _dt.date = FORECAST_WEEK.end_exclusive) -> DataFrame:
    """Daily panel values changed by log rows that were loaded at or after ``as_of``."""
    roster, logs = read_table(spark, base_dir, "role_roster"), read_logs(spark, base_dir)
    early = {name: week_rows(log.where(F.col("mtime") < ts_literal(as_of))) for name, log in logs.items()}
    full = {name: week_rows(log) for name, log in logs.items()}
    return panel_corrections(daily_panel(roster, early), daily_panel(roster, full))
