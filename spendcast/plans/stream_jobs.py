"""Jobs that keep daily tables up to date as log rows arrive.

Each job runs its stream until every available file is processed and returns
the table it maintains.  Rerunning with the same folders resumes from the
checkpoint without loss or double counting.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendcast.config import FORECAST_WEEK
from spendcast.plans.data_jobs import CURRENCY_FEATURES_SQL, DAILY_PANEL_SQL
from spendcast.session import new_run_dir
from spendcast.sources.tables import read_logs, read_table, table_files
from spendcast.streaming import daily_tables as dt_
from spendcast.streaming import incremental_panel as ip
from spendcast.streaming.spend_alerts import run_alerts, spend_jumps

CURRENCY_FEATURE_COLUMNS = [f"{c}_day_{a}" for c in dt_.CURRENCY_COLUMNS for a in ("count", "sum")]


def stream_daily_spend(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the daily-spend stream over ``source_dir`` and return the current table."""
    stream = dt_.read_log_stream(spark, source_dir, "payment_log", file_glob, max_files_per_trigger)
    updates = dt_.daily_pay_updates(stream)
    dt_.run_to_end(updates, table_dir, checkpoint_dir)
    return dt_.read_latest(updates, table_dir).select("role_id", "day", "pay_total", "pay_rows")


def stream_currency_features(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the currency-feature stream over ``source_dir`` and return the current table."""
    stream = dt_.read_log_stream(spark, source_dir, "consume_log", file_glob, max_files_per_trigger)
    updates = dt_.currency_updates(stream, FORECAST_WEEK)
    dt_.run_to_end(updates, table_dir, checkpoint_dir)
    return dt_.read_latest(updates, table_dir).select("role_id", "day", *CURRENCY_FEATURE_COLUMNS)


def streaming_daily_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-player daily pay totals maintained from the payment log read as a stream."""
    root = new_run_dir(spark, "streaming_daily_spend")
    return stream_daily_spend(spark, table_files(base_dir, "payment_log"), f"{root}/table", f"{root}/checkpoint")


STREAMING_DAILY_SPEND_SQL = """
SELECT role_id, CAST(dt AS DATE) AS day, COALESCE(SUM(pay), 0) AS pay_total, COUNT(*) AS pay_rows
FROM (SELECT DISTINCT * FROM payment_log WHERE role_id IS NOT NULL AND dt IS NOT NULL)
GROUP BY role_id, CAST(dt AS DATE)
"""


def streaming_currency_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily currency features maintained from the consume log read as a stream."""
    root = new_run_dir(spark, "streaming_currency_features")
    return stream_currency_features(spark, table_files(base_dir, "consume_log"), f"{root}/table", f"{root}/checkpoint")


STREAMING_CURRENCY_FEATURES_SQL = CURRENCY_FEATURES_SQL


def incremental_daily_panel(
    spark: SparkSession, base_dir: str, table_dir: str | None = None, days: list[date] | None = None
) -> DataFrame:
    """The daily panel kept as a stored table; a rerun redoes only days with new rows, or the given ``days``."""
    table = table_dir or f"{new_run_dir(spark, 'incremental_daily_panel')}/panel"
    staged = ip.stage_week(read_logs(spark, base_dir), new_run_dir(spark, "incremental_daily_panel_stage"))
    ip.update_panel(spark, read_table(spark, base_dir, "role_roster"), staged, table, days=days)
    return ip.read_panel(spark, table)


INCREMENTAL_DAILY_PANEL_SQL = DAILY_PANEL_SQL


def stream_spend_alerts(
    spark: SparkSession, source_dir: str, alert_dir: str, checkpoint_dir: str, file_glob: str | None = None,
    max_files_per_trigger: int | None = None, factor: float = 3,
) -> DataFrame:
    """Run the alert stream over ``source_dir`` and return all alerts raised so far."""
    stream = dt_.read_log_stream(spark, source_dir, "payment_log", file_glob, max_files_per_trigger)
    return run_alerts(spend_jumps(stream, factor), alert_dir, checkpoint_dir)


def spend_jump_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players and days whose spending jumped above three times any earlier day, as the payment log was read."""
    root = new_run_dir(spark, "spend_jump_alerts")
    return stream_spend_alerts(spark, table_files(base_dir, "payment_log"), f"{root}/alerts", f"{root}/checkpoint")


SPEND_JUMP_ALERTS_SQL = """
WITH p AS (SELECT DISTINCT seq, role_id, CAST(dt AS DATE) AS day, pay FROM payment_log
           WHERE role_id IS NOT NULL AND dt IS NOT NULL AND pay IS NOT NULL),
now AS (SELECT seq, role_id, day, SUM(pay) OVER (PARTITION BY role_id, day ORDER BY seq) AS day_total FROM p),
earlier AS (SELECT now.seq, old.day, SUM(old.pay) AS total FROM now JOIN p AS old
            ON old.role_id = now.role_id AND old.day < now.day AND old.seq <= now.seq GROUP BY now.seq, old.day),
usual AS (SELECT seq, MAX(total) AS usual FROM earlier GROUP BY seq),
raised AS (SELECT role_id, day, seq, day_total, usual, ROW_NUMBER() OVER (PARTITION BY role_id, day ORDER BY seq) AS n
           FROM now JOIN usual USING (seq) WHERE usual > 0 AND day_total > 3 * usual)
SELECT role_id, day, seq, day_total, usual FROM raised WHERE n = 1
"""
