"""Data-preparation jobs: cleaned logs, day keys, feature blocks and the panel.

Every job takes a Spark session and the folder holding the raw tables, and
returns a DataFrame.  Jobs that must persist a table write it once under a
fresh folder inside the shared work folder and return the table read back.
Each job is followed by DuckDB SQL that states the same result over the raw
tables, used by the tests as an independent oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.config import ACTIVITY_LOGS, FORECAST_WEEK, PRICE_TIERS
from spendcast.functions.columns import (
    day_of_month,
    legacy_day_text,
    log_target,
    row_delta,
    snap_to_tier,
)
from spendcast.functions.columns import event_day as event_day_col
from spendcast.operators import features as feat
from spendcast.operators.cleaning import (
    counted_rows,
    dedupe_roster,
    event_days_all_logs,
    read_counted,
    read_back,
    read_week_rows,
    week_rows,
    unkeyable_rows,
    write_partitioned_by_day,
)
from spendcast.operators.windows import pay_history
from spendcast.session import new_run_dir
from spendcast.sources.schemas import SCHEMAS
from spendcast.sources.tables import read_logs, read_table

WEEK = FORECAST_WEEK


# --------------------------------------------------------------------------
# Cleaned logs
# --------------------------------------------------------------------------


def clean_log(spark: SparkSession, base_dir: str, name: str, out_dir: str | None = None) -> DataFrame:
    """Counted rows of one log in the forecast week, written once partitioned by day."""
    rows = read_week_rows(spark, base_dir, name, WEEK)
    path = out_dir or new_run_dir(spark, f"clean_{name}")
    write_partitioned_by_day(rows, path)
    return read_back(rows, path)


def clean_consume_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned currency-use rows of the week with their event day."""
    return clean_log(spark, base_dir, "consume_log")


def clean_evolve_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned upgrade rows of the week with their event day."""
    return clean_log(spark, base_dir, "evolve_log")


def clean_dungeon_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned dungeon-run rows of the week with their event day."""
    return clean_log(spark, base_dir, "dungeon_log")


def clean_mission_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned mission rows of the week with their event day."""
    return clean_log(spark, base_dir, "mission_log")


def clean_session_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned login-session rows of the week with their event day."""
    return clean_log(spark, base_dir, "session_log")


def clean_payment_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned payment rows of the week; refunds, extremes and null amounts stay."""
    return clean_log(spark, base_dir, "payment_log")


def _clean_sql(name: str) -> str:
    cols = ", ".join(f.name for f in SCHEMAS[name].fields)
    return (
        f"SELECT DISTINCT {cols}, CAST(dt AS DATE) AS day FROM {name} "
        "WHERE role_id IS NOT NULL AND dt IS NOT NULL "
        "AND dt >= TIMESTAMP '2025-03-02 00:00:00' AND dt < TIMESTAMP '2025-03-09 00:00:00'"
    )


CLEAN_CONSUME_LOG_SQL = _clean_sql("consume_log")
CLEAN_EVOLVE_LOG_SQL = _clean_sql("evolve_log")
CLEAN_DUNGEON_LOG_SQL = _clean_sql("dungeon_log")
CLEAN_MISSION_LOG_SQL = _clean_sql("mission_log")
CLEAN_SESSION_LOG_SQL = _clean_sql("session_log")
CLEAN_PAYMENT_LOG_SQL = _clean_sql("payment_log")


def clean_roster(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per player with the earliest known creation time, written once."""
    path = out_dir or new_run_dir(spark, "clean_roster")
    roster = dedupe_roster(read_table(spark, base_dir, "role_roster"))
    roster.write.mode("errorifexists").parquet(path)
    return read_back(roster, path)


CLEAN_ROSTER_SQL = "SELECT role_id, MIN(create_time) AS create_time FROM role_roster GROUP BY role_id"


def ingest_game_logs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the six logs, drop copies, quarantine unkeyable rows, write both; count outcomes.

    ``<out>/cleaned/<log>`` is the cleaned table and ``<out>/quarantine/<log>``
    has the rows without a player or a time.  Counts come from the metadata of
    the written and the raw files.
    """
    root = out_dir or new_run_dir(spark, "ingest_game_logs")
    rows = []
    for name in ACTIVITY_LOGS:
        raw = read_table(spark, base_dir, name)
        parts = {f"{root}/cleaned/{name}": counted_rows(raw), f"{root}/quarantine/{name}": unkeyable_rows(raw)}
        for path, part in parts.items():
            part.write.mode("errorifexists").parquet(path)
        kept, quarantined = (read_back(part, path).count() for path, part in parts.items())
        rows += [
            (name, "kept", kept),
            (name, "duplicate", raw.count() - kept - quarantined),
            (name, "quarantined", quarantined),
        ]
    return spark.createDataFrame(rows, "log string, outcome string, rows bigint")


INGEST_GAME_LOGS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS log, o.outcome, o.rows FROM (
        SELECT 'kept' AS outcome, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})
            WHERE role_id IS NOT NULL AND dt IS NOT NULL) AS rows
        UNION ALL SELECT 'quarantined', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})
            WHERE role_id IS NULL OR dt IS NULL)
        UNION ALL SELECT 'duplicate', (SELECT COUNT(*) FROM {name}) - (SELECT COUNT(DISTINCT seq) FROM {name})
    ) o"""
    for name in ACTIVITY_LOGS
)


# --------------------------------------------------------------------------
# Day keys, per-row deltas and tiers
# --------------------------------------------------------------------------


def _all_counted(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_days_all_logs(spark, base_dir, ACTIVITY_LOGS)


def event_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every counted row of the six logs with its calendar date and day of month."""
    return _all_counted(spark, base_dir).select(
        "log", "seq", "role_id", event_day_col("dt").alias("day"), day_of_month("dt").alias("day_of_month")
    )


def _union_sql(select: str, where: str = "role_id IS NOT NULL AND dt IS NOT NULL") -> str:
    return " UNION ALL ".join(
        f"SELECT DISTINCT '{name}' AS log, {select} FROM {name} WHERE {where}" for name in ACTIVITY_LOGS
    )


EVENT_DAY_SQL = _union_sql("seq, role_id, CAST(dt AS DATE) AS day, CAST(dayofmonth(dt) AS INTEGER) AS day_of_month")


def day_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy one-character day key (last digit of the day of month) beside the true date."""
    return _all_counted(spark, base_dir).select(
        "log", "seq", legacy_day_text("dt").alias("legacy_day"), F.to_date("dt").alias("day")
    )


DAY_FROM_TEXT_SQL = _union_sql(
    "seq, substr(strftime(dt, '%Y-%m-%d %H:%M:%S'), 10, 1) AS legacy_day, CAST(dt AS DATE) AS day"
)


def row_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels gained per upgrade, dungeon run time and session length, one row per event."""
    specs = [
        ("evolve_log", "n_level_up", "new_lv", "old_lv"),
        ("dungeon_log", "fb_used_time", "finish_time", "start_time"),
        ("session_log", "online_durations", "offline", "online"),
    ]
    frames = [
        read_counted(spark, base_dir, log).select(
            F.lit(log).alias("log"),
            "seq",
            "role_id",
            F.lit(measure).alias("measure"),
            row_delta(end, start).alias("value"),
        )
        for log, measure, end, start in specs
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


ROW_DELTAS_SQL = """
SELECT DISTINCT 'evolve_log' AS log, seq, role_id, 'n_level_up' AS measure, new_lv - old_lv AS value
FROM evolve_log WHERE role_id IS NOT NULL AND dt IS NOT NULL
UNION ALL
SELECT DISTINCT 'dungeon_log', seq, role_id, 'fb_used_time', finish_time - start_time
FROM dungeon_log WHERE role_id IS NOT NULL AND dt IS NOT NULL
UNION ALL
SELECT DISTINCT 'session_log', seq, role_id, 'online_durations', "offline" - online
FROM session_log WHERE role_id IS NOT NULL AND dt IS NOT NULL
"""


def tier_of_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every counted payment amount snapped to its nearest price tier."""
    return read_counted(spark, base_dir, "payment_log").select(
        "seq", "pay", snap_to_tier("pay", PRICE_TIERS).cast("int").alias("tier")
    )


TIER_OF_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT seq, pay FROM payment_log WHERE role_id IS NOT NULL AND dt IS NOT NULL),
t AS (SELECT unnest([6, 30, 68, 128, 198, 298, 648]) AS tier)
SELECT seq, pay, (SELECT tier FROM t ORDER BY abs(tier - p.pay), tier LIMIT 1) AS tier
FROM p WHERE pay IS NOT NULL
UNION ALL SELECT seq, pay, NULL FROM p WHERE pay IS NULL
"""


# --------------------------------------------------------------------------
# Populations and the spine
# --------------------------------------------------------------------------


def entity_day_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct roster player on each of the seven forecast days."""
    return feat.entity_day_spine(read_table(spark, base_dir, "role_roster"), WEEK)


ENTITY_DAY_SPINE_SQL = """
SELECT r.role_id, CAST(d AS DATE) AS day
FROM (SELECT DISTINCT role_id FROM role_roster) r,
     generate_series(DATE '2025-03-02', DATE '2025-03-08', INTERVAL 1 DAY) g(d)
"""


def payer_cohort_of(payments: DataFrame, cutoff=None) -> DataFrame:
    """Players with at least one counted payment row (before ``cutoff`` if given)."""
    rows = payments
    if cutoff is not None:
        rows = rows.where(F.col("dt") < F.lit(cutoff).cast("timestamp_ntz"))
    return rows.groupBy("role_id").agg(
        F.min("dt").alias("first_pay_time"), F.count(F.lit(1)).alias("pay_rows")
    )


def payer_cohort(spark: SparkSession, base_dir: str, cutoff=None) -> DataFrame:
    """Players who ever paid: the population of the baseline model."""
    return payer_cohort_of(read_counted(spark, base_dir, "payment_log"), cutoff)


PAYER_COHORT_SQL = """
SELECT role_id, MIN(dt) AS first_pay_time, COUNT(*) AS pay_rows
FROM (SELECT DISTINCT * FROM payment_log WHERE role_id IS NOT NULL AND dt IS NOT NULL)
GROUP BY role_id
"""


# --------------------------------------------------------------------------
# Feature blocks and the panel
# --------------------------------------------------------------------------


def _block(spark: SparkSession, base_dir: str, name: str, build) -> DataFrame:
    return build(read_week_rows(spark, base_dir, name, WEEK))


def currency_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily count and sum of each currency spent, per player."""
    return _block(spark, base_dir, "consume_log", feat.currency_features)


def upgrade_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily upgrade types, items, items consumed and levels gained, per player."""
    return _block(spark, base_dir, "evolve_log", feat.upgrade_features)


def dungeon_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily dungeon runs, run time, experience and outcome counts, per player."""
    return _block(spark, base_dir, "dungeon_log", feat.dungeon_features)


def mission_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily missions and distinct missions and types, per player."""
    return _block(spark, base_dir, "mission_log", feat.mission_features)


def session_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sessions, logout reasons, maps and time online, per player."""
    return _block(spark, base_dir, "session_log", feat.session_features)


def payment_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily pay total per player."""
    return _block(spark, base_dir, "payment_log", feat.payment_features)


def week_rows_by_log(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: week_rows(df, WEEK) for name, df in read_logs(spark, base_dir).items()}


def build_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dense daily panel as a lazy DataFrame."""
    return feat.daily_panel(read_table(spark, base_dir, "role_roster"), week_rows_by_log(spark, base_dir), WEEK)


def daily_panel(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dense daily panel, written once as a table keyed by (role_id, day).

    The table is hash-partitioned by player before the write, so readers that
    window over a player's days find them in one file group.
    """
    path = out_dir or new_run_dir(spark, "daily_panel")
    panel = build_panel(spark, base_dir)
    panel.repartition("role_id").sortWithinPartitions("role_id", "day").write.mode(
        "errorifexists"
    ).parquet(path)
    return spark.read.parquet(path)


_WEEK_WHERE = (
    "role_id IS NOT NULL AND dt IS NOT NULL "
    "AND dt >= TIMESTAMP '2025-03-02 00:00:00' AND dt < TIMESTAMP '2025-03-09 00:00:00'"
)


def _week_cte(name: str, alias: str) -> str:
    return f"{alias} AS (SELECT DISTINCT *, CAST(dt AS DATE) AS day FROM {name} WHERE {_WEEK_WHERE})"


CURRENCY_FEATURES_SQL = f"""
WITH {_week_cte('consume_log', 'c')}
SELECT role_id, day,
  COUNT(use_t1) AS use_t1_day_count, COALESCE(SUM(use_t1), 0) AS use_t1_day_sum,
  COUNT(use_t2) AS use_t2_day_count, COALESCE(SUM(use_t2), 0) AS use_t2_day_sum,
  COUNT(use_t3) AS use_t3_day_count, COALESCE(SUM(use_t3), 0) AS use_t3_day_sum,
  COUNT(use_t4) AS use_t4_day_count, COALESCE(SUM(use_t4), 0) AS use_t4_day_sum
FROM c GROUP BY role_id, day
"""

UPGRADE_FEATURES_SQL = f"""
WITH {_week_cte('evolve_log', 'e')}
SELECT role_id, day,
  COUNT(type) AS type_day_count, COUNT(DISTINCT type) AS type_day_nunique,
  COUNT(item_id) AS item_id_day_count, COUNT(DISTINCT item_id) AS item_id_day_nunique,
  COALESCE(SUM(num), 0) AS lv_consume_item_num_day_sum, AVG(num) AS lv_consume_item_num_day_mean,
  COALESCE(SUM(new_lv - old_lv), 0) AS n_level_up_day_sum, AVG(new_lv - old_lv) AS n_level_up_day_mean
FROM e GROUP BY role_id, day
"""

DUNGEON_FEATURES_SQL = f"""
WITH {_week_cte('dungeon_log', 'f')}
SELECT role_id, day,
  COUNT(fb_id) AS fb_id_day_count, COUNT(DISTINCT fb_id) AS fb_id_day_nunique,
  COUNT(fb_type) AS fb_type_day_count, COUNT(DISTINCT fb_type) AS fb_type_day_nunique,
  COALESCE(SUM(finish_time - start_time), 0) AS fb_used_time_day_sum,
  AVG(finish_time - start_time) AS fb_used_time_day_mean,
  COALESCE(SUM(exp), 0) AS exp_day_sum, AVG(exp) AS exp_day_mean,
  SUM(CASE WHEN fb_result = 0 THEN 1 END) AS fb_result0_count,
  SUM(CASE WHEN fb_result = 1 THEN 1 END) AS fb_result1_count,
  SUM(CASE WHEN fb_result = 2 THEN 1 END) AS fb_result2_count
FROM f GROUP BY role_id, day
"""

MISSION_FEATURES_SQL = f"""
WITH {_week_cte('mission_log', 'm')}
SELECT role_id, day,
  COUNT(mission_id) AS mission_id_day_count, COUNT(DISTINCT mission_id) AS mission_id_day_nunique,
  COUNT(mission_type) AS mission_type_day_count, COUNT(DISTINCT mission_type) AS mission_type_day_nunique
FROM m GROUP BY role_id, day
"""

SESSION_FEATURES_SQL = f"""
WITH {_week_cte('session_log', 's')}
SELECT role_id, day,
  COUNT(reason) AS reason_day_count, COUNT(DISTINCT reason) AS reason_day_nunique,
  COUNT(map_id) AS map_id_day_count, COUNT(DISTINCT map_id) AS map_id_day_nunique,
  AVG("offline" - online) AS online_durations_day_mean,
  COALESCE(SUM("offline" - online), 0) AS online_durations_day_sum
FROM s GROUP BY role_id, day
"""

PAYMENT_FEATURES_SQL = f"""
WITH {_week_cte('payment_log', 'p')}
SELECT role_id, day, COALESCE(SUM(pay), 0) AS pay_sum_day FROM p GROUP BY role_id, day
"""


DAILY_PANEL_SQL = f"""
WITH spine AS ({ENTITY_DAY_SPINE_SQL}),
cf AS ({CURRENCY_FEATURES_SQL}), uf AS ({UPGRADE_FEATURES_SQL}), df AS ({DUNGEON_FEATURES_SQL}),
mf AS ({MISSION_FEATURES_SQL}), sf AS ({SESSION_FEATURES_SQL}), pf AS ({PAYMENT_FEATURES_SQL})
SELECT spine.role_id, spine.day,
  cf.* EXCLUDE (role_id, day), uf.* EXCLUDE (role_id, day), df.* EXCLUDE (role_id, day),
  mf.* EXCLUDE (role_id, day), sf.* EXCLUDE (role_id, day),
  COALESCE(pf.pay_sum_day, 0) AS pay_sum_day
FROM spine
LEFT JOIN cf USING (role_id, day) LEFT JOIN uf USING (role_id, day) LEFT JOIN df USING (role_id, day)
LEFT JOIN mf USING (role_id, day) LEFT JOIN sf USING (role_id, day) LEFT JOIN pf USING (role_id, day)
"""


# --------------------------------------------------------------------------
# Labels and pay history
# --------------------------------------------------------------------------


def _roster_daily_pay(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    players = read_table(spark, base_dir, "role_roster").select("role_id").distinct()
    daily_pay = feat.payment_features(read_week_rows(spark, base_dir, "payment_log", WEEK))
    return players, daily_pay


def next_day_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-day pay (and its log) of each roster player for the train and valid anchors."""
    players, daily_pay = _roster_daily_pay(spark, base_dir)
    anchors = [WEEK.day(4), WEEK.day(5)]
    labels = [WEEK.day(5), WEEK.day(6)]
    hist = pay_history(players, daily_pay, labels, ["p0", "p1"])
    stacked = hist.select(
        "role_id",
        F.explode(
            F.array(
                F.struct(F.lit(anchors[0]).alias("anchor"), F.col("p0").cast("double").alias("pay")),
                F.struct(F.lit(anchors[1]).alias("anchor"), F.col("p1").cast("double").alias("pay")),
            )
        ).alias("x"),
    ).select("role_id", "x.anchor", "x.pay")
    return stacked.withColumn("pay_log", log_target("pay"))


NEXT_DAY_LABEL_SQL = f"""
WITH {_week_cte('payment_log', 'p')},
r AS (SELECT DISTINCT role_id FROM role_roster),
a AS (SELECT DATE '2025-03-06' AS anchor UNION ALL SELECT DATE '2025-03-07'),
s AS (SELECT r.role_id, a.anchor,
        CAST(COALESCE((SELECT SUM(pay) FROM p WHERE p.role_id = r.role_id AND p.day = a.anchor + 1), 0) AS DOUBLE) AS pay
      FROM r, a)
SELECT role_id, anchor, pay, CASE WHEN pay > -1 THEN ln(1 + pay) END AS pay_log FROM s
"""


def spend_history_next_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each roster player's pay on days 2..6 of March and on day 7, the next day."""
    players, daily_pay = _roster_daily_pay(spark, base_dir)
    days = [WEEK.day(i) for i in range(6)]
    names = [f"pay_day{i}" for i in range(5)] + ["pay_next"]
    return pay_history(players, daily_pay, days, names)


SPEND_HISTORY_NEXT_DAY_SQL = f"""
WITH {_week_cte('payment_log', 'p')},
r AS (SELECT DISTINCT role_id FROM role_roster),
d AS (SELECT role_id, day, SUM(pay) AS s FROM p GROUP BY role_id, day)
SELECT r.role_id,
  COALESCE(SUM(CASE WHEN d.day = DATE '2025-03-02' THEN s END), 0) AS pay_day0,
  COALESCE(SUM(CASE WHEN d.day = DATE '2025-03-03' THEN s END), 0) AS pay_day1,
  COALESCE(SUM(CASE WHEN d.day = DATE '2025-03-04' THEN s END), 0) AS pay_day2,
  COALESCE(SUM(CASE WHEN d.day = DATE '2025-03-05' THEN s END), 0) AS pay_day3,
  COALESCE(SUM(CASE WHEN d.day = DATE '2025-03-06' THEN s END), 0) AS pay_day4,
  COALESCE(SUM(CASE WHEN d.day = DATE '2025-03-07' THEN s END), 0) AS pay_next
FROM r LEFT JOIN d ON r.role_id = d.role_id GROUP BY r.role_id
"""
