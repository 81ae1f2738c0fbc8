"""Reports over the logs: spend, activity, late data, legacy keys and yardsticks.

Each job takes a Spark session and the folder of raw tables; most are
followed by DuckDB SQL stating the same result, used by the tests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.config import ACTIVITY_LOGS, FORECAST_WEEK, Week
from spendcast.functions.columns import counted, day_of_month
from spendcast.models.metrics import rmsle_table
from spendcast.operators import features as feat
from spendcast.operators.cleaning import counted_rows, dedupe_roster, read_week_rows, week_filter, with_day
from spendcast.operators.population import legacy_session_rows
from spendcast.operators.reports import describe, profile_columns, top_k
from spendcast.plans.data_jobs import build_panel
from spendcast.sources.tables import read_table

WEEK = FORECAST_WEEK

_WEEK_WHERE = (
    "role_id IS NOT NULL AND dt IS NOT NULL "
    "AND dt >= TIMESTAMP '2025-03-02 00:00:00' AND dt < TIMESTAMP '2025-03-09 00:00:00'"
)


def _week_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_week_rows(spark, base_dir, "payment_log", WEEK)


def _week_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each paying player's exact week total (0 when all amounts are null)."""
    return _week_payments(spark, base_dir).groupBy("role_id").agg(
        F.coalesce(F.sum("pay"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("week_total")
    )


def top_spenders(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The hundred players who paid most over the forecast week."""
    return top_k(_week_totals(spark, base_dir), "week_total", "role_id", k)


TOP_SPENDERS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payment_log WHERE {_WEEK_WHERE}),
t AS (SELECT role_id, COALESCE(SUM(pay), 0) AS week_total FROM p GROUP BY role_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY week_total DESC, role_id) AS INTEGER) AS rank, role_id, week_total
FROM t ORDER BY week_total DESC, role_id LIMIT 100
"""


def daily_spend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: paying players, paid rows, exact total and refunds."""
    return (
        _week_payments(spark, base_dir)
        .groupBy("day")
        .agg(
            F.count_distinct(F.when(F.col("pay").isNotNull(), F.col("role_id"))).alias("payers"),
            F.count("pay").alias("pay_rows"),
            F.sum("pay").cast("decimal(22,2)").alias("total_pay"),
            F.count(F.when(F.col("pay") < 0, F.lit(1))).alias("refund_rows"),
        )
    )


DAILY_SPEND_SUMMARY_SQL = f"""
WITH p AS (SELECT DISTINCT *, CAST(dt AS DATE) AS day FROM payment_log WHERE {_WEEK_WHERE})
SELECT day, COUNT(DISTINCT CASE WHEN pay IS NOT NULL THEN role_id END) AS payers,
  COUNT(pay) AS pay_rows, SUM(pay) AS total_pay, COUNT(CASE WHEN pay < 0 THEN 1 END) AS refund_rows
FROM p GROUP BY day
"""


def panel_feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled and missing counts, mean, min and max of each of the 38 panel features."""
    return profile_columns(build_panel(spark, base_dir), feat.PANEL_FEATURES)


def describe_weekly_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of each payer's total pay over the week."""
    totals = _week_totals(spark, base_dir).select("role_id", F.col("week_total").cast("double").alias("v"))
    return describe(totals, "v", "role_id")


DESCRIBE_WEEKLY_SPEND_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payment_log WHERE {_WEEK_WHERE}),
t AS (SELECT role_id, CAST(COALESCE(SUM(pay), 0) AS DOUBLE) AS v FROM p GROUP BY role_id)
SELECT 'count' AS statistic, CAST(COUNT(v) AS DOUBLE) AS value FROM t
UNION ALL SELECT 'mean', AVG(v) FROM t
UNION ALL SELECT 'std', STDDEV_SAMP(v) FROM t
UNION ALL SELECT 'min', MIN(v) FROM t
UNION ALL SELECT '25%', QUANTILE_CONT(v, 0.25) FROM t
UNION ALL SELECT '50%', QUANTILE_CONT(v, 0.5) FROM t
UNION ALL SELECT '75%', QUANTILE_CONT(v, 0.75) FROM t
UNION ALL SELECT 'max', MAX(v) FROM t
"""


def _week_rows_all_logs(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    frames = [
        read_week_rows(spark, base_dir, name, WEEK).select(F.lit(name).alias("log"), "seq", "role_id", "day", *extra)
        for name in ACTIVITY_LOGS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def daily_active_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct players and rows per log and day of the week."""
    return _week_rows_all_logs(spark, base_dir).groupBy("log", "day").agg(
        F.count_distinct("role_id").alias("players"), F.count(F.lit(1)).alias("rows")
    )


def _per_log_sql(select: str, group: str = "day") -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS log, {select} FROM (SELECT DISTINCT *, CAST(dt AS DATE) AS day FROM {name} "
        f"WHERE {_WEEK_WHERE}) GROUP BY {group}"
        for name in ACTIVITY_LOGS
    )


DAILY_ACTIVE_PLAYERS_SQL = _per_log_sql("day, COUNT(DISTINCT role_id) AS players, COUNT(*) AS rows")


def approx_daily_active_players(spark: SparkSession, base_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct players per log and day from mergeable HLL sketches.

    Each partition builds a small sketch per (log, day) and only sketches are
    shuffled.  The sketch counts exactly while it holds few players, and its
    standard error is below 1% beyond; repeated rows never change it, so they
    need not be removed.
    """
    frames = [
        with_day(read_table(spark, base_dir, name).where(week_filter(WEEK)).where(counted())).select(
            F.lit(name).alias("log"), "day", "role_id"
        )
        for name in ACTIVITY_LOGS
    ]
    return reduce(DataFrame.unionByName, frames).groupBy("log", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("role_id", lg_config_k)).cast("double").alias("players")
    )


def approx_spend_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of payers' daily totals per day (bounded-memory sketch)."""
    daily = _week_payments(spark, base_dir).groupBy("role_id", "day").agg(
        F.coalesce(F.sum("pay"), F.lit(0)).cast("double").alias("v")
    )
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    names = ["p25", "p50", "p75", "p90", "p99"]
    out = daily.groupBy("day").agg(F.percentile_approx("v", qs, accuracy).alias("q"))
    return out.select("day", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def late_arrival_report(spark: SparkSession, base_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Rows, late rows (loaded over an hour after the event) and the largest delay per log and day."""
    rows = _week_rows_all_logs(spark, base_dir, extra=("dt", "mtime"))
    delay = F.expr("timestampdiff(SECOND, dt, mtime)")
    late = F.col("mtime") > F.col("dt") + F.make_dt_interval(secs=F.lit(late_after_seconds))
    return rows.groupBy("log", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
    )


LATE_ARRIVAL_REPORT_SQL = _per_log_sql(
    "day, COUNT(*) AS rows, COUNT(CASE WHEN mtime > dt + INTERVAL 1 HOUR THEN 1 END) AS late_rows, "
    "MAX(CAST(floor(epoch_us(mtime - dt) / 1000000) AS BIGINT)) AS max_delay_seconds"
)


def out_of_window_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows dated outside the week that day-of-month keys would merge into it."""
    frames = []
    for name in ACTIVITY_LOGS:
        rows = counted_rows(read_table(spark, base_dir, name).where(~week_filter(WEEK)))
        dom = day_of_month("dt")
        frames.append(
            rows.select(
                F.lit(name).alias("log"),
                "seq",
                "role_id",
                "dt",
                dom.between(2, 8).alias("merges_final"),
                (dom % 10).between(2, 8).alias("merges_baseline"),
            ).where(F.col("merges_final") | F.col("merges_baseline"))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


OUT_OF_WINDOW_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT DISTINCT '{name}' AS log, seq, role_id, dt,
        dayofmonth(dt) BETWEEN 2 AND 8 AS merges_final,
        dayofmonth(dt) % 10 BETWEEN 2 AND 8 AS merges_baseline
      FROM {name} WHERE role_id IS NOT NULL AND dt IS NOT NULL
        AND NOT (dt >= TIMESTAMP '2025-03-02 00:00:00' AND dt < TIMESTAMP '2025-03-09 00:00:00'))
      WHERE merges_final OR merges_baseline"""
    for name in ACTIVITY_LOGS
)


def rmsle_naive_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSLE of predicting each roster player's last-day pay by the day before's."""
    players = read_table(spark, base_dir, "role_roster").select("role_id").distinct()
    pay = read_week_rows(spark, base_dir, "payment_log", Week(WEEK.day(5), WEEK.day(6)))
    daily = pay.groupBy("role_id").agg(
        F.sum(F.when(F.col("day") == F.lit(WEEK.day(6)), F.col("pay"))).alias("a"),
        F.sum(F.when(F.col("day") == F.lit(WEEK.day(5)), F.col("pay"))).alias("p"),
    )
    pairs = players.join(daily, "role_id", "left").select(
        F.coalesce(F.col("a").cast("double"), F.lit(0.0)).alias("actual"),
        F.coalesce(F.col("p").cast("double"), F.lit(0.0)).alias("predicted"),
    )
    return rmsle_table(pairs, "actual", "predicted")


RMSLE_NAIVE_FORECAST_SQL = f"""
WITH p AS (SELECT DISTINCT *, CAST(dt AS DATE) AS day FROM payment_log WHERE {_WEEK_WHERE}),
r AS (SELECT DISTINCT role_id FROM role_roster),
x AS (SELECT r.role_id,
        CAST(COALESCE((SELECT SUM(pay) FROM p WHERE p.role_id = r.role_id AND day = DATE '2025-03-08'), 0) AS DOUBLE) AS a,
        CAST(COALESCE((SELECT SUM(pay) FROM p WHERE p.role_id = r.role_id AND day = DATE '2025-03-07'), 0) AS DOUBLE) AS f
      FROM r)
SELECT COUNT(CASE WHEN a >= 0 AND f >= 0 THEN 1 END) AS scored,
       COUNT(CASE WHEN a < 0 OR f < 0 THEN 1 END) AS rejected,
       AVG(CASE WHEN a >= 0 AND f >= 0 THEN pow(ln(1 + a) - ln(1 + f), 2) END) AS msle,
       sqrt(AVG(CASE WHEN a >= 0 AND f >= 0 THEN pow(ln(1 + a) - ln(1 + f), 2) END)) AS rmsle
FROM x
"""


def align_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session rows with the mission-log date at the same row position (legacy behaviour)."""
    rows = legacy_session_rows(read_table(spark, base_dir, "session_log"), read_table(spark, base_dir, "mission_log"))
    return rows.select("seq", "role_id", "own_dt", "legacy_dt", "legacy_day")


ALIGN_BY_POSITION_SQL = """
WITH s AS (SELECT *, ROW_NUMBER() OVER (ORDER BY seq) AS pos FROM (SELECT DISTINCT * FROM session_log)),
m AS (SELECT dt, ROW_NUMBER() OVER (ORDER BY seq) AS pos FROM (SELECT DISTINCT * FROM mission_log))
SELECT s.seq, s.role_id, s.dt AS own_dt, m.dt AS legacy_dt, CAST(m.dt AS DATE) AS legacy_day
FROM s LEFT JOIN m ON s.pos = m.pos
"""


def legacy_session_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session features keyed by the legacy, position-copied day instead of the session's own."""
    rows = legacy_session_rows(read_table(spark, base_dir, "session_log"), read_table(spark, base_dir, "mission_log"))
    keyed = rows.where(F.col("legacy_day").between(F.lit(WEEK.start), F.lit(WEEK.end))).withColumn(
        "day", F.col("legacy_day")
    )
    return feat.session_features(keyed)


LEGACY_SESSION_FEATURES_SQL = f"""
WITH a AS ({ALIGN_BY_POSITION_SQL.replace('SELECT s.seq, s.role_id, s.dt AS own_dt,', 'SELECT s.seq, s.role_id, s.reason, s.map_id, s.online, s."offline", s.dt AS own_dt,')})
SELECT role_id, legacy_day AS day,
  COUNT(reason) AS reason_day_count, COUNT(DISTINCT reason) AS reason_day_nunique,
  COUNT(map_id) AS map_id_day_count, COUNT(DISTINCT map_id) AS map_id_day_nunique,
  AVG("offline" - online) AS online_durations_day_mean,
  COALESCE(SUM("offline" - online), 0) AS online_durations_day_sum
FROM a WHERE role_id IS NOT NULL AND legacy_day BETWEEN DATE '2025-03-02' AND DATE '2025-03-08'
GROUP BY role_id, legacy_day
"""


def heavy_accounts(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` players with the most counted rows in each log over the week, with their share.

    Scripted or very active accounts decide how a log must be partitioned and
    whether aggregations need salting; this report finds them.  Counts per
    player use partial aggregation; each log's top ``k`` comes from a bounded
    ``orderBy().limit()``, so no task ever holds all players of a log.
    """
    frames = []
    for name in ACTIVITY_LOGS:
        rows = read_week_rows(spark, base_dir, name, WEEK)
        per_player = rows.groupBy("role_id").agg(F.count(F.lit(1)).alias("rows"))
        # Adding up the players' counts reads the same shuffled rows again, not the log.
        total = per_player.groupBy(F.lit(name).alias("log")).agg(F.sum("rows").alias("log_rows"))
        top = top_k(per_player, "rows", "role_id", k, rank="rank").withColumn("log", F.lit(name))
        frames.append(
            top.join(total, "log").select(
                "log",
                "rank",
                "role_id",
                "rows",
                (F.col("rows") / F.col("log_rows")).alias("share"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


HEAVY_ACCOUNTS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
        SELECT '{name}' AS log,
          CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, role_id) AS INTEGER) AS rank,
          role_id, COUNT(*) AS rows,
          COUNT(*) / SUM(COUNT(*)) OVER () AS share
        FROM (SELECT DISTINCT * FROM {name} WHERE {_WEEK_WHERE}) GROUP BY role_id
      ) WHERE rank <= 10"""
    for name in ACTIVITY_LOGS
)


def approx_top_items(spark: SparkSession, base_dir: str, k: int = 20, max_items_tracked: int = 10000) -> DataFrame:
    """Most-used upgrade items per day from a mergeable frequent-items sketch.

    Each partition keeps a bounded sketch per day and only sketches are
    shuffled, so a skewed item column never concentrates rows in one task.
    Counts are exact while a day's distinct items fit in ``max_items_tracked``
    and carry an error bounded by a small multiple of rows / capacity beyond
    that.  Ranks follow the estimate, ties by item id.
    """
    rows = read_week_rows(spark, base_dir, "evolve_log", WEEK).where(F.col("item_id").isNotNull())
    sketch = rows.groupBy("day").agg(
        F.expr(f"approx_top_k(item_id, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    items = sketch.select("day", F.explode("top").alias("t")).select(
        "day", F.col("t.item").cast("bigint").alias("item_id"), F.col("t.count").cast("bigint").alias("est_rows")
    )
    w = Window.partitionBy("day").orderBy(F.col("est_rows").desc(), F.col("item_id").asc())
    return items.select("day", F.row_number().over(w).cast("int").alias("rank"), "item_id", "est_rows")


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active players, payers and spend per creation date of the players and day of the week.

    Players without a creation date form a cohort of their own.  Every cohort
    has a row for each day from its creation on, active or not.
    """
    roster = dedupe_roster(read_table(spark, base_dir, "role_roster")).select(
        "role_id", F.to_date("create_time").alias("created")
    )
    frames = [
        with_day(read_table(spark, base_dir, name).where(week_filter(WEEK)).where(counted())).select("role_id", "day")
        for name in ACTIVITY_LOGS
    ]
    active = reduce(DataFrame.unionByName, frames).distinct()
    paid = _week_payments(spark, base_dir).groupBy("role_id", "day").agg(F.sum("pay").alias("pay"))
    per_day = (
        active.join(paid, ["role_id", "day"], "left")
        .join(roster, "role_id")
        .groupBy(F.col("created").alias("cohort"), F.col("day").alias("active_day"))
        .agg(F.count(F.lit(1)).alias("active"), F.count("pay").alias("paying"), F.sum("pay").alias("paid"))
    )
    days = F.explode(F.array(*[F.lit(d) for d in WEEK.days]))
    cohorts = (
        roster.groupBy("created")
        .agg(F.count(F.lit(1)).alias("players"))
        .select("created", "players", days.alias("day"))
        .where(F.col("created").isNull() | (F.col("day") >= F.col("created")))
    )
    same = F.col("created").eqNullSafe(F.col("cohort")) & (F.col("day") == F.col("active_day"))
    active_players = F.coalesce("active", F.lit(0)).cast("bigint")
    return cohorts.join(per_day, same, "left").select(
        "created",
        "day",
        F.datediff("day", "created").alias("age_days"),
        "players",
        active_players.alias("active_players"),
        F.coalesce("paying", F.lit(0)).cast("bigint").alias("payers"),
        F.coalesce("paid", F.lit(0)).cast("decimal(22,2)").alias("pay_total"),
        (active_players / F.col("players")).alias("retention"),
    )


COHORT_RETENTION_SQL = f"""
WITH r AS (SELECT role_id, CAST(MIN(create_time) AS DATE) AS created FROM role_roster WHERE role_id IS NOT NULL GROUP BY role_id),
c AS (SELECT created, COUNT(*) AS players FROM r GROUP BY created),
d AS (SELECT CAST(g.d AS DATE) AS day FROM generate_series(DATE '2025-03-02', DATE '2025-03-08', INTERVAL 1 DAY) g(d)),
a AS ({" UNION ".join(f"SELECT role_id, CAST(dt AS DATE) AS day FROM {name} WHERE {_WEEK_WHERE}" for name in ACTIVITY_LOGS)}),
p AS (SELECT role_id, CAST(dt AS DATE) AS day, SUM(pay) AS pay FROM (SELECT DISTINCT * FROM payment_log WHERE {_WEEK_WHERE})
      GROUP BY role_id, CAST(dt AS DATE)),
x AS (SELECT r.created, a.day, COUNT(*) AS active, COUNT(p.pay) AS paying, SUM(p.pay) AS paid
      FROM a JOIN r ON a.role_id = r.role_id LEFT JOIN p ON p.role_id = a.role_id AND p.day = a.day GROUP BY r.created, a.day)
SELECT c.created, d.day, CAST(d.day - c.created AS INTEGER) AS age_days, c.players, COALESCE(x.active, 0) AS active_players,
  COALESCE(x.paying, 0) AS payers, COALESCE(x.paid, 0) AS pay_total, COALESCE(x.active, 0) / c.players AS retention
FROM c JOIN d ON c.created IS NULL OR d.day >= c.created
LEFT JOIN x ON x.created IS NOT DISTINCT FROM c.created AND x.day = d.day
"""


def daily_panel_skew_report(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` players with the most counted rows per log and day, beside the day's totals.

    Salting and partition counts of the daily features follow from these shares.
    """
    per_player = _week_rows_all_logs(spark, base_dir).groupBy("log", "day", "role_id").agg(F.count(F.lit(1)).alias("rows"))
    totals = per_player.groupBy("log", "day").agg(
        F.sum("rows").alias("day_rows"), F.count(F.lit(1)).alias("day_players")
    )
    # Spark keeps k rows per group and task before it moves any for this rank.
    heaviest = Window.partitionBy("log", "day").orderBy(F.col("rows").desc(), F.col("role_id"))
    top = per_player.withColumn("rank", F.row_number().over(heaviest)).where(F.col("rank") <= k)
    return top.join(totals, ["log", "day"]).select(
        "log", "day", "rank", "role_id", "rows", "day_rows", "day_players", (F.col("rows") / F.col("day_rows")).alias("share")
    )


DAILY_PANEL_SKEW_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
        SELECT '{name}' AS log, day,
          CAST(ROW_NUMBER() OVER (PARTITION BY day ORDER BY COUNT(*) DESC, role_id) AS INTEGER) AS rank, role_id, COUNT(*) AS rows,
          CAST(SUM(COUNT(*)) OVER (PARTITION BY day) AS BIGINT) AS day_rows, COUNT(*) OVER (PARTITION BY day) AS day_players,
          COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY day) AS share
        FROM (SELECT DISTINCT *, CAST(dt AS DATE) AS day FROM {name} WHERE {_WEEK_WHERE}) GROUP BY day, role_id
      ) WHERE rank <= 10"""
    for name in ACTIVITY_LOGS
)
