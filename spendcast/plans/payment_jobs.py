"""Jobs that look at single payments: what led to them, and when players first pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.config import FORECAST_WEEK, PRICE_TIERS
from spendcast.functions.columns import counted, epoch_seconds, event_day, snap_to_tier, ts_literal
from spendcast.operators.cleaning import dedupe_roster, read_counted, week_filter
from spendcast.operators.temporal import interval_at, latest_before
from spendcast.sources.tables import read_table


def payment_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every counted payment with the player's state just before it and the login session it fell in."""
    payments = read_counted(spark, base_dir, "payment_log").select("seq", "role_id", "dt", "pay")
    consume = read_counted(spark, base_dir, "consume_log")
    sessions = read_counted(spark, base_dir, "session_log")
    state = latest_before(payments, consume, "role_id", "dt", "seq", ["level", "remain_t1", "remain_t2"])
    timed = payments.withColumn("t", epoch_seconds("dt"))
    session = interval_at(timed, sessions, "role_id", "t", "online", "offline", "seq", ["map_id"])
    return (
        payments.join(state.withColumnRenamed("found", "state"), "seq", "left")
        .join(session.withColumnRenamed("found", "session"), "seq", "left")
        .select(
            "seq",
            "role_id",
            "dt",
            "pay",
            "state.level",
            "state.remain_t1",
            "state.remain_t2",
            F.timestamp_diff("SECOND", F.col("state.dt"), F.col("dt")).alias("balance_age_seconds"),
            F.col("session.seq").alias("session_seq"),
            "session.map_id",
        )
    )


PAYMENT_CONTEXT_SQL = """
WITH p AS (SELECT DISTINCT seq, role_id, dt, pay FROM payment_log WHERE role_id IS NOT NULL AND dt IS NOT NULL),
c AS (SELECT DISTINCT * FROM consume_log WHERE role_id IS NOT NULL AND dt IS NOT NULL),
s AS (SELECT DISTINCT * FROM session_log WHERE role_id IS NOT NULL AND dt IS NOT NULL),
state AS (
  SELECT p.seq, c.level, c.remain_t1, c.remain_t2, c.dt AS at,
         ROW_NUMBER() OVER (PARTITION BY p.seq ORDER BY c.dt DESC, c.seq DESC) AS n
  FROM p JOIN c ON c.role_id = p.role_id AND c.dt < p.dt),
session AS (
  SELECT p.seq, s.seq AS session_seq, s.map_id,
         ROW_NUMBER() OVER (PARTITION BY p.seq ORDER BY s.online DESC, s.seq DESC) AS n
  FROM p JOIN s ON s.role_id = p.role_id AND floor(epoch(p.dt)) BETWEEN s.online AND s.offline)
SELECT p.*, level, remain_t1, remain_t2, CAST(floor(epoch(p.dt - state.at)) AS BIGINT) AS balance_age_seconds, session_seq, map_id
FROM p LEFT JOIN state ON p.seq = state.seq AND state.n = 1 LEFT JOIN session ON p.seq = session.seq AND session.n = 1
"""


def spend_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments of the week by day, price tier and map, with the subtotals of every combination.

    The map is that of the login session a payment fell in, null outside of any.
    ``summed_over`` tells subtotals from rows with a null of their own: 4 stands for all days,
    2 for all tiers and 1 for all maps, added up.  Payments are added up per finest group before
    the subtotals are formed, so that the work does not multiply with the log.
    """
    payments = payment_context(spark, base_dir).where(week_filter(FORECAST_WEEK))
    finest = payments.groupBy(event_day("dt").alias("day"), snap_to_tier("pay").alias("tier"), "map_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("pay").alias("amount")
    )
    return finest.cube("day", "tier", "map_id").agg(
        F.grouping_id("day", "tier", "map_id").alias("summed_over"),
        F.sum("n").alias("payments"),
        F.sum("amount").cast("decimal(22,2)").alias("paid"),
    )


SPEND_CUBE_SQL = f"""
WITH context AS ({PAYMENT_CONTEXT_SQL}),
tiered AS (
  SELECT CAST(dt AS DATE) AS day, map_id, pay,
    CASE WHEN pay IS NOT NULL THEN list_sort([{", ".join(f"{{'d': abs({t} - pay), 't': {t}}}" for t in PRICE_TIERS)}])[1].t END AS tier
  FROM context WHERE dt >= TIMESTAMP '2025-03-02' AND dt < TIMESTAMP '2025-03-09')
SELECT day, tier, map_id, GROUPING(day, tier, map_id) AS summed_over, COUNT(*) AS payments, SUM(pay) AS paid
FROM tiered GROUP BY CUBE (day, tier, map_id)
"""


def first_payment_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of players who have paid by each age, while others are still being observed.

    The share is one minus the Kaplan-Meier estimate: players who have not
    paid count in the numbers at risk up to the last age they were seen at.
    """
    end = FORECAST_WEEK.end
    players = (
        dedupe_roster(read_table(spark, base_dir, "role_roster"))
        .where(F.col("create_time") < ts_literal(FORECAST_WEEK.end_exclusive))
        .select("role_id", F.to_date("create_time").alias("created"))
    )
    payments = read_table(spark, base_dir, "payment_archive").unionByName(read_table(spark, base_dir, "payment_log"))
    paid_days = (
        payments.where(counted() & (F.col("pay") > 0) & (F.col("dt") < ts_literal(FORECAST_WEEK.end_exclusive)))
        .select(F.col("role_id").alias("payer"), event_day("dt").alias("paid"))
        .distinct()
    )
    first = (
        players.join(paid_days, (F.col("role_id") == F.col("payer")) & (F.col("paid") >= F.col("created")), "left")
        .groupBy("role_id", "created")
        .agg(F.min("paid").alias("paid"))
    )
    observed = F.datediff(F.lit(end), "created")
    # Each player leaves the numbers at risk after one age: that of the first payment, or the last observed.
    leaving = first.groupBy(F.coalesce(F.datediff("paid", "created"), observed).alias("age_days")).agg(
        F.count(F.lit(1)).alias("leaving"), F.count("paid").alias("first_payers")
    )
    ages = players.agg(F.max(observed).alias("oldest")).select(F.explode(F.sequence(F.lit(0), "oldest")).alias("age_days"))
    # One row per day of age from here on.
    rest = Window.orderBy("age_days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.orderBy("age_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = ages.join(leaving, "age_days", "left").fillna(0, ["leaving", "first_payers"])
    counts = counts.withColumn("at_risk", F.sum("leaving").over(rest))
    stay = F.when(F.col("at_risk") > 0, 1 - F.col("first_payers") / F.col("at_risk")).otherwise(1.0)
    return counts.select("age_days", "at_risk", "first_payers", (1 - F.product(stay).over(so_far)).alias("paid_share"))


FIRST_PAYMENT_CURVE_SQL = """
WITH players AS (
  SELECT role_id, CAST(MIN(create_time) AS DATE) AS created FROM role_roster GROUP BY role_id
  HAVING CAST(MIN(create_time) AS DATE) <= DATE '2025-03-08'),
paid AS (SELECT role_id, CAST(dt AS DATE) AS day FROM (
    SELECT role_id, dt, pay FROM payment_archive UNION ALL SELECT role_id, dt, pay FROM payment_log)
  WHERE role_id IS NOT NULL AND dt IS NOT NULL AND pay > 0),
one AS (
  SELECT players.role_id, DATE '2025-03-08' - created AS seen, MIN(day) - created AS first_age
  FROM players LEFT JOIN paid ON paid.role_id = players.role_id AND day BETWEEN created AND DATE '2025-03-08'
  GROUP BY players.role_id, created),
ages AS (SELECT CAST(age AS INTEGER) AS age_days FROM (SELECT MAX(seen) AS oldest FROM one), generate_series(0, oldest) g(age)),
counts AS (
  SELECT age_days,
    (SELECT COUNT(*) FROM one WHERE seen >= age_days AND (first_age IS NULL OR first_age >= age_days)) AS at_risk,
    (SELECT COUNT(*) FROM one WHERE first_age = age_days) AS first_payers
  FROM ages)
SELECT age_days, at_risk, first_payers,
  1 - PRODUCT(CASE WHEN at_risk = 0 THEN 1 ELSE 1 - first_payers / at_risk END) OVER (ORDER BY age_days) AS paid_share
FROM counts
"""
