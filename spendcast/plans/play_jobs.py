"""Jobs on how people play: their sessions, and the upgrade items they use together."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.operators.cleaning import read_week_rows

# Logs whose rows are written at the moment something happens; session_log has logouts only.
PLAY_LOGS = ("consume_log", "evolve_log", "dungeon_log", "mission_log", "payment_log")
IDLE_MINUTES = 30


def play_sessions(spark: SparkSession, base_dir: str, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Play sessions of the week, rebuilt from what players did instead of from their logouts.

    A session ends when a player does nothing for more than ``idle_minutes``
    (1 at least).  Sessions that lack a logout, or have an impossible one, are found
    too.  Rows are first added up per player and minute, so that a scripted
    account has as many rows left to sort as the week has minutes.
    """
    if idle_minutes < 1:
        raise ValueError("idle_minutes must be at least 1")
    rows = reduce(
        DataFrame.unionByName,
        [
            read_week_rows(spark, base_dir, name).select(
                "role_id", "dt", (F.col("pay") if name == "payment_log" else F.lit(None).cast("decimal(12,2)")).alias("pay"),
                F.lit(int(name == "payment_log")).alias("is_payment"),
            )
            for name in PLAY_LOGS
        ],
    )
    minutes = rows.groupBy("role_id", F.date_trunc("minute", "dt").alias("minute")).agg(
        F.min("dt").alias("first"),
        F.max("dt").alias("last"),
        F.count(F.lit(1)).alias("actions"),
        F.sum("is_payment").alias("payments"),
        F.sum("pay").alias("paid"),
    )
    in_order = Window.partitionBy("role_id").orderBy("minute")
    idle = F.col("first") - F.lag("last").over(in_order)
    begins = F.coalesce(idle > F.make_dt_interval(mins=F.lit(idle_minutes)), F.lit(True)).cast("int")
    return (
        minutes.withColumn("begins", begins)
        .withColumn("session", F.sum("begins").over(in_order))
        .groupBy("role_id", "session")
        .agg(
            F.min("first").alias("started"),
            F.max("last").alias("ended"),
            F.sum("actions").alias("actions"),
            F.sum("payments").alias("payments"),
            F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(22,2)").alias("paid"),
        )
    )


PLAY_SESSIONS_SQL = """
WITH actions AS (
  SELECT role_id, dt, NULL AS pay, 0 AS is_payment FROM (SELECT DISTINCT * FROM consume_log)
  UNION ALL SELECT role_id, dt, NULL, 0 FROM (SELECT DISTINCT * FROM evolve_log)
  UNION ALL SELECT role_id, dt, NULL, 0 FROM (SELECT DISTINCT * FROM dungeon_log)
  UNION ALL SELECT role_id, dt, NULL, 0 FROM (SELECT DISTINCT * FROM mission_log)
  UNION ALL SELECT role_id, dt, pay, 1 FROM (SELECT DISTINCT * FROM payment_log)),
marked AS (
  SELECT *, CASE WHEN dt <= LAG(dt) OVER (PARTITION BY role_id ORDER BY dt) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM actions WHERE role_id IS NOT NULL AND dt >= TIMESTAMP '2025-03-02' AND dt < TIMESTAMP '2025-03-09'),
numbered AS (SELECT *, SUM(begins) OVER (PARTITION BY role_id ORDER BY dt) AS session FROM marked)
SELECT role_id, session, MIN(dt) AS started, MAX(dt) AS ended, COUNT(*) AS actions,
  SUM(is_payment) AS payments, COALESCE(SUM(pay), 0) AS paid
FROM numbered GROUP BY role_id, session
"""


def items_used_together(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Sets of upgrade items that players use on the same day, for bundles in the shop.

    A basket holds the distinct items of one player and day.  Returned is every set of
    two or more items found in at least ``min_share`` of all baskets, with the number of
    baskets and the lift: how many times more often the items meet than if they were
    used independently.
    """
    baskets = (
        read_week_rows(spark, base_dir, "evolve_log")
        .where("item_id IS NOT NULL")
        .groupBy("role_id", "day")
        .agg(F.collect_set("item_id").alias("items"))
    )
    sets = FPGrowth(itemsCol="items", minSupport=min_share).fit(baskets).freqItemsets
    sets = sets.select(F.monotonically_increasing_id().alias("id"), F.array_sort("items").alias("items"), F.col("freq").alias("baskets"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("baskets").alias("alone"))
    total = baskets.agg(F.count(F.lit(1)).alias("total"))
    return (
        sets.where(F.size("items") > 1)
        .withColumn("item", F.explode("items"))
        .join(single, "item")
        .join(F.broadcast(total))
        .groupBy("items", "baskets", "total")
        .agg(F.product(F.col("alone") / F.col("total")).alias("by_chance"))
        .select("items", "baskets", (F.col("baskets") / F.col("total")).alias("share"), (F.col("baskets") / F.col("total") / F.col("by_chance")).alias("lift"))
    )
