"""Per-player daily feature blocks and the dense daily panel.

Each block is one ``groupBy(role_id, day).agg(...)`` over the counted rows of
one log.  The panel is the roster-by-day spine with the six blocks left-joined
on ``(role_id, day)``: an idle day keeps null features (only the pay total is
zero), while a day whose rows hold only nulls has count 0 and sum 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.config import FORECAST_WEEK, Week
from spendcast.functions.columns import row_delta
from spendcast.operators.aggregates import (
    count_nunique,
    count_sum,
    daily_aggregate,
    mean_sum,
    sum_mean,
    sum_of,
    value_count,
)
from spendcast.operators.cleaning import distinct_players

PAY_DTYPE = "decimal(22,2)"


def currency_features(consume: DataFrame) -> DataFrame:
    """Count and sum of each of the four currencies spent per player and day."""
    return daily_aggregate(consume, count_sum(["use_t1", "use_t2", "use_t3", "use_t4"]))


def upgrade_features(evolve: DataFrame) -> DataFrame:
    """Upgrade types and items used, items consumed and levels gained."""
    rows = evolve.select(
        "role_id",
        "day",
        "type",
        "item_id",
        F.col("num").alias("lv_consume_item_num"),
        row_delta("new_lv", "old_lv").alias("n_level_up"),
    )
    return daily_aggregate(
        rows,
        count_nunique(["type", "item_id"]) + sum_mean(["lv_consume_item_num", "n_level_up"]),
    )


def dungeon_features(dungeon: DataFrame) -> DataFrame:
    """Runs, dungeons, run time, experience and counts of each outcome."""
    rows = dungeon.select(
        "role_id",
        "day",
        "fb_id",
        "fb_type",
        "fb_result",
        "exp",
        row_delta("finish_time", "start_time").alias("fb_used_time"),
    )
    outcomes = [value_count("fb_result", v, f"fb_result{v}_count") for v in (0, 1, 2)]
    return daily_aggregate(
        rows,
        count_nunique(["fb_id", "fb_type"]) + sum_mean(["fb_used_time", "exp"]) + outcomes,
    )


def mission_features(mission: DataFrame) -> DataFrame:
    """Missions done, distinct missions and distinct mission types."""
    return daily_aggregate(mission, count_nunique(["mission_id", "mission_type"]))


def session_features(session: DataFrame) -> DataFrame:
    """Sessions, logout reasons, maps and time online (logout minus login)."""
    rows = session.select(
        "role_id",
        "day",
        "reason",
        "map_id",
        row_delta("offline", "online").alias("online_durations"),
    )
    return daily_aggregate(rows, count_nunique(["reason", "map_id"]) + mean_sum(["online_durations"]))


def payment_features(payment: DataFrame) -> DataFrame:
    """Exact daily pay total; refunds reduce it."""
    return daily_aggregate(payment, [sum_of("pay", "pay_sum_day", PAY_DTYPE)])


FEATURE_BUILDERS = (
    ("consume_log", currency_features),
    ("evolve_log", upgrade_features),
    ("dungeon_log", dungeon_features),
    ("mission_log", mission_features),
    ("session_log", session_features),
    ("payment_log", payment_features),
)

# The 38 panel features, in panel column order.
PANEL_FEATURES = [
    "use_t1_day_count", "use_t1_day_sum", "use_t2_day_count", "use_t2_day_sum",
    "use_t3_day_count", "use_t3_day_sum", "use_t4_day_count", "use_t4_day_sum",
    "type_day_count", "type_day_nunique", "item_id_day_count", "item_id_day_nunique",
    "lv_consume_item_num_day_sum", "lv_consume_item_num_day_mean",
    "n_level_up_day_sum", "n_level_up_day_mean",
    "fb_id_day_count", "fb_id_day_nunique", "fb_type_day_count", "fb_type_day_nunique",
    "fb_used_time_day_sum", "fb_used_time_day_mean", "exp_day_sum", "exp_day_mean",
    "fb_result0_count", "fb_result1_count", "fb_result2_count",
    "mission_id_day_count", "mission_id_day_nunique",
    "mission_type_day_count", "mission_type_day_nunique",
    "reason_day_count", "reason_day_nunique", "map_id_day_count", "map_id_day_nunique",
    "online_durations_day_mean", "online_durations_day_sum",
    "pay_sum_day",
]


def entity_day_spine(roster: DataFrame, week: Week = FORECAST_WEEK) -> DataFrame:
    """Every distinct roster player on every day of ``week`` (both ends included)."""
    days = F.sequence(F.lit(week.start), F.lit(week.end))
    return distinct_players(roster).select("role_id", F.explode(days).alias("day"))


def feature_blocks(week_rows: dict[str, DataFrame]) -> list[DataFrame]:
    return [build(week_rows[name]) for name, build in FEATURE_BUILDERS]


def attach_features(spine: DataFrame, blocks: list[DataFrame]) -> DataFrame:
    """Left-join each block on ``(role_id, day)``; players off the spine drop out."""
    out = spine
    for block in blocks:
        out = out.join(block, ["role_id", "day"], "left")
    return out


def daily_panel(roster: DataFrame, week_rows: dict[str, DataFrame], week: Week = FORECAST_WEEK) -> DataFrame:
    """Dense panel: seven rows per roster player with all 38 features.

    ``week_rows`` maps each log name to its counted rows of the week with a
    ``day`` column.  The blocks are never broadcast on purpose: they grow with
    the number of players.  Adaptive execution may still pick a broadcast at
    run time when a block turns out small.
    """
    panel = attach_features(entity_day_spine(roster, week), feature_blocks(week_rows))
    return panel.select(
        "role_id",
        "day",
        *[
            F.coalesce(F.col(c), F.lit(0).cast(PAY_DTYPE)).cast(PAY_DTYPE).alias(c)
            if c == "pay_sum_day"
            else F.col(c)
            for c in PANEL_FEATURES
        ],
    )
