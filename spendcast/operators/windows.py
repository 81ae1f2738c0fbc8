"""Sliding windows of days over the dense daily panel.

A window row holds ``width`` consecutive days of features for one player,
``{feature}_day0`` being the oldest day, and is labelled with the player's pay
on the day after.  All windows come out of one pass of ``lag``/``lead`` over
``Window.partitionBy(role_id).orderBy(day)``: the panel has exactly one row
per player and day, so positional lags are day lags, and each player's
partition holds only a week of rows whatever the player's activity.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.config import FORECAST_WEEK, Week
from spendcast.functions.columns import log_target
from spendcast.operators.features import PANEL_FEATURES

SPLITS = ("train", "valid", "test")


def default_anchors(week: Week = FORECAST_WEEK, width: int = 5) -> dict[str, _dt.date]:
    """Last day of each window: train ends two days before the week's end,
    validation one day before, and the test window ends on the last day."""
    last = week.end
    return {
        "train": last - _dt.timedelta(days=2),
        "valid": last - _dt.timedelta(days=1),
        "test": last,
    }


def window_feature_names(features: Sequence[str] = PANEL_FEATURES, width: int = 5) -> list[str]:
    """Names of the window columns: every feature of day 0, then of day 1, and so on."""
    return [f"{c}_day{i}" for i in range(width) for c in features]


def lag_features(
    panel: DataFrame,
    features: Sequence[str] = PANEL_FEATURES,
    width: int = 5,
    label: str = "pay_sum_day",
) -> DataFrame:
    """Add ``{c}_day{i}`` for the ``width`` days ending at each row, and next-day pay.

    Rows whose window would start before the panel have null early days; the
    caller keeps only anchors with full windows.
    """
    w = Window.partitionBy("role_id").orderBy("day")
    cols = [
        (F.col(c) if i == width - 1 else F.lag(c, width - 1 - i).over(w)).alias(f"{c}_day{i}")
        for i in range(width)
        for c in features
    ]
    nxt = F.lead(F.col(label), 1).over(w).cast("double").alias("pay")
    return panel.select("role_id", "day", *cols, nxt)


def temporal_splits(
    panel: DataFrame,
    anchors: dict[str, _dt.date] | None = None,
    features: Sequence[str] = PANEL_FEATURES,
    width: int = 5,
) -> DataFrame:
    """Train, validation and test window rows with labels on the log scale.

    The test window ends on the panel's last day, so its next-day pay is null.
    """
    anchors = anchors or default_anchors(width=width)
    split_of = None
    for name, day in anchors.items():
        cond = F.col("day") == F.lit(day)
        split_of = F.when(cond, F.lit(name)) if split_of is None else split_of.when(cond, F.lit(name))
    windows = lag_features(panel, features, width).where(F.col("day").isin(list(anchors.values())))
    names = window_feature_names(features, width)
    return windows.select(
        "role_id",
        split_of.alias("split"),
        F.col("day").alias("anchor"),
        *names,
        "pay",
        log_target("pay").alias("pay_log"),
    )


def pay_history(
    players: DataFrame,
    daily_pay: DataFrame,
    days: Sequence[_dt.date],
    names: Sequence[str],
    dtype: str = "decimal(22,2)",
) -> DataFrame:
    """One row per player with its pay total on each of ``days`` (0 when idle).

    ``daily_pay`` is keyed by ``(role_id, day)`` with ``pay_sum_day``; it is
    pivoted with one conditional sum per day, then joined to the players.
    """
    wide = daily_pay.where(F.col("day").isin(list(days))).groupBy("role_id").agg(
        *[
            F.sum(F.when(F.col("day") == F.lit(d), F.col("pay_sum_day"))).alias(n)
            for d, n in zip(days, names)
        ]
    )
    joined = players.join(wide, "role_id", "left")
    zero = F.lit(0).cast(dtype)
    return joined.select(
        "role_id", *[F.coalesce(F.col(n), zero).cast(dtype).alias(n) for n in names]
    )
