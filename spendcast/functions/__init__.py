"""Column expressions: event days, legacy day keys, deltas, targets and tiers."""

from spendcast.functions.columns import (
    clip_lower,
    counted,
    day_of_month,
    event_day,
    inverse_log_target,
    legacy_day_text,
    log_target,
    row_delta,
    snap_to_tier,
    ts_literal,
)

__all__ = [
    "clip_lower",
    "counted",
    "day_of_month",
    "event_day",
    "inverse_log_target",
    "legacy_day_text",
    "log_target",
    "row_delta",
    "snap_to_tier",
    "ts_literal",
]
