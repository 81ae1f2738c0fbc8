"""Column expressions used by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendcast.config import PRICE_TIERS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(day: _dt.date) -> Column:
    """Midnight of ``day`` as a zone-less timestamp literal (folds to a constant)."""
    return F.lit(day).cast("timestamp_ntz")


def event_day(ts: str | Column) -> Column:
    """Calendar date of a zone-less timestamp, with no time-zone shift."""
    return F.to_date(_col(ts))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds from 1970 to a zone-less timestamp, rounded down."""
    v = _col(ts)
    days = F.datediff(F.to_date(v), F.lit(_dt.date(1970, 1, 1))).cast("bigint")
    return days * 86400 + F.hour(v) * 3600 + F.minute(v) * 60 + F.second(v)


def day_of_month(ts: str | Column) -> Column:
    return F.dayofmonth(_col(ts)).cast("int")


def legacy_day_text(ts: str | Column) -> Column:
    """Tenth character of ``YYYY-MM-DD hh:mm:ss``: the last digit of the day of month.

    Older jobs keyed days this way, which merges the 2nd, 12th and 22nd and
    also days of other months.
    """
    return F.substring(F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss"), 10, 1)


def row_delta(end: str | Column, start: str | Column) -> Column:
    """``end - start``; negative differences are kept, null if either side is null."""
    return _col(end) - _col(start)


def log_target(value: str | Column) -> Column:
    """``ln(1 + x)``; null when ``x <= -1`` (a refund larger than one unit)."""
    v = _col(value).cast("double")
    return F.when(v > -1.0, F.log1p(v))


def inverse_log_target(value: str | Column) -> Column:
    """``exp(x) - 1``, the inverse of :func:`log_target`."""
    return F.expm1(_col(value).cast("double"))


def clip_lower(value: str | Column, floor: float = 0.0) -> Column:
    """Replace values below ``floor`` by ``floor``; null stays null."""
    v = _col(value)
    return F.when(v < floor, F.lit(floor)).otherwise(v)


def snap_to_tier(value: str | Column, tiers: Sequence[int] = PRICE_TIERS) -> Column:
    """Nearest price tier; on an exact tie the lower tier wins; null stays null.

    Pairs ``(|tier - x|, tier)`` compare by distance first and tier second,
    so the minimum pair is the nearest tier with ties broken downwards.
    Decimal amounts are compared exactly, in decimal arithmetic.
    """
    v = _col(value)
    tier_array = F.array(*[F.lit(int(t)) for t in sorted(tiers)])
    nearest = F.array_min(
        F.transform(
            tier_array,
            lambda t: F.struct(F.abs(t - v).alias("d"), t.alias("t")),
        )
    )
    return F.when(v.isNotNull(), nearest.getField("t"))


def counted(role_id: str = "role_id", ts: str = "dt") -> Column:
    """A log row counts when it names a player and a time."""
    return F.col(role_id).isNotNull() & F.col(ts).isNotNull()
