"""Calendar and constants shared by every job."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Week:
    """An inclusive range of calendar days that the daily features cover."""

    start: _dt.date
    end: _dt.date

    @property
    def days(self) -> list[_dt.date]:
        n = (self.end - self.start).days + 1
        return [self.start + _dt.timedelta(days=i) for i in range(n)]

    @property
    def end_exclusive(self) -> _dt.date:
        return self.end + _dt.timedelta(days=1)

    def day(self, offset: int) -> _dt.date:
        """The day ``offset`` days after the first day of the week."""
        return self.start + _dt.timedelta(days=offset)


# The logged week used for forecasting: days 2 to 8 of March 2025.
FORECAST_WEEK = Week(_dt.date(2025, 3, 2), _dt.date(2025, 3, 8))

# The weeks before it, whose logs are archived.
ARCHIVED_WEEKS = Week(_dt.date(2025, 2, 1), _dt.date(2025, 2, 28))

# Price points a top-up can take; predictions snap to the nearest one.
PRICE_TIERS = (6, 30, 68, 128, 198, 298, 648)

# The six activity logs, in the order their features appear in the panel.
ACTIVITY_LOGS = (
    "consume_log",
    "evolve_log",
    "dungeon_log",
    "mission_log",
    "session_log",
    "payment_log",
)
