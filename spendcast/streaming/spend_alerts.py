"""Live alerts on players whose spending of a day jumps above all their earlier days.

The stream keeps, per player, the pay read so far for each day and the days
already reported.  A batch's rows of a player are taken in ``seq`` order, so the
alerts do not depend on how the log is cut into batches.  They go to a Parquet
folder whose commit log makes every alert appear once, also after a restart.

State grows with the number of distinct ``seq`` values and of days per player.
The rows that one player adds in one batch meet in one task; bound them with
``max_files_per_trigger``.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spendcast.functions.columns import counted, event_day
from spendcast.session import ship_package

ALERTS = "role_id long, day date, seq long, day_total decimal(22,2), usual decimal(22,2)"
# Amounts are kept in cents.
STATE = "days array<date>, totals array<long>, reported array<date>"


def jumps(rows: list[tuple], totals: dict, reported: set, factor: float) -> Iterator[tuple]:
    """Read ``(seq, day, cents)`` rows in order, update the totals and yield ``(day, seq, total, usual)`` alerts."""
    for seq, day, cents in sorted(rows):
        totals[day] = totals.get(day, 0) + cents
        if day in reported:
            continue
        usual = max((total for other, total in totals.items() if other < day), default=0)
        if usual > 0 and totals[day] > factor * usual:
            reported.add(day)
            yield day, seq, totals[day], usual


def spend_jumps(stream: DataFrame, factor: float = 3) -> DataFrame:
    """Alerts of a payment stream: the first row of a player and day that lifts its total above ``factor`` times any earlier day."""

    ship_package(stream.sparkSession)

    def watch(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        days, sums, done = state.get if state.exists else ([], [], [])
        totals, reported = dict(zip(days, sums)), set(done)
        rows = [row for chunk in chunks for row in zip(chunk["seq"].tolist(), chunk["day"].tolist(), chunk["cents"].tolist())]
        found = list(jumps(rows, totals, reported, factor))
        state.update((list(totals), list(totals.values()), sorted(reported)))
        if found:
            amounts = [(day, seq, Decimal(total).scaleb(-2), Decimal(usual).scaleb(-2)) for day, seq, total, usual in found]
            alerts = pd.DataFrame(amounts, columns=["day", "seq", "day_total", "usual"])
            alerts.insert(0, "role_id", key[0])
            yield alerts

    rows = (
        stream.where(counted() & F.col("pay").isNotNull())
        .dropDuplicates(["seq"])
        .select("role_id", "seq", event_day("dt").alias("day"), (F.col("pay") * 100).cast("long").alias("cents"))
    )
    return rows.groupBy("role_id").applyInPandasWithState(watch, ALERTS, STATE, "append", GroupStateTimeout.NoTimeout)


def run_alerts(alerts: DataFrame, alert_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process everything available now and return all alerts raised so far; a rerun resumes from the checkpoint."""
    query = (
        alerts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", alert_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return alerts.sparkSession.read.schema(alerts.schema).parquet(alert_dir)
