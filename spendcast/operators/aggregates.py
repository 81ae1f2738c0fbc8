"""Daily aggregate building blocks.

Each helper returns aggregate expressions for one ``groupBy(role_id, day)``.
Spark computes them with a partial aggregate before the shuffle, so a single
very active account is reduced to one row per partition before it moves.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ("role_id", "day")


def count_of(c: str, name: str | None = None) -> Column:
    """Number of non-null values."""
    return F.count(F.col(c)).alias(name or f"{c}_day_count")


def nunique_of(c: str, name: str | None = None) -> Column:
    """Exact number of distinct non-null values."""
    return F.count_distinct(F.col(c)).alias(name or f"{c}_day_nunique")


def sum_of(c: str, name: str | None = None, dtype: str = "bigint") -> Column:
    """Sum of non-null values; 0 when every value is null."""
    return F.coalesce(F.sum(F.col(c)), F.lit(0).cast(dtype)).cast(dtype).alias(name or f"{c}_day_sum")


def mean_of(c: str, name: str | None = None) -> Column:
    """Average of non-null values; null when every value is null."""
    return F.avg(F.col(c)).alias(name or f"{c}_day_mean")


def value_count(c: str, value: int, name: str) -> Column:
    """Rows with ``c == value``; null, not 0, when there are none."""
    return F.sum(F.when(F.col(c) == value, F.lit(1))).cast("bigint").alias(name)


def last_value(c: str, order: str = "seq", name: str | None = None) -> Column:
    """Value of ``c`` in the row with the highest ``order``, even if that value is null."""
    return F.max_by(F.col(c), F.col(order)).alias(name or c)


def seen_flag(c: str, value: int, name: str) -> Column:
    """1 if some row has ``c == value``, else 0."""
    return F.max(F.when(F.col(c) == value, F.lit(1)).otherwise(F.lit(0))).cast("int").alias(name)


def count_sum(cols: Iterable[str]) -> list[Column]:
    out: list[Column] = []
    for c in cols:
        out += [count_of(c), sum_of(c)]
    return out


def count_nunique(cols: Iterable[str]) -> list[Column]:
    out: list[Column] = []
    for c in cols:
        out += [count_of(c), nunique_of(c)]
    return out


def sum_mean(cols: Iterable[str]) -> list[Column]:
    out: list[Column] = []
    for c in cols:
        out += [sum_of(c), mean_of(c)]
    return out


def mean_sum(cols: Iterable[str]) -> list[Column]:
    out: list[Column] = []
    for c in cols:
        out += [mean_of(c), sum_of(c)]
    return out


def daily_aggregate(rows: DataFrame, aggs: list[Column], keys=KEY) -> DataFrame:
    """One row per key with at least one row; null keys never form a group."""
    filtered = rows
    for k in keys:
        filtered = filtered.where(F.col(k).isNotNull())
    return filtered.groupBy(*keys).agg(*aggs)
