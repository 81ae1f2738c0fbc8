"""Model inputs: null encoding, scaling and seeded splits.

Fitted state (sentinels, means and deviations) is one value per feature, so
it is collected to the driver and inlined into the scoring expressions as
literal arrays.  No statistic is ever broadcast by joining a one-row table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.operators.ordering import with_position


def _literal_array(values: Sequence[float | None]) -> Column:
    return F.array(*[F.lit(v).cast("double") if v is not None else F.lit(None).cast("double") for v in values])


def array_width(df: DataFrame, col: str) -> int:
    return int(df.agg(F.max(F.size(col))).first()[0] or 0)


# ---------------------------------------------------------------- sentinels


def null_sentinels(train: DataFrame, columns: Sequence[str]) -> list[float]:
    """One value per feature strictly below every non-null training value.

    ``floor(min) - 1`` keeps the sentinel apart from real values and is
    exactly representable; a feature with no training value gets -1.
    """
    row = train.agg(*[F.min(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    out = []
    for i in range(len(columns)):
        m = row[f"m{i}"]
        out.append(-1.0 if m is None or math.isnan(m) else float(math.floor(m) - 1.0))
    return out


def array_sentinels(train: DataFrame, col: str, width: int) -> list[float]:
    """Sentinels for the elements of an array column."""
    row = train.agg(*[F.min(F.col(col)[i]).alias(f"m{i}") for i in range(width)]).first()
    out = []
    for i in range(width):
        m = row[f"m{i}"]
        out.append(-1.0 if m is None or math.isnan(m) else float(math.floor(m) - 1.0))
    return out


def assemble(df: DataFrame, columns: Sequence[str], sentinels: Sequence[float], out: str = "features") -> Column:
    """The feature columns as one ``array<double>``, nulls replaced by their sentinels."""
    return F.array(
        *[F.coalesce(F.col(c).cast("double"), F.lit(float(s))) for c, s in zip(columns, sentinels)]
    ).alias(out)


def fill_array_nulls(col: str, sentinels: Sequence[float]) -> Column:
    fill = _literal_array(sentinels)
    return F.transform(F.col(col), lambda x, i: F.coalesce(x, F.element_at(fill, i + 1)))


# ---------------------------------------------------------------- scaling


@dataclass(frozen=True)
class ScalerStats:
    means: list[float | None]
    deviations: list[float]


def fit_scaler(fit_rows: DataFrame, col: str, width: int) -> ScalerStats:
    """Mean and population deviation per position over non-null values; 0 becomes 1."""
    row = fit_rows.agg(
        *[F.avg(F.col(col)[i]).alias(f"a{i}") for i in range(width)],
        *[F.stddev_pop(F.col(col)[i]).alias(f"s{i}") for i in range(width)],
    ).first()
    means, devs = [], []
    for i in range(width):
        a, s = row[f"a{i}"], row[f"s{i}"]
        means.append(None if a is None else float(a))
        devs.append(1.0 if s is None or s == 0 or math.isnan(s) else float(s))
    return ScalerStats(means, devs)


def apply_scaler(col: str, stats: ScalerStats) -> Column:
    """``(x - mean) / deviation`` per position; null stays null."""
    means, devs = _literal_array(stats.means), _literal_array(stats.deviations)
    return F.transform(F.col(col), lambda x, i: (x - F.element_at(means, i + 1)) / F.element_at(devs, i + 1))


# ---------------------------------------------------------------- splits


def _ranked(rows: DataFrame, seed: int, key: str) -> DataFrame:
    """Rows in a fixed pseudo-random order: by a seeded hash of the key, then the key."""
    hashed = rows.select(key).withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    return with_position(hashed, ["_h", key]).drop("_h")


def holdout_split(rows: DataFrame, fraction: float = 0.2, seed: int = 126, key: str = "role_id") -> DataFrame:
    """Exactly ``ceil(fraction * n)`` rows are 'holdout', the rest 'train'.

    Membership depends only on the seed and the key, never on partitioning.
    """
    n = rows.count()
    k = math.ceil(fraction * n)
    ranked = _ranked(rows, seed, key)
    return ranked.select(
        key, F.when(F.col("position") <= k, F.lit("holdout")).otherwise(F.lit("train")).alias("split")
    )


def kfold_assign(rows: DataFrame, k: int = 5, seed: int = 126, key: str = "role_id") -> DataFrame:
    """Fold 0..k-1 per row; fold sizes differ by at most one."""
    ranked = _ranked(rows, seed, key)
    return ranked.select(key, ((F.col("position") - 1) % k).cast("int").alias("fold"))
