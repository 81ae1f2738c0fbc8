"""Error metrics computed as Spark aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rmsle_table(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Root mean squared log error, ``sqrt(mean((ln(1+y) - ln(1+p))^2))``, as one row.

    A row with a negative or null actual or predicted value has no logarithm;
    it is counted in ``rejected`` and left out of the mean instead of being
    skipped silently.
    """
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    ok = F.coalesce((a >= 0) & (p >= 0), F.lit(False))
    sq = F.when(ok, F.pow(F.log1p(a) - F.log1p(p), 2))
    out = df.agg(
        F.count(F.when(ok, F.lit(1))).alias("scored"),
        F.count(F.when(~ok, F.lit(1))).alias("rejected"),
        F.avg(sq).alias("msle"),
    )
    return out.select("scored", "rejected", "msle", F.sqrt("msle").alias("rmsle"))


def rmse(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Root mean squared error of ``prediction`` against ``label`` as one row."""
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    return df.agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def mse(df: DataFrame, label: str, prediction: str) -> DataFrame:
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    return df.agg(F.avg(err * err).alias("mse"), F.count(F.lit(1)).alias("rows"))
