"""Forecast job: next-day pay of every player from five-day windows of daily features.

Pipeline: dense daily panel → train (days 2-6, label day 7), validation
(days 3-7, label day 8) and test (days 4-8) windows → nulls encoded by
per-feature sentinels → boosted trees on ``ln(1 + pay)`` with early stopping
on the validation window → refit on the validation window with the chosen
round count → forecasts for the test window → ``exp(p) - 1`` floored at 0 →
template order → CSV.

The stages are computed once per Spark application and state of the table
files: window rows are written as a table (which also cuts their lineage),
and models are saved with their sentinels.  Every query below reads the
stage it reports on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.config import ACTIVITY_LOGS
from spendcast.functions.columns import clip_lower, inverse_log_target
from spendcast.models import boosting
from spendcast.models.boosting import FORECAST_SETTINGS, BoostedTrees, BoostingRun, BoostingSettings
from spendcast.models.metrics import rmsle_table
from spendcast.models.prep import assemble, null_sentinels
from spendcast.operators.population import align_to_template
from spendcast.operators.reports import describe, top_k
from spendcast.operators.windows import temporal_splits, window_feature_names
from spendcast.plans.data_jobs import build_panel
from spendcast.session import new_run_dir
from spendcast.sources.submission import write_submission
from spendcast.sources.tables import read_table, table_versions


@dataclass
class ForecastState:
    root: str
    names: list[str]
    sentinels: list[float] = field(default_factory=list)
    assembled: DataFrame | None = None
    fitted: BoostingRun | None = None
    model: BoostedTrees | None = None
    model_path: str | None = None
    refit: BoostedTrees | None = None
    refit_path: str | None = None


_STATES: dict[tuple, ForecastState] = {}


def _key(spark: SparkSession, base_dir: str, settings: BoostingSettings) -> tuple:
    tables = ("role_roster", *ACTIVITY_LOGS)
    return (spark.sparkContext.applicationId, table_versions(spark, base_dir, tables), settings)


def _state(spark: SparkSession, base_dir: str, settings: BoostingSettings) -> ForecastState:
    key = _key(spark, base_dir, settings)
    if key not in _STATES:
        _STATES[key] = ForecastState(root=new_run_dir(spark, "forecast"), names=window_feature_names())
    return _STATES[key]


def _assembled(spark: SparkSession, base_dir: str, settings: BoostingSettings = FORECAST_SETTINGS) -> ForecastState:
    st = _state(spark, base_dir, settings)
    if st.assembled is not None:
        return st
    splits = temporal_splits(build_panel(spark, base_dir))
    splits.write.parquet(f"{st.root}/windows")
    splits = spark.read.parquet(f"{st.root}/windows")
    st.sentinels = null_sentinels(splits.where(F.col("split") == "train"), st.names)
    # Vectors are put together as they are read: stored, they would repeat every value of the windows.
    st.assembled = splits.select("role_id", "split", assemble(splits, st.names, st.sentinels), "pay_log")
    return st


def _rows(st: ForecastState, split: str, labelled: bool) -> DataFrame:
    rows = st.assembled.where(F.col("split") == split)
    if labelled:
        rows = rows.where(F.col("pay_log").isNotNull())
    return rows


def _save(spark: SparkSession, model: BoostedTrees, path: str, sentinels: list[float], names: list[str]) -> None:
    model.save(spark, path, {"features": names, "null_sentinels": sentinels})


def _fitted(spark: SparkSession, base_dir: str, settings: BoostingSettings = FORECAST_SETTINGS) -> ForecastState:
    st = _assembled(spark, base_dir, settings)
    if st.fitted is not None:
        return st
    st.fitted, st.refit = boosting.boost_with_refit(
        _rows(st, "train", True), _rows(st, "valid", True), settings, "pay_log"
    )
    st.model = st.fitted.best
    st.model_path = f"{st.root}/model"
    _save(spark, st.model, st.model_path, st.sentinels, st.names)
    return st


def _refitted(spark: SparkSession, base_dir: str, settings: BoostingSettings = FORECAST_SETTINGS) -> ForecastState:
    st = _fitted(spark, base_dir, settings)
    if st.refit_path is not None:
        return st
    st.refit_path = f"{st.root}/refit_model"
    _save(spark, st.refit, st.refit_path, st.sentinels, st.names)
    return st


def _pay(prediction: str = "prediction"):
    return clip_lower(inverse_log_target(prediction), 0.0)


# ------------------------------------------------------------------ queries


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window rows as 190-value feature arrays with per-feature null sentinels."""
    return _assembled(spark, base_dir).assembled


def fit_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-scale predictions of the early-stopped model on the validation window."""
    st = _fitted(spark, base_dir)
    return st.model.predict(_rows(st, "valid", False)).select(
        "role_id", "pay_log", F.col("prediction").cast("double").alias("prediction")
    )


def learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and validation RMSE (log scale) after each boosting round."""
    st = _fitted(spark, base_dir)
    rows = [
        (i + 1, float(t), float(v)) for i, (t, v) in enumerate(zip(st.fitted.train_rmse, st.fitted.valid_rmse))
    ]
    return spark.createDataFrame(rows, "round int, train_rmse double, valid_rmse double")


def early_stopping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best validation round, its error, and where the patience scan stopped."""
    stop = _fitted(spark, base_dir).fitted.stop
    return spark.createDataFrame(
        [(stop.best_round, stop.best_valid_rmse, stop.stopped_round)],
        "best_round int, best_valid_rmse double, stopped_round int",
    )


def refit_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample predictions of the model refitted on the validation window."""
    st = _refitted(spark, base_dir)
    return st.refit.predict(_rows(st, "valid", True)).select(
        "role_id", "pay_log", F.col("prediction").cast("double").alias("prediction")
    )


def predict_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast pay of every roster player for the day after the week, never negative."""
    st = _refitted(spark, base_dir)
    return st.refit.predict(_rows(st, "test", False)).select("role_id", _pay().alias("pay"))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split count and total squared-error reduction of each of the 190 features."""
    st = _fitted(spark, base_dir)
    nodes = boosting.node_table(spark, st.model_path)
    per_feature = nodes.groupBy("feature_index").agg(
        F.count(F.lit(1)).alias("split_count"),
        F.sum(F.col("gain") * F.col("rows")).alias("total_gain"),
    )
    names = spark.createDataFrame(list(enumerate(st.names)), "feature_index int, feature string")
    return names.join(per_feature, "feature_index", "left").select(
        "feature",
        F.coalesce("split_count", F.lit(0)).cast("bigint").alias("split_count"),
        F.coalesce("total_gain", F.lit(0.0)).cast("double").alias("total_gain"),
    )


def top_features(spark: SparkSession, base_dir: str, k: int = 30) -> DataFrame:
    """The thirty features the model splits on most, ties by name."""
    imp = feature_importance(spark, base_dir)
    return top_k(imp, "split_count", "feature", k).select("rank", "feature", "split_count", "total_gain")


def actual_vs_predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual day-8 pay against the model's forecast for every validation player."""
    return fit_boosted_trees(spark, base_dir).select(
        "role_id",
        inverse_log_target("pay_log").alias("actual"),
        _pay().alias("predicted"),
    )


def validation_rmsle(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSLE of the forecast on the validation window (negative actuals rejected)."""
    return rmsle_table(actual_vs_predicted(spark, base_dir), "actual", "predicted")


def describe_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of the final forecast amounts."""
    return describe(predict_spend(spark, base_dir), "pay", "role_id")


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts of the refitted model in memory and after a save and load."""
    st = _refitted(spark, base_dir)
    path = new_run_dir(spark, "model_roundtrip")
    st.refit.save(spark, path, {"features": st.names, "null_sentinels": st.sentinels})
    loaded, _ = BoostedTrees.load(spark, path)
    test = _rows(st, "test", False)
    before = st.refit.predict(test).select("role_id", _pay().alias("pay_before"))
    after = loaded.predict(test).select("role_id", _pay().alias("pay_after"))
    return before.join(after, "role_id")


def forecast_spend(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Forecast for every template player in template order, written as ``role_id,pay`` CSV."""
    template = read_table(spark, base_dir, "score_template")
    aligned = align_to_template(template, predict_spend(spark, base_dir))
    path = out_path or new_run_dir(spark, "forecast_spend")
    write_submission(aligned, path, order="seq")
    return aligned.select("role_id", "pay")
