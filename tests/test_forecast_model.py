"""Laws of the forecast model chain at sf0.01 and on a planted signal."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.models import boosting
from spendcast.models.boosting import BoostingSettings
from spendcast.models.trees import histograms
from spendcast.plans import forecast_jobs as fj


@pytest.fixture(scope="module")
def assembled(spark, sf001):
    return fj.assemble_features(spark, sf001)


def test_assembled_rows_and_sentinels(spark, sf001, assembled):
    rows = assembled.collect()
    n_players = spark.read.parquet(f"{sf001}/role_roster.parquet").select("role_id").distinct().count()
    assert len(rows) == 3 * n_players
    assert all(len(r["features"]) == 190 for r in rows)
    train = [r for r in rows if r["split"] == "train"]
    st = fj._assembled(spark, sf001)
    splits = spark.read.parquet(f"{st.root}/windows").where("split = 'train'")
    mins = splits.agg(*[F.min(F.col(c).cast("double")).alias(c) for c in st.names]).first()
    for i, c in enumerate(st.names):
        if mins[c] is not None:
            assert st.sentinels[i] < mins[c]
    assert {r["split"] for r in rows} == {"train", "valid", "test"}
    # The windows are stored once, not again as vectors.
    assert not os.path.exists(f"{st.root}/assembled")
    assert all(r["pay_log"] is None for r in rows if r["split"] == "test")
    assert train


def test_validation_beats_mean(spark, sf001):
    valid = fj.fit_boosted_trees(spark, sf001).where("pay_log IS NOT NULL").collect()
    train_mean = fj.assemble_features(spark, sf001).where("split = 'train'").agg(F.avg("pay_log")).first()[0]
    rmse = math.sqrt(sum((r["prediction"] - r["pay_log"]) ** 2 for r in valid) / len(valid))
    base = math.sqrt(sum((train_mean - r["pay_log"]) ** 2 for r in valid) / len(valid))
    assert rmse < base


def test_curve_and_stopping_agree(spark, sf001):
    curve = fj.learning_curve(spark, sf001).orderBy("round").collect()
    assert [r["round"] for r in curve] == list(range(1, len(curve) + 1))
    assert all(r["train_rmse"] >= 0 and r["valid_rmse"] >= 0 for r in curve)
    stop = fj.early_stopping(spark, sf001).first()
    assert stop["best_valid_rmse"] == min(r["valid_rmse"] for r in curve[: stop["stopped_round"]])
    assert all(r["valid_rmse"] >= stop["best_valid_rmse"] for r in curve[stop["best_round"]: stop["stopped_round"]])


def test_forecasts_non_negative_and_roundtrip(spark, sf001):
    pay = fj.predict_spend(spark, sf001).collect()
    assert pay and all(r["pay"] is not None and r["pay"] >= 0 for r in pay)
    rt = fj.model_roundtrip(spark, sf001).collect()
    assert all(r["pay_before"] == r["pay_after"] for r in rt)
    stats = {r["statistic"]: r["value"] for r in fj.describe_forecast(spark, sf001).collect()}
    assert stats["min"] >= 0 and stats["count"] == len(pay)


def test_importance_laws(spark, sf001):
    imp = fj.feature_importance(spark, sf001).collect()
    assert len(imp) == 190
    assert all(r["total_gain"] >= 0 for r in imp)
    assert all(r["total_gain"] == 0 for r in imp if r["split_count"] == 0)
    top = fj.top_features(spark, sf001).collect()
    assert [r["rank"] for r in top] == list(range(1, 31))
    keys = [(-r["split_count"], r["feature"]) for r in top]
    assert keys == sorted(keys)


def test_early_stop_scan_on_fixed_curve():
    curve = [5.0, 4.0, 4.0, 3.0] + [3.5] * 150
    stop = boosting.early_stop(curve, 100)
    assert (stop.best_round, stop.best_valid_rmse, stop.stopped_round) == (4, 3.0, 104)
    short = boosting.early_stop([3.0, 2.0, 2.5], 100)
    assert (short.best_round, short.stopped_round) == (2, 3)


def test_planted_signal_is_learned(spark):
    # Made-up rows for the test: the label is a step function of feature 0.
    rows = [(i, [float(i % 10), float((i * 7) % 13)], 3.0 if i % 10 >= 5 else 0.0) for i in range(200)]
    df = spark.createDataFrame(rows, "role_id long, features array<double>, label double")
    settings = BoostingSettings(learning_rate=0.3, max_rounds=15, feature_fraction=1.0)
    run = boosting.boost(df, settings, "label")
    pred = run.model.predict(df).collect()
    mse = sum((r["prediction"] - r["label"]) ** 2 for r in pred) / len(pred)
    assert mse < 0.1 * 2.25
    assert run.train_rmse == sorted(run.train_rmse, reverse=True)
    assert all(t.gain[t.feature == 0].sum() >= t.gain[t.feature == 1].sum() for t in run.model.trees)


def test_rare_values_keep_their_split_points(spark):
    # Made-up rows for the test: nine in ten pay nothing, the others each another amount.
    rows = [(i, [float(i * i) if i % 10 == 0 else 0.0, float(i % 7)]) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "role_id long, features array<double>")
    pay, few = boosting.split_candidates(df, "role_id", "features", BoostingSettings())
    assert few == [float(i) for i in range(7)]
    assert len(pay) == 32
    edges = boosting.bin_edges([pay, few])
    bins = [r["bins"] for r in df.select(boosting.bins_column("features", edges).alias("bins")).collect()]
    assert sum(b[0] > 0 for b in bins) == 300


def test_refit_has_the_best_round_count(spark):
    # Made-up rows for the test: a noisy step in feature 0, two windows.
    train = [(i, [float(i % 10), float((i * 3) % 7)], (1.0 if i % 10 >= 5 else 0.0) + (i % 3) * 0.1) for i in range(150)]
    valid = [(i, [float(i % 10), float((i * 5) % 7)], (1.0 if i % 10 >= 4 else 0.0) + (i % 4) * 0.1) for i in range(150)]
    schema = "role_id long, features array<double>, label double"
    tr = spark.createDataFrame(train, schema)
    va = spark.createDataFrame(valid, schema)
    settings = BoostingSettings(learning_rate=0.3, max_rounds=40, patience=5, feature_fraction=1.0, min_rows_per_leaf=5)
    run, refit = boosting.boost_with_refit(tr, va, settings, "label")
    assert refit.rounds == run.stop.best_round
    alone = boosting.boost(va, settings, "label", rounds=run.stop.best_round).model
    a = [r["prediction"] for r in refit.predict(va).collect()]
    b = [r["prediction"] for r in alone.predict(va).collect()]
    assert a == b


def test_dealt_rows_stay_in_memory_and_leave_nothing_behind(spark, monkeypatch):
    # Made-up rows for the test, too many for one task under these settings.
    rows = spark.range(4000).select(
        F.col("id").alias("role_id"),
        F.array(*[(F.xxhash64("id", F.lit(i)) % 1000).cast("double") for i in range(3)]).alias("features"),
    )
    rows = rows.withColumn("label", F.col("features")[0] + F.col("features")[1])
    removed, kept = [], spark.sparkContext._jsc.getPersistentRDDs().size()
    remove = boosting.remove_checkpoint
    monkeypatch.setattr(boosting, "remove_checkpoint", lambda part: (removed.append(part.getCheckpointFile()), remove(part)))
    few = BoostingSettings(max_rounds=7, rows_per_task=1000, store_every=3)
    valid = rows.where("role_id % 3 = 0")
    dealt = boosting.boost(rows, few, "label", valid=valid)
    alone = boosting.boost(rows, BoostingSettings(max_rounds=7), "label", valid=valid)
    assert (dealt.train_rmse, dealt.valid_rmse) == (alone.train_rmse, alone.valid_rmse)
    for limit in (1000, 100_000):
        bare = boosting.boost(rows, BoostingSettings(max_rounds=2, rows_per_task=limit), "label", keep_trees=False)
        assert bare.model.rounds == 0 and len(bare.train_rmse) == 2
    assert [t.value.tolist() for t in dealt.model.trees] == [t.value.tolist() for t in alone.model.trees]
    # The rows of both frames are kept at the start and after rounds 3 and 6, and nothing stays behind.
    assert len(removed) == 2 * 3 + 1 and all(removed)
    assert not any(os.path.exists(folder.removeprefix("file:")) for folder in removed)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_a_level_of_a_dealt_tree_is_one_stage(spark):
    # Made-up rows for the test, too many for one task under these settings.
    rows = spark.range(4000).select(
        F.col("id").alias("role_id"),
        F.array(*[(F.xxhash64("id", F.lit(i)) % 1000).cast("double") for i in range(3)]).alias("features"),
    )
    rows = rows.withColumn("label", F.col("features")[0])
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()

    def stages(rounds):
        context.setJobGroup(f"dealt-{rounds}", "")
        try:
            boosting.boost(rows, BoostingSettings(max_rounds=rounds, rows_per_task=1000), "label")
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        return sum(len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(f"dealt-{rounds}"))

    # Two more rounds: five levels of each. The errors of up to ten rounds are one stage.
    assert stages(3) - stages(1) == 2 * 5


def test_a_dealt_refit_grows_only_the_chosen_rounds(spark, monkeypatch):
    # Made-up rows for the test, too many for one task under the first settings.
    rows = spark.range(3000).select(
        F.col("id").alias("role_id"),
        F.array(*[(F.xxhash64("id", F.lit(i)) % 100).cast("double") for i in range(3)]).alias("features"),
    )
    rows = rows.withColumn("label", F.col("features")[0] + F.xxhash64("role_id", F.lit("noise")) % 200)
    train, valid = rows.where("role_id % 2 = 0"), rows.where("role_id % 2 = 1")
    grown, add = [], boosting.RowsOnCluster.add
    monkeypatch.setattr(boosting.RowsOnCluster, "add", lambda own, tree: (grown.append(own.plan.frames), add(own, tree))[1])
    settings = BoostingSettings(learning_rate=0.5, max_rounds=40, patience=3, rows_per_task=1000, store_every=2)
    run, refit = boosting.boost_with_refit(train, valid, settings, "label")
    alone = BoostingSettings(learning_rate=0.5, max_rounds=40, patience=3)
    run_alone, refit_alone = boosting.boost_with_refit(train, valid, alone, "label")
    assert (run.stop, run.valid_rmse) == (run_alone.stop, run_alone.valid_rmse)
    assert [t.value.tolist() for t in refit.trees] == [t.value.tolist() for t in refit_alone.trees]
    assert grown.count(1) == refit.rounds == run.stop.best_round


@pytest.mark.parametrize("rows", [0, 50, 20_000])
def test_histograms_of_few_and_many_rows(rows):
    rng = np.random.default_rng(1)
    columns, residual = rng.integers(0, 32, (5, rows), dtype=np.uint8), rng.integers(-9, 9, rows).astype(float)
    slot, features = rng.integers(-1, 2, rows), np.array([0, 2, 4])
    sums, counts = histograms(columns, features, residual, slot, 2, 32)
    for at, feature in enumerate(features):
        for node in range(2):
            for value in range(32):
                here = (slot == node) & (columns[feature] == value)
                assert (sums[node, at, value], counts[node, at, value]) == (residual[here].sum(), here.sum())
