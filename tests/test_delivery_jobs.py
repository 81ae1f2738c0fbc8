"""Drift, corrections and scores of delivered forecasts, and the forecast job itself."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendcast.config import PRICE_TIERS
from spendcast.plans import delivery_jobs as dl
from spendcast.plans import forecast_jobs as fj
from spendcast.plans.data_jobs import build_panel


def test_drift_on_hand_made_forecasts(spark):
    valid = spark.createDataFrame([(0.0,), (18.0,), (30.0,), (700.0,)], "pay double")
    test = spark.createDataFrame([(5.0,), (49.0,)], "pay double")
    got = {r["tier"]: r for r in dl.drift_by_tier(valid, test).collect()}
    assert set(got) == set(PRICE_TIERS)
    assert (got[6]["valid_players"], got[6]["test_players"], got[6]["valid_mean"], got[6]["test_mean"]) == (2, 1, 9.0, 5.0)
    assert (got[30]["valid_share"], got[30]["test_share"], got[30]["share_change"]) == (0.25, 0.5, 0.25)
    assert (got[68]["valid_players"], got[68]["valid_mean"]) == (0, None)
    empty = dl.drift_by_tier(valid, test.limit(0)).collect()
    assert len(empty) == 7 and all(r["test_share"] is None and r["test_players"] == 0 for r in empty)


def test_score_of_hand_made_forecasts(spark):
    forecasts = spark.createDataFrame([("1", 10.0), ("2", 0.0), ("3", None), ("4", 5.0)], "role_id string, pay double")
    paid = [(1, Decimal("3.50")), (1, Decimal("2.50")), (4, Decimal("-1.00")), (3, Decimal("9.00")), (2, None), (8, Decimal("7.00"))]
    row = dl.score_day(forecasts, spark.createDataFrame(paid, "role_id long, pay decimal(12,2)")).first()
    assert (row["scored"], row["rejected"], row["unforecast"]) == (2, 1, 1)
    assert row["rmsle"] == pytest.approx(math.sqrt((math.log(7) - math.log(11)) ** 2 / 2))
    assert row["zero_rmsle"] == pytest.approx(math.sqrt(math.log(7) ** 2 / 2))
    assert (row["actual_total"], row["forecast_total"]) == (Decimal("6.00"), 10.0)


def test_corrections_turn_the_early_panel_into_the_full_one(spark, odd_dir):
    changes = dl.late_feature_corrections(spark, odd_dir).collect()
    assert changes
    full = {(r["role_id"], r["day"]): r for r in build_panel(spark, odd_dir).collect()}
    for c in changes:
        after = full[c["role_id"], c["day"]][c["feature"]]
        assert c["value_after"] == (None if after is None else float(after)) != c["value_before"]
    assert dl.late_feature_corrections(spark, odd_dir, dt.date(2030, 1, 1)).isEmpty()


def test_forecast_rows_order_and_header(spark, sf001, tmp_path):
    got = fj.forecast_spend(spark, sf001, f"file://{tmp_path}/out").collect()
    template = spark.read.parquet(f"{sf001}/score_template.parquet").orderBy("seq").collect()
    roster = {r[0] for r in spark.read.parquet(f"{sf001}/role_roster.parquet").select("role_id").collect()}
    assert [int(r["role_id"]) for r in got] == [r["role_id"] for r in template]
    assert all((r["pay"] is None) == (int(r["role_id"]) not in roster) for r in got)
    lines = [line for part in sorted((tmp_path / "out").glob("part-*")) for line in part.read_text().splitlines()]
    assert lines[0] == "role_id,pay"
    assert [int(x.split(",")[0]) for x in lines if x != "role_id,pay"] == [r["role_id"] for r in template]


def test_validation_counts_every_player_and_beats_zero(spark, sf001):
    rows = fj.actual_vs_predicted(spark, sf001).collect()
    labels = {r["role_id"]: r["pay_log"] for r in fj.assemble_features(spark, sf001).where("split = 'valid'").collect()}
    assert {r["role_id"] for r in rows} == set(labels)
    for r in rows:
        want = labels[r["role_id"]]
        assert r["actual"] == (None if want is None else pytest.approx(math.expm1(want)))
    score = fj.validation_rmsle(spark, sf001).first()
    assert score["scored"] + score["rejected"] == len(rows)
    known = [r for r in rows if r["actual"] is not None and r["actual"] >= 0]
    assert score["rmsle"] < math.sqrt(sum(math.log1p(r["actual"]) ** 2 for r in known) / len(known))


def test_refit_scores_the_latest_labelled_window(spark, sf001):
    rows = fj.refit_latest(spark, sf001).collect()
    labels = fj.assemble_features(spark, sf001).where("split = 'valid' AND pay_log IS NOT NULL")
    assert {(r["role_id"], r["pay_log"]) for r in rows} == {(r["role_id"], r["pay_log"]) for r in labels.collect()}
    mean = sum(r["pay_log"] for r in rows) / len(rows)
    assert sum((r["prediction"] - r["pay_log"]) ** 2 for r in rows) < sum((mean - r["pay_log"]) ** 2 for r in rows)


def test_jobs_over_the_tables(spark, sf001):
    drift = dl.forecast_drift(spark, sf001)
    players = spark.read.parquet(f"{sf001}/role_roster.parquet").select("role_id").distinct().count()
    sums = drift.agg(F.sum("valid_players"), F.sum("test_players")).first()
    assert tuple(sums) == (players, players)
    row = dl.score_forecast_day(spark, sf001).first()
    template = spark.read.parquet(f"{sf001}/score_template.parquet").count()
    assert row["scored"] + row["rejected"] + row["unforecast"] == template
