"""Hand-built cases for the operators, on small rows made up for each test."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from spendcast.config import Week
from spendcast.functions.columns import clip_lower, legacy_day_text, log_target, snap_to_tier
from spendcast.models.metrics import rmsle_table
from spendcast.models.prep import apply_scaler, fit_scaler
from spendcast.operators import features as feat
from spendcast.operators.windows import temporal_splits

D = dt.date
T = dt.datetime
WEEK = Week(D(2025, 3, 2), D(2025, 3, 8))


def _rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_tier_boundaries(spark):
    df = _rows(spark, [(-5.0,), (18.0,), (18.01,), (473.0,), (999.0,), (None,)], "x double")
    got = [r[0] for r in df.select(snap_to_tier("x")).collect()]
    assert got == [6, 6, 30, 298, 648, None]


def test_tier_of_decimal_midpoints(spark):
    df = _rows(spark, [("49.00",), ("49.01",), ("163.00",)], "x string").select(F.col("x").cast("decimal(12,2)").alias("x"))
    assert [r[0] for r in df.select(snap_to_tier("x")).collect()] == [30, 68, 128]


def test_log_target_and_floor(spark):
    df = _rows(spark, [(0.0,), (math.e - 1,), (-1.0,), (-5.0,), (None,)], "x double")
    got = df.select(log_target("x").alias("l"), clip_lower("x").alias("c")).collect()
    assert abs(got[1]["l"] - 1.0) < 1e-12
    assert got[2]["l"] is None and got[3]["l"] is None and got[4]["l"] is None
    assert [r["c"] for r in got] == [0.0, math.e - 1, 0.0, 0.0, None]


def test_legacy_day_collisions(spark):
    df = _rows(spark, [(T(2024, 1, 2, 5),), (T(2024, 1, 12, 5),), (T(2024, 2, 2, 5),)], "ts timestamp_ntz")
    assert [r[0] for r in df.select(legacy_day_text("ts")).collect()] == ["2", "2", "2"]


def test_null_only_group_and_outcome_counts(spark):
    # Made-up dungeon rows: exp all null on one day; outcomes 0, 0, 2, 7.
    rows = [
        (1, D(2025, 3, 2), 10, 0, 0, None, 100, 160),
        (1, D(2025, 3, 2), 11, 1, 0, None, 100, 90),
        (1, D(2025, 3, 2), 12, 1, 2, None, None, 50),
        (1, D(2025, 3, 2), 12, 1, 7, None, 10, 20),
    ]
    schema = "role_id long, day date, fb_id long, fb_type long, fb_result long, exp long, start_time long, finish_time long"
    out = feat.dungeon_features(_rows(spark, rows, schema)).first()
    assert out["exp_day_sum"] == 0 and out["exp_day_mean"] is None
    assert (out["fb_result0_count"], out["fb_result1_count"], out["fb_result2_count"]) == (2, None, 1)
    assert out["fb_id_day_count"] == 4 and out["fb_id_day_nunique"] == 3
    assert out["fb_used_time_day_sum"] == 60
    assert out["fb_used_time_day_mean"] == pytest.approx(60 / 3)


def test_idle_day_in_panel(spark):
    roster = _rows(spark, [(1, None), (1, None), (2, None)], "role_id long, create_time timestamp_ntz")
    pay = _rows(spark, [(1, D(2025, 3, 3), 1, "6.00")], "role_id long, day date, seq long, pay string").select(
        "role_id", "day", "seq", F.col("pay").cast("decimal(12,2)").alias("pay")
    )
    empty = {
        "consume_log": "role_id long, day date, use_t1 long, use_t2 long, use_t3 long, use_t4 long",
        "evolve_log": "role_id long, day date, type long, item_id long, num long, old_lv long, new_lv long",
        "dungeon_log": "role_id long, day date, fb_id long, fb_type long, fb_result long, exp long, start_time long, finish_time long",
        "mission_log": "role_id long, day date, mission_id long, mission_type long",
        "session_log": "role_id long, day date, reason long, map_id long, online long, offline long",
    }
    rows = {name: spark.createDataFrame([], schema) for name, schema in empty.items()}
    rows["payment_log"] = pay
    panel = feat.daily_panel(roster, rows, WEEK).collect()
    assert len(panel) == 14
    idle = [r for r in panel if r["role_id"] == 2][0].asDict()
    assert idle["pay_sum_day"] == 0
    assert all(idle[c] is None for c in feat.PANEL_FEATURES if c != "pay_sum_day")


def test_window_labels(spark):
    # Made-up panel: pay equals the day number on days 2..8.
    rows = [(1, D(2025, 3, d), d) for d in range(2, 9)]
    panel = _rows(spark, rows, "role_id long, day date, pay_sum_day long")
    out = {r["split"]: r for r in temporal_splits(panel, features=["pay_sum_day"]).collect()}
    assert [out["train"][f"pay_sum_day_day{i}"] for i in range(5)] == [2, 3, 4, 5, 6]
    assert out["train"]["pay"] == 7.0
    assert [out["valid"][f"pay_sum_day_day{i}"] for i in range(5)] == [3, 4, 5, 6, 7]
    assert out["valid"]["pay"] == 8.0
    assert out["test"]["pay"] is None and out["test"]["pay_sum_day_day4"] == 8


def test_scaling_population_deviation(spark):
    df = _rows(spark, [([1.0, 5.0],), ([3.0, 5.0],), ([None, 5.0],)], "f array<double>")
    stats = fit_scaler(df, "f", 2)
    got = [r[0] for r in df.select(apply_scaler("f", stats)).collect()]
    assert got == [[-1.0, 0.0], [1.0, 0.0], [None, 0.0]]


def test_rmsle_rejects_negative(spark):
    df = _rows(spark, [(0.0, 0.0), (math.e - 1, 0.0), (-3.0, 1.0)], "a double, p double")
    row = rmsle_table(df, "a", "p").first()
    assert (row["scored"], row["rejected"]) == (2, 1)
    assert row["rmsle"] == pytest.approx(math.sqrt(0.5))


def test_csv_source_matches_parquet(spark, odd_dir, tmp_path):
    from spendcast.sources.tables import read_csv_table, read_table

    for name in ("payment_log", "dungeon_log", "role_roster"):
        table = read_table(spark, odd_dir, name)
        path = str(tmp_path / name)
        # Columns written in reverse order: the reader matches them by name.
        table.select(*reversed(table.columns)).write.option("header", True).option(
            "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
        ).csv(path)
        back = read_csv_table(spark, path, name)
        assert back.schema == table.schema
        assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_jobs_run_on_csv_exports(spark, odd_dir, tmp_path):
    from spendcast.plans import data_jobs as dj
    from spendcast.sources.tables import FORMAT_OPTION, read_table

    for name in ("role_roster", "consume_log", "evolve_log", "dungeon_log", "mission_log", "session_log", "payment_log"):
        read_table(spark, odd_dir, name).write.option("header", True).option(
            "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
        ).csv(str(tmp_path / f"{name}.csv"))
    want = dj.build_panel(spark, odd_dir)
    spark.conf.set(FORMAT_OPTION, "csv")
    try:
        got = dj.build_panel(spark, str(tmp_path))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        spark.conf.unset(FORMAT_OPTION)
