"""Report jobs agree with DuckDB SQL; approximate reports meet their error bounds."""

import math

import pytest

from spendcast.plans import report_jobs as rj
from tests.helpers import assert_same_rows, duckdb_records

CASES = [
    (rj.top_spenders, rj.TOP_SPENDERS_SQL),
    (rj.daily_spend_summary, rj.DAILY_SPEND_SUMMARY_SQL),
    (rj.describe_weekly_spend, rj.DESCRIBE_WEEKLY_SPEND_SQL),
    (rj.daily_active_players, rj.DAILY_ACTIVE_PLAYERS_SQL),
    (rj.late_arrival_report, rj.LATE_ARRIVAL_REPORT_SQL),
    (rj.out_of_window_rows, rj.OUT_OF_WINDOW_ROWS_SQL),
    (rj.rmsle_naive_forecast, rj.RMSLE_NAIVE_FORECAST_SQL),
    (rj.align_by_position, rj.ALIGN_BY_POSITION_SQL),
    (rj.legacy_session_features, rj.LEGACY_SESSION_FEATURES_SQL),
    (rj.heavy_accounts, rj.HEAVY_ACCOUNTS_SQL),
    (rj.cohort_retention, rj.COHORT_RETENTION_SQL),
    (rj.daily_panel_skew_report, rj.DAILY_PANEL_SKEW_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, folder, request):
    base = request.getfixturevalue("sf001" if folder == "sf0.01" else "odd_dir")
    assert_same_rows(job(spark, base), base, sql)


def test_approx_active_players_within_bounds(spark, sf001):
    exact = {(r["log"], str(r["day"])): r["players"] for r in duckdb_records(sf001, rj.DAILY_ACTIVE_PLAYERS_SQL)}
    got = rj.approx_daily_active_players(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r["log"], str(r["day"]))]
        if e < 100:
            assert r["players"] == e
        else:
            assert abs(r["players"] - e) <= 0.05 * e


def test_approx_spend_quantiles_rank_bounds(spark, sf001):
    sql = """
    WITH p AS (SELECT DISTINCT *, CAST(dt AS DATE) AS day FROM payment_log
               WHERE role_id IS NOT NULL AND dt IS NOT NULL
               AND dt >= TIMESTAMP '2025-03-02' AND dt < TIMESTAMP '2025-03-09')
    SELECT day, role_id, CAST(COALESCE(SUM(pay), 0) AS DOUBLE) AS v FROM p GROUP BY day, role_id
    """
    values = {}
    for r in duckdb_records(sf001, sql):
        values.setdefault(str(r["day"]), []).append(r["v"])
    got = rj.approx_spend_quantiles(spark, sf001).collect()
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[str(r["day"])])
        n = len(vs)
        tol = math.ceil(0.01 * n)
        prev = -math.inf
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == r[name]]
            assert ranks, name
            assert min(abs(k - target) for k in ranks) <= tol
            assert r[name] >= prev
            prev = r[name]


def test_panel_profile_counts(spark, sf001):
    prof = rj.panel_feature_profile(spark, sf001).collect()
    assert len(prof) == 38
    rows = {r["non_null"] + r["nulls"] for r in prof}
    assert len(rows) == 1
    pay = [r for r in prof if r["feature"] == "pay_sum_day"][0]
    assert pay["nulls"] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_items_bounds(spark, folder, request):
    base = request.getfixturevalue("sf001" if folder == "sf0.01" else "odd_dir")
    sql = """
    SELECT CAST(dt AS DATE) AS day, item_id, COUNT(*) AS n
    FROM (SELECT DISTINCT * FROM evolve_log WHERE role_id IS NOT NULL AND dt IS NOT NULL
          AND dt >= TIMESTAMP '2025-03-02' AND dt < TIMESTAMP '2025-03-09' AND item_id IS NOT NULL)
    GROUP BY 1, 2
    """
    exact = {}
    for r in duckdb_records(base, sql):
        exact.setdefault(str(r["day"]), {})[r["item_id"]] = r["n"]
    got = {}
    for r in rj.approx_top_items(spark, base).collect():
        got.setdefault(str(r["day"]), []).append(r)
    assert set(got) == set(exact)
    for day, rows in got.items():
        counts = exact[day]
        n = sum(counts.values())
        kth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) == min(20, len(counts))
        keys = [(-r["est_rows"], r["item_id"]) for r in rows]
        assert keys == sorted(keys)
        for r in rows:
            assert abs(r["est_rows"] - counts[r["item_id"]]) <= 0.001 * n
            assert counts[r["item_id"]] >= kth - 0.001 * n
