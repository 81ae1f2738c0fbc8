"""Sessions, item sets and the spend cube, compared with SQL over the same tables."""

from itertools import combinations

import pytest

from spendcast.plans import payment_jobs as pay
from spendcast.plans import play_jobs as play
from tests.helpers import assert_same_rows, duckdb_records

CASES = [(play.play_sessions, play.PLAY_SESSIONS_SQL), (pay.spend_cube, pay.SPEND_CUBE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, job, sql, folder, request):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), base, sql)


def test_item_sets_match_counted_baskets(spark, sf001):
    share = 0.02
    baskets = duckdb_records(
        sf001,
        """SELECT list(DISTINCT item_id) AS items FROM evolve_log WHERE role_id IS NOT NULL AND item_id IS NOT NULL
           AND dt >= TIMESTAMP '2025-03-02' AND dt < TIMESTAMP '2025-03-09' GROUP BY role_id, CAST(dt AS DATE)""",
    )
    baskets = [frozenset(b["items"]) for b in baskets]
    rows = play.items_used_together(spark, sf001, share).collect()
    got = {tuple(r["items"]): r for r in rows}
    assert len(got) == len(rows)
    count = lambda items: sum(b.issuperset(items) for b in baskets)
    for items, row in got.items():
        assert row["baskets"] == count(items)
        by_chance = 1.0
        for item in items:
            by_chance *= count([item]) / len(baskets)
        assert row["lift"] == pytest.approx(row["baskets"] / len(baskets) / by_chance)
    common = [i for i in sorted(frozenset().union(*baskets)) if count([i]) >= share * len(baskets)]
    pairs = {p for p in combinations(common, 2) if count(p) >= share * len(baskets)}
    assert pairs == {items for items in got if len(items) == 2}
