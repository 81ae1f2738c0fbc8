"""Data-preparation jobs agree with DuckDB SQL over the raw tables."""

import pytest

from spendcast.plans import data_jobs as dj
from tests.helpers import assert_same_rows

CASES = [
    (dj.clean_consume_log, dj.CLEAN_CONSUME_LOG_SQL),
    (dj.clean_evolve_log, dj.CLEAN_EVOLVE_LOG_SQL),
    (dj.clean_dungeon_log, dj.CLEAN_DUNGEON_LOG_SQL),
    (dj.clean_mission_log, dj.CLEAN_MISSION_LOG_SQL),
    (dj.clean_session_log, dj.CLEAN_SESSION_LOG_SQL),
    (dj.clean_payment_log, dj.CLEAN_PAYMENT_LOG_SQL),
    (dj.clean_roster, dj.CLEAN_ROSTER_SQL),
    (dj.ingest_game_logs, dj.INGEST_GAME_LOGS_SQL),
    (dj.event_day, dj.EVENT_DAY_SQL),
    (dj.day_from_text, dj.DAY_FROM_TEXT_SQL),
    (dj.row_deltas, dj.ROW_DELTAS_SQL),
    (dj.tier_of_payments, dj.TIER_OF_PAYMENTS_SQL),
    (dj.entity_day_spine, dj.ENTITY_DAY_SPINE_SQL),
    (dj.payer_cohort, dj.PAYER_COHORT_SQL),
    (dj.currency_features, dj.CURRENCY_FEATURES_SQL),
    (dj.upgrade_features, dj.UPGRADE_FEATURES_SQL),
    (dj.dungeon_features, dj.DUNGEON_FEATURES_SQL),
    (dj.mission_features, dj.MISSION_FEATURES_SQL),
    (dj.session_features, dj.SESSION_FEATURES_SQL),
    (dj.payment_features, dj.PAYMENT_FEATURES_SQL),
    (dj.daily_panel, dj.DAILY_PANEL_SQL),
    (dj.next_day_label, dj.NEXT_DAY_LABEL_SQL),
    (dj.spend_history_next_day, dj.SPEND_HISTORY_NEXT_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder, request):
    base = request.getfixturevalue("sf001" if folder == "sf0.01" else "odd_dir")
    assert_same_rows(job(spark, base), base, sql)
