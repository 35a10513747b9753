"""Each job with reference SQL returns exactly the rows the SQL states, on two datasets."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_dir

from ladderlake.jobs import landing, models, reports
from ladderlake.models.reference_sql import REFERENCE_SQL

JOBS = {
    "raw_matches_view": models.raw_matches_view,
    "raw_players_view": models.raw_players_view,
    "bronze_matches": models.bronze_matches,
    "bronze_players": models.bronze_players,
    "silver_matches": models.silver_matches,
    "silver_player_matches": models.silver_player_matches,
    "dim_civ": models.dim_civ,
    "dim_match": models.dim_match,
    "weekly_activity": reports.weekly_activity,
    "team_game_civ_performance": reports.team_game_civ_performance,
    "civ_pick_rates": reports.civ_pick_rates,
    "weekly_rating_trend": reports.weekly_rating_trend,
    "new_players_per_week": reports.new_players_per_week,
    "duration_prefix_audit": landing.duration_prefix_audit,
    "landing_watermarks": landing.landing_watermarks,
    "late_match_rows": landing.late_match_rows,
    "orphan_player_rows": landing.orphan_player_rows,
    "rating_change_anomalies": landing.rating_change_anomalies,
    "match_result_conflicts": landing.match_result_conflicts,
    "profile_id_quality_by_week": landing.profile_id_quality_by_week,
    "duplicate_dump_rows": landing.duplicate_dump_rows,
    "plan_dump_weeks": landing.plan_dump_weeks,
    "ingest_dump_catalog": landing.ingest_dump_catalog,
    "late_week_audit": landing.late_week_audit,
    "player_retention_cohorts": reports.player_retention_cohorts,
    "match_row_violations": landing.match_row_violations,
    "player_row_violations": landing.player_row_violations,
    "catalog_landing_reconciliation": landing.catalog_landing_reconciliation,
    "ingest_match_dumps": landing.ingest_match_dumps,
    "ingest_player_dumps": landing.ingest_player_dumps,
    "plan_ladder_offsets": landing.plan_ladder_offsets,
}


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, name, scale):
    root = data_dir(scale)
    assert_same_rows(JOBS[name](spark, root), root, REFERENCE_SQL[name])
