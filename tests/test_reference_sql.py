"""Every query with a fixed answer matches its reference SQL, run by DuckDB over the same files."""

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tuneloop.plans import advice, evaluation, telemetry, tickets

CASES = [
    (tickets.recent_active_tickets, tickets.RECENT_ACTIVE_TICKETS_SQL),
    (tickets.priority_distribution, tickets.PRIORITY_DISTRIBUTION_SQL),
    (tickets.tickets_in_range, tickets.TICKETS_IN_RANGE_SQL),
    (tickets.user_leaderboard, tickets.USER_LEADERBOARD_SQL),
    (tickets.insert_burst, tickets.INSERT_BURST_SQL),
    (tickets.update_burst, tickets.UPDATE_BURST_SQL),
    (tickets.delete_burst, tickets.DELETE_BURST_SQL),
    (tickets.write_cycle, tickets.WRITE_CYCLE_SQL),
    (tickets.assign_identity, tickets.ASSIGN_IDENTITY_SQL),
    (tickets.merge_ticket_changes, tickets.MERGE_TICKET_CHANGES_SQL),
    (tickets.materialize_covering_table, tickets.MATERIALIZE_COVERING_TABLE_SQL),
    (tickets.check_not_null, tickets.CHECK_NOT_NULL_SQL),
    (tickets.check_lengths, tickets.CHECK_LENGTHS_SQL),
    (tickets.check_primary_key, tickets.CHECK_PRIMARY_KEY_SQL),
    (tickets.check_foreign_key, tickets.CHECK_FOREIGN_KEY_SQL),
    (tickets.load_ticket_export, tickets.LOAD_TICKET_EXPORT_SQL),
    (telemetry.collect_telemetry, telemetry.COLLECT_TELEMETRY_SQL),
    (telemetry.repair_late_intervals, telemetry.REPAIR_LATE_INTERVALS_SQL),
    (telemetry.apply_retention, telemetry.APPLY_RETENTION_SQL),
    (telemetry.significant_queries, telemetry.SIGNIFICANT_QUERIES_SQL),
    (telemetry.top_queries, telemetry.TOP_QUERIES_SQL),
    (telemetry.plan_history, telemetry.PLAN_HISTORY_SQL),
    (telemetry.plans_to_force, telemetry.PLANS_TO_FORCE_SQL),
    (telemetry.archive_history, telemetry.ARCHIVE_HISTORY_SQL),
    (telemetry.hint_features, telemetry.HINT_FEATURES_SQL),
    (telemetry.index_usage, telemetry.INDEX_USAGE_SQL),
    (telemetry.index_health, telemetry.INDEX_HEALTH_SQL),
    (telemetry.telemetry_arrival_quality, telemetry.TELEMETRY_ARRIVAL_QUALITY_SQL),
    (telemetry.heavy_hitter_queries, telemetry.HEAVY_HITTER_QUERIES_SQL),
    (telemetry.duration_anomalies, telemetry.DURATION_ANOMALIES_SQL),
    (telemetry.workload_mix, telemetry.WORKLOAD_MIX_SQL),
    (telemetry.daily_database_summary, telemetry.DAILY_DATABASE_SUMMARY_SQL),
    (telemetry.forecast_hot_queries, telemetry.FORECAST_HOT_QUERIES_SQL),
    (advice.query_patterns, advice.QUERY_PATTERNS_SQL),
    (advice.compare_databases, advice.COMPARE_DATABASES_SQL),
    (advice.pattern_drift, advice.PATTERN_DRIFT_SQL),
    (advice.candidates_from_hints, advice.CANDIDATES_FROM_HINTS_SQL),
    (advice.screen_candidates, advice.SCREEN_CANDIDATES_SQL),
    (advice.storage_cost, advice.STORAGE_COST_SQL),
    (advice.render_index_ddl, advice.RENDER_INDEX_DDL_SQL),
    (advice.write_index_script, advice.WRITE_INDEX_SCRIPT_SQL),
    (advice.redundant_indexes, advice.REDUNDANT_INDEXES_SQL),
    (advice.unused_indexes, advice.UNUSED_INDEXES_SQL),
    (advice.apply_guardrails, advice.APPLY_GUARDRAILS_SQL),
    (evaluation.before_after, evaluation.BEFORE_AFTER_SQL),
    (evaluation.detect_regressions, evaluation.DETECT_REGRESSIONS_SQL),
    (evaluation.plan_regressions, evaluation.PLAN_REGRESSIONS_SQL),
    (evaluation.evaluate_trials, evaluation.EVALUATE_TRIALS_SQL),
    (evaluation.rollback_script, evaluation.ROLLBACK_SCRIPT_SQL),
    (evaluation.predicted_vs_actual, evaluation.PREDICTED_VS_ACTUAL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    import os
    root = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if scale == "odd" and not os.path.isdir(root):
        pytest.skip("no odd tables next to the scales")
    assert_same(job(spark, root), duck(root), sql)
