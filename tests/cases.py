"""Library queries paired with DuckDB SQL that states their result."""

from eventlake.plans import feature_jobs as fj
from eventlake.plans import hourly, maintenance
from eventlake.plans import monitoring_jobs as mj
from eventlake.plans import silver_jobs as sj
from eventlake.plans import topic_jobs as tj
from eventlake.plans import validation_jobs as vj
from eventlake.plans import visit_jobs

TABLES = ["silver_events", "topic_records", "feature_requests", "online_features", "metric_samples",
          "validation_runs", "check_results", "run_history"]

SQL_CASES = {
    "null_user_rows": (sj.null_user_rows, sj.NULL_USER_ROWS_SQL),
    "out_of_domain": (sj.out_of_domain_event_types, sj.OUT_OF_DOMAIN_ROWS_SQL),
    "not_null_check": (sj.check_not_null_user, sj.NOT_NULL_USER_CHECK_SQL),
    "accepted_check": (sj.check_accepted_event_types, sj.ACCEPTED_TYPES_CHECK_SQL),
    "row_count_check": (sj.check_min_row_count, sj.MIN_ROW_COUNT_CHECK_SQL),
    "freshness_check": (sj.check_silver_freshness, sj.FRESHNESS_CHECK_SQL),
    "quality_gate": (sj.hourly_quality_gate, sj.QUALITY_GATE_SQL),
    "test_suite": (sj.data_quality_test_suite, sj.TEST_SUITE_SQL),
    "row_count": (sj.silver_row_count, sj.ROW_COUNT_SQL),
    "window_counts": (sj.batch_window_counts, sj.WINDOW_COUNTS_SQL),
    "top_users": (sj.top_active_users, sj.TOP_USERS_SQL),
    "parse": (tj.parse_event_payloads, tj.PARSE_PAYLOADS_SQL),
    "avro_roundtrip": (tj.avro_event_roundtrip, tj.AVRO_ROUNDTRIP_SQL),
    "evolving_append": (tj.evolving_schema_append, tj.EVOLVING_APPEND_SQL),
    "contract_verdicts": (tj.enforce_event_contract, tj.CONTRACT_VERDICTS_SQL),
    "dedupe": (tj.dedupe_events, tj.DEDUPED_TOPIC_SQL),
    "insert_missing": (tj.insert_missing_events, tj.INSERT_MISSING_SQL),
    "late_arrivals": (tj.late_arrival_summary, tj.LATE_ARRIVALS_SQL),
    "redeliveries": (tj.redelivery_summary, tj.REDELIVERY_SQL),
    "completeness": (tj.silver_completeness_by_hour, tj.COMPLETENESS_SQL),
    "reconciliation": (tj.window_count_reconciliation, tj.WINDOW_RECONCILIATION_SQL),
    "feature_rows": (fj.feature_view_rows, fj.FEATURE_VIEW_ROWS_SQL),
    "point_in_time": (fj.point_in_time_features, fj.POINT_IN_TIME_SQL),
    "online_lookup": (fj.online_feature_lookup, fj.ONLINE_LOOKUP_SQL),
    "latest_in_range": (fj.latest_features_in_range, fj.LATEST_IN_RANGE_SQL),
    "materialize": (fj.feature_materialize_incremental, fj.MATERIALIZE_INCREMENTAL_SQL),
    "late_backfill": (fj.late_event_backfill, fj.LATE_BACKFILL_SQL),
    "lag_recovery": (mj.lag_recovery_report, mj.LAG_RECOVERY_SQL),
    "instant_values": (mj.instant_series_values, mj.INSTANT_VALUES_SQL),
    "lag_sum": (mj.lag_sum_by_group, mj.LAG_SUM_SQL),
    "lag_by_partition": (mj.consumer_lag_by_partition, mj.LAG_BY_PARTITION_SQL),
    "mean_batch_time": (mj.mean_batch_time, mj.MEAN_BATCH_TIME_SQL),
    "counter_rate": (mj.counter_rate, mj.COUNTER_RATE_SQL),
    "health": (mj.health_snapshot, mj.HEALTH_SNAPSHOT_SQL),
    "scrape_gaps": (mj.scrape_gap_report, mj.SCRAPE_GAPS_SQL),
    "counter_resets": (mj.counter_resets, mj.COUNTER_RESETS_SQL),
    "sustained": (mj.sustained_condition_episodes, mj.SUSTAINED_LATENCY_SQL),
    "high_lag": (mj.high_lag_alert, mj.HIGH_LAG_ALERT_SQL),
    "slow_batches": (mj.slow_batch_alert, mj.SLOW_BATCH_ALERT_SQL),
    "stalled": (mj.stalled_offsets_alert, mj.STALLED_ALERT_SQL),
    "alert_rules": (mj.alert_rules_evaluation, mj.ALERT_RULES_SQL),
    "slas": (vj.sla_evaluation, vj.SLA_SQL),
    "verdicts": (vj.run_verdicts, vj.RUN_VERDICTS_SQL),
    "append_history": (vj.append_run_history, vj.APPEND_HISTORY_SQL),
    "history_trend": (vj.history_trend, vj.HISTORY_TREND_SQL),
    "failed_streaks": (vj.failed_run_streaks, vj.FAILED_STREAKS_SQL),
    "retry_summary": (vj.run_retry_summary, vj.RETRY_SUMMARY_SQL),
    "platform_reports": (vj.platform_validation_run, vj.PLATFORM_REPORT_SQL),
    "hourly_refresh": (hourly.hourly_batch_refresh, hourly.HOURLY_REFRESH_SQL),
    "sessions": (visit_jobs.user_sessions, visit_jobs.USER_SESSIONS_SQL),
    "retention": (visit_jobs.weekly_user_retention, visit_jobs.WEEKLY_RETENTION_SQL),
    "funnel": (visit_jobs.conversion_funnel, visit_jobs.CONVERSION_FUNNEL_SQL),
    "activity": (fj.activity_window_features, fj.ACTIVITY_SQL),
    "delivery_audit": (tj.exactly_once_audit, tj.DELIVERY_AUDIT_SQL),
    "schema_drift": (tj.schema_drift_report, tj.SCHEMA_DRIFT_SQL),
    "maintenance": (maintenance.daily_table_maintenance, maintenance.MAINTENANCE_COUNTS_SQL),
}
