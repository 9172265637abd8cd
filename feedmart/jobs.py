"""Every job by name, for running one from the command line or a scheduler."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedmart.plans import audit, catalog, engagement, history, ingest, landing, marts, quality, refresh, registry, release, revenue, sketches
from feedmart.streaming import pages as streaming_pages
from feedmart.streaming import revenue as streaming_revenue

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # marts and table building blocks
    "user_activity_mart": marts.user_activity_mart_job,
    "album_engagement_mart": marts.album_engagement_mart_job,
    "daily_marts_refresh": marts.daily_marts_refresh_job,
    "source_table": marts.source_table_job,
    "union_by_name": marts.union_by_name_job,
    "passthrough": marts.passthrough_job,
    "empty_table": marts.empty_table_job,
    "preview": marts.preview_job,
    "table_stats": marts.table_stats_job,
    "materialize": marts.materialize_job,
    "csv_sink": marts.csv_sink_job,
    "nested_csv_export": marts.nested_csv_export_job,
    "sql_transform": marts.sql_transform_job,
    "materialize_all_assets": catalog.materialize_all_assets_job,
    # ingest and record history
    "todos_comments_ingest": ingest.todos_comments_ingest_job,
    "albums_photos_ingest": ingest.albums_photos_ingest_job,
    "json_to_rows": ingest.json_to_rows_job,
    "users_feed_flatten": ingest.users_feed_flatten_job,
    "inferred_schema_union": ingest.inferred_schema_union_job,
    "current_records_merge": ingest.current_records_merge_job,
    "records_change_log": ingest.records_change_log_job,
    "users_history_versions": ingest.users_history_versions_job,
    "overlapping_page_records": ingest.overlapping_page_records_job,
    "audited_daily_publish": audit.audited_daily_publish_job,
    "null_spike_watch": audit.null_spike_watch_job,
    "feed_schema_registry": registry.feed_schema_registry_job,
    "mart_history_backfill": history.mart_history_backfill_job,
    "release_all_tables": release.release_all_tables_job,
    "activity_incremental_refresh": refresh.activity_incremental_refresh_job,
    "company_incremental_refresh": refresh.company_incremental_refresh_job,
    "decoded_field_coverage": ingest.decoded_field_coverage_job,
    # landed responses
    "latest_page_per_url": landing.latest_page_per_url_job,
    "malformed_page_quarantine": landing.malformed_page_quarantine_job,
    "payload_shape_classify": landing.payload_shape_classify_job,
    "fetch_error_rate_daily": landing.fetch_error_rate_daily_job,
    "ratio_change_alert": landing.ratio_change_alert_job,
    "page_refetch_changes": landing.page_refetch_changes_job,
    "schema_drift_report": landing.schema_drift_report_job,
    "case_collision_columns": landing.case_collision_columns_job,
    "feed_freshness_check": landing.feed_freshness_check_job,
    "stale_downstream_assets": landing.stale_downstream_assets_job,
    "landed_pages_archive": landing.landed_pages_archive_job,
    "page_gap_report": landing.page_gap_report_job,
    # engagement
    "todo_completion_by_user": engagement.todo_completion_by_user_job,
    "top_albums_by_photos": engagement.top_albums_by_photos_job,
    "child_stats_join": engagement.child_stats_join_job,
    "album_size_histogram": engagement.album_size_histogram_job,
    "photo_bytes_by_user": engagement.photo_bytes_by_user_job,
    "top_commenters": engagement.top_commenters_job,
    "commenter_email_domains": engagement.commenter_email_domains_job,
    "post_comment_stats": engagement.post_comment_stats_job,
    "commenter_identity_resolution": engagement.commenter_identity_resolution_job,
    "lookup_join": engagement.lookup_join_job,
    "clean_columns": engagement.clean_columns_job,
    "group_stats": engagement.group_stats_job,
    "activity_rollup": engagement.activity_rollup_job,
    "users_without_activity": engagement.users_without_activity_job,
    "user_stats": engagement.user_stats_job,
    "users_posts_enrichment": engagement.users_posts_enrichment_job,
    "post_title_terms": engagement.post_title_terms_job,
    # revenue
    "revenue_dedup_ledger": revenue.revenue_dedup_ledger_job,
    "revenue_daily": revenue.revenue_daily_job,
    "revenue_alert_job": revenue.revenue_alert_job,
    "revenue_weekly_ratio_alert": revenue.revenue_weekly_ratio_alert_job,
    "revenue_rolling_7d": revenue.revenue_rolling_7d_job,
    "revenue_late_restatement": revenue.revenue_late_restatement_job,
    "revenue_top_users": revenue.revenue_top_users_job,
    "revenue_refund_share": revenue.revenue_refund_share_job,
    "revenue_anomaly_model": revenue.revenue_anomaly_model_job,
    "payer_retention_cohorts": revenue.payer_retention_cohorts_job,
    "revenue_alert_backtest": revenue.revenue_alert_backtest_job,
    "revenue_rollup_sketches": sketches.revenue_rollup_sketches_job,
    "approx_daily_active_payers": revenue.approx_daily_active_payers_job,
    # quality
    "check_row_count": quality.check_row_count_job,
    "check_columns": quality.check_columns_job,
    "check_null_rate": quality.check_null_rate_job,
    "check_totals": quality.check_totals_job,
    "validation_report": quality.validation_report_job,
    "raw_feeds_validation": quality.raw_feeds_validation_job,
    "key_uniqueness_check": quality.key_uniqueness_check_job,
    "referential_integrity_check": quality.referential_integrity_check_job,
    "column_null_profile": quality.column_null_profile_job,
    "duplicate_photo_report": quality.duplicate_photo_report_job,
    # approximate statistics
    "approx_distinct_commenters_per_post": sketches.approx_distinct_commenters_per_post_job,
    "approx_photo_size_quantiles": sketches.approx_photo_size_quantiles_job,
    "approx_top_albums": sketches.approx_top_albums_job,
    # streaming
    "revenue_stream_daily": streaming_revenue.revenue_stream_daily_job,
    "streaming_page_ingest": streaming_pages.streaming_page_ingest_job,
    "feed_records_hourly_stream": streaming_pages.feed_records_hourly_stream_job,
}
