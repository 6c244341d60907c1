"""Each job's rows equal those of an independent DuckDB statement over the same tables.

Runs over the sf0.01 tables and, when present, the small tables with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from eventlens.plans import daily, evaluate, events, features, feed, landing, monitor, profile, signals
from tests.compare import diff, duck_connection

CASES = [
    (events.tag_feed_region, events.TAG_FEED_REGION_SQL),
    (events.parse_event_dates, events.PARSE_EVENT_DATES_SQL),
    (events.coerce_fatalities, events.COERCE_FATALITIES_SQL),
    (events.conform_acled_events, events.CONFORMED_ACLED_SQL),
    (events.conform_strike_log, events.CONFORMED_STRIKE_LOG_SQL),
    (events.conform_gdeltcloud_events, events.CONFORMED_GDELTCLOUD_SQL),
    (events.build_event_table, events.EVENT_COLUMNS_SQL),
    (events.tag_weapon_type, events.TAG_WEAPON_TYPE_SQL),
    (events.tag_target_type, events.TAG_TARGET_TYPE_SQL),
    (events.clean_text, events.CLEAN_TEXT_SQL),
    (events.filter_bbox, events.FILTER_BBOX_SQL),
    (daily.ingest_rss_items, daily.INGEST_RSS_ITEMS_SQL),
    (daily.acled_daily, daily.ACLED_DAILY_SQL),
    (daily.gdelt_grid, daily.GDELT_GRID_SQL),
    (daily.gdelt_daily, daily.GDELT_DAILY_SQL),
    (daily.gdeltcloud_summary_daily, daily.GDELTCLOUD_SUMMARY_DAILY_SQL),
    (daily.gdeltcloud_events_daily, daily.GDELTCLOUD_EVENTS_DAILY_SQL),
    (daily.strikes_daily, daily.STRIKES_DAILY_SQL),
    (daily.airspace_daily, daily.AIRSPACE_DAILY_SQL),
    (daily.live_feed_daily, daily.LIVE_FEED_DAILY_SQL),
    (daily.incidents_daily, daily.INCIDENTS_DAILY_SQL),
    (daily.rss_daily, daily.RSS_DAILY_SQL),
    (daily.casualties_daily, daily.CASUALTIES_DAILY_SQL),
    (daily.build_daily_panel, daily.BUILD_DAILY_PANEL_SQL),
    (daily.acled_grid, daily.ACLED_GRID_SQL),
    (daily.join_media_grid, daily.JOIN_MEDIA_GRID_SQL),
    (profile.dataset_snapshot, profile.DATASET_SNAPSHOT_SQL),
    (profile.lethality_summary, profile.LETHALITY_SUMMARY_SQL),
    (profile.lethality_by_period, profile.LETHALITY_BY_PERIOD_SQL),
    (profile.class_balance, profile.CLASS_BALANCE_SQL),
    (profile.top_categories, profile.TOP_CATEGORIES_SQL),
    (features.tag_attacker_category, features.TAG_ATTACKER_CATEGORY_SQL),
    (features.actor_features, features.ACTOR_FEATURES_SQL),
    (features.severity_scores, features.SEVERITY_SCORES_SQL),
    (features.trailing_history, features.TRAILING_HISTORY_SQL),
    (features.days_since_last_attack, features.DAYS_SINCE_LAST_ATTACK_SQL),
    (features.split_temporal, features.SPLIT_TEMPORAL_SQL),
    (evaluate.classification_metrics, evaluate.CLASSIFICATION_METRICS_SQL),
    (evaluate.roc_curve, evaluate.ROC_CURVE_SQL),
    (evaluate.pr_curve, evaluate.PR_CURVE_SQL),
    (evaluate.confusion_matrix, evaluate.CONFUSION_MATRIX_SQL),
    (evaluate.threshold_sweep, evaluate.THRESHOLD_SWEEP_SQL),
    (evaluate.nearest_threshold, evaluate.NEAREST_THRESHOLD_SQL),
    (evaluate.class_histograms, evaluate.CLASS_HISTOGRAMS_SQL),
    (evaluate.regression_metrics, evaluate.REGRESSION_METRICS_SQL),
    (evaluate.residual_profile, evaluate.RESIDUAL_PROFILE_SQL),
    (evaluate.error_by_segment, evaluate.ERROR_BY_SEGMENT_SQL),
    (evaluate.worst_errors, evaluate.WORST_ERRORS_SQL),
    (evaluate.top_error_categories, evaluate.TOP_ERROR_CATEGORIES_SQL),
    (feed.extract_casualties, feed.EXTRACT_CASUALTIES_SQL),
    (feed.score_verification, feed.SCORE_VERIFICATION_SQL),
    (feed.tag_event_kind, feed.TAG_EVENT_KIND_SQL),
    (feed.grade_severity, feed.GRADE_SEVERITY_SQL),
    (feed.drop_index, feed.DROP_INDEX_SQL),
    (feed.latest_threat_level, feed.LATEST_THREAT_LEVEL_SQL),
    (feed.extract_actors, feed.EXTRACT_ACTORS_SQL),
    (feed.build_keywords, feed.BUILD_KEYWORDS_SQL),
    (landing.sanitize_column_names, landing.COLUMN_NAMES_SQL),
    (landing.backfill_windows, landing.BACKFILL_WINDOWS_SQL),
    (monitor.audit_feeds, monitor.AUDIT_FEEDS_SQL),
    (monitor.current_reports, monitor.CURRENT_REPORTS_SQL),
    (monitor.corroborate_reports, monitor.CORROBORATE_REPORTS_SQL),
    (monitor.query_windows, monitor.QUERY_WINDOWS_SQL),
    (signals.attack_hotspots, signals.ATTACK_HOTSPOTS_SQL),
    (signals.match_news_to_attacks, signals.MATCH_NEWS_TO_ATTACKS_SQL),
    (signals.leading_indicators, signals.LEADING_INDICATORS_SQL),
    (signals.feature_drift, signals.FEATURE_DRIFT_SQL),
    (profile.lethality_by_weapon, profile.LETHALITY_BY_WEAPON_SQL),
]

FOLDERS = ["sf0.01", "odd"]


def _folders(data_dir: str) -> list[str]:
    return [os.path.join(data_dir, f) for f in FOLDERS if os.path.isdir(os.path.join(data_dir, f))]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    for root in _folders(data_dir):
        result = diff(job(spark, root), duck_connection(root), sql, digits=8)
        assert result[0] != "columns", result
        assert result[4] == 0 and result[5] == 0, (root, result)


def test_detail_lookup_matches_sql(spark, data_dir):
    for root in _folders(data_dir):
        result = diff(feed.enrich_from_details(spark, root), duck_connection(root), feed.enrich_from_details_sql(root))
        assert result[4] == 0 and result[5] == 0, (root, result)


def test_provider_records_match_sql(spark, data_dir):
    for root in _folders(data_dir):
        con = duck_connection(root)
        stated = con.sql(feed.PROVIDER_RECORDS_SQL).columns
        result = diff(feed.feed_gdeltcloud(spark, root).select(*stated), con, feed.PROVIDER_RECORDS_SQL)
        assert result[4] == 0 and result[5] == 0, (root, result)
