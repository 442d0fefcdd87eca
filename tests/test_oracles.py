"""Queries over the shipped tables against independent DuckDB statements."""

import os

import pytest

from lakeforge.operators.sampling import SplitError
from lakeforge.plans import crawl_jobs, history_jobs, model_jobs, reports, request_jobs
from tests.oracle_compare import compare, duckdb_rows

CASES = [
    (reports.raw_load_summary, reports.RAW_LOAD_SUMMARY_SQL),
    (reports.extract_types, reports.EXTRACT_TYPES_SQL),
    (reports.extract_stats, reports.EXTRACT_STATS_SQL),
    (reports.build_gold_keyed, reports.BUILD_GOLD_KEYED_SQL),
    (reports.class_profile, reports.CLASS_PROFILE_SQL),
    (reports.type_pair_counts, reports.TYPE_PAIR_COUNTS_SQL),
    (reports.stat_summary_by_type, reports.STAT_SUMMARY_BY_TYPE_SQL),
    (reports.top_entities_by_total_stat, reports.TOP_ENTITIES_BY_TOTAL_STAT_SQL),
    (reports.feature_correlations, reports.FEATURE_CORRELATIONS_SQL),
    (request_jobs.top_clients, request_jobs.TOP_CLIENTS_SQL),
    (request_jobs.client_daily_volume, request_jobs.CLIENT_DAILY_VOLUME_SQL),
    (request_jobs.late_arrival_report, request_jobs.LATE_ARRIVAL_REPORT_SQL),
    (model_jobs.class_index, model_jobs.CLASS_INDEX_SQL),
    (model_jobs.balanced_class_weights, model_jobs.BALANCED_CLASS_WEIGHTS_SQL),
    (model_jobs.split_quotas, model_jobs.SPLIT_QUOTAS_SQL),
    (model_jobs.fold_class_counts, model_jobs.FOLD_CLASS_COUNTS_SQL),
    (model_jobs.polynomial_features, model_jobs.POLYNOMIAL_FEATURES_SQL),
    (crawl_jobs.silver_upsert_from_crawl, crawl_jobs.SILVER_UPSERT_FROM_CRAWL_SQL),
    (crawl_jobs.crawl_change_report, crawl_jobs.CRAWL_CHANGE_REPORT_SQL),
    (crawl_jobs.new_and_removed_entities, crawl_jobs.NEW_AND_REMOVED_ENTITIES_SQL),
    (reports.build_silver, reports.BUILD_SILVER_SQL),
    (crawl_jobs.follow_listing_chains, crawl_jobs.FOLLOW_LISTING_CHAINS_SQL),
    (crawl_jobs.listed_items, crawl_jobs.LISTED_ITEMS_SQL),
    (crawl_jobs.fetch_latest_details, crawl_jobs.FETCH_LATEST_DETAILS_SQL),
    (crawl_jobs.listing_reconciliation, crawl_jobs.LISTING_RECONCILIATION_SQL),
    (crawl_jobs.fetch_attempt_summary, crawl_jobs.FETCH_ATTEMPT_SUMMARY_SQL),
    (reports.schema_drift_report, reports.SCHEMA_DRIFT_REPORT_SQL),
    (reports.stat_key_inventory, reports.STAT_KEY_INVENTORY_SQL),
    (reports.duplicate_entity_report, reports.DUPLICATE_ENTITY_REPORT_SQL),
    (reports.raw_quality_report, reports.RAW_QUALITY_REPORT_SQL),
    (history_jobs.raw_layer_diff_by_load, history_jobs.RAW_LAYER_DIFF_BY_LOAD_SQL),
    (history_jobs.entity_version_history, history_jobs.ENTITY_VERSION_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    try:
        got, want = compare(query(spark, folder), folder, sql)
    except SplitError:
        # A stratified split must refuse when a class has one row or a side has
        # fewer rows than there are classes; check that this is the case.
        rows, _ = duckdb_rows(folder, model_jobs.SPLIT_QUOTAS_SQL)
        k = len(rows)
        assert (min(r[1] for r in rows) < 2 or sum(r[2] for r in rows) < k
                or sum(r[3] for r in rows) < k)
        return
    assert got == want
