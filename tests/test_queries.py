"""Compare queries with their reference SQL on sample tables mixed with edge-case rows."""

import pytest
from pyspark.sql import functions as F

from tests.compare import MICROMETRE, assert_matches_sql
from tillhouse.queries import (
    curation,
    curation_sql,
    customers,
    customers_sql,
    landing,
    landing_sql,
    loads,
    loads_sql,
    maintenance,
    maintenance_sql,
    mobile,
    mobile_sql,
    products,
    products_sql,
    quality,
    quality_sql,
    sales,
    sales_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
    transforms,
    transforms_sql,
)

EXACT_MATCH_QUERIES = {
    landing.land_pos_csv: landing_sql.LANDED_SALES,
    landing.land_consumer_csv: landing_sql.LANDED_CONSUMERS,
    landing.land_mobile_csv: landing_sql.LANDED_EVENTS,
    landing.land_online_json: landing_sql.LANDED_ORDER_ITEMS,
    landing.land_raw_feeds: landing_sql.LANDING_REPORT,
    landing.files_to_curated: landing_sql.CURATED_COUNTS_FROM_FILES,
    landing.feed_file_audit: landing_sql.FILE_AUDIT,
    landing.feed_bad_lines: landing_sql.BAD_LINES,
    landing.infer_csv_schema: landing_sql.CSV_COLUMNS,
    landing.infer_json_schema: landing_sql.JSON_MEMBERS,
    landing.land_unknown_layouts: landing_sql.UNDECLARED_COLUMNS,
    landing.mobile_text_to_typed: landing_sql.TYPED_EVENT_TEXTS,
    landing.online_schema_evolution: landing_sql.WIDENED_ORDER_ITEMS,
    loads.pos_quarantine_release: loads_sql.SALES_AFTER_RELEASE,
    loads.mobile_quarantine_release: loads_sql.EVENTS_AFTER_RELEASE,
    loads.pos_legacy_layout_migration: loads_sql.MIGRATED_SALES,
    loads.sales_ledger_load: loads_sql.LEDGER,
    loads.customer_archive_transfer: loads_sql.TRANSFERRED_EXTRACTS,
    curation.curate_all_feeds: curation_sql.CONTROL_TOTALS,
    curation.curation_restart: curation_sql.ROWS_PER_TABLE_AND_MONTH,
    curation.curate_consumers: curation_sql.CURATED_CONSUMERS,
    curation.online_backfill_rerun: curation_sql.BACKFILL_TOTALS,
    curation.curate_pos: curation_sql.CURATED_SALES,
    curation.pos_append_by_position: curation_sql.LEGACY_LAYOUT_SALES,
    mobile.curate_mobile: mobile_sql.CURATED_EVENTS,
    mobile.mobile_years_union_all: mobile_sql.MONTHLY_EVENT_ACTIVITY,
    mobile.mobile_years_union_distinct: mobile_sql.DISTINCT_EVENTS,
    mobile.mobile_wildcard_scan: mobile_sql.EVENTS_SINCE_2022,
    mobile.mobile_year_rollover: mobile_sql.ROWS_PER_YEAR_AND_LOAD,
    mobile.mobile_map_grid: mobile_sql.MAP_GRID,
    mobile.mobile_hotspots: mobile_sql.HOTSPOTS,
    customers.daily_customer_load: customers_sql.ROWS_PER_DATE,
    customers.customer_snapshots: customers_sql.SNAPSHOTS,
    customers.customer_current_merge: customers_sql.CURRENT_FROM_FILES,
    customers.daily_customer_restart: customers_sql.CURRENT_FROM_EXTRACTS,
    customers.snapshot_redelivery: customers_sql.LATEST_DELIVERIES,
    customers.customer_merge_late_files: customers_sql.LATEST_DETAILS,
    customers.customer_validity_history: customers_sql.VERSIONS,
    customers.customer_current_rollback: customers_sql.RESTORED_CURRENT,
    customers.customer_change_feed: customers_sql.CHANGE_FEED,
    customers.customer_master_compare: customers_sql.MASTER_MISMATCHES,
    customers.customer_channel_summary: customers_sql.CHANNEL_SUMMARY,
    customers.customer_similar_names: customers_sql.SIMILAR_NAMES,
    customers.customer_identity_groups: customers_sql.IDENTITY_GROUPS,
    maintenance.pos_delete_where: maintenance_sql.SALES_AFTER_DELETE,
    maintenance.pos_customer_lookup: maintenance_sql.EXTREME_CUSTOMERS_SALES,
    maintenance.snapshot_retention: maintenance_sql.RETENTION_COUNTS,
    maintenance.reset_and_reload: maintenance_sql.RESET_COUNTS,
    maintenance.customer_erasure: maintenance_sql.ERASURE_COUNTS,
    quality.raw_column_profile: quality_sql.COLUMN_PROFILE,
    quality.raw_rule_violations: quality_sql.RULE_VIOLATIONS,
    quality.orphan_customer_keys: quality_sql.ORPHAN_KEYS,
    quality.mobile_routing_audit: quality_sql.ROUTING_AUDIT,
    quality.pos_load_reconciliation: quality_sql.LOAD_RECONCILIATION,
    quality.consumer_duplicate_report: quality_sql.DUPLICATE_REPORT,
    sales.pos_merge_corrections: sales_sql.CORRECTED_SALES,
    sales.pos_daily_totals_incremental: sales_sql.DAILY_TOTALS,
    sales.pos_customer_as_of: sales_sql.SALES_WITH_CUSTOMER,
    sales.pos_transaction_locations: sales_sql.SALES_WITH_LOCATION,
    sales.spend_by_profession_age: sales_sql.SPEND_BY_SEGMENT,
    sales.pos_sales_rollup: sales_sql.SALES_ROLLUP,
    products.online_product_dimension: products_sql.PRODUCT_DIMENSION,
    products.online_top_products: products_sql.TOP_PRODUCTS,
    products.online_frequent_product_sets: products_sql.FREQUENT_PRODUCT_SETS,
    streams.stream_customer_files: customers_sql.SNAPSHOTS_WITH_FILES,
    streams.stream_customer_upsert: streams_sql.CUSTOMERS_WITH_FIRST_DATE,
    streams.stream_pos_curation: streams_sql.SALES_BY_SINK,
    streams.stream_pos_dedup: streams_sql.DISTINCT_SALES,
    streams.stream_pos_mobile_match: streams_sql.SALE_EVENT_PAIRS,
    streams.stream_mobile_routing: streams_sql.ROUTED_EVENTS,
    streams.stream_mobile_hourly_activity: streams_sql.HOURLY_ACTIVITY,
    transforms.unnest_records: transforms_sql.ITEMS,
    transforms.filter_equals: transforms_sql.FURNITURE_ITEMS,
    transforms.extract_digits: transforms_sql.ID_NUMBERS,
    transforms.extract_letters: transforms_sql.ID_LETTERS,
    transforms.dedup_top_row: transforms_sql.DEDUPLICATED_MASTER_ROWS,
    transforms.full_name: transforms_sql.NAMES,
    transforms.year_of_birth: transforms_sql.YEARS_OF_BIRTH,
    transforms.audit_columns: transforms_sql.CONSUMERS_WITH_AUDIT_COLUMNS,
    transforms.fill_default: transforms_sql.PRODUCTS_WITH_DEFAULT,
    transforms.parse_date: transforms_sql.SALE_DATES,
    transforms.select_except: transforms_sql.SALES_DATE_FIRST,
    transforms.cast_columns: transforms_sql.CAST_EVENT_FIELDS,
    transforms.filter_year: transforms_sql.EVENTS_OF_2022,
    transforms.case_when: transforms_sql.EVENT_OUTCOMES,
    transforms.clamp_future_date: transforms_sql.CORRECTED_DATES,
    transforms.combine_date_time: transforms_sql.EVENT_TIMESTAMPS,
    transforms.geo_point: transforms_sql.EVENT_POINTS,
    transforms.partition_counts: transforms_sql.ROWS_PER_BUSINESS_DATE,
    transforms.limit_rows: transforms_sql.EARLIEST_BUSINESS_DATES,
    storage.external_csv: storage_sql.PENDING_CUSTOMERS,
    storage.csv_bad_record_budget: storage_sql.FILE_VALIDATION_RESULTS,
    storage.file_business_date: storage_sql.FILE_DATES,
    storage.ensure_table: storage_sql.ALL_CONSUMERS,
    storage.table_scan: storage_sql.ALL_EXTRACTS,
    storage.full_refresh: storage_sql.ALL_CONSUMERS,
    storage.truncate_reload: storage_sql.ALL_EXTRACTS,
    storage.reload_partition: storage_sql.ALL_EVENTS,
}

SURROGATE_KEY_QUERIES = {
    transforms.surrogate_key: transforms_sql.ITEMS,
    curation.curate_online: curation_sql.CURATED_ITEMS,
    curation.refresh_furniture_subset: curation_sql.FURNITURE_ITEMS,
    curation.online_stable_keys: curation_sql.NUMBERED_ITEMS,
    streams.stream_online_flatten: streams_sql.ITEMS_WITH_FURNITURE_COUNTS,
}

# One representative query for each way a job could fail on empty input.
EMPTY_INPUT_QUERIES = [
    landing.files_to_curated,
    landing.land_unknown_layouts,
    loads.pos_legacy_layout_migration,
    loads.customer_archive_transfer,
    curation.online_backfill_rerun,
    customers.daily_customer_load,
    customers.customer_identity_groups,
    customers.customer_validity_history,
    maintenance.pos_customer_lookup,
    quality.raw_column_profile,
    products.online_frequent_product_sets,
    streams.stream_pos_dedup,
]


@pytest.mark.parametrize("query", EXACT_MATCH_QUERIES)
def test_query_matches_sql(spark, mixed_dir, query):
    assert_matches_sql(query(spark, mixed_dir), EXACT_MATCH_QUERIES[query], mixed_dir)


@pytest.mark.parametrize("query", EMPTY_INPUT_QUERIES)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), EXACT_MATCH_QUERIES[query], empty_dir)


@pytest.mark.parametrize("query", SURROGATE_KEY_QUERIES)
def test_query_matches_sql_and_has_unique_surrogate_keys(spark, mixed_dir, query):
    result = query(spark, mixed_dir)
    assert_matches_sql(result.drop("transsk"), SURROGATE_KEY_QUERIES[query], mixed_dir)
    keys = [row.transsk for row in result.select("transsk").collect()]
    assert len(set(keys)) == len(keys)
    upper_bound = 10**29 if query is curation.online_stable_keys else 2**63
    assert all(key == int(key) and 0 <= key < upper_bound for key in keys)


def test_nearest_towns_match_brute_force_sql(spark, mixed_dir, empty_dir):
    for data_dir in (mixed_dir, empty_dir):
        assert_matches_sql(
            mobile.mobile_nearest_town(spark, data_dir),
            mobile_sql.NEAREST_TOWNS,
            data_dir,
            MICROMETRE,
        )


def test_star_schema_matches_sql_and_has_one_key_per_customer(spark, mixed_dir):
    result = loads.pos_star_schema_load(spark, mixed_dir)
    assert_matches_sql(
        result.drop("customer_key"), loads_sql.SALES_WITH_DIMENSION, mixed_dir
    )
    key_pairs = result.select("custno", "customer_key").distinct().collect()
    assert len(key_pairs) == len(dict(key_pairs)) == len(set(dict(key_pairs).values()))
    assert all(key == 0 if custno is None else key > 0 for custno, key in key_pairs)


def test_compaction_preserves_rows_and_reduces_file_count(spark, mixed_dir):
    result = maintenance.pos_compact_partitions(spark, mixed_dir)
    assert_matches_sql(
        result.drop("files_before", "files_after"),
        maintenance_sql.TOTALS_AFTER_COMPACTION,
        mixed_dir,
    )
    min_after, after, before = result.select(
        F.min("files_after"), F.sum("files_after"), F.sum("files_before")
    ).first()
    assert min_after >= 1 and after < before
