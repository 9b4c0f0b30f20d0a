"""Test that every plan expressible in SQL exactly matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linemill.plans import (
    files,
    files_sql,
    logs,
    logs_sql,
    orders,
    orders_sql,
    traffic,
    traffic_sql,
    words,
    words_sql,
)
from tests.support import assert_matches_sql

PLAN_SQL_CASES = [
    (words.tokenize_words, words_sql.LINE_WORDS),
    (words.word_count, words_sql.WORD_COUNTS),
    (words.word_count_job, words_sql.SORTED_WORD_COUNTS),
    (words.word_count_partial_merge, words_sql.WORD_COUNTS),
    (words.word_count_shard_merge, words_sql.MERGED_SHARD_COUNTS),
    (words.stream_word_count, words_sql.WORD_COUNTS_WITH_LAST_SEEN),
    (words.document_word_count, words_sql.DOCUMENT_WORD_COUNTS),
    (words.word_frequency_ranking, words_sql.VOCABULARY_BY_FREQUENCY),
    (words.top_words_per_folder, words_sql.TOP_FOLDER_WORDS),
    (words.word_file_index, words_sql.WORD_INDEX),
    (traffic.parse_flow_records, traffic_sql.RECORDS),
    (traffic.flow_totals, traffic_sql.TOTALS),
    (traffic.bucket_by_prefix, traffic_sql.RECORD_BUCKETS),
    (traffic.sort_flow_by_total, traffic_sql.SORTED_RECORDS),
    (traffic.sort_within_buckets, traffic_sql.SORTED_BUCKETED_TOTALS),
    (traffic.sink_prefix_partitioned, traffic_sql.BUCKETED_TOTALS),
    (traffic.flow_totals_job, traffic_sql.SORTED_TOTALS),
    (traffic.flow_totals_bucketed_job, traffic_sql.SORTED_BUCKETED_TOTALS),
    (traffic.flow_sort_job, traffic_sql.SORTED_RECORDS),
    (traffic.flow_sort_within_buckets, traffic_sql.SORTED_BUCKETED_RECORDS),
    (traffic.flow_totals_ranked, traffic_sql.RANKED_TOTALS),
    (traffic.flow_records_load, traffic_sql.DATED_RECORDS),
    (traffic.flow_rejected_lines, traffic_sql.REJECTED_LINES),
    (traffic.flow_totals_strict_runs, traffic_sql.FILE_OUTCOMES),
    (traffic.flow_daily_restatement, traffic_sql.RESTATED_DAYS),
    (traffic.redelivered_flow_files, traffic_sql.REDELIVERED_FILES),
    (traffic.flow_totals_deduplicated, traffic_sql.DEDUPLICATED_TOTALS),
    (traffic.flow_prefix_rollup, traffic_sql.PREFIX_ROLLUP),
    (traffic.flow_top_phones_daily, traffic_sql.TOP_PHONES_PER_DAY),
    (traffic.flow_top_records_per_phone, traffic_sql.TOP_RECORDS_PER_PHONE),
    (traffic.flow_running_totals, traffic_sql.RUNNING_TOTALS),
    (traffic.flow_domain_totals, traffic_sql.DOMAIN_TOTALS),
    (traffic.flow_routed_totals, traffic_sql.TARGET_SHARES),
    (traffic.flow_unusual_days, traffic_sql.ANOMALOUS_DAYS),
    (traffic.phone_address_groups, traffic_sql.ADDRESS_GROUPS),
    (traffic.stream_flow_totals, traffic_sql.BUCKETED_TOTALS),
    (traffic.stream_flow_deduplication, traffic_sql.DISTINCT_RECORDS),
    (traffic.stream_flow_quota_alerts, traffic_sql.QUOTA_ALERTS),
    (orders.lookup_last_wins, orders_sql.LATEST_PRODUCT_NAMES),
    (orders.join_shuffle_lookup, orders_sql.ENRICHED_ORDERS),
    (orders.join_broadcast_lookup, orders_sql.LOOKUP_JOIN_ORDERS),
    (orders.sink_tsv, orders_sql.LOOKUP_JOIN_ORDER_LINES),
    (orders.union_tagged, orders_sql.TAGGED_RECORDS),
    (orders.scan_source_tagged, orders_sql.TAGGED_LINES),
    (orders.join_folder_tagged_union, orders_sql.TAGGED_FOLDER_RECORDS),
    (orders.order_join_folder_job, orders_sql.ENRICHED_FOLDER_ORDERS),
    (orders.order_join_lookup_job, orders_sql.LOOKUP_JOIN_ORDERS),
    (orders.join_rejected_lines, orders_sql.REJECTED_LINES),
    (orders.product_catalog_upsert, orders_sql.CATALOG_CHANGES),
    (orders.product_amount_ranking, orders_sql.PRODUCT_RANKING),
    (orders.order_summaries, orders_sql.ORDER_SUMMARIES),
    (orders.join_coverage_audit, orders_sql.COVERAGE_PROBLEMS),
    (orders.join_modes_reconciliation, orders_sql.JOIN_MODE_DIFFERENCES),
    (orders.product_name_history, orders_sql.NAME_HISTORY),
    (orders.order_names_at_landing, orders_sql.NAMES_AT_ARRIVAL),
    (orders.stream_order_lookup, orders_sql.LOOKUP_JOIN_VALIDATED_ORDERS),
    (orders.stream_orders_await_products, orders_sql.RELEASED_ORDERS),
    (orders.frequent_product_sets, orders_sql.FREQUENT_ITEMSETS),
    (logs.route_by_substring, logs_sql.ROUTED_LINES),
    (logs.sort_lines, logs_sql.SORTED_LINES),
    (logs.sink_routed_logs, logs_sql.ROUTED_LINES),
    (logs.log_routing_job, logs_sql.SORTED_ROUTED_LINES),
    (logs.log_multi_route, logs_sql.LINES_ROUTED_BY_RULES),
    (logs.routed_host_counts, logs_sql.ROUTED_HOSTS),
    (logs.stream_log_routing, logs_sql.ROUTED_LINES),
    (logs.filter_min_fields, logs_sql.CLEANED_LINES_WITH_PATHS),
    (logs.log_cleaning_job, logs_sql.CLEANED_LINES),
    (logs.log_cleaning_audit, logs_sql.CLEANING_AUDIT),
    (logs.log_clean_and_route, logs_sql.CLEANED_AND_ROUTED_LINES),
    (logs.stream_log_cleaning, logs_sql.CLEANED_LINES_WITH_PATHS),
    (logs.access_log_load, logs_sql.REQUESTS),
    (logs.access_daily_top_pages, logs_sql.TOP_PAGES_PER_DAY),
    (logs.access_sessions, logs_sql.SESSIONS),
    (logs.stream_access_hourly, logs_sql.HOURLY_REQUESTS),
    (files.scan_text_lines, files_sql.PROSE_LINES),
    (files.scan_file_inventory, files_sql.READABLE_FILES),
    (files.file_inventory_job, files_sql.ALL_FILES),
    (files.folder_usage, files_sql.FOLDER_USAGE),
    (files.small_file_hotspots, files_sql.SMALL_FILE_SAVINGS),
    (files.listing_changes, files_sql.LISTING_CHANGES),
]


@pytest.fixture(scope="module")
def results(spark, tables, request):
    """Run the selected plans concurrently, since on small tables they spend most of their time waiting."""
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    plans = [test.callspec.params["plan"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            plan: pool.submit(lambda plan_fn: plan_fn(spark, tables).toArrow(), plan)
            for plan in plans
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("plan", "sql"), PLAN_SQL_CASES, ids=[plan.__name__ for plan, _ in PLAN_SQL_CASES]
)
def test_plan_matches_sql(results, tables, plan, sql):
    assert_matches_sql(results[plan].result(), sql, tables)
