import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, when

from linemill.learning import baskets
from linemill.learning.forecast import (
    TrafficForecast,
    WeeklyTraffic,
    compute_forecast_errors,
)
from linemill.learning.segments import UsageSegments
from linemill.learning.templates import learn_templates
from linemill.operators.traffic import flow_records
from linemill.plans import logs, orders, traffic
from linemill.sources.tables import read_table
from tests import brute_force
from tests.odd_rows import ACCESS_LINES
from tests.support import (
    assert_same_rows,
    create_df,
    max_partition_fraction,
    make_line_rows,
    create_lines_df,
    read_table_rows,
)

LEVELS_SCHEMA = "up_level double, down_level double"


def create_items_df(spark, order_baskets):
    rows = [
        (str(order_id), pid)
        for order_id, basket in enumerate(order_baskets)
        for pid in basket
    ]
    return create_df(spark, rows, "id string, pid string")


def test_frequent_itemset_counts_are_exact_with_bulk_baskets(spark):
    rng = random.Random(5)
    pids = [*"abcdefghijklmn", "\uff5e", "\U0001f600"]
    sizes = [rng.randint(1, 6) for _ in range(150)] + [16, 15, 14, 13, 12] * 2
    order_baskets = [sorted(rng.sample(pids, size)) for size in sizes]
    counts = Counter(
        s
        for basket in order_baskets
        for n in (2, 3, 4)
        for s in combinations(basket, n)
    )
    itemsets_df = baskets.count_frequent_itemsets(
        create_items_df(spark, order_baskets), 6, max_size=4, bulk_size=8
    )
    assert_same_rows(
        itemsets_df, [(itemset, n) for itemset, n in counts.items() if n >= 6]
    )


def test_large_basket_pairs_are_distributed_across_partitions(spark):
    items_df = create_items_df(spark, [map(str, range(3000))])
    pairs_df = baskets.build_block_pairs(
        items_df.withColumns({"weight": lit(1), "blocks": lit(12)})
    )
    block_sizes = [len(row.left) for row in pairs_df.collect()]
    assert (
        len(block_sizes) == 12 * 13 / 2
        and max(block_sizes) < 1.5 * baskets.BULK_BASKET_SIZE
    )
    assert max_partition_fraction(pairs_df) < 0.3


@pytest.mark.parametrize("added", [100, 1500])
def test_recommendations_are_robust_to_large_unrelated_orders(
    spark, larger_tables, added
):
    train_df, test_df = baskets.split_train_test_by_time(
        read_table(spark, larger_tables, "order_lines")
    )
    sales = Counter(row.pid for row in train_df.collect())
    best_sellers = sorted(sales, key=lambda pid: (-sales[pid], pid))[:6]
    baseline_rows = [
        (pid, other)
        for pid in sales
        for other in [b for b in best_sellers if b != pid][:5]
    ]
    baseline_hits = baskets.count_hits(
        create_df(spark, baseline_rows, "pid string, suggested_pid string"), test_df
    )
    large_orders_df = spark.range(added * 257).selectExpr(
        "'large' || id div 257", "'unrelated' || id"
    )
    recommendations_df = baskets.recommend_products(train_df.union(large_orders_df))
    assert baskets.count_hits(recommendations_df, test_df) > 1.2 * baseline_hits


def test_oversized_basket_is_not_expanded_into_pairs(spark):
    oversized_df = (
        spark.range(100_000)
        .select(col("id") % 2, floor(col("id") / 2))
        .toDF("id", "pid")
    )
    items_df = create_items_df(spark, [[], [], "12", "12", "3"]).union(
        oversized_df.select(col("id").cast("string"), col("pid").cast("string"))
    )
    recommendations_df = baskets.recommend_products(items_df, count=1)
    assert recommendations_df.count() == 50_000
    assert_same_rows(
        recommendations_df.filter("pid IN ('1', '77')"), [("1", 1, "2"), ("77", 1, "1")]
    )


def test_recommendations_are_limited_to_available_products(spark):
    recommendations_df = baskets.recommend_products(
        create_items_df(spark, ["a", "a", "b"])
    )
    assert_same_rows(recommendations_df, [("a", 1, "b"), ("b", 1, "a")])


def test_recommendations_beat_best_seller_baseline_on_holdout_orders(
    spark, larger_tables
):
    rows = read_table_rows(larger_tables, "order_lines")
    records = brute_force.parse_order_records(rows)
    cutoff = max(row["modified_at"] for row in rows) - dt.timedelta(10)
    holdout_ids = {
        record["id"] for record in records if record["modified_at"] >= cutoff
    }
    baskets_by_holdout = brute_force.group_by_key(
        (key in holdout_ids, b) for key, b in brute_force.build_baskets(records).items()
    )
    sales = Counter(pid for basket in baskets_by_holdout[False] for pid in basket)
    best_sellers = sorted(sales, key=lambda pid: (-sales[pid], pid))[:6]

    recommendations_df = orders.product_recommendations(spark, larger_tables)
    actual = sorted(recommendations_df.collect())
    assert [row[:2] for row in actual] == list(product(sorted(sales), range(1, 6)))
    recommendations_by_pid = brute_force.group_by_key(
        (row.pid, row.suggested_pid) for row in actual
    )
    assert all(
        len((sales.keys() & others) - {pid}) == 5
        for pid, others in recommendations_by_pid.items()
    )

    def count_holdout_hits(recommend):
        return sum(
            o in b
            for b in baskets_by_holdout[True]
            for pid in b & sales.keys()
            for o in recommend(pid)
        )

    assert count_holdout_hits(recommendations_by_pid.get) > 1.2 * count_holdout_hits(
        lambda pid: [other for other in best_sellers if other != pid][:5]
    )
    _, test_df = baskets.split_train_test_by_time(
        read_table(spark, larger_tables, "order_lines")
    )
    assert baskets.count_hits(recommendations_df, test_df) == count_holdout_hits(
        recommendations_by_pid.get
    )


def spread(points, labels):
    return sum(
        points[labels == s].var(0).sum() * (labels == s).sum() for s in {*labels}
    )


def assign_nearest_centroid(points, labels):
    centroids = np.array([points[labels == s].mean(0) for s in sorted({*labels})])
    return ((points[:, None] - centroids) ** 2).sum(2).argmin(1)


@pytest.mark.parametrize("folder", ["tables", "larger_tables"])
def test_segments_converge_with_near_optimal_inertia(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records = brute_force.parse_flow_records(read_table_rows(data_dir, "flow_log"))
    flows = brute_force.group_by_key(
        (r["phone"], (r["up"], r["down"])) for r in records
    )
    points = np.log1p(
        [np.maximum(np.mean(flows[phone], 0), 0) for phone in sorted(flows)]
    )
    rows = sorted(traffic.phone_usage_clusters(spark, data_dir).collect())
    assert [row.phone for row in rows] == sorted(flows)
    assert np.array([row[1:3] for row in rows]) == pytest.approx(points)
    segments = np.array([row.segment for row in rows])
    assert {*segments} == {0, 1, 2, 3}
    assert (assign_nearest_centroid(points, segments) == segments).mean() >= 0.98

    reference_inertias = []
    for initial_centroids in np.random.default_rng(0).choice(points, (40, 4)):
        labels = ((points[:, None] - initial_centroids) ** 2).sum(2).argmin(1)
        for _ in range(30):
            labels = assign_nearest_centroid(points, labels)
        reference_inertias.append(spread(points, labels))
    assert spread(points, segments) <= 1.1 * min(reference_inertias)


def test_saved_segment_model_assigns_new_phones(spark, tmp_path):
    points = [(1.0, 1.0)] * 200 + [(1.001, 1.0), (5.0, 0.0), (9.0, 9.0)]
    UsageSegments.learn(create_df(spark, points, LEVELS_SCHEMA)).save(
        spark, tmp_path / "model"
    )
    model = UsageSegments.load(spark, tmp_path / "model")
    new_points = [(0.0, 0.0), (1.5, 1.0), (6.0, 1.0), (20.0, 20.0)]
    assert_same_rows(
        model.assign(create_df(spark, new_points, LEVELS_SCHEMA)),
        [(*p, n) for n, p in enumerate(new_points)],
    )


def test_forecast_beats_previous_week_baseline(spark, larger_tables):
    records = brute_force.parse_flow_records(read_table_rows(larger_tables, "flow_log"))
    last_date = max(record["log_date"] for record in records)
    weekly_flow = Counter()
    for record in records:
        weekly_flow[
            record["phone"], (last_date - record["log_date"]).days // 7
        ] += record["flow"]
    phones = sorted({phone for phone, week in weekly_flow if week > 0})
    forecast_df = traffic.phone_traffic_forecast(spark, larger_tables)
    rows = sorted(forecast_df.collect())
    assert [row[:3] for row in rows] == [
        (p, weekly_flow[p, 1], weekly_flow[p, 0]) for p in phones
    ]
    assert all(0 <= row.predicted_flow < math.inf for row in rows)
    previous, actual, predicted = np.log1p(np.maximum([row[1:] for row in rows], 0)).T
    errors = [((estimate - actual) ** 2).mean() for estimate in (predicted, previous)]
    assert errors[0] <= 0.85 * errors[1]
    assert list(compute_forecast_errors(forecast_df).first()) == pytest.approx(errors)


def test_holdout_week_does_not_leak_into_forecast(spark, tables, tmp_path):
    records_df = flow_records(read_table(spark, tables, "flow_log"))
    is_holdout = col("log_date") >= dt.date(2024, 4, 22)
    modified_df = records_df.withColumn(
        "sum_flow", when(is_holdout, 1).otherwise(col("sum_flow"))
    )
    forecasts = []
    for i, history in enumerate(map(WeeklyTraffic, [records_df, modified_df])):
        TrafficForecast.learn(history.examples(1)).save(spark, tmp_path / str(i))
        predictions_df = TrafficForecast.load(spark, tmp_path / str(i)).predict(
            history.examples(0)
        )
        forecasts.append(
            dict(predictions_df.select("phone", "predicted_flow").collect())
        )
    assert forecasts[0] == pytest.approx(forecasts[1])


def test_templates_distinguish_dropped_non_access_and_access_lines(spark):
    # Synthetic server messages.
    shard_names = ["red", "green", "blue", "grey"]
    lines = [
        f"[info] shard {name} dropped {n * 9} entries"
        for n, name in enumerate(shard_names)
    ]
    lines += [
        f"[warn] worker {n} gave up on 10.0.0.{n} and will try again soon"
        for n in range(3)
    ]
    templates_df = learn_templates(
        create_lines_df(spark, make_line_rows([*lines, "", None, *ACCESS_LINES[:4]]))
    )
    template_stats = {row.template: row[1:5] for row in templates_df.collect()}
    assert template_stats.pop("[info] shard <*> dropped <n> entries") == (
        6,
        False,
        4,
        0,
    )
    warning_template = (
        "[warn] worker <n> gave up on <n>.<n>.<n>.<n> and will try again soon"
    )
    assert template_stats.pop(warning_template) == (12, True, 3, 3)
    assert template_stats.pop("<*>") == (1, False, 1, 0)
    assert sum(line_count for _, _, line_count, _ in template_stats.values()) == 4
    assert all(
        is_kept and not foreign_count
        for _, is_kept, _, foreign_count in template_stats.values()
    )


def test_small_template_set_covers_all_lines(spark, larger_tables):
    lines = [row["line"] for row in read_table_rows(larger_tables, "access_log")]
    expected = Counter(
        len(brute_force.fields(line, " ")) for line in lines if line is not None
    )
    templates = logs.log_line_templates(spark, larger_tables).collect()
    line_counts = brute_force.group_by_key(
        (row.field_count, row.line_count) for row in templates
    )
    assert {
        field_count: sum(counts) for field_count, counts in line_counts.items()
    } == expected
    assert len(templates) < len(lines) / 50
    assert max(templates, key=lambda row: row.foreign_count).foreign_count > 0
