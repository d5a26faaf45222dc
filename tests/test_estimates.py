"""Check that approximate jobs stay within their error bounds, using exact SQL results as the reference."""

import math
from bisect import bisect_left

import pytest
from pyspark.sql.functions import avg

from tests.support import assert_same_rows, fetch, collect_rows, solve_page_rank
from tillhouse.analytics import sales
from tillhouse.analytics.baskets import sample_baskets
from tillhouse.plans import (
    baskets,
    customers,
    products,
    products_sql,
    reports,
    steps_sql,
)
from tillhouse.plans.shared_sql import SALES, mining_ctes
from tillhouse.plans.workspace import Workspace


@pytest.fixture(params=["messy_shop", "medium_sample"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_customers(spark, data_dir):
    query = "SELECT store_id, quarter_start, count(DISTINCT customer_id) FROM sales GROUP BY CUBE (1, 2)"
    exact = {row[:2]: row[2] for row in fetch(data_dir, f"WITH {SALES} {query}")}
    estimates = {
        row[:2]: row[2]
        for row in customers.approx_active_customers(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.03, abs=1)


def test_rfm_scores_match_quartiles_within_tolerance(spark, data_dir):
    scored = customers.approx_rfm_scores(spark, data_dir).collect()
    exact = fetch(
        data_dir, f"SELECT * EXCLUDE (last_order_date) FROM ({steps_sql.RFM_MEASURES})"
    )
    assert_same_rows([row[:4] for row in scored], exact)
    tolerance = 0.001 + 2 / len(scored)
    for value_score_pairs in (
        [(-row.min_recency, row.r_score) for row in scored],
        [(row.frequency, row.f_score) for row in scored],
        [
            (-math.inf if row.monetary is None else row.monetary, row.m_score)
            for row in scored
        ],
    ):
        values, scores = zip(*sorted(value_score_pairs))
        assert list(scores) == sorted(scores) and len(set(value_score_pairs)) == len(
            set(values)
        )
        for value, score in set(value_score_pairs):
            pct_rank = bisect_left(values, value) / len(values)
            assert (
                1 + math.floor(4 * (pct_rank - tolerance))
                <= score
                <= min(4, 1 + math.floor(4 * (pct_rank + tolerance)))
            )


def assert_quantiles_within_tolerance(row, sorted_values):
    count = len(sorted_values)
    assert row.orders == count
    for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        min_rank = max(1, math.floor((quantile - 0.002) * count))
        max_rank = min(count, math.ceil((quantile + 0.002) * count) + 1)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_order_value_quantiles(spark, data_dir):
    order_totals_query = "SELECT store_id, year, sum(amount) AS total FROM sales GROUP BY store_id, year, order_id"
    query = f"SELECT store_id, year, list(total ORDER BY total) FROM ({order_totals_query}) GROUP BY ALL"
    exact = fetch(data_dir, f"WITH {SALES} {query}")
    estimates = {
        row[:2]: row
        for row in reports.approx_order_value_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for store, year, values in exact:
        assert_quantiles_within_tolerance(estimates[store, year], values)


def test_order_value_quantiles_for_store_too_large_for_exact_results(spark):
    single_store_df = spark.range(200_000).selectExpr(
        "id AS order_id",
        "1 AS store_id",
        "DATE '2024-01-01' AS order_date",
        "id * id % 1000003 AS sales_amount",
    )
    assert_quantiles_within_tolerance(
        sales.order_value_quantiles(single_store_df).first(),
        sorted(n * n % 1000003 for n in range(200_000)),
    )


def test_sampled_itemsets(spark, medium_sample):
    query = f"WITH RECURSIVE {SALES}, {mining_ctes(min_support='0.18')} SELECT items, support FROM itemsets"
    exact = {tuple(items): support for items, support in fetch(medium_sample, query)}
    sampled = baskets.sampled_frequent_itemsets(
        spark, medium_sample, sample_size=6000
    ).collect()
    assert {items for items, support in exact.items() if support >= 0.22} <= {
        tuple(row["items"]) for row in sampled
    }
    for items, support, sample_size in sampled:
        assert sample_size == 6000 and support == pytest.approx(
            exact[tuple(items)], abs=0.02
        )


def test_sampling_keeps_whole_baskets_and_is_independent_of_hint_and_partitioning(
    spark, medium_sample
):
    workspace = Workspace(spark, medium_sample)
    sample = sample_baskets(workspace.sales, 500, order_count_hint=10)
    assert sample.exceptAll(workspace.baskets()).isEmpty()
    assert collect_rows(sample) == collect_rows(
        sample_baskets(workspace.sales.repartition(5), 500, order_count_hint=200_000)
    )
    mean_id = avg("order_id")
    assert sample.agg(mean_id).first()[0] == pytest.approx(
        workspace.baskets().agg(mean_id).first()[0], rel=0.1
    )


def test_lookalike_customers(spark, data_dir):
    query = f"""
    WITH {SALES},
    owned AS (
        SELECT *, count(*) OVER (PARTITION BY customer_id) AS size
        FROM (SELECT DISTINCT customer_id, product_id FROM sales) QUALIFY size >= 3
    )
    SELECT a.customer_id, b.customer_id, count(*), count(*) / (a.size + b.size - count(*)) AS similarity
    FROM owned a JOIN owned b ON a.product_id = b.product_id AND a.customer_id <> b.customer_id
    GROUP BY a.customer_id, b.customer_id, a.size, b.size HAVING similarity >= 0.5
    """
    true_pairs = set(fetch(data_dir, query))
    actual = collect_rows(customers.lookalike_customers(spark, data_dir))
    assert set(actual) <= true_pairs
    assert (
        len({row[0] for row in actual})
        == len(actual)
        >= 0.95 * len({row[0] for row in true_pairs})
    )


def test_product_rank(spark, data_dir):
    scores = {
        row.product_id: row.score
        for row in products.rule_graph_rank(spark, data_dir).collect()
    }
    assert scores == pytest.approx(
        solve_page_rank(fetch(data_dir, products_sql.STRONG_EDGES)), rel=1e-4
    )
    assert sum(scores.values()) == pytest.approx(1)
