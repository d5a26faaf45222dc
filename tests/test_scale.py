"""Tests for physical plan properties and session settings that only matter at cluster scale."""

import re
import uuid
from collections import Counter
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_date,
    desc,
    expr,
    lit,
    spark_partition_id,
    when,
)

from tests.support import assert_matches_sql, fetch, collect_rows
from tillhouse import session
from tillhouse.analytics.sales import CUBE_DIMENSIONS, sales_cube
from tillhouse.operators import checkpoints, joins
from tillhouse.operators.itemsets import collect_baskets
from tillhouse.operators.joins import join_groups, join_skewed
from tillhouse.plans import baskets, baskets_sql, reports, reports_sql
from tillhouse.plans.workspace import Workspace
from tillhouse.session import session_settings
from tillhouse.sources import files
from tillhouse.warehouse import folded, star

# Disable automatic broadcast joins and lower the skew threshold to a few kilobytes per partition.
SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
}


def final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def skewed_key(name: str):
    return when(col("id") % 3 == 0, 0).otherwise(col("id")).alias(name)


@pytest.mark.parametrize("sales", [star.sales_fact, folded.sales])
def test_basket_plan_uses_skew_joins_for_hot_customer_and_order_keys(
    spark, small_sample, capsys, sales
):
    df = spark.range(0, 90_000, 1, 8)
    orders = df.select(
        col("id").alias("order_id"),
        skewed_key("customer_id"),
        (col("id") % 60).alias("store_id"),
    )
    orders = orders.withColumn("order_date", current_date())
    lines = df.select(skewed_key("order_id"), (col("id") % 4000).alias("product_id"))
    lines = lines.withColumns(
        dict.fromkeys(("quantity", "list_price", "discount"), lit(1))
    )
    customers = df.selectExpr("id AS customer_id", "'' AS state")
    dims = Workspace(spark, small_sample).dims._replace(customer_dim=customers)
    with session_settings(spark, SMALL_CLUSTER_CONF):
        plan = final_plan(collect_baskets(sales(orders, lines, dims)), capsys)
    assert {"customer_id", "order_id"} <= set(
        re.findall(r"Join\(skew=true\) \[(\w+)#", plan)
    )


def test_duplicate_customers_scale_sums_without_join_fanout(spark, small_sample):
    workspace = Workspace(spark, small_sample)
    hot_key = (
        workspace.fact.groupBy("customer_id")
        .count()
        .orderBy(desc("count"))
        .first()
        .customer_id
    )

    def compute_totals(num_copies: int):
        dims = workspace.dims._replace(
            customer_dim=spark.range(num_copies).select(
                lit(hot_key).alias("customer_id")
            )
        )
        sales = folded.sales(
            workspace.tables.orders, workspace.tables.order_items, dims
        )
        return sales.agg(
            F.count("*"), F.sum("copies"), F.sum("quantity"), F.sum("sales_amount")
        ).first()

    row_count, *sums = compute_totals(1)
    assert tuple(compute_totals(10**6)) == (
        row_count,
        *(total * 10**6 for total in sums),
    )


@pytest.mark.parametrize("join", [join_skewed, join_groups])
def test_skew_join_applies_to_aggregated_lookup(spark, capsys, join):
    df = spark.range(0, 90_000, 1, 8).select("id", skewed_key("key"))
    with session_settings(spark, SMALL_CLUSTER_CONF):
        assert "skew=true" in final_plan(
            join(df, df.groupBy("key").count(), ["key"]), capsys
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_matches_plain_join_with_mixed_key_types(spark, how):
    int_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "key int, left_value string"
    )
    bigint_df = spark.createDataFrame(
        [(1, "x"), (2**40, "y"), (None, "z")], "key bigint, right_value string"
    )
    for df, lookup in ((int_df, bigint_df), (bigint_df, int_df)):
        assert collect_rows(join_skewed(df, lookup, ["key"], how)) == collect_rows(
            df.join(lookup, "key", how)
        )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_sample, capsys):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(baskets.baskets(spark, small_sample), capsys)
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint>" in plan
    assert "ReadSchema: struct<customer_id:bigint>" in plan
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(order_date\)", plan)


@pytest.mark.parametrize(
    "job", [baskets.basket_upload_preview, reports.top_products_by_category]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_sample, capsys, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", final_plan(job(spark, small_sample), capsys)
    )


def test_lookup_is_broadcast_only_within_row_threshold(spark, monkeypatch, capsys):
    monkeypatch.setattr(checkpoints, "BROADCAST_ROWS", 10)
    with session_settings(spark, SMALL_CLUSTER_CONF):
        for row_count in (10, 11):
            joined = spark.range(100).join(
                checkpoints.checkpoint(spark.range(row_count)).lookup(), "id"
            )
            assert ("BroadcastHashJoin" in final_plan(joined, capsys)) == (
                row_count == 10
            )


def test_lookup_over_byte_threshold_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(checkpoints, "BROADCAST_STORED_BYTES", 100_000)
    wide_df = spark.range(10).selectExpr(
        "transform(sequence(1, 5000), n -> xxhash64(id, n)) AS numbers"
    )
    assert (
        checkpoints.checkpoint(spark.range(10)).is_small
        and not checkpoints.checkpoint(wide_df).is_small
    )


def test_checkpoint_is_read_from_shared_folder(spark):
    (part_file,) = checkpoints.checkpoint(spark.range(0, 3, 1, 1)).rows.inputFiles()
    assert urlparse(part_file).path.startswith(
        urlparse(session.get_shared_folder(spark)).path
    )


def stub_session(master: str, settings: dict[str, str]):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_checkpoint_dir():
    assert (
        session.get_shared_folder(
            stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert session.get_shared_folder(stub_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(stub_session("yarn", {}))


def test_shuffle_partitions_scale_with_input_size(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    for input_bytes, expected in ((2**20, None), (2**40, "16384")):
        assert (
            session.apply_job_settings(spark.newSession(), input_bytes).conf.get(
                conf_key, None
            )
            == expected
        )


def test_job_settings_do_not_override_user_config(spark):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with session_settings(spark, {conf_key: "false"}):
        assert session.apply_job_settings(spark).conf.get(conf_key) == "false"


def test_shuffle_partitions_grow_with_later_inputs_unless_set_by_user(spark):
    new_session = spark.newSession()
    for input_bytes, expected in ((2**30, "256"), (2**32, "1024"), (2**30, "1024")):
        session.apply_sales_settings(new_session, input_bytes)
        assert new_session.conf.get(session.INITIAL_PARTITIONS_SETTING) == expected
    new_session.conf.set(session.INITIAL_PARTITIONS_SETTING, "50")
    session.apply_sales_settings(new_session, 2**34)
    assert new_session.conf.get(session.INITIAL_PARTITIONS_SETTING) == "50"


def test_cube_aggregates_only_by_dimensions_and_grouping_id(spark, corner_shop, capsys):
    plan = final_plan(sales_cube(Workspace(spark, corner_shop).sales), capsys)
    keys = [
        match.split(", ")
        for match in re.findall(r"Aggregate\(keys?=\[([^\]]*rolled_up[^\]]*)\]", plan)
    ]
    assert keys and all(len(columns) == 1 + len(CUBE_DIMENSIONS) for columns in keys)


@pytest.mark.parametrize(
    "job",
    [
        reports.sales_cube,
        baskets.itemset_revenue,
        reports.top_products_by_category,
        reports.unsold_products,
    ],
)
def test_large_order_line_input_uses_small_partitions(
    spark, corner_shop, monkeypatch, job
):
    get_size = files.size_in_bytes
    monkeypatch.setattr(
        files,
        "size_in_bytes",
        lambda spark, path: (
            2**26 if "sales_order_items" in path else get_size(spark, path)
        ),
    )
    new_session = spark.newSession()
    job(new_session, corner_shop).collect()
    assert (
        new_session.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        )
        == "16"
    )
    assert (
        new_session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
    )


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the thresholds so that small datasets take the large-input code path, with few rows per task."""
    monkeypatch.setattr(star, "UNCOUNTED_LINE_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)


@pytest.fixture
def roomy_session(spark):
    """Return a session explicitly configured to use a few large partitions."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    new_session.conf.set(session.INITIAL_PARTITIONS_SETTING, "2")
    return new_session


def max_tasks_per_stage(spark, action) -> int:
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stage_ids = (
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    )
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            baskets.itemset_revenue, baskets_sql.ITEMSET_REVENUE, id="itemset_revenue"
        ),
        pytest.param(
            reports.top_products_by_category,
            reports_sql.TOP_PRODUCTS_BY_CATEGORY,
            id="top_products",
        ),
        pytest.param(
            reports.unsold_products, reports_sql.UNSOLD_PRODUCTS, id="unsold_products"
        ),
    ],
)
def test_rows_per_task_are_bounded_regardless_of_session_config(
    roomy_session, tiny_tasks, messy_shop, job, statement
):
    def run_job() -> None:
        assert_matches_sql(job(roomy_session, messy_shop), messy_shop, statement)

    ((line_count,),) = fetch(
        messy_shop, "SELECT count(order_id) FROM sales_order_items"
    )
    assert (
        line_count / max_tasks_per_stage(roomy_session, run_job) <= joins.ROWS_PER_TASK
    )
    assert (
        roomy_session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        == "64m"
    )


@pytest.mark.parametrize("form", ["fact", "sales", "sales_detail"])
def test_repartitioning_preserves_sales_without_extra_shuffles(
    roomy_session, tiny_tasks, messy_shop, capsys, form
):
    roomy_session.conf.set("spark.sql.shuffle.partitions", "64")
    aqe_workspace = Workspace(roomy_session, messy_shop)
    actual = getattr(Workspace(roomy_session, messy_shop), form)
    aqe_workspace.line_partitions = None
    assert collect_rows(actual) == collect_rows(getattr(aqe_workspace, form))
    shuffles = re.findall(
        r"Exchange hashpartitioning\(order_id#[^)]*\), (\w+)",
        final_plan(actual, capsys),
    )
    assert shuffles == ["REPARTITION_BY_NUM"] * 2


def test_join_partitioning_defers_to_aqe_when_either_side_is_skewed(spark, tiny_tasks):
    df = spark.range(15_000)
    uniform_df = df.select(col("id").alias("key"))
    skewed_df = df.select(skewed_key("key"))
    null_key_df = df.select(lit(None).cast("bigint").alias("key"))
    assert (
        joins.estimate_join_partitions([uniform_df, uniform_df, null_key_df], "key")
        == 300
    )
    for join_inputs in (
        [skewed_df, uniform_df],
        [uniform_df, skewed_df],
        [uniform_df.limit(100)],
        [null_key_df],
    ):
        assert joins.estimate_join_partitions(join_inputs, "key") is None


@pytest.mark.parametrize("form", ["sales", "sales_detail"])
def test_large_customer_dimension_is_not_broadcast(
    spark, corner_shop, monkeypatch, capsys, form
):
    monkeypatch.setattr(star, "UNCOUNTED_LINE_BYTES", 0)
    broadcast_df = getattr(Workspace(spark, corner_shop), form)
    monkeypatch.setattr(checkpoints, "BROADCAST_ROWS", 1)
    sort_merge_df = getattr(Workspace(spark, corner_shop), form)
    assert "BroadcastHashJoin [customer_id#" in final_plan(broadcast_df, capsys)
    assert "SortMergeJoin [customer_id#" in final_plan(sort_merge_df, capsys)
    assert collect_rows(sort_merge_df) == collect_rows(broadcast_df)


def max_partition_rows(df) -> int:
    return max(
        Counter(row[0] for row in df.select(spark_partition_id()).collect()).values()
    )


@pytest.mark.parametrize(
    "broadcast_rows", [10, 10_000], ids=["large_catalog", "small_catalog"]
)
@pytest.mark.parametrize("sales", [star.sales_fact, folded.sales])
def test_hot_product_key_is_spread_across_partitions(
    roomy_session, tiny_tasks, monkeypatch, sales, broadcast_rows
):
    monkeypatch.setattr(checkpoints, "BROADCAST_ROWS", broadcast_rows)
    roomy_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = roomy_session.range(0, 900, 1, 4)
    one_row_df = roomy_session.range(1)
    orders = df.selectExpr(
        "id AS order_id",
        "0L AS customer_id",
        "0L AS store_id",
        "DATE'2024-05-01' AS order_date",
    )
    lines = df.select(col("id").alias("order_id"), skewed_key("product_id"))
    lines = lines.withColumns(
        dict.fromkeys(("quantity", "list_price", "discount"), lit(1))
    )
    products = df.selectExpr("id AS product_id", "'Road' AS category_name")
    dims = star.Dimensions(
        star.time_dim(orders),
        one_row_df.toDF("customer_id"),
        products,
        one_row_df.toDF("store_id"),
    )
    sales_df = sales(
        orders,
        lines,
        dims,
        partitions=joins.estimate_join_partitions([orders, lines], "order_id"),
    )
    assert max_partition_rows(sales_df) <= joins.ROWS_PER_TASK
    assert collect_rows(sales_df.select(*lines.columns)) == collect_rows(lines)


@pytest.mark.parametrize(
    "broadcast_rows", [10, 10_000], ids=["many_listed", "few_listed"]
)
def test_hot_customer_key_is_spread_across_partitions(
    roomy_session, tiny_tasks, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(checkpoints, "BROADCAST_ROWS", broadcast_rows)
    roomy_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = roomy_session.range(0, 900, 1, 12)
    orders = df.select("id", skewed_key("customer_id"), skewed_key("store_id"))
    orders = orders.withColumn("order_date", expr("DATE'2024-05-01'"))
    valid_orders = folded.get_valid_orders(
        orders, df.toDF("customer_id"), df.toDF("store_id"), partitions=12
    )
    assert max_partition_rows(valid_orders) <= joins.ROWS_PER_TASK
    assert collect_rows(valid_orders.select(*orders.columns)) == collect_rows(orders)


def test_balanced_join_spreads_hot_keys_and_matches_plain_join(
    roomy_session, tiny_tasks
):
    # There are three hot keys: 0 (duplicated in the lookup), 2 (missing from the lookup) and null.
    key_expr = (
        "CASE id % 6 WHEN 0 THEN 0 WHEN 1 THEN NULL WHEN 2 THEN 2 ELSE id END AS key"
    )
    df = roomy_session.range(0, 900, 1, 12).selectExpr("id", key_expr)
    lookup = roomy_session.range(1000).selectExpr(
        "nullif(id % 600, 2) AS key", "id AS listing"
    )
    joined = joins.join_balanced(df, lookup, "key", 12)
    assert max_partition_rows(joined) <= joins.ROWS_PER_TASK
    assert collect_rows(joined) == collect_rows(df.join(lookup, "key"))
    assert joins.join_balanced(df.filter("id < 0"), lookup, "key", 12).isEmpty()


def test_lookup_partition_estimate_uses_row_count_and_byte_size(
    spark, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(checkpoints, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "BROADCAST_STORED_BYTES", 5_000)
    for count, width, expected in ((0, 1, 0), (10, 1, 0), (10, 1_000, 1), (250, 1, 3)):
        assert (
            joins.estimate_lookup_partitions(
                spark.range(count).withColumn("name", lit("x" * width))
            )
            == expected
        )


@pytest.mark.parametrize("form", ["fact", "sales", "sales_detail"])
def test_large_dimension_joins_preserve_sales_schema_and_rows(
    roomy_session, tiny_tasks, messy_shop, monkeypatch, form
):
    monkeypatch.setattr(checkpoints, "BROADCAST_ROWS", 1)
    aqe_workspace = Workspace(roomy_session, messy_shop)
    aqe_workspace.line_partitions = None
    expected = getattr(aqe_workspace, form)
    actual = getattr(Workspace(roomy_session, messy_shop), form)
    assert actual.dtypes == expected.dtypes and collect_rows(actual) == collect_rows(
        expected
    )


def test_top_products_with_large_catalog(
    roomy_session, tiny_tasks, messy_shop, monkeypatch
):
    monkeypatch.setattr(checkpoints, "BROADCAST_ROWS", 1)
    top_products = reports.top_products_by_category(roomy_session, messy_shop)
    assert_matches_sql(top_products, messy_shop, reports_sql.TOP_PRODUCTS_BY_CATEGORY)
