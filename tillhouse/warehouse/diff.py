"""Row-level diff between two warehouse builds, since a full refresh does not report what changed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from tillhouse.functions.money import total_units
from tillhouse.session import apply_job_settings, run_concurrently, new_scratch_path
from tillhouse.sources import files
from tillhouse.sources.tables import TableFolder, create_report_df
from tillhouse.warehouse.refresh import require_consistent

# Primary keys by table. All other tables may have duplicate ids, so their rows are compared on all columns.
TABLE_KEYS = {
    "time_dim": ["order_date"],
    "rfm_factless": ["customer_id", "order_date"],
    "rfm_fact": ["customer_id"],
}

CHANGE_TYPES = ("inserted", "updated", "deleted")

REPORT_SCHEMA = (
    "table_name string, old_rows bigint, new_rows bigint, inserted_rows bigint, updated_rows bigint, "
    "deleted_rows bigint, unchanged_rows bigint"
)


def diff_warehouses(
    spark: SparkSession, old_dir: str, new_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the per-table diff of two warehouses and return the change counts. Neither warehouse is modified."""
    old_warehouse = TableFolder(spark, old_dir)
    new_warehouse = TableFolder(spark, new_dir)
    output = TableFolder(spark, output_dir or new_scratch_path(spark))
    for warehouse in (old_warehouse, new_warehouse):
        files.require_distinct_folders(spark, warehouse.path, output.path)
        require_consistent(warehouse)
    if unmatched_tables := set(old_warehouse.names()) ^ set(new_warehouse.names()):
        raise ValueError(
            f"Only one of the warehouses has {', '.join(sorted(unmatched_tables))}"
        )
    apply_job_settings(
        spark,
        input_bytes=files.size_in_bytes(spark, old_dir)
        + files.size_in_bytes(spark, new_dir),
    )

    def write_table_diff(name: str) -> tuple:
        old_df = old_warehouse.read(name)
        new_df = new_warehouse.read(name)
        count_exprs = {
            change: total_units(when(col("change") == change, col("rows")))
            for change in CHANGE_TYPES
        }
        change_counts = output.replace(
            name, diff_tables(old_df, new_df, TABLE_KEYS.get(name, ())), **count_exprs
        )
        old_count = old_df.count()
        unchanged_count = (
            old_count - change_counts["updated"] - change_counts["deleted"]
        )
        return (
            name,
            old_count,
            new_df.count(),
            *(change_counts[change] for change in CHANGE_TYPES),
            unchanged_count,
        )

    return create_report_df(
        spark,
        run_concurrently(spark, write_table_diff, new_warehouse.names()),
        REPORT_SCHEMA,
    )


def diff_tables(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the changes from ``old_df`` to ``new_df``, each with its ``change`` type and number of affected ``rows``.

    Comparison is exact and null-safe. With ``keys``, which must be unique, a changed row whose key is in both
    tables is reported as updated, with its new values. Without keys, identical rows are counted and only the
    net difference is reported. Both tables go through a single aggregation, so heavily duplicated rows are
    partially aggregated before the shuffle.
    """
    if dict(old_df.dtypes) != dict(new_df.dtypes):
        raise ValueError(
            f"The columns have changed from {old_df.dtypes} to {new_df.dtypes}"
        )

    def union_with_tags(old_tag: Column, new_tag: Column) -> DataFrame:
        return old_df.select("*", old_tag).unionByName(
            new_df.select("*", new_tag), allowMissingColumns=True
        )

    if not keys:
        signed_counts = union_with_tags(lit(-1).alias("rows"), lit(1).alias("rows"))
        net_counts = (
            signed_counts.groupBy(*new_df.columns)
            .agg(F.sum("rows").alias("rows"))
            .filter(col("rows") != 0)
        )
        change = when(col("rows") > 0, "inserted").otherwise("deleted")
        return net_counts.select(
            *new_df.columns, change.alias("change"), F.abs("rows").alias("rows")
        )

    row = struct(*new_df.columns)
    old_row = col("was")
    new_row = col("now")
    version_exprs = (F.max(version).alias(version) for version in ("was", "now"))
    changed_df = (
        union_with_tags(row.alias("was"), row.alias("now"))
        .groupBy(*keys)
        .agg(*version_exprs)
        .filter(~old_row.eqNullSafe(new_row))
    )
    change = (
        when(old_row.isNull(), "inserted")
        .when(new_row.isNull(), "deleted")
        .otherwise("updated")
    )
    latest_values = inline(array(coalesce(new_row, old_row)))
    return changed_df.select(
        latest_values, change.alias("change"), lit(1).cast("bigint").alias("rows")
    )
