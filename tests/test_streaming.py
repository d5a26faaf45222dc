"""Streaming jobs match the batch results despite out-of-order data, restarts and crashes."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests import shops
from tests.support import assert_matches_sql, interrupted_before
from tillhouse.plans import streams, streams_sql
from tillhouse.session import get_shared_folder
from tillhouse.sources.tables import TableFolder
from tillhouse.streaming.base import read_stream
from tillhouse.streaming.orders import OrderStagingStream

LINES = "sales_order_items"
ORDERS = "sales_orders"
NUM_BATCHES = 3


def write_source_batch(folder, streamed_tables: list[str], batch_id: int) -> str:
    """Write one source batch, including the full static tables in the first. Rows are not in event-time order."""
    extracts = shops.messy_shop()
    batch = {name: extracts[name][batch_id::NUM_BATCHES] for name in streamed_tables}
    return shops.append_extracts(
        folder, batch if batch_id else {**extracts, **batch}, batch_id
    )


@pytest.mark.parametrize(
    "job, streamed, last_table",
    [
        (streams.stream_stage_orders, [ORDERS], "sales_orders"),
        (streams.stream_order_line_match, [LINES, ORDERS], "outcomes"),
        (streams.stream_category_sales_windows, [LINES], "totals"),
        (streams.stream_sales_fact, [LINES], "sales_fact"),
        (streams.stream_rfm_measures, [LINES], "totals"),
        (streams.stream_category_pairs, [LINES], "counts"),
    ],
)
def test_stream_recovers_from_restarts_crashes_and_replays(
    spark, messy_shop, tmp_path, job, streamed, last_table
):
    output = tmp_path / "output"
    job(spark, write_source_batch(tmp_path / "source", streamed, 0), str(output))

    source = write_source_batch(tmp_path / "source", streamed, 1)
    with interrupted_before(f"/{last_table}/_batches/1."):
        job(spark, source, str(output))
    job(spark, source, str(output))

    # Delete the commit log entry so that Spark replays the batch that was just written.
    commit_files = [
        *output.glob("*/_progress/commits/1"),
        *output.glob("*/_progress/commits/.1.crc"),
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()

    result = job(
        spark, write_source_batch(tmp_path / "source", streamed, 2), str(output)
    )
    assert_matches_sql(result, messy_shop, getattr(streams_sql, job.__name__.upper()))


def test_backlog_is_split_into_micro_batches(spark, messy_shop, tmp_path):
    for batch_id in range(NUM_BATCHES):
        source = write_source_batch(tmp_path / "source", [ORDERS], batch_id)
    orders = read_stream(TableFolder(spark, source), ORDERS, bytes_per_batch=1)
    staged = OrderStagingStream(orders, str(tmp_path / "output")).catch_up()
    assert len(list(tmp_path.glob("output/sales_orders/batch=*"))) == NUM_BATCHES
    assert_matches_sql(staged, messy_shop, streams_sql.STREAM_STAGE_ORDERS)


def test_micro_batches_clean_up_intermediate_results(spark, tmp_path):
    checkpoint_dir = Path(urlparse(get_shared_folder(spark)).path)
    paths_before = set(checkpoint_dir.iterdir())
    for batch_id in range(2):
        streams.stream_category_pairs(
            spark,
            write_source_batch(tmp_path / "in", [LINES], batch_id),
            str(tmp_path / "out"),
        )
    assert set(checkpoint_dir.iterdir()) == paths_before
