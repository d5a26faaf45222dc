"""Tests that each job exactly matches its reference SQL, where one exists, on dirty and empty input tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tillhouse.cli import jobs
from tillhouse.plans import models


def get_reference_sql(name: str) -> str | None:
    module = jobs()[name].__module__
    return (
        None
        if module == models.__name__
        else getattr(importlib.import_module(f"{module}_sql"), name.upper(), None)
    )


def check_job(spark, name: str, messy_shop: str, empty_shop: str) -> None:
    messy_result_df, empty_result_df = (
        jobs()[name](spark, data_dir) for data_dir in (messy_shop, empty_shop)
    )
    if reference_sql := get_reference_sql(name):
        assert_matches_sql(messy_result_df, messy_shop, reference_sql)
        assert_matches_sql(empty_result_df, empty_shop, reference_sql)
    else:
        assert empty_result_df.dtypes == messy_result_df.dtypes
        assert all(
            row.asDict().get("row_count") == 0 for row in empty_result_df.collect()
        )
    assert not messy_result_df.isEmpty(), "the dirty tables give this job nothing to do"


@pytest.fixture(scope="module")
def checks(request, spark, messy_shop, empty_shop):
    """Run the selected job checks concurrently, since jobs on small inputs spend most of their time waiting."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(check_job, spark, name, messy_shop, empty_shop)
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", jobs())
def test_job(checks, name):
    checks[name].result()
