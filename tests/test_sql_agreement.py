"""Check that each job with a DuckDB reference query returns exactly the same result as that query."""

import importlib
import inspect
from collections import ChainMap

import pytest

from dockledger import saved_runs
from dockledger.cli import JOB_PACKAGES, find_jobs
from tests.support import assert_matches_sql

JOBS = find_jobs() | dict(inspect.getmembers(saved_runs, inspect.isfunction))
STATEMENTS = ChainMap(
    *(
        vars(importlib.import_module(f"dockledger.{name}.duckdb_sql"))
        for name in JOB_PACKAGES
    )
)


@pytest.mark.parametrize("name", [name for name in JOBS if name.upper() in STATEMENTS])
def test_job_matches_reference_sql(spark, rough_data, name):
    assert (
        assert_matches_sql(
            JOBS[name](spark, rough_data), STATEMENTS[name.upper()], rough_data
        )
        > 0
    )


@pytest.mark.parametrize(
    "name", ["item_master", "inbound_transfer_orders", "work_order_close_history"]
)
def test_large_table_plan_matches_reference_sql(spark, sample_data, as_if_large, name):
    assert (
        assert_matches_sql(
            JOBS[name](spark, sample_data), STATEMENTS[name.upper()], sample_data
        )
        > 0
    )
