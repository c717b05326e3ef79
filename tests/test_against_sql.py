"""Every job with a SQL statement returns what the statement returns, on DuckDB."""

import os

import pytest

from salescope import jobs
from salescope.plans.sql import available, reference_sql
from tests.compare import assert_same
from tests.conftest import data_root

# The two streaming jobs need their input laid out as load files first; test_streaming.py
# checks them against the same statements.
STREAMING = {"fact_stream_ingest", "customer_material_month_streaming"}
BATCH = [n for n in available() if n not in STREAMING]


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_sql(spark, name):
    tables = os.path.join(data_root(), "sf0.01")
    assert_same(getattr(jobs, name)(spark, tables), tables, reference_sql(name))


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_sql_on_odd_tables(spark, name):
    tables = os.path.join(data_root(), "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd tables next to the scale folders")
    assert_same(getattr(jobs, name)(spark, tables), tables, reference_sql(name))
