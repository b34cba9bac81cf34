"""Every job that has a reference statement returns exactly its rows, on clean and on odd tables."""

from __future__ import annotations

import pytest

from seqferry import jobs
from tests.compare import assert_same_rows, reference_names, reference_sql

NAMES = reference_names()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_tables(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, reference_sql(name))
