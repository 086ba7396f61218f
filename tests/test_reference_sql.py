"""Queries against their DuckDB reference SQL over the sf0.01 and odd tables."""

import os

import pytest

from quayside import jobs
from quayside.oracles import reference_sql

from reference_compare import compare

CHECKED = sorted(n for n in reference_sql() if hasattr(jobs, n))


def test_incremental_history_matches_full_history_sql(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    only_spark, only_sql = compare(jobs.incremental_customers_history(spark, root),
                                   reference_sql()["incremental_customers_history"], root)
    assert not only_spark and not only_sql
