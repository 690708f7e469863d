"""Compare each batch job that can be expressed in SQL with its reference query."""

import pytest

from tests.compare import assert_close, assert_same, connect
from tillbook import crosscheck
from tillbook.cli import JOBS

FLOAT_SUM_JOBS = {"price_elasticity", "profit_bridge"}
BATCH_JOBS = [
    name for name in crosscheck.names() if "streaming" not in JOBS[name].__module__
]

parametrize_batch_jobs = pytest.mark.parametrize("name", BATCH_JOBS)


def assert_job_matches_sql(spark, name, location):
    expected = connect(location).sql(crosscheck.build_statement(name))
    actual_df = JOBS[name](spark, location)
    expected_rows = expected.fetchall()
    assert actual_df.columns == list(expected.columns)
    (assert_close if name in FLOAT_SUM_JOBS else assert_same)(actual_df, expected_rows)
    return expected_rows


@parametrize_batch_jobs
def test_matches_sql_on_typical_data(spark, small_shop, name):
    assert_job_matches_sql(spark, name, small_shop)


@parametrize_batch_jobs
def test_matches_sql_on_dirty_data_with_cluster_settings(
    spark, messy_shop, like_a_cluster, name
):
    assert assert_job_matches_sql(
        spark, name, messy_shop
    ), "the messy shop should give this job something to find"


@parametrize_batch_jobs
def test_matches_sql_or_raises_on_empty_sheets(spark, empty_shop, name):
    if name in ("close_month", "month_end_cycle", "load_and_close"):
        with pytest.raises(RuntimeError, match="inventory is empty"):
            JOBS[name](spark, empty_shop)
    else:
        assert_job_matches_sql(spark, name, empty_shop)
