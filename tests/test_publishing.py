"""Test published output as seen by an external reader that does not use this library."""

import duckdb
import pytest
from pyspark.sql.functions import assert_true, col
from tests.compare import rows
from tests.shops import JULY
from tillbook.files import Folder
from tillbook.plans.finance.model import monthly_finance
from tillbook.sources.publishing import PublishError
from tillbook.sources.tables import Warehouse


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a shop, año 1")).published("numbers")


def read_published_rows(path, columns="*"):
    return sorted(
        duckdb.sql(f"SELECT {columns} FROM '{path}/**/*.parquet'").fetchall(), key=repr
    )


def test_failed_write_preserves_published_rows_and_allows_later_writes(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(PublishError, match="numbers"):
        table.replace(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    table.stage(spark.range(50, 60))
    assert read_published_rows(table.path) == [(0,), (1,)]
    table.replace(spark.range(7, 9))
    assert read_published_rows(table.path) == [(7,), (8,)]
    assert table.unused_folders() and table.path not in table.unused_folders()


@pytest.mark.parametrize(
    "failing", [{2}, {2, 3}], ids=["undone at once", "undone by the next run"]
)
def test_interrupted_directory_swap_rolls_back(spark, table, monkeypatch, failing):
    table.replace(spark.range(5))
    table.replace(spark.range(1))
    original_move, move_calls = Folder.move_to, []

    def flaky_move(folder, path):
        move_calls.append(path)
        if len(move_calls) in failing:
            raise OSError("power cut")
        original_move(folder, path)

    monkeypatch.setattr(Folder, "move_to", flaky_move)
    with pytest.raises(PublishError):
        table.replace(spark.range(9))
    if 3 in failing:
        table.stage(spark.range(9))
    assert read_published_rows(table.path) == [(0,)]
