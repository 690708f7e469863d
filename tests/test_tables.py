from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from tests import shops
from tests.compare import assert_same
from tillbook import session
from tillbook.files import Folder
from tillbook.sources import tables
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.tables import Warehouse


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a shop, año 1")).table("numbers")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_missing_table_reads_as_empty_only_with_explicit_schema(spark, table):
    assert not table.exists()
    assert table.read(spark.range(1).schema).isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_retried_append_does_not_duplicate_rows(spark, table):
    table.append(spark.range(0, 2), "first")
    table.append(spark.range(2, 3), "second")
    table.append(spark.range(2, 4), "second")
    assert ids(table.read()) == [0, 1, 2, 3]


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, table):
    snapshot_df = table.replace(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 2], [1, 2])


def test_replace_preserves_concurrent_appends(spark, table):
    table.append(spark.range(0, 2))
    read_version = table.version()
    table.append(spark.range(5, 6))
    table.replace(spark.range(1, 2), through=read_version)
    assert ids(table.read()) == [1, 5]


def test_compaction_rewrites_only_latest_parts(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_PARTS", 3)
    monkeypatch.setattr(tables, "_MARKERS_PER_FOLDER", 4)
    table.replace(spark.range(-100, 0))
    rewritten = []
    for batch_id in range(14):
        table.append(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
        table.compact(
            lambda parts: rewritten.append(table.read(parts=parts)) or rewritten[-1]
        )
    assert ids(table.read()) == list(range(-100, 14))
    assert [df.count() for df in rewritten] == [3, 3, 3, 9, 3]
    assert len(table.parts()) == 5 and len(table.labels()) == 14


def test_old_commit_markers_are_listed_once(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "_MARKERS_PER_FOLDER", 3)
    path = table.stage(spark.range(1))
    for batch_id in range(31):
        table.commit(path, f"batch-{batch_id}")
    list_names, calls = Folder.names, []
    monkeypatch.setattr(
        Folder, "names", lambda folder: calls.append(folder) or list_names(folder)
    )
    assert table.version() == 31 and len(calls) == 3


def test_only_superseded_and_uncommitted_folders_are_unused(spark, table):
    table.replace(spark.range(1))
    superseded_path = table.parts()[0].path
    staged_path = table.stage(spark.range(2))
    table.replace(spark.range(3))
    assert set(table.unused_folders()) == {superseded_path, staged_path}


def test_label_must_be_valid_in_file_name(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "a/b")


def test_seeded_warehouse_does_not_modify_seed(spark, tmp_path):
    seed = shops.write(tmp_path / "seed", {"categorias": [("1", "Uno")]})
    seeded_table = Warehouse(spark, str(tmp_path / "copy"), seed=seed).table(
        "categorias"
    )
    seeded_table.append(seeded_table.read())
    assert seeded_table.read().count() == 2
    assert [path.name for path in Path(seed).iterdir()] == ["categorias.parquet"]


def test_self_seeded_warehouse_does_not_duplicate_parts(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).table("numbers").append(spark.range(2))
    warehouse = Warehouse(spark, f"file://{tmp_path}", seed=str(tmp_path))
    assert ids(warehouse.table("numbers").read()) == [0, 1]


def test_appends_to_initially_partitioned_table(spark, tmp_path):
    initial_df = spark.range(2).withColumn("year", lit(2024))
    initial_df.write.partitionBy("year").parquet(str(tmp_path / "numbers.parquet"))
    table = Warehouse(spark, str(tmp_path)).table("numbers")
    table.append(spark.range(2, 3))
    assert ids(table.read()) == [0, 1, 2]


@pytest.mark.parametrize("fold_parts", [2, 3, 16])
def test_upserts_insert_update_and_delete(spark, table, monkeypatch, fold_parts):
    monkeypatch.setattr(tables, "FOLD_PARTS", fold_parts)
    stock = KeyedTable(table, "code string, units int", ["code"])
    batches = [{"a": 1, None: 2}, {"b": 3, None: 4}, {"a": 0, "c": 5}, {"a": 6, "b": 0}]
    for batch_id in [0, 1, 2, 3, 1]:
        changes_df = spark.createDataFrame(
            batches[batch_id].items(), "code string, units int"
        )
        stock.upsert(changes_df, f"batch-{batch_id}", delete=col("units") == 0)
    assert_same(stock.read(), [("a", 6), ("c", 5), (None, 4)])
    keys_df = spark.createDataFrame([(None,), ("b",)], "code string")
    assert_same(stock.matching(keys_df), [(None, 4)])
    for batch_id, code in enumerate("cz", 4):
        changes_df = spark.createDataFrame([(code, 0)], "code string, units int")
        stock.upsert(changes_df, f"batch-{batch_id}", delete=lit(True))
    assert_same(stock.read(), [("a", 6), (None, 4)])
    assert len(table.parts()) <= fold_parts


def test_scratch_folders_use_shared_folder_and_support_scoped_cleanup(spark):
    session_path = Path(session.create_scratch_folder(spark).removeprefix("file:"))
    with session.short_lived_scratch():
        scoped_path = Path(session.create_scratch_folder(spark).removeprefix("file:"))
        assert scoped_path.exists()
    assert session_path.parent == Path(
        session.get_shared_folder(spark).removeprefix("file:")
    )
    assert session_path.exists() and not scoped_path.exists()


def test_cluster_requires_configured_shared_folder():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(mock_spark)
