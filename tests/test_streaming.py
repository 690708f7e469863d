"""Streaming results match the batch SQL regardless of file order, batch size and restarts."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import shops
from tests.compare import assert_same, sql
from tillbook.jobs.month_close import close_month
from tillbook.sources import tables
from tillbook.sources.schemas import LINES, SheetError
from tillbook.sources.shop import Shop
from tillbook.sources.tables import Table, Warehouse
from tillbook.streaming import alerts, catalog, ingest, totals
from tillbook.streaming.feed import Feed

STREAMS = [
    ingest.ingest_new_rows,
    totals.stream_hourly_sales,
    totals.stream_daily_profit,
    totals.stream_stock_status,
    totals.stream_credit_totals,
    alerts.stream_unmatched_lines,
    catalog.stream_catalog_history,
]
DELIVERY_COUNT = 4


class LandingZone:
    """Randomly splits the messy shop's rows into deliveries of one file per sheet."""

    def __init__(self, folder):
        self.folder = folder
        self.sheets = shops.messy_shop(seed=1)
        for sheet_rows in self.sheets.values():
            random.Random(0).shuffle(sheet_rows)

    def deliver(self, *indices):
        for name, sheet_rows in self.sheets.items():
            (self.folder / name).mkdir(parents=True, exist_ok=True)
            for index in indices:
                # Files must appear atomically, so write to a name that Spark ignores, then rename.
                temp_path = self.folder / name / f"_{index}"
                pq.write_table(
                    shops.table(name, sheet_rows[index::DELIVERY_COUNT]), temp_path
                )
                temp_path.rename(temp_path.with_name(f"{index}.parquet"))


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path / "landing")


@pytest.fixture(params=STREAMS, ids=lambda job: job.__name__)
def stream(request, spark, landing, messy_shop, tmp_path):
    job = request.param
    static_kwargs = (
        {"location": messy_shop} if job is totals.stream_stock_status else {}
    )
    return partial(
        job,
        spark,
        str(landing.folder),
        output=str(tmp_path / "tables"),
        **static_kwargs,
    )


@pytest.fixture
def expected(stream, messy_shop):
    return sql(messy_shop, "FROM {{" + stream.func.__name__ + "}}")


def test_small_batches_restarts_and_compaction(stream, landing, expected, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_PARTS", 2)
    landing.deliver(0)
    stream()
    landing.deliver(1, 2, 3)
    assert_same(stream(files_per_batch=1), expected)
    assert_same(stream(), expected)


def test_exactly_once_despite_crash_after_any_commit(
    stream, landing, expected, monkeypatch
):
    landing.deliver(0, 1)
    stream()
    original_commit = Table.commit
    crashed_tables = set()

    def commit_and_crash_once(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        if table.name not in crashed_tables:
            crashed_tables.add(table.name)
            raise OSError("power cut")

    landing.deliver(2)
    monkeypatch.setattr(Table, "commit", commit_and_crash_once)
    while True:
        try:
            stream()
            break
        except StreamingQueryException as error:
            assert "power cut" in str(error)
    assert crashed_tables
    landing.deliver(3)
    assert_same(stream(), expected)


def test_empty_files_produce_empty_table(stream, landing):
    landing.sheets = shops.make_empty_shop()
    landing.deliver()
    assert stream().isEmpty()
    landing.deliver(0)
    assert stream().isEmpty()


def test_ingested_rows_are_unchanged_and_survive_month_close(spark, landing, tmp_path):
    master_sheets = {
        name: landing.sheets[name] for name in ("productos", "snapshots_inventario")
    }
    shop = shops.write(tmp_path / "shop", master_sheets)
    landing.deliver(0, 1)
    ingest.ingest_new_rows(spark, str(landing.folder), shop)
    close_month(spark, shop, shop)
    landing.deliver(2, 3)
    ingest.ingest_new_rows(spark, str(landing.folder), shop)
    assert_same(Warehouse(spark, shop).table("gastos").read(), landing.sheets["gastos"])
    assert_same(
        Shop(spark, shop).raw_tiers(LINES).drop("archivada"), landing.sheets[LINES.name]
    )


def write_landing_lines(landing, without):
    landing.deliver()
    lines = shops.table(LINES.name, shops.make_small_shop()[LINES.name]).drop_columns(
        without
    )
    pq.write_table(lines, landing.folder / LINES.name / "from the till.parquet")


def test_lines_without_arrival_time_get_load_time_and_are_archived(
    spark, landing, tmp_path
):
    shop = shops.write(tmp_path / "shop", shops.make_small_shop() | {LINES.name: []})
    write_landing_lines(landing, without="recibido")
    ingest.ingest_new_rows(spark, str(landing.folder), shop, load_time=shops.JULY)
    assert_same(Shop(spark, shop).raw(LINES), shops.make_small_shop()[LINES.name])
    close_month(spark, shop, shop)
    assert Shop(spark, shop).raw(LINES).isEmpty()


def test_missing_column_in_one_file_rejects_whole_batch(spark, landing, tmp_path):
    landing.deliver(0)
    write_landing_lines(landing, without="cantidad")
    with pytest.raises(StreamingQueryException, match="lacks the column.s. cantidad"):
        ingest.ingest_new_rows(spark, str(landing.folder), str(tmp_path / "shop"))
    assert not Warehouse(spark, str(tmp_path / "shop")).table(LINES.name).exists()


def test_streaming_totals_fail_to_start_on_missing_column(spark, landing):
    write_landing_lines(landing, without="cantidad")
    with pytest.raises(SheetError, match="cantidad"):
        totals.stream_daily_profit(spark, str(landing.folder))


def test_stream_with_trigger_interval_keeps_processing_new_files(
    spark, landing, tmp_path
):
    landing.deliver(0)
    feed = Feed(spark, str(landing.folder), interval="1 second")
    table = Warehouse(spark, str(tmp_path / "shop")).table(LINES.name)
    query = feed.start(feed.raw(LINES), table, table.append)
    try:
        query.processAllAvailable()
        landing.deliver(1, 2, 3)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same(table.read(), landing.sheets[LINES.name])


def test_rejects_table_with_missing_checkpoint(spark, landing, tmp_path):
    landing.deliver(0)
    warehouse = Warehouse(spark, str(tmp_path / "shop"))
    warehouse.table(LINES.name).append(
        spark.createDataFrame([], LINES.schema), "batch-0"
    )
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        ingest.ingest_new_rows(spark, str(landing.folder), warehouse.root)
    assert not spark.streams.active
