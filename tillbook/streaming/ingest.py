"""Append newly captured rows to the raw sheets."""

from datetime import datetime, timedelta
from functools import partial
from time import monotonic
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, to_date

from tillbook.clock import DEFAULT_LOAD_TIME
from tillbook.operators.cleaning import fill_arrival_time
from tillbook.operators.joins import union_all
from tillbook.sources.schemas import EXPENSES, LINES, SALES, Sheet
from tillbook.sources.tables import Warehouse
from tillbook.streaming.feed import FILES_PER_BATCH, Feed, await_all

INGESTED_SHEETS = (SALES, LINES, EXPENSES)


def count_arrivals_by_day(df: DataFrame, sheet: Sheet) -> DataFrame:
    """Count a sheet's total and distinct raw rows by arrival date."""
    return (
        df.groupBy(sheet.columns)
        .count()
        .groupBy(lit(sheet.name).alias("tabla"), to_date("recibido").alias("dia"))
        .agg(F.sum("count").alias("filas"), count("*").alias("filas_distintas"))
    )


def ingest_new_rows(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Append landed sales, lines and expenses verbatim to the shop at ``output``, exactly once.

    A missing ``recibido`` defaults to ``load_time``, plus the elapsed time if ``interval`` is set.
    A file with a missing column fails the stream until the file is fixed. The job may run
    concurrently with a month close. Returns daily control totals of the stored sheets.
    """
    feed = Feed(spark, landing, files_per_batch, interval)
    warehouse = Warehouse(spark, output)
    tables = {sheet: warehouse.table(sheet.name) for sheet in INGESTED_SHEETS}
    start_time = monotonic()

    def write_batch(sheet: Sheet, batch_df: DataFrame, label: str) -> None:
        _require_columns(batch_df, sheet)
        now = load_time + timedelta(
            seconds=int(monotonic() - start_time) if interval else 0
        )
        tables[sheet].append(fill_arrival_time(batch_df.drop("file_path"), now), label)

    await_all(
        feed.start(
            feed.raw(sheet).select("*", "_metadata.file_path"),
            table,
            partial(write_batch, sheet),
        )
        for sheet, table in tables.items()
    )
    return union_all(
        count_arrivals_by_day(t.read(sheet.schema), sheet)
        for sheet, t in tables.items()
    )


def _require_columns(batch_df: DataFrame, sheet: Sheet) -> None:
    """Raise if a file in the batch is missing a required column.

    A missing column reads as all nulls, so only files with an all-null column are opened.
    """
    min_non_null_count = least(
        *map(count, (name for name in sheet.cells if name not in sheet.optional))
    )
    files_to_check = (
        batch_df.groupBy("file_path")
        .agg(min_non_null_count.alias("values"))
        .filter(col("values") == 0)
    )
    for path in (unquote(row.file_path) for row in files_to_check.collect()):
        sheet.require_cells(batch_df.sparkSession.read.parquet(path).columns, path)
