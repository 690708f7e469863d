"""The month close: snapshot stock, archive the current rows, verify the copy, then purge them."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit

from tillbook.clock import DEFAULT_CLOSE_TIME, DEFAULT_RUN_TIME, month_key
from tillbook.functions import cells, periods
from tillbook.functions.money import cast_decimals_to_double
from tillbook.jobs.nightly import refresh_dashboard
from tillbook.operators.cleaning import prepare_lines
from tillbook.operators.copies import compare_row_counts
from tillbook.operators.joins import union_all
from tillbook.plans.stock.model import INVENTORY_TABLE, compute_stock_levels
from tillbook.session import run_concurrently
from tillbook.sources.schemas import (
    ARCHIVES,
    EXPENSES,
    LINES,
    PRODUCTS,
    SNAPSHOTS,
    Sheet,
)
from tillbook.sources.shop import CLOSE_JOURNAL, CLOSE_LABEL, Shop
from tillbook.sources.tables import Warehouse

log = logging.getLogger(__name__)


class CloseError(RuntimeError):
    """Raised when the close aborts. No rows have been purged unless they were safely archived."""


@dataclass(frozen=True)
class CloseBatch:
    """A current sheet as of ``version``, split into rows to archive and rows to retain."""

    version: int
    rows: DataFrame
    later_rows: DataFrame


def is_in_batch(cutoff: datetime) -> Column:
    """Return whether a close at ``cutoff`` includes a row, by arrival time rather than sale date."""
    return isnotnull("recibido") & (
        col("recibido") <= periods.timestamp_ntz_literal(cutoff)
    )


def build_snapshot_rows(stock_levels: DataFrame, month: str) -> DataFrame:
    """Format stock levels as new rows for the snapshot sheet, which has string columns."""
    stock = cells.format_decimal(col("stock_actual"))
    return stock_levels.select(
        "id_producto", lit(month).alias("mes"), stock.alias("stock_cierre")
    )


def get_product_snapshots(shop: Shop) -> DataFrame:
    """Return the parsed snapshots, excluding rows with a null product id."""
    return shop.parsed(SNAPSHOTS).filter(isnotnull("id_producto"))


class MonthClose:
    """Closes the month before ``run_time``, including every row received up to that time.

    The close first records its batches in a journal, and labels each write with its month. A retry
    after a failure at any point, even hours later, processes the same rows and skips committed
    writes. No changes are visible to reports until the last step has committed.

    If any product already has a snapshot for the month when the close begins, nothing is moved: no
    more snapshots are written for that month, so archived lines would never be deducted from stock.
    """

    def __init__(self, warehouse: Warehouse, run_time: datetime):
        self.warehouse = warehouse
        self.run_time = run_time
        self.month = month_key(run_time, -1)
        self.label = f"{CLOSE_LABEL}{self.month}"

    def run(self) -> None:
        """Run all remaining steps."""
        for step in self.steps():
            log.info("%s: %s done", self.label, step)
        # Expenses are never archived, so compact their many small appends here.
        expenses = self.warehouse.table(EXPENSES.name)
        expenses.compact(lambda parts: expenses.read(parts=parts))

    def steps(self) -> Iterator[str]:
        """Run the close, yielding the name of each step once it has committed."""
        shop = Shop(self.warehouse.spark, self.warehouse)
        if other_closes := shop.unfinished_closes - {self.label}:
            raise CloseError(f"{min(other_closes)} has to be finished first")
        if not self._done(CLOSE_JOURNAL):
            if not self._may_begin(shop):
                return
            self._freeze_batches(shop)
        elif not shop.unfinished_closes:
            return
        batches = self._frozen_batches(shop)
        yield "freeze"

        self._snapshot(shop, batches[LINES])
        yield "snapshot"
        for sheet, batch in batches.items():
            self._archive(sheet, batch)
            yield f"archive {sheet.name}"
        self._verify(batches)
        yield "verify"
        for sheet, batch in batches.items():
            self._purge(sheet, batch)
            yield f"purge {sheet.name}"

    def _may_begin(self, shop: Shop) -> bool:
        shop.require(*ARCHIVES, *ARCHIVES.values(), PRODUCTS, SNAPSHOTS)
        if shop.products().isEmpty():
            raise CloseError(
                "the inventory is empty, so there is no stock to carry forward"
            )
        if (
            existing_snapshot := get_product_snapshots(shop)
            .filter(col("mes") == self.month)
            .first()
        ):
            log.warning(
                "%s moves nothing: %s has its snapshot already",
                self.label,
                existing_snapshot[0],
            )
        return not existing_snapshot

    def _freeze_batches(self, shop: Shop) -> None:
        """Journal each current sheet's version, the cutoff time and the number of rows to move."""
        entries = union_all(
            shop.raw(sheet).select(
                lit(self.month).alias("mes"),
                lit(sheet.name).alias("tabla"),
                lit(self.run_time.isoformat(" ")).alias("corte"),
                lit(shop.version(sheet)).cast("bigint").alias("version"),
                count_if(is_in_batch(self.run_time)).alias("filas"),
            )
            for sheet in ARCHIVES
        )
        self.warehouse.table(CLOSE_JOURNAL).append(entries, self.label)

    def _frozen_batches(self, shop: Shop) -> dict[Sheet, CloseBatch]:
        journal = (
            self.warehouse.table(CLOSE_JOURNAL).read().filter(col("mes") == self.month)
        )
        entries = {entry.tabla: entry for entry in journal.collect()}
        batches = {}
        for sheet in ARCHIVES:
            entry = entries[sheet.name]
            log.info("%s takes %d rows of %s", self.label, entry.filas, sheet.name)
            batch_parts = [
                part for part in shop.parts(sheet) if part.number <= entry.version
            ]
            df = shop.verbatim(sheet, batch_parts)
            in_batch = is_in_batch(datetime.fromisoformat(entry.corte))
            batches[sheet] = CloseBatch(
                entry.version, df.filter(in_batch), df.filter(~in_batch)
            )
        return batches

    def _snapshot(self, shop: Shop, lines_batch: CloseBatch) -> None:
        """Append a stock snapshot that deducts exactly the lines about to be archived."""
        if self._done(SNAPSHOTS.name):
            return
        stock_levels = compute_stock_levels(
            shop.products(), shop.parsed(SNAPSHOTS), prepare_lines(lines_batch.rows)
        )
        self.warehouse.table(SNAPSHOTS.name).append(
            build_snapshot_rows(stock_levels, self.month), self.label
        )

    def _archive(self, sheet: Sheet, batch: CloseBatch) -> None:
        archive_name = ARCHIVES[sheet].name
        if not (self._done(archive_name) and self._is_archived(sheet, batch)):
            self.warehouse.table(archive_name).append(batch.rows, self.label)

    def _verify(self, batches: dict[Sheet, CloseBatch]) -> None:
        checks = (
            partial(self._is_archived, sheet, batch) for sheet, batch in batches.items()
        )
        for sheet, is_archived in zip(
            batches, run_concurrently(self.warehouse.spark, *checks)
        ):
            if not is_archived:
                raise CloseError(
                    f"{ARCHIVES[sheet].name} differs from the rows copied to it"
                )

    def _purge(self, sheet: Sheet, batch: CloseBatch) -> None:
        if not self._done(sheet.name):
            self.warehouse.table(sheet.name).replace(
                batch.later_rows, self.label, batch.version
            )

    def _is_archived(self, sheet: Sheet, batch: CloseBatch) -> bool:
        """Read back this close's archive part and return whether it matches the batch row for row."""
        archive = self.warehouse.table(ARCHIVES[sheet].name)
        parts = [part for part in archive.parts() if part.label == self.label]
        row_counts = compare_row_counts(
            batch.rows, archive.read(batch.rows.schema, parts)
        )
        return row_counts.filter(col("en_origen") != col("en_copia")).isEmpty()

    def _done(self, table_name: str) -> bool:
        return self.label in self.warehouse.table(table_name).labels()


def close_preview(
    spark: SparkSession, location: str, close_time: datetime = DEFAULT_CLOSE_TIME
) -> DataFrame:
    """Count the rows that a close would archive and retain, by arrival month."""
    shop = Shop(spark, location)
    in_batch = is_in_batch(close_time)
    return union_all(
        shop.raw(sheet)
        .groupBy(lit(sheet.name).alias("tabla"), periods.month("recibido").alias("mes"))
        .agg(
            count_if(in_batch).alias("por_archivar"),
            count_if(in_batch & cells.text(sheet.key).isNull()).alias("sin_id"),
            count_if(~in_batch).alias("posteriores"),
        )
        for sheet in ARCHIVES
    )


def close_month(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    close_time: datetime = DEFAULT_CLOSE_TIME,
) -> DataFrame:
    """Close last month, or resume an interrupted close, and return the month's stock snapshots."""
    warehouse = Warehouse(spark, output, seed=location)
    close = MonthClose(warehouse, close_time)
    close.run()
    return cast_decimals_to_double(
        get_product_snapshots(Shop(spark, warehouse)).filter(col("mes") == close.month)
    )


def month_end_cycle(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    close_time: datetime = DEFAULT_CLOSE_TIME,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Close last month, refresh the dashboard, and return this month's opening inventory."""
    warehouse = Warehouse(spark, output, seed=location)
    MonthClose(warehouse, close_time).run()
    refresh_dashboard(Shop(spark, warehouse, run_time), warehouse)
    return warehouse.published(INVENTORY_TABLE).read()
