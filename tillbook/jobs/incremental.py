"""Maintain profit totals incrementally from new rows, including late-arriving data."""

import hashlib
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when
from pyspark.sql.types import StructType

from tillbook.clock import DEFAULT_RUN_TIME, get_close_time, month_key
from tillbook.files import Folder
from tillbook.functions.money import AMOUNT_TYPE, cast_decimals_to_double, sum_amount
from tillbook.jobs.month_close import is_in_batch
from tillbook.operators.cleaning import (
    filter_paid_sales,
    prepare_expenses,
    prepare_lines,
    prepare_sales,
)
from tillbook.operators.joins import build_key_range_filter, union_all
from tillbook.operators.pairing import (
    SALE_AMOUNTS,
    line_totals,
    count_sale_rows,
    weight_by_sale_row_count,
)
from tillbook.operators.sizing import aggregate_in_tasks
from tillbook.plans.finance.model import (
    PERIOD_AMOUNTS,
    aggregate_expenses,
    profit_metrics,
)
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.schemas import (
    EXPENSES,
    LINES,
    LINES_ARCHIVE,
    SALES,
    SALES_ARCHIVE,
    Sheet,
)
from tillbook.sources.shop import CLOSE_LABEL, Shop
from tillbook.sources.tables import Part, Warehouse

MONTHLY_TOTALS_TABLE = "finanzas_mensuales"

# Sales with an unparseable timestamp are assigned to the run's month at read time.
_UNDATED = "sin fecha"
_INPUT_SHEETS = (SALES, SALES_ARCHIVE, LINES, LINES_ARCHIVE, EXPENSES)
_LABEL_TIME_FORMAT = "%Y%m%dT%H%M%S.%f"


class ProfitTotals:
    """Stored revenue, gross profit and expenses per ``period``, which is ``mes`` or ``dia``.

    A new line may belong to an existing sale and vice versa, so each increment is also stored as
    per-sale state: each paid sale's row count per period, and each sale's line totals. The delta
    is then new sales joined to all lines, plus existing sales joined to new lines. No raw row is
    cleaned twice, and only the periods that change are written.

    A period appears once it has an expense or a paid sale, which must have lines if
    ``needs_lines`` is set.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, period: str, needs_lines: bool = False
    ):
        self.period = period
        self._join_type = "inner" if needs_lines else "left"
        key_ddl = f"{period} {'date' if period == 'dia' else 'string'}"
        amounts_ddl = ", ".join(f"{amount} {AMOUNT_TYPE}" for amount in PERIOD_AMOUNTS)
        self.table = warehouse.table(name)
        self._totals = KeyedTable(
            self.table,
            f"{key_ddl}, {amounts_ddl}, utilidad_previa {AMOUNT_TYPE}, carga string",
            [period],
        )
        self._digests = warehouse.table(f"{name}_por_venta")
        self._schema = StructType.fromDDL(
            f"id_venta string, {key_ddl}, copias bigint, {amounts_ddl}"
        )

    def applied(self) -> list[str]:
        """Return the labels of the committed increments, oldest first."""
        return self.table.labels()

    def read(self, reporting_period: Column | None = None) -> DataFrame:
        """Return the exact totals by stored period, or by ``reporting_period`` if given.

        ``utilidad_anterior`` is the net profit before the latest increment, or the current net
        profit if only the initial load has run.
        """
        is_restated = col("carga").isin(self.applied()[1:][-1:])
        previous_profit = when(is_restated, col("utilidad_previa")).otherwise(
            _exact_profit()
        )
        period = (
            self.period
            if reporting_period is None
            else reporting_period.alias(self.period)
        )
        return (
            self._totals.read()
            .groupBy(period)
            .agg(
                *(sum_amount(amount).alias(amount) for amount in PERIOD_AMOUNTS),
                F.round(F.sum(previous_profit).cast(AMOUNT_TYPE), 2).alias(
                    "utilidad_anterior"
                ),
            )
        )

    def apply(
        self,
        sales: DataFrame,
        lines: DataFrame,
        expenses: DataFrame,
        label: str,
        full_refresh: bool = False,
    ) -> None:
        """Add cleaned rows to the totals. Retries with the same label are idempotent.

        With ``full_refresh``, the rows replace everything loaded previously.
        """
        if self._totals.has(label):
            return
        aggregates = union_all(
            [
                _aggregate_by_sale(
                    filter_paid_sales(sales),
                    lambda df: count_sale_rows(df, self.period),
                ),
                _aggregate_by_sale(lines.filter(isnotnull("id_venta")), line_totals),
                aggregate_expenses(self.period, expenses),
            ]
        ).to(self._schema)
        write_state = self._digests.replace if full_refresh else self._digests.append
        new_state = write_state(aggregates.sortWithinPartitions("id_venta"), label)
        old_state = (
            new_state.limit(0)
            if full_refresh
            else self.digests_near(new_state.dropna(subset="id_venta"))
        )
        self._restate(self._changes(old_state, new_state), label, full_refresh)
        self._digests.compact(self._merged)

    def digests_near(self, df: DataFrame) -> DataFrame:
        """Read the state for the sales in ``df``, pruned by key range; may include a few other sales."""
        return self._counted(self._digests.parts()).filter(
            build_key_range_filter(df, "id_venta")
        )

    def _counted(self, parts: list[Part]) -> DataFrame:
        """Read committed state only: compacted parts and those whose label is in the totals table."""
        applied_labels = set(self.applied())
        committed_parts = [
            part for part in parts if part.is_fold or part.label in applied_labels
        ]
        return self._digests.read(self._schema, committed_parts)

    def _merged(self, parts: list[Part]) -> DataFrame:
        state = self._counted(parts)
        row_count = F.sum("copias").alias("copias")
        sales = _aggregate_by_sale(
            self._sales_in(state),
            lambda df: df.groupBy("id_venta", self.period).agg(row_count),
        )
        amounts = [sum_amount(amount).alias(amount) for amount in SALE_AMOUNTS]
        lines = _aggregate_by_sale(
            self._lines_in(state), lambda df: df.groupBy("id_venta").agg(*amounts)
        )
        return union_all([sales, lines]).to(self._schema).orderBy("id_venta")

    def _sales_in(self, state: DataFrame) -> DataFrame:
        return state.filter(isnotnull("copias")).select(
            "id_venta", self.period, "copias"
        )

    def _lines_in(self, state: DataFrame) -> DataFrame:
        return state.filter(isnotnull("ingresos")).select("id_venta", *SALE_AMOUNTS)

    def _changes(self, old_state: DataFrame, new_state: DataFrame) -> DataFrame:
        """Compute the deltas by period. The state has too few rows per sale to skew these joins."""
        new_sales = self._sales_in(new_state)
        new_lines = self._lines_in(new_state)
        early_lines = self._lines_in(old_state).join(new_sales, "id_venta", "left_semi")
        joined_dfs = [
            new_sales.join(
                early_lines.unionByName(new_lines), "id_venta", self._join_type
            ),
            self._sales_in(old_state).join(new_lines, "id_venta"),
        ]
        expenses = new_state.filter(isnotnull("gastos")).select(self.period, "gastos")
        return union_all([weight_by_sale_row_count(union_all(joined_dfs)), expenses])

    def _restate(self, deltas: DataFrame, label: str, full_refresh: bool) -> None:
        """Upsert the changed periods. The stored totals stay small, at one row per period."""
        stored_df = self._totals.read().withColumn("utilidad_previa", _exact_profit())
        if full_refresh:
            stored_df = stored_df.drop(*PERIOD_AMOUNTS)
        totals = (
            union_all([stored_df, deltas.withColumn("change", lit(True))])
            .groupBy(self.period, lit(label).alias("carga"))
            .agg(
                *(sum_amount(amount).alias(amount) for amount in PERIOD_AMOUNTS),
                F.max("utilidad_previa").alias("utilidad_previa"),
                count("change").alias("changes"),
            )
        )
        has_no_deltas = col("changes") == 0
        self._totals.upsert(
            totals.filter(~has_no_deltas | full_refresh), label, delete=has_no_deltas
        )


def _aggregate_by_sale(
    df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return aggregate_in_tasks(df, ["id_venta"], aggregate)


def _exact_profit() -> Column:
    return col("ganancia_bruta") - col("gastos")


class Load(NamedTuple):
    """A load's checkpoint, serialized as its label so that it is committed with the totals.

    This load and earlier ones cover the rows received up to ``until``, reading each sheet up to its
    entry in ``versions``. ``checksum`` identifies the writes that produced those rows.
    """

    number: int
    until: datetime
    versions: tuple[int, ...]
    checksum: str

    @classmethod
    def from_label(cls, label: str) -> "Load":
        number, until, *versions, checksum = label.split("-")
        until = datetime.strptime(until, _LABEL_TIME_FORMAT)
        return cls(int(number), until, tuple(map(int, versions)), checksum)

    @property
    def label(self) -> str:
        until = self.until.strftime(_LABEL_TIME_FORMAT)
        return "-".join(map(str, (self.number, until, *self.versions, self.checksum)))


def load_finance_increment(
    shop: Shop, totals: ProfitTotals, until: datetime = datetime.max
) -> None:
    """Read and apply only the rows appended to the sheets since the last load.

    ``until`` excludes rows received later, so history can be backfilled in batches; it has no effect
    once a load has read everything. A repair, a sync or an edit of the sheets' files triggers a full
    refresh. A month close only moves rows, so it causes no reprocessing.
    """
    writes = {sheet: _get_data_change_writes(shop, sheet) for sheet in _INPUT_SHEETS}
    versions = tuple(map(shop.version, _INPUT_SHEETS))
    applied_labels = totals.applied()
    last_load = Load.from_label(applied_labels[-1]) if applied_labels else None
    new_parts = last_load and _get_parts_appended_since(shop, writes, last_load)

    row_filter = lit(True) if until == datetime.max else is_in_batch(until)
    parts, full_refresh = {sheet: shop.parts(sheet) for sheet in _INPUT_SHEETS}, False
    if new_parts and last_load.until == datetime.max:
        if not any(new_parts.values()):
            return
        parts, row_filter, until = new_parts, lit(True), datetime.max
    elif new_parts and not any(new_parts.values()):
        if until <= last_load.until:
            return
        row_filter &= ~is_in_batch(last_load.until)
    else:
        full_refresh = True

    def read_increment(*sheets: Sheet) -> DataFrame:
        return union_all(shop.raw(sheet, parts[sheet]) for sheet in sheets).filter(
            row_filter
        )

    totals.apply(
        prepare_sales(read_increment(SALES, SALES_ARCHIVE)).fillna({"mes": _UNDATED}),
        prepare_lines(read_increment(LINES, LINES_ARCHIVE)),
        prepare_expenses(read_increment(EXPENSES)),
        Load(len(applied_labels) + 1, until, versions, _checksum(shop, writes)).label,
        full_refresh,
    )


def _get_data_change_writes(shop: Shop, sheet: Sheet) -> list[Part]:
    """Return all writes that added or changed a sheet's rows, excluding compactions and closes."""
    history = shop.warehouse.table(sheet.name).history()
    version = shop.version(sheet)
    return [
        part
        for part in history
        if part.number <= version
        and not (part.is_fold or part.label.startswith(CLOSE_LABEL))
    ]


def _checksum(shop: Shop, writes: dict[Sheet, list[Part]]) -> str:
    """Hash the writes by name. Only a sheet's seed file can change in place, so it uses its signature."""
    fingerprints = [
        (
            part.path.rpartition("/")[2]
            if part.number
            else Folder(shop.spark, part.path).signature()
        )
        for parts in writes.values()
        for part in parts
    ]
    return hashlib.sha256(" ".join(fingerprints).encode()).hexdigest()[:16]


def _get_parts_appended_since(
    shop: Shop, writes: dict[Sheet, list[Part]], last_load: Load
) -> dict[Sheet, list[Part]] | None:
    """Return each sheet's new parts, or None if changes were not append-only or a part is missing."""
    loaded_parts, new_parts = {}, {}
    for sheet, version in zip(writes, last_load.versions):
        loaded_parts[sheet] = [part for part in writes[sheet] if part.number <= version]
        new_parts[sheet] = writes[sheet][len(loaded_parts[sheet]) :]
        identities = {part.identity for part in loaded_parts[sheet]}
        for part in new_parts[sheet]:
            is_new = part.is_append and part.identity not in identities
            if not (is_new and Folder(shop.spark, part.path).exists()):
                return None
            identities.add(part.identity)
    return new_parts if _checksum(shop, loaded_parts) == last_load.checksum else None


def incremental_finance_refresh(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Update the stored monthly finance table from newly received rows, and return it.

    The first run loads history up to last month's close and then the rest, so that
    ``utilidad_anterior`` immediately shows the effect of late-arriving rows on each month.
    """
    shop = Shop(spark, location, run_time)
    totals = ProfitTotals(Warehouse(spark, output), MONTHLY_TOTALS_TABLE, "mes")
    if not totals.applied():
        load_finance_increment(shop, totals, until=get_close_time(run_time, -1))
    load_finance_increment(shop, totals)
    month = when(col("mes") == _UNDATED, month_key(run_time)).otherwise(col("mes"))
    return cast_decimals_to_double(
        totals.read(month).select("mes", *profit_metrics(), "utilidad_anterior")
    )
