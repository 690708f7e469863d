"""Ingest the shop's source sheets, which have no arrival time, as new batches or full exports."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillbook.clock import DEFAULT_LOAD_TIME, get_close_time, month_key
from tillbook.files import Folder
from tillbook.functions.money import cast_decimals_to_double, zero_if_null
from tillbook.functions.periods import timestamp_ntz_literal
from tillbook.jobs.month_close import MonthClose
from tillbook.operators.cleaning import fill_arrival_time
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.running import with_running_columns
from tillbook.plans.finance.expenses import MONTH_NAMES
from tillbook.session import materialize, run_concurrently
from tillbook.sources.audit_log import AuditLog
from tillbook.sources.csv_files import read_export
from tillbook.sources.schemas import (
    ARCHIVES,
    LINES_ARCHIVE,
    NEW_SHEETS,
    SALES_ARCHIVE,
    SNAPSHOTS,
    Sheet,
)
from tillbook.sources.shop import Shop
from tillbook.sources.tables import Table, Warehouse

SYNC_LOG = "registro_sincronizacion"

# Change types that a sync assigns to rows.
UNCHANGED = "igual"
REMOVED = "baja"
ADDED = "alta"


def read_delivery(
    spark: SparkSession, folder: str, name: str, sheet: Sheet
) -> DataFrame:
    """Read raw rows for ``sheet`` from ``<folder>/<name>.csv``, falling back to the table ``name``."""
    if Folder(spark, csv_path := f"{folder}/{name}.csv").exists():
        return read_export(spark, csv_path, sheet)
    table = Warehouse(spark, folder).table(name)
    df = table.read()
    sheet.require_cells(df.columns, table.path)
    return df.to(sheet.schema)


def append_idempotent(table: Table, df: DataFrame, load_time: datetime) -> int:
    """Append a batch with its arrival time unless already loaded; return the number of rows added.

    A batch is identified by its content hash, so retries are idempotent regardless of load time.
    """
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20)")
    count, checksum = df.agg(F.count("*"), F.sum(row_hash)).first()
    label = f"load-{count}.{checksum}"
    if not count or label in table.labels():
        return 0
    table.append(fill_arrival_time(df, load_time), label)
    return count


def load_new_sheets(
    spark: SparkSession,
    location: str,
    new_sheets: str | None = None,
    output: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Append ``ventas_nuevas`` and ``detalle_ventas_nuevas`` to the current sheets without cleaning.

    Reads Parquet or CSV from the folder ``new_sheets``, which defaults to ``location``. Rows
    without a ``recibido`` get ``load_time``. Returns the number of rows appended to each sheet.
    """
    warehouse = Warehouse(spark, output, seed=location)
    batches = {
        sheet.name: read_delivery(spark, new_sheets or location, source.name, sheet)
        for sheet, source in NEW_SHEETS.items()
    }

    def load_batch(name: str) -> tuple[str, int]:
        return name, append_idempotent(warehouse.table(name), batches[name], load_time)

    row_counts = run_concurrently(
        spark, *(partial(load_batch, name) for name in batches)
    )
    return spark.createDataFrame(row_counts, "tabla string, filas bigint")


def load_and_close(
    spark: SparkSession,
    location: str,
    new_sheets: str | None = None,
    output: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Close the previous month if it is still open, then load this month's new sheets and close it.

    Returns each product's closing stock for both months, in columns named after them, and the
    number of its lines and of their distinct sales that this load added to the archive.
    """
    warehouse = Warehouse(spark, output, seed=location)
    MonthClose(warehouse, get_close_time(load_time)).run()
    load_new_sheets(spark, location, new_sheets, warehouse.root, load_time)
    MonthClose(warehouse, get_close_time(load_time, 1)).run()

    shop = Shop(spark, warehouse)
    is_current_load = col("recibido") == timestamp_ntz_literal(load_time)
    stock_aggs = [
        F.min(
            when(col("mes") == month_key(load_time, offset), col("stock_cierre"))
        ).alias(f"stock_{MONTH_NAMES[load_time.month - 1 + offset]}")
        for offset in (-1, 0)
    ]
    sale_ids = (
        shop.parsed(SALES_ARCHIVE).filter(is_current_load).select("id_venta").distinct()
    )
    counts = (
        shop.parsed(LINES_ARCHIVE)
        .filter(is_current_load)
        .transform(lookup, sale_ids.withColumn("sale", col("id_venta")), "id_venta")
        .groupBy("id_producto")
        .agg(F.count("*"), count_distinct("sale"))
        .toDF("id_producto", "lineas_cargadas", "ventas_cargadas")
    )
    return cast_decimals_to_double(
        shop.products()
        .select("id_producto")
        .distinct()
        .join(
            shop.parsed(SNAPSHOTS).groupBy("id_producto").agg(*stock_aggs),
            "id_producto",
            "left",
        )
        .join(counts, "id_producto", "left")
        .withColumns({name: zero_if_null(name) for name in counts.columns[1:]})
    )


def diff_sheet(stored_df: DataFrame, exported_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Return all stored rows and any new exported rows, with the change type in ``cambio``.

    Rows are compared on all source columns, untrimmed, because ids are unreliable. Duplicates are
    matched one to one across both sides, keeping the earliest received.
    """
    compare_cols = list(sheet.cells)
    side = col("_side")
    # Sort order within each group of identical rows: the stored count, exported rows, stored rows.
    stored_counts = stored_df.groupBy(compare_cols).agg(F.count("*").alias("_copies"))
    indexed_dfs = (
        df.withColumn("_row", monotonically_increasing_id())
        for df in (exported_df, stored_df)
    )
    combined_df = union_all(
        df.withColumn("_side", lit(i))
        for i, df in enumerate((stored_counts, *indexed_dfs))
    )
    running_sums = {
        "_in_store": zero_if_null("_copies"),
        "_exported": (side == 1).cast("int"),
        "_stored": (side == 2).cast("int"),
    }
    change_type = (
        when((side == 1) & (col("_exported") > col("_in_store")), ADDED)
        .when((side == 2) & (col("_stored") > col("_exported")), REMOVED)
        .when(side == 2, UNCHANGED)
    )
    return (
        with_running_columns(
            combined_df, compare_cols, ["_side", "recibido", "_row"], running_sums
        )
        .withColumn("cambio", change_type)
        .filter(isnotnull("cambio"))
        .drop("_side", "_row", "_copies", *running_sums)
    )


def sync_exports(
    spark: SparkSession,
    location: str,
    exports: str,
    output: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Sync the current sales and lines to match the full Parquet or CSV exports in a folder.

    Unchanged rows keep their ``recibido`` and new ones get ``load_time``; an update is a delete plus
    an insert. Both are logged with their raw values. Returns the change type of every row.
    """
    shop = Shop.writable(spark, location, output)
    export_dfs = {
        sheet: read_delivery(spark, exports, sheet.name, sheet) for sheet in ARCHIVES
    }
    audit_log = AuditLog(shop, SYNC_LOG)
    change_type = col("cambio")

    def sync_sheet(sheet: Sheet) -> DataFrame:
        exported_df = fill_arrival_time(export_dfs[sheet], load_time)
        table_col = lit(sheet.name).alias("tabla")
        diff_df = materialize(diff_sheet(shop.verbatim(sheet), exported_df, sheet))
        log_entries = diff_df.filter(change_type != UNCHANGED).select(table_col, "*")
        synced_df = diff_df.filter(change_type != REMOVED).drop("cambio")
        audit_log.rewrite(
            sheet, synced_df, log_entries, changed=not log_entries.isEmpty()
        )
        return diff_df.select(
            table_col, col(sheet.key).alias("id_fila"), change_type, "recibido"
        )

    return union_all(
        run_concurrently(spark, *(partial(sync_sheet, sheet) for sheet in export_dfs))
    )
