"""Parse raw sheets into typed rows. All transforms are row-wise, so they also work on streams."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    to_date,
    when,
)

from tillbook.functions import cells, periods
from tillbook.sources.schemas import ARCHIVES, Sheet

# Defaults for a blank payment method or customer, and the payment method for credit sales.
UNDEFINED_METHOD = "No Definido"
UNNAMED_CUSTOMER = "Sin Nombre"
CREDIT_METHOD = "fiado"

LINE_IDS = ("id_detalle", "id_venta", "id_producto")
LINE_NUMBERS = ("cantidad", "precio_compra_aplicado", "precio_venta_aplicado")
PRODUCT_NUMBERS = ("precio_compra", "precio_venta", "stock_inicial", "stock_minimo")


def trim_strings(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim string columns; blank values become null."""
    return rows.withColumns({name: cells.text(name) for name in columns})


def coerce_numeric(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse columns as numbers; blank and invalid values become 0."""
    return rows.withColumns(
        {name: coalesce(cells.number(name), lit(0)) for name in columns}
    )


def default_blank(
    rows: DataFrame, column: str, value: str, into: str | None = None
) -> DataFrame:
    """Fill nulls in a trimmed column with ``value``, writing the result to ``into`` if given."""
    return rows.withColumn(into or column, coalesce(column, lit(value)))


def ensure_column(rows: DataFrame, column: str) -> DataFrame:
    """Add ``column`` as a null string column if it is missing."""
    return (
        rows
        if column in rows.columns
        else rows.withColumn(column, lit(None).cast("string"))
    )


def fill_arrival_time(rows: DataFrame, load_time: datetime) -> DataFrame:
    """Fill missing ``recibido`` values with ``load_time``, preserving existing ones."""
    existing = ["recibido"] if "recibido" in rows.columns else []
    return rows.withColumn(
        "recibido", coalesce(*existing, periods.timestamp_ntz_literal(load_time))
    )


def normalize_timestamps(
    rows: DataFrame, column: str, run_time: datetime | None
) -> DataFrame:
    """Parse a column as timestamps.

    Invalid values are flagged in ``fecha_imputada`` and imputed with ``run_time`` if given.
    """
    fallback = (
        periods.timestamp_ntz_literal(run_time.replace(microsecond=0))
        if run_time
        else lit(None)
    )
    return rows.withColumn(column, cells.timestamp(column)).withColumns(
        {column: coalesce(column, fallback), "fecha_imputada": isnull(column)}
    )


def normalize_dates(rows: DataFrame, column: str) -> DataFrame:
    """Parse a column as dates. Invalid values become null and their rows are kept."""
    return rows.withColumn(column, cells.date(column))


def drop_blank_key_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Drop raw rows whose key columns are all blank."""
    return rows.filter(coalesce(*map(cells.text, keys)).isNotNull())


def find_blank_key_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the raw rows :func:`drop_blank_key_rows` drops: manually cleared but not deleted."""
    return rows.filter(coalesce(*map(cells.text, keys)).isNull())


def union_with_archive(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Union a sheet with its archive by column name, flagging archived rows in ``archivada``."""
    return current.withColumn("archivada", lit(False)).unionByName(
        archive.withColumn("archivada", lit(True)), allowMissingColumns=True
    )


def source_name(sheet: Sheet) -> Column:
    """Return the name of each row's source: the current sheet or its archive."""
    name = lit(sheet.name)
    if sheet not in ARCHIVES:
        return name
    return when(col("archivada"), ARCHIVES[sheet].name).otherwise(name)


def parse_sheet(rows: DataFrame, sheet: Sheet) -> DataFrame:
    """Parse each column as its declared type without defaults; invalid values become null."""
    return rows.withColumns({name: parse(name) for name, parse in sheet.cells.items()})


def prepare_sales(rows: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Clean sales that have an id, adding ``dia``, ``mes``, ``metodo``, ``fiado`` and ``cliente``.

    ``cliente_nota`` stays null for an unnamed customer, while ``cliente`` is never null.
    """
    trimmed = trim_strings(
        ensure_column(drop_blank_key_rows(rows, "id_venta"), "cliente_nota"),
        ["id_venta", "metodo_pago", "cliente_nota"],
    )
    return (
        normalize_timestamps(trimmed, "fecha_hora", run_time)
        .transform(default_blank, "metodo_pago", UNDEFINED_METHOD)
        .transform(default_blank, "cliente_nota", UNNAMED_CUSTOMER, into="cliente")
        .withColumns(
            {
                "dia": to_date("fecha_hora"),
                "mes": periods.month("fecha_hora"),
                "metodo": lower("metodo_pago"),
                "fiado": lower("metodo_pago") == CREDIT_METHOD,
            }
        )
    )


def prepare_lines(rows: DataFrame) -> DataFrame:
    """Clean all line items and drop the stored subtotal, which is too unreliable to use."""
    return coerce_numeric(trim_strings(rows, LINE_IDS), LINE_NUMBERS).drop("subtotal")


def prepare_expenses(rows: DataFrame) -> DataFrame:
    """Clean all expenses and add ``dia``, ``mes`` and ``tipo`` (Fijo, Variable or null)."""
    trimmed = trim_strings(rows, ["id_gasto", "tipo_gasto", "descripcion"])
    expense_type = lower("tipo_gasto")
    return normalize_dates(coerce_numeric(trimmed, ["monto"]), "fecha").withColumns(
        {
            "dia": col("fecha"),
            "mes": periods.month("fecha"),
            "tipo": when(expense_type == "fijo", "Fijo").when(
                expense_type == "variable", "Variable"
            ),
        }
    )


def prepare_products(rows: DataFrame) -> DataFrame:
    """Trim strings and parse numeric columns for all catalogue rows."""
    trimmed = trim_strings(rows, ["id_producto", "id_categoria", "nombre"])
    return coerce_numeric(trimmed, PRODUCT_NUMBERS)


def filter_paid_sales(sales: DataFrame) -> DataFrame:
    """Return sales not made on credit; an undefined payment method counts as paid."""
    return sales.filter(~col("fiado"))


def filter_credit_sales(sales: DataFrame) -> DataFrame:
    """Return sales made on credit; the payment method is case-insensitive."""
    return sales.filter("fiado")


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Return sales with a valid timestamp, for reports that imputed timestamps would distort."""
    return sales.filter(~col("fecha_imputada"))


def filter_sales_with_customer(sales: DataFrame) -> DataFrame:
    """Return sales that have a customer name."""
    return sales.filter(isnotnull("cliente_nota"))
