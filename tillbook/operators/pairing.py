"""Join sales to their line items.

A line counts once for every sale row with its ``id_venta``, so duplicates on either side fan out.
Only :func:`join_sale_lines` produces every combination. The other operators count a sale's rows
and multiply by that count, which costs the same no matter how often an id is duplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from tillbook.functions.money import UNITS_TYPE, multiply_amount, sum_amount
from tillbook.operators.joins import (
    skew_aware_left_join,
    find_hot_keys,
    lookup,
    tiled_join,
)
from tillbook.session import materialize

SALE_AMOUNTS = ("ingresos", "ganancia_bruta")

_PRODUCT_PRICE_KEY = ("id_producto", "precio_compra_aplicado", "precio_venta_aplicado")


def with_line_amounts(lines: DataFrame, quantity_col: str = "cantidad") -> DataFrame:
    """Add exact ``ingresos``, ``costo`` and ``ganancia_bruta`` using the prices at time of sale."""
    units = col(quantity_col)
    cost = col("precio_compra_aplicado")
    price = col("precio_venta_aplicado")
    return lines.withColumns(
        {
            "ingresos": units * price,
            "costo": units * cost,
            "ganancia_bruta": units * (price - cost),
        }
    )


def join_sale_lines(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Left join sales to their lines; a sale without lines appears once, with nulls."""
    return skew_aware_left_join(sales, lines, "id_venta")


def join_dashboard_sale_lines(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Run :func:`join_sale_lines` with only the columns the dashboard models need.

    ``cliente`` can be long, so it is kept only for credit sales.
    """
    credit_customer = when(col("fiado"), col("cliente")).alias("cliente")
    sale_time = col("fecha_hora").cast("string")
    headers = sales.select(
        "id_venta", "mes", sale_time, "metodo_pago", "fiado", credit_customer
    )
    return join_sale_lines(
        headers, lines.select("id_venta", "cantidad", *_PRODUCT_PRICE_KEY)
    )


def count_sale_rows(sales: DataFrame, *by: str) -> DataFrame:
    """Count sale rows as ``copias``, grouped by ``id_venta`` and the ``by`` columns."""
    return sales.groupBy("id_venta", *by).agg(count("*").alias("copias"))


def line_totals(lines: DataFrame) -> DataFrame:
    """Sum the lines' ``ingresos`` and ``ganancia_bruta`` per ``id_venta``."""
    amounts = [sum_amount(amount).alias(amount) for amount in SALE_AMOUNTS]
    return with_line_amounts(lines).groupBy("id_venta").agg(*amounts)


def aggregate_sale_totals(
    sales: DataFrame, lines: DataFrame, *by: str, how: str = "inner"
) -> DataFrame:
    """Sum ``ingresos`` and ``ganancia_bruta`` by ``id_venta`` and the sales' ``by`` columns.

    Both sides are aggregated before the shuffle. With ``how="left"``, sales without lines are kept
    with null amounts. The ``by`` columns should have low cardinality, such as dates or flags.
    """
    return weight_by_sale_row_count(
        count_sale_rows(sales, *by).join(line_totals(lines), "id_venta", how)
    )


def aggregate_customer_sale_totals(
    sales: DataFrame, lines: DataFrame, *by: str, how: str = "inner"
) -> DataFrame:
    """Like :func:`aggregate_sale_totals`, for columns with many values per reused id (e.g. customer)."""
    return weight_by_sale_row_count(
        lookup(count_sale_rows(sales, *by), line_totals(lines), "id_venta", how)
    )


def weight_by_sale_row_count(df: DataFrame) -> DataFrame:
    """Multiply each sale's line totals by its row count, ``copias``."""
    return df.withColumns(
        {amount: multiply_amount(amount, "copias") for amount in SALE_AMOUNTS}
    )


def sold_lines(sales: DataFrame, lines: DataFrame, *by: str) -> DataFrame:
    """Return the products sold with their prices, units, amounts and the sales' ``by`` columns.

    Each row represents ``copias`` sale-line combinations, all included in its ``unidades``,
    ``ingresos``, ``costo`` and ``ganancia_bruta``. The ``by`` columns are calendar periods.

    A hot id shared by many sales and lines, such as a placeholder, repeats all its lines in every
    period. The lines of all such ids are pre-aggregated and joined with :func:`tiled_join`.
    """
    headers = count_sale_rows(sales, *by)
    output_cols = [*by, *_PRODUCT_PRICE_KEY, "unidades", "copias"]
    sale_count = col("copias")
    quantity = col("cantidad")
    units = when(sale_count == 1, quantity.cast(UNITS_TYPE)).otherwise(
        (quantity * sale_count).cast(UNITS_TYPE)
    )
    hot_keys = find_hot_keys(lines, "id_venta") if by else None

    def join_headers(regular_lines: DataFrame) -> DataFrame:
        joined = lookup(regular_lines, headers, "id_venta", "inner")
        return joined.withColumn("unidades", units).select(output_cols)

    if hot_keys is None or hot_keys.isEmpty():
        return with_line_amounts(join_headers(lines), "unidades")
    hot_lines = _join_aggregated_lines(
        headers, lines.join(hot_keys, "id_venta", "left_semi")
    )
    weighted = hot_lines.withColumns(
        {"unidades": units, "copias": sale_count * col("lines")}
    )
    all_lines = join_headers(lines.join(hot_keys, "id_venta", "left_anti")).unionByName(
        weighted.select(output_cols)
    )
    return with_line_amounts(all_lines, "unidades")


def filter_lines_with_product(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null ``id_producto``, whether or not it is in the catalogue."""
    return lines.filter(isnotnull("id_producto"))


def _join_aggregated_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each header to its sale's total ``cantidad`` and line count per product and prices."""
    aggregated_lines = materialize(
        lines.groupBy("id_venta", *_PRODUCT_PRICE_KEY).agg(
            F.sum("cantidad").cast(UNITS_TYPE).alias("cantidad"),
            count("*").alias("lines"),
        )
    )
    # An id has at most one header per calendar period, so only its products are split into tiles.
    size_exprs = count("*").alias("products"), lit(1).alias("undivided")
    group_sizes = materialize(aggregated_lines.groupBy("id_venta").agg(*size_exprs))
    join_inputs = (
        df.join(group_sizes, "id_venta") for df in (aggregated_lines, headers)
    )
    return tiled_join(*join_inputs, ["id_venta"], "products", "undivided")
