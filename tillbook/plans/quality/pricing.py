"""Audit sale lines for incorrect subtotals and stale prices."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    when,
)

from tillbook.functions.money import cast_decimals_to_double, zero_if_null
from tillbook.operators.catalog import is_deletion, get_list_prices
from tillbook.operators.cleaning import LINE_IDS, filter_dated_sales
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.running import with_running_columns
from tillbook.session import materialize
from tillbook.sources.schemas import LINES, PRODUCT_EDITS, PRODUCTS
from tillbook.sources.shop import Shop

CENT = Decimal("0.01")

_PRODUCT_TIME_KEY = ["id_producto", "fecha_hora"]


def subtotal_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find lines whose subtotal is unparseable or at least a cent off quantity times price."""
    stored = col("subtotal")
    computed = F.round(col("cantidad") * col("precio_venta_aplicado"), 2)
    is_mismatch = coalesce(F.abs(stored - computed) >= CENT, computed.isNotNull())
    return cast_decimals_to_double(
        Shop(spark, location)
        .parsed_tiers(LINES)
        .filter(is_mismatch)
        .select(
            *LINE_IDS,
            stored.alias("subtotal_guardado"),
            computed.alias("subtotal_calculado"),
            (stored - computed).alias("diferencia"),
        )
    )


def join_edits_as_of(product_times: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the latest ``edit`` as of each distinct (``id_producto``, ``fecha_hora``) pair.

    The as-of join unions both inputs into one timeline, so the cost per product scales with
    sales + edits rather than sales * edits. ``edit`` is a struct of ``id_cambio`` and ``precio``.
    """
    edit = struct(
        "id_cambio", when(~is_deletion(), col("precio_venta")).alias("precio")
    )
    edit_events = edits.select(
        "id_producto", col("editado").alias("fecha_hora"), edit.alias("made")
    )
    timeline = union_all([product_times, edit_events])
    edits_first_order = ["fecha_hora", asc_nulls_last("made.id_cambio")]
    return (
        with_running_columns(
            timeline, ["id_producto"], edits_first_order, previous={"edit": col("made")}
        )
        .filter(isnull("made") & isnotnull("edit"))
        .drop("made")
    )


def stale_price_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find current lines whose charged price differs from the catalog price at the time of sale."""
    shop = Shop(spark, location)
    priced_lines = shop.parsed(LINES).dropna(
        subset=["id_producto", "precio_venta_aplicado"]
    )
    sale_times = (
        lookup(
            filter_dated_sales(shop.sales()),
            priced_lines[["id_venta"]].distinct(),
            "id_venta",
            "left_semi",
        )
        .groupBy("id_venta")
        .agg(F.min("fecha_hora").alias("fecha_hora"))
    )
    lines = materialize(
        lookup(priced_lines, sale_times, "id_venta", "inner").select(
            "id_detalle", *_PRODUCT_TIME_KEY, "cantidad", "precio_venta_aplicado"
        )
    )
    effective_edits = join_edits_as_of(
        lines.select(_PRODUCT_TIME_KEY).distinct(), shop.parsed(PRODUCT_EDITS)
    )
    charged_price = col("precio_venta_aplicado")
    expected_price = when(isnull("edit"), col("precio_venta")).otherwise(
        col("edit.precio")
    )
    return cast_decimals_to_double(
        lines.join(effective_edits, _PRODUCT_TIME_KEY, "left")
        .transform(lookup, get_list_prices(shop.parsed(PRODUCTS)), "id_producto")
        .filter(charged_price != expected_price)
        .select(
            "id_detalle",
            *_PRODUCT_TIME_KEY,
            "edit.id_cambio",
            charged_price,
            expected_price.alias("precio_vigente"),
            (zero_if_null("cantidad") * (charged_price - expected_price)).alias(
                "diferencia"
            ),
        )
    )
