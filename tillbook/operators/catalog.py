"""Enrich rows with catalogue attributes without join fan-out from duplicate catalogue rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.operators.joins import lookup

DELETE_ACTION = "baja"


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return one row per product with its minimum ``id_categoria``, or null if it has none."""
    return products.groupBy("id_producto").agg(
        F.min("id_categoria").alias("id_categoria")
    )


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``id_categoria`` of each row's product, or null if it is not in the catalogue."""
    return lookup(df, get_product_categories(products), "id_producto")


def with_category_name(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the minimum ``nombre_categoria`` for each row's category."""
    name = F.min("nombre_categoria").alias("nombre_categoria")
    return lookup(df, categories.groupBy("id_categoria").agg(name), "id_categoria")


def get_list_prices(products: DataFrame) -> DataFrame:
    """Return the maximum valid ``precio_compra`` and ``precio_venta`` for each parsed product."""
    return products.groupBy("id_producto").agg(
        F.max("precio_compra").alias("precio_compra"),
        F.max("precio_venta").alias("precio_venta"),
    )


def is_deletion() -> Column:
    """Return whether a catalogue edit deletes its product."""
    return col("accion").eqNullSafe(DELETE_ACTION)
