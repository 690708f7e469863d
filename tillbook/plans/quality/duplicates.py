"""Duplicate detection for sales, customers and products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    length,
    monotonically_increasing_id,
    posexplode,
)

from tillbook.functions.money import zero_if_null, multiply_amount
from tillbook.functions.names import normalize_text, strip_leading_zeros
from tillbook.operators.cleaning import filter_credit_sales, filter_sales_with_customer
from tillbook.operators.components import connected_components, build_edges_by_key
from tillbook.operators.joins import lookup
from tillbook.operators.pairing import line_totals, count_sale_rows
from tillbook.operators.slips import TYPO_KEY, generate_typo_keys
from tillbook.session import materialize
from tillbook.sources.shop import Shop

# Shorter names that differ in one letter, such as Ana and Ada, are usually different people.
MIN_FUZZY_MATCH_LENGTH = 8


def repeated_sales(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate sales and the amount by which they inflate revenue in the models.

    ``versiones`` counts the rows that differ in time, method or customer. ``fiado_en_duda`` flags
    sales recorded as both paid and credit, which need manual resolution.
    """
    shop = Shop(spark, location)
    row_count = col("copias")
    duplicates = (
        count_sale_rows(shop.sales(), "fecha_hora", "metodo", "fiado", "cliente")
        .groupBy("id_venta")
        .agg(
            F.sum(row_count).alias("copias"),
            count("*").alias("versiones"),
            (F.min("fiado") != F.max("fiado")).alias("fiado_en_duda"),
        )
        .filter(row_count > 1)
    )
    return duplicates.join(line_totals(shop.lines()), "id_venta", "left").select(
        *duplicates.columns,
        zero_if_null(multiply_amount("ingresos", row_count - 1))
        .cast("double")
        .alias("importe_sobrante"),
    )


def cluster_name_variants(names: DataFrame) -> DataFrame:
    """Assign each distinct ``cliente`` a numeric ``group`` id shared by all variants of the name.

    Variants are linked if their normalized forms are equal, or are one typo apart and at least
    ``MIN_FUZZY_MATCH_LENGTH`` characters long.
    """
    distinct_names = names.select("cliente").distinct()
    variants = materialize(distinct_names.withColumn("form", normalize_text("cliente")))
    nodes = materialize(
        variants.select("form")
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    fuzzy_candidates = nodes.filter(length("form") >= MIN_FUZZY_MATCH_LENGTH)
    edges = (
        generate_typo_keys(fuzzy_candidates, "form", keep="node")
        .select(
            "node", F.min("node").over(Window.partitionBy(TYPO_KEY)).alias("parent")
        )
        .filter(col("node") != col("parent"))
    )
    groups = nodes.join(connected_components(edges), "node", "left").select(
        "form", coalesce("parent", "node").alias("group")
    )
    return variants.join(groups, "form").select("cliente", "group")


def customer_name_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group each customer's name variants and count credit purchases across the group."""
    sales = filter_sales_with_customer(Shop(spark, location).sales())
    variants = materialize(cluster_name_variants(sales))
    groups = variants.groupBy("group").agg(
        F.min("cliente").alias("grupo"), count("*").alias("variantes")
    )
    credit_counts = (
        filter_credit_sales(sales)
        .join(variants, "cliente")
        .groupBy("group")
        .agg(count_distinct("id_venta").alias("compras"))
    )
    return lookup(
        variants, groups.join(credit_counts, "group", "left"), "group"
    ).select(
        "cliente",
        "grupo",
        "variantes",
        zero_if_null("compras").alias("compras_fiadas_grupo"),
    )


def duplicate_products(spark: SparkSession, location: str) -> DataFrame:
    """Cluster product ids that share a normalized name or differ only in leading zeros."""
    match_keys = array(strip_leading_zeros("id_producto"), normalize_text("nombre"))
    product_keys = materialize(
        Shop(spark, location)
        .products()
        .select("id_producto", posexplode(match_keys).alias("kind", "trait"))
        .dropna()
    )
    child_nodes = connected_components(
        build_edges_by_key(product_keys, "id_producto", ["kind", "trait"])
    )
    root_nodes = child_nodes.groupBy("parent").agg((count("*") + 1).alias("miembros"))
    return (
        lookup(child_nodes, root_nodes, "parent")
        .unionByName(root_nodes.withColumn("node", col("parent")))
        .selectExpr("node AS id_producto", "parent AS id_principal", "miembros")
    )
