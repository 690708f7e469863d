"""Key integrity checks: orphaned rows, gaps in the sale id sequence and mistyped barcodes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
)

from tillbook.functions.money import zero_if_null
from tillbook.functions.names import strip_leading_zeros
from tillbook.operators.joins import (
    join_without_broadcast,
    lookup,
    union_all,
    find_unmatched_rows,
)
from tillbook.operators.pairing import filter_lines_with_product
from tillbook.operators.running import with_running_columns
from tillbook.operators.slips import TYPO_KEY, generate_typo_keys
from tillbook.session import materialize
from tillbook.sources.schemas import CATEGORIES, LINES, LINES_ARCHIVE, PRODUCTS
from tillbook.sources.shop import Shop


def orphans(
    children: DataFrame, parents: DataFrame, key: str, relation: str
) -> DataFrame:
    """Return child rows, identified by ``tabla`` and ``id_hijo``, whose ``key`` has no parent."""
    return find_unmatched_rows(children, parents, key).select(
        lit(relation).alias("relacion"), "tabla", "id_hijo", col(key).alias("clave")
    )


def find_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Find lines with no matching sale or product, and products with no matching category."""
    shop = Shop(spark, location)
    source_table = when(col("archivada"), LINES_ARCHIVE.name).otherwise(LINES.name)
    lines = shop.lines().dropna(subset="id_detalle")
    lines = lines.withColumns({"tabla": source_table, "id_hijo": col("id_detalle")})
    products = shop.products().withColumns(
        {"tabla": lit(PRODUCTS.name), "id_hijo": col("id_producto")}
    )
    return union_all(
        [
            orphans(lines, shop.sales(), "id_venta", "linea_sin_venta"),
            orphans(lines, products, "id_producto", "linea_sin_producto"),
            orphans(
                products,
                shop.parsed(CATEGORIES),
                "id_categoria",
                "producto_sin_categoria",
            ),
        ]
    )


def sale_id_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find gaps in the sale id sequence, which suggest lost sales, and count their orphaned lines.

    Missing ids are never enumerated, so a gap can safely span billions of ids.
    """
    shop = Shop(spark, location)
    sale_id = col("number")
    is_sale = col("is_sale")
    prev_sale_id = col("sale_before")
    observed_ids = (
        union_all(
            df.select(
                _parse_serial_number().alias("number"),
                lit(is_sales_table).alias("is_sale"),
            )
            for df, is_sales_table in ((shop.sales(), True), (shop.lines(), False))
        )
        .groupBy(sale_id)
        .agg(bool_or(is_sale).alias("is_sale"), count("*").alias("rows"))
        .dropna()
    )
    # Each gap's group contains its orphaned ids and the first sale after the gap.
    return (
        with_running_columns(
            observed_ids,
            [],
            ["number"],
            previous={"sale_before": when(is_sale, sale_id)},
        )
        .filter(prev_sale_id.isNotNull() & (~is_sale | (sale_id > prev_sale_id + 1)))
        .groupBy((prev_sale_id + 1).alias("desde"))
        .agg(
            F.max(when(is_sale, sale_id - 1)).alias("hasta"),
            zero_if_null(F.sum(when(~is_sale, col("rows")))).alias("lineas_huerfanas"),
        )
        .filter(isnotnull("hasta"))
        .selectExpr(
            "desde", "hasta", "hasta - desde + 1 AS faltantes", "lineas_huerfanas"
        )
    )


def barcode_repair(spark: SparkSession, location: str) -> DataFrame:
    """Match unknown barcodes to the catalog by ignoring leading zeros, then by allowing one typo.

    A product is suggested only when there is exactly one candidate.
    """
    shop = Shop(spark, location)
    catalog = shop.products().select("id_producto").distinct()
    scanned_codes = (
        filter_lines_with_product(shop.lines())
        .groupBy("id_producto")
        .agg(count("*").alias("lineas"))
    )
    unmatched_codes = materialize(
        find_unmatched_rows(scanned_codes, catalog, "id_producto").toDF(
            "codigo", "lineas"
        )
    )

    def summarize_matches(rule: str) -> Column:
        return struct(
            lit(rule).alias("regla"),
            count("*").alias("candidatos"),
            when(count("*") == 1, F.min("id_producto")).alias("id_sugerido"),
        ).alias(rule)

    unpadded_id = strip_leading_zeros("id_producto").alias("bare")
    unpadded_matches = catalog.groupBy(unpadded_id).agg(summarize_matches("ceros"))
    unmatched_keys = generate_typo_keys(unmatched_codes, "codigo", keep="codigo")
    catalog_keys = generate_typo_keys(catalog, "id_producto", keep="id_producto")
    typo_matches = (
        join_without_broadcast(unmatched_keys, catalog_keys, TYPO_KEY)
        .select("codigo", "id_producto")
        .distinct()
        .groupBy("codigo")
        .agg(summarize_matches("un_caracter"))
    )
    best_match = coalesce("ceros", "un_caracter")
    return (
        lookup(
            unmatched_codes.withColumn("bare", strip_leading_zeros("codigo")),
            unpadded_matches,
            "bare",
        )
        .join(typo_matches, "codigo", "left")
        .select(
            "codigo",
            "lineas",
            coalesce(best_match["regla"], lit("ninguna")).alias("regla"),
            zero_if_null(best_match["candidatos"]).alias("candidatos"),
            best_match["id_sugerido"].alias("id_sugerido"),
        )
    )


def _parse_serial_number() -> Column:
    sale_id = col("id_venta")
    return when(sale_id.rlike(r"\A[0-9]{1,18}\z"), sale_id.try_cast("bigint"))
