"""Product catalogue history (SCD Type 2), built from edits that may be out of order or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit

from tillbook.functions.money import cast_decimals_to_double
from tillbook.operators.catalog import is_deletion
from tillbook.operators.cleaning import parse_sheet, drop_blank_key_rows
from tillbook.operators.copies import top_ranked_row
from tillbook.operators.joins import union_all
from tillbook.operators.running import with_running_columns
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.schemas import PRODUCT_EDITS
from tillbook.sources.tables import Warehouse
from tillbook.streaming.feed import FILES_PER_BATCH, Feed

CATALOG_HISTORY_TABLE = "historial_productos"


def compute_changed_versions(stored_versions: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the versions that new edits add or end-date, given those products' stored versions."""
    combined = union_all([stored_versions.withColumn("known", lit(True)), edits])
    preferred_version = top_ranked_row(combined.columns, ["known"]).alias("version")
    versions = combined.groupBy("id_cambio").agg(preferred_version).select("version.*")
    newest_first = [desc("desde"), desc("id_cambio")]
    return (
        with_running_columns(
            versions, ["id_producto"], newest_first, previous={"end": col("desde")}
        )
        .filter(isnull("known") | ~col("hasta").eqNullSafe(col("end")))
        .withColumn("hasta", col("end"))
    )


def stream_catalog_history(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain every product version, each valid from its edit until the product's next edit.

    Deletions are stored as tombstones to end the previous version, but are not returned.
    """
    feed = Feed(spark, landing, files_per_batch, interval)
    history = KeyedTable(
        Warehouse(spark, output).table(CATALOG_HISTORY_TABLE),
        "id_cambio bigint, id_producto string, nombre string, precio_compra double, "
        "precio_venta double, desde timestamp_ntz, hasta timestamp_ntz, baja boolean",
        keys=["id_cambio"],
        found_by="id_producto",
    )
    parsed = parse_sheet(
        drop_blank_key_rows(feed.raw(PRODUCT_EDITS), PRODUCT_EDITS.key), PRODUCT_EDITS
    )
    edits = cast_decimals_to_double(parsed).select(
        "id_cambio",
        "id_producto",
        "nombre",
        "precio_compra",
        "precio_venta",
        col("editado").alias("desde"),
        is_deletion().alias("baja"),
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        stored_versions = history.matching(batch_df.select("id_producto").distinct())
        history.upsert(compute_changed_versions(stored_versions, batch_df), label)

    feed.run(edits, history.table, write_batch)
    return history.read().filter(~col("baja")).drop("baja")
