"""Jobs that quarantine bad rows and then delete them from the source sheets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    lit,
    map_from_arrays,
    size,
    when,
)

from tillbook.functions import cells
from tillbook.functions.money import cast_decimals_to_double, zero_if_null, sum_amount
from tillbook.operators import cleaning
from tillbook.operators.cleaning import find_blank_key_rows, drop_blank_key_rows
from tillbook.operators.copies import flag_duplicates
from tillbook.operators.joins import union_all
from tillbook.operators.pairing import with_line_amounts
from tillbook.session import materialize, run_concurrently
from tillbook.sources.audit_log import AuditLog
from tillbook.sources.schemas import (
    ARCHIVES,
    CATEGORIES,
    EXPENSES,
    LINES,
    LINES_ARCHIVE,
    PRODUCTS,
    SNAPSHOTS,
    Sheet,
)
from tillbook.sources.shop import Shop

MISSING_ID_QUARANTINE = "cuarentena_filas_fantasma"
DUPLICATES_QUARANTINE = "cuarentena_lineas_repetidas"

HAND_EDITED_SHEETS = (
    CATEGORIES,
    PRODUCTS,
    *ARCHIVES,
    *ARCHIVES.values(),
    EXPENSES,
    SNAPSHOTS,
)


def describe_missing_id_rows(df: DataFrame, sheet: Sheet) -> DataFrame:
    """Return rows with no id in a schema common to all sheets, with raw values in ``celdas``."""
    data_columns = [name for name in df.columns if name not in sheet.stamps]
    populated_columns = [
        when(cells.text(name).isNotNull(), name) for name in data_columns
    ]
    received_at = col("recibido") if sheet.stamps else lit(None).cast("timestamp_ntz")
    values = array(*(col(f"`{name}`").cast("string") for name in data_columns))
    return find_blank_key_rows(df, sheet.key).select(
        lit(sheet.name).alias("tabla"),
        received_at.alias("recibido"),
        array_compact(array(*populated_columns)).alias("columnas_llenas"),
        map_from_arrays(lit(data_columns), values).alias("celdas"),
    )


def purge_ghost_rows(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Delete manually cleared rows (those with no id) from every sheet, and report them.

    Rows that still contain values are quarantined first. Unaffected sheets are not rewritten.
    """
    shop = Shop.writable(spark, location, output)
    raw_dfs = run_concurrently(
        spark, *(partial(shop.verbatim, sheet) for sheet in HAND_EDITED_SHEETS)
    )
    sheets = dict(zip(HAND_EDITED_SHEETS, raw_dfs))
    missing_id_df = materialize(
        union_all(describe_missing_id_rows(df, sheet) for sheet, df in sheets.items())
    )
    affected_sheets = {
        row.tabla for row in missing_id_df.select("tabla").distinct().collect()
    }
    quarantine = AuditLog(shop, MISSING_ID_QUARANTINE)

    def purge_sheet(sheet: Sheet) -> None:
        populated_df = missing_id_df.filter(
            (col("tabla") == sheet.name) & (size("columnas_llenas") > 0)
        )
        retained_df = drop_blank_key_rows(sheets[sheet], sheet.key)
        quarantine.rewrite(
            sheet, retained_df, populated_df, changed=sheet.name in affected_sheets
        )

    run_concurrently(spark, *(partial(purge_sheet, sheet) for sheet in sheets))
    return missing_id_df.drop("celdas")


def repair_repeated_lines(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Deduplicate lines by ``id_detalle`` across both tiers, and report the overstated totals.

    Keeps the last row received. Ties go to the higher quantity, the higher price, then the archive.
    """
    shop = Shop.writable(spark, location, output)
    tiers = {sheet: shop.verbatim(sheet) for sheet in (LINES, LINES_ARCHIVE)}
    lines = cleaning.union_with_archive(*tiers.values()).withColumn(
        "_id", cells.text("id_detalle")
    )
    quantity, price = (
        zero_if_null(cells.number(n)) for n in ("cantidad", "precio_venta_aplicado")
    )
    unique_df, duplicates_df = flag_duplicates(
        lines, "_id", ["recibido", quantity, price, "archivada"]
    )

    is_redundant = col("sobrante")
    is_archived = col("archivada")
    removed_df = duplicates_df.filter(is_redundant).drop("_id", "sobrante")
    deduplicated_df = union_all([unique_df, duplicates_df.filter(~is_redundant)])
    affected_tiers = {
        row.archivada for row in removed_df.select(is_archived).distinct().collect()
    }
    quarantine = AuditLog(shop, DUPLICATES_QUARANTINE)

    def rewrite_tier(sheet: Sheet) -> None:
        is_archive_tier = sheet is LINES_ARCHIVE
        tier_df = deduplicated_df.filter(is_archived == is_archive_tier).to(
            tiers[sheet].schema
        )
        quarantine.rewrite(
            sheet,
            tier_df,
            removed_df[is_archived == is_archive_tier],
            is_archive_tier in affected_tiers,
        )

    run_concurrently(spark, *(partial(rewrite_tier, sheet) for sheet in tiers))
    return cast_decimals_to_double(
        with_line_amounts(cleaning.prepare_lines(duplicates_df))
        .groupBy("id_detalle")
        .agg(
            count("*").alias("copias"),
            (F.min(is_archived) != F.max(is_archived)).alias("en_ambos_niveles"),
            sum_amount("cantidad", is_redundant).alias("unidades_sobrantes"),
            sum_amount("ingresos", is_redundant).alias("importe_sobrante"),
        )
    )
