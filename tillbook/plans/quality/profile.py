"""Column profiling of the raw sheets, before any transformation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from tillbook.functions import cells
from tillbook.functions.money import zero_if_null
from tillbook.operators.joins import union_all
from tillbook.operators.sketches import distinct_estimate, distinct_sketch, merge_salt
from tillbook.sources.schemas import ARCHIVES, EXPENSES, PRODUCTS, Sheet
from tillbook.sources.shop import Shop

PROFILED_SHEETS = (*ARCHIVES, *ARCHIVES.values(), PRODUCTS, EXPENSES)


def profile_sheet(raw_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Return one profile row per text column, using one scan and shuffling only aggregates."""
    trimmed_df = raw_df.select(
        "*", *(cells.text(c).alias(f"{c}_text") for c in sheet.cells)
    )
    partial_aggs, profiles = [], []
    for column in sheet.cells:
        text = col(f"{column}_text")
        partial_aggs.append(
            struct(
                count_if(text.isNull()).alias("blank"),
                count_if(text != col(column)).alias("padded"),
                F.max(length(text)).alias("longest"),
                distinct_sketch(text).alias("sketch"),
            ).alias(column)
        )
        profiles.append(
            struct(
                lit(sheet.name).alias("tabla"),
                lit(column).alias("columna"),
                zero_if_null(F.sum("rows")).alias("filas"),
                zero_if_null(F.sum(f"{column}.blank")).alias("vacias"),
                zero_if_null(F.sum(f"{column}.padded")).alias("con_espacios"),
                zero_if_null(F.max(f"{column}.longest")).alias("largo_maximo"),
                distinct_estimate(f"{column}.sketch").alias("distintos"),
            )
        )
    return (
        trimmed_df.groupBy(merge_salt())
        .agg(count("*").alias("rows"), *partial_aggs)
        .agg(array(*profiles).alias("profiles"))
        .select(inline("profiles"))
    )


def column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile each raw text column: blanks, padding, max length and approximate distinct count."""
    shop = Shop(spark, location)
    return union_all(profile_sheet(shop.raw(sheet), sheet) for sheet in PROFILED_SHEETS)
