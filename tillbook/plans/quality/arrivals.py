"""Checks for late-arriving sales and archive completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    last_day,
    least,
    lit,
    struct,
    to_date,
)

from tillbook.clock import MONTH_CLOSE_TIME, NIGHTLY_RUN_TIME
from tillbook.functions import periods
from tillbook.functions.money import safe_ratio
from tillbook.operators.cleaning import filter_dated_sales
from tillbook.operators.copies import compare_row_counts
from tillbook.operators.joins import union_all
from tillbook.sources.schemas import ARCHIVES
from tillbook.sources.shop import Shop


def late_sales(spark: SparkSession, location: str) -> DataFrame:
    """Count sales per month that first arrived after their nightly run or month-end close.

    Delays are in seconds, and negative where a till's clock ran ahead.
    """
    received_at = col("recibido")
    sold_at = col("fecha_hora")
    first_arrivals = (
        filter_dated_sales(Shop(spark, location).sales())
        .groupBy("id_venta")
        .agg(F.min(struct(received_at, sold_at)).alias("first"))
        .select("first.*")
    )
    next_run = periods.at_time(
        date_add(periods.last_cutoff_date(sold_at, NIGHTLY_RUN_TIME), 1),
        NIGHTLY_RUN_TIME,
    )
    next_close = periods.at_time(date_add(last_day(sold_at), 1), MONTH_CLOSE_TIME)
    delay = periods.seconds_between(sold_at, received_at)
    return first_arrivals.groupBy(periods.month(sold_at).alias("mes")).agg(
        count("*").alias("ventas"),
        count_if(received_at > next_run).alias("tras_corrida"),
        count_if(received_at > next_close).alias("tras_cierre"),
        safe_ratio(F.sum(delay), count("*")).alias("retraso_medio"),
        F.max(delay).cast("double").alias("retraso_maximo"),
    )


def compute_archive_progress(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Count current rows per arrival date that have an exact, one-to-one match in the archive."""
    arrival_date = to_date("recibido")
    current = current.withColumn("dia", arrival_date)
    archive = archive.withColumn("dia", arrival_date)
    # Distinct dates are few enough to broadcast, and prune most of the archive before the shuffle.
    arrival_dates = broadcast(current.select("dia").distinct())
    row_count = F.sum("en_origen")
    archived_count = F.sum(least("en_origen", "en_copia"))
    return (
        compare_row_counts(current, archive.join(arrival_dates, "dia", "left_semi"))
        .groupBy("dia")
        .agg(
            row_count.alias("filas"),
            archived_count.alias("archivadas"),
            (row_count - archived_count).alias("faltantes"),
            (F.sum("en_copia") - archived_count).alias("solo_en_archivo"),
            (row_count == archived_count).alias("purgable"),
        )
    )


def verify_archive(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile the current sheets with their archives to show which days are safe to purge."""
    shop = Shop(spark, location)
    return union_all(
        compute_archive_progress(shop.raw(sheet), shop.raw(archive)).select(
            lit(sheet.name).alias("tabla"), "*"
        )
        for sheet, archive in ARCHIVES.items()
    )
