"""Partition the growing archive tables by closing month, so one month can be read without a full scan."""

from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    when,
)

from tillbook.files import Folder
from tillbook.functions import periods
from tillbook.operators import sizing
from tillbook.operators.copies import compare_row_counts
from tillbook.operators.joins import union_all
from tillbook.session import run_concurrently
from tillbook.sources.schemas import ARCHIVES, Sheet, SheetError
from tillbook.sources.shop import Shop, require_no_pending_close
from tillbook.sources.tables import Part

_PARTITIONED_LABEL_PREFIX = "by-month-"


def divide_by_month(shop: Shop, archive: Sheet) -> None:
    """Compact the archive parts added since the last run into one part, partitioned by month.

    The new part is committed only after it has been validated against the source row for row.
    """
    require_no_pending_close(shop.warehouse)
    pending = list(
        takewhile(lambda part: not _is_partitioned(part), shop.parts(archive)[::-1])
    )[::-1]
    if not pending:
        return
    table = shop.warehouse.table(archive.name)
    source_df = shop.verbatim(archive, pending)
    path = table.stage(_repartition_by_month(source_df), partition_by=["mes"])
    row_counts = compare_row_counts(source_df, table.load([path], source_df.schema))
    if not row_counts.filter(col("en_origen") != col("en_copia")).isEmpty():
        raise SheetError(
            f"the copy of {archive.name} in {path} differs from the archive"
        )
    table.fold(pending, path, f"{_PARTITIONED_LABEL_PREFIX}{pending[-1].number}")


def read_archived_month(shop: Shop, archive: Sheet, month: str) -> DataFrame:
    """Read the raw rows archived by the close of ``month``, pruning other months' partitions."""
    parts = shop.parts(archive)
    partitions = [
        p._replace(path=f"{p.path}/mes={month}") for p in parts if _is_partitioned(p)
    ]
    parts_to_read = [
        part for part in partitions if Folder(shop.spark, part.path).exists()
    ]
    parts_to_read += [part for part in parts if not _is_partitioned(part)]
    return shop.raw(archive, parts_to_read).filter(_closing_month_key() == month)


def archive_by_month(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Partition both archives by each row's closing month and return control totals."""
    shop = Shop.writable(spark, location, output)
    run_concurrently(
        spark,
        *(partial(divide_by_month, shop, archive) for archive in ARCHIVES.values()),
    )
    updated_shop = Shop(spark, shop.warehouse)
    return union_all(
        _count_by_row(updated_shop.raw(archive))
        .groupBy(lit(archive.name).alias("tabla"), _closing_month_key().alias("mes"))
        .agg(
            F.sum("count").alias("filas"),
            count("*").alias("filas_distintas"),
            F.min("recibido").alias("primero"),
            F.max("recibido").alias("ultimo"),
        )
        for archive in ARCHIVES.values()
    )


def _repartition_by_month(df: DataFrame) -> DataFrame:
    """Add ``mes`` and repartition by it, spreading large months across several tasks.

    Adaptive execution never splits one map task's output for a month, so the key is salted with a
    chunk id.
    """
    row_offset = monotonically_increasing_id() % (1 << 33)
    chunk_id = floor(row_offset / sizing.TASK_ROWS)
    salted_df = df.withColumns({"mes": _closing_month_key(), "_run": chunk_id})
    return salted_df.hint("rebalance", "mes", "_run").drop("_run")


def _count_by_row(df: DataFrame) -> DataFrame:
    """Return each distinct row with its ``count``."""
    columns = df.columns
    return sizing.aggregate_in_tasks(
        df, columns, lambda partitioned_df: partitioned_df.groupBy(columns).count()
    )


def _closing_month_key() -> Column:
    return when(
        isnotnull("recibido"), periods.month_name(periods.closing_month("recibido"))
    )


def _is_partitioned(part: Part) -> bool:
    return part.label.startswith(_PARTITIONED_LABEL_PREFIX)
