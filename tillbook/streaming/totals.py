"""Streaming aggregates for the dashboard. Final results do not depend on batch order or size."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    current_timestamp,
    isnull,
    lit,
    struct,
    when,
)

from tillbook.clock import DEFAULT_RUN_TIME
from tillbook.functions import periods
from tillbook.functions.money import (
    AMOUNT_TYPE,
    cast_decimals_to_double,
    sum_amount,
    sum_units,
)
from tillbook.jobs.incremental import ProfitTotals
from tillbook.operators.cleaning import (
    filter_dated_sales,
    prepare_expenses,
    prepare_lines,
    prepare_sales,
)
from tillbook.operators.joins import union_all
from tillbook.operators.pairing import with_line_amounts, filter_lines_with_product
from tillbook.plans.finance.model import PERIOD_AMOUNTS
from tillbook.plans.stock.model import (
    compute_conservative_opening_stock,
    with_stock_balance,
    stock_status,
)
from tillbook.session import materialize
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.schemas import EXPENSES, LINES, SALES, SNAPSHOTS
from tillbook.sources.shop import Shop
from tillbook.sources.tables import Warehouse
from tillbook.streaming.feed import FILES_PER_BATCH, Feed

HOURLY_SALES_TABLE = "ventas_por_hora"
DAILY_PROFIT_TABLE = "utilidad_diaria"
LIVE_STOCK_TABLE = "stock_en_vivo"
OPEN_CREDIT_TABLE = "fiado_abierto"


def stream_hourly_sales(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain sale counts per hour and payment method, deduplicating re-sent sales."""
    feed = Feed(spark, landing, files_per_batch, interval)
    hourly_sales = KeyedTable(
        Warehouse(spark, output).table(HOURLY_SALES_TABLE),
        "hora timestamp_ntz, metodo string, ventas bigint",
        keys=["hora", "metodo"],
    )
    # Unlike dropDuplicates, an aggregation merges a sale's duplicates before the shuffle.
    # A sale is new if all its rows so far came in one batch, which must be the current one.
    # current_timestamp() is fixed per batch, even on replay, and serves only as a batch id.
    new_sales = (
        filter_dated_sales(prepare_sales(feed.raw_tiers(SALES)))
        .withColumns(
            {
                "hora": periods.truncate_to_hour("fecha_hora"),
                "batch": current_timestamp(),
            }
        )
        .groupBy("id_venta", *hourly_sales.keys)
        .agg((F.min("batch") == F.max("batch")).alias("new"))
        .filter("new")
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        new_counts = materialize(
            batch_df.groupBy(hourly_sales.keys).agg(count("*").alias("ventas"))
        )
        counts = new_counts.unionByName(
            hourly_sales.matching(new_counts.select(hourly_sales.keys))
        )
        hourly_sales.upsert(
            counts.groupBy(hourly_sales.keys).agg(F.sum("ventas").alias("ventas")),
            label,
        )

    feed.run(new_sales, hourly_sales.table, write_batch, mode="update")
    return hourly_sales.read()


def stream_daily_profit(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily net profit from the streams of sales, lines and expenses.

    A stream-stream join would keep every raw row of a sale in one task's state. Each batch is
    instead joined to stored totals per sale, as the incremental finance job does.
    """
    feed = Feed(spark, landing, files_per_batch, interval)
    totals = ProfitTotals(
        Warehouse(spark, output), DAILY_PROFIT_TABLE, "dia", needs_lines=True
    )
    streams = {
        SALES.name: prepare_sales(feed.raw(SALES), run_time).select(
            "id_venta", "dia", "fiado"
        ),
        LINES.name: prepare_lines(feed.raw(LINES)).drop(
            "id_detalle", "id_producto", "recibido"
        ),
        EXPENSES.name: prepare_expenses(feed.raw(EXPENSES)).select("dia", "monto"),
    }

    def write_batch(batch_df: DataFrame, label: str) -> None:
        df = materialize(batch_df)
        totals.apply(*(df.filter(col("hoja") == sheet) for sheet in streams), label)

    events = union_all(
        df.withColumn("hoja", lit(sheet)) for sheet, df in streams.items()
    )
    feed.run(events, totals.table, write_batch)
    net_profit = (col("ganancia_bruta") - col("gastos")).alias("utilidad_neta")
    return cast_decimals_to_double(
        totals.read().select("dia", *PERIOD_AMOUNTS, net_profit)
    )


def stream_stock_status(
    spark: SparkSession,
    landing: str,
    location: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each sold product's stock level and alert status, deducting lines as they arrive.

    Opening stock comes from the last close of the shop at ``location``. After the next close,
    restart with a new landing folder and a new ``output``.
    """
    feed = Feed(spark, landing, files_per_batch, interval)
    shop = Shop(spark, location)
    stock = KeyedTable(
        Warehouse(spark, output).table(LIVE_STOCK_TABLE),
        "id_producto string, total_vendido double, stock_actual double, "
        "estado_inventario string, ultimo_recibido timestamp_ntz",
        keys=["id_producto"],
    )
    opening_stock = materialize(
        compute_conservative_opening_stock(shop.products(), shop.parsed(SNAPSHOTS))
    )
    units_sold = (
        filter_lines_with_product(prepare_lines(feed.raw(LINES)))
        .groupBy("id_producto")
        .agg(
            sum_units("cantidad").alias("total_vendido"),
            F.max("recibido").alias("ultimo_recibido"),
        )
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        stock_levels = with_stock_balance(
            batch_df.join(opening_stock, "id_producto", "left")
        )
        # Delete unlisted products in the upsert: an empty inner join would leave state unread.
        is_unlisted = isnull("stock_actual")
        stock.upsert(
            stock_levels.withColumn("estado_inventario", stock_status()),
            label,
            is_unlisted,
        )

    feed.run(units_sold, stock.table, write_batch, mode="update")
    return stock.read()


def stream_credit_totals(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each customer's credit total for the open period, using each sale's latest record.

    When a sale changes, its previous contribution is retracted and the new one is added, so the
    cost of a batch does not depend on how many sales the customer has.
    """
    feed = Feed(spark, landing, files_per_batch, interval)
    warehouse = Warehouse(spark, output)
    credit_schema = f"cliente string, compras bigint, total_fiado {AMOUNT_TYPE}"
    customers = KeyedTable(
        warehouse.table(OPEN_CREDIT_TABLE), credit_schema, keys=["cliente"]
    )
    sales_table = warehouse.table(f"{OPEN_CREDIT_TABLE}_por_venta")
    sales = KeyedTable(
        sales_table, f"id_venta string, {credit_schema}", keys=["id_venta"]
    )
    has_no_credit = col("compras") == 0

    def write_batch(batch_df: DataFrame, label: str) -> None:
        changed_sales = materialize(batch_df)
        retractions = sales.matching(changed_sales.select("id_venta")).selectExpr(
            "cliente", "-compras AS compras", "-total_fiado AS total_fiado"
        )
        deltas = materialize(
            _aggregate_by_customer(union_all([changed_sales, retractions]))
        )
        balances = _aggregate_by_customer(
            union_all([deltas, customers.matching(deltas.select("cliente"))])
        )
        customers.upsert(balances, label, delete=has_no_credit)
        sales.upsert(changed_sales, label, delete=has_no_credit)

    feed.run(_compute_credit_by_sale(feed), sales.table, write_batch, mode="update")
    return cast_decimals_to_double(customers.read())


def _compute_credit_by_sale(feed: Feed) -> DataFrame:
    """Compute the current balance contribution of each sale that was ever marked as credit.

    Use the latest received row, breaking ties by non-credit first, then by customer ascending.
    """
    ranked_header = struct(
        (-periods.epoch_microseconds("recibido")).alias("age"), "fiado", "cliente"
    )
    headers = prepare_sales(feed.raw(SALES)).select(
        "id_venta", ranked_header.alias("word")
    )
    lines = with_line_amounts(prepare_lines(feed.raw(LINES))).select(
        "id_venta", "ingresos"
    )
    is_credit = col("word.fiado")
    return (
        union_all([headers, lines])
        .groupBy("id_venta")
        .agg(
            F.min("word").alias("word"),
            sum_amount("ingresos").alias("importe"),
            bool_or(is_credit).alias("ever_credit"),
        )
        .filter("ever_credit")
        .select(
            "id_venta",
            "word.cliente",
            is_credit.cast("bigint").alias("compras"),
            when(is_credit, col("importe")).alias("total_fiado"),
        )
    )


def _aggregate_by_customer(df: DataFrame) -> DataFrame:
    return df.groupBy("cliente").agg(
        F.sum("compras").alias("compras"),
        sum_amount("total_fiado").alias("total_fiado"),
    )
