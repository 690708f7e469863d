"""Alerts on lines that arrive without a matching sale, a sign that a till is not syncing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, isnotnull, lit
from pyspark.sql.types import StructType

from tillbook.functions import periods
from tillbook.operators.cleaning import LINE_IDS, trim_strings
from tillbook.operators.joins import union_all
from tillbook.session import materialize
from tillbook.sources.schemas import LINES, SALES
from tillbook.sources.tables import Table, Warehouse
from tillbook.streaming.feed import FILES_PER_BATCH, Feed

ALERTS_TABLE = "lineas_sin_venta"

# Compare times as epoch microseconds so that Parquet predicate pushdown can skip rows.
_HOUR_MICROS = 3_600_000_000
_LINE_ARRIVAL_KEY = ["id_venta", "recibido"]


class SyncAlerts:
    """Tracks lines with no matching sale row received within an hour before or after them.

    An alert is appended as soon as an unmatched line lands, and a retraction if the sale lands
    later. There is no watermark, so files may land in any order and the newest lines are evaluated
    immediately.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(ALERTS_TABLE)
        self._withdrawals = warehouse.table(f"{ALERTS_TABLE}_retiradas")
        self._arrivals = warehouse.table(f"{ALERTS_TABLE}_llegadas")
        self._schema = StructType(
            [LINES.schema[name] for name in (*LINE_IDS, "recibido")]
        )

    def read(self) -> DataFrame:
        """Return the alerts that have not been retracted."""
        retractions = self._withdrawals.read(
            StructType([self._schema[n] for n in _LINE_ARRIVAL_KEY])
        )
        active_alerts = self.table.read(self._schema).join(
            retractions, _LINE_ARRIVAL_KEY, "left_anti"
        )
        return active_alerts.select(self._schema.names)

    def store(self, batch_df: DataFrame, label: str) -> None:
        """Update alerts from a batch of trimmed sales and lines, distinguished by ``is_sale``."""
        events = materialize(
            batch_df.withColumn("at", periods.epoch_microseconds("recibido"))
        )
        sales = events.filter("is_sale")
        lines = events.filter(~col("is_sale")).drop("is_sale")
        # The match windows of a sale's rows in one clock hour always merge into a single interval.
        intervals = sales.groupBy(
            "id_venta", floor(col("at") / _HOUR_MICROS).alias("hour")
        ).agg(
            (F.min("at") - _HOUR_MICROS).alias("since"),
            (F.max("at") + _HOUR_MICROS).alias("until"),
        )
        new_arrivals = self._arrivals.append(
            intervals.sortWithinPartitions("since"), label
        )

        # When files land roughly in time order, these filters prune all but the newest stored rows.
        min_time, max_time = map(lit, events.agg(F.min("at"), F.max("at")).first())
        alert_filter = col("at").between(
            min_time - _HOUR_MICROS, max_time + _HOUR_MICROS
        )
        arrival_filter = (col("until") >= min_time) & (col("since") <= max_time)
        existing_alerts = self.table.read(lines.schema).filter(alert_filter)
        resolved_alerts = _join_arrival_intervals(
            existing_alerts, new_arrivals, "left_semi"
        )
        self._withdrawals.append(
            resolved_alerts.select(_LINE_ARRIVAL_KEY).distinct(), label
        )
        arrivals = self._arrivals.read(new_arrivals.schema).filter(arrival_filter)
        unmatched_lines = _join_arrival_intervals(lines, arrivals, "left_anti")
        self.table.append(unmatched_lines.sortWithinPartitions("at"), label)

        _compact(self.table, "at")
        _compact(self._arrivals, "since")
        _compact(self._withdrawals, "recibido")


def _compact(table: Table, sort_column: str) -> None:
    table.compact(lambda parts: table.read(parts=parts).orderBy(sort_column))


def _join_arrival_intervals(
    lines: DataFrame, arrivals: DataFrame, how: str
) -> DataFrame:
    """Range-join lines to their sale's arrival intervals, binned by hour to limit comparisons."""
    hour = col("hour")
    intervals = arrivals.select(
        col("id_venta").alias("sale"),
        explode(array(hour - 1, hour, hour + 1)).alias("hour"),
        "since",
        "until",
    )
    join_conditions = [
        col("id_venta") == col("sale"),
        floor(col("at") / _HOUR_MICROS) == hour,
        col("at").between(col("since"), col("until")),
    ]
    return lines.join(intervals, join_conditions, how)


def stream_unmatched_lines(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Alert on lines whose sale did not arrive within an hour of them."""
    feed = Feed(spark, landing, files_per_batch, interval)
    alerts = SyncAlerts(Warehouse(spark, output))
    sales = feed.raw_tiers(SALES).select(*_LINE_ARRIVAL_KEY, lit(True).alias("is_sale"))
    lines = feed.raw_tiers(LINES).select(
        *LINE_IDS, "recibido", lit(False).alias("is_sale")
    )
    events = trim_strings(union_all([sales, lines]), LINE_IDS).filter(
        isnotnull("id_venta")
    )
    feed.run(events, alerts.table, alerts.store)
    return alerts.read()
