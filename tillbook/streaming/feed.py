"""Streaming sources for landing folders, and the exactly-once sink shared by all streaming jobs."""

from collections.abc import Callable, Iterable
from contextlib import ExitStack, suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.files import Folder
from tillbook.session import short_lived_scratch
from tillbook.sources.schemas import ARCHIVES, Sheet
from tillbook.sources.tables import Table

FILES_PER_BATCH = 1000

BatchWriter = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Feed:
    """A streaming source for the raw Parquet files that land in ``<landing>/<sheet>/``.

    Without a trigger ``interval``, such as "5 minutes", a stream processes the available files and
    stops, so it can be run from any scheduler. With one, it keeps running. Streams set no
    watermark: late rows are never dropped, so state grows for the lifetime of the checkpoint.
    """

    spark: SparkSession
    landing: str
    files_per_batch: int = FILES_PER_BATCH
    interval: str | None = None

    def raw(self, sheet: Sheet) -> DataFrame:
        """Stream a sheet's raw rows using its declared schema."""
        return self._read(sheet, sheet.name)

    def raw_tiers(self, sheet: Sheet) -> DataFrame:
        """Read a sheet's current and archived rows as one stream."""
        return self._read(sheet, f"{{{sheet.name},{ARCHIVES[sheet].name}}}")

    def start(
        self,
        stream_df: DataFrame,
        table: Table,
        write_batch: BatchWriter,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its commit label.

        ``write_batch`` must write ``table`` last, under that label. On restart Spark replays the
        last batch, and the label shows whether it was already committed. The checkpoint is stored
        next to the table, since the labels are only valid for that checkpoint.
        """
        checkpoint = f"{table.path}.checkpoint"
        if "batch-0" in table.labels() and not Folder(self.spark, checkpoint).exists():
            raise FileNotFoundError(
                f"{table.path} has stored batches, but {checkpoint} is gone"
            )

        def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            label = f"batch-{batch_id}"
            if label in table.labels():
                # Stateful operators commit their state only when their rows are consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with short_lived_scratch():
                write_batch(batch_df, label)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(write_batch_once)
            .start()
        )

    def run(
        self,
        stream_df: DataFrame,
        table: Table,
        write_batch: BatchWriter,
        mode: str = "append",
    ) -> None:
        """:meth:`start` a streaming query and wait for it to terminate."""
        await_all([self.start(stream_df, table, write_batch, mode)])

    def _read(self, sheet: Sheet, folder_glob: str) -> DataFrame:
        path = f"{self.landing}/{folder_glob}"
        # Check the schema of one landed file, if any, to verify that the till sends every column.
        with suppress(AnalysisException):
            landed_df = self.spark.read.parquet(path, recursiveFileLookup=True)
            sheet.require_cells(landed_df.columns, path)
        return (
            self.spark.readStream.schema(sheet.schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .option("recursiveFileLookup", True)
            # By default Spark would skip a file that is a week older than the newest one.
            .option("maxFileAge", "36500d")
            .parquet(path)
        )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, even at startup, stop the others."""
    with ExitStack() as stack:
        active_queries = []
        for query in queries:
            stack.callback(query.stop)
            active_queries.append(query)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
