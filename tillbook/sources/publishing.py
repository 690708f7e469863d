"""Publish results to stable paths, where any tool can read exactly the latest run's output::

    <root>/<name>/                  plain Parquet or CSV: the path that readers use
    <root>/_staging/<name>/<run>/   new data, until it is fully written and validated
    <root>/_earlier/<name>/<run>/   previous versions replaced by later runs

The swap takes two renames and deletes nothing. Readers never see a mix of two runs, but a read
that overlaps the swap fails and must be retried.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.files import Folder

log = logging.getLogger(__name__)


class PublishError(RuntimeError):
    """One or more tables failed to publish and kept their previous data."""

    def __init__(self, failures: dict[str, BaseException]):
        self.failures = failures
        reasons = "; ".join(f"{name}: {error}" for name, error in failures.items())
        super().__init__(f"not published: {reasons}")


def write_folder(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``rows`` to a new folder that is readable even if the DataFrame is empty.

    Each task writes a file to every partition it has rows for, so repartition the input first.
    """
    rows.write.options(**options or {}).save(
        path, format, partitionBy=list(partition_by)
    )
    if partition_by and not any(
        "=" in name for name in Folder(rows.sparkSession, path).names()
    ):
        rows.limit(0).write.options(**options or {}).save(path, format, "append")


class PublishedTable:
    """A Parquet folder that is replaced as a whole. Concurrent writers are not supported."""

    format = "parquet"
    options: Mapping[str, str] = {"compression": "zstd"}

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.path = f"{root}/{name}"
        self._staging = f"{root}/_staging/{name}"
        self._earlier = f"{root}/_earlier/{name}"

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the published data. The DataFrame is valid until the table is replaced."""
        return self._load(self.path, schema)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Stage and publish ``rows``, then read them back. A failure leaves the old data intact."""
        try:
            return self.stage(rows, partition_by).publish()
        except Exception as error:
            raise PublishError({self.name: error}) from error

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> "Staged":
        """Write ``rows`` to staging and count them to verify that every file can be opened."""
        self._restore()
        path = f"{self._staging}/{uuid4().hex}"
        write_folder(rows, path, partition_by, self.format, self.options)
        staged_rows = self._load(path, rows.schema)
        log.info("staged %d rows of %s in %s", staged_rows.count(), self.name, path)
        return Staged(self, path, staged_rows)

    def switch_to(self, staged_path: str) -> None:
        """Move a staged folder to the published path, archiving the current version."""
        current = Folder(self.spark, self.path)
        if current.exists():
            current.move_to(
                f"{self._earlier}/{max(self._earlier_runs(), default=0) + 1}"
            )
        try:
            Folder(self.spark, staged_path).move_to(self.path)
        finally:
            self._restore()

    def unused_folders(self) -> list[str]:
        """List replaced and unpublished folders that a retention policy can remove between runs."""
        parents = (
            (self._earlier, self._staging)
            if Folder(self.spark, self.path).exists()
            else ()
        )
        return sorted(
            f"{parent}/{name}"
            for parent in parents
            for name in Folder(self.spark, parent).names()
        )

    def _restore(self) -> None:
        """Restore the previous version if a swap was interrupted between its two renames."""
        if not Folder(self.spark, self.path).exists() and (
            runs := self._earlier_runs()
        ):
            Folder(self.spark, f"{self._earlier}/{max(runs)}").move_to(self.path)

    def _earlier_runs(self) -> list[int]:
        return [
            int(name)
            for name in Folder(self.spark, self._earlier).names()
            if name.isdigit()
        ]

    def _load(self, path: str, schema: StructType | None) -> DataFrame:
        rows = self.spark.read.load(path, self.format, schema, **self.options)
        return (
            rows
            if schema is None or rows.columns == schema.names
            else rows.select(schema.names)
        )


@dataclass(frozen=True)
class Staged:
    """A table version that has been written and validated but not yet published."""

    table: PublishedTable
    path: str
    rows: DataFrame

    def publish(self, database: str | None = None) -> DataFrame:
        """Publish the staged data and return it.

        If ``database`` is given, also create a view with the table's name in that catalog database.
        The view reads the published path, so it reflects later runs from any job.
        """
        self.table.switch_to(self.path)
        if database:
            columns = ", ".join(f"`{name}`" for name in self.rows.columns)
            self.table.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.`{self.table.name}` AS "
                f"SELECT {columns} FROM parquet.`{self.table.path}`"
            )
        return self.table.read(self.rows.schema)
