"""Merge-on-read upserts for Parquet: append changed rows and read the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StringType, StructType

from tillbook.operators.joins import build_key_range_filter
from tillbook.sources.tables import Part, Table


class KeyedTable:
    """A table with one row per key, where an upsert writes only the changed rows.

    ``schema_ddl`` is a DDL string. Null is a valid key value. Rows are sorted by ``found_by``
    (the first key by default) to enable data skipping for lookups on that column.
    """

    def __init__(
        self,
        table: Table,
        schema_ddl: str,
        keys: Sequence[str],
        found_by: str | None = None,
    ):
        self.table = table
        self.keys = list(keys)
        self._order = found_by or self.keys[0]
        self._schema = StructType.fromDDL(
            f"{schema_ddl}, _version bigint, _deleted boolean"
        )
        self._fields = self._schema.fields[:-2]

    def has(self, label: str) -> bool:
        """Return whether an upsert with this label has been committed."""
        return label in self.table.labels()

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._current(self.table.read(self._schema))

    def matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows that match a row of ``lookup_keys`` on all of its columns.

        Those columns must include ``found_by`` and be immutable per key, because the filter is
        applied before versions are deduplicated.
        """
        stored = self.table.read(self._schema)
        if self._schema[self._order].dataType == StringType():
            stored = stored.filter(build_key_range_filter(lookup_keys, self._order))
        lookup_keys = lookup_keys.toDF(*(f"_{name}" for name in lookup_keys.columns))
        join_conditions = [
            col(name[1:]).eqNullSafe(col(name)) for name in lookup_keys.columns
        ]
        return self._current(stored.join(lookup_keys, join_conditions, "left_semi"))

    def upsert(self, df: DataFrame, label: str, delete: Column | None = None) -> None:
        """Upsert ``df`` (one row per key), deleting the keys of rows that match ``delete``.

        The write is idempotent per label, so it is safe to retry.
        """
        if self.has(label):
            return
        version = self.table.version()
        changes = df.select(
            *(col(field.name).cast(field.dataType) for field in self._fields),
            lit(version + 1).cast("bigint").alias("_version"),
            (lit(False) if delete is None else delete).alias("_deleted"),
        )
        self.table.append(changes.sortWithinPartitions(self._order), label)
        self.table.compact(self._merged)

    def _merged(self, parts: list[Part]) -> DataFrame:
        """Merge parts for compaction, keeping tombstones if older parts may hold deleted rows."""
        df = self._newest(self.table.read(self._schema, parts))
        if parts == self.table.parts():
            df = df.filter(~col("_deleted"))
        return df.orderBy(self._order)

    def _newest(self, stored: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*stored.columns), "_version").alias("row")
        return stored.groupBy(self.keys).agg(latest_row).select("row.*")

    def _current(self, stored: DataFrame) -> DataFrame:
        df = stored if len(self.table.parts()) <= 1 else self._newest(stored)
        return df.filter(~col("_deleted")).select(
            [field.name for field in self._fields]
        )
