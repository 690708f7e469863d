"""Raw and cleaned DataFrames for one shop's sheets. This is the data source for every report."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.periods import timestamp_ntz_literal
from tillbook.operators import cleaning
from tillbook.session import try_run_concurrently
from tillbook.sources.schemas import (
    ARCHIVES,
    EXPENSES,
    LINES,
    PRODUCTS,
    SALES,
    Sheet,
    SheetError,
)
from tillbook.sources.tables import Part, Warehouse

CLOSE_JOURNAL = "cierres"
CLOSE_LABEL = "close-"

_NO_FILES_ERROR_CLASS = "UNABLE_TO_INFER_SCHEMA"


class Shop:
    """A snapshot of the sheets at ``location``, each pinned to its version on first access.

    Writes from a pending month close are ignored, so they never cause a row to appear in both the
    current and archive tiers. ``run_time`` is the fallback for unparseable sale timestamps.
    ``received_until`` excludes rows that arrived later, which reproduces an earlier run.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | Warehouse,
        run_time: datetime | None = None,
        received_until: datetime | None = None,
    ):
        self.spark = spark
        self.warehouse = (
            location if isinstance(location, Warehouse) else Warehouse(spark, location)
        )
        self.run_time = run_time
        self.unfinished_closes = unfinished_closes(self.warehouse)
        self._received_until = received_until
        self._parts: dict[Sheet, list[Part]] = {}
        self._checked: set[Part] = set()

    @classmethod
    def writable(cls, spark: SparkSession, location: str, output: str | None) -> "Shop":
        """Open the shop at ``location``, writing any changes to ``output``.

        Pass the same folder for both to update the shop in place. Without ``output`` the job is a
        dry run that writes to scratch space.
        """
        return cls(spark, Warehouse(spark, output, seed=location))

    def raw(self, sheet: Sheet, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read a raw sheet, or the given parts, matching columns by name to its declared schema.

        Raises :class:`SheetError` if a column is missing, as it would otherwise be read as null.
        """
        parts = self.parts(sheet) if parts is None else parts
        # Check only the first and last parts; the rest come from jobs that validated their input.
        for part in (*parts[:1], *parts[-1:]):
            self._require_columns(sheet, part)
        df = self.warehouse.table(sheet.name).read(sheet.schema, parts)
        if self._received_until and "recibido" in sheet.stamps:
            df = df.filter(
                col("recibido") <= timestamp_ntz_literal(self._received_until)
            )
        return df

    def raw_tiers(self, sheet: Sheet) -> DataFrame:
        """Read all raw rows of a sheet, including the archived rows for sales and lines."""
        if sheet not in ARCHIVES:
            return self.raw(sheet)
        return cleaning.union_with_archive(self.raw(sheet), self.raw(ARCHIVES[sheet]))

    def verbatim(self, sheet: Sheet, parts: Sequence[Part] | None = None) -> DataFrame:
        """Like :meth:`raw`, but preserve user-added columns, for jobs that move rows."""
        parts = self.parts(sheet) if parts is None else parts
        declared_df = self.raw(sheet, parts)
        stored_df = self._as_stored(sheet, parts)
        if stored_df is None:
            return declared_df
        return reduce(cleaning.ensure_column, sheet.optional, stored_df)

    def require(self, *sheets: Sheet) -> None:
        """Validate that the sheets are readable, reporting all missing columns in one error."""
        futures = try_run_concurrently(
            self.spark, *(partial(self.raw, sheet) for sheet in sheets)
        )
        errors = [future.exception() for future in futures if future.exception()]
        for error in errors:
            if not isinstance(error, SheetError):
                raise error
        if errors:
            missing = (name for error in errors for name in error.missing)
            raise SheetError("; ".join(map(str, errors)), missing)

    def version(self, sheet: Sheet) -> int:
        """Return the sheet's latest commit number in this snapshot."""
        return max((part.number for part in self.parts(sheet)), default=0)

    def rewrite(self, sheet: Sheet, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the sheet's rows in this snapshot, preserving rows appended since."""
        require_no_pending_close(self.warehouse)
        return self.warehouse.table(sheet.name).replace(df, label, self.version(sheet))

    def parsed(self, sheet: Sheet) -> DataFrame:
        """Parse a sheet into typed columns without defaults; unparseable values become null."""
        return cleaning.parse_sheet(self.raw(sheet), sheet)

    def parsed_tiers(self, sheet: Sheet) -> DataFrame:
        """Like :meth:`parsed`, for the sales or lines of both tiers."""
        return cleaning.parse_sheet(self.raw_tiers(sheet), sheet)

    def sales(self) -> DataFrame:
        """Return the cleaned current and archived sales that have an id."""
        return cleaning.prepare_sales(self.raw_tiers(SALES), self.run_time)

    def lines(self) -> DataFrame:
        """Return the cleaned current and archived lines."""
        return cleaning.prepare_lines(self.raw_tiers(LINES))

    def current_lines(self) -> DataFrame:
        """Return the cleaned lines that no close has deducted from stock yet."""
        return cleaning.prepare_lines(self.raw(LINES))

    def archived_lines(self) -> DataFrame:
        """Return the cleaned lines that past closes have deducted from stock."""
        return cleaning.prepare_lines(self.raw(ARCHIVES[LINES]))

    def expenses(self) -> DataFrame:
        """Return all cleaned expenses, with or without an id."""
        return cleaning.prepare_expenses(self.raw(EXPENSES))

    def products(self) -> DataFrame:
        """Return the cleaned catalogue rows that have an id."""
        return cleaning.prepare_products(
            cleaning.drop_blank_key_rows(self.raw(PRODUCTS), PRODUCTS.key)
        )

    def parts(self, sheet: Sheet) -> list[Part]:
        """Return the committed parts that make up a sheet in this snapshot."""
        parts = self._listed(sheet)
        # A shop has no archives before its first close. If only one exists, history has been lost.
        archives = ARCHIVES.values()
        if not parts and (sheet not in archives or any(map(self._listed, archives))):
            raise SheetError(
                f"there is no sheet {sheet.name} in {self.warehouse.roots[0]}"
            )
        return parts

    def _require_columns(self, sheet: Sheet, part: Part) -> None:
        if (
            part not in self._checked
            and (stored_df := self._as_stored(sheet, [part])) is not None
        ):
            sheet.require_columns(stored_df.columns, part.path)
        self._checked.add(part)

    def _as_stored(self, sheet: Sheet, parts: Sequence[Part]) -> DataFrame | None:
        """Read the parts with an inferred schema, or return None if they contain no files."""
        try:
            return self.warehouse.table(sheet.name).read(parts=parts) if parts else None
        except AnalysisException as error:
            if error.getCondition() != _NO_FILES_ERROR_CLASS:
                raise
            return None

    def _listed(self, sheet: Sheet) -> list[Part]:
        if sheet not in self._parts:
            parts = self.warehouse.table(sheet.name).parts(
                ignoring=self.unfinished_closes
            )
            self._parts.setdefault(sheet, parts)
        return self._parts[sheet]


def unfinished_closes(warehouse: Warehouse) -> set[str]:
    """Return the labels of journaled closes that have not purged the lines (their final step)."""
    started_closes = set(warehouse.table(CLOSE_JOURNAL).labels())
    return started_closes and started_closes - set(warehouse.table(LINES.name).labels())


def require_no_pending_close(warehouse: Warehouse) -> None:
    """Raise if a close is pending, as resuming it would purge rows that have since been replaced."""
    if pending_closes := unfinished_closes(warehouse):
        raise SheetError(f"finish {min(pending_closes)} before rewriting a sheet")
