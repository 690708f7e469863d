"""Tables with atomic appends and overwrites, built on ordinary Spark output folders.

Spark's overwrite mode deletes the old rows before the new ones exist, and its append mode
duplicates rows on retry. Each write is therefore staged in a new folder and then committed with an
empty marker file::

    <root>/ventas.parquet            the table's initial rows, if any
    <root>/ventas/<folder>/          data files of one write
    <root>/ventas/_commits/<marker>  one commit marker per successful write

Nothing is renamed or deleted. This is safe on object stores, does not break concurrent readers,
and makes orphaned files from failed writes harmless. Only one job at a time may overwrite a table,
while another appends to it. Sheets and running totals use this format; results for downstream
consumers are published as plain folders instead (:mod:`tillbook.sources.publishing`).
"""

import math
import re
from collections.abc import Callable, Collection, Sequence
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillbook.files import Folder
from tillbook.session import create_scratch_folder
from tillbook.sources.publishing import PublishedTable, write_folder

FOLD_PARTS = 16

_COMMITS_DIR = "_commits"
_COMMIT_MARKER_PATTERN = re.compile(
    r"(\d+)_(?:(\d+)to)?(-?\d+)_([0-9a-f]+)_([\w.-]*)", re.ASCII
)
_MARKERS_PER_FOLDER = 1000
_NO_PART = -1


class Part(NamedTuple):
    """One committed write. It supersedes the parts numbered up to ``replaces``.

    A compacted part (a fold) supersedes only those from ``folds_from`` on, and represents the same
    rows as they did.
    """

    number: int
    replaces: int
    path: str
    label: str
    folds_from: int | None = None

    @property
    def identity(self) -> str:
        """The idempotency key, shared only by a write and its retries."""
        return self.label or _folder_name(self.path)

    @property
    def is_append(self) -> bool:
        return self.replaces == _NO_PART

    @property
    def is_fold(self) -> bool:
        return self.folds_from is not None

    @property
    def level(self) -> float:
        """The compaction level: 0 for one append, 1 for ``FOLD_PARTS`` compacted appends, and so
        on. An overwrite ranks above every level."""
        if self.is_fold:
            return int(math.log(self.replaces - self.folds_from + 1.5, FOLD_PARTS))
        return 0 if self.is_append and self.number else math.inf


class Warehouse:
    """A folder of tables.

    With a ``seed``, it is a writable overlay on the tables in that folder: they are read in place,
    and only changes are stored here. The seed must not change while the overlay is in use.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, seed: str | None = None
    ):
        self.spark = spark
        self.root = str(root or create_scratch_folder(spark)).rstrip("/")
        self.roots = list(
            dict.fromkeys([str(seed or self.root).rstrip("/"), self.root])
        )

    def table(self, name: str) -> "Table":
        """Return an appendable table, such as a sheet."""
        return Table(self, name)

    def published(self, name: str) -> PublishedTable:
        """Return the result table at ``<root>/<name>``, which is always overwritten in full."""
        return PublishedTable(self.spark, self.root, name)


class Table:
    """A Parquet table in a warehouse. It need not exist before its first write."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.name = name
        self.path = f"{warehouse.root}/{name}"
        self._layers = [f"{root}/{name}" for root in warehouse.roots]
        self._settled: dict[str, list[Part]] = {}

    def history(self) -> list[Part]:
        """Return every part ever committed, oldest first."""
        parts = []
        for layer in self._layers:
            if Folder(self.spark, f"{layer}.parquet").exists():
                parts = [Part(0, _NO_PART, f"{layer}.parquet", "")]
            parts += self._committed(layer)
        return sorted(parts)

    def parts(self, ignoring: Collection[str] = ()) -> list[Part]:
        """Return the active parts, treating writes with a label in ``ignoring`` as uncommitted."""
        latest_parts: dict[str, Part] = {}
        superseded: list[range] = []
        for part in reversed(self.history()):
            if part.label not in ignoring and not any(
                part.number in span for span in superseded
            ):
                latest_parts.setdefault(part.identity, part)
                if not part.is_append:
                    superseded.append(range(part.folds_from or 0, part.replaces + 1))
        return sorted(latest_parts.values())

    def exists(self) -> bool:
        return bool(self.history())

    def version(self) -> int:
        """Return the latest commit number."""
        return max((part.number for part in self.history()), default=0)

    def labels(self) -> list[str]:
        """Return all commit labels, oldest first. Retries use them to detect a completed write."""
        return [part.label for part in self.history() if part.label]

    def read(
        self, schema: StructType | None = None, parts: Sequence[Part] | None = None
    ) -> DataFrame:
        """Read the table, or only the given parts. With a schema, a missing table reads as empty.

        Without a schema, fall back to a published result of the same name.
        """
        paths = [part.path for part in (self.parts() if parts is None else parts)]
        if paths:
            return self.load(paths, schema)
        if schema is None:
            if Folder(self.spark, f"{self.path}/_SUCCESS").exists():
                return self.spark.read.parquet(self.path)
            raise FileNotFoundError(f"there is no table at {self.path}")
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(1).select(null_columns).limit(0)

    def replace(
        self, df: DataFrame, label: str = "", through: int | None = None
    ) -> DataFrame:
        """Create or overwrite the table, and return the new rows read back from storage.

        With ``through``, only parts up to that version are replaced, preserving later appends.
        """
        replaces = self.version() if through is None else through
        path = self.stage(df)
        self.commit(path, label, replaces)
        return self.load([path], df.schema)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append rows and read them back. They supersede any earlier part with the same label."""
        path = self.stage(df)
        self.commit(path, label)
        return self.load([path], df.schema)

    def fold(self, parts: Sequence[Part], path: str, label: str = "") -> None:
        """Commit a staged folder as the compacted replacement for the given consecutive parts."""
        first_version = min(
            part.folds_from if part.is_fold else part.number for part in parts
        )
        has_overwrite = any(not (part.is_append or part.is_fold) for part in parts)
        self.commit(
            path, label, parts[-1].number, 0 if has_overwrite else first_version
        )

    def compact(self, merge_parts: Callable[[list[Part]], DataFrame]) -> None:
        """Compact the newest parts whenever ``FOLD_PARTS`` of similar size have accumulated.

        ``merge_parts`` returns the rows that replace them. Older, larger parts are left untouched,
        so a row is rewritten only once for each sixteenfold growth of the table.
        """
        while parts := self.parts():
            candidates = list(
                takewhile(lambda part: part.level <= parts[-1].level, parts[::-1])
            )[::-1]
            if len(candidates) < FOLD_PARTS:
                return
            self.fold(candidates, self.stage(merge_parts(candidates)))

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write rows to a new folder, invisible to readers until committed, and return its path."""
        path = f"{self.path}/{uuid4().hex}"
        write_folder(df, path, partition_by)
        return path

    def commit(
        self,
        path: str,
        label: str = "",
        replaces: int = _NO_PART,
        folds_from: int | None = None,
    ) -> None:
        """Add a staged folder to the table by writing its commit marker."""
        version = self.version() + 1
        span = replaces if folds_from is None else f"{folds_from}to{replaces}"
        marker = f"{version:08d}_{span}_{_folder_name(path)}_{label}"
        if not _COMMIT_MARKER_PATTERN.fullmatch(marker):
            raise ValueError(
                f"a label may hold letters, digits and . _ - only, got {label!r}"
            )
        subfolder = version // _MARKERS_PER_FOLDER or ""
        Folder(self.spark, f"{self.path}/{_COMMITS_DIR}/{subfolder}").touch(marker)

    def load(self, paths: list[str], schema: StructType | None = None) -> DataFrame:
        """Read folders of this table, committed or not, matching columns by name."""
        reader = self.spark.read.options(
            mergeSchema=len(paths) > 1, recursiveFileLookup=True
        )
        return (reader if schema is None else reader.schema(schema)).parquet(*paths)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders, which a retention policy may delete once no job
        is running or waiting to be resumed."""
        active_paths = {part.path for part in self.parts()}
        folders = [
            name
            for name in Folder(self.spark, self.path).names()
            if name != _COMMITS_DIR
        ]
        return (
            sorted({f"{self.path}/{name}" for name in folders} - active_paths)
            if active_paths
            else []
        )

    def _committed(self, layer: str) -> list[Part]:
        """List a layer's committed parts from its commit markers.

        Later markers are in numbered subfolders; listings are cached for all but the last two.
        """

        def parse_markers(names: list[str]) -> list[Part]:
            return [
                Part(int(m[1]), int(m[3]), f"{layer}/{m[4]}", m[5], m[2] and int(m[2]))
                for m in filter(None, map(_COMMIT_MARKER_PATTERN.fullmatch, names))
            ]

        names = Folder(self.spark, f"{layer}/{_COMMITS_DIR}").names()
        parts = parse_markers(names)
        subfolder_numbers = sorted(map(int, filter(str.isdigit, names)))
        for number in subfolder_numbers:
            folder = f"{layer}/{_COMMITS_DIR}/{number}"
            folder_parts = self._settled.get(folder) or parse_markers(
                Folder(self.spark, folder).names()
            )
            if number < subfolder_numbers[-1] - 1:
                self._settled[folder] = folder_parts
            parts += folder_parts
        return parts


def _folder_name(path: str) -> str:
    return path.rpartition("/")[2]
