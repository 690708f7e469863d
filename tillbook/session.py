"""Spark session setup, shared scratch space and concurrent job execution."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook.files import TemporaryFolder

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Tuning for skewed joins and long-lived streaming state. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

_short_lived_folders: ContextVar[list[TemporaryFolder]] = ContextVar(
    "short_lived_scratch"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tillbook")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    If it is unset, fall back to a temporary folder in local mode and raise otherwise.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor reaches"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared one, kept by default until the application exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    _short_lived_folders.get([]).append(folder)
    return folder.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Remove scratch folders created in the block on exit. Required for long-running streams."""
    folders: list[TemporaryFolder] = []
    token = _short_lived_folders.set(folders)
    try:
        yield
    finally:
        _short_lived_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    The result survives executor loss, keeps generated row numbers stable, and gives the planner
    an accurate size instead of estimates that compound across loop iterations.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def try_run_concurrently(
    spark: SparkSession, *tasks: Callable[[], T]
) -> list[Future[T]]:
    """Run independent Spark actions concurrently; return their futures once all succeed or fail."""
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        return [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]


def run_concurrently(spark: SparkSession, *tasks: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently; return the results or raise the first failure."""
    return [future.result() for future in try_run_concurrently(spark, *tasks)]
