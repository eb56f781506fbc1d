"""Spark session setup and shared scratch storage for truncating lineage."""

import atexit
import tempfile
import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from eventlens.files import Folder

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every Column costs milliseconds per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Config key for the target number of rows per sort or aggregation task, in steps that size their own partitions.
ROWS_PER_TASK = "spark.eventlens.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)
_settings_lock = threading.RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. The master and resources are configured through ``spark-submit``."""
    return (
        SparkSession.builder.appName("eventlens")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to hold in memory."""
    target_rows = int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))
    if target_rows < 1:
        raise ValueError(f"{ROWS_PER_TASK} must be positive, not {target_rows}")
    return target_rows


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which every executor can read.

    Only on a single machine may that setting be missing; a temporary folder then serves until the program ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="eventlens-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
        root = sc.getCheckpointDir()
    scratch_dir = Folder(spark, root)
    name = scratch_dir.new_name(f"eventlens-{label}-")
    if stack := _cleanup_stack.get():
        stack.callback(scratch_dir.discard, name)
    return scratch_dir.child(name)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories this thread created in the block. Consume results before exiting."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    The result survives executor loss and has size statistics that Spark uses to choose join strategies.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block."""
    # Let AQE coalesce the cached plan, or a small result would be written as one file per shuffle partition.
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    The block holds a lock shared with other threads, so it should only plan or start work.
    """
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
