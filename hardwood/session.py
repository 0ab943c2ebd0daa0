"""Spark session configuration, and helpers for the shared checkpoint directory."""

import sys
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Defaults for the library's jobs in any session. User settings take precedence.
JOB_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing JSON and opening files cost far more than the shuffle size suggests.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    # A game document can reach 400 KB, so the default of 4,096 rows would need gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # The JVM does not JIT-compile longer methods, so wide projections run faster when split.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Lets loop iterations and streaming micro-batches reuse generated code.
    "spark.sql.codegen.useIdInClassName": "false",
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression doubles planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reference count for each (session, setting) pair applied by default_settings.
_settings_ref_counts: Counter = Counter()
_settings_lock = threading.Lock()


def build_session(
    app_name: str = "hardwood",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, which never affect results.

    Job settings already configured by the cluster or spark-submit are not overridden.
    """
    builder = SparkSession.builder.config(map={**SESSION_SETTINGS, **(settings or {})})
    spark = (
        (builder.master(master) if master else builder).appName(app_name).getOrCreate()
    )
    _apply_missing_settings(spark, JOB_SETTINGS)
    return spark


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> list[str]:
    missing = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing:
        spark.conf.set(name, str(settings[name]))
    return missing


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that the user has not configured.

    Settings are reference-counted, so contexts may overlap across threads. The last one to exit
    restores the session.
    """
    with _settings_lock:
        applied = _apply_missing_settings(spark, settings)
        acquired = [
            name
            for name in settings
            if name in applied or _settings_ref_counts[spark, name]
        ]
        _settings_ref_counts.update((spark, name) for name in acquired)
    try:
        yield
    finally:
        with _settings_lock:
            for name in acquired:
                _settings_ref_counts[spark, name] -= 1
                if not _settings_ref_counts[spark, name]:
                    del _settings_ref_counts[spark, name]
                    spark.conf.unset(name)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one,
    since a folder on one machine is invisible to the others.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="hardwood-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    with default_settings(rows.sparkSession, JOB_SETTINGS):
        return rows.checkpoint()


def materialize_as_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and return a DataFrame that reads from it."""
    with default_settings(rows.sparkSession, JOB_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently to make use of otherwise idle cores.

    Waits for all of them, then raises the first failure.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
