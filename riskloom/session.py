"""Helpers for creating a Spark session and sharing it between concurrent jobs."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
T = TypeVar("T")

# The JVM does not JIT-compile methods above this size, so generated code for parsing a wide feed would run interpreted.
TUNING_DEFAULTS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# These settings do not affect results. Keep adaptive query execution enabled, since it splits
# skewed join keys and snapshots across tasks.
RECOMMENDED_SETTINGS = {
    **TUNING_DEFAULTS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions, Spark averages block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_JOBS = 8


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("riskloom")
    builder = builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[K], action: Callable[[K], T]
) -> dict[K, T]:
    """Apply ``action`` to each item with :func:`run_concurrently` and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, [partial(action, item) for item in items]))
    )


_tuning_lock = threading.Lock()
_tuning_ref_counts: Counter[tuple[int, str]] = Counter()


@contextmanager
def tuned(
    spark: SparkSession, more_defaults: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Apply tuning defaults for the duration of the block, without overriding settings the user has configured."""
    defaults = {**TUNING_DEFAULTS, **(more_defaults or {})}
    with _tuning_lock:
        managed_keys = [
            key
            for key in defaults
            if _tuning_ref_counts[id(spark), key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _tuning_ref_counts[id(spark), key] += 1
            spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        with _tuning_lock:
            for key in managed_keys:
                _tuning_ref_counts[id(spark), key] -= 1
                if not _tuning_ref_counts[id(spark), key]:
                    del _tuning_ref_counts[id(spark), key]
                    spark.conf.unset(key)
