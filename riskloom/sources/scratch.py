"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInputError
from riskloom.session import tuned
from riskloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are no longer needed once the resulting table is written.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Store = Callable[..., DataFrame]

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise MissingInputError(
                    f"set {CHECKPOINT_SETTING} to a folder all executors share"
                )
            folder = tempfile.mkdtemp(prefix="riskloom-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return files.make_session_folder(spark, get_shared_folder(spark), prefix)


def _store(df: DataFrame, folder: str, options: Mapping[str, str]) -> DataFrame:
    spark = df.sparkSession
    path = files.join(folder, f"rows-{uuid.uuid4().hex}")
    with tuned(spark):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so plans that reuse it compute it only once.

    Unlike a cache, the table survives executor loss and gives the planner accurate size statistics.
    """
    return _store(df, make_scratch_folder(df.sparkSession, "table"), {})


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`materialize` that accepts writer options. Its tables are deleted on context exit."""
    with files.temporary_folder(spark, get_shared_folder(spark), "work") as folder:

        def store(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
            with tuned(spark, SHUFFLE_CLEANUP_SETTINGS):
                return _store(df, folder, options or {})

        yield store


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, preserving partitioning and row order for iterative training."""
    get_shared_folder(df.sparkSession)
    with tuned(df.sparkSession):
        return df.checkpoint()
