"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources import files
from riskloom.sources.scratch import make_scratch_folder

Columns = Mapping[str, Any]

# Target slice size for text processing. A single text is never split, so a slice can exceed the byte target.
SLICE_BYTES = 3 << 20
SLICE_ROWS = 16_384

# Parquet options for rows of 1 MB or more: by default, the writer checks its buffered size only every 100 rows.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent.parent
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = files.join(
            make_scratch_folder(spark, "code"), f"{package_dir.name}-tasks.zip"
        )
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, aliased to ``text``, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def digest(value: Column) -> Column:
    """Hash a string to 16 bytes so that duplicates can be grouped without shuffling the full text."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices in row order, with about ``SLICE_BYTES`` of ``text`` and at most ``SLICE_ROWS`` rows."""
    for batch in batches:
        weights = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), -(-SLICE_BYTES // SLICE_ROWS)
        )
        _, starts = np.unique(
            (np.cumsum(weights) - weights) // SLICE_BYTES, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dictionaries of columns."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        ),
        spark_schema,
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    added_schema: str,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to each slice from :func:`iter_text_slices`.

    The result has one row per input row, with ``passthrough_cols`` followed by the columns that ``func`` returns.
    """
    schema = StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(added_schema),
        ]
    )

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            yield {**{name: batch[name] for name in passthrough_cols}, **func(batch)}

    return map_batches(df, add_columns, schema)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Run ``applyInArrow`` on compute-heavy groups of bounded size.

    The partition count is fixed because adaptive query execution would coalesce by data size, not compute cost.
    """
    spark = df.sparkSession
    ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    groups = df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *group_cols
    ).groupBy(*group_cols)
    return groups.applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), arrow_schema), schema
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array whose row ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(
        np.asarray(offsets, np.int64) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list array without nulls; the inverse of :func:`to_list_array`."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(pc.list_value_length(lists).to_numpy())
