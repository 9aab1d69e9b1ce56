"""Helpers for reshaping DataFrames and collecting size-checked results to the driver."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from riskloom.errors import SizeLimitExceededError
from riskloom.functions.sql import quoted
from riskloom.session import tuned
from riskloom.sources.scratch import materialize

# Together these limit a small table to about 50 MB, even if it contains free text.
SMALL_ROWS = 50_000
SMALL_ROW_BYTES = 1024

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_COALESCE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def stack(records: Iterable[Mapping[str, object]]) -> Column:
    """Expand each input row into one row per record. Values are columns or literals, with matching types per field."""
    records = list(records)
    values = [record[name] for record in records for name in records[0]]
    columns = [value if isinstance(value, Column) else F.lit(value) for value in values]
    return F.stack(F.lit(len(records)), *columns).alias(*records[0])


def unpivot_numeric(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into (``name``, ``value``) rows, so one query plan handles any number of columns."""
    numeric_df = rows.selectExpr(
        *keep,
        *(f"try_cast({name} AS double) AS {name}" for name in map(quoted, columns)),
    )
    return numeric_df.unpivot(list(keep), None, "name", "value")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(
    rows: DataFrame, description: str, limit: int = SMALL_ROWS
) -> list[Row]:
    """Collect a small result, such as model parameters, raising an error if it has more than ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise SizeLimitExceededError(f"there are more than {limit:,} {description}")
    return collected


def materialize_if_small(df: DataFrame) -> DataFrame | None:
    """Materialize ``df`` as a local relation, or return ``None`` if it exceeds the row count or row size limit.

    Rows with over ``SMALL_ROW_BYTES`` of variable-width data are detected on the executors and never reach the driver.
    """
    var_width_cols = (
        F.col(quoted(field.name))
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    )
    row_bytes = F.octet_length(
        F.concat_ws("", *(column.cast("string") for column in var_width_cols))
    )
    schema = df.schema.toNullable()
    row_or_null = F.when(row_bytes <= SMALL_ROW_BYTES, F.struct("*")).cast(schema)
    rows = df.select(row_or_null).limit(SMALL_ROWS + 1).toArrow()[0]
    if len(rows) > SMALL_ROWS or rows.null_count:
        return None
    return df.sparkSession.createDataFrame(pa.table(rows.flatten(), df.columns), schema)


def pin(
    df: DataFrame, transform_if_small: Callable[[DataFrame], DataFrame] = lambda x: x
) -> DataFrame:
    """Materialize ``df`` for reuse, as a local relation passed to ``transform_if_small`` or else as a scratch table.

    It is cached only for the size check and the write, to avoid computing a large result twice.
    """
    with tuned(df.sparkSession, _COALESCE_CACHE_CONF):
        df.persist()
        try:
            local_df = materialize_if_small(df)
            return materialize(df) if local_df is None else transform_if_small(local_df)
        finally:
            df.unpersist()
