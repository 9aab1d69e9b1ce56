"""Read and write CSV feeds with headers, using the same parsing rules for any file size.

Records end in LF or CRLF, which may be mixed; one trailing CR in the last value is treated as part of the line
ending. Quoting follows RFC 4180, and a quote inside an unquoted value is a literal character. Whitespace is
preserved, blank lines are skipped, and missing fields are null.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.errors import MissingInputError
from riskloom.functions.sql import quoted
from riskloom.schemas import Feed
from riskloom.session import tuned
from riskloom.sources import files

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Writer options. Higher compression levels cost several times the CPU for slightly smaller files.
FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Holds the raw text of a record that has more fields than the header; null otherwise.
EXTRA_FIELDS_COLUMN = "_overlong_record"

_CORRUPT_RECORD_COLUMN = "_misfit_record"
_QUOTED_VALUE_PATTERN = '(?<![^,])"(?:[^"]++|"")*+"'


@dataclass(frozen=True)
class Delivery:
    """Location and format settings for CSV feeds.

    The feed ``name`` defaults to ``<folder>/<name>.csv``, a file or a directory. ``paths`` can override this
    with a path that is absolute or relative to ``folder``. Spark cannot split multiline CSV files, so list
    feeds without embedded line breaks in ``single_line``, and deliver the others as multiple files.
    """

    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)
    single_line: Collection[str] = ()

    def path(self, name: str) -> str:
        path = self.paths.get(name, f"{name}.csv")
        return path if "://" in path else files.join(self.folder, path)


# A plain folder path is shorthand for a Delivery with default settings.
Source = Delivery | str


def read_records(
    spark: SparkSession,
    source: Source,
    name: str,
    schema: str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read a feed using ``schema`` or its header, lowercase the column names and add ``EXTRA_FIELDS_COLUMN``."""
    csv_source = Delivery(source) if isinstance(source, str) else source
    path = csv_source.path(name)
    if not files.exists(spark, path):
        raise MissingInputError(f"feed {name} is missing: there is no {path}")
    feed_schema = _validate_headers(spark, path, schema, infer_types)
    # Auto-detection accepts only the first line ending it finds, so split on LF and strip the trailing CR below.
    options = {
        "lineSep": "\n",
        "multiLine": name not in csv_source.single_line,
        "columnPruning": False,
    }
    string_schema = StructType(
        [
            StructField(column, StringType())
            for column in (*feed_schema.names, _CORRUPT_RECORD_COLUMN)
        ]
    )
    raw_df = spark.read.options(**CSV_OPTIONS | options).csv(
        path, string_schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )

    corrupt_record, (*values, last_value) = F.col(_CORRUPT_RECORD_COLUMN), (
        F.col(quoted(column)) for column in feed_schema.names
    )
    values.append(
        F.when(
            last_value.endswith("\r"),
            F.nullif(F.left(last_value, F.length(last_value) - 1), F.lit("")),
        ).otherwise(last_value)
    )
    typed_columns = (
        value.try_cast(column.dataType).alias(column.name.lower())
        for value, column in zip(values, feed_schema)
    )
    is_blank = corrupt_record.isNotNull() & F.concat_ws(
        "", corrupt_record, values[0]
    ).rlike(r"\A[\x00-\x20]*\z")
    record_text = F.btrim(corrupt_record, F.lit("\r\n"))
    n_fields = (
        F.regexp_count(
            F.regexp_replace(record_text, _QUOTED_VALUE_PATTERN, ""), F.lit(",")
        )
        + 1
    )
    return raw_df.filter(~is_blank).select(
        *typed_columns,
        F.when(n_fields > len(feed_schema), record_text).alias(EXTRA_FIELDS_COLUMN),
    )


def read_csv_with_schema(spark: SparkSession, source: Source, feed: Feed) -> DataFrame:
    """Read a feed with its declared all-string schema, failing on a header mismatch or extra fields."""
    return _fail_on_extra_fields(
        read_records(spark, source, feed.name, feed.text_schema), feed.name
    )


def read_csv(
    spark: SparkSession, source: Source, name: str, infer_types: bool = False
) -> DataFrame:
    """Read the columns named in a feed's header as strings or inferred types, failing on extra fields."""
    return _fail_on_extra_fields(
        read_records(spark, source, name, infer_types=infer_types), name
    )


def write_csv(df: DataFrame, folder: str, name: str, compressed: bool = False) -> None:
    """Write a CSV feed that round-trips unchanged, except that empty strings become null."""
    # The reader treats a record's trailing CR as part of the line ending, so double it to preserve the value.
    last_column = df.columns[-1]
    if df.schema[last_column].dataType == StringType():
        value = F.col(quoted(last_column))
        df = df.withColumn(
            last_column,
            F.when(value.endswith("\r"), F.concat(value, F.lit("\r"))).otherwise(value),
        )
    df.write.options(**CSV_OPTIONS, **(FAST_GZIP_OPTIONS if compressed else {})).csv(
        Delivery(folder).path(name)
    )


def _validate_headers(
    spark: SparkSession, path: str, schema: str | None, infer_types: bool
) -> StructType:
    """Validate headers and return the schema. One task per file reads the first record and fails on a mismatch."""
    df = spark.read.options(**CSV_OPTIONS, enforceSchema=False).csv(
        path, schema, inferSchema=infer_types
    )
    with tuned(spark, {"spark.sql.files.openCostInBytes": "1t"}):
        df.limit(1).write.format("noop").mode("append").save()
    return df.schema


def _fail_on_extra_fields(df: DataFrame, name: str) -> DataFrame:
    assertion = F.assert_true(
        F.col(EXTRA_FIELDS_COLUMN).isNull(),
        f"a record of feed {name} has more fields than its header",
    )
    return df.filter(assertion.isNull()).drop(EXTRA_FIELDS_COLUMN)
