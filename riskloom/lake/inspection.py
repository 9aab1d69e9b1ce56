"""Read-only reports for inspecting a lake's contents before training."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import MissingInputError
from riskloom.functions.periods import truncate_to_month
from riskloom.lake.labels import PastDueDefinition
from riskloom.lake.layout import Lake
from riskloom.operators.frames import pin, union_by_name
from riskloom.operators.joins import splittable_join

_LOAN_JOIN_KEY = ["loan_id", "customer_id"]


def describe_layer(
    lake: Lake, layer: str, expected_columns: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Return the row count, schema and missing ``expected_columns`` for each stored table and snapshot in a layer.

    An empty table is listed with a null date. Raises ``MissingInputError`` for a missing layer or expected table.
    """
    expected_columns = expected_columns or {}
    tables = {
        name: table for name, table in lake.tables(layer).items() if table.exists()
    }
    if not tables:
        raise MissingInputError(f"there is no layer {layer} in {lake.root}")
    if missing_tables := sorted(expected_columns.keys() - tables.keys()):
        raise MissingInputError(
            f"layer {layer} of {lake.root} has no table {', '.join(missing_tables)}"
        )

    def describe_table(name: str) -> DataFrame:
        df = tables[name].read()
        counts = df.groupBy(tables[name].date_column).count()
        if df.isEmpty():
            counts = df.selectExpr("date(NULL)", "count(*)")
        missing_columns = [
            column
            for column in expected_columns.get(name, ())
            if column not in df.columns
        ]
        return counts.toDF("snapshot_date", "row_count").select(
            F.lit(name).alias("table_name"),
            "*",
            F.lit(missing_columns).cast("array<string>").alias("missing_columns"),
            F.lit(df.schema.toDDL()).alias("table_schema"),
        )

    return union_by_name(map(describe_table, tables))


def summarize_label_availability(
    lake: Lake, months_to_mature: int = PastDueDefinition().mob
) -> DataFrame:
    """Return monthly feature and label store sizes, and application counts by label status (present, pending, missing)."""
    store_dfs = (
        lake.feature_store.read().selectExpr(
            *_LOAN_JOIN_KEY, "snapshot_date", "true AS is_feature"
        ),
        lake.label_store.read().selectExpr(
            *_LOAN_JOIN_KEY, "snapshot_date", "false AS is_feature", "label"
        ),
    )
    combined_df = union_by_name(store_dfs)
    loans = combined_df.groupBy(*_LOAN_JOIN_KEY).agg(
        F.expr("min(is_feature) != max(is_feature) AS matched")
    )
    is_immature = f"add_months(snapshot_date, {months_to_mature}) > DATE '{lake.as_of}'"
    count_conditions = {
        "feature_rows": "is_feature",
        "label_rows": "NOT is_feature",
        "default_rows": "label = 1",
        "trainable_rows": "is_feature AND matched",
        "pending_rows": f"is_feature AND NOT matched AND {is_immature}",
        "missing_label_rows": f"is_feature AND NOT matched AND NOT {is_immature}",
        "orphan_labels": "NOT is_feature AND NOT matched",
    }
    grouped_by_date = splittable_join(combined_df, loans, _LOAN_JOIN_KEY).groupBy(
        "snapshot_date"
    )
    monthly_counts = pin(
        grouped_by_date.agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
        .groupBy(truncate_to_month("snapshot_date").alias("snapshot_month"))
        .agg(
            F.expr("count_if(feature_rows > 0) AS feature_snapshots"),
            F.expr("count_if(label_rows > 0) AS label_snapshots"),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
    )
    month_range = monthly_counts.selectExpr(
        "sequence(min(snapshot_month), max(snapshot_month), INTERVAL 1 MONTH) AS months"
    )
    return (
        month_range.select(F.explode("months").alias("snapshot_month"))
        .join(monthly_counts, "snapshot_month", "left")
        .fillna(0)
    )
