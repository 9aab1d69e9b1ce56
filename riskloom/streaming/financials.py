"""Validate financial snapshots as they arrive, using the same rules as the batch job."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.periods import format_period
from riskloom.functions.validity import is_valid_date
from riskloom.lake.layout import Lake
from riskloom.lake.silver import add_derived_columns, get_rejected_rows, validate_feed
from riskloom.operators.frames import union_by_name
from riskloom.operators.validation import RULE_COLUMN
from riskloom.schemas import FINANCIALS
from riskloom.session import run_concurrently
from riskloom.sources import files
from riskloom.streaming.arrivals import (
    BatchLog,
    TriggerConfig,
    read_file_stream,
    start_streaming_query,
)

# Maps the column of a row's first failed rule to its validation outcome.
OUTCOMES = {
    "customer_id": "bad_customer_id",
    "snapshot_date": "bad_snapshot_date",
    "annual_income": "quarantine_income",
    "monthly_inhand_salary": "quarantine_salary",
}
VALID_OUTCOME = "kept"

_COUNTS_SCHEMA = "period string, outcome string, row_count bigint"


class FinancialsStream:
    """Appends each incoming row to the lake's silver or quarantine snapshots, or counts it as dropped."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.folder = lake.path("streams", "financials")
        self._dropped = BatchLog(
            lake.spark, files.join(self.folder, "dropped"), _COUNTS_SCHEMA
        )

    def start(
        self, input_dir: str, trigger_config: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        return start_streaming_query(
            read_file_stream(
                self.lake.spark, input_dir, FINANCIALS.name, trigger_config
            ),
            self.apply_batch,
            self.folder,
            trigger_config,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lake = self.lake
        validation = validate_feed(batch_df, FINANCIALS, self.lake.as_of)
        get_staging_dir = partial(files.join, self.folder, "staging", str(batch_id))
        writes = [
            partial(
                lake.silver(FINANCIALS).append_once,
                add_derived_columns(validation.kept(), FINANCIALS),
                get_staging_dir("silver"),
            ),
            partial(
                lake.quarantine(FINANCIALS).append_once,
                get_rejected_rows(validation),
                get_staging_dir("quarantine"),
            ),
            partial(
                self._dropped.write,
                self._count(validation.dropped(), _map_rule_to_outcome()),
                batch_id,
            ),
        ]
        run_concurrently(lake.spark, writes)

    def outcome_counts(self) -> DataFrame:
        """Return row counts per month and outcome from the stored tables. They sum to the input row count."""
        table_outcomes = [
            (self.lake.silver(FINANCIALS), F.lit(VALID_OUTCOME)),
            (self.lake.quarantine(FINANCIALS), _map_rule_to_outcome()),
        ]
        count_dfs = [
            self._count(table.read(), outcome)
            for table, outcome in table_outcomes
            if table.exists()
        ]
        combined_df = union_by_name([*count_dfs, self._dropped.read()])
        return combined_df.groupBy("period", "outcome").agg(
            F.sum("row_count").alias("row_count")
        )

    def _count(self, df: DataFrame, outcome: Column) -> DataFrame:
        period = format_period(
            F.expr(
                f"if({is_valid_date('snapshot_date', self.lake.as_of)}, snapshot_date, NULL)"
            )
        )
        return df.groupBy(period.alias("period"), outcome.alias("outcome")).agg(
            F.count("*").alias("row_count")
        )


def _map_rule_to_outcome() -> Column:
    return F.coalesce(
        *(
            F.when(F.col(RULE_COLUMN) == column, outcome)
            for column, outcome in OUTCOMES.items()
        )
    )
