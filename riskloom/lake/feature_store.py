"""Gold feature store: point-in-time borrower features as of each application date, stored by snapshot."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from riskloom.dates import EXTRACT_DATE
from riskloom.errors import MissingInputError
from riskloom.functions import credit
from riskloom.functions.packing import pack_ints, unpack_ints
from riskloom.functions.validity import is_customer_id
from riskloom.lake.layout import Lake
from riskloom.lake.ledger import SNAPSHOT_KEY, get_applications, filter_origination_rows
from riskloom.lake.loan_types import LOAN_TYPE_EXPRS, LOAN_TYPES_COLUMN
from riskloom.lake.silver import to_silver
from riskloom.operators.casting import with_pushdown_barrier
from riskloom.operators.frames import create_local_df
from riskloom.operators.joins import (
    HOT_KEY_ROWS,
    KEEP_PARTITIONING_CONF,
    has_hot_key,
    splittable_join,
)
from riskloom.operators.latest import get_max_row_per_key
from riskloom.operators.temporal import (
    as_of_join,
    filter_events_in_lookback,
    sum_in_lookback,
)
from riskloom.schemas import (
    ATTRIBUTES,
    CLICK_MEASURES,
    CLICKSTREAM,
    FEEDS,
    FINANCIALS,
    LOANS,
    Feed,
)
from riskloom.session import run_concurrently, map_concurrently, tuned
from riskloom.sources.scratch import materialize, temporary_tables

log = logging.getLogger(__name__)

LOOKBACK_DAYS = 180

# Tie-breakers for financial rows with the same date: the row with the highest values is kept.
_CORE_FINANCIALS = sorted(
    [*FINANCIALS.columns_of("int", "double"), *credit.SALARY_BURDEN]
)


def build_application_features(
    silver: Mapping[Feed, DataFrame],
    as_of: date = EXTRACT_DATE,
    partition_by_customer: bool = False,
) -> DataFrame:
    """Build numeric features and loan types per application, excluding names, SSNs and raw categorical columns.

    With ``partition_by_customer``, each feed is first repartitioned by customer. Under ``KEEP_PARTITIONING_CONF``
    the joins then need no further shuffle, but all rows for a customer are processed by a single task.
    """

    def maybe_repartition(rows: DataFrame) -> DataFrame:
        return rows.repartition("customer_id") if partition_by_customer else rows

    attributes = silver[ATTRIBUTES].selectExpr(
        "customer_id", "snapshot_date", "age_capped", f"{credit.IS_PMET} AS is_pmet"
    )
    financials = silver[FINANCIALS].selectExpr(
        "customer_id",
        "snapshot_date",
        *_CORE_FINANCIALS,
        *credit.EXPOSURE,
        "credit_history_months",
        *LOAN_TYPE_EXPRS,
        *(f"{expr} AS {name}" for name, expr in credit.PAYMENT_CODES.items()),
    )
    histories = {
        "attributes": maybe_repartition(attributes),
        "financials": maybe_repartition(financials),
    }
    ledger = maybe_repartition(silver[LOANS])
    spine = get_applications(ledger, as_of)
    clicks = silver[CLICKSTREAM].selectExpr(
        "customer_id", "snapshot_date", f"{pack_ints(CLICK_MEASURES)} AS measures"
    )
    clicks = maybe_repartition(with_pushdown_barrier(clicks, "snapshot_date"))
    clicks = filter_clicks_in_lookback(
        ledger, with_pushdown_barrier(clicks, "measures"), "snapshot_date", as_of
    )
    sum_exprs = {"clicks": "1", **unpack_ints("measures", CLICK_MEASURES)}
    click_totals = sum_in_lookback(
        spine, "customer_id", "snapshot_date", clicks, sum_exprs, LOOKBACK_DAYS
    )
    # Join the history tables last because they add the most to the row width.
    joined_df = as_of_join(
        click_totals, "customer_id", "snapshot_date", histories, cutoffs=spine
    )
    return joined_df.selectExpr(
        *spine.columns,
        *(
            f"{name}.{column}"
            for name, history in histories.items()
            for column in history.columns[2:]
        ),
        *(f"{measure} / clicks AS avg_{measure}_last_6m" for measure in CLICK_MEASURES),
        "zeroifnull(clicks) AS clickstream_snapshot_count",
    )


def filter_clicks_in_lookback(
    ledger: DataFrame, clicks: DataFrame, day: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Keep clicks within any application's lookback window. Most fall outside, so filtering early saves most work."""
    return filter_events_in_lookback(
        get_applications(ledger, as_of),
        "customer_id",
        "snapshot_date",
        clicks,
        day,
        LOOKBACK_DAYS,
    )


def _align_to_feed_schema(lake: Lake, feed: Feed, rows: DataFrame | None) -> DataFrame:
    """Align rows to the feed's silver schema. A missing feed becomes an empty DataFrame; missing columns are null."""
    if rows is not None and set(feed.columns) <= set(rows.columns):
        return rows
    log.warning("building features without some or all of %s", feed.name)
    empty_df = to_silver(
        create_local_df(lake.spark, [], feed.text_schema), feed, lake.as_of
    )
    return (
        empty_df
        if rows is None
        else empty_df.unionByName(rows, allowMissingColumns=True)
    )


def write_feature_store(
    lake: Lake,
    silver: Mapping[Feed, DataFrame],
    snapshot_dates: Sequence[date] | None = None,
) -> None:
    """Overwrite the feature store snapshots for the given dates (default: all). Only the ledger is required.

    All joins reuse one partitioning by customer. If a customer is a hot key, each join shuffles independently
    instead, which moves more data but lets Spark split the skewed partition.
    """
    if LOANS not in silver:
        raise MissingInputError(
            f"the feature store in {lake.root} cannot be built without {LOANS.name}"
        )
    aligned_feeds = {
        feed: _align_to_feed_schema(lake, feed, silver.get(feed)) for feed in FEEDS
    }
    # Invalid IDs never match an application, and a common placeholder ID would be detected as a hot key.
    feeds = {
        feed: df.filter(is_customer_id("customer_id"))
        for feed, df in aligned_feeds.items()
    }
    with temporary_tables(lake.spark) as write_temp_table:
        feeds[LOANS] = write_temp_table(filter_origination_rows(feeds[LOANS]))
        partition_by_customer = not has_hot_key(
            feeds.values(), "customer_id", HOT_KEY_ROWS
        )
        with tuned(
            lake.spark, KEEP_PARTITIONING_CONF if partition_by_customer else None
        ):
            lake.feature_store.replace(
                build_application_features(feeds, lake.as_of, partition_by_customer),
                snapshot_dates,
            )


def run_feature_store(lake: Lake, *snapshot_dates: date) -> None:
    """Rebuild the feature store snapshots for the given dates, reading only the silver snapshots they depend on."""
    start_date = min(snapshot_dates)
    end_date = max(snapshot_dates)
    read_filters = {
        LOANS: {"dates": snapshot_dates},
        ATTRIBUTES: {"until": end_date},
        FINANCIALS: {"until": end_date},
        CLICKSTREAM: {
            "since": start_date - timedelta(LOOKBACK_DAYS),
            "until": end_date,
        },
    }
    existing_feeds = [feed for feed in FEEDS if lake.silver(feed).exists()]
    silver = map_concurrently(
        lake.spark,
        existing_feeds,
        lambda feed: lake.silver(feed).read(**read_filters[feed]),
    )
    write_feature_store(lake, silver, snapshot_dates)


def get_feature_names(features: DataFrame) -> list[str]:
    """Return the numeric feature column names of the feature store or a training set."""
    return [
        name
        for name in features.columns
        if name
        not in (*SNAPSHOT_KEY, LOAN_TYPES_COLUMN, "label_date", "label", "label_def")
    ]


def build_training_set(
    lake: Lake, run_date: date, worst_label_only: bool = False
) -> DataFrame:
    """Return the features, label and label date of each application labelled by ``run_date``.

    A loan labelled on several dates yields several rows; ``worst_label_only`` keeps one, with the highest label.
    """
    features, labels = run_concurrently(
        lake.spark,
        [
            partial(store.read, until=run_date)
            for store in (lake.feature_store, lake.label_store)
        ],
    )
    outcomes = labels.withColumnRenamed("snapshot_date", "label_date")
    if worst_label_only:
        outcomes = get_max_row_per_key(outcomes, ["loan_id", "customer_id"], ["label"])
    training_df = materialize(
        splittable_join(features, outcomes, ["loan_id", "customer_id"])
    )
    if training_df.isEmpty():
        empty_inputs = [
            name
            for name, df in (("features", features), ("labels", labels))
            if df.isEmpty()
        ]
        missing_input = (
            empty_inputs[0] if empty_inputs else "loans with features and a label"
        )
        raise MissingInputError(
            f"there are no {missing_input} up to {run_date} in {lake.root}"
        )
    return training_df
