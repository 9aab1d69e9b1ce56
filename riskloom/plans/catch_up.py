"""Catch-up processing for monthly data runs, from CSV feeds to the feature and label stores.

Each step processes all of its pending months in one pass, so a two-year backfill reads a feed
once rather than twenty-four times.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.dates import get_run_window_dates, month_starts
from riskloom.lake.bronze import ingest_snapshots
from riskloom.lake.feature_store import run_feature_store
from riskloom.lake.labels import run_label_store
from riskloom.lake.layout import Lake
from riskloom.lake.silver import run_silver
from riskloom.operators.frames import create_local_df, union_by_name
from riskloom.schemas import ATTRIBUTES, CLICKSTREAM, FEEDS, FINANCIALS, LOANS, Feed
from riskloom.session import map_concurrently
from riskloom.sources.csv_feeds import Source

LAYERS = ("bronze", "silver", "gold")


def catch_up(
    lake: Lake,
    source: Source,
    first: date,
    last: date,
    through: str = LAYERS[-1],
    every_day: bool = False,
) -> dict[str, list[date]]:
    """Process the CSV feeds up to the ``through`` layer for each month start from ``first`` to ``last``.

    By default, a run loads only rows dated on its run date. With ``every_day``, it loads all rows since the
    previous run, and the lake's first run loads all earlier history. Do not mix modes within a lake.
    Completed months are skipped and partially written ones are finished. Returns the dates processed per step.
    """
    run_dates = month_starts(first, last)
    lake.refuse_future(run_dates)
    all_run_dates = [*run_dates, *lake.progress.finished(f"bronze/{LOANS.name}")]
    initial_run_date = min(all_run_dates, default=None) if every_day else None
    layers = LAYERS[: LAYERS.index(through) + 1]
    processed_dates = {}

    def get_snapshot_dates(runs: Sequence[date]) -> Sequence[date]:
        return (
            [day for run in runs for day in get_run_window_dates(run, initial_run_date)]
            if every_day
            else runs
        )

    def run_step(layer: str, table: str, job: Callable[..., object]) -> None:
        if layer in layers:
            processed_dates[f"{layer}/{table}"] = lake.progress.run_pending(
                f"{layer}/{table}", run_dates, job
            )

    def process_feed(feed: Feed) -> None:
        run_step(
            "bronze",
            feed.name,
            partial(ingest_snapshots, lake, source, feed, opening=initial_run_date),
        )
        run_step(
            "silver",
            feed.name,
            lambda *runs: run_silver(lake, feed, *runs, days=get_snapshot_dates(runs)),
        )

    map_concurrently(lake.spark, FEEDS, process_feed)
    store_jobs = {"label_store": run_label_store, "feature_store": run_feature_store}
    map_concurrently(
        lake.spark,
        store_jobs,
        lambda store: run_step(
            "gold",
            store,
            lambda *runs: store_jobs[store](lake, *get_snapshot_dates(runs)),
        ),
    )
    return processed_dates


def count_stored_rows(lake: Lake, first: date, last: date) -> DataFrame:
    """Return the row count of every stored silver and gold table for each run date."""
    tables = {
        "loan_rows": lake.silver(LOANS),
        "attribute_rows": lake.silver(ATTRIBUTES),
        "financial_rows": lake.silver(FINANCIALS),
        "quarantined_rows": lake.quarantine(FINANCIALS),
        "clickstream_rows": lake.silver(CLICKSTREAM),
        "feature_rows": lake.feature_store,
        "label_rows": lake.label_store,
    }
    table_dfs = map_concurrently(
        lake.spark, tables, lambda name: tables[name].read(since=first, until=last)
    )
    table_dfs["default_rows"] = table_dfs["label_rows"].filter(F.col("label") == 1)
    tagged_dfs = (
        df.selectExpr("snapshot_date AS run_date", f"'{name}' AS counted_as")
        for name, df in table_dfs.items()
    )
    counts_df = (
        union_by_name(tagged_dfs)
        .groupBy("run_date")
        .pivot("counted_as", list(table_dfs))
        .count()
    )
    calendar_df = create_local_df(
        lake.spark, [(day,) for day in month_starts(first, last)], "run_date date"
    )
    return calendar_df.join(counts_df, "run_date", "left").fillna(0)
