"""Restatement of corrected financials and the downstream features that depend on them."""

from datetime import date

from pyspark.sql import DataFrame

from riskloom.lake.feature_store import run_feature_store
from riskloom.lake.layout import Lake
from riskloom.lake.silver import collect_snapshot_dates, write_silver
from riskloom.schemas import FINANCIALS


def restate_financials(lake: Lake, corrected_df: DataFrame) -> list[date]:
    """Overwrite the corrected dates in silver and quarantine, rebuild the features, and return the rebuilt dates.

    A financial snapshot is effective until the customer's next one, so any application on or after the first
    corrected date may change. Earlier snapshots are left unchanged, and the operation is idempotent.
    """
    corrected_dates = collect_snapshot_dates(corrected_df, lake.as_of)
    if not corrected_dates:
        return []
    write_silver(lake, FINANCIALS, corrected_df, corrected_dates)
    affected_dates = [
        day for day in lake.feature_store.dates() if day >= corrected_dates[0]
    ]
    if affected_dates:
        run_feature_store(lake, *affected_dates)
    return affected_dates
