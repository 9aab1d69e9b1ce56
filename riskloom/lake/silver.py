"""Per-snapshot silver processing: cast each feed to its schema, validate its columns and add derived columns.

The loan ledger and financials drive lending decisions, so they are validated strictly: rows without a valid
customer ID and date are dropped. Attributes and clickstream are lenient and keep every row, with validity flags.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.dates import EXTRACT_DATE
from riskloom.functions import credit
from riskloom.functions.parsing import feed_date, normalize_category
from riskloom.functions.sql import to_column_exprs
from riskloom.functions.validity import is_customer_id, is_ssn, is_valid_date
from riskloom.lake import loan_types
from riskloom.lake.layout import Lake
from riskloom.operators.casting import apply_schema, raw_column_name, filter_valid_dates
from riskloom.operators.frames import collect_bounded, union_by_name
from riskloom.operators.validation import RULE_COLUMN, OnInvalid, Rule, Validation
from riskloom.schemas import (
    ATTRIBUTES,
    CLICK_MEASURES,
    CLICKSTREAM,
    FINANCIAL_CATEGORIES,
    FINANCIALS,
    LOANS,
    Feed,
)
from riskloom.session import run_concurrently
from riskloom.sources.csv_feeds import EXTRA_FIELDS_COLUMN

_STRICT_FEEDS = (LOANS, FINANCIALS)

_VALUE_RULES = {
    LOANS: (
        Rule("loan_amt", "loan_amt > 0"),
        *(
            Rule(amount, f"{amount} >= 0")
            for amount in ("due_amt", "paid_amt", "overdue_amt", "balance")
        ),
    ),
    ATTRIBUTES: (Rule("age", "age BETWEEN 18 AND 100"), Rule("ssn", is_ssn("ssn"))),
    FINANCIALS: (
        Rule(
            "annual_income",
            "(annual_income BETWEEN 1e3 AND 1e7) IS NOT FALSE",
            OnInvalid.QUARANTINE,
        ),
        Rule(
            "monthly_inhand_salary",
            "(monthly_inhand_salary BETWEEN 1e2 AND 1e6) IS NOT FALSE",
            OnInvalid.QUARANTINE,
        ),
        Rule("annual_income", "annual_income >= 1e4"),
        Rule(
            "monthly_inhand_salary",
            "monthly_inhand_salary BETWEEN 1e3 AND 1e5",
            flag="valid_monthly_salary",
        ),
        Rule(
            "credit_utilization_ratio",
            "credit_utilization_ratio BETWEEN 0 AND 1",
            flag="valid_credit_utilization",
        ),
        Rule("interest_rate", "interest_rate BETWEEN 0 AND 100"),
        Rule("outstanding_debt", "outstanding_debt >= 0"),
        Rule("monthly_balance", "monthly_balance >= 0"),
        Rule("total_emi_per_month", "total_emi_per_month >= 0", OnInvalid.DEFAULT),
        Rule(
            "amount_invested_monthly", "amount_invested_monthly >= 0", OnInvalid.DEFAULT
        ),
        Rule("credit_mix", "credit_mix IN ('BAD', 'GOOD', 'STANDARD')"),
        Rule("payment_of_min_amount", "payment_of_min_amount IN ('YES', 'NO')"),
        Rule(
            "payment_behaviour",
            r"payment_behaviour RLIKE r'\A(HIGH|LOW)_SPENT_(SMALL|MEDIUM|LARGE)_VALUE_PAYMENTS\z'",
        ),
    ),
    CLICKSTREAM: tuple(
        Rule(measure, f"{measure} >= 0", OnInvalid.DEFAULT)
        for measure in CLICK_MEASURES
    ),
}

# Derived column expressions for each feed, keyed by their required input columns.
_DERIVED_COLUMNS = {
    LOANS: {
        ("installment_num",): {"mob": "installment_num"},
        ("due_amt", "overdue_amt", "snapshot_date"): credit.DELINQUENCY,
    },
    ATTRIBUTES: {("age",): {"age_capped": credit.CLEANED_AGE}},
    FINANCIALS: {
        (
            "monthly_inhand_salary",
            "total_emi_per_month",
            "outstanding_debt",
        ): credit.SALARY_BURDEN,
        (
            "num_bank_accounts",
            "num_credit_card",
            "num_of_loan",
            "delay_from_due_date",
        ): credit.EXPOSURE,
        ("credit_history_age",): credit.CREDIT_HISTORY,
        ("type_of_loan",): loan_types.LOAN_TYPE_EXPRS,
    },
    CLICKSTREAM: {
        CLICK_MEASURES: {
            "defaulted_count": " + ".join(
                f"int(NOT valid_{name})" for name in CLICK_MEASURES
            )
        }
    },
}


def get_feed_rules(feed: Feed, as_of: date = EXTRACT_DATE) -> list[Rule]:
    """Return the feed's validation rules: customer ID and date rules first, then value rules."""
    is_strict = feed in _STRICT_FEEDS
    return [
        Rule(
            "customer_id",
            is_customer_id("customer_id"),
            OnInvalid.DROP if is_strict else OnInvalid.FLAG,
        ),
        Rule(
            "snapshot_date",
            is_valid_date("snapshot_date", as_of),
            OnInvalid.DROP if is_strict else OnInvalid.NULL,
        ),
        *(
            Rule(name, is_valid_date(name, as_of))
            for name in feed.columns_of("date")
            if name != "snapshot_date"
        ),
        *_VALUE_RULES[feed],
    ]


def normalize_categories(df: DataFrame) -> DataFrame:
    """Trim and upper-case any categorical columns present. The feed uses ``_`` for a missing credit mix."""
    source_exprs = {name: name for name in ("occupation", *FINANCIAL_CATEGORIES)} | {
        "credit_mix": "nullif(credit_mix, '_')"
    }
    return df.withColumns(
        to_column_exprs(
            {
                name: normalize_category(source_exprs[name])
                for name in df.columns
                if name in source_exprs
            }
        )
    )


def validate_feed(
    raw_df: DataFrame,
    feed: Feed,
    as_of: date = EXTRACT_DATE,
    rules: Sequence[Rule] | None = None,
    date_first: bool = True,
) -> Validation:
    """Cast a feed, keeping raw numeric strings for auditing, and validate it against ``rules`` or its default rules.

    ``date_first`` parses the date in a separate step. This copies every row's strings twice, so it is only
    worthwhile when rows are then filtered by date.
    """
    filter_column = "snapshot_date" if date_first else None
    typed_df = normalize_categories(
        apply_schema(raw_df, feed, keep_originals=True, filtered_on=filter_column)
    )
    return Validation(typed_df, get_feed_rules(feed, as_of) if rules is None else rules)


def add_derived_columns(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's derived columns, skipping any whose input columns are missing."""
    derived_exprs = {}
    for input_columns, exprs in _DERIVED_COLUMNS[feed].items():
        if set(input_columns) <= set(validated_df.columns):
            derived_exprs |= exprs
    return validated_df.withColumns(to_column_exprs(derived_exprs))


def to_silver(raw_df: DataFrame, feed: Feed, as_of: date = EXTRACT_DATE) -> DataFrame:
    """Transform a raw feed into silver rows without writing them."""
    return add_derived_columns(
        validate_feed(raw_df, feed, as_of, date_first=feed in _STRICT_FEEDS).kept(),
        feed,
    )


def get_rejected_rows(validation: Validation) -> DataFrame:
    """Return the full quarantined rows, adding the rejected value and its original string."""
    columns = [rule.column for rule in validation.rules(OnInvalid.QUARANTINE)]
    value_cases = " ".join(f"WHEN '{name}' THEN {name}" for name in columns)
    text_cases = " ".join(
        f"WHEN '{name}' THEN {raw_column_name(name)}" for name in columns
    )
    rejection_exprs = {
        "rejected_value": f"CASE {RULE_COLUMN} {value_cases} END",
        "rejected_text": f"CASE {RULE_COLUMN} {text_cases} END",
    }
    return validation.quarantined().withColumns(to_column_exprs(rejection_exprs))


def collect_snapshot_dates(raw_df: DataFrame, as_of: date) -> list[date]:
    """Collect the distinct valid snapshot dates in ascending order. The valid date range bounds the result size."""
    dates_df = (
        raw_df.select("snapshot_date")
        .distinct()
        .selectExpr(f"{feed_date('snapshot_date')} AS snapshot_date")
    )
    return sorted(
        day
        for (day,) in collect_bounded(
            filter_valid_dates(dates_df, as_of).distinct(), "snapshot dates"
        )
    )


def quarantine_feed(
    lake: Lake,
    feed: Feed,
    raw_df: DataFrame,
    snapshot_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Write quarantined rows, partitioned by rule and snapshot date, and return the accepted rows.

    Overwrites ``snapshot_dates`` (default: all dates in ``raw_df``) for every rule, so reruns leave no stale rows.
    """
    validation = validate_feed(raw_df, feed, lake.as_of)
    overwrite_dates = _get_dates_to_overwrite(lake, feed, raw_df, snapshot_dates)
    if validation.rules(OnInvalid.QUARANTINE):
        lake.quarantine(feed).replace(
            get_rejected_rows(validation), snapshot_dates, superseded=overwrite_dates
        )
    return validation.kept()


def _get_dates_to_overwrite(
    lake: Lake, feed: Feed, raw_df: DataFrame, snapshot_dates: Sequence[date] | None
) -> Sequence[date]:
    """Return the partition dates to clear even if they receive no new rows. Lenient feeds never drop rows."""
    if snapshot_dates is not None:
        lake.refuse_future(snapshot_dates)
        return snapshot_dates
    return collect_snapshot_dates(raw_df, lake.as_of) if feed in _STRICT_FEEDS else ()


def write_silver(
    lake: Lake,
    feed: Feed,
    raw_df: DataFrame,
    snapshot_dates: Sequence[date] | None = None,
    clustered: bool = False,
) -> None:
    """Overwrite the silver and quarantine partitions for ``snapshot_dates`` (default: all dates in ``raw_df``).

    Rows are shuffled before validation widens them. The shuffle is skipped if they are already ``clustered`` by date.
    """
    table = lake.silver(feed)
    overwrite_dates = _get_dates_to_overwrite(lake, feed, raw_df, snapshot_dates)
    clustered_df = (
        raw_df
        if clustered
        else table.cluster(raw_df, feed_date("snapshot_date"), snapshot_dates)
    )
    validation = validate_feed(clustered_df, feed, lake.as_of)
    writes = [
        partial(
            table.replace, add_derived_columns(validation.kept(), feed), clustered=True
        )
    ]
    if validation.rules(OnInvalid.QUARANTINE):
        writes.append(
            partial(lake.quarantine(feed).replace, get_rejected_rows(validation))
        )
    run_concurrently(
        lake.spark,
        [
            partial(write, dates=snapshot_dates, superseded=overwrite_dates)
            for write in writes
        ],
    )


def run_silver(
    lake: Lake, feed: Feed, *run_dates: date, days: Sequence[date] | None = None
) -> None:
    """Rebuild a feed's silver partitions for ``days`` (default: ``run_dates``) from the given bronze runs.

    If the feed has no ``snapshot_date`` column, the ingestion run date is used instead.
    """
    bronze_df = lake.bronze(feed).read(run_dates)
    if "snapshot_date" not in bronze_df.columns:
        bronze_df = bronze_df.withColumn(
            "snapshot_date", F.col("run_date").cast("string")
        )
    write_silver(
        lake,
        feed,
        bronze_df.drop("run_date", EXTRA_FIELDS_COLUMN),
        days or run_dates,
        clustered=True,
    )


def audit_rules(
    feeds: Mapping[Feed, DataFrame], as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count the rows that violate each validation rule, using a single scan per raw feed."""
    audit_dfs = (
        validate_feed(raw_df, feed, as_of)
        .audit()
        .select(F.lit(feed.name).alias("feed"), "*")
        for feed, raw_df in feeds.items()
    )
    return union_by_name(audit_dfs)
