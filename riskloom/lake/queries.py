"""Data lake jobs and reports that read the raw feeds from a directory of Parquet tables.

Each function takes a SparkSession and that directory. Jobs write to the shared scratch directory and
return the written data; call the underlying functions directly to customise paths and settings.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.dates import LATEST_RUN_DATE
from riskloom.functions import credit
from riskloom.functions.parsing import parse_duration_months
from riskloom.lake import (
    borrowers,
    direct,
    inspection,
    labels,
    ledger,
    profiling,
    refresh,
    salvage,
    silver,
)
from riskloom.lake.feature_store import build_training_set
from riskloom.lake.feature_table import refresh_gold, refresh_labels
from riskloom.lake.imputation import impute_feeds
from riskloom.lake.layout import Lake
from riskloom.lake.loan_types import LOAN_TYPE_EXPRS, LoanTypes
from riskloom.operators.casting import apply_schema
from riskloom.schemas import (
    ATTRIBUTES,
    CLICK_MEASURES,
    CLICKSTREAM,
    FEEDS,
    FINANCIAL_CATEGORIES,
    FINANCIALS,
    LOANS,
    Feed,
)
from riskloom.sources.scratch import make_scratch_folder
from riskloom.sources.tables import (
    read_table_with_schema,
    read_table,
    repartition_small_scan,
)


def _read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_table_with_schema(spark, data_dir, feed.name)


def _read_typed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return apply_schema(_read_raw(spark, data_dir, feed), feed)


def _select_snapshot_features(
    financials: DataFrame, feature_exprs: dict[str, str]
) -> DataFrame:
    return financials.selectExpr(
        "customer_id",
        "snapshot_date",
        *(f"{sql} AS {name}" for name, sql in feature_exprs.items()),
    )


def _materialize_silver(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lake.temporary(spark)
    silver.write_silver(lake, feed, read_table(spark, data_dir, feed.name))
    return lake.silver(feed).read()


def feed_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's date values by format and validity."""
    return profiling.audit_dates(
        {feed: _read_raw(spark, data_dir, feed) for feed in FEEDS}
    )


def feed_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the violation count and on-invalid action for each silver validation rule."""
    return silver.audit_rules(
        {
            feed: repartition_small_scan(_read_raw(spark, data_dir, feed))
            for feed in FEEDS
        }
    )


def financials_digit_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numbers from the raw financials strings and replace placeholders with null."""
    return salvage.clean_raw_financials(_read_raw(spark, data_dir, FINANCIALS))


def clickstream_signed_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract signed integers from the raw clickstream measures."""
    return salvage.clean_raw_clickstream(
        repartition_small_scan(_read_raw(spark, data_dir, CLICKSTREAM))
    )


def credit_history_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each snapshot's credit history age into months, in both lenient and plural-only modes."""
    feature_exprs = {
        "credit_history_age": "credit_history_age",
        "history_months": credit.CREDIT_HISTORY["credit_history_months"],
        "months_plural_only": parse_duration_months(
            "credit_history_age", plural_only=True
        ),
        "valid_history": credit.CREDIT_HISTORY["valid_credit_history"],
    }
    return _select_snapshot_features(
        _read_typed(spark, data_dir, FINANCIALS), feature_exprs
    )


def affordability_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute debt burden, savings and surplus metrics for each financial snapshot."""
    feature_exprs = {
        **credit.AFFORDABILITY,
        **credit.SALARY_BURDEN,
        "monthly_surplus": credit.MONTHLY_SURPLUS,
    }
    return _select_snapshot_features(
        _read_typed(spark, data_dir, FINANCIALS), feature_exprs
    )


def credit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit product counts and payment delay metrics for each financial snapshot."""
    return _select_snapshot_features(
        _read_typed(spark, data_dir, FINANCIALS), credit.EXPOSURE
    )


def loan_type_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each financial snapshot's loan types using a vocabulary fitted on the whole feed."""
    financials = _read_typed(spark, data_dir, FINANCIALS)
    feature_exprs = {
        "multi_hot": "multi_hot",
        **LOAN_TYPE_EXPRS,
        "loan_types": "array_join(present_terms, '|')",
    }
    return _select_snapshot_features(
        LoanTypes.fit(financials).encode(financials), feature_exprs
    )


def payment_category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each snapshot's payment behaviour, minimum-payment status and credit mix as model features."""
    return _select_snapshot_features(
        silver.normalize_categories(_read_typed(spark, data_dir, FINANCIALS)),
        credit.PAYMENT_CODES,
    )


def financial_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing financial values and ages with approximate medians and return a per-column report."""
    typed_feeds = {
        feed: _read_typed(spark, data_dir, feed) for feed in (FINANCIALS, ATTRIBUTES)
    }
    return impute_feeds(typed_feeds, make_scratch_folder(spark, "imputed"))


def flagged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a data quality issue in any feed, with a flag per issue type."""
    return refresh.flag_customers(
        {
            feed: _read_typed(spark, data_dir, feed)
            for feed in (ATTRIBUTES, FINANCIALS, LOANS)
        }
    )


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all feeds, remove flagged customers and return the removal audit."""
    return refresh.refresh_silver(spark, data_dir, make_scratch_folder(spark, "silver"))


def silver_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validated loan ledger, with months on book and days past due."""
    amount_columns = LOANS.columns_of("double")
    return _materialize_silver(spark, data_dir, LOANS).select(
        *ledger.LOAN_KEY,
        "snapshot_date",
        "tenure",
        "mob",
        *amount_columns,
        *(f"valid_{name}" for name in amount_columns),
        "installments_missed",
        "first_missed_date",
        "dpd",
    )


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver clickstream: flag invalid IDs, nullify invalid dates and default invalid measures to 0."""
    return _materialize_silver(spark, data_dir, CLICKSTREAM).select(
        "customer_id",
        "snapshot_date",
        *CLICK_MEASURES,
        "valid_customer_id",
        "valid_snapshot_date",
        "defaulted_count",
    )


def silver_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver attributes: add validity flags, normalise occupations and replace out-of-range ages."""
    return _materialize_silver(spark, data_dir, ATTRIBUTES).select(
        *ATTRIBUTES.columns_of("string"),
        "age_original",
        "age",
        "age_capped",
        "snapshot_date",
        *(f"valid_{name}" for name in ("customer_id", "snapshot_date", "age", "ssn")),
    )


def silver_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver financials with validity flags, excluding dropped and quarantined rows."""
    validated_fields = (
        "annual_income",
        "monthly_salary",
        "credit_utilization",
        "interest_rate",
        "outstanding_debt",
        "monthly_balance",
    )
    return _materialize_silver(spark, data_dir, FINANCIALS).select(
        "customer_id",
        "snapshot_date",
        *FINANCIALS.columns_of("double"),
        *FINANCIALS.columns_of("int"),
        *FINANCIAL_CATEGORIES,
        *(f"valid_{name}" for name in (*validated_fields, *FINANCIAL_CATEGORIES)),
    )


def financials_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the idempotent quarantine step twice and return each rejected row once, with the first rule it failed."""
    lake = Lake.temporary(spark)
    raw_df = _read_raw(spark, data_dir, FINANCIALS)
    for _ in range(2):
        silver.quarantine_feed(lake, FINANCIALS, raw_df)
    return (
        lake.quarantine(FINANCIALS)
        .read()
        .select(
            "customer_id", "snapshot_date", "rule", "rejected_value", "rejected_text"
        )
    )


def gold_overdue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label a loan as defaulted if it is overdue at any of instalments 3 to 6."""
    return refresh_labels(
        _read_typed(spark, data_dir, LOANS), make_scratch_folder(spark, "gold")
    )


def gold_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of each loan's label and its fifteen features as of three months after origination."""
    silver_dir = make_scratch_folder(spark, "silver")
    refresh.refresh_silver(spark, data_dir, silver_dir)
    return refresh_gold(spark, silver_dir, make_scratch_folder(spark, "gold"))


def gold_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label store, marking a loan as defaulted if it is 30 days past due at month 6."""
    lake = Lake.temporary(spark)
    direct.fill_label_store(lake, data_dir)
    return lake.label_store.read()


def gold_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store and return each application's main features as of its application date."""
    lake = Lake.temporary(spark)
    direct.fill_feature_store(lake, data_dir)
    return lake.feature_store.read().select(
        *ledger.SNAPSHOT_KEY,
        "age_capped",
        "is_pmet",
        *FINANCIALS.columns_of("int"),
        *FINANCIALS.columns_of("double"),
        "debt_to_salary",
        "emi_to_salary",
        "repayment_ability",
        *(f"avg_{measure}_last_6m" for measure in CLICK_MEASURES),
        "clickstream_snapshot_count",
    )


def training_set_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's keys, label and main features as of the latest monthly run."""
    return build_training_set(
        direct.build_gold_lake(spark, data_dir), LATEST_RUN_DATE
    ).select(
        *ledger.SNAPSHOT_KEY,
        "label_date",
        "label",
        "label_def",
        "age_capped",
        "is_pmet",
        "annual_income",
        "interest_rate",
        "debt_to_salary",
        "avg_fe_10_last_6m",
        "clickstream_snapshot_count",
    )


def training_data_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly counts of stored features, labels and applications with available, pending or missing labels."""
    return inspection.summarize_label_availability(
        direct.build_gold_lake(spark, data_dir)
    )


def financials_as_of_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest financial snapshot as of each loan's prediction date, with its staleness."""
    loans = ledger.get_distinct_loans(_read_typed(spark, data_dir, LOANS))
    return borrowers.with_financials_at_prediction(
        loans, _read_typed(spark, data_dir, FINANCIALS)
    )


def attribute_history_at_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application to all attribute snapshots available as of its application date."""
    applications = ledger.get_applications(_read_typed(spark, data_dir, LOANS))
    return borrowers.with_attribute_history(
        applications, _read_typed(spark, data_dir, ATTRIBUTES)
    )


def clickstream_before_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each borrower's full clickstream history before the loan start date."""
    loans = ledger.get_distinct_loans(_read_typed(spark, data_dir, LOANS))
    return borrowers.with_click_history(
        loans, _read_typed(spark, data_dir, CLICKSTREAM)
    )


def repayment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each loan's due, paid and overdue amounts before its prediction point."""
    return ledger.aggregate_repayments_before(_read_typed(spark, data_dir, LOANS))


def default_rate_by_origination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate (30 days past due at month 6) by origination month."""
    return labels.default_rates_by_vintage(
        silver.to_silver(_read_raw(spark, data_dir, LOANS), LOANS)
    )


def label_definition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels that change when default is defined as 60 days past due, or as any arrears in months 3 to 6."""
    raw_df = _read_raw(spark, data_dir, LOANS)
    return labels.compare_label_definitions(
        apply_schema(raw_df, LOANS), silver.to_silver(raw_df, LOANS)
    )
