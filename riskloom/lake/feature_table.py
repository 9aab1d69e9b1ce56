"""Full-refresh gold tables: each loan's label and its point-in-time features as of the prediction date."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.dates import EXTRACT_DATE
from riskloom.functions import credit
from riskloom.functions.parsing import parse_duration_months
from riskloom.lake.borrowers import with_click_history
from riskloom.lake.imputation import fill_nulls
from riskloom.lake.labels import OverdueWindow, build_overdue_labels
from riskloom.lake.ledger import LOAN_KEY
from riskloom.operators.casting import filter_valid_dates
from riskloom.operators.quantiles import compute_lower_medians
from riskloom.operators.temporal import as_of_join
from riskloom.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS, Feed
from riskloom.session import run_concurrently
from riskloom.sources.scratch import temporary_tables
from riskloom.sources.tables import read_feeds, replace_table

LABEL_TABLE = "loan_labels"
FEATURE_TABLE = "labelled_loans"

# Allowlist of gold columns, which keeps names and SSNs out of the output.
COLUMNS = (
    *LOAN_KEY,
    "prediction_date",
    "observation_date",
    "label",
    "age",
    "credit_history_months",
    "tenure",
    "num_bank_accounts",
    "num_credit_card",
    "credit_mix",
    "occupation",
    "monthly_inhand_salary",
    "loan_amt",
    "interest_rate",
    "fe_10_mean",
    "fe_10_std",
    "savings_ratio",
    "dti",
    "amount_invested_monthly",
)

_REPORTED_FINANCIAL_COLUMNS = (
    "monthly_inhand_salary",
    "interest_rate",
    "num_bank_accounts",
    "num_credit_card",
    "amount_invested_monthly",
)

_LOAN_TERM_COLUMNS = ("loan_amt", "tenure")
_DEMOGRAPHIC_FEATURES = {"age": "age", "occupation": "occupation"}
_FINANCIAL_FEATURES = {
    **{name: name for name in (*_REPORTED_FINANCIAL_COLUMNS, "credit_mix")},
    **{name: credit.AFFORDABILITY[name] for name in ("dti", "savings_ratio")},
    "credit_history_months": f"try_cast({parse_duration_months('credit_history_age', plural_only=True)} AS int)",
}


def _history(
    rows: DataFrame, numbers: tuple[str, ...], features: Mapping[str, str], as_of: date
) -> DataFrame:
    """Build a feature history after median imputation. Features are sorted by name, the same-day tie-break order."""
    imputed_df = filter_valid_dates(
        fill_nulls(rows, compute_lower_medians(rows, numbers)), as_of
    )
    return imputed_df.selectExpr(
        "customer_id",
        "snapshot_date",
        *(f"{features[name]} AS {name}" for name in sorted(features)),
    )


def application_term_aggregates() -> dict[str, Column]:
    """Return per-loan aggregate expressions: whether an application exists, and its requested amount and tenure."""
    is_application = F.col("installment_num") == 0
    return {
        "applied": F.bool_or(is_application),
        **{
            name: F.max(F.when(is_application, F.col(name)))
            for name in _LOAN_TERM_COLUMNS
        },
    }


def build_feature_table(
    labels: DataFrame, silver: Mapping[Feed, DataFrame], as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Join features to labelled loans, which must include the :func:`application_term_aggregates` columns.

    Loans without an application or attributes are dropped.
    """
    attributes, financials = run_concurrently(
        labels.sparkSession,
        [
            partial(
                _history, silver[ATTRIBUTES], ("age",), _DEMOGRAPHIC_FEATURES, as_of
            ),
            partial(
                _history,
                silver[FINANCIALS],
                (*_REPORTED_FINANCIAL_COLUMNS, "total_emi_per_month"),
                _FINANCIAL_FEATURES,
                as_of,
            ),
        ],
    )
    with_clicks = with_click_history(
        labels.filter("applied"), silver[CLICKSTREAM], as_of=as_of
    )
    histories = {"attributes": attributes, "financials": financials}
    joined_df = as_of_join(
        with_clicks, "customer_id", "prediction_date", histories
    ).dropna(subset="attributes")
    struct_prefixes = {
        **dict.fromkeys(_DEMOGRAPHIC_FEATURES, "attributes."),
        **dict.fromkeys(_FINANCIAL_FEATURES, "financials."),
    }
    return joined_df.select(*(struct_prefixes.get(name, "") + name for name in COLUMNS))


def refresh_labels(
    ledger: DataFrame,
    gold_dir: str,
    window: OverdueWindow = OverdueWindow(),
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Overwrite the label table and return the stored result."""
    return replace_table(
        build_overdue_labels(ledger, window, as_of), gold_dir, LABEL_TABLE
    )


def refresh_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    window: OverdueWindow = OverdueWindow(),
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Rebuild the label and feature tables from the silver tables and return the stored feature table."""
    silver = read_feeds(spark, silver_dir)
    term_aggregates = application_term_aggregates()
    with temporary_tables(spark) as write_temp_table:
        loans = write_temp_table(
            build_overdue_labels(silver[LOANS], window, as_of, term_aggregates)
        )
        _, features = run_concurrently(
            spark,
            [
                lambda: replace_table(
                    loans.drop(*term_aggregates), gold_dir, LABEL_TABLE
                ),
                lambda: replace_table(
                    build_feature_table(loans, silver, as_of), gold_dir, FEATURE_TABLE
                ),
            ],
        )
    return features
