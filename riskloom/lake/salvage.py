"""Lenient parsers that extract numbers from malformed strings. Some values may be parsed incorrectly."""

from pyspark.sql import DataFrame

from riskloom.functions.parsing import (
    CATEGORY_PLACEHOLDERS,
    feed_date,
    nullify_placeholders,
    extract_signed_int,
    extract_unsigned_number,
    extract_unsigned_int,
)
from riskloom.schemas import CLICK_MEASURES, FINANCIAL_CATEGORIES

FINANCIAL_COUNTS = (
    "num_of_loan",
    "num_bank_accounts",
    "num_credit_card",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "num_credit_inquiries",
)
FINANCIAL_AMOUNTS = (
    "annual_income",
    "monthly_inhand_salary",
    "outstanding_debt",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
    "changed_credit_limit",
    "interest_rate",
    "credit_utilization_ratio",
)


def clean_raw_financials(raw_df: DataFrame) -> DataFrame:
    """Extract unsigned numbers from the raw strings and replace placeholder categories with null."""
    return raw_df.selectExpr(
        "customer_id",
        f"{feed_date('snapshot_date')} AS snapshot_date",
        *(f"{extract_unsigned_int(name)} AS {name}" for name in FINANCIAL_COUNTS),
        *(f"{extract_unsigned_number(name)} AS {name}" for name in FINANCIAL_AMOUNTS),
        *(
            f"{nullify_placeholders(name, CATEGORY_PLACEHOLDERS)} AS {name}"
            for name in FINANCIAL_CATEGORIES
        ),
    )


def clean_raw_clickstream(raw_df: DataFrame) -> DataFrame:
    """Extract signed integers from the raw clickstream measures."""
    return raw_df.selectExpr(
        "customer_id",
        f"{feed_date('snapshot_date')} AS snapshot_date",
        *(f"{extract_signed_int(name)} AS {name}" for name in CLICK_MEASURES),
    )
