"""Schemas for the four raw feeds and the tables that models read and write."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed that is read as strings. ``columns`` maps each column to its target data type."""

    name: str
    columns: Mapping[str, str]

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.columns)

    def columns_of(self, *data_types: str) -> list[str]:
        return [
            column
            for column, data_type in self.columns.items()
            if data_type in data_types
        ]


LOANS = Feed(
    "loan_daily",
    {
        "loan_id": "string",
        "customer_id": "string",
        "loan_start_date": "date",
        "tenure": "int",
        "installment_num": "int",
        "loan_amt": "double",
        "due_amt": "double",
        "paid_amt": "double",
        "overdue_amt": "double",
        "balance": "double",
        "snapshot_date": "date",
    },
)

ATTRIBUTES = Feed(
    "customer_attributes",
    {
        "customer_id": "string",
        "name": "string",
        "age": "int",
        "ssn": "string",
        "occupation": "string",
        "snapshot_date": "date",
    },
)

FINANCIALS = Feed(
    "customer_financials",
    {
        "customer_id": "string",
        "annual_income": "double",
        "monthly_inhand_salary": "double",
        "num_bank_accounts": "int",
        "num_credit_card": "int",
        "interest_rate": "double",
        "num_of_loan": "int",
        "type_of_loan": "string",
        "delay_from_due_date": "int",
        "num_of_delayed_payment": "int",
        "changed_credit_limit": "double",
        "num_credit_inquiries": "double",
        "credit_mix": "string",
        "outstanding_debt": "double",
        "credit_utilization_ratio": "double",
        "credit_history_age": "string",
        "payment_of_min_amount": "string",
        "total_emi_per_month": "double",
        "amount_invested_monthly": "double",
        "payment_behaviour": "string",
        "monthly_balance": "double",
        "snapshot_date": "date",
    },
)

CLICK_MEASURES = tuple(f"fe_{number}" for number in range(1, 21))

CLICKSTREAM = Feed(
    "clickstream",
    {
        "customer_id": "string",
        **dict.fromkeys(CLICK_MEASURES, "int"),
        "snapshot_date": "date",
    },
)

FEEDS = (LOANS, ATTRIBUTES, FINANCIALS, CLICKSTREAM)

FINANCIAL_CATEGORIES = ("credit_mix", "payment_of_min_amount", "payment_behaviour")

# Feature table columns used as model inputs.
NUMERIC_FEATURES = (
    "credit_history_months",
    "age",
    "monthly_inhand_salary",
    "loan_amt",
    "tenure",
    "interest_rate",
    "fe_10_mean",
    "fe_10_std",
    "savings_ratio",
    "dti",
    "num_bank_accounts",
    "num_credit_card",
    "amount_invested_monthly",
)
CATEGORY_FEATURES = ("credit_mix", "occupation")

TABLE_SCHEMAS = {
    **{feed.name: feed.text_schema for feed in FEEDS},
    "labelled_loans": """
        loan_id string, customer_id string, prediction_date date, observation_date date, label int,
        credit_history_months int, credit_mix string, age int, monthly_inhand_salary double,
        occupation string, loan_amt double, tenure int, interest_rate double, fe_10_mean double,
        fe_10_std double, savings_ratio double, dti double, num_bank_accounts int,
        num_credit_card int, amount_invested_monthly double""",
    "model_predictions": """
        loan_id string, customer_id string, prediction_proba double, prediction_label int,
        model_id string, model_type string, inference_date date, inference_timestamp timestamp""",
    "model_versions": """
        version_id bigint, model_id string, model_type string, training_date timestamp,
        snapshot_date date, hyperparameters string, intercept double, val_samples bigint,
        train_roc_auc double, val_roc_auc double, val_accuracy double, test_roc_auc double,
        oot_roc_auc double, oot_accuracy double, oot_period_aucs array<double>""",
    "model_weights": """
        version_id bigint, feature_name string, fill_value double, mean_value double,
        std_value double, weight double""",
}
