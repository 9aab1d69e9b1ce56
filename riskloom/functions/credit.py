"""Credit metrics and feature encodings, as named SQL expressions over the typed feeds."""

from collections.abc import Sequence

from riskloom.functions.parsing import parse_duration_months
from riskloom.functions.sql import literal

# Professionals, managers, executives and technicians.
PMET_OCCUPATIONS = (
    "LAWYER",
    "DOCTOR",
    "ACCOUNTANT",
    "MANAGER",
    "SCIENTIST",
    "ARCHITECT",
    "TEACHER",
    "ENGINEER",
    "DEVELOPER",
    "MEDIA_MANAGER",
    "JOURNALIST",
)

IS_PMET = f"if(occupation IN ({', '.join(map(literal, PMET_OCCUPATIONS))}), 1, 0)"

# Impute impossible ages with typical values. Unlikely ages, such as 120, are left unchanged.
CLEANED_AGE = "CASE WHEN age < 0 THEN 18 WHEN age > 150 THEN 65 ELSE age END"

# Arrears above 1,200 instalments (100 years) are a data entry error. Capping them
# keeps the derived dates in range and the loan in default.
_OVERDUE_RATIO = "coalesce(if(due_amt > 0, overdue_amt / due_amt, NULL), 0D)"
_INSTALLMENTS_MISSED = f"int(ceil(greatest(least({_OVERDUE_RATIO}, 1200D), -1200D)))"

# Missed instalment count, first missed date and days past due (DPD) for a ledger row.
DELINQUENCY = {
    "installments_missed": _INSTALLMENTS_MISSED,
    "first_missed_date": f"if({_INSTALLMENTS_MISSED} > 0, add_months(snapshot_date, -{_INSTALLMENTS_MISSED}), NULL)",
    "dpd": f"datediff(snapshot_date, add_months(snapshot_date, -greatest({_INSTALLMENTS_MISSED}, 0)))",
}

# Ratios of instalments, savings and debt to income. Division by zero returns null.
AFFORDABILITY = {
    "dti": "try_divide(total_emi_per_month, monthly_inhand_salary)",
    "savings_ratio": "try_divide(amount_invested_monthly, monthly_inhand_salary)",
    "debt_to_annual_income": "try_divide(outstanding_debt, annual_income)",
}

MONTHLY_SURPLUS = (
    "monthly_inhand_salary - total_emi_per_month - amount_invested_monthly"
)

# Ratios of debt and instalments to salary (null unless salary is positive), and salary net of instalments.
SALARY_BURDEN = {
    "debt_to_salary": "if(monthly_inhand_salary > 0, outstanding_debt / monthly_inhand_salary, NULL)",
    "emi_to_salary": "if(monthly_inhand_salary > 0, total_emi_per_month / monthly_inhand_salary, NULL)",
    "repayment_ability": "monthly_inhand_salary - total_emi_per_month",
}

_CREDIT_ITEMS = "(coalesce(num_bank_accounts, 0L) + coalesce(num_credit_card, 0L))"
_ALL_COUNTS_NULL = "coalesce(num_bank_accounts, num_credit_card, num_of_loan) IS NULL"

# Credit product count, loans per account or card, and payment delay multiplied by loan count.
EXPOSURE = {
    "num_fin_pdts": f"if({_ALL_COUNTS_NULL}, NULL, {_CREDIT_ITEMS} + coalesce(num_of_loan, 0))",
    "loans_per_credit_item": f"if({_CREDIT_ITEMS} > 0, num_of_loan / {_CREDIT_ITEMS}, NULL)",
    "loan_extent": "bigint(delay_from_due_date) * num_of_loan",
}

# Credit history length in months, and a validity flag (at most 50 years).
CREDIT_HISTORY = {
    "credit_history_months": parse_duration_months("credit_history_age"),
    "valid_credit_history": f"coalesce({parse_duration_months('credit_history_age')} <= 600, false)",
}


def one_hot(column: str, prefix: str, levels: Sequence[str]) -> dict[str, str]:
    """Return a 0/1 indicator expression per level. The levels are fixed, so the schema never depends on the data."""
    return {
        f"{prefix}_{level.lower()}": f"if({column} = {literal(level)}, 1, 0)"
        for level in levels
    }


# Integer encodings of the three normalised categorical financial columns; unknown values map to 0.
PAYMENT_CODES = {
    "spending_level": "if(contains(payment_behaviour, 'HIGH_SPENT'), 1, 0)",
    "value_size": """CASE
        WHEN contains(payment_behaviour, 'LARGE_VALUE') THEN 2
        WHEN contains(payment_behaviour, 'MEDIUM_VALUE') THEN 1
        ELSE 0
    END""",
    **one_hot("payment_of_min_amount", "payment_min", ("YES", "NM")),
    **one_hot("credit_mix", "credit_mix", ("GOOD", "STANDARD", "BAD")),
}
