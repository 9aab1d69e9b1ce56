"""SQL predicates for validating ids and dates. Null input evaluates to null, so filters drop it."""

from datetime import date

from riskloom.dates import EXTRACT_DATE, FIRST_VALID_DATE


def is_customer_id(text: str) -> str:
    return rf"({text} RLIKE r'\ACUS_0x[0-9A-Fa-f]+\z')"


def is_ssn(text: str) -> str:
    return rf"({text} RLIKE r'\A\d{{3}}-\d{{2}}-\d{{4}}\z')"


def is_valid_date(date_col: str, as_of: date = EXTRACT_DATE) -> str:
    return f"({date_col} BETWEEN DATE '{FIRST_VALID_DATE}' AND DATE '{as_of}')"
