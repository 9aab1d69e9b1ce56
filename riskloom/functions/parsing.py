"""Parse numbers, dates and categories from raw feed strings. Malformed input returns null instead of raising.

Each function takes a column name or any SQL expression and returns SQL, for ``selectExpr`` or ``expr``.
"""

from collections.abc import Sequence

from riskloom.functions.sql import literal

# Placeholder values that the source systems use for a missing category.
OCCUPATION_PLACEHOLDERS = ("_______", "_")
CATEGORY_PLACEHOLDERS = ("_______", "_", "NM", "!@9#%8")

# Matches the entire string if it has a disallowed character, as in "1e3" or "NaN", which Spark's cast
# would accept. Otherwise matches only formatting characters.
_NUMBER_CLEANUP_PATTERN = literal(r"(?s)\A[-+.\d_,$\s]*+.+|[_,$\s]")

_ISO_DATE = literal(r"\A(?!0000)\d{4}-\d\d-\d\d\z")
_DAY_FIRST_DATE = literal(r"\A\d\d?/\d\d?/(?!0000)\d\d(?:\d\d)?\z")


def _contains_only(text: str, allowed_chars: str) -> str:
    return f"trim(LEADING '{allowed_chars}' FROM {text}) = ''"


def _strip_number_formatting(text: str) -> str:
    return f"regexp_replace({text}, {_NUMBER_CLEANUP_PATTERN}, '')"


def number(text: str) -> str:
    """Parse a double from text such as ``$1,250.50`` or ``__37__``, allowing a sign and at most one decimal point.

    Most feed values are numeric and nearly all of those are unformatted, so a fast path skips the regex for them.
    """
    return f"try_cast(if({_contains_only(text, '0123456789.-')}, {text}, {_strip_number_formatting(text)}) AS double)"


def whole(text: str) -> str:
    """Parse like :func:`number` and truncate toward zero. Returns null on 32-bit overflow."""
    truncated = f"try_cast(try_cast({_strip_number_formatting(text)} AS double) AS int)"
    return f"if({_contains_only(text, '0123456789-')}, try_cast({text} AS int), {truncated})"


def feed_date(text: str) -> str:
    """Parse a ``d/M/yyyy``, ``d/M/yy`` (year 20yy) or ``yyyy-MM-dd`` date, ignoring surrounding spaces."""
    text = f"trim({text})"
    day = f"substring_index({text}, '/', 1)"
    month = f"substring_index(substring_index({text}, '/', 2), '/', -1)"
    year = f"lpad(substring_index({text}, '/', -1), 4, '20')"
    return f"""try_cast(CASE
        WHEN {text} RLIKE {_DAY_FIRST_DATE} THEN concat_ws('-', {year}, {month}, {day})
        WHEN {text} RLIKE {_ISO_DATE} THEN {text}
    END AS date)"""


def parse_iso_date(text: str) -> str:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return f"try_cast(if({text} RLIKE {_ISO_DATE}, {text}, NULL) AS date)"


def detect_date_format(text: str) -> str:
    """Return the date format that :func:`feed_date` matches, or ``missing`` or ``unreadable``."""
    return f"""CASE
        WHEN coalesce(trim({text}), '') = '' THEN 'missing'
        WHEN {feed_date(text)} IS NULL THEN 'unreadable'
        WHEN contains({text}, '-') THEN 'yyyy-MM-dd'
        WHEN trim({text}) LIKE '%/__' THEN 'd/M/yy'
        ELSE 'd/M/yyyy'
    END"""


def infer_value_type(text: str) -> str:
    """Classify a raw string as ``missing``, ``whole``, ``decimal``, ``date`` or ``other``."""
    return rf"""CASE
        WHEN coalesce({text}, '') = '' THEN 'missing'
        WHEN {_contains_only(text, "0123456789")} OR {text} RLIKE r'\A[+-]\d++\z' THEN 'whole'
        WHEN {text} RLIKE r'\A[+-]?(?:\d++\.\d*+|\.\d++)\z' THEN 'decimal'
        WHEN {parse_iso_date(text)} IS NOT NULL THEN 'date'
        ELSE 'other'
    END"""


def extract_unsigned_int(text: str) -> str:
    """Keep only digits and cast to int: ``-500`` becomes 500 and ``7.0`` becomes 70."""
    return f"try_cast(regexp_replace({text}, '[^0-9]', '') AS int)"


def extract_unsigned_number(text: str) -> str:
    """Keep only digits and decimal points and cast to double: ``80 USD`` becomes 80 and ``-3.5`` becomes 3.5."""
    return f"try_cast(regexp_replace({text}, '[^0-9.]', '') AS double)"


def extract_signed_int(text: str) -> str:
    """Keep only digits and minus signs and cast to int: ``-12_`` becomes -12 and ``12-7`` becomes null.

    Nearly all values are already valid integers, so a fast path skips the regex for them.
    """
    return f"coalesce(try_cast({text} AS int), try_cast(regexp_replace({text}, '[^0-9-]', '') AS int))"


def nullify_placeholders(text: str, placeholders: Sequence[str]) -> str:
    """Return null if the trimmed text is a placeholder, otherwise the original text."""
    return (
        f"if(trim({text}) IN ({', '.join(map(literal, placeholders))}), NULL, {text})"
    )


def normalize_category(text: str) -> str:
    """Trim and upper-case the text so that case and spacing variants map to the same category."""
    return f"upper(trim({text}))"


def parse_duration_months(text: str, plural_only: bool = False) -> str:
    """Parse a duration such as ``7 Years and 1 Month`` into months; a missing component counts as 0.

    Null input returns null. With ``plural_only``, as used by the feature table, only
    ``Years`` and ``Months`` are matched and null input returns 0.
    """

    def extract_component(unit: str) -> str:
        pattern = literal(rf"(?<!\d)(\d++)\s++{unit}{'s' if plural_only else ''}")
        return (
            f"coalesce(try_cast('0' || regexp_extract({text}, {pattern}, 1) AS int), 0)"
        )

    months = f"(12L * {extract_component('Year')} + {extract_component('Month')})"
    return months if plural_only else f"if({text} IS NULL, NULL, {months})"


def extract_loan_cohort(loan_id: str) -> str:
    """Extract the ``yyyy_MM_dd`` suffix of a loan id, or null if there is none."""
    return rf"if(right({loan_id}, 11) RLIKE r'\A_\d{{4}}_\d\d_\d\d\z', right({loan_id}, 10), NULL)"


def parse_cohort_date(cohort: str) -> str:
    """Parse the result of :func:`extract_loan_cohort` as a date, or null if the date is invalid."""
    return parse_iso_date(f"replace({cohort}, '_', '-')")
