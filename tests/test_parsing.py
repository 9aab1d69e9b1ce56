"""Tests for the string parsers. All malformed input here is synthetic."""

import random
import re
from datetime import date

import pytest

from riskloom.dates import add_months, month_starts
from riskloom.functions import parsing
from riskloom.functions.sql import literal, quoted
from riskloom.operators.frames import create_local_df
from tests.builders import EDGE_CASE_DATES, EDGE_CASE_NUMBERS


def read(spark, sql, texts):
    return [
        value
        for (value,) in create_local_df(
            spark, [[text] for text in texts], "text string"
        )
        .selectExpr(sql)
        .collect()
    ]


def reference_parse_number(text):
    cleaned = re.sub(r"[_,$\s]", "", text or "", flags=re.ASCII)
    return (
        float(cleaned)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", cleaned)
        else None
    )


def reference_parse_date(text):
    text = (text or "").strip(" ")
    try:
        if match := re.fullmatch("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})", text):
            return date(
                int(match[3]) + 2000 * (len(match[3]) == 2),
                int(match[2]),
                int(match[1]),
            )
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None


def generate_random_strings(alphabet, count, max_length):
    rng = random.Random(3)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_matches_reference(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    code_point_cases = [
        template.format(chr(code))
        for code in range(300)
        for template in ("{}1", "1{}", "1{}1")
    ]
    texts = [
        *EDGE_CASE_NUMBERS,
        *code_point_cases,
        *generate_random_strings("0123456789012345..+-_,$ \teEdf\x00٣", 4000, 12),
    ]
    numbers = [reference_parse_number(text) for text in texts]
    integers = [
        int(value) if value is not None and -(2**31) <= int(value) < 2**31 else None
        for value in numbers
    ]
    assert read(spark, parsing.number("text"), texts) == numbers
    assert read(spark, parsing.whole("text"), texts) == integers


def test_date_parsing_matches_reference(spark):
    parts = [
        "0",
        "1",
        "02",
        "12",
        "13",
        "29",
        "31",
        "00",
        "023",
        "2023",
        "2024",
        "0000",
        "",
        "１",
    ]
    texts = [
        *EDGE_CASE_DATES,
        *(
            sep.join((a, b, c))
            for sep in "/-"
            for a in parts
            for b in parts
            for c in parts
        ),
    ]
    assert read(spark, parsing.feed_date("text"), texts) == [
        reference_parse_date(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("sql", "expected"),
    [
        (
            parsing.extract_unsigned_int("text"),
            {"23_": 23, "-500": 500, "1000.0": 10000, "_": None, "9" * 10: None},
        ),
        (
            parsing.extract_unsigned_number("text"),
            {"__10000__": 10000.0, "-3.5": 3.5, "1.2.3": None, ".": None},
        ),
        (
            parsing.extract_signed_int("text"),
            {"-12_": -12, "7.0": 70, "1-2": None, "+4": 4, "+-4": -4, "NA": None},
        ),
        (
            parsing.nullify_placeholders("text", ["_", "NM"]),
            {" _ ": None, "nm": "nm", " Good": " Good", None: None},
        ),
        (
            parsing.normalize_category("text"),
            {" média ": "MÉDIA", "a\t": "A\t", "straße": "STRASSE"},
        ),
        (
            parsing.parse_duration_months("text"),
            {"10 Years and 9 Months": 129, "1 Year and 1 Month": 13, "": 0, None: None},
        ),
        (
            parsing.parse_duration_months("text", plural_only=True),
            {"1 Year and 1 Month": 0, "2 Years": 24, None: 0},
        ),
        (
            parsing.infer_value_type("text"),
            {
                "": "missing",
                "-4": "whole",
                "5.": "decimal",
                "2023-02-30": "other",
                " 1": "other",
            },
        ),
        (
            parsing.extract_loan_cohort("text"),
            {"A_2023_02_30": "2023_02_30", "2023_01_01": None, "A_2023_01_01\n": None},
        ),
    ],
    ids=lambda value: "" if isinstance(value, str) else repr(next(iter(value))),
)
def test_parsers_return_expected_values(spark, sql, expected):
    assert read(spark, sql, expected) == list(expected.values())


def test_literals_and_identifiers_round_trip_through_sql(spark):
    values = [
        "",
        "it's",
        "back\\",
        '"',
        "${spark.app.name}",
        "a\nb\x00",
        "😀",
        "/* -- ;",
        0.1,
        -5e-324,
        float("inf"),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).selectExpr(f"id AS {quoted('a`b.c')}").columns == ["a`b.c"]


def test_month_arithmetic():
    assert add_months(date(2024, 8, 31), -6) == date(2024, 2, 29)
    assert add_months(date(2024, 12, 1), -12) == date(2023, 12, 1)
    assert month_starts(date(2023, 11, 2), date(2024, 1, 1)) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
    assert month_starts(date(2024, 2, 1), date(2024, 1, 1)) == []
