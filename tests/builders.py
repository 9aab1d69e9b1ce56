"""Test data builders. All people, SSNs and corrupted values here are synthetic."""

import csv
import math
import random
from datetime import UTC, date, datetime
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.dates import add_months
from riskloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FEEDS,
    FINANCIALS,
    LOANS,
    NUMERIC_FEATURES,
    TABLE_SCHEMAS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}

_VALID_DEFAULTS = {
    "customer_id": "CUS_0x1",
    "loan_id": "L1",
    "snapshot_date": "2023-01-01",
    "loan_start_date": "2023-01-01",
    "installment_num": "0",
    "due_amt": "100",
    "overdue_amt": "0",
    "age": "40",
    "ssn": "900-11-2222",
    "annual_income": "60000",
    "monthly_inhand_salary": "4000",
}


def make_row(feed, **values):
    """Build a feed row with valid default IDs, dates and amounts, overridden by ``values``."""
    return {name: _VALID_DEFAULTS.get(name, "1") for name in feed.columns} | values


def arrow_schema(table_name):
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(","))
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])


def make_table_df(spark, table_name, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema(table_name)))


def make_feed_df(spark, feed, rows):
    return make_table_df(spark, feed.name, rows)


def write_tables(tables, output_dir: Path, onto: Path | None = None) -> str:
    """Write each table as Parquet, prepending the rows of the matching table in ``onto`` if given."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        base_rows = pq.read_table(onto / f"{name}.parquet").to_pylist() if onto else []
        pq.write_table(
            pa.Table.from_pylist(base_rows + rows, arrow_schema(name)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_feeds(tables, output_dir: Path) -> str:
    """Write the feeds as CSV in Python's default dialect, with CRLF line endings."""
    output_dir.mkdir(exist_ok=True)
    for feed in FEEDS:
        if feed.name in tables:
            with open(
                output_dir / f"{feed.name}.csv", "w", newline="", encoding="utf-8"
            ) as file:
                writer = csv.DictWriter(file, list(feed.columns))
                writer.writeheader()
                writer.writerows(tables[feed.name])
    return str(output_dir)


def nullify_empty_strings(tables):
    """Return the feeds with empty strings replaced by null, the only change a CSV round trip makes."""
    return {
        feed.name: [
            {name: row[name] or None for name in row} for row in tables[feed.name]
        ]
        for feed in FEEDS
    }


def make_prediction(model_id, loan_id, proba, day, hour=0, customer_id="CUS_0x1"):
    return {
        "model_id": model_id,
        "model_type": "logistic_regression",
        "loan_id": loan_id,
        "customer_id": customer_id,
        "prediction_proba": proba,
        "prediction_label": int(proba > 0.5),
        "inference_date": day,
        "inference_timestamp": datetime(day.year, day.month, day.day, hour, tzinfo=UTC),
    }


def version(version_id, model_id, **values):
    return {
        "version_id": version_id,
        "model_id": model_id,
        "model_type": "logistic_regression",
        "training_date": datetime(2023, 1, 2, tzinfo=UTC),
        "snapshot_date": date(2021, 1, 1),
        "intercept": 0.0,
        "val_samples": 100,
        **dict.fromkeys(("train_roc_auc", "val_roc_auc", "val_accuracy"), 0.8),
        **values,
    }


def make_synthetic_portfolio(n_customers=720, seed=7):
    """Generate the four feeds and a feature table where default probability increases with the interest rate."""
    rng = random.Random(seed)
    tables = {name: [] for name in (*(feed.name for feed in FEEDS), "labelled_loans")}
    for i in range(n_customers):
        start = add_months(date(2023, 1, 1), i % 24)
        rate = round(rng.uniform(2, 30), 1)
        customer_key = {"customer_id": f"CUS_0x{i + 4096:x}"}
        loan_id = f"{customer_key['customer_id']}_{start:%Y_%m_%d}"
        is_default = rng.random() < 1 / (1 + math.exp((18 - rate) / 3))
        snapshot_key = {**customer_key, "snapshot_date": str(start)}
        for month in range(8):
            overdue = 100 * max(month - 2, 0) * is_default
            installment = {
                "installment_num": str(month),
                "overdue_amt": str(overdue),
                "loan_start_date": str(start),
            }
            day = add_months(start, month)
            tables[LOANS.name].append(
                make_row(
                    LOANS,
                    **customer_key,
                    loan_id=loan_id,
                    snapshot_date=f"1/{day.month}/{day:%y}",
                    **installment,
                )
            )
        occupation = rng.choice(["Doctor", "Baker", "_______", None])
        tables[ATTRIBUTES.name].append(
            make_row(
                ATTRIBUTES,
                **snapshot_key,
                age=str(rng.randint(20, 70)),
                occupation=occupation,
            )
        )
        loan_types = rng.choice(["Auto Loan", "Auto Loan, and Payday Loan", None])
        tables[FINANCIALS.name].append(
            make_row(
                FINANCIALS,
                **snapshot_key,
                interest_rate=str(rate),
                type_of_loan=loan_types,
            )
        )
        for months_back in range(3):
            day = str(add_months(start, -months_back))
            tables[CLICKSTREAM.name].append(
                make_row(
                    CLICKSTREAM,
                    **customer_key,
                    snapshot_date=day,
                    fe_10=str(rng.randint(-9, 99)),
                )
            )
        noise = {
            name: rng.randint(0, 50) if rng.random() > 0.1 else None
            for name in NUMERIC_FEATURES
        }
        overrides = {
            "interest_rate": rate,
            "tenure": 10,
            "fe_10_std": None,
            "occupation": occupation,
            "credit_mix": "Good",
        }
        outcome = {"prediction_date": start, "label": int(is_default)}
        tables["labelled_loans"].append(
            {"loan_id": loan_id, **customer_key, **outcome, **noise, **overrides}
        )
    return tables


EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        "_",
        ".",
        "-",
        "NA",
        "NaN",
        "Infinity",
        "1e3",
        "5d",
        "0x10",
        "4.1.7",
        "12-7",
        "+-4",
        "80 USD",
    ),
    *(
        "４２",
        "\x017",
        "7\x00",
        "7\x7f",
        "7\n",
        "1 2",
        " 7",
        "$1,250.50",
        "__37__",
        "+4",
        ".5",
        "5.",
        "-0",
        "-6.6",
    ),
    *(
        "0",
        "18",
        "100",
        "101",
        "151",
        "999",
        "1000",
        "10000000.01",
        "2147483647",
        "-2147483648",
        "2147483648",
        "0.0001",
    ),
)
EDGE_CASE_DATES = (
    *(
        None,
        "",
        "pending",
        "31/2/2023",
        "29/2/24",
        "29/2/23",
        "1/5/23\n",
        "\t1/5/23",
        " 1/5/23 ",
        "01/05/2023",
        "1/5/023",
    ),
    *(
        "2023-5-1",
        "2023-05-01T00",
        "0000-01-01",
        "1/1/0000",
        "1/1/0001",
        "10/10/1582",
        "31/12/9999",
        "2019-12-31",
    ),
    *("2020-01-01", "2024-12-31", "2025-01-01", "31/8/2023", "30/11/2023", "1/3/2023"),
)
EDGE_CASE_CUSTOMER_IDS = (
    None,
    "",
    "CUS_0x",
    "cus_0xa1",
    "CUS_0xa1 ",
    "CUS_0xa1\n",
    "CUS_0xg",
    "CUS_0xA1",
    "CUS_0xa1",
)
EDGE_CASE_TEXTS = {
    "name": (
        None,
        "",
        " padded ",
        'a "b", c',
        "line\nbreak",
        "back\\",
        '\\"',
        "#hash",
        "Žofie 😀",
        "x" * 5000,
    ),
    "ssn": (
        None,
        "900-11-2222\n",
        " 900-11-2222 ",
        "９００-11-2222",
        "900-11-222",
        "900-11-2222",
    ),
    "occupation": (
        None,
        "",
        " _ ",
        "_______",
        " doctor ",
        "Doctor\t",
        "média",
        "Unknown",
    ),
    "credit_mix": (None, "_", " _", "NM", "nm", " good ", "!@9#%8", "Bad"),
    "payment_of_min_amount": (None, " yes", "NM", "No\n"),
    "payment_behaviour": (
        None,
        "high_spent_large_value_payments ",
        "Low_spent_Small_value_payments\n",
        "!@9#%8",
    ),
    "type_of_loan": (
        *(
            None,
            " Not Specified ",
            "",
            "Home Repair Loan",
            "Auto Loans and Auto Loan_",
            "O'Neil (A+) Loan,, and  Loan",
        ),
        *(
            "Credit Builder Loan, Credit-Builder Loan",
            "Café 😀 Loan",
            "${x} \\E Loan\t",
        ),
    ),
    "credit_history_age": (
        *(
            None,
            "",
            "1 Year and 1 Month",
            "3\tYears",
            "7 Months",
            "2147483648 Years and 2 Months",
            "5Years",
        ),
        *("1 Year, 2 Years", "51 Years", "4 years", "-3 Years and 1.5 Months"),
    ),
}


def make_edge_case_rows():
    """Build edge-case rows for every input table: malformed and boundary values, ties, duplicates and a skewed key."""
    rng = random.Random(11)
    tables = {name: [] for name in TABLE_SCHEMAS}
    cases_by_type = {
        "int": EDGE_CASE_NUMBERS,
        "double": EDGE_CASE_NUMBERS,
        "date": EDGE_CASE_DATES,
    }
    cases_by_column = {
        "customer_id": EDGE_CASE_CUSTOMER_IDS,
        "loan_id": (None, "", "shared", "x_2023_02_30"),
        **EDGE_CASE_TEXTS,
    }
    id_sequence = iter(range(0xF00000, 0xFFFFFF))
    for feed in FEEDS:
        for column, dtype in feed.columns.items():
            if column.startswith("fe_") and column not in ("fe_1", "fe_10"):
                continue
            # Isolate each edge-case value in its own customer, whose rows are otherwise valid in every feed.
            for value in cases_by_type.get(dtype) or cases_by_column[column]:
                customer_id = f"CUS_0x{next(id_sequence):x}"
                loan = {
                    "customer_id": customer_id,
                    "loan_id": f"{customer_id}_2022_09_01",
                    "loan_start_date": "2022-09-01",
                }
                valid_rows = [
                    (LOANS, make_row(LOANS, **loan, snapshot_date="2022-09-01")),
                    (
                        LOANS,
                        make_row(
                            LOANS,
                            **loan,
                            snapshot_date="2023-03-01",
                            installment_num="6",
                            overdue_amt="100",
                        ),
                    ),
                    *(
                        (
                            other_feed,
                            make_row(
                                other_feed,
                                customer_id=customer_id,
                                snapshot_date="2022-08-01",
                            ),
                        )
                        for other_feed in FEEDS[1:]
                    ),
                ]
                for row_feed, row in valid_rows:
                    tables[row_feed.name].append(
                        row | {column: value} if row_feed is feed else row
                    )

    dates = [
        "2022-12-31",
        "2023-01-01",
        "2023-01-02",
        "2023-06-30",
        "2023-07-01",
        "2023-08-31",
        "2024-02-29",
        None,
    ]
    for _ in range(120):
        skewed_key = {"customer_id": "CUS_0xbeef", "snapshot_date": rng.choice(dates)}
        amount_choices = ["1000", "2000", "2000.0", None]
        loan = {
            "loan_id": rng.choice(["a", "b", "shared"]),
            "loan_start_date": rng.choice(dates),
        }
        installment = {
            "installment_num": rng.choice("0036"),
            "overdue_amt": rng.choice(["0", "100", "101"]),
        }
        tables[LOANS.name].append(
            make_row(
                LOANS,
                **skewed_key,
                **loan,
                **installment,
                loan_amt=rng.choice(amount_choices),
            )
        )
        attributes = {
            "age": rng.choice(["30", "31", None]),
            "occupation": rng.choice(EDGE_CASE_TEXTS["occupation"]),
        }
        tables[ATTRIBUTES.name].append(make_row(ATTRIBUTES, **skewed_key, **attributes))
        financials = {
            name: rng.choice(amount_choices)
            for name in FINANCIALS.columns_of("int", "double")
        }
        financials["interest_rate"] = rng.choice(["10", "20", None])
        tables[FINANCIALS.name].append(make_row(FINANCIALS, **skewed_key, **financials))
        tables[CLICKSTREAM.name].append(
            make_row(
                CLICKSTREAM,
                **skewed_key,
                fe_10=rng.choice(["2147483647", "2147483646", None]),
            )
        )

    occupations = cycle(EDGE_CASE_TEXTS["occupation"])
    for i, age in enumerate([None, -5, -10, 0, 9, 2147483647]):
        loan = {
            "loan_id": f"odd{i}",
            "customer_id": "CUS_0x1",
            "label": i % 2,
            "age": age,
        }
        day = [
            None,
            date(2019, 1, 1),
            date(2023, 12, 2),
            date(2024, 2, 2),
            date(2025, 3, 9),
            None,
        ][i]
        tables["labelled_loans"].append(
            {**loan, "prediction_date": day, "occupation": next(occupations)}
        )

    january = date(2023, 1, 31)
    march = date(2024, 3, 1)
    tables["model_predictions"] += [
        *(
            make_prediction("flat", f"odd{i}", 0.5, day)
            for i in range(4)
            for day in (january, march)
        ),
        *(
            make_prediction("007", f"odd{i}", proba, march)
            for i, proba in enumerate([0.0, 5e-324, 1e-300, 1.0])
        ),
        *(
            make_prediction("a/b=c %", "odd1", proba, january, hour)
            for proba, hour in [(0.2, 1), (0.9, 0), (0.4, 1)]
        ),
        *(
            make_prediction("zero", loan_id, 0.0, march)
            for loan_id in (None, "", "x_2023_02_30", "x_2023_01_01\n", "_0000_01_01")
        ),
        *(
            make_prediction("", loan_id, proba, day, customer_id="CUS_0xbeef")
            for loan_id, proba in (("a", 0.3), ("b", 0.8), ("b", 0.8))
            for day in (
                date(2023, 1, 1),
                date(2023, 2, 28),
                date(2023, 8, 29),
                date(2023, 6, 30),
            )
        ),
    ]
    tables["model_versions"] += [
        version(
            1,
            "flat",
            oot_roc_auc=0.0,
            oot_accuracy=0.0,
            oot_period_aucs=[None, 0.78, None, 0.77],
        ),
        version(2, "007", val_samples=99, oot_period_aucs=[]),
        version(3, "007", test_roc_auc=0.83, oot_roc_auc=0.8, train_roc_auc=0.85),
    ]
    scaling_params = {
        "version_id": 3,
        "fill_value": 1.0,
        "mean_value": 0.0,
        "std_value": 2.0,
    }
    feature_names = ("label", "AGE", "it's `odd`", "occupation", "dti")
    tables["model_weights"] += [
        {**scaling_params, "feature_name": name, "weight": -0.5}
        for name in feature_names
    ]
    return tables
