"""Test lake jobs with hand-built rows: entry points, reruns, missing input and edge cases."""

import statistics
from datetime import date

import pytest

from riskloom.errors import MissingInputError
from riskloom.lake import borrowers, bronze, labels, profiling, queries, refresh, silver
from riskloom.lake.feature_store import run_feature_store, build_training_set
from riskloom.lake.feature_table import refresh_gold
from riskloom.lake.inspection import describe_layer
from riskloom.lake.ledger import MonthlyLedger, get_distinct_loans
from riskloom.lake.loan_types import LoanTypes, indicator_coverage, indicator_exprs
from riskloom.operators.casting import apply_schema
from riskloom.operators.frames import create_local_df
from riskloom.plans.restatement import restate_financials
from riskloom.schemas import ATTRIBUTES, CLICKSTREAM, FEEDS, FINANCIALS, LOANS
from riskloom.sources.csv_feeds import EXTRA_FIELDS_COLUMN, Delivery
from riskloom.sources.tables import read_table
from tests.builders import make_feed_df, make_row, write_feeds, write_tables
from tests.compare import collect_sorted_rows
from tests.test_parsing import reference_parse_number

JAN = date(2023, 1, 1)
FEB = date(2023, 2, 1)
JULY = date(2023, 7, 1)


def make_typed_df(spark, feed, rows):
    return apply_schema(make_feed_df(spark, feed, rows), feed)


def store_silver_rows(lake, feed, rows, dates=None):
    silver.write_silver(lake, feed, make_feed_df(lake.spark, feed, rows), dates)


class TestBronze:
    def test_missing_feed_fails_before_writing_unless_skipped(self, spark, tmp_path):
        source = write_feeds(
            {LOANS.name: [make_row(LOANS, loan_id="", tenure=" 😀")]},
            tmp_path / "feeds",
        )
        with pytest.raises(MissingInputError, match=ATTRIBUTES.name):
            bronze.ingest_feeds(spark, source, str(tmp_path / "bronze"))
        assert not (tmp_path / "bronze").exists()
        for _ in range(2):
            tables = bronze.ingest_feeds(
                spark, source, str(tmp_path / "bronze"), skip_missing=True
            )
        assert all(
            file.endswith(".gz.parquet") for file in tables[LOANS.name].inputFiles()
        )
        totals = set(collect_sorted_rows(bronze.describe_tables(tables)))
        assert {
            (LOANS.name, "loan_id", 1, 0, 0),
            (LOANS.name, "tenure", 1, 1, 2),
        } < totals

    def test_reads_custom_filename_and_preserves_records_with_extra_fields(
        self, lake, tmp_path, caplog
    ):
        # Synthetic record with an unquoted comma in the name.
        record = "CUS_0x1,Doe, Jo,40,900-11-2222,Baker,1/1/23"
        (tmp_path / "people.txt").write_text(
            f"{','.join(ATTRIBUTES.columns)}\n{record}\nCUS_0x2\n"
        )
        source = Delivery(str(tmp_path), {ATTRIBUTES.name: "people.txt"})
        tables = bronze.ingest_feeds(lake.spark, source, lake.root, skip_missing=True)
        assert (
            tables[ATTRIBUTES.name].columns == list(ATTRIBUTES.columns)
            and "1 records of" in caplog.text
        )
        stored_df = read_table(lake.spark, lake.root, ATTRIBUTES.name)
        assert collect_sorted_rows(stored_df, "customer_id", EXTRA_FIELDS_COLUMN) == [
            ("CUS_0x1", record),
            ("CUS_0x2", None),
        ]

    def test_snapshot_filters_by_date_and_normalizes_date_format(self, lake, tmp_path):
        raw_dates = ["1/1/23", " 1/1/2023", "2/1/23", "1/2/23", "soon"]
        source = write_feeds(
            {
                feed.name: [make_row(feed, snapshot_date=day) for day in raw_dates]
                for feed in FEEDS
            },
            tmp_path / "feeds",
        )
        for feed in FEEDS:
            bronze.ingest_snapshots(lake, source, feed, JAN, JULY)
        assert (
            collect_sorted_rows(lake.bronze(LOANS).read(), "snapshot_date")
            == [("2023-01-01",)] * 2
        )
        assert set(
            collect_sorted_rows(
                bronze.describe_snapshots(lake, [JAN, JULY]).drop("feed")
            )
        ) == {(JAN, 2, 1), (JULY, 0, 0)}

    def test_undated_feed_is_fully_loaded_for_each_run_date(self, lake, tmp_path):
        (tmp_path / "customer_attributes.csv").write_text(
            "Customer_ID,Age\nCUS_0x1,200_\n"
        )
        bronze.ingest_snapshots(lake, str(tmp_path), ATTRIBUTES, JAN, FEB)
        silver.run_silver(lake, ATTRIBUTES, FEB)
        assert collect_sorted_rows(
            lake.bronze(ATTRIBUTES).read(), "run_date", "age"
        ) == [(JAN, "200_"), (FEB, "200_")]
        silver_df = lake.silver(ATTRIBUTES).read()
        assert collect_sorted_rows(
            silver_df, "snapshot_date", "age_original", "age_capped"
        ) == [(FEB, "200_", 65)]


def test_infers_narrowest_column_type(spark):
    feed_df = create_local_df(
        spark,
        [("1", "1", "2023-01-01", "1", ""), (None, ".5", "", "2023-01-01", None)],
        "a string, b string, c string, d string, e string",
    )
    inferred_df = profiling.infer_column_types(
        {"full": feed_df, "empty": feed_df.select("a").limit(0)}
    )
    assert [
        dtype
        for *_, dtype in collect_sorted_rows(
            inferred_df, "feed", "column_name", "inferred_type"
        )
    ] == [
        "text",
        "whole",
        "decimal",
        "date",
        "text",
        "text",
    ]


class TestFullRefresh:
    @pytest.fixture
    def bronze_dir(self, tmp_path):
        tables = {
            feed.name: [
                make_row(feed, customer_id=customer_id)
                for customer_id in ("CUS_0x1", "CUS_0x2", None)
            ]
            for feed in FEEDS
        }
        tables[LOANS.name].append(make_row(LOANS, customer_id="CUS_0x2", paid_amt="-1"))
        tables[ATTRIBUTES.name].append(
            make_row(ATTRIBUTES, customer_id="CUS_0x3", age=None, occupation=" _ ")
        )
        return write_tables(tables, tmp_path / "bronze")

    def test_removes_flagged_customers_from_all_feeds_idempotently(
        self, spark, bronze_dir, tmp_path
    ):
        silver_dir = str(tmp_path / "silver")
        for _ in range(2):
            audit = collect_sorted_rows(
                refresh.refresh_silver(spark, bronze_dir, silver_dir),
                "rows_removed",
                "rows_after",
            )
            assert audit == [(1, 2), (1, 2), (1, 3), (2, 2)]
        attributes_df = read_table(spark, silver_dir, ATTRIBUTES.name)
        assert ("CUS_0x3", None, JAN) in collect_sorted_rows(
            attributes_df, "customer_id", "occupation", "snapshot_date"
        )
        gold_df = refresh_gold(spark, silver_dir, str(tmp_path / "gold"))
        assert collect_sorted_rows(gold_df, "customer_id") == [("CUS_0x1",)] and not {
            "name",
            "ssn",
        } & set(gold_df.columns)

    def test_flags_missing_age_only_when_enabled(self, spark, bronze_dir):
        feeds = {
            feed: refresh.clean_feed(read_table(spark, bronze_dir, feed.name), feed)
            for feed in FEEDS
        }
        flagged_df = refresh.flag_customers(feeds, flag_missing_age=True)
        assert collect_sorted_rows(flagged_df) == [
            ("CUS_0x2", 0, 0, 0, 1),
            ("CUS_0x3", 1, 0, 0, 0),
        ]
        feeds_by_name = {feed.name: df for feed, df in feeds.items()}
        assert (
            refresh.audit_customer_removal(
                feeds_by_name, feeds_by_name, flagged_df, [LOANS.name]
            )
            .first()
            .total_customers
            == 2
        )


class TestSilver:
    def test_skips_missing_columns(self, spark):
        silver_df = silver.to_silver(
            make_feed_df(spark, LOANS, [make_row(LOANS, loan_amt="$1,200.50_")]).drop(
                "due_amt"
            ),
            LOANS,
        )
        assert collect_sorted_rows(
            silver_df, "loan_amt", "loan_amt_original", "mob"
        ) == [(1200.5, "$1,200.50_", 0)]
        assert not {"dpd", "valid_due_amt"} & set(silver_df.columns)

    def test_corrected_row_is_removed_from_quarantine(self, lake):
        february_row = make_row(
            FINANCIALS, snapshot_date="1/2/23", monthly_inhand_salary="99"
        )
        store_silver_rows(
            lake,
            FINANCIALS,
            [
                make_row(FINANCIALS, annual_income="999_", monthly_inhand_salary="1"),
                february_row,
            ],
        )
        quarantine_columns = (
            "snapshot_date",
            "rule",
            "rejected_value",
            "rejected_text",
        )
        assert collect_sorted_rows(
            lake.quarantine(FINANCIALS).read([JAN]), *quarantine_columns
        ) == [(JAN, "annual_income", 999, "999_")]
        store_silver_rows(
            lake, FINANCIALS, [make_row(FINANCIALS, annual_income="1000")], [JAN]
        )
        assert collect_sorted_rows(
            lake.quarantine(FINANCIALS).read(), *quarantine_columns
        ) == [(FEB, "monthly_inhand_salary", 99, "99")]
        assert collect_sorted_rows(
            lake.silver(FINANCIALS).read(), "annual_income", "valid_annual_income"
        ) == [(1000, False)]

    def test_correction_overwrites_silver_and_quarantine_without_explicit_dates(
        self, lake
    ):
        versions = [
            (
                {"annual_income": "1", "monthly_inhand_salary": "1"},
                0,
                ["annual_income"],
            ),
            ({"monthly_inhand_salary": "1"}, 0, ["monthly_inhand_salary"]),
            ({}, 1, []),
            ({"annual_income": "1"}, 0, ["annual_income"]),
            ({"customer_id": "nobody"}, 0, []),
        ]
        for overrides, expected_count, expected_rules in versions:
            store_silver_rows(lake, FINANCIALS, [make_row(FINANCIALS, **overrides)])
            assert lake.silver(FINANCIALS).read().count() == expected_count
            assert [
                rule
                for (rule,) in collect_sorted_rows(
                    lake.quarantine(FINANCIALS).read(), "rule"
                )
            ] == expected_rules

    def test_daily_clickstream_write_preserves_other_dates(self, lake):
        days = [date(2023, 1, number) for number in (1, 2, 3)]
        for day, use_explicit_date in zip(days, (True, True, False)):
            store_silver_rows(
                lake,
                CLICKSTREAM,
                [make_row(CLICKSTREAM, snapshot_date=str(day))],
                [day] if use_explicit_date else None,
            )
        assert collect_sorted_rows(
            lake.silver(CLICKSTREAM).read(), "snapshot_date"
        ) == [(day,) for day in days]

    def test_rule_audit_counts_match_validation_flags(self, spark, book, book_tables):
        audit = {
            row[:3]: row[3:5]
            for row in collect_sorted_rows(queries.feed_rule_audit(spark, book_tables))
        }
        incomes = [
            reference_parse_number(row["annual_income"])
            for row in book[FINANCIALS.name]
        ]
        out_of_range_count = sum(
            income is not None and not 1e3 <= income <= 1e7 for income in incomes
        )
        assert audit[FINANCIALS.name, "annual_income", "quarantine"] == (
            len(incomes),
            out_of_range_count,
        )
        invalid_date_count = (
            queries.silver_clickstream(spark, book_tables)
            .filter("NOT valid_snapshot_date")
            .count()
        )
        assert audit[CLICKSTREAM.name, "snapshot_date", "null"] == (
            len(book[CLICKSTREAM.name]),
            invalid_date_count,
        )


class TestLoanTypes:
    def test_saved_vocabulary_encodes_later_snapshots(self, spark, lake, tmp_path):
        january_rows = [
            make_row(FINANCIALS, type_of_loan="Auto Loan, and Credit-Builder Loan")
        ]
        LoanTypes.fit(make_feed_df(spark, FINANCIALS, january_rows)).save(str(tmp_path))
        store_silver_rows(lake, FINANCIALS, january_rows)
        store_silver_rows(
            lake,
            FINANCIALS,
            [
                make_row(
                    FINANCIALS,
                    type_of_loan="Used Auto Loan and Boat Loan",
                    snapshot_date="1/2/23",
                )
            ],
        )
        stored_df = lake.silver(FINANCIALS).read()
        vocabulary = LoanTypes.load(spark, str(tmp_path))
        indicators = indicator_exprs(
            term for (term,) in collect_sorted_rows(vocabulary.table, "term")
        )
        assert list(indicators) == ["has_auto_loan", "has_credit_builder_loan"]
        assert collect_sorted_rows(
            stored_df.selectExpr("snapshot_date", *indicators.values(), "has_any_loan")
        ) == [(JAN, 1, 1, 1), (FEB, 1, 0, 1)]
        assert collect_sorted_rows(
            vocabulary.encode(stored_df), "snapshot_date", "multi_hot"
        ) == [(JAN, "11"), (FEB, "10")]

    def test_indicator_column_names_are_unique(self):
        columns = indicator_exprs(
            [
                "Any Loan",
                "Auto Loan",
                "Auto-Loan",
                "Auto Loan 2",
                "住宅 Loan",
                "汽车 Loan",
            ]
        )
        assert len(columns) == 6 and "has_any_loan" not in columns

    def test_handles_large_vocabulary(self, spark, tmp_path):
        term_lists = [
            [f"Kind{number:05} Loan" for number in range(start, 20_000, 200)]
            for start in range(200)
        ]
        financials = [
            make_row(
                FINANCIALS, customer_id=f"CUS_0x{index}", type_of_loan=", ".join(terms)
            )
            for index, terms in enumerate(term_lists)
        ]
        tables_dir = write_tables(
            {FINANCIALS.name: financials, LOANS.name: [make_row(LOANS)]}, tmp_path
        )
        assert queries.silver_financials(spark, tables_dir).count() == 200
        assert collect_sorted_rows(
            queries.gold_feature_store(spark, tables_dir), "annual_income"
        ) == [(60000,)]
        encoded = (
            queries.loan_type_multi_hot(spark, tables_dir)
            .filter("customer_id = 'CUS_0x1'")
            .first()
        )
        assert (encoded.multi_hot, encoded.loan_types) == (
            ("01" + "0" * 198) * 100,
            "|".join(term_lists[1]),
        )


def test_restatement_updates_only_later_feature_snapshots(lake):
    store_silver_rows(
        lake,
        LOANS,
        [
            make_row(LOANS, loan_id=str(day), snapshot_date=str(day))
            for day in (JAN, JULY)
        ],
    )
    store_silver_rows(
        lake,
        FINANCIALS,
        [
            make_row(FINANCIALS),
            make_row(FINANCIALS, snapshot_date=str(FEB), annual_income="7"),
        ],
    )
    run_feature_store(lake, JAN, JULY)
    january_files = lake.feature_store.read([JAN]).inputFiles()
    corrected_df = make_feed_df(
        lake.spark,
        FINANCIALS,
        [make_row(FINANCIALS, snapshot_date=str(FEB), annual_income="70000")],
    )
    assert (
        restate_financials(lake, corrected_df) == [JULY]
        and restate_financials(lake, corrected_df.limit(0)) == []
    )
    assert collect_sorted_rows(
        lake.feature_store.read(), "snapshot_date", "annual_income"
    ) == [(JAN, 60000), (JULY, 70000)]
    assert (
        lake.quarantine(FINANCIALS).read().isEmpty()
        and lake.feature_store.read([JAN]).inputFiles() == january_files
    )


def test_describe_layer_reports_snapshots_and_missing_inputs(lake):
    store_silver_rows(
        lake,
        FINANCIALS,
        [
            make_row(FINANCIALS),
            make_row(FINANCIALS),
            make_row(FINANCIALS, snapshot_date=str(FEB)),
        ],
    )
    summary_df = describe_layer(
        lake, "silver", {FINANCIALS.name: ["annual_income", "height"]}
    ).drop("table_schema")
    assert collect_sorted_rows(summary_df) == [
        (FINANCIALS.name, JAN, 2, ["height"]),
        (FINANCIALS.name, FEB, 1, ["height"]),
    ]
    assert collect_sorted_rows(
        describe_layer(lake, "quarantine"), "snapshot_date", "row_count"
    ) == [(None, 0)]
    for layer, expected_error in (
        ("gold", "no layer gold"),
        ("silver", f"no table {LOANS.name}"),
    ):
        with pytest.raises(MissingInputError, match=expected_error):
            describe_layer(lake, layer, {LOANS.name: []})


def test_reload_ingests_late_rows_only_for_requested_month(spark, tmp_path):
    initial_rows = [make_row(LOANS, snapshot_date=day) for day in ("1/1/23", "1/2/23")]
    late_rows = [
        make_row(LOANS, snapshot_date=day, overdue_amt="5")
        for day in ("9/1/23", "9/2/23")
    ]
    ledger = MonthlyLedger(spark, str(tmp_path))
    ledger.load(make_feed_df(spark, LOANS, initial_rows))
    ledger.load(make_feed_df(spark, LOANS, initial_rows + late_rows), [FEB])
    assert collect_sorted_rows(ledger.summary()) == [(JAN, 1, 1, 0), (FEB, 2, 1, 1)]


def test_indicator_coverage_distinguishes_zero_from_null(spark):
    indicators_df = create_local_df(
        spark,
        [(1, 1, None), (1, 0, None), (2, 0, 1)],
        "month int, has_a int, has_b int",
    )
    assert collect_sorted_rows(indicator_coverage(indicators_df, "month")) == [
        ("has_a", 2, 1, 2, 0),
        ("has_b", 1, 1, 0, 2),
    ]
    assert indicator_coverage(indicators_df.select("month"), "month").isEmpty()


def test_imputation_fills_nulls_with_median(spark, book, tmp_path):
    financials = [row | {"monthly_balance": "NA"} for row in book[FINANCIALS.name]]
    tables_dir = write_tables(
        {FINANCIALS.name: financials, ATTRIBUTES.name: book[ATTRIBUTES.name]}, tmp_path
    )
    report = {
        name: stats
        for name, *stats in collect_sorted_rows(
            queries.financial_median_imputation(spark, tables_dir)
        )
    }
    assert len(report) == 16 and report.pop("monthly_balance") == [
        0,
        len(financials),
        None,
        len(financials),
    ]
    assert all(nulls_after == 0 for *_, nulls_after in report.values())
    rates = [
        rate
        for row in financials
        if (rate := reference_parse_number(row["interest_rate"])) is not None
    ]
    count, null_count, fill_value, _ = report["interest_rate"]
    assert (count, null_count) == (
        len(rates),
        len(financials) - len(rates),
    ) and fill_value in rates
    rank_tolerance = 0.01 * count + 1
    assert (
        sum(rate < fill_value for rate in rates) < count / 2 + rank_tolerance
        and sum(rate <= fill_value for rate in rates) >= count / 2 - rank_tolerance
    )


class TestLabels:
    def test_one_missed_installment_is_default_except_in_february(self, spark):
        cases = {
            "a": ("2023-03-01", "100"),
            "b": ("2023-05-01", "100"),
            "c": ("2023-03-01", "101"),
            "d": ("2023-03-01", "9" * 400),
        }
        rows = [
            make_row(
                LOANS,
                loan_id=loan_id,
                installment_num="6",
                snapshot_date=day,
                overdue_amt=overdue_amt,
            )
            for loan_id, (day, overdue_amt) in cases.items()
        ]
        labels_df = labels.build_past_due_labels(
            silver.to_silver(make_feed_df(spark, LOANS, rows), LOANS)
        )
        assert collect_sorted_rows(labels_df, "loan_id", "label") == [
            ("a", 0),
            ("b", 1),
            ("c", 1),
            ("d", 1),
        ]

    def test_overdue_window_and_threshold_are_configurable(self, spark):
        ledger_df = make_typed_df(
            spark,
            LOANS,
            [
                make_row(LOANS, loan_id=month, installment_num=month, overdue_amt=month)
                for month in "2367"
            ],
        )
        assert collect_sorted_rows(
            labels.build_overdue_labels(ledger_df), "loan_id", "label", "is_mature"
        ) == [
            ("2", 0, False),
            ("3", 1, False),
            ("6", 1, True),
            ("7", 0, True),
        ]
        custom_labels_df = labels.build_overdue_labels(
            ledger_df, labels.OverdueWindow(2, 7, 6.0)
        )
        assert collect_sorted_rows(custom_labels_df.filter("label = 1"), "loan_id") == [
            ("7",)
        ]

    def test_label_store_is_built_incrementally(self, lake):
        store_silver_rows(
            lake,
            LOANS,
            [
                make_row(
                    LOANS, installment_num="3", overdue_amt="200", snapshot_date=day
                )
                for day in ("1/2/23", "1/7/23")
            ],
        )
        labels.run_label_store(lake, FEB, dpd=60, mob=3)
        labels.run_label_store(lake, JULY, dpd=90, mob=3)
        assert collect_sorted_rows(
            lake.label_store.read(), "snapshot_date", "label", "label_def"
        ) == [
            (FEB, 1, "60dpd_3mob"),
            (JULY, 0, "90dpd_3mob"),
        ]


def test_click_stddev_is_numerically_stable_for_large_values(spark):
    values = [2**31 - 1 - offset for offset in (0, 1, 1, 0, 2)]
    clicks = [
        make_row(CLICKSTREAM, snapshot_date=f"{day}/12/22", fe_10=str(value))
        for day, value in zip("11223", values)
    ]
    loans_df = get_distinct_loans(make_typed_df(spark, LOANS, [make_row(LOANS)]))
    result = borrowers.with_click_history(
        loans_df, make_typed_df(spark, CLICKSTREAM, [*clicks, make_row(CLICKSTREAM)])
    ).first()
    assert (result.history_rows, result.fe_10_std) == (
        5,
        pytest.approx(statistics.stdev(values), rel=1e-15),
    )


class TestFeatureStore:
    def test_requires_only_ledger_and_keeps_schema_stable(self, lake):
        with pytest.raises(MissingInputError, match=LOANS.name):
            run_feature_store(lake, JAN)
        store_silver_rows(
            lake,
            LOANS,
            [make_row(LOANS), make_row(LOANS, loan_id="L2", snapshot_date="1/7/23")],
        )
        run_feature_store(lake, JAN)
        initial_dtypes = lake.feature_store.read().dtypes

        store_silver_rows(
            lake,
            ATTRIBUTES,
            [
                make_row(ATTRIBUTES, occupation=" doctor"),
                make_row(ATTRIBUTES, snapshot_date="2/7/23"),
            ],
        )
        store_silver_rows(
            lake,
            FINANCIALS,
            [make_row(FINANCIALS, credit_mix="good", credit_history_age="1 Year")],
        )
        clicks = {
            "2023-01-01": "900",
            "2023-01-02": "-4",
            "2023-07-01": "10",
            "2023-07-02": "900",
        }
        store_silver_rows(
            lake,
            CLICKSTREAM,
            [
                make_row(CLICKSTREAM, snapshot_date=day, fe_1=value)
                for day, value in clicks.items()
            ],
        )
        run_feature_store(lake, JULY)

        features_df = lake.feature_store.read()
        selected_columns = (
            "loan_id",
            "is_pmet",
            "credit_mix_good",
            "credit_history_months",
            "avg_fe_1_last_6m",
            "clickstream_snapshot_count",
        )
        assert collect_sorted_rows(features_df, *selected_columns) == [
            ("L1", None, None, None, None, 0),
            ("L2", 1, 1, 12, 5.0, 2),
        ]
        assert features_df.dtypes == initial_dtypes
        assert [name for name, dtype in initial_dtypes if dtype == "string"] == [
            "loan_id",
            "customer_id",
        ]

    def test_training_set_uses_only_data_available_as_of_run_date(self, lake):
        store_silver_rows(
            lake,
            LOANS,
            [
                make_row(LOANS),
                make_row(LOANS, installment_num="6", snapshot_date="1/7/23"),
                make_row(
                    LOANS, loan_id="other", installment_num="6", snapshot_date="1/2/23"
                ),
            ],
        )
        run_feature_store(lake, JAN)
        labels.run_label_store(lake, FEB, JULY)
        for run_date, expected_error in {
            date(2022, 1, 1): "no features",
            JAN: "no labels",
            FEB: "no loans with",
        }.items():
            with pytest.raises(MissingInputError, match=expected_error):
                build_training_set(lake, run_date)
        assert collect_sorted_rows(
            build_training_set(lake, JULY), "loan_id", "snapshot_date", "label_date"
        ) == [("L1", JAN, JULY)]
