"""Tests comparing the distributed operators with brute-force reference implementations."""

import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from riskloom.errors import SizeLimitExceededError
from riskloom.operators import frames, temporal
from riskloom.operators.classification import (
    compute_classification_metrics,
    compute_threshold_counts,
)
from riskloom.operators.frames import collect_bounded, create_local_df
from riskloom.operators.joins import join_summary, build_lookup_table
from riskloom.operators.numbering import with_row_number
from riskloom.operators.quantiles import (
    lower_median,
    compute_lower_medians,
    median,
    prepare_median,
)
from riskloom.operators.splits import (
    SplitWindow,
    build_rolling_windows,
    stratified_split,
    temporal_split,
    summarize_windows,
)
from riskloom.operators.stability import compute_psi
from riskloom.operators.validation import OnInvalid, Rule, Validation
from tests.compare import sort_rows, pairwise_auc, collect_sorted_rows

SCORED_SCHEMA = "model string, label int, prediction_proba double"


def day(offset):
    return date(2023, 1, 1) + timedelta(offset)


def make_scored_df(spark, rows):
    return create_local_df(spark, rows, SCORED_SCHEMA).withColumn(
        "prediction_label", (F.col("prediction_proba") > 0.5).cast("int")
    )


class TestValidation:
    RULES = (
        Rule("id", "id > 0", OnInvalid.DROP),
        Rule("a", "a < 100", OnInvalid.QUARANTINE),
        Rule("b", "b < 100", OnInvalid.QUARANTINE),
        Rule("a", "a >= 0", OnInvalid.DEFAULT, default="7"),
        Rule("b", "b >= 0", OnInvalid.NULL),
        Rule("id", "id < 5", flag="early"),
        Rule("absent", "absent > 0", OnInvalid.DROP),
    )

    def test_routes_each_row_to_one_output_and_treats_null_as_invalid(self, spark):
        rows = [
            (None, 999, 1),
            (0, 1, 1),
            (1, 999, 999),
            (2, 1, None),
            (3, -1, -1),
            (6, 1, 1),
            (6, 1, 1),
        ]
        validation = Validation(
            create_local_df(spark, rows, "id int, a int, b int"), self.RULES
        )
        assert collect_sorted_rows(validation.dropped(), "id", "rule") == [
            (None, "id"),
            (0, "id"),
        ]
        assert collect_sorted_rows(validation.quarantined(), "id", "rule") == [
            (1, "a"),
            (2, "b"),
        ]
        assert collect_sorted_rows(validation.kept()) == [
            (3, 7, None, False, False, True),
            *[(6, 1, 1, True, True, False)] * 2,
        ]
        assert ("b", "quarantine", 7, 2, 2 / 7) in collect_sorted_rows(
            validation.audit()
        )

    def test_keeps_all_rows_without_rules(self, spark):
        validation = Validation(spark.range(3), [])
        assert (
            validation.kept().count(),
            validation.quarantined().count(),
            validation.dropped().count(),
        ) == (3, 0, 0)


class TestPointInTime:
    draw = random.Random(1)
    keys = ["hot"] * 5 + ["a", "b", None]
    spine, events = [], []
    for number in range(150):
        spine.append((number, draw.choice([*keys, "alone"]), day(draw.randrange(60))))
        for _ in range(3):
            dated = None if draw.random() < 0.05 else day(draw.randrange(10, 70))
            events.append((draw.choice(keys), dated, draw.choice([None, 1, 2, 3])))

    @pytest.fixture
    def tables(self, spark):
        spine_df = create_local_df(spark, self.spine, "id int, key string, cutoff date")
        return spine_df, create_local_df(
            spark, self.events, "key string, snapshot_date date, value int"
        )

    def seen(self, key, cutoff, min_age_days, max_age_days=math.inf):
        key_events = [
            (event_date, value)
            for event_key, event_date, value in self.events
            if key and event_key == key and event_date
        ]
        return sort_rows(
            event
            for event in key_events
            if min_age_days <= (cutoff - event[0]).days <= max_age_days
        )

    def sums(self, min_age_days, max_age_days):
        for row_id, key, cutoff in self.spine:
            window_events = self.seen(key, cutoff, min_age_days, max_age_days)
            yield row_id, len(window_events) or None, sum(
                value or 0 for _, value in window_events
            ) or None

    def test_as_of_join_selects_latest_row_and_breaks_ties_by_max_value(self, tables):
        spine_df, events_df = tables
        joined_df = temporal.as_of_join(spine_df, "key", "cutoff", {"found": events_df})
        expected = [
            (row_id, *(self.seen(key, cutoff, 0) or [(None, None)])[-1])
            for row_id, key, cutoff in self.spine
        ]
        assert (
            collect_sorted_rows(joined_df, "id", "found.snapshot_date", "found.value")
            == expected
        )

    def test_sum_before_cutoff_excludes_cutoff_date(self, tables):
        sums_df = temporal.sum_before_cutoff(
            tables[0], "key", "cutoff", tables[1], {"n": "1", "total": "value"}
        )
        assert collect_sorted_rows(sums_df, "id", "n", "total") == list(
            self.sums(1, math.inf)
        )

    @pytest.mark.parametrize("days", [0, 7, 180])
    def test_lookback_bounds_are_inclusive(self, tables, days):
        spine_df, events_df = tables
        filtered_df = temporal.filter_events_in_lookback(
            spine_df, "key", "cutoff", events_df, "snapshot_date", days
        )
        assert filtered_df.count() < len(self.events)
        for history_df in (events_df, filtered_df):
            sums_df = temporal.sum_in_lookback(
                spine_df,
                "key",
                "cutoff",
                history_df,
                {"n": "1", "total": "value"},
                days,
            )
            assert collect_sorted_rows(sums_df, "id", "n", "total") == list(
                self.sums(0, days)
            )

    def test_history_join_keeps_duplicates_and_unmatched_rows(self, tables):
        joined_df = temporal.history_join(
            tables[0], "key", "cutoff", tables[1].withColumn("id", F.lit(-1)), "seen_on"
        )
        expected = [
            (row_id, *event)
            for row_id, key, cutoff in self.spine
            for event in self.seen(key, cutoff, 0) or [(None, None)]
        ]
        assert collect_sorted_rows(joined_df, "id", "seen_on", "value") == expected

    def test_history_join_without_date_column_matches_left_join(self, tables):
        spine_df = tables[0]
        undated_df = tables[1].drop("snapshot_date")
        joined_df = temporal.history_join(
            spine_df, "key", "cutoff", undated_df, "seen_on"
        )
        assert collect_sorted_rows(joined_df, "id", "value") == collect_sorted_rows(
            spine_df.join(undated_df, "key", "left"), "id", "value"
        )


class TestMedians:
    @pytest.mark.parametrize("max_values", [10, 250_000])
    def test_medians_are_exact_across_distributions(self, spark, max_values):
        rng = random.Random(2)
        groups = {
            "even": [rng.lognormvariate(0, 4) for _ in range(40_000)],
            "odd": [rng.gauss(0, 1) for _ in range(9_001)],
            "crowded": [1 + step * 2**-52 for step in range(6_000)],
            "two heaps": [0.0] * 5_000 + [1e300] * 5_000,
            "tied middle": [*map(float, range(2_000)), *[1_000.5] * 6_000],
            "infinite": [-math.inf, -math.inf, 1.0, 2.0, 3.0, math.inf],
            "pair": [1.0, 2.0],
            None: [4.0],
        }
        rows = [
            (name, value)
            for name, values in groups.items()
            for value in [*values, None]
        ] + [("nulls", None)]
        prepared_df = prepare_median(
            create_local_df(spark, rows, "name string, x double").repartition(7),
            ["name"],
            "x",
            max_values,
        )
        actual_df = prepared_df.groupBy("name").agg(
            median(), lower_median(), F.count("*")
        )
        expected = [
            (
                name,
                statistics.median(values),
                statistics.median_low(values),
                len(values) + 1,
            )
            for name, values in groups.items()
        ]
        assert collect_sorted_rows(actual_df) == sort_rows(
            [*expected, ("nulls", None, None, 1)]
        )
        distinct_counts_df = prepared_df.groupBy("name").agg(
            F.count_distinct(prepared_df.columns[-1]).alias("values")
        )
        assert max(row.values for row in distinct_counts_df.collect()) <= max_values + 2

    def test_empty_input_returns_null_median(self, spark):
        assert compute_lower_medians(create_local_df(spark, [], "a int"), ["a"]) == {
            "a": None
        }


class TestRanking:
    @pytest.fixture(scope="class")
    @classmethod
    def groups(cls):
        rng = random.Random(4)
        samplers = {
            "spread": rng.random,
            "tied": lambda: rng.choice([0.0, 0.25, 0.5, 1.0]),
            "crowded": lambda: 0.5 + rng.randrange(300) * 2**-53,
            "nearly crowded": lambda: 0.3 + rng.random() * 1e-8,
            None: lambda: rng.choice(
                [0.0, 5e-324, 10 ** -rng.uniform(0, 300), -rng.random()]
            ),
        }
        groups = {
            name: [(rng.randrange(2), sampler()) for _ in range(400)]
            for name, sampler in samplers.items()
        }
        return groups | {"one class": [(1, 0.2), (1, 0.7)]}

    def frame(self, spark, groups):
        return make_scored_df(
            spark, [(name, *pair) for name, pairs in groups.items() for pair in pairs]
        )

    def test_auc_matches_pairwise_reference(self, spark, groups):
        actual = dict(
            collect_sorted_rows(
                compute_classification_metrics(self.frame(spark, groups), ["model"]),
                "model",
                "roc_auc",
            )
        )
        assert actual == pytest.approx(
            {name: pairwise_auc(*zip(*pairs)) for name, pairs in groups.items()},
            abs=1e-12,
        )

    def test_threshold_counts_include_scores_at_or_above_threshold(self, spark, groups):
        expected = []
        for name, pairs in groups.items():
            totals = Counter(label for label, _ in pairs)
            for threshold in {score for _, score in pairs}:
                predicted_positives = Counter(
                    label for label, score in pairs if score >= threshold
                )
                expected.append(
                    (
                        name,
                        threshold,
                        predicted_positives[1],
                        predicted_positives[0],
                        totals[1],
                        totals[0],
                    )
                )
        assert collect_sorted_rows(
            compute_threshold_counts(self.frame(spark, groups), ["model"])
        ) == sort_rows(expected)

    def test_ungrouped_metrics_match_known_values(self, spark):
        actual = compute_classification_metrics(
            make_scored_df(
                spark, [("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.4), ("m", 1, 0.8)]
            ),
            [],
        ).first()
        assert (
            actual.roc_auc,
            actual.accuracy,
            actual.precision,
            actual.recall,
            actual.f1_score,
        ) == (
            0.875,
            0.75,
            1.0,
            0.5,
            2 / 3,
        )


def test_psi_detects_shift_only_with_baseline_bin_edges(spark):
    periods = {1: range(10), 2: range(100, 110), 3: [4, 4], 4: [None]}
    df = create_local_df(
        spark,
        [
            ("m", period, value)
            for period, values in periods.items()
            for value in values
        ],
        "m string, p int, x int",
    )
    expected_psi = 9 * (0.0001 - 0.1) * math.log(0.0001 / 0.1) + 0.9 * math.log(10)
    assert collect_sorted_rows(compute_psi(df, ["m"], "p", "x").drop("m")) == [
        (1, 10, 0.0, 0.0, "No Drift"),
        (2, 10, pytest.approx(expected_psi), 0.0, "Critical Drift"),
        (3, 2, pytest.approx(expected_psi), None, "Critical Drift"),
        (4, 0, None, None, None),
    ]


class TestSplits:
    def test_stratified_split_is_exact_and_independent_of_partitioning(self, spark):
        loans_df = spark.range(300_007).selectExpr(
            "string(id) AS loan_id", "int(id < 13) AS label"
        )
        split_df, reordered_split_df = (
            stratified_split(df, ["loan_id"])
            for df in (loans_df, loans_df.repartition(3).orderBy(F.desc("loan_id")))
        )
        assert collect_sorted_rows(split_df.groupBy("label", "split").count()) == [
            (0, "test", 59_999),
            (0, "train", 239_995),
            (1, "test", 3),
            (1, "train", 10),
        ]
        assert split_df.exceptAll(reordered_split_df).isEmpty()
        assert (
            abs(
                split_df.selectExpr("corr(int(loan_id), int(split = 'test'))").first()[
                    0
                ]
            )
            < 0.01
        )
        assert not split_df.exceptAll(
            stratified_split(loans_df, ["loan_id"], seed=1)
        ).isEmpty()

    def test_class_too_small_to_split_stays_in_train(self, spark):
        loans_df = create_local_df(
            spark, [("a", 1), ("b", 1)], "loan_id string, label int"
        )
        assert (
            collect_sorted_rows(stratified_split(loans_df, ["loan_id"]), "split")
            == [("train",)] * 2
        )

    def test_rolling_windows_support_multiple_holdouts_and_report_empty_windows(
        self, spark
    ):
        windows = build_rolling_windows(
            date(2023, 4, 1), {"train": 2, "oot_1": 1, "oot_2": 1}
        )
        loans_df = create_local_df(
            spark,
            [(day(0), 1), (day(31), 0), (day(32), 1), (day(90), 1), (None, 1)],
            "day date, label int",
        )
        assert collect_sorted_rows(
            summarize_windows(
                temporal_split(loans_df, "day", windows), "split", windows
            )
        ) == [
            ("oot_1", day(59), day(59), 0, 0, None),
            ("oot_2", day(90), day(90), 1, 1, 1.0),
            ("train", day(0), day(31), 2, 1, 0.5),
        ]

    def test_rejects_overlapping_windows(self, spark):
        windows = [
            SplitWindow("train", day(0), day(5)),
            SplitWindow("test", day(5), day(9)),
        ]
        with pytest.raises(ValueError, match="overlap"):
            temporal_split(create_local_df(spark, [], "day date"), "day", windows)


@pytest.mark.parametrize("small_rows", [5, 5_000])
def test_row_numbers_match_for_window_and_range_partition_strategies(
    spark, settings, monkeypatch, small_rows
):
    monkeypatch.setattr(frames, "SMALL_ROWS", small_rows)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    groups = {"a": [f"w{i}" for i in range(900)], "b": ["Z", "z", "é", "￿", "😀", ""]}
    df = create_local_df(
        spark,
        [(name, word) for name, words in groups.items() for word in words],
        "name string, word string",
    )
    expected = [
        (name, word, index)
        for name, words in groups.items()
        for index, word in enumerate(sorted(words))
    ]
    assert (
        collect_sorted_rows(with_row_number(df, ["name"], "word", "place")) == expected
    )


def test_summary_over_row_limit_is_written_to_disk_instead_of_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "SMALL_ROWS", 5)
    df = spark.range(20)
    summary_df = build_lookup_table(df.withColumn("double", 2 * F.col("id")))
    assert (
        summary_df.inputFiles()
        and frames.pin(df).inputFiles()
        and not build_lookup_table(df.limit(5)).inputFiles()
    )
    assert collect_sorted_rows(join_summary(df, summary_df, ["id"])) == [
        (i, 2 * i) for i in range(20)
    ]
    with pytest.raises(SizeLimitExceededError):
        collect_bounded(df, "rows", limit=19)


@pytest.mark.parametrize(
    "value", ["text", "array(text)", "struct(text)", "binary(text)"]
)
def test_oversized_rows_are_written_to_disk_intact_instead_of_collected(spark, value):
    text_df = create_local_df(
        spark,
        [(1, None), (2, "short"), (3, "é" * frames.SMALL_ROW_BYTES)],
        "id int, text string",
    )
    df = text_df.selectExpr("id", f"{value} AS value")
    for input_df, expect_on_disk in (
        (df, True),
        (df.filter("id < 3"), False),
        (df.filter("id < 0"), False),
    ):
        materialized_df = frames.pin(input_df)
        assert bool(materialized_df.inputFiles()) == expect_on_disk
        assert (
            materialized_df.orderBy("id").collect() == input_df.orderBy("id").collect()
        )


def test_large_summary_is_computed_once_and_not_left_cached(spark, monkeypatch):
    monkeypatch.setattr(frames, "SMALL_ROWS", 5)
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda x: call_count.add(1) or x, "long")
    summary_df = (
        spark.range(20, numPartitions=2)
        .groupBy(counting_udf("id").alias("key"))
        .count()
    )
    assert frames.pin(summary_df).count() == 20
    assert call_count.value == 20 and not summary_df.storageLevel.useMemory
