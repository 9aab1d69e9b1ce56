from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom.errors import MissingInputError
from riskloom.operators.frames import create_local_df
from riskloom.schemas import ATTRIBUTES
from riskloom.session import TUNING_DEFAULTS, run_concurrently, tuned
from riskloom.sources import csv_feeds, files
from riskloom.sources.progress import ProgressTracker
from riskloom.sources.scratch import materialize, get_shared_folder, temporary_tables
from riskloom.sources.snapshots import SnapshotTable, union_snapshots
from tests.builders import EDGE_CASE_TEXTS, make_feed_df
from tests.compare import sort_rows, collect_sorted_rows

JAN = date(2023, 1, 1)
MID_JAN = date(2023, 1, 15)
FEB = date(2023, 2, 1)
SCHEMA = "snapshot_date date, rule string, value string"


class TestCsv:
    def test_round_trip_preserves_special_characters(self, spark, tmp_path):
        # Synthetic names covering CSV quoting, escaping and encoding edge cases.
        names = [
            *EDGE_CASE_TEXTS["name"],
            "a\r\nb",
            "a\rb",
            "a\r",
            "\n",
            '"',
            '""',
            ",",
            "\t",
            "null",
            "\\N",
            "\x00",
            "﻿x",
        ]
        csv_feeds.write_csv(
            make_feed_df(
                spark,
                ATTRIBUTES,
                [dict.fromkeys(ATTRIBUTES.columns, name) for name in names],
            ),
            str(tmp_path),
            ATTRIBUTES.name,
        )
        result_df = csv_feeds.read_csv_with_schema(spark, str(tmp_path), ATTRIBUTES)
        assert collect_sorted_rows(result_df) == sort_rows(
            (name or None,) * 6 for name in names
        )

    def test_read_with_schema_fails_on_header_mismatch(self, spark, tmp_path):
        (tmp_path / "customer_attributes.csv").write_text(
            "name,customer_id,age,ssn,occupation,snapshot_date\na,b,c,d,e,f\n"
        )
        with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
            csv_feeds.read_csv_with_schema(spark, str(tmp_path), ATTRIBUTES).collect()

    def test_validates_every_file_header_regardless_of_line_ending(
        self, spark, tmp_path
    ):
        folder = tmp_path / "feed.csv"
        folder.mkdir()
        for i in range(20):
            (folder / f"{i}.csv").write_text(
                "id,text\n100,some text\n", newline=("\n", "\r\n")[i % 2]
            )
        assert (
            collect_sorted_rows(csv_feeds.read_csv(spark, str(tmp_path), "feed"))
            == [("100", "some text")] * 20
        )
        (folder / "swapped.csv").write_text("text,id\na,1\n")
        with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
            csv_feeds.read_csv(spark, str(tmp_path), "feed")

    def test_read_without_schema_lowercases_column_names_and_can_infer_types(
        self, spark, tmp_path
    ):
        (tmp_path / "feed.csv").write_text("Customer_ID,Age,Rate\nx,3,0.5\n")
        inferred_df = csv_feeds.read_csv(spark, str(tmp_path), "feed", infer_types=True)
        assert inferred_df.dtypes == [
            ("customer_id", "string"),
            ("age", "int"),
            ("rate", "double"),
        ]

    @pytest.mark.parametrize(
        ("value", "is_split"), [('a "b", c', True), ("a\nb", False)]
    )
    def test_file_is_splittable_when_declared_single_line(
        self, spark, settings, tmp_path, value, is_split
    ):
        settings({"spark.sql.files.maxPartitionBytes": "2000"})
        escaped_value = value.replace('"', '""')
        (tmp_path / "feed.csv").write_text(
            "id,text\n" + "".join(f'{i},"{escaped_value}"\n' for i in range(900))
        )
        result_df = csv_feeds.read_csv(
            spark,
            csv_feeds.Delivery(str(tmp_path), single_line=["feed"] * is_split),
            "feed",
        )
        assert (result_df.rdd.getNumPartitions() > 1) == is_split
        assert collect_sorted_rows(result_df) == sort_rows(
            (str(i), value) for i in range(900)
        )

    @pytest.mark.parametrize("single_line", [(), ("feed",)])
    @pytest.mark.parametrize(("header_end", "copies"), [("\n", 1), ("\r\n", 300)])
    def test_parses_line_endings_blank_lines_and_unescaped_quotes_consistently(
        self, spark, settings, tmp_path, single_line, header_end, copies
    ):
        settings({"spark.sql.files.maxPartitionBytes": "2000"})
        lines = '1,a\r\n2,b\n\n  \r\n3,5" disk\n4,"c,d"\r\n5\n6,3" tape\r\n,\n'
        (tmp_path / "sent.txt").write_bytes(
            f"id,text{header_end}{lines * copies}".encode()
        )
        result_df = csv_feeds.read_csv(
            spark,
            csv_feeds.Delivery(str(tmp_path), {"feed": "sent.txt"}, single_line),
            "feed",
        )
        expected_rows = [
            ("1", "a"),
            ("2", "b"),
            ("3", '5" disk'),
            ("4", "c,d"),
            ("5", None),
            ("6", '3" tape'),
            (None, None),
        ]
        assert (
            collect_sorted_rows(result_df) == sort_rows(expected_rows * copies)
            and result_df.count() == len(expected_rows) * copies
        )

    def test_extra_fields_are_not_silently_dropped(self, spark, tmp_path):
        (tmp_path / "feed.csv").write_text('id,text\n"1,2,3"\n4,a,,b\n')
        assert collect_sorted_rows(
            csv_feeds.read_records(spark, str(tmp_path), "feed")
        ) == [("1,2,3", None, None), ("4", "a", "4,a,,b")]
        with pytest.raises(Exception, match="more fields than its header"):
            csv_feeds.read_csv(spark, str(tmp_path), "feed").select("id").collect()


class TestSnapshotTable:
    @pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
    def test_overwrites_only_partitions_present_in_input(
        self, spark, tmp_path, file_format
    ):
        table = SnapshotTable(spark, str(tmp_path), file_format=file_format)
        table.replace(
            create_local_df(
                spark,
                [(JAN, "r", "old"), (MID_JAN, "r", "old"), (None, "r", "old")],
                SCHEMA,
            )
        )
        files_before = sorted((tmp_path / f"snapshot_date={MID_JAN}").iterdir())
        for _ in range(2):
            table.replace(create_local_df(spark, [(JAN, "r", "new")] * 2, SCHEMA))
        assert collect_sorted_rows(table.read()) == [
            (None, "r", "old"),
            *[(JAN, "r", "new")] * 2,
            (MID_JAN, "r", "old"),
        ]
        assert sorted((tmp_path / f"snapshot_date={MID_JAN}").iterdir()) == files_before

    def test_explicit_snapshot_overwrite_removes_stale_subpartitions(
        self, spark, tmp_path
    ):
        table = SnapshotTable(spark, str(tmp_path), split_by="rule")
        table.replace(
            create_local_df(
                spark, [(JAN, "a", "old"), (JAN, "b", "old"), (FEB, "b", "old")], SCHEMA
            )
        )
        table.replace(
            create_local_df(spark, [(JAN, "a", "new"), (FEB, "b", "ignored")], SCHEMA),
            [JAN],
        )
        assert collect_sorted_rows(table.read()) == [
            (JAN, "a", "new"),
            (FEB, "b", "old"),
        ]

    def test_monthly_read_prunes_partitions_and_filters_by_date(self, spark, tmp_path):
        table = SnapshotTable(spark, str(tmp_path), monthly=True)
        table.replace(
            create_local_df(
                spark, [(day, "r", "v") for day in (JAN, MID_JAN, FEB)], SCHEMA
            )
        )
        for file in tmp_path.glob(f"*={FEB}/*.parquet"):
            file.write_text(
                "made-up damage, which only a read of February would notice"
            )
        assert collect_sorted_rows(table.read([JAN]), "snapshot_date") == [
            (JAN,),
            (MID_JAN,),
        ]
        assert collect_sorted_rows(table.read(until=JAN), "snapshot_date") == [(JAN,)]
        assert collect_sorted_rows(
            table.read(since=MID_JAN, until=date(2023, 1, 31)), "snapshot_date"
        ) == [(MID_JAN,)]

    @pytest.mark.parametrize("file_format", ["parquet", "csv"])
    def test_columns_are_matched_by_name_across_writes(
        self, spark, tmp_path, file_format
    ):
        table = SnapshotTable(spark, str(tmp_path), file_format=file_format)
        table.replace(create_local_df(spark, [(JAN, "r", "v")], SCHEMA))
        table.replace(
            create_local_df(
                spark,
                [("x", "w", FEB)],
                "extra string, value string, snapshot_date date",
            )
        )
        assert collect_sorted_rows(table.read()) == [
            (JAN, "r", "v", None),
            (FEB, None, "w", "x"),
        ]

    def test_glob_characters_in_partition_paths_are_read_literally(
        self, spark, tmp_path
    ):
        table = SnapshotTable(spark, str(tmp_path), split_by="rule")
        rows = [
            (day, rule, "v")
            for day in (JAN, FEB, None)
            for rule in ("a*", "ab", "{a,b}", "a}", "[a]", "a\\b", "%2A")
        ]
        table.replace(create_local_df(spark, rows, SCHEMA))
        assert collect_sorted_rows(table.read(since=FEB)) == sort_rows(
            row for row in rows if row[0] == FEB
        )

    def test_empty_table_is_readable_and_missing_table_raises(self, spark, tmp_path):
        table = SnapshotTable(spark, str(tmp_path / "table"), monthly=True)
        with pytest.raises(MissingInputError):
            table.read()
        table.replace(create_local_df(spark, [], SCHEMA))
        assert (
            table.read().columns == ["snapshot_date", "rule", "value"]
            and table.read([JAN]).isEmpty()
        )


def test_external_snapshots_are_unioned_by_name(spark, tmp_path):
    create_local_df(spark, [(1, 2)], "a int, b int").write.parquet(
        str(tmp_path / "month=1")
    )
    create_local_df(spark, [(3, 4)], "c int, a int").write.parquet(
        str(tmp_path / "month=2")
    )
    assert collect_sorted_rows(
        union_snapshots(spark, str(tmp_path)), "month", "a", "b", "c"
    ) == [(1, 1, 2, None), (2, 4, None, 3)]


def test_progress_is_tracked_per_step_and_run_date(spark, tmp_path):
    calls = []
    for step, run_dates in [
        ("silver", [JAN]),
        ("silver", [JAN, FEB]),
        ("silver", [FEB]),
        ("gold", [JAN, FEB]),
    ]:
        ProgressTracker(spark, str(tmp_path)).run_pending(
            step, run_dates, lambda *pending_dates: calls.append(pending_dates)
        )
    assert calls == [(JAN,), (FEB,), (JAN, FEB)]


def test_metadata_is_never_overwritten(spark, tmp_path):
    files.write_json(spark, str(tmp_path / "a.json"), {"é": 1})
    with pytest.raises(FileExistsError):
        files.write_json(spark, str(tmp_path / "a.json"), 2)
    assert files.read_json(spark, str(tmp_path / "a.json")) == {"é": 1}


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_tables_deletes_only_its_own_tables_on_exit(spark):
    materialized_df = materialize(spark.range(3))
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    with temporary_tables(spark) as materialize_temp:
        assert (
            materialize_temp(materialized_df).count() == 3
            and set(Path(get_shared_folder(spark)).iterdir()) > paths_before
        )
    assert set(Path(get_shared_folder(spark)).iterdir()) == paths_before


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_tuned_restores_config_on_exit_and_preserves_user_settings(spark):
    unset_key = "spark.sql.files.openCostInBytes"
    user_set_key = "spark.sql.shuffle.partitions"

    def read_tuned_config():
        with tuned(spark, {unset_key: "5", user_set_key: "5"}):
            return spark.conf.get(unset_key), spark.conf.get(user_set_key)

    assert run_concurrently(spark, [read_tuned_config] * 8) == [("5", "8")] * 8
    assert spark.conf.get(unset_key, None) is None
    assert all(spark.conf.get(key) == value for key, value in TUNING_DEFAULTS.items())
