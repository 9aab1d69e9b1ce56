"""Command-line interface: ``python -m riskloom <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import Thresholds, TrainingConfig
from riskloom.dates import LIVE_SINCE
from riskloom.errors import FutureRunError, MissingInputError
from riskloom.lake import queries as lake_queries
from riskloom.lake.feature_table import FEATURE_TABLE
from riskloom.lake.inspection import describe_layer
from riskloom.lake.layout import Lake
from riskloom.models import queries as model_queries
from riskloom.models.deployment import DeploymentManager
from riskloom.models.fitting import Effort
from riskloom.models.inference import run_daily_inference
from riskloom.models.linear import load_linear_versions
from riskloom.models.monthly_training import read_validation_report
from riskloom.models.registry import ModelRegistry
from riskloom.monitoring import queries as monitoring_queries
from riskloom.monitoring.dashboard import ROC_TABLE, run_dashboard
from riskloom.monitoring.gate import run_daily_monitoring
from riskloom.operators.frames import create_local_df
from riskloom.plans.catch_up import catch_up, count_stored_rows
from riskloom.plans.closed_loop import run_closed_loop
from riskloom.plans.daily import DailyRun
from riskloom.plans.lifecycle import FIRST_TRAINING_DATE, Lifecycle
from riskloom.plans.restatement import restate_financials
from riskloom.plans.weekly import WeeklyRun
from riskloom.schemas import FEEDS, FINANCIALS
from riskloom.session import start_session
from riskloom.sources.csv_feeds import Delivery, read_csv
from riskloom.sources.tables import read_table

Arguments = argparse.Namespace


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries that only require an input table directory, keyed by name."""
    return {
        name: query
        for module in (lake_queries, model_queries, monitoring_queries)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_feed_source(given: Arguments) -> Delivery:
    return Delivery(given.feeds, dict(given.feed_file), given.single_line)


def _build_lake(spark: SparkSession, given: Arguments) -> Lake:
    return Lake(spark, given.lake, given.as_of)


def _build_weekly_run(spark: SparkSession, given: Arguments) -> WeeklyRun:
    return WeeklyRun(
        spark,
        _build_feed_source(given),
        given.lake,
        given.as_of,
        effort=Effort(given.fit_tasks, given.fit_rows),
    )


def _weekly(spark: SparkSession, given: Arguments) -> DataFrame:
    """Refresh bronze, silver and gold from the CSV feeds and store the best of three models."""
    weekly_run = _build_weekly_run(spark, given)
    weekly_run.run()
    return weekly_run.summary()


def _closed_loop(spark: SparkSession, given: Arguments) -> DataFrame:
    """Refresh the lake, score, monitor and report, then retrain if the monitoring gate is triggered."""
    return run_closed_loop(
        _build_weekly_run(spark, given), given.train_from, [given.as_of]
    )


def _catch_up(spark: SparkSession, given: Arguments) -> DataFrame:
    """Backfill missing first-of-month snapshots and the feature and label stores."""
    lake = _build_lake(spark, given)
    catch_up(lake, _build_feed_source(given), given.first, given.last)
    return count_stored_rows(lake, given.first, given.last)


def _monthly(spark: SparkSession, given: Arguments) -> DataFrame:
    """Run the monthly schedule: stores, training, scoring, monitoring and actions."""
    settings = TrainingConfig.load(given.training_config), Thresholds.load(
        given.thresholds
    )
    lifecycle = Lifecycle(
        _build_lake(spark, given),
        _build_feed_source(given),
        *settings,
        given.train_from,
    )
    lifecycle.run(given.first, given.last)
    return lifecycle.report(given.first, given.last)


def _restate(spark: SparkSession, given: Arguments) -> DataFrame:
    """Overwrite the dates covered by a corrected financials feed and rebuild dependent feature snapshots."""
    rebuilt_dates = restate_financials(
        _build_lake(spark, given),
        read_csv(spark, _build_feed_source(given), FINANCIALS.name),
    )
    return create_local_df(
        spark,
        [(snapshot_date,) for snapshot_date in rebuilt_dates],
        "rebuilt_snapshot date",
    )


def _inspect(spark: SparkSession, given: Arguments) -> DataFrame:
    """List the tables and snapshots of a layer, with row counts, schemas and missing columns."""
    return describe_layer(
        _build_lake(spark, given),
        given.layer,
        {table: columns for table, *columns in given.expect},
    )


def _validation_report(spark: SparkSession, given: Arguments) -> DataFrame:
    """Show the validation classification report and confusion matrix stored with a monthly model."""
    return read_validation_report(
        ModelRegistry(spark, given.models), given.model, given.version
    )


def _daily(spark: SparkSession, given: Arguments) -> DataFrame:
    """Score the feature table, then run monitoring, the dashboard and the retraining gate on the published scores."""
    daily_run = DailyRun(
        spark,
        given.tables,
        given.models,
        given.output,
        given.report,
        given.as_of,
        given.live_since,
    )
    daily_run.run()
    return daily_run.figures()


def _score(spark: SparkSession, given: Arguments) -> DataFrame:
    """Score the feature table with the best model saved by training, or with the latest linear model."""
    return run_daily_inference(
        spark, given.tables, given.models, given.output, given.as_of
    ).predictions


def _monitor(spark: SparkSession, given: Arguments) -> DataFrame:
    """Record performance and drift, and decide which models to retrain."""
    return run_daily_monitoring(
        spark, given.tables, given.output, given.live_since, label_dir=given.labels
    )


def _dashboard(spark: SparkSession, given: Arguments) -> DataFrame:
    """Write the performance dashboard tables."""
    return run_dashboard(spark, given.tables, given.output, given.labels)[ROC_TABLE]


def _deploy(spark: SparkSession, given: Arguments) -> DataFrame:
    """Publish scores from the latest version of each linear model and record the deployment."""
    manager = DeploymentManager(
        spark, given.output, load_linear_versions(spark, given.models)
    )
    manager.deploy_newest(read_table(spark, given.tables, FEATURE_TABLE))
    return manager.audit_log()


def _roll_back(spark: SparkSession, given: Arguments) -> DataFrame:
    """Revert a deployed linear model to its previous version, rescore recent loans, and record the rollback."""
    manager = DeploymentManager(
        spark, given.output, load_linear_versions(spark, given.models)
    )
    manager.roll_back(
        read_table(spark, given.tables, FEATURE_TABLE),
        given.model,
        given.since,
        given.reason,
    )
    return manager.audit_log()


def _query(spark: SparkSession, given: Arguments) -> DataFrame:
    """Run a named query against a directory of input tables."""
    return get_query_registry()[given.name](spark, given.tables)


_FEED_OPTIONS = ["--feeds", "--feed-file", "--single-line", "--lake", "--as-of"]
_SCORING_OPTIONS = ["--tables", "--models", "--output"]
_COMMANDS = {
    "weekly": (_weekly, [*_FEED_OPTIONS, "--fit-tasks", "--fit-rows"]),
    "closed-loop": (
        _closed_loop,
        [*_FEED_OPTIONS, "--train-from", "--fit-tasks", "--fit-rows"],
    ),
    "catch-up": (_catch_up, [*_FEED_OPTIONS, "--first", "--last"]),
    "monthly": (
        _monthly,
        [
            *_FEED_OPTIONS,
            "--first",
            "--last",
            "--train-from",
            "--training-config",
            "--thresholds",
        ],
    ),
    "restate": (_restate, _FEED_OPTIONS),
    "inspect": (_inspect, ["--lake", "--as-of", "--layer", "--expect"]),
    "validation-report": (_validation_report, ["--models", "--model", "--version"]),
    "daily": (_daily, [*_SCORING_OPTIONS, "--report", "--as-of", "--live-since"]),
    "score": (_score, [*_SCORING_OPTIONS, "--as-of"]),
    "monitor": (_monitor, ["--tables", "--labels", "--output", "--live-since"]),
    "dashboard": (_dashboard, ["--tables", "--labels", "--output"]),
    "deploy": (_deploy, _SCORING_OPTIONS),
    "roll-back": (_roll_back, [*_SCORING_OPTIONS, "--model", "--since", "--reason"]),
    "query": (_query, ["name", "--tables"]),
}


def _build_parser() -> argparse.ArgumentParser:
    dir_kwargs = {"required": True, "metavar": "FOLDER"}
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    pair_kwargs = {"nargs": 2, "action": "append", "default": []}
    options = {
        "name": {
            "choices": sorted(get_query_registry()),
            "metavar": "NAME",
            "help": "one of the queries below",
        },
        "--feeds": {**dir_kwargs, "help": "holds <feed>.csv for each feed"},
        "--feed-file": {
            **pair_kwargs,
            "metavar": ("FEED", "PATH"),
            "help": "read a feed from this path instead",
        },
        "--single-line": {
            "nargs": "+",
            "default": [],
            "choices": [feed.name for feed in FEEDS],
            "metavar": "FEED",
            "help": "feeds without line breaks inside values; their files can be split",
        },
        "--lake": {
            **dir_kwargs,
            "help": "root of the tables, models and progress records that the run keeps",
        },
        "--tables": {
            **dir_kwargs,
            "help": "holds <table>.parquet for each input table",
        },
        "--models": {
            **dir_kwargs,
            "help": "a model registry, or holds model_versions.parquet and model_weights.parquet",
        },
        "--labels": {
            "metavar": "FOLDER",
            "help": "holds labelled_loans.parquet, if --tables does not",
        },
        "--report": {**dir_kwargs, "help": "where the dashboard's tables are replaced"},
        "--layer": {
            "required": True,
            "choices": ["bronze", "silver", "quarantine", "gold"],
        },
        "--expect": {
            **pair_kwargs,
            "nargs": "+",
            "metavar": ("TABLE", "COLUMN"),
            "help": "columns that a table should have",
        },
        "--model": {"required": True, "metavar": "ID"},
        "--version": {"type": int, "help": "default: the newest"},
        "--since": {**date_kwargs, "required": True, "help": "first day to rescore"},
        "--reason": {"required": True, "help": "goes into the audit log"},
        "--fit-tasks": {
            "type": int,
            "metavar": "N",
            "help": "tasks to train in (default: by the number of rows)",
        },
        "--fit-rows": {
            "type": int,
            "metavar": "N",
            "help": "fit on a sample of about this many loans (default: all)",
        },
        "--output": {**dir_kwargs, "help": "where the job replaces its tables"},
        "--first": {**date_kwargs, "required": True, "help": "first monthly run date"},
        "--last": {**date_kwargs, "required": True, "help": "last monthly run date"},
        "--as-of": {
            **date_kwargs,
            "required": True,
            "help": "day of the extract; later dates are invalid",
        },
        "--train-from": {
            **date_kwargs,
            "default": FIRST_TRAINING_DATE,
            "help": "first training (default: %(default)s)",
        },
        "--live-since": {
            **date_kwargs,
            "default": LIVE_SINCE,
            "help": "end of the drift baseline (default: %(default)s)",
        },
        "--training-config": {
            "metavar": "FILE",
            "help": "JSON with training windows and model settings",
        },
        "--thresholds": {
            "metavar": "FILE",
            "help": "JSON with the limits for each metric",
        },
        "--save": {
            "metavar": "PATH",
            "help": "write the result to this new Parquet folder, not the screen",
        },
        "--set": {
            **pair_kwargs,
            "metavar": ("KEY", "VALUE"),
            "help": "a Spark setting; overrides the recommended ones",
        },
    }
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Loan-default analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag in (*flags, "--save", "--set"):
            subparser.add_argument(flag, **options[flag])
    query_descriptions = (
        f"{name}\n    {query.__doc__}"
        for name, query in sorted(get_query_registry().items())
    )
    subparsers.choices["query"].epilog = "\n".join(query_descriptions)
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        result_df = args.job(spark or start_session(settings=dict(args.set)), args)
    except (MissingInputError, FutureRunError) as exc:
        raise SystemExit(f"riskloom: {exc}") from exc
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(50, truncate=False)
