"""Deploy and roll back linear models, tracking active versions and published scores."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import MissingInputError
from riskloom.models.linear import LinearModel, score_linear
from riskloom.models.predictions import COLUMNS, KEY, PredictionStore
from riskloom.operators.frames import create_local_df
from riskloom.operators.joins import splittable_join
from riskloom.sources import files
from riskloom.sources.scratch import temporary_tables

DEPLOYMENT, ROLLBACK = "deployment", "rollback"

_AUDIT_SCHEMA = "event string, model_id string, from_version bigint, to_version bigint, reason string, at string"


class DeploymentManager:
    """Manage published scores and an audit log under ``base_path``. ``versions`` must be in training order.

    The log is the source of truth for active versions. Events are appended after scores are published, so a run
    interrupted between the two can be retried. Versions are immutable and remain loadable after a rollback.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, versions: Sequence[LinearModel]
    ):
        self.spark, self.versions = spark, versions
        self._store = PredictionStore(
            spark, files.join(base_path, "predictions"), monthly=True
        )
        self._log = files.join(base_path, "audit")

    def deploy_newest(self, loans: DataFrame, reason: str = "newest version") -> None:
        """Score all ``loans`` with each model's latest version, skipping previously deployed versions."""
        deployed_ids = {event["to_version"] for event in self._events()}
        latest_models = {model.model_id: model for model in self.versions}.values()
        if pending := [
            model for model in latest_models if model.version_id not in deployed_ids
        ]:
            self._store.table.replace(
                _score_loans(loans, pending).withColumn(
                    "replaced_proba", F.lit(None).cast("double")
                )
            )
        for model in pending:
            self._record(DEPLOYMENT, model, reason)

    def fallback(self, model_id: str) -> LinearModel | None:
        """Return the version preceding the most recently deployed one, if any."""
        versions = [model for model in self.versions if model.model_id == model_id]
        deployed_ids = [
            event["to_version"]
            for event in self._events(model_id)
            if event["event"] == DEPLOYMENT
        ]
        return next(
            (
                older
                for older, newer in zip(versions, versions[1:])
                if [newer.version_id] == deployed_ids[-1:]
            ),
            None,
        )

    def roll_back(
        self, loans: DataFrame, model_id: str, since: date, reason: str
    ) -> None:
        """Activate the :meth:`fallback` version and rescore loans dated ``since`` or later. Idempotent."""
        fallback_model = self.fallback(model_id)
        if fallback_model is None:
            raise MissingInputError(
                f"{model_id} has no deployed version with an older one to go back to"
            )
        if self._events(model_id)[-1]["event"] == ROLLBACK:
            return
        rescored_df = _score_loans(
            loans.filter(F.col("prediction_date") >= since), [fallback_model]
        )
        if not rescored_df.filter(
            "(prediction_proba BETWEEN 0 AND 1) IS NOT TRUE"
        ).isEmpty():
            raise ValueError(
                f"version {fallback_model.version_id} of {model_id} does not give usable scores"
            )

        update_cols = [name for name in COLUMNS if name not in KEY]
        existing_df = self._store.read(since=since.replace(day=1)).filter(
            F.col("model_id") == model_id
        )
        joined_df = splittable_join(
            existing_df,
            rescored_df.select(*KEY, F.struct(*update_cols).alias("new")),
            KEY,
            "left",
        )
        updates = {name: F.coalesce(f"new.{name}", name) for name in update_cols}
        updates["replaced_proba"] = F.expr(
            "if(new.version_id != version_id, prediction_proba, replaced_proba)"
        )
        with temporary_tables(self.spark) as materialize:
            self._store.table.replace(
                materialize(joined_df.withColumns(updates).drop("new"))
            )
        self._record(ROLLBACK, fallback_model, reason)

    def published(self) -> DataFrame:
        """Return the published scores, each with any score it replaced and its model's ``active_version_id``."""
        active_versions = {
            event["model_id"]: event["to_version"] for event in self._events()
        }
        active_df = create_local_df(
            self.spark,
            active_versions.items(),
            "model_id string, active_version_id bigint",
        )
        return self._store.read().join(active_df, "model_id")

    def audit_log(self) -> DataFrame:
        events = create_local_df(
            self.spark,
            (tuple(event.values()) for event in self._events()),
            _AUDIT_SCHEMA,
        )
        return events.withColumn("at", F.to_timestamp("at"))

    def _events(self, model_id: str | None = None) -> list[dict]:
        return [
            event
            for event in files.read_journal(self.spark, self._log)
            if model_id in (None, event["model_id"])
        ]

    def _record(self, event: str, model: LinearModel, reason: str) -> None:
        history = self._events(model.model_id)
        entry = {
            "event": event,
            "model_id": model.model_id,
            "from_version": history[-1]["to_version"] if history else None,
            "to_version": model.version_id,
            "reason": reason,
            "at": datetime.now(UTC).isoformat(),
        }
        files.append_journal(self.spark, self._log, entry)


def _score_loans(loans: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    inference_df = loans.withColumns(
        {"inference_date": F.col("prediction_date"), "inference_timestamp": F.now()}
    )
    return score_linear(inference_df, models).select(*COLUMNS)
