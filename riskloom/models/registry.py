"""File-based model registry that stores model versions and tracks which one is in production."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.errors import MissingInputError
from riskloom.models.fitting import FittedModel
from riskloom.operators.frames import create_local_df
from riskloom.schemas import TABLE_SCHEMAS
from riskloom.session import run_concurrently
from riskloom.sources import files
from riskloom.sources.tables import read_table, replace_table

_METADATA_FILE = "metadata.json"


@dataclass(frozen=True)
class ModelVersion:
    spark: SparkSession
    folder: str
    metadata: Mapping[str, object]

    @property
    def version_id(self) -> int:
        return self.metadata["version_id"]

    @property
    def identity(self) -> dict[str, object]:
        """The columns that identify this version's predictions."""
        identifiers = {name: self.metadata[name] for name in ("model_id", "model_type")}
        return {**identifiers, "version_id": F.lit(self.version_id).cast("bigint")}

    def facts(self, schema: str) -> list[Column]:
        """Return metadata values as literal columns with the names and types given in ``schema``."""
        return [
            F.lit(self.metadata[field.name]).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(schema)
        ]

    def load(self) -> FittedModel:
        return FittedModel.load(self.spark, self.folder)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


@dataclass(frozen=True)
class ModelRegistry:
    """Stores immutable versions, numbered from 1 per model, allowing rollback to any of them.

    Metadata is written last as a commit marker. Versions left without it by an interrupted run are ignored.
    """

    spark: SparkSession
    root: str

    def register(
        self,
        model_id: str,
        model: FittedModel,
        metadata: Mapping[str, object],
        tables: Mapping[str, DataFrame] | None = None,
    ) -> ModelVersion:
        """Save a new version with its metadata and any accompanying tables."""
        version_id = max(self._numbers(model_id), default=0) + 1
        folder = self._folder(model_id, version_id)
        write_tasks = [
            partial(replace_table, df, folder, name)
            for name, df in (tables or {}).items()
        ]
        run_concurrently(
            self.spark, [partial(model.save, self.spark, folder), *write_tasks]
        )
        record = {
            "model_id": model_id,
            "version_id": version_id,
            "model_type": model.spec.model_type,
            "training_date": datetime.now(UTC).isoformat(),
            "hyperparameters": json.dumps(model.spec.settings()),
            "intercept": model.intercept,
            "features": model.preprocessor.features,
            **metadata,
        }
        files.write_json(self.spark, files.join(folder, _METADATA_FILE), record)
        return self.version(model_id, version_id)

    def version(self, model_id: str, version_id: int) -> ModelVersion:
        if not self._is_complete(model_id, version_id):
            raise MissingInputError(
                f"{model_id} has no version {version_id} in {self.root}"
            )
        folder = self._folder(model_id, version_id)
        return ModelVersion(
            self.spark,
            folder,
            files.read_json(self.spark, files.join(folder, _METADATA_FILE)),
        )

    def newest(self, model_id: str) -> ModelVersion | None:
        for version_id in sorted(self._numbers(model_id), reverse=True):
            if self._is_complete(model_id, version_id):
                return self.version(model_id, version_id)
        return None

    def versions(self) -> DataFrame:
        """Return all versions as the ``model_versions`` table used by the governance reports."""
        schema = TABLE_SCHEMAS["model_versions"]
        if not any(map(self.newest, files.list_children(self.spark, self.root))):
            return create_local_df(self.spark, [], schema)
        return self.spark.read.json(
            files.join(self.root, "*", "versions", "*", _METADATA_FILE),
            schema,
            multiLine=True,
        )

    def promote(self, model_id: str, version_id: int) -> None:
        """Promote a version to production. To roll back, promote an earlier version."""
        entry = {
            "version_id": self.version(model_id, version_id).version_id,
            "at": datetime.now(UTC),
        }
        files.append_journal(
            self.spark, files.join(self.root, model_id, "promotions"), entry
        )

    def production(self, model_id: str) -> ModelVersion | None:
        promotions = files.read_journal(
            self.spark, files.join(self.root, model_id, "promotions")
        )
        return (
            self.version(model_id, promotions[-1]["version_id"]) if promotions else None
        )

    def _folder(self, model_id: str, version_id: int) -> str:
        return files.join(self.root, model_id, "versions", str(version_id))

    def _numbers(self, model_id: str) -> list[int]:
        return [
            int(name)
            for name in files.list_children(
                self.spark, files.join(self.root, model_id, "versions")
            )
        ]

    def _is_complete(self, model_id: str, version_id: int) -> bool:
        return files.exists(
            self.spark, files.join(self._folder(model_id, version_id), _METADATA_FILE)
        )
