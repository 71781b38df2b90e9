"""Model registry that tracks versions of the intrusion classifier and which one is current."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowweir.errors import MissingInputError
from flowweir.ml.linear_model import MODEL_SCHEMA, LinearModel
from flowweir.schema import BIGINT, BOOLEAN, columns, types_of
from flowweir.sources import storage
from flowweir.sources.lake import read_parquet_folder, get_parquet_columns
from flowweir.sources.tables import create_small_dataframe

VERSION_SCHEMA = columns(version=BIGINT, promoted=BOOLEAN, **types_of(MODEL_SCHEMA))


@dataclass(frozen=True)
class ModelRegistry:
    """An append-only, single-writer table of models. The current model is the latest promoted version.

    A version and its promotion flag are written as one new file and nothing is rewritten, so a failure at any point
    leaves either the old or the new model current.
    """

    spark: SparkSession
    path: str

    def versions(self) -> DataFrame:
        """Return all versions, promoted or not."""
        if not storage.exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], VERSION_SCHEMA)
        return read_parquet_folder(self.spark, self.path, VERSION_SCHEMA)

    def current(self) -> LinearModel:
        """Return the latest promoted model. Raises ``MissingInputError`` if none has been promoted."""
        record = self.versions().filter("promoted").orderBy(F.desc("version")).first()
        if record is None:
            raise MissingInputError(f"no model is current in {self.path}")
        return LinearModel.from_record(record)

    def adopt(self, models: Sequence[LinearModel]) -> None:
        """Seed the registry, if empty, with existing models given newest first. The newest becomes current."""
        if self.versions().isEmpty():
            self._append(models[::-1], first_version=1, promoted=True)

    def add(self, model: LinearModel, promoted: bool) -> LinearModel:
        """Register a model as the next version and return it with its new ``model_id``."""
        last_version, last_id = (
            self.versions().agg(F.max("version"), F.max("model_id")).first()
        )
        registered_model = replace(model, model_id=(last_id or 0) + 1)
        self._append([registered_model], (last_version or 0) + 1, promoted)
        return registered_model

    def _append(
        self, models: Sequence[LinearModel], first_version: int, promoted: bool
    ) -> None:
        records = (
            {"version": version, "promoted": promoted, **model.to_record()}
            for version, model in enumerate(models, first_version)
        )
        create_small_dataframe(self.spark, records, VERSION_SCHEMA).write.parquet(
            self.path, mode="append"
        )


def load_current_model(spark: SparkSession, path: str) -> LinearModel:
    """Load the current model if ``path`` is a registry, otherwise the single model saved there."""
    is_registry = "promoted" in get_parquet_columns(spark, path)
    return (
        ModelRegistry(spark, path).current()
        if is_registry
        else LinearModel.load(spark, path)
    )
