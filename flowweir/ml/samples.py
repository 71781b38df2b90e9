"""Training sample preparation and pre-fit statistics: class balance, means and standard deviations."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowweir.errors import InsufficientSamplesError
from flowweir.functions.flows import in_split, is_labelled
from flowweir.operators.cleaning import sanitize_features
from flowweir.operators.ordered import running_totals
from flowweir.schema import (
    ATTACK,
    DOUBLE,
    FLOW_RECORDS,
    LABELS,
    MODEL_FEATURES,
    NORMAL,
    STRING,
    columns,
)
from flowweir.sources.lake import overwrite_folder, read_parquet_folder
from flowweir.sources.storage import checkpoint, checkpoint_table
from flowweir.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

SCALING_SCHEMA = columns(feature=STRING, center=DOUBLE, spread=DOUBLE)


def with_flow_ids(flows: DataFrame) -> DataFrame:
    """Ensure every flow has a ``flow_id`` that is stable across reloads, so splits can be derived from it.

    Flows from CSV files have no ID. They get a hash of their fields and their index among identical flows.
    """
    missing_id_df = flows.filter(F.col("flow_id").isNull())
    if missing_id_df.isEmpty():
        return flows
    row_hash = F.xxhash64(
        *(name for name in FLOW_RECORDS.names if name in flows.columns)
    )
    hashed_df = missing_id_df.withColumns(
        {
            "content": row_hash,
            "row": F.monotonically_increasing_id(),
            "equals": F.lit(1),
        }
    )
    indexed_df = running_totals(hashed_df, ["content"], ["row"], sums=["equals"])
    with_id_df = indexed_df.withColumn(
        "flow_id", F.xxhash64("content", "equals_before")
    ).select(*flows.columns)
    return flows.filter(F.col("flow_id").isNotNull()).union(
        checkpoint_table(with_id_df)
    )


def select_labelled_samples(
    flows: DataFrame,
    *extra_cols: str,
    split: str | None = None,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Select ``extra_cols``, the label and sanitised features of flows labelled 0 or 1, optionally from one split."""
    split_df = flows if split is None else flows.filter(in_split(split))
    return sanitize_features(
        split_df.filter(is_labelled()).select(*extra_cols, "label", *features), features
    )


def assemble_features(
    samples: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Assemble finite feature columns, in the given order, into the ``features`` vector that MLlib expects."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        samples
    )


def sort_and_checkpoint(samples: DataFrame, sort_key: str) -> DataFrame:
    """Sort within partitions and checkpoint. MLlib samples by row position, so a seed alone is not reproducible."""
    return checkpoint(samples.sortWithinPartitions(sort_key))


def compute_second_moments(
    samples: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> np.ndarray:
    """Compute the mean product of each feature pair. For standardised features, this is the correlation matrix."""
    lower_indices = np.tril_indices(len(features))
    product_exprs = (
        f"sum({features[i]} * {features[j]}) / count(*)" for i, j in zip(*lower_indices)
    )
    matrix = np.zeros((len(features), len(features)))
    matrix[lower_indices] = samples.selectExpr(*product_exprs).first()
    return matrix + np.tril(matrix, -1).T


def count_labels(samples: DataFrame) -> dict[int, int]:
    """Return the sample count for each label present, and log the class balance."""
    return _parse_label_counts(samples.agg(*_label_count_exprs()).first())


def compute_sample_statistics(samples: DataFrame) -> tuple["Scaling", dict[int, int]]:
    """Compute the results of ``Scaling.fit`` and ``count_labels`` in a single pass."""
    stats = samples.agg(*_moment_exprs(MODEL_FEATURES), *_label_count_exprs()).first()
    return _parse_scaling(stats, MODEL_FEATURES), _parse_label_counts(stats)


def require_both_labels(label_counts: Mapping[int, int], at_least: int = 1) -> None:
    """Raise ``InsufficientSamplesError`` if either label has fewer than ``at_least`` samples."""
    if any(label_counts.get(label, 0) < at_least for label in LABELS):
        raise InsufficientSamplesError(
            f"each label needs {at_least} or more samples, but the counts are {label_counts}"
        )


def balanced_weights(label_counts: Mapping[int, int]) -> dict[int, float]:
    """Compute class weights that give each label equal total weight and sum to the sample count over all rows."""
    total = sum(label_counts.values())
    return {
        label: total / (len(label_counts) * count)
        for label, count in label_counts.items()
    }


def class_weight(label_counts: Mapping[int, int], label_col: str = "label") -> Column:
    """Return each row's balanced class weight, or null if its label is not in ``label_counts``."""
    weights = balanced_weights(label_counts)
    weight_exprs = [
        F.when(F.col(label_col) == label, weight) for label, weight in weights.items()
    ]
    return F.coalesce(*weight_exprs, F.lit(None).cast("double"))


@dataclass(frozen=True)
class Scaling:
    """Per-feature standardisation parameters, applied as ``(value - center) / spread``."""

    centers: Mapping[str, float]
    spreads: Mapping[str, float]

    @classmethod
    def unscaled(cls, features: Sequence[str]) -> "Scaling":
        """Return the identity scaling."""
        return cls(dict.fromkeys(features, 0.0), dict.fromkeys(features, 1.0))

    @classmethod
    def fit(
        cls, samples: DataFrame, features: Sequence[str] = MODEL_FEATURES
    ) -> "Scaling":
        """Compute means and population standard deviations in one pass. Constant features get a spread of 1."""
        return _parse_scaling(samples.agg(*_moment_exprs(features)).first(), features)

    @classmethod
    def fit_each(
        cls,
        samples: DataFrame,
        group_col: str,
        features: Sequence[str] = MODEL_FEATURES,
    ) -> dict[int, "Scaling"]:
        """Fit one scaling per group in a single pass. Intended for low-cardinality groups such as folds."""
        group_stats = samples.groupBy(group_col).agg(*_moment_exprs(features)).collect()
        return {row[group_col]: _parse_scaling(row, features) for row in group_stats}

    def apply(self, samples: DataFrame) -> DataFrame:
        """Replace the feature columns with their standardised values."""
        return samples.withColumns(
            {
                name: (F.col(name) - center) / self.spreads[name]
                for name, center in self.centers.items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Overwrite ``path`` with the scaling parameters and return the written rows."""
        records = (
            {"feature": name, "center": center, "spread": self.spreads[name]}
            for name, center in self.centers.items()
        )
        return overwrite_folder(
            create_small_dataframe(spark, records, SCALING_SCHEMA), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaling":
        """Load scaling parameters from ``path``."""
        rows = read_parquet_folder(spark, path, SCALING_SCHEMA).collect()
        return cls(
            {row.feature: row.center for row in rows},
            {row.feature: row.spread for row in rows},
        )


def _label_count_exprs() -> list[Column]:
    return [
        F.count_if(F.col("label") == label).alias(f"label_{label}") for label in LABELS
    ]


def _parse_label_counts(row: Row) -> dict[int, int]:
    log.info(
        "class balance: %d normal, %d attack",
        row[f"label_{NORMAL}"],
        row[f"label_{ATTACK}"],
    )
    return {label: row[f"label_{label}"] for label in LABELS if row[f"label_{label}"]}


def _moment_exprs(features: Sequence[str]) -> list[Column]:
    # Rounding error can give a constant feature a tiny standard deviation, so detect constants by min and max.
    sql_template = (
        "if(min({0}) < max({0}), array(avg({0}), stddev_pop({0})), array(min({0}), 1D))"
    )
    return [F.expr(sql_template.format(name)).alias(name) for name in features]


def _parse_scaling(row: Row, features: Sequence[str]) -> Scaling:
    if any(row[name][0] is None for name in features):
        raise InsufficientSamplesError("there are no samples to measure")
    return Scaling(
        {name: row[name][0] for name in features},
        {name: row[name][1] or 1.0 for name in features},
    )
