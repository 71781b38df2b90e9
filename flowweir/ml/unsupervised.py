"""Unsupervised models that need no attack examples: behaviour clustering and anomaly detection."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flowweir.functions.numeric import finite_or_zero
from flowweir.ml.samples import (
    Scaling,
    assemble_features,
    sort_and_checkpoint,
    compute_second_moments,
)
from flowweir.operators.ordered import at_percentile, value_distribution
from flowweir.operators.splitting import SEED
from flowweir.schema import DOUBLE, MODEL_FEATURES, STRING, columns
from flowweir.sources.lake import overwrite_folder, read_parquet_folder
from flowweir.sources.tables import create_small_dataframe

DEFAULT_NUM_CLUSTERS = 10
ALERT_PERCENTILE = 95
# Added to each standardised variance, so that nearly collinear features do not dominate the distance.
RIDGE = 0.1

DETECTOR_SCHEMA = columns(
    feature=STRING,
    center=DOUBLE,
    spread=DOUBLE,
    axis=ArrayType(DOUBLE),
    threshold=DOUBLE,
)


def log_transform_features(flows: DataFrame) -> DataFrame:
    """Apply ``ln(1 + x)`` to each model feature, treating null, non-finite and negative values as 0."""
    return flows.withColumns(
        {
            name: F.log1p(F.greatest(finite_or_zero(name), F.lit(0.0)))
            for name in MODEL_FEATURES
        }
    )


def cluster_behaviours(
    flows: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Run k-means on standardised log features and return each flow's ``cluster_id`` and centroid ``distance``."""
    log_df = sort_and_checkpoint(
        log_transform_features(flows).select("flow_id", *MODEL_FEATURES), "flow_id"
    )
    features_df = assemble_features(Scaling.fit(log_df).apply(log_df))
    if features_df.filter(
        " OR ".join(f"{name} != 0" for name in MODEL_FEATURES)
    ).isEmpty():
        # MLlib's k-means fails when all points are identical.
        return log_df.select(
            "flow_id", F.lit(0).alias("cluster_id"), F.lit(0.0).alias("distance")
        )
    clustered_df = (
        KMeans(k=num_clusters, seed=SEED, predictionCol="cluster_id")
        .fit(features_df)
        .transform(features_df)
    )
    # One row per cluster. Recompute the centroids because the fitted ones lag one assignment step behind.
    centroids = clustered_df.groupBy("cluster_id").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in MODEL_FEATURES)
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in MODEL_FEATURES)
    )
    return clustered_df.join(F.broadcast(centroids), "cluster_id").select(
        "flow_id", "cluster_id", distance.alias("distance")
    )


@dataclass(frozen=True)
class AnomalyDetector:
    """Scores a flow by its Mahalanobis distance from normal traffic, on standardised log features.

    ``axes`` is the whitening matrix, which decorrelates normal traffic and scales it to unit variance. The
    distance is therefore the Euclidean norm of a flow's whitened feature vector.
    """

    scaling: Scaling
    axes: Sequence[Sequence[float]]
    threshold: float

    @classmethod
    def fit(
        cls, normal_flows: DataFrame, percentile: int = ALERT_PERCENTILE
    ) -> "AnomalyDetector":
        """Fit on normal traffic in three passes. The threshold is the exact percentile of the training scores."""
        scaling = Scaling.fit(log_transform_features(normal_flows))
        covariance = compute_second_moments(
            _scale_features(normal_flows, scaling)
        ) + RIDGE * np.eye(len(MODEL_FEATURES))
        axes = np.tril(np.linalg.inv(np.linalg.cholesky(covariance))).tolist()
        scores = _with_anomaly_score(normal_flows, scaling, axes).select(
            F.col("anomaly_score").alias("value")
        )
        return cls(
            scaling,
            axes,
            value_distribution(scores, []).agg(at_percentile(percentile)).first()[0],
        )

    def score(self, flows: DataFrame, *extra_cols: str) -> DataFrame:
        """Score flows and return ``extra_cols`` with ``anomaly_score``, ``threshold`` and ``flagged``."""
        return _with_anomaly_score(flows, self.scaling, self.axes).select(
            *extra_cols,
            "anomaly_score",
            F.lit(self.threshold).alias("threshold"),
            (F.col("anomaly_score") > self.threshold).alias("flagged"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite ``path`` with the detector's parameters and threshold."""
        centers = self.scaling.centers
        spreads = self.scaling.spreads
        records = (
            dict(
                feature=name,
                center=centers[name],
                spread=spreads[name],
                axis=axis,
                threshold=self.threshold,
            )
            for name, axis in zip(MODEL_FEATURES, self.axes)
        )
        overwrite_folder(create_small_dataframe(spark, records, DETECTOR_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AnomalyDetector":
        """Load a detector from ``path``."""
        rows_by_feature = {
            row.feature: row
            for row in read_parquet_folder(spark, path, DETECTOR_SCHEMA).collect()
        }
        axes = [rows_by_feature[name].axis for name in MODEL_FEATURES]
        return cls(
            Scaling.load(spark, path),
            axes,
            rows_by_feature[MODEL_FEATURES[0]].threshold,
        )


def _scale_features(flows: DataFrame, scaling: Scaling) -> DataFrame:
    """Standardise log features and compress their tails, so that one zero-filled value does not dominate the score.

    ``asinh`` is strictly increasing and unbounded, so a more extreme value always contributes more.
    """
    return scaling.apply(log_transform_features(flows)).withColumns(
        {name: F.asinh(name) for name in MODEL_FEATURES}
    )


def _with_anomaly_score(
    flows: DataFrame, scaling: Scaling, axes: Sequence[Sequence[float]]
) -> DataFrame:
    projections = (
        " + ".join(
            f"{weight!r}D * {name}"
            for weight, name in zip(axis, MODEL_FEATURES)
            if weight
        )
        for axis in axes
    )
    squared_norm = " + ".join(f"pow({projection}, 2)" for projection in projections)
    return _scale_features(flows, scaling).withColumn(
        "anomaly_score", F.expr(f"sqrt({squared_norm})")
    )
