"""Score text quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed text statistics. Fitting is a single aggregation that returns
two rows, and scoring is a map over the texts with no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowweir.llm.gaussians import Gaussian, from_moment_sums, moment_sums
from flowweir.llm.joins import join_by_size
from flowweir.llm.text_statistics import (
    DIMENSION,
    compute_text_counts,
    text_statistics,
    transform,
)
from flowweir.llm.texts import apply_text_udf
from flowweir.sources.storage import checkpoint_table

DEFAULT_THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of good quality, and the class-conditional distributions of ``bad`` and ``good`` texts."""

    prior_log_odds: float
    bad: Gaussian
    good: Gaussian

    def score(self, text: Column | str) -> Column:
        """Return the probability of good quality, based only on the full text. Null or wordless texts score 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            counts = compute_text_counts(texts)
            features = transform(counts)
            log_odds = (
                self.prior_log_odds
                + self.good.log_density(features)
                - self.bad.log_density(features)
            )
            return pa.array(
                np.exp(-np.logaddexp(0, -log_odds)) * (counts["n_words"] > 0)
            )

        return apply_text_udf(score_batch, "double", text)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, pooling: float = 0.05, ridge: float = 0.5
) -> QualityModel:
    """Fit on all documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Each class's covariance is shrunk toward the pooled covariance with weight ``pooling``, and ``ridge`` is added
    to its diagonal, so it stays invertible with constant features or single-document classes.

    Labels are deduplicated. Null, invalid and conflicting labels are excluded, as are null ids and wordless
    texts. If either class is missing, every text with at least one word scores the smoothed positive rate.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    valid_labels = checkpoint_table(valid_labels.filter(F.col("quality").isin(0, 1)))
    labelled = join_by_size(
        documents.select("doc_id", "text").filter(F.col("text").rlike(r"\S")),
        valid_labels,
        "doc_id",
    )
    vectors = labelled.select(
        "quality", text_statistics("text").features.alias("features")
    )
    class_sums = dict(
        vectors.groupBy("quality").agg(moment_sums("features", DIMENSION)).collect()
    )

    bad_count, good_count = (
        class_sums[quality][0] if quality in class_sums else 0 for quality in (0, 1)
    )
    prior_log_odds = math.log((good_count + 1) / (bad_count + 1))
    if not (bad_count and good_count):
        standard_normal = Gaussian.of(np.zeros(DIMENSION), np.eye(DIMENSION))
        return QualityModel(prior_log_odds, standard_normal, standard_normal)
    class_stats = [from_moment_sums(class_sums[quality]) for quality in (0, 1)]
    pooled_covariance = sum(
        count * covariance for count, _, covariance in class_stats
    ) / (bad_count + good_count)
    regulariser = pooling * pooled_covariance + ridge * np.eye(DIMENSION)
    bad, good = (
        Gaussian.of(mean, (1 - pooling) * covariance + regulariser)
        for _, mean, covariance in class_stats
    )
    return QualityModel(prior_log_odds, bad, good)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add a quality ``score`` for each ``text``, and ``predicted``: 1 if the score is at least ``threshold``, else 0."""
    scored = documents.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, unchanged."""
    return documents.filter(model.score("text") >= threshold)
