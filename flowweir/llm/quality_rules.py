"""Quality filtering with heuristic rules and multivariate outlier detection per language and source.

Each group is modelled by its minimum covariance determinant (MCD) estimate: the mean and covariance of its most
concentrated majority, which is robust to outliers. It is fitted with concentration steps (Rousseeuw and Van
Driessen, 1999) over all documents. Each step is a single partially aggregated pass over all groups, and the
estimates stay in a DataFrame, so neither the size nor the number of groups is limited.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowweir.llm import gaussians
from flowweir.llm.text_statistics import COUNT_COLUMNS, DIMENSION, text_statistics
from flowweir.operators.joins import salted_lookup_join
from flowweir.sources.storage import checkpoint_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Each estimate is under 1 KB, so up to this many can be broadcast or computed in a single task.
FEW_GROUPS = 10_000
# Number of log-scale bins (shells) per doubling of the squared distance.
SHELLS_PER_DOUBLING = 16
# Convergence tolerance: stop when no group's log determinant decreases by more than this.
MIN_IMPROVEMENT = 0.01

ESTIMATE_SCHEMA = "mean array<double>, whitening array<double>, log_determinant double"

Join = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class OutlierRule:
    """Outlier detection settings.

    ``support`` is the fraction of each group used for the fit, and ``coverage`` is the fraction of inliers to keep.
    ``ridge`` is added to each variance, so a feature that is constant for the majority tolerates small deviations.
    A group with fewer than ``min_group`` distinct vectors is too small to fit. It falls back to the parent group
    formed by dropping the last column of ``by``, and so on up to the whole corpus.
    """

    by: Sequence[str] = ("lang", "source")
    support: float = 0.6
    coverage: float = 0.999
    ridge: float = 1.0
    min_group: int = 2 * DIMENSION


def apply_quality_rules(
    documents: DataFrame, rule: OutlierRule = OutlierRule()
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` counts, ``base_failed``, ``kept`` and ``distance`` for each row.

    A text fails the base rules if it has fewer than 10 words or over 20% of its words are in repeated n-grams.
    Failed texts are excluded from fitting. The rest are kept unless their Mahalanobis ``distance`` exceeds the
    threshold implied by ``rule.coverage``.

    Null or empty texts have no words and fail. A null language or source is a valid grouping key. Feature vectors
    are deduplicated within each group so that duplicates cannot bias the fit, but every row is still evaluated.
    If the whole corpus is too small to fit, distances are null and only the base rules apply. Other columns are
    ignored.
    """
    group_key = F.array(*(F.col(name).cast("string") for name in rule.by)).cast(
        "array<string>"
    )
    stats_df = documents.select(
        "doc_id", group_key.alias("place"), text_statistics("text").alias("statistics")
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    stats_df = checkpoint_table(stats_df.select("doc_id", "place", "statistics.*"))
    stats_df = stats_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )

    vectors = checkpoint_table(
        stats_df.filter(~F.col("base_failed")).select("place", "features").distinct()
    )
    estimates, lookup_join = _fit_group_estimates(vectors, rule)
    scored_df = lookup_join(stats_df, estimates).withColumn(
        "distance", F.sqrt(_squared_distance())
    )
    is_outlier = (
        F.col("distance")
        > gaussians.chi_square_quantile(rule.coverage, DIMENSION) ** 0.5
    )
    passes_rules = ~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))
    return scored_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", passes_rules.alias("kept"), "distance"
    )


def _squared_distance() -> Column:
    return gaussians.squared_mahalanobis("features", "mean", "whitening", DIMENSION)


def _fit_group_estimates(
    vectors: DataFrame, rule: OutlierRule
) -> tuple[DataFrame, Join]:
    """Return the MCD estimate for each ``place`` and a function that left-joins on a lookup table's first column.

    ``place`` is the grouping key: a row's values for ``rule.by``. Each prefix of the key identifies a ``group``
    the row rolls up to. The join is broadcast when there are few groups and salted otherwise.
    """
    prefixes = F.explode(
        F.array(*(F.slice("place", 1, depth) for depth in range(len(rule.by) + 1)))
    )
    memberships = checkpoint_table(
        vectors.groupBy("place").count().withColumn("group", prefixes)
    )
    num_partitions = 1 + memberships.count() // FEW_GROUPS

    def lookup_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        join_key = lookup_df.columns[:1]
        return (
            df.join(F.broadcast(lookup_df), join_key, "left")
            if num_partitions == 1
            else salted_lookup_join(df, lookup_df, join_key, "left")
        )

    group_sizes = memberships.groupBy("group").agg(F.sum("count").alias("size"))
    eligible_groups = lookup_join(memberships, group_sizes).filter(
        F.col("size") >= rule.min_group
    )
    key_to_group = checkpoint_table(
        eligible_groups.groupBy("place").agg(
            F.max_by("group", F.size("group")).alias("group")
        )
    )
    groups_to_fit = key_to_group.select(
        "group", F.lit(True).alias("is_needed")
    ).distinct()
    group_vectors = (
        lookup_join(vectors.select(prefixes.alias("group"), "features"), groups_to_fit)
        .filter("is_needed")
        .drop("is_needed")
    )
    estimates = _run_concentration_steps(
        checkpoint_table(group_vectors), rule, lookup_join, num_partitions
    )
    return (
        checkpoint_table(
            lookup_join(key_to_group, estimates).select("place", "mean", "whitening")
        ),
        lookup_join,
    )


def _run_concentration_steps(
    group_vectors: DataFrame, rule: OutlierRule, lookup_join: Join, num_partitions: int
) -> DataFrame:
    """Start from each group's median and identity covariance, then refit on the nearest vectors until convergence."""
    # Features are quantised, so the exact median only needs to store one count per distinct value.
    medians = F.array(
        *(F.median(F.col("features")[index]) for index in range(DIMENSION))
    )
    initial_columns = {
        "whitening": F.lit(np.eye(DIMENSION).ravel().tolist()),
        "log_determinant": F.lit(np.inf),
    }
    estimates = checkpoint_table(
        group_vectors.groupBy("group")
        .agg(medians.alias("mean"))
        .withColumns(initial_columns)
        .coalesce(num_partitions)
    )
    distance_bin = F.floor(SHELLS_PER_DOUBLING * F.log2(1 + _squared_distance())).alias(
        "shell"
    )
    moment_sums = gaussians.moment_sums("features", DIMENSION).alias("sums")
    refit_udf = _make_refit_udf(rule)
    while True:
        binned_df = (
            lookup_join(group_vectors, estimates)
            .groupBy("group", F.col("log_determinant").alias("before"), distance_bin)
            .agg(moment_sums)
        )
        sorted_moments = F.array_sort(
            F.collect_list(F.struct("shell", "sums"))
        ).sums.alias("shells")
        refitted_df = (
            binned_df.groupBy("group", "before")
            .agg(sorted_moments)
            .withColumn("estimate", refit_udf("shells"))
        )
        estimates = checkpoint_table(
            refitted_df.select("group", "before", "estimate.*").coalesce(num_partitions)
        )
        if estimates.filter(
            F.col("log_determinant") < F.col("before") - MIN_IMPROVEMENT
        ).isEmpty():
            return estimates
        # Compare against the best log determinant so far, so that binning error cannot cause endless oscillation.
        estimates = estimates.withColumn(
            "log_determinant", F.least("log_determinant", "before")
        ).drop("before")


def _make_refit_udf(rule: OutlierRule) -> Callable[[str], Column]:
    """Build a UDF that refits a group on its nearest vectors, given per-bin moment sums in ascending distance order."""
    squared_radius = gaussians.chi_square_quantile(rule.support, DIMENSION)
    # Consistency factor that corrects for the lower variance of a truncated normal (Croux and Haesbroeck, 1999).
    consistency_factor = rule.support / gaussians.chi_square_cdf(
        squared_radius, DIMENSION + 2
    )

    def fit_estimate(bin_moments: np.ndarray) -> dict:
        counts = bin_moments[:, 0]
        # The bin at the support cutoff gets a fractional weight, which also handles ties.
        bin_weights = np.clip(
            (rule.support * counts.sum() - (counts.cumsum() - counts)) / counts, 0, 1
        )
        _, mean, covariance = gaussians.from_moment_sums(bin_weights @ bin_moments)
        gaussian = gaussians.Gaussian.of(
            mean, consistency_factor * covariance + rule.ridge * np.eye(DIMENSION)
        )
        return {
            "mean": mean,
            "whitening": gaussian.whitening.ravel(),
            "log_determinant": gaussian.log_determinant,
        }

    @F.arrow_udf(ESTIMATE_SCHEMA)
    def refit(groups: pa.Array) -> pa.Array:
        return pa.array(
            [fit_estimate(np.array(bin_moments.as_py())) for bin_moments in groups]
        )

    return refit
