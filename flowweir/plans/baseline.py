"""Baseline pipeline: build numeric features from CSV, publish them to the warehouse, and train an unscaled model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowweir.ml import metrics
from flowweir.ml.logistic import Objective, fit_models
from flowweir.ml.run_log import Run, RunLog, now
from flowweir.ml.samples import (
    Scaling,
    count_labels,
    select_labelled_samples,
    require_both_labels,
)
from flowweir.operators.cleaning import (
    coerce_numeric,
    mark_oversized_labels,
    select_existing_columns,
    with_row_id,
)
from flowweir.operators.splitting import StratifiedSampler
from flowweir.schema import (
    ATTACK,
    BASELINE_FEATURES,
    BIGINT,
    DOUBLE,
    STRING,
    TABLE_FEATURES,
    columns,
)
from flowweir.sources.delivery import Delivery, read_delivery_folder
from flowweir.sources.lake import overwrite_folder, read_parquet_folder
from flowweir.sources.tables import create_small_dataframe
from flowweir.sources.warehouse import replace_table

MODEL_NAME = "logistic_regression"
MAX_ITERATIONS = 200

CHAIN_REPORT = columns(
    model=STRING,
    feature_rows=BIGINT,
    attack_samples=BIGINT,
    fit_samples=BIGINT,
    holdout_samples=BIGINT,
    roc_auc=DOUBLE,
)


@dataclass(frozen=True)
class BaselineResult:
    """Scored samples and metrics from a baseline training run."""

    scored: DataFrame
    attack_samples: int
    fit_samples: int
    holdout_samples: int
    roc_auc: float


def feature_rows(flows: DataFrame) -> DataFrame:
    """Return features as null-filled doubles, plus label, category and ``row_id``. No rows are validated or dropped."""
    df = coerce_numeric(
        select_existing_columns(
            flows, [*TABLE_FEATURES, "label", "attack_cat", "row_id"]
        ),
        TABLE_FEATURES,
    )
    return df if "row_id" in df.columns else with_row_id(df)


def build_features_from_folder(
    spark: SparkSession, raw_folder: str, feature_path: str
) -> DataFrame:
    """Rebuild the feature folder from all CSV files in ``raw_folder`` and return the written rows."""
    return build_features(read_delivery_folder(spark, raw_folder), feature_path)


def build_features(delivery: Delivery, feature_path: str) -> DataFrame:
    """Overwrite the feature folder with one row per CSV line, without a shuffle, and return the written rows."""
    return overwrite_folder(feature_rows(_feature_fields(delivery)), feature_path)


def _feature_fields(delivery: Delivery) -> DataFrame:
    column_types = {
        **dict.fromkeys([*TABLE_FEATURES, "label"], DOUBLE),
        "attack_cat": STRING,
    }
    return delivery.typed_fields(column_types, F.col("line_id").alias("row_id"))


def build_features_from_records(records: DataFrame, feature_path: str) -> DataFrame:
    """Overwrite the feature folder with one row per collector record and return the written rows."""
    return overwrite_folder(feature_rows(records), feature_path)


def publish_features(
    spark: SparkSession, feature_path: str, feature_table: str
) -> DataFrame:
    """Replace the table's schema and data from the feature folder and return the written rows."""
    return replace_table(read_parquet_folder(spark, feature_path), feature_table)


def train_baseline(
    spark: SparkSession, feature_table: str, run_log: RunLog, key: str = "row_id"
) -> BaselineResult:
    """Fit an unscaled, unweighted logistic regression on 70% of a table and log its ROC AUC on the holdout.

    The AUC is logged as 0 if the holdout contains only one class.
    """
    started_at = now()
    features_df = coerce_numeric(mark_oversized_labels(spark.table(feature_table)))
    samples_df = select_labelled_samples(features_df, key, features=BASELINE_FEATURES)
    sampler = StratifiedSampler(samples_df, key)
    require_both_labels(sampler.label_counts)
    split_df = sampler.random_split()
    fit_df = split_df.filter(F.col("subset") == "fit")
    fit_counts = count_labels(fit_df)
    require_both_labels(fit_counts)
    objective = Objective(Scaling.unscaled(BASELINE_FEATURES))
    (model,) = fit_models(fit_df, [objective], BASELINE_FEATURES, MAX_ITERATIONS)

    scored_df = model.score(split_df, key, "label", "subset")
    holdout_df = scored_df.filter(F.col("subset") == "holdout").withColumnRenamed(
        "probability", "score"
    )
    holdout_metrics = metrics.evaluate(holdout_df, ["subset"]).first()
    roc_auc = holdout_metrics.auc or 0.0
    run_log.append(
        Run(
            "baseline",
            MODEL_NAME,
            started_at,
            {"model": MODEL_NAME},
            {"roc_auc": roc_auc},
        )
    )
    holdout_count = holdout_metrics.positives + holdout_metrics.negatives
    return BaselineResult(
        scored_df,
        sampler.label_counts[ATTACK],
        sum(fit_counts.values()),
        holdout_count,
        roc_auc,
    )


def run_baseline_chain(
    delivery: Delivery, feature_path: str, feature_table: str, run_log: RunLog
) -> DataFrame:
    """Build and publish features, train the model, and return one row of metrics. Stops at the first failed stage."""
    spark = delivery.spark
    overwrite_folder(
        feature_rows(mark_oversized_labels(_feature_fields(delivery))), feature_path
    )
    published_df = publish_features(spark, feature_path, feature_table)
    baseline = train_baseline(spark, feature_table, run_log)
    run_metrics = {
        "model": MODEL_NAME,
        "feature_rows": published_df.count(),
        "attack_samples": baseline.attack_samples,
        "fit_samples": baseline.fit_samples,
        "holdout_samples": baseline.holdout_samples,
        "roc_auc": baseline.roc_auc,
    }
    return create_small_dataframe(spark, [run_metrics], CHAIN_REPORT)
