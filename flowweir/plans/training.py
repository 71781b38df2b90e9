"""Data preparation, training and run tracking for the logistic regression intrusion classifier."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowweir.errors import InsufficientSamplesError
from flowweir.functions.flows import in_split
from flowweir.ml import metrics
from flowweir.ml.linear_model import LinearModel
from flowweir.ml.logistic import fit_balanced
from flowweir.ml.run_log import Run, RunLog, now
from flowweir.ml.samples import (
    class_weight,
    select_labelled_samples,
    compute_sample_statistics,
    require_both_labels,
    with_flow_ids,
)
from flowweir.operators.cleaning import fill_missing, sanitize_features
from flowweir.operators.splitting import StratifiedSampler
from flowweir.plans.retry import Retry
from flowweir.schema import (
    ATTACK,
    BIGINT,
    DOUBLE,
    FLOW_RECORDS,
    MODEL_FEATURES,
    NORMAL,
    columns,
    types_of,
)
from flowweir.sources.lake import read_parquet_folder
from flowweir.sources.tables import create_small_dataframe

EXPERIMENT = "attack-detection"
TRAINING_RETRY = Retry(retries=1)

SLICE_LAYOUT = columns(
    **types_of(
        FLOW_RECORDS, "flow_id", *MODEL_FEATURES, "label", "dataset_split", "attack_cat"
    )
)
SAMPLE_COUNTS = (
    "total_samples",
    "attack_samples",
    "normal_samples",
    "train_samples",
    "val_samples",
)
RUN_METRICS = ("train_accuracy", *(f"val_{name}" for name in metrics.RATES))
RUN_REPORT = columns(
    **dict.fromkeys([*SAMPLE_COUNTS, *metrics.OUTCOMES], BIGINT),
    **dict.fromkeys(RUN_METRICS, DOUBLE),
)


@dataclass(frozen=True)
class TrainingResult:
    """A saved classifier, its scored fit and validation subsets, and the sample count per label."""

    model: LinearModel
    scored: DataFrame
    label_counts: Mapping[int, int]


def require_train_rows(flows: DataFrame) -> None:
    """Raise ``InsufficientSamplesError`` if the train split is empty. The scan stops at the first matching row."""
    if flows.filter(in_split("train")).isEmpty():
        raise InsufficientSamplesError("there are no train rows; load the flows first")


def read_training_slice(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read only the lake's train partition as model input, replacing null, NaN and infinite values."""
    flows = read_parquet_folder(spark, lake_path, SLICE_LAYOUT, dataset_split="train")
    require_train_rows(flows)
    return fill_missing(sanitize_features(flows.select(*SLICE_LAYOUT.names)))


def scale_features(flows: DataFrame, scaling_path: str) -> DataFrame:
    """Standardise labelled train and test flows using train statistics only, and save the scaling parameters.

    Train rows also get a balanced ``class_weight``.
    """
    train, test = (
        select_labelled_samples(flows, "flow_id", "dataset_split", split=split)
        for split in ("train", "test")
    )
    scaling, label_counts = compute_sample_statistics(train)
    scaling.save(flows.sparkSession, scaling_path)
    weighted_train = train.withColumn("class_weight", class_weight(label_counts))
    return scaling.apply(weighted_train.unionByName(test, allowMissingColumns=True))


def train_classifier(
    spark: SparkSession, flow_table: str, model_path: str
) -> TrainingResult:
    """Fit the classifier on 80% of a table's train split, save it, and score the whole split with the saved model.

    The 20% validation holdout is deterministic for a given set of flows, regardless of how they were loaded.
    """
    samples = select_labelled_samples(
        with_flow_ids(spark.table(flow_table).filter(in_split("train"))), "flow_id"
    )
    sampler = StratifiedSampler(samples, "flow_id")
    require_both_labels(sampler.label_counts, at_least=2)
    split_df = sampler.stratified_split()
    fitted_model, _ = fit_balanced(split_df.filter(F.col("subset") == "fit"))
    fitted_model.save(spark, model_path)
    model = LinearModel.load(spark, model_path)
    return TrainingResult(
        model, model.score(split_df, "flow_id", "label", "subset"), sampler.label_counts
    )


def refit_classifier(flows: DataFrame, model_path: str) -> LinearModel:
    """Fit the classifier on the full train split, with no validation holdout, and save it."""
    model, _ = fit_balanced(select_labelled_samples(flows, split="train"))
    model.save(flows.sparkSession, model_path)
    return model


def measure_training(training: TrainingResult) -> dict[str, float]:
    """Return the sample counts, validation confusion matrix and metrics, keyed by ``RUN_REPORT`` column name."""
    metrics_df = metrics.evaluate(
        training.scored.withColumnRenamed("probability", "score"), ["subset"]
    )
    metrics_by_subset = {row.subset: row for row in metrics_df.collect()}
    train_metrics = metrics_by_subset["fit"]
    val_metrics = metrics_by_subset["validation"]
    return {
        "total_samples": sum(training.label_counts.values()),
        "attack_samples": training.label_counts[ATTACK],
        "normal_samples": training.label_counts[NORMAL],
        "train_samples": train_metrics.positives + train_metrics.negatives,
        "val_samples": val_metrics.positives + val_metrics.negatives,
        **{name: val_metrics[name] for name in metrics.OUTCOMES},
        "train_accuracy": train_metrics.accuracy,
        **{f"val_{name}": val_metrics[name] for name in metrics.RATES},
    }


def run_tracked_training(
    spark: SparkSession,
    flow_table: str,
    model_path: str,
    run_log: RunLog,
    retry: Retry = TRAINING_RETRY,
) -> DataFrame:
    """Validate the input, train and save the classifier, log the run, and return its ID and metrics as one row.

    The run is logged last, so a run that fails partway is never recorded as finished.
    """
    started_at = now()
    retry.run(require_train_rows, spark.table(flow_table))
    training = retry.run(train_classifier, spark, flow_table, model_path)
    summary = retry.run(measure_training, training)
    params = {
        "model_type": "LogisticRegression",
        "features": ",".join(MODEL_FEATURES),
        "dataset_source": flow_table,
        "train_test_split": "dataset_split=train",
        **{name: summary[name] for name in SAMPLE_COUNTS},
    }
    run = Run(
        EXPERIMENT,
        "weighted_logistic",
        started_at,
        params,
        {name: summary[name] for name in RUN_METRICS},
    )
    retry.run(run_log.append, run)
    return create_small_dataframe(spark, [summary], RUN_REPORT).select(
        F.lit(run.run_id).alias("run_id"), "*"
    )
