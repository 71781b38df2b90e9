"""Compare training runs by their logged parameters and metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowweir.functions.numeric import is_finite
from flowweir.operators.ranking import latest_per_key, top_per_group

COMPARED_PARAMS = ("model_type", "model", "total_samples")
COMPARED_METRICS = (
    "train_accuracy",
    "val_accuracy",
    "val_precision",
    "val_recall",
    "val_f1",
    "val_auc",
    "roc_auc",
)
AUC_METRICS = ("val_auc", "roc_auc")


def _is_entry(kind: str, *names: str) -> Column:
    return (F.col("entry_kind") == kind) & F.col("entry_name").isin(*names)


def compare_runs(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per run with the latest logged values of its model, sample count and metrics."""

    def get_latest_value(kind: str, name: str, value_col: str) -> Column:
        return F.max_by(
            value_col, F.when(_is_entry(kind, name), F.struct("logged_at", "entry_id"))
        ).alias(name)

    latest_values = (
        entries.filter(
            _is_entry("param", *COMPARED_PARAMS)
            | _is_entry("metric", *COMPARED_METRICS)
        )
        .groupBy("run_id")
        .agg(
            *(
                get_latest_value("param", name, "text_value")
                for name in COMPARED_PARAMS
            ),
            *(
                get_latest_value("metric", name, "number_value")
                for name in COMPARED_METRICS
            ),
        )
    )
    total_samples = F.col("total_samples")
    return runs.join(latest_values, "run_id", "left").select(
        "run_id",
        "experiment",
        "run_status",
        F.coalesce("model_type", "model").alias("model_type"),
        F.when(
            total_samples.rlike(r"\A[0-9]{1,18}\z"), total_samples.try_cast("bigint")
        ).alias("total_samples"),
        *(F.when(~F.isnan(name), F.col(name)).alias(name) for name in COMPARED_METRICS),
    )


def best_runs(runs: DataFrame, entries: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each experiment's top finished runs by latest logged ROC AUC, breaking ties by earliest start."""
    auc_entries = entries.filter(_is_entry("metric", *AUC_METRICS)).select(
        "run_id", "logged_at", "entry_id", F.col("number_value").alias("auc")
    )
    latest_auc = latest_per_key(
        auc_entries, ["run_id"], ["logged_at", "entry_id"]
    ).filter(is_finite(F.col("auc")))
    eligible_runs = runs.filter(F.col("run_status") == "FINISHED").join(
        latest_auc, "run_id"
    )
    run_counts = eligible_runs.groupBy("experiment").agg(
        F.count("*").alias("ranked_runs")
    )
    top_runs = top_per_group(
        eligible_runs, ["experiment"], top_n, [F.desc("auc"), "started_at", "run_id"]
    )
    return top_runs.join(run_counts, "experiment").select(
        "experiment", "place", "run_id", "auc", "ranked_runs"
    )
