"""Queries over the log of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from flowweir.queries import sql_parts as sql
from flowweir.reports import runs
from flowweir.sources.tables import read_table


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the logged parameters and metrics into one row per run."""
    return runs.compare_runs(
        read_table(spark, data_dir, "training_runs"),
        read_table(spark, data_dir, "run_entries"),
    )


_PARAM = "max(text_value) FILTER (entry_kind = 'param' AND entry_name = '{0}') AS {0}"
_METRIC = "max(number_value) FILTER (entry_kind = 'metric' AND entry_name = '{0}' AND NOT isnan(number_value)) AS {0}"
RUN_COMPARISON_SQL = f"""
SELECT run_id, experiment, run_status, coalesce(model_type, model) AS model_type,
    if(regexp_full_match(total_samples, '[0-9]{{1,18}}'), TRY_CAST(total_samples AS BIGINT), NULL) AS total_samples,
    {", ".join(runs.COMPARED_METRICS)}
FROM training_runs
LEFT JOIN (
    SELECT run_id, {sql.format_each(_PARAM, runs.COMPARED_PARAMS)}, {sql.format_each(_METRIC, runs.COMPARED_METRICS)}
    FROM (SELECT * FROM run_entries QUALIFY row_number() OVER (
        PARTITION BY run_id, entry_kind, entry_name ORDER BY logged_at DESC, entry_id DESC) = 1)
    GROUP BY run_id) USING (run_id)
"""


def best_runs_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three finished runs per experiment by ROC AUC."""
    return runs.best_runs(
        read_table(spark, data_dir, "training_runs"),
        read_table(spark, data_dir, "run_entries"),
    )


BEST_RUNS_PER_EXPERIMENT_SQL = """
SELECT experiment, (row_number() OVER (PARTITION BY experiment ORDER BY auc DESC, started_at, run_id))::INT AS place,
    run_id, auc, count(*) OVER (PARTITION BY experiment) AS ranked_runs
FROM training_runs
JOIN (
    SELECT run_id, number_value AS auc FROM run_entries
    WHERE entry_kind = 'metric' AND entry_name IN ('val_auc', 'roc_auc')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, entry_id DESC) = 1) USING (run_id)
WHERE run_status = 'FINISHED' AND isfinite(auc)
QUALIFY place <= 3
"""
