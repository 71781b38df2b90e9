"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flowweir.errors import InputRefused
from flowweir.ml.registry import ModelRegistry, load_current_model
from flowweir.ml.run_log import RunLog
from flowweir.ml.samples import with_flow_ids
from flowweir.plans import (
    anomalies,
    baseline,
    corrections,
    curation,
    gate,
    loading,
    scoring,
    training,
    trees,
    tuning,
)
from flowweir.plans.incremental import DailyWarehouse
from flowweir.plans.retry import Retry
from flowweir.queries.catalog import all_queries
from flowweir.session import build_session
from flowweir.sources.delivery import read_delivery, read_delivery_folder
from flowweir.sources.jdbc import JdbcWarehouse
from flowweir.sources.storage import require_safe_to_overwrite
from flowweir.sources.tables import read_flows, read_table, stream_table
from flowweir.sources.warehouse import register_existing_tables, replace_table
from flowweir.streaming.alerts import FloodAlerts, ScoreAlerts
from flowweir.streaming.curation import LakeCurator
from flowweir.streaming.episodes import AttackEpisodes
from flowweir.streaming.monitors import AttackMonitor, LiveSummary
from flowweir.streaming.outcomes import DetectorOutcomes
from flowweir.streaming.retraining import SelfRetrainingScorer

log = logging.getLogger(__name__)

EXIT_INVALID_INPUT = 3
# Credentials come from the environment, which keeps them out of the command line and process listings.
JDBC_ENV_VARS = {"user": "FLOWWEIR_JDBC_USER", "password": "FLOWWEIR_JDBC_PASSWORD"}


def curate(
    spark: SparkSession, train_path: str, test_path: str, lake_path: str
) -> None:
    """Build the curated data lake from train and test CSV files."""
    curation.curate_files(spark, train_path, test_path, lake_path)


def load_warehouse(
    spark: SparkSession, lake_path: str, flow_table: str, summary_table: str
) -> DataFrame:
    """Reload the flow table from the lake and rebuild the attack summary."""
    loading.load_flow_table(spark, lake_path, flow_table)
    return loading.rebuild_summary(spark, flow_table, summary_table)


def daily(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    lake_path: str,
    flow_table: str,
    summary_table: str,
    retry_delay: float = Retry.delay,
) -> DataFrame:
    """Run the daily pipeline from CSV files to the attack summary, with validation and retries."""
    delivery = read_delivery(spark, train_path, test_path)
    retry_policy = replace(curation.DAILY_RETRY, delay=retry_delay)
    return curation.run_daily_curation(
        delivery, lake_path, flow_table, summary_table, retry_policy
    )


def archive(spark: SparkSession, data_dir: str, lake_path: str) -> DataFrame:
    """Overwrite a data lake with the collector's raw train and test flows."""
    return loading.archive_records(read_flows(spark, data_dir), lake_path)


def quarantine(
    spark: SparkSession, data_dir: str, output_path: str, quarantine_table: str
) -> DataFrame:
    """Publish the collector's valid flows and quarantine invalid ones with their rejection reasons."""
    return gate.publish_with_quarantine(
        read_flows(spark, data_dir), output_path, quarantine_table
    )


def load_days(
    spark: SparkSession, data_dir: str, namespace: str, before: str
) -> DataFrame:
    """Incrementally load the collector's batches before a cutoff date (YYYY-MM-DD)."""
    warehouse = DailyWarehouse(spark, namespace)
    warehouse.load(read_flows(spark, data_dir), date.fromisoformat(before))
    return warehouse.table("current_summary")


def merge_reviews(spark: SparkSession, data_dir: str, flow_table: str) -> DataFrame:
    """Merge the analysts' corrections and withdrawals into the warehouse flow table."""
    return corrections.merge_reviews(
        read_table(spark, data_dir, "label_reviews"), flow_table
    )


def build_features(
    spark: SparkSession, raw_folder: str, feature_path: str
) -> DataFrame:
    """Build the numeric feature dataset from a directory of CSV files."""
    return baseline.build_features_from_folder(spark, raw_folder, feature_path)


def baseline_chain(
    spark: SparkSession,
    raw_folder: str,
    feature_path: str,
    feature_table: str,
    runs: str,
) -> DataFrame:
    """Run the baseline pipeline on a directory of CSV files and log the holdout ROC AUC."""
    delivery = read_delivery_folder(spark, raw_folder)
    return baseline.run_baseline_chain(
        delivery, feature_path, feature_table, RunLog(spark, runs)
    )


def train(
    spark: SparkSession,
    flow_table: str,
    model_path: str,
    runs: str,
    kind: str = "logistic",
    retry_delay: float = Retry.delay,
) -> DataFrame:
    """Train and save a model. Kinds: logistic, tuned, forest, boosted, categories, anomalies."""
    require_safe_to_overwrite(spark, model_path, spark.table(flow_table))
    run_log = RunLog(spark, runs)
    retry_policy = replace(training.TRAINING_RETRY, delay=retry_delay)

    def load_flows() -> DataFrame:
        return with_flow_ids(spark.table(flow_table))

    trainers = {
        "logistic": lambda: training.run_tracked_training(
            spark, flow_table, model_path, run_log, retry_policy
        ),
        "tuned": lambda: tuning.tune_regularization(load_flows(), model_path, run_log),
        "forest": lambda: trees.train_ensemble(
            load_flows(), trees.random_forest(), model_path, run_log
        ),
        "boosted": lambda: trees.train_ensemble(
            load_flows(), trees.boosted_trees(), model_path, run_log
        ),
        "categories": lambda: trees.train_category_classifier(
            load_flows(), model_path, run_log
        ),
        "anomalies": lambda: anomalies.detect_anomalies(load_flows(), model_path),
    }
    return _get_option(trainers, kind)()


def promote(
    spark: SparkSession,
    flow_table: str,
    registry_path: str,
    runs: str,
    first_model: str = "",
) -> DataFrame:
    """Retrain the classifier and promote it if it performs better. Use --first-model to seed an empty registry."""
    registry = ModelRegistry(spark, registry_path)
    if first_model:
        registry.adopt([load_current_model(spark, first_model)])
    return scoring.retrain_and_promote(
        spark.table(flow_table), registry, RunLog(spark, runs)
    )


def score(
    spark: SparkSession, data_dir: str, model_path: str, score_table: str
) -> DataFrame:
    """Score the collector's flows with a registry's current model, or a saved model of any kind."""
    return scoring.score_with_stored_model(
        read_flows(spark, data_dir), model_path, score_table
    )


def stream(
    spark: SparkSession,
    job: str,
    data_dir: str,
    folder: str,
    model: str = "",
    table: str = "",
    interval: str = "",
) -> DataFrame:
    """Run a streaming job: curate, summary, monitor, episodes, floods, outcomes, alerts or retrain.

    The alerts and retrain jobs require a logistic model or a registry. The summary job can update a warehouse table.
    Without a trigger interval, the job stops after processing all available data.
    """
    job_factories = {
        "curate": lambda: LakeCurator(spark, folder),
        "summary": lambda: LiveSummary(spark, folder, table),
        "monitor": lambda: AttackMonitor(spark, folder),
        "episodes": lambda: AttackEpisodes(spark, folder),
        "floods": lambda: FloodAlerts(spark, folder),
        "outcomes": lambda: DetectorOutcomes(spark, folder),
        "alerts": lambda: ScoreAlerts(spark, folder, load_current_model(spark, model)),
        "retrain": lambda: SelfRetrainingScorer(
            spark,
            folder,
            load_current_model(spark, model),
            lambda: read_table(spark, data_dir, "label_reviews"),
        ),
    }
    stream_job = _get_option(job_factories, job)()
    stream_job.start(
        *(stream_table(spark, data_dir, name) for name in stream_job.inputs),
        interval=interval,
    ).awaitTermination()
    return stream_job.result()


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> DataFrame:
    """Run a predefined query on a data directory, optionally writing the result to a new Parquet directory."""
    result_df = _get_option(all_queries(), name)(spark, data_dir)
    if not output:
        return result_df
    result_df.write.parquet(output)
    return spark.read.parquet(output)


def export(
    spark: SparkSession,
    table: str,
    jdbc_url: str,
    target_table: str,
    mode: str = "reload",
) -> None:
    """Export a warehouse table over JDBC. Mode reload preserves the target table's definition; replace does not."""
    database = _create_warehouse(jdbc_url)
    _get_option({"reload": database.reload, "replace": database.replace}, mode)(
        spark.table(table), target_table
    )


def fetch(
    spark: SparkSession, jdbc_url: str, source_table: str, table: str, key: str = "id"
) -> DataFrame:
    """Overwrite a warehouse table from a JDBC table, range-partitioning the read on a numeric key."""
    return replace_table(
        _create_warehouse(jdbc_url).read(spark, source_table, key), table
    )


def sql(spark: SparkSession, statement: str) -> DataFrame:
    """Run a SQL statement against the warehouse tables."""
    return spark.sql(statement)


COMMANDS = (
    curate,
    load_warehouse,
    daily,
    archive,
    quarantine,
    load_days,
    merge_reviews,
    build_features,
    baseline.publish_features,
    baseline_chain,
    train,
    promote,
    score,
    stream,
    query,
    export,
    fetch,
    sql,
)


def _create_warehouse(url: str) -> JdbcWarehouse:
    return JdbcWarehouse(
        url,
        {
            key: os.environ[name]
            for key, name in JDBC_ENV_VARS.items()
            if name in os.environ
        },
    )


def _get_option(options: dict, name: str):
    if name not in options:
        raise InputRefused(f"'{name}' is not one of: {', '.join(options)}")
    return options[name]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subparser per command. Parameters with defaults become options."""
    parser = argparse.ArgumentParser(prog="flowweir", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option, default=parameter.default, type=parameter.annotation
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show the first rows of its result. Return exit code 3 on invalid input."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flowweir").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        register_existing_tables(spark)
        corrections.register_correction_views(spark)
    try:
        result_df = args.pop("command")(spark, **args)
    except InputRefused as exc:
        log.error("refused: %s", exc)
        return EXIT_INVALID_INPUT
    if result_df is not None:
        result_df.show()
    return 0
