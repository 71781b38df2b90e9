"""Helpers shared by the queries."""

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowweir.errors import InputRefused
from flowweir.ml.run_log import RunLog
from flowweir.operators.cleaning import deduplicate_flows
from flowweir.schema import MODEL_FEATURES
from flowweir.sources.storage import new_temp_path
from flowweir.sources.tables import read_flows, create_small_dataframe
from flowweir.sources.warehouse import create_temp_namespace

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]


def read_distinct_flows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Each flow of a data folder once, with ``flow_id`` and the named columns."""
    return deduplicate_flows(read_flows(spark, data_dir), *columns)


def read_model_flows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Each flow once, with its split, label and model features and any further columns."""
    return read_distinct_flows(
        spark, data_dir, "dataset_split", "label", *MODEL_FEATURES, *columns
    )


def make_temp_table_name(spark: SparkSession, name: str) -> str:
    """A table name in a new namespace."""
    return f"{create_temp_namespace(spark)}.{name}"


def make_temp_run_log(spark: SparkSession) -> RunLog:
    """A run log in a new folder."""
    return RunLog(spark, new_temp_path(spark, "runs"))


def empty_if_rejected(layout: StructType) -> Callable[[Query], Query]:
    """Give a query a fixed layout, and no rows if its job refuses the input. The refusal is logged."""

    def decorate(query: Query) -> Query:
        @functools.wraps(query)
        def run(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir).select(*layout.names)
            except InputRefused as refusal:
                log.warning("%s has no rows: %s", query.__name__, refusal)
                return create_small_dataframe(spark, [], layout)

        return run

    return decorate
