"""Queries that prepare and profile model input."""

import itertools

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowweir.ml import samples
from flowweir.operators import splitting
from flowweir.plans import loading, training
from flowweir.queries import sql_parts as sql
from flowweir.queries.common import (
    empty_if_rejected,
    read_distinct_flows,
    read_model_flows,
)
from flowweir.reports import profiles
from flowweir.schema import BIGINT, DOUBLE, INT, MODEL_FEATURES, STRING, columns
from flowweir.sources.storage import checkpoint, new_temp_path
from flowweir.sources.tables import read_flows

FEATURE_TYPES = dict.fromkeys(MODEL_FEATURES, DOUBLE)


def _read_train_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.select_labelled_samples(
        read_model_flows(spark, data_dir), "flow_id", split="train"
    )


def _read_labels(spark: SparkSession, data_dir: str, split: str | None) -> DataFrame:
    flows_df = read_distinct_flows(spark, data_dir, "dataset_split", "label")
    return checkpoint(
        samples.select_labelled_samples(flows_df, "flow_id", split=split, features=())
    )


@empty_if_rejected(
    columns(
        flow_id=BIGINT,
        **FEATURE_TYPES,
        label=INT,
        dataset_split=STRING,
        attack_cat=STRING,
    )
)
def training_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive flows to the lake and read back the train partition with finite numeric features."""
    lake_path = new_temp_path(spark, "lake")
    loading.archive_records(read_flows(spark, data_dir), lake_path)
    return training.read_training_slice(spark, lake_path)


TRAINING_SLICE_SQL = f"""
SELECT flow_id, {sql.finite()}, label, dataset_split, attack_cat
FROM {sql.fill_missing(sql.FLOWS)}
WHERE dataset_split = 'train'
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled train flows 80/20 with exact sizes, stratified by label."""
    labels_df = _read_labels(spark, data_dir, "train")
    return splitting.StratifiedSampler(labels_df, "flow_id").stratified_split()


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all labelled flows 70/30 with exact sizes, without stratification."""
    labels_df = _read_labels(spark, data_dir, None)
    return splitting.StratifiedSampler(labels_df, "flow_id").random_split()


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a balanced class weight to each labelled train flow."""
    labels_df = _read_labels(spark, data_dir, "train")
    return labels_df.withColumn(
        "class_weight", samples.class_weight(samples.count_labels(labels_df))
    )


CLASS_WEIGHTS_SQL = f"""
SELECT flow_id, label,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS class_weight
FROM {sql.TRAIN_SAMPLES}
"""


@empty_if_rejected(
    columns(
        flow_id=BIGINT,
        dataset_split=STRING,
        label=INT,
        **FEATURE_TYPES,
        class_weight=DOUBLE,
    )
)
def scaled_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise train and test features using train statistics only, and add balanced class weights."""
    return training.scale_features(
        read_model_flows(spark, data_dir), new_temp_path(spark, "scaling")
    )


_SCALED = """({0} - (SELECT avg({0}) FROM train))
    / (SELECT if(min({0}) < max({0}), stddev_pop({0}), 1) FROM train) AS {0}"""
SCALED_FEATURE_MATRIX_SQL = f"""
WITH train AS {sql.TRAIN_SAMPLES}
SELECT flow_id, dataset_split, label, {sql.format_each(_SCALED)}, class_weight
FROM (SELECT flow_id, dataset_split, label, {sql.finite()} FROM {sql.FLOWS})
LEFT JOIN ({CLASS_WEIGHTS_SQL}) USING (flow_id, label)
WHERE dataset_split IN ('train', 'test') AND label IN (0, 1) AND EXISTS (FROM train)
"""


@empty_if_rejected(samples.SCALING_SCHEMA)
def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the scaler, returning each feature's mean and population standard deviation."""
    return samples.Scaling.fit(_read_train_samples(spark, data_dir)).save(
        spark, new_temp_path(spark, "scaling")
    )


STANDARD_SCALE_SQL = f"""
SELECT feature, avg(x) AS center, if(min(x) < max(x), stddev_pop(x), 1) AS spread
FROM (UNPIVOT {sql.TRAIN_SAMPLES} ON {", ".join(MODEL_FEATURES)} INTO NAME feature VALUE x)
GROUP BY feature
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each labelled train flow's MLlib feature vector and expand it into one column per element."""
    feature_array = vector_to_array(F.col("features"))
    assembled_df = samples.assemble_features(
        _read_train_samples(spark, data_dir)
    ).withColumn("features", feature_array)
    feature_columns = (
        F.col("features")[index].alias(f"x{index}")
        for index in range(len(MODEL_FEATURES))
    )
    return assembled_df.select("flow_id", "label", *feature_columns)


ASSEMBLE_FEATURES_SQL = f"""
SELECT flow_id, label, {", ".join(f"{name} AS x{index}" for index, name in enumerate(MODEL_FEATURES))}
FROM {sql.TRAIN_SAMPLES}
"""


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the model features and the label on the train split."""
    return profiles.correlations(
        _read_train_samples(spark, data_dir), [*MODEL_FEATURES, "label"]
    )


FEATURE_CORRELATION_SQL = f"WITH train AS {sql.TRAIN_SAMPLES} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS flows,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation FROM train"""
    for a, b in itertools.combinations([*MODEL_FEATURES, "label"], 2)
)
