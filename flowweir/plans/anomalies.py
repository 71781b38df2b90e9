"""Detect anomalous flows with a model trained only on normal traffic."""

from pyspark.sql import DataFrame

from flowweir.functions.flows import in_split, is_normal
from flowweir.ml.unsupervised import AnomalyDetector
from flowweir.schema import MODEL_FEATURES, SPLITS
from flowweir.sources.storage import cached


def detect_anomalies(
    flows: DataFrame, model_path: str, key: str = "flow_id"
) -> DataFrame:
    """Fit a detector on the train split's normal flows, save it, and score the flows in both splits."""
    with cached(
        flows.filter(in_split("train") & is_normal()).select(*MODEL_FEATURES)
    ) as normal_df:
        detector = AnomalyDetector.fit(normal_df)
    detector.save(flows.sparkSession, model_path)
    return detector.score(
        flows.filter(in_split(*SPLITS)), key, "dataset_split", "label"
    )
