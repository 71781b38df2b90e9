"""Select the latest valid analyst review for each flow and apply it to the flow's label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowweir.functions.flows import is_labelled
from flowweir.operators.ranking import latest_per_key

REVIEW_ORDER = ("reviewed_at", "review_id")


def latest_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest valid review per flow. A review is valid if it withdraws the flow or has a valid label."""
    valid_df = reviews.filter(F.col("withdrawn") | is_labelled())
    verdicts_df = valid_df.select(
        "flow_id", *REVIEW_ORDER, "withdrawn", "label", "attack_cat"
    )
    return latest_per_key(verdicts_df, ["flow_id"], REVIEW_ORDER)


def with_reviewed_labels(flows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Drop withdrawn flows and apply reviewed labels where present. Expects deduplicated flows."""
    verdicts_df = latest_valid_reviews(reviews).select(
        "flow_id", "withdrawn", F.col("label").alias("reviewed_label")
    )
    return (
        flows.join(verdicts_df, "flow_id", "left")
        .filter(~F.col("withdrawn").eqNullSafe(True))
        .withColumn("label", F.coalesce("reviewed_label", "label"))
        .select(*flows.columns)
    )
