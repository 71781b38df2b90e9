"""Streaming join of detector scores with labelled flows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowweir.functions import clock
from flowweir.ml.metrics import outcome_conditions
from flowweir.operators.joins import salted_lookup_join
from flowweir.reports.detectors import valid_scores
from flowweir.schema import BOOLEAN, DATE, DETECTOR_SCORES, STRING, columns, types_of
from flowweir.sources.batch_table import BATCH_ID
from flowweir.streaming.job import Ledger, Period, StreamJob

# A score matches its flow if they arrive at most this many seconds apart, in either order.
MAX_MATCH_DELAY = clock.HOUR
UNMATCHED = "unmatched"

OUTCOME_LOG = columns(
    day=DATE, **types_of(DETECTOR_SCORES), outcome=STRING, is_revision=BOOLEAN
)


class DetectorOutcomes(StreamJob):
    """Appends each score's outcome: a confusion matrix category, 'unlabelled' or 'unmatched'.

    A score with no matching flow is logged as unmatched immediately. If a match arrives later, a revision is appended.
    """

    inputs = ("flow_records", "detector_scores")

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.flows = self._flow_ledger("label")
        self.scores = Ledger(
            spark,
            f"{job_dir}/admitted_scores",
            DETECTOR_SCORES,
            "score_id",
            "scored_at",
        )
        self.outcomes = self._log("outcomes", OUTCOME_LOG, "day")

    def select(self, flows: DataFrame, scores: DataFrame) -> DataFrame:
        """Union the two streams so that a single checkpoint tracks the offsets of both."""
        return flows.select(*self.flows.columns).unionByName(
            valid_scores(scores), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_score = F.col("score_id").isNotNull()
        new_flows = self.flows.admit(batch_df.filter(~is_score), batch_id)
        new_scores = self.scores.admit(batch_df.filter(is_score), batch_id)
        outcomes = self._judge(
            new_scores,
            self.flows.during(
                Period.of(new_scores, "scored_at", margin=MAX_MATCH_DELAY)
            ),
        )
        if batch_id:
            previous_scores = self.scores.during(
                Period.of(new_flows, "received_at", margin=MAX_MATCH_DELAY),
                before=batch_id,
            )
            revisions = self._judge(previous_scores, new_flows).filter(
                F.col("outcome") != UNMATCHED
            )
            outcomes = outcomes.unionByName(
                revisions.withColumn("is_revision", F.lit(True)),
                allowMissingColumns=True,
            )
        self.outcomes.append(outcomes, batch_id)

    def _judge(self, scores: DataFrame, flows: DataFrame) -> DataFrame:
        is_matched = (
            F.abs(clock.seconds_between("received_at", "scored_at")) <= MAX_MATCH_DELAY
        )
        outcome_exprs = (
            F.when(condition, name) for name, condition in outcome_conditions().items()
        )
        outcome = F.coalesce(*outcome_exprs, F.lit("unlabelled"))
        joined = salted_lookup_join(
            scores, flows.select(*self.flows.columns), ["flow_id"], "left"
        )
        return joined.withColumn(
            "outcome", F.when(is_matched, outcome).otherwise(UNMATCHED)
        )

    def result(self) -> DataFrame:
        history = self.outcomes.history()
        is_unmatched = F.col("outcome") == UNMATCHED
        still_unmatched = history.filter(is_unmatched).join(
            history.filter("is_revision"), "score_id", "left_anti"
        )
        return (
            history.filter(~is_unmatched)
            .unionByName(still_unmatched)
            .drop("day", "is_revision", BATCH_ID)
        )
