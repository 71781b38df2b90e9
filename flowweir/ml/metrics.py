"""Exact metrics for a binary classifier, computed from rows with a ``score`` and a ``label`` of 0 or 1.

MLlib's evaluators handle one group at a time, weight F1 over both classes and bin the ROC curve. These functions
evaluate any number of groups in one query plan, for the attack class, without approximating the scores.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowweir.functions.flows import is_attack, is_normal
from flowweir.functions.numeric import ratio_or_zero
from flowweir.operators.bands import BUCKET_COL, SALT_COL, partition_by_buckets
from flowweir.operators.ordered import BLOCK, assign_range_blocks, repartition_by_block

# A score above the threshold predicts an attack. A margin of 0 corresponds to a probability of 0.5.
ALERT_PROBABILITY = 0.5
ALERT_MARGIN = 0.0
OUTCOMES = ("tn", "fp", "fn", "tp")
RATES = ("accuracy", "precision", "recall", "f1", "auc")


def outcome_conditions(threshold: float = ALERT_PROBABILITY) -> dict[str, Column]:
    """Return the condition for each cell of the confusion matrix."""
    alert = F.col("score") > threshold
    normal = is_normal()
    attack = is_attack()
    return dict(
        zip(
            OUTCOMES, [normal & ~alert, normal & alert, attack & ~alert, attack & alert]
        )
    )


def confusion_matrix(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = ALERT_PROBABILITY
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group."""
    conditions = outcome_conditions(threshold)
    return scored.groupBy(*by).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Return F1 for the attack class, or 0 if there are no actual or predicted attacks."""
    return ratio_or_zero(tp * 2, tp * 2 + fp + fn)


def with_rates(confusion: DataFrame) -> DataFrame:
    """Add ``accuracy``, ``precision``, ``recall`` and ``f1`` to a confusion matrix; 0 where undefined."""
    tn, fp, fn, tp = map(F.col, OUTCOMES)
    return confusion.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tn + fp + fn + tp),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": f1_score(tp, fp, fn),
        }
    )


def count_labels_by_score(
    scored: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``positives``, ``negatives`` and ``extra_aggs`` per group and score. Ties are combined map-side."""
    return scored.groupBy(*by, "score").agg(
        F.count_if(is_attack()).alias("positives"),
        F.count_if(is_normal()).alias("negatives"),
        *extra_aggs,
    )


def _bucket_scores(
    scored: DataFrame, by: Sequence[str], threshold: float, fan_out: int
) -> DataFrame:
    """Replace each ``score`` with its bucket's minimum, which is on the same side of the threshold, and add ``lead``.

    ``lead`` corrects the AUC for the ties this introduces. Its sum over a bucket is concordant minus discordant pairs:
    each attack adds the number of normal rows at or below its score, and each normal row subtracts attacks likewise.
    """
    cumulative_window = Window.partitionBy(BUCKET_COL, SALT_COL, *by).orderBy("score")
    attack_count = F.sum("label").over(cumulative_window)
    normal_count = F.count("label").over(cumulative_window) - attack_count
    return partition_by_buckets(scored, by, "score", threshold, fan_out).select(
        *by,
        "label",
        F.first("score").over(cumulative_window).alias("score"),
        F.when(is_attack(), normal_count).otherwise(-attack_count).alias("lead"),
    )


def evaluate(
    scored: DataFrame,
    by: Sequence[str],
    threshold: float = ALERT_PROBABILITY,
    banded: bool = False,
    fan_out: int = 1,
) -> DataFrame:
    """Compute ``positives``, ``negatives``, the confusion matrix, its rates and the ROC ``auc`` per group.

    AUC is the fraction of (attack, normal) pairs in which the attack scores higher, with ties counting half. It is
    null if a class is missing. Pairs are counted within range-partitioned blocks of scores and then across
    blocks, so no task ranks more than one block.

    This shuffles each distinct score three times. With ``banded``, one shuffle counts the pairs within narrow
    score buckets, and each bucket is then treated as a single score. The result is the same. See
    ``partition_by_buckets`` for when to use it, and for ``fan_out``.
    """
    if banded:
        counts = count_labels_by_score(
            _bucket_scores(scored, by, threshold, fan_out),
            by,
            F.sum("lead").alias("lead"),
        )
        tie_correction = F.col("lead")
    else:
        counts = count_labels_by_score(scored, by)
        tie_correction = F.lit(0)
    positives = F.col("positives")
    negatives = F.col("negatives")
    alert = F.col("score") > threshold
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("positives", "negatives", "tp", "fp", "wins")
    ]
    lower_negatives_in_block = (
        F.sum(negatives).over(Window.partitionBy(*by, BLOCK).orderBy("score"))
        - negatives
    )
    negatives_in_lower_blocks = (
        F.sum(negatives).over(Window.partitionBy(*by).orderBy(BLOCK)) - negatives
    )
    totals = (
        repartition_by_block(assign_range_blocks(counts, by, ["score"]))
        .withColumns(
            {
                "tp": F.when(alert, positives).otherwise(0),
                "fp": F.when(alert, negatives).otherwise(0),
                "wins": positives * (lower_negatives_in_block + negatives / 2)
                + tie_correction / 2,
            }
        )
        .groupBy(*by, BLOCK)
        .agg(*sum_exprs)
        .withColumn(
            "wins", F.col("wins") + positives.cast("double") * negatives_in_lower_blocks
        )
        .groupBy(*by)
        .agg(*sum_exprs)
    )
    confusion = totals.select(
        *by,
        positives,
        negatives,
        (negatives - F.col("fp")).alias("tn"),
        "fp",
        (positives - F.col("tp")).alias("fn"),
        "tp",
        F.try_divide("wins", positives.cast("double") * negatives).alias("auc"),
    )
    return with_rates(confusion)


def to_run_metrics(test_metrics: Mapping[str, float] | None) -> dict[str, float | None]:
    """Map an ``evaluate`` result row for the test split to the metric names used in the run log."""
    if test_metrics is None:
        return {}
    return {
        "roc_auc" if name == "auc" else f"test_{name}": test_metrics[name]
        for name in RATES
    }
