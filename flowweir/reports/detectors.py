"""Evaluation reports for deployed detectors, based on their scores for labelled flows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowweir.functions.clock import utc_date
from flowweir.functions.flows import is_attack, is_labelled
from flowweir.functions.numeric import zero_if_null, ratio_or_zero
from flowweir.ml import metrics
from flowweir.operators.features import feature
from flowweir.operators.joins import Salting
from flowweir.operators.ordered import running_totals
from flowweir.operators.ranking import latest_per_key

FALSE_ALERT_BUDGETS_PER_MILLE = (1, 10, 50)
CALIBRATION_BINS = 10


def valid_scores(scores: DataFrame) -> DataFrame:
    """Filter to scores in [0, 1], dropping nulls and NaNs."""
    return scores.filter(F.col("score").between(0.0, 1.0))


def labelled_scores(scores: DataFrame, flows: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate valid scores and join them to labelled flows, retaining ``extra_cols`` from ``scores``.

    ``flows`` must have one row per flow. The join is salted to handle skew from frequently scored flows.
    """
    filtered_scores = valid_scores(scores).select(
        "score_id", "flow_id", "detector", "score", *extra_cols
    )
    salting = Salting.measure(filtered_scores, ["flow_id"])
    return salting.join(filtered_scores.distinct(), flows.filter(is_labelled()))


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Compute each detector's confusion matrix, accuracy, and attack-class precision, recall and F1."""
    rates = metrics.with_rates(metrics.confusion_matrix(scored, ["detector"]))
    return rates.withColumnsRenamed(
        {name: f"attack_{name}" for name in ("precision", "recall", "f1")}
    )


def roc_auc_by_detector(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC for each detector."""
    return metrics.evaluate(scored, ["detector"]).select(
        "detector", "positives", "negatives", "auc"
    )


def _alerts_by_threshold(scored: DataFrame) -> DataFrame:
    """Count true and false positives per detector, using each distinct score as a threshold."""
    counts = metrics.count_labels_by_score(scored, ["detector"])
    return running_totals(
        counts, ["detector"], [F.desc("score")], sums=["positives", "negatives"]
    ).select(
        "detector",
        F.col("score").alias("threshold"),
        (F.col("positives_before") + F.col("positives")).alias("tp"),
        (F.col("negatives_before") + F.col("negatives")).alias("fp"),
        "positives_total",
        "negatives_total",
    )


def threshold_curve(scored: DataFrame) -> DataFrame:
    """Return every point on each detector's ROC and precision-recall curves."""
    return _alerts_by_threshold(scored).select(
        "detector",
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "positives_total").alias("true_positive_rate"),
        F.try_divide("fp", "negatives_total").alias("false_positive_rate"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("attack_precision"),
    )


def operating_thresholds(
    scored: DataFrame, budgets: Sequence[int] = FALSE_ALERT_BUDGETS_PER_MILLE
) -> DataFrame:
    """Find each detector's lowest threshold within each budget of false positives per 1,000 normal flows."""
    points = _alerts_by_threshold(scored).withColumn(
        "budget_per_mille", F.explode(F.lit(list(budgets)))
    )
    within_budget = F.col("fp") * 1_000 <= F.col("budget_per_mille") * F.col(
        "negatives_total"
    )
    # TP and FP never decrease as the threshold falls, so the lowest threshold within budget has the maximum counts.
    tp, fp = (
        zero_if_null(F.max(F.when(within_budget, F.col(name)))) for name in ("tp", "fp")
    )
    return points.groupBy("detector", "budget_per_mille").agg(
        F.min(F.when(within_budget, F.col("threshold"))).alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        ratio_or_zero(tp, F.max("positives_total")).alias("attack_recall"),
    )


def recall_by_attack_type(scored: DataFrame) -> DataFrame:
    """Compute recall and the number of detected and missed attacks per detector and attack type."""
    total = F.count("*")
    tp = F.count_if(F.col("score") > metrics.ALERT_PROBABILITY)
    return (
        scored.filter(is_attack())
        .groupBy("detector", feature("attack_type"))
        .agg(
            total.alias("scored"),
            tp.alias("caught"),
            (total - tp).alias("missed"),
            (tp / total).alias("attack_recall"),
            F.avg("score").alias("mean_score"),
        )
    )


def calibration(scored: DataFrame, num_bins: int = CALIBRATION_BINS) -> DataFrame:
    """Compute mean score, observed attack rate and Brier score per detector and score bin."""
    score = F.col("score")
    # Compare against each edge for exact binning: multiplying by the bin count can round a score up into the next bin.
    bin_index = sum(
        (score >= edge / num_bins).cast("int") for edge in range(1, num_bins)
    )
    return scored.groupBy("detector", bin_index.alias("band")).agg(
        F.count("*").alias("scored"),
        F.avg(score).alias("mean_score"),
        F.avg("label").alias("attack_share"),
        F.avg((score - F.col("label")) ** 2).alias("brier"),
    )


def disagreement(scores: DataFrame, flows: DataFrame) -> DataFrame:
    """Compare detector pairs by correctness and mean absolute score difference on labelled flows both scored.

    Only the latest valid score per flow and detector is used, so each side of the self-join has at most
    one row per flow and deployed detector, regardless of how often the flow was scored.
    """
    latest_scores = latest_per_key(
        valid_scores(scores), ["flow_id", "detector"], ["scored_at", "score_id"]
    )
    is_correct = (F.col("score") > metrics.ALERT_PROBABILITY) == is_attack()
    outcomes = latest_scores.join(flows.filter(is_labelled()), "flow_id").select(
        "flow_id", "detector", "score", is_correct.alias("right")
    )
    a, b = (
        outcomes.toDF("flow_id", f"detector_{side}", f"score_{side}", f"right_{side}")
        for side in "ab"
    )
    correct_a = F.col("right_a")
    correct_b = F.col("right_b")
    return (
        a.join(b, "flow_id")
        .filter(F.col("detector_a") < F.col("detector_b"))
        .groupBy("detector_a", "detector_b")
        .agg(
            F.count("*").alias("flows"),
            F.count_if(correct_a & correct_b).alias("both_right"),
            F.count_if(correct_a & ~correct_b).alias("only_a_right"),
            F.count_if(~correct_a & correct_b).alias("only_b_right"),
            F.count_if(~correct_a & ~correct_b).alias("both_wrong"),
            F.avg(F.abs(F.col("score_a") - F.col("score_b"))).alias("mean_gap"),
        )
    )


def daily_performance(scored: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compute each detector's daily confusion matrix and F1, plus F1 over the prior ``lookback_days`` calendar days."""
    daily = metrics.confusion_matrix(
        scored.withColumn("score_day", utc_date("scored_at")), ["detector", "score_day"]
    )
    lookback_window = (
        Window.partitionBy("detector")
        .orderBy(F.unix_date("score_day"))
        .rangeBetween(-lookback_days, -1)
    )
    tp, fp, fn = (F.sum(name).over(lookback_window) for name in ("tp", "fp", "fn"))
    return daily.select(
        "*",
        metrics.f1_score(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
        F.when(tp.isNotNull(), metrics.f1_score(tp, fp, fn)).alias("prior_f1"),
    )
