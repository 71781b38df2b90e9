"""Queries that evaluate the deployed detectors."""

from pyspark.sql import DataFrame, SparkSession

from flowweir.functions.flows import is_labelled
from flowweir.ml import metrics
from flowweir.operators.cleaning import get_flow_labels
from flowweir.operators.reviews import with_reviewed_labels
from flowweir.queries import sql_parts as sql
from flowweir.queries.common import read_distinct_flows
from flowweir.reports import detectors
from flowweir.sources.tables import read_flows, read_table


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_flow_labels(read_flows(spark, data_dir).filter(is_labelled()))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.labelled_scores(
        read_table(spark, data_dir, "detector_scores"), _read_labels(spark, data_dir)
    )


_SCORES = "(SELECT DISTINCT * FROM detector_scores WHERE score BETWEEN 0 AND 1 AND NOT isnan(score))"
_SCORED = (
    f"(SELECT * FROM {_SCORES} JOIN {sql.FLOWS} USING (flow_id) WHERE label IN (0, 1))"
)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives and negatives per detector."""
    return metrics.confusion_matrix(
        _read_labelled_scores(spark, data_dir), ["detector"]
    )


CONFUSION_MATRIX_SQL = (
    f"SELECT detector, {sql.confusion('score > 0.5')} FROM {_SCORED} GROUP BY detector"
)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's confusion matrix and accuracy, plus precision, recall and F1 for the attack class."""
    return detectors.classification_metrics(_read_labelled_scores(spark, data_dir))


CLASSIFICATION_METRICS_SQL = f"""
SELECT *, (tp + tn) / (tn + fp + fn + tp) AS accuracy, {sql.ratio_or_zero("tp", "tp + fp")} AS attack_precision,
    {sql.ratio_or_zero("tp", "tp + fn")} AS attack_recall, {sql.F1} AS attack_f1
FROM ({CONFUSION_MATRIX_SQL})
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each detector."""
    return detectors.roc_auc_by_detector(_read_labelled_scores(spark, data_dir))


ROC_AUC_SQL = f"""
SELECT detector, {sql.ATTACKS} AS positives, count(*) FILTER (label = 0) AS negatives, {sql.AUC} AS auc
FROM {sql.with_midrank(_SCORED, "detector")}
GROUP BY detector
"""


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's ROC and precision-recall curves across all thresholds."""
    return detectors.threshold_curve(_read_labelled_scores(spark, data_dir))


_CURVE = f"""(
    SELECT DISTINCT detector, score AS threshold,
        (sum(label) OVER alerts)::BIGINT AS tp, (sum(1 - label) OVER alerts)::BIGINT AS fp,
        sum(label) OVER whole AS positives, sum(1 - label) OVER whole AS negatives
    FROM {_SCORED}
    WINDOW whole AS (PARTITION BY detector), alerts AS (PARTITION BY detector ORDER BY score DESC))"""
THRESHOLD_CURVE_SQL = f"""
SELECT detector, threshold, tp, fp, tp / nullif(positives, 0) AS true_positive_rate,
    fp / nullif(negatives, 0) AS false_positive_rate, tp / (tp + fp) AS attack_precision
FROM {_CURVE}
"""


def operating_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's alert threshold and recall at three false positive rate budgets."""
    return detectors.operating_thresholds(_read_labelled_scores(spark, data_dir))


OPERATING_THRESHOLDS_SQL = f"""
SELECT detector, budget_per_mille, threshold, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp,
    {sql.ratio_or_zero("tp", "positives")} AS attack_recall
FROM (
    SELECT detector, budget_per_mille, min(threshold) FILTER (1000 * fp <= budget_per_mille * negatives) AS threshold
    FROM (SELECT *, unnest([1, 10, 50]) AS budget_per_mille FROM {_CURVE})
    GROUP BY 1, 2)
LEFT JOIN {_CURVE} USING (detector, threshold)
"""


def recall_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and false negative counts per detector and attack type."""
    flows = read_distinct_flows(spark, data_dir, "label", "attack_cat")
    scored = detectors.labelled_scores(
        read_table(spark, data_dir, "detector_scores"), flows
    )
    return detectors.recall_by_attack_type(scored)


RECALL_BY_ATTACK_TYPE_SQL = f"""
SELECT detector, {sql.ATTACK_TYPE} AS attack_type, count(*) AS scored, count(*) FILTER (score > 0.5) AS caught,
    count(*) FILTER (score <= 0.5) AS missed, caught / scored AS attack_recall, avg(score) AS mean_score
FROM {_SCORED}
WHERE label = 1
GROUP BY 1, 2
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each detector's probability calibration: mean score, attack rate and Brier score per score bin."""
    return detectors.calibration(_read_labelled_scores(spark, data_dir))


SCORE_CALIBRATION_SQL = f"""
SELECT detector, len([edge FOR edge IN range(1, 10) IF edge / 10 <= score])::INT AS band, count(*) AS scored,
    avg(score) AS mean_score, avg(label) AS attack_share, avg((score - label) * (score - label)) AS brier
FROM {_SCORED}
GROUP BY 1, 2
"""


def detector_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of detectors on the flows scored by both."""
    return detectors.disagreement(
        read_table(spark, data_dir, "detector_scores"), _read_labels(spark, data_dir)
    )


DETECTOR_DISAGREEMENT_SQL = f"""
WITH verdict AS (
    SELECT flow_id, detector, score, if(label = 1, score > 0.5, score <= 0.5) AS correct FROM {_SCORED}
    QUALIFY row_number() OVER (PARTITION BY flow_id, detector ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT a.detector AS detector_a, b.detector AS detector_b, count(*) AS flows,
    count(*) FILTER (a.correct AND b.correct) AS both_right,
    count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
    count(*) FILTER (b.correct AND NOT a.correct) AS only_b_right,
    count(*) FILTER (NOT (a.correct OR b.correct)) AS both_wrong, avg(abs(a.score - b.score)) AS mean_gap
FROM verdict a JOIN verdict b ON a.flow_id = b.flow_id AND a.detector < b.detector
GROUP BY 1, 2
"""


def daily_detector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's daily F1 against analyst-corrected labels, alongside its F1 over the prior seven days."""
    flows = with_reviewed_labels(
        get_flow_labels(read_flows(spark, data_dir)),
        read_table(spark, data_dir, "label_reviews"),
    )
    scored = detectors.labelled_scores(
        read_table(spark, data_dir, "detector_scores"), flows, "scored_at"
    )
    return detectors.daily_performance(scored)


DAILY_DETECTOR_PERFORMANCE_SQL = f"""
WITH reviewed AS (
    SELECT flow_id, if(review_id IS NULL, f.label, r.label) AS label
    FROM {sql.FLOWS} f LEFT JOIN {sql.LATEST_VALID_REVIEWS} r USING (flow_id)
    WHERE withdrawn IS NOT TRUE
), daily AS (
    SELECT detector, {sql.utc_day("scored_at")} AS score_day, {sql.confusion("score > 0.5")}
    FROM {_SCORES} JOIN reviewed USING (flow_id)
    WHERE label IN (0, 1)
    GROUP BY 1, 2
)
SELECT *, {sql.F1} AS f1,
    (SELECT if(count(*) > 0, {sql.ratio_or_zero("sum(2 * tp)", "sum(2 * tp + fp + fn)")}, NULL) FROM daily earlier
        WHERE earlier.detector = daily.detector AND daily.score_day - earlier.score_day BETWEEN 1 AND 7) AS prior_f1
FROM daily
"""
