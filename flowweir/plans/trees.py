"""MLlib tree ensembles: two binary intrusion classifiers and a multiclass attack category classifier.

Each is saved as a ``PipelineModel`` that includes feature preprocessing, so it can score raw flows.
"""

import logging
from collections import Counter
from statistics import fmean

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowweir.errors import InsufficientSamplesError
from flowweir.functions.flows import in_split, is_attack, is_labelled
from flowweir.functions.numeric import finite_or_zero_sql
from flowweir.functions.traffic import normalize_category
from flowweir.ml import metrics
from flowweir.ml.run_log import Run, RunLog, now
from flowweir.ml.samples import (
    class_weight,
    count_labels,
    sort_and_checkpoint,
    select_labelled_samples,
    require_both_labels,
)
from flowweir.operators.splitting import SEED
from flowweir.plans.training import EXPERIMENT
from flowweir.schema import ATTACK, ATTACK_CATEGORIES, MODEL_FEATURES
from flowweir.sources.storage import checkpoint, require_safe_to_overwrite

log = logging.getLogger(__name__)


def random_forest(trees: int = 20, depth: int = 8) -> RandomForestClassifier:
    """Create a random forest classifier. Trees are trained in parallel, with one pass over the data per level."""
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=SEED)


def boosted_trees(trees: int = 10, depth: int = 5, step: float = 0.3) -> GBTClassifier:
    """Create a GBT classifier. Boosting is sequential, so a few trees with a high learning rate are cheapest."""
    return GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=step,
        minWeightFractionPerNode=0.001,
        seed=SEED,
    )


def train_ensemble(
    flows: DataFrame,
    estimator: Estimator,
    model_path: str,
    run_log: RunLog,
    key: str = "flow_id",
) -> DataFrame:
    """Train on the labelled train split, save the model, log its test metrics, and return the scored test split."""
    started_at = now()
    samples = sort_and_checkpoint(
        select_labelled_samples(flows, key, split="train"), key
    )
    label_counts = count_labels(samples)
    require_both_labels(label_counts)
    model = _fit_and_store(samples, [estimator], model_path)

    scored = checkpoint(
        score_with_ensemble(
            flows.filter(in_split("test")), model, key, "dataset_split", "label"
        )
    )
    labelled = scored.filter(is_labelled()).withColumnRenamed("probability", "score")
    params = {**_get_run_params(estimator), "total_samples": sum(label_counts.values())}
    test_metrics = metrics.to_run_metrics(
        metrics.evaluate(labelled, ["dataset_split"]).first()
    )
    run_log.append(
        Run(EXPERIMENT, type(estimator).__name__, started_at, params, test_metrics)
    )
    return scored.drop("dataset_split")


def score_with_ensemble(
    flows: DataFrame, model: PipelineModel, *keep_cols: Column | str
) -> DataFrame:
    """Score the flows and return ``keep_cols`` plus the model's output columns.

    Binary models output ``probability`` and ``prediction``; category models output ``predicted`` and ``confidence``.
    """
    scored = model.transform(flows)
    probabilities = vector_to_array(F.col("probability"))
    if "predicted" in scored.columns:
        return scored.select(
            *keep_cols, "predicted", F.array_max(probabilities).alias("confidence")
        )
    prediction = (probabilities[ATTACK] > metrics.ALERT_PROBABILITY).cast("int")
    return scored.select(
        *keep_cols,
        probabilities[ATTACK].alias("probability"),
        prediction.alias("prediction"),
    )


def train_category_classifier(
    flows: DataFrame, model_path: str, run_log: RunLog, key: str = "flow_id"
) -> DataFrame:
    """Fit an attack category classifier on the train split and return predictions for the test split's attacks.

    Class weights are balanced so that rare categories such as worms are not ignored.
    """
    started_at = now()
    category = normalize_category(F.col("attack_cat"))
    attacks = flows.filter(is_attack() & category.isin(*ATTACK_CATEGORIES))
    label_index = (
        F.array_position(F.lit(list(ATTACK_CATEGORIES)), category) - 1
    ).alias("label")
    samples = sort_and_checkpoint(
        attacks.filter(in_split("train")).select(key, label_index, *MODEL_FEATURES), key
    )
    counts = dict(samples.groupBy("label").count().collect())
    if len(counts) < 2:
        raise InsufficientSamplesError(
            "the train split needs attacks of two or more categories"
        )

    estimator = random_forest().setWeightCol("weight")
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=list(ATTACK_CATEGORIES)
    )
    model = _fit_and_store(
        samples.withColumn("weight", class_weight(counts)),
        [estimator, label_decoder],
        model_path,
    )
    test = attacks.filter(in_split("test"))
    scored = checkpoint(
        score_with_ensemble(test, model, key, category.alias("category"))
    )

    params = {
        **_get_run_params(estimator),
        "total_samples": sum(counts.values()),
        "categories": len(counts),
    }
    run_log.append(
        Run(
            "attack-categories",
            type(estimator).__name__,
            started_at,
            params,
            _category_metrics(scored),
        )
    )
    return scored


def category_confusion(scored: DataFrame) -> DataFrame:
    """Return the confusion matrix as flow counts per actual ``category`` and ``predicted`` category."""
    return scored.groupBy("category", "predicted").agg(F.count("*").alias("flows"))


def _category_metrics(scored: DataFrame) -> dict[str, float]:
    """Collect and log the confusion matrix (at most 81 cells), then compute accuracy and macro and per-class recall."""
    support, correct = Counter(), Counter()
    for category, predicted, count in sorted(category_confusion(scored).collect()):
        log.info("%s classified as %s: %d flows", category, predicted, count)
        support[category] += count
        correct[category] += count if predicted == category else 0
    if not support:
        return {}
    recalls = {
        f"test_recall_{category}": correct[category] / count
        for category, count in support.items()
    }
    return {
        "test_accuracy": correct.total() / support.total(),
        "test_mean_recall": fmean(recalls.values()),
        **recalls,
    }


def _fit_and_store(
    samples: DataFrame, stages: list[Estimator | Transformer], model_path: str
) -> PipelineModel:
    require_safe_to_overwrite(samples.sparkSession, model_path)
    feature_exprs = {
        f"finite_{name}": finite_or_zero_sql(name) for name in MODEL_FEATURES
    }
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in feature_exprs.items()
    )
    preprocessing_stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
    ]
    model = Pipeline(stages=[*preprocessing_stages, *stages]).fit(samples)
    model.write().overwrite().save(model_path)
    # Copy to drop the random forest's training summary, whose SparkSession cannot always be serialised to tasks.
    return model.copy()


def _get_run_params(estimator: Estimator) -> dict[str, object]:
    params = estimator.extractParamMap().items()
    hyperparams = {
        param.name: value for param, value in params if not param.name.endswith("Col")
    }
    return {
        "model_type": type(estimator).__name__,
        "features": ",".join(MODEL_FEATURES),
        **hyperparams,
    }
