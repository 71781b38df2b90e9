"""Brute-force NumPy reference implementations of the Spark models."""

import numpy as np
import pandas as pd

from flowweir.schema import MODEL_FEATURES


def read_distinct_flows(data_dir: str) -> pd.DataFrame:
    """Read flows, deduplicated and indexed by ``flow_id``, replacing non-finite model features with 0."""
    flows = (
        pd.read_parquet(f"{data_dir}/flow_records.parquet")
        .drop_duplicates("flow_id")
        .set_index("flow_id")
    )
    features = list(MODEL_FEATURES)
    flows[features] = np.nan_to_num(flows[features].to_numpy(float), posinf=0, neginf=0)
    return flows.sort_index()


def filter_labelled(flows: pd.DataFrame, split: str) -> pd.DataFrame:
    """Return the flows in ``split`` with label 0 or 1."""
    return flows[(flows.dataset_split == split) & flows.label.isin([0, 1])]


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of (attack, normal) pairs where the attack scores higher. Ties count as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def sigmoid(margins):
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Minimise the L2-regularised log loss with Newton's method and return the coefficients, intercept last."""
    features = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1 / c] * (features.shape[1] - 1) + [0])

    def objective(coef):
        return (
            weights @ (np.logaddexp(0, features @ coef) - labels * (features @ coef))
            + coef @ penalty @ coef / 2
        )

    coef = np.zeros(features.shape[1])
    for _ in range(80):
        p = sigmoid(features @ coef)
        gradient = features.T @ (weights * (p - labels)) + penalty @ coef
        step = np.linalg.solve(
            features.T * (weights * p * (1 - p)) @ features + penalty, gradient
        )
        coef = min((coef - step / 2**halvings for halvings in range(12)), key=objective)
        if gradient @ step < 1e-11:
            return coef
    raise AssertionError("the brute-force fit did not converge")


def fit_balanced_classifier(flows: pd.DataFrame, c: float = 1.0):
    """Fit a class-weighted classifier on standardised features, and return a function that predicts margins."""
    features = flows[list(MODEL_FEATURES)].to_numpy()
    labels = flows.label.to_numpy(int)
    means = features.mean(axis=0)
    stds = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), 1)
    coef = fit_logistic_regression(
        (features - means) / stds,
        labels,
        (len(labels) / 2 / np.bincount(labels))[labels],
        c,
    )

    def predict_margins(df: pd.DataFrame) -> np.ndarray:
        # Avoid a matrix product: it may round identical rows differently, so their scores would no longer tie.
        return ((df[list(MODEL_FEATURES)].to_numpy() - means) / stds * coef[:-1]).sum(
            axis=1
        ) + coef[-1]

    return predict_margins
