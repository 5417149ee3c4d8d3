"""Small models for text classifiers, and the labelled sample they are fitted on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int = 3_000,
                    most_chars: int = 50_000, key: str = "doc_id", text: str = "text",
                    seed: int = 0) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels to fit a model on, from ``most_rows`` labelled rows at most.

    The choice is random but repeatable.  Only ids are sampled and sent to the
    documents, so the texts are read in one pass without a shuffle.  Texts longer
    than ``most_chars`` are left out of the fit.  NULL labels and texts don't count.
    """
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(label).cast("int").alias("label")).orderBy(
        F.xxhash64(F.lit(seed), "id"), "id", "label").limit(most_rows)
    sample = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where(
        F.col("text").isNotNull() & (F.length("text") <= most_chars)).join(F.broadcast(chosen), "id")
    rows = sorted(sample.select("id", "label", "text").collect())
    return [r["text"] for r in rows], np.array([r["label"] for r in rows], np.int64)


def fold(key: str, parts: int) -> Column:
    """The part of a repeatable split that a row belongs to, from its id."""
    return F.crc32(F.col(key).cast("string")) % parts


def linear_svm(x: np.ndarray, y: np.ndarray, cost: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Weights (the last is the offset) of a squared-hinge support vector machine.

    Both classes weigh the same in total.  Newton steps solve the least-squares
    problem of the rows that violate the margin until those rows stay the same.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    sign = np.where(y > 0, 1.0, -1.0)
    pull = cost * len(y) / 2 / np.where(y > 0, max(1, (y > 0).sum()), max(1, (y <= 0).sum()))
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    active, weights = np.ones(len(y), bool), np.zeros(x.shape[1])
    for _ in range(rounds):
        a = x[active]
        weights = np.linalg.solve(ridge + a.T @ (a * pull[active, None]), a.T @ (sign * pull)[active])
        now = sign * (x @ weights) < 1
        if (now == active).all():
            break
        active = now
    return weights


def calibration(margins: np.ndarray, y: np.ndarray, rounds: int = 100) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into probabilities.

    The targets are pulled slightly towards one half, which keeps the curve finite
    when the margins separate the classes.  With one class only it is flat.
    """
    good, bad = int((y > 0).sum()), int((y <= 0).sum())
    if not good or not bad:
        return 0.0, 0.0
    goal = np.where(y > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    scale = margins.std() or 1.0
    x = np.stack([margins / scale, np.ones(len(y))], 1)
    weights = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (goal - p) - 1e-3 * weights)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0] / scale), float(weights[1])


def probability(margins: np.ndarray, curve: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins * curve[0] + curve[1], -30, 30)))
