"""Linear models over hashed text features, and the bounded samples they are fitted on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_class(rows: DataFrame, label: str, content: str, per_class: int) -> DataFrame:
    """About `per_class` distinct values of the column `content` for each value of `label`, or all of
    a rarer one, and one at least. Each comes back in one row.

    They are chosen by a hash, so the choice depends neither on how rows are dealt out nor on how
    often a value is repeated. The number of labels must be small; only their counts reach the driver."""
    rows = rows.where(F.col(label).isNotNull())
    mark = F.pmod(F.xxhash64(content), F.lit(1 << 40))
    marks = rows.groupBy(F.col(label).alias("label"), mark.alias("mark")).agg(F.lit(1)).groupBy("label")
    wanted = F.lit(False)
    for value, n, first in marks.agg(F.count("mark"), F.min("mark")).collect():
        wanted = wanted | ((F.col(label) == F.lit(value)) & (mark <= max(first, int(per_class / n * (1 << 40)))))
    return rows.where(wanted).dropDuplicates([label, content])


def fit_hinge(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, passes: int = 4, batch: int = 64) -> tuple[np.ndarray, float]:
    """Weights and intercept of a linear support vector machine with squared hinge loss.

    y holds 1 and -1, and 0 for rows to leave out; both sides weigh the same however many rows they
    have. Rows must be in random order: each step sees about `batch` of them, and the result is the
    mean over the later half of the steps."""
    used = np.flatnonzero(y)
    parts = max(1, len(used) // batch)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32) * parts
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    mean, square, late = (np.zeros(len(w) + 1, np.float32) for _ in range(3))
    steps = max(100, passes * parts)
    for t in range(1, steps + 1):
        rows = used[t % parts :: parts]
        seen, side = x[rows], y[rows]
        gap = np.maximum(0, 1 - side * (seen @ w + b)) * share[rows] * side
        slope = np.append(ridge * w - 2 * (gap @ seen), -2 * gap.sum()).astype(np.float32)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        step = 0.3 / np.sqrt(t) * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
        w, b = w - step[:-1], b - float(step[-1])
        if t > steps // 2:
            late += np.append(w, b) / (steps - steps // 2)
    return late[:-1].astype(np.float32), float(late[-1])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
