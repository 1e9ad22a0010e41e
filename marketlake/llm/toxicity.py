"""Toxic texts, found by logistic regression over hashed words, word pairs and skip-grams.

The model is fitted by FTRL-proximal: every weight has a learning rate of its own, which falls
with the gradients seen, and stays at zero until its evidence exceeds the L1 penalty. Few
weights remain, so the model is small enough to send to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.linear import logistic, sample_by_class
from marketlake.llm.text import NOT_ALPHANUMERIC, encoded, mix, slices, words

FEATURES = 1 << 20
#: Rows of each label that the model is fitted on, about.
ROWS_PER_LABEL = 5_000
#: A score from here on marks a text as toxic.
THRESHOLD = 0.3


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text: sorted numbers doc * FEATURES + feature, and bounds.

    Features are single words, pairs of neighbours and pairs with one word between them."""
    data, starts = encoded(texts)
    found = words(data, starts, NOT_ALPHANUMERIC)
    h, doc = found.hashes, found.doc
    keys = [(doc.astype(np.uint64), h)]
    for gap in (1, 2):
        same = doc[gap:] == doc[:-gap]
        keys.append((doc[gap:][same].astype(np.uint64), mix(h[:-gap][same] * np.uint64(2 * gap + 1) + h[gap:][same])))
    at = np.concatenate([d * np.uint64(FEATURES) + (k & np.uint64(FEATURES - 1)) for d, k in keys])
    at = np.unique(at).astype(np.int64)
    return at, np.searchsorted(at, np.arange(len(starts)) * FEATURES)


def _packed(texts: pa.Array) -> pa.Array:
    out = []
    for part in slices([pa.record_batch([texts], names=["text"])], "text"):
        at, bounds = _features(part["text"])
        at = (at % FEATURES).astype(np.int32)
        out += [at[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.array(out, pa.binary())


@dataclass
class ToxicityModel:
    """Numbers of the features with a weight, ascending, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_ftrl(
    rows: list[np.ndarray], labels: np.ndarray, alpha: float = 0.5, beta: float = 1.0, l1: float = 2.0, l2: float = 0.1, passes: int = 3
) -> ToxicityModel:
    """One update per row and pass; each row holds the numbers of its features.

    The intercept is a feature of every row that the L1 penalty spares."""
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        zs = z[at]
        penalty = np.where(at == FEATURES, 0.0, l1)
        free = np.sign(zs) * np.maximum(np.abs(zs) - penalty, 0)
        return -free / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i], FEATURES)
            w = weights(at)
            slope = float(logistic(w.sum())) - labels[i]
            grown = np.sqrt(n[at] + slope * slope)
            z[at] += slope - (grown - np.sqrt(n[at])) / alpha * w
            n[at] += slope * slope
    final = weights(np.arange(FEATURES + 1))
    used = np.flatnonzero(final[:-1])
    return ToxicityModel(used, final[used], float(final[-1]))


def train(docs: DataFrame, labels: DataFrame, per_label: int = ROWS_PER_LABEL) -> ToxicityModel:
    """Fit on about `per_label` texts with toxic = 1 and as many with 0; null labels are left
    out, a null text is empty. Without both labels the model scores every text alike.

    `docs` has doc_id and text, `labels` has doc_id and toxic. Labels are sampled before they meet
    the texts: the sample is small enough to send to every task, so no text is shuffled. As toxic
    texts are rarer than in the sample, the intercept is moved to their true share."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    counts = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    chosen = F.broadcast(sample_by_class(known, "toxic", "doc_id", per_label))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id")
    seen = texts.select("doc_id", "toxic", F.arrow_udf(_packed, "binary")("text").alias("x")).toArrow()
    seen = seen.sort_by([("toxic", "ascending"), ("doc_id", "ascending"), ("x", "ascending")])
    given = np.array(seen["toxic"].to_pylist(), float)
    model = fit_ftrl([np.frombuffer(x, np.int32) for x in seen["x"].to_pylist()], given)
    if 0 < given.sum() < len(given):
        drawn = given.sum() / (len(given) - given.sum())
        model.intercept += float(np.log(counts[1] / counts[0] / drawn))
    return model


def score(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that each whole text is toxic. Null counts as the empty text, which scores
    by the intercept alone."""

    def scored(texts: pa.Array) -> pa.Array:
        table = np.zeros(FEATURES, np.float64)
        table[model.features] = model.weights
        out = [np.zeros(0)]
        for part in slices([pa.record_batch([texts], names=["text"])], "text"):
            at, bounds = _features(part["text"])
            summed = np.r_[0.0, np.cumsum(table[at % FEATURES])]
            out.append(logistic(summed[bounds[1:]] - summed[bounds[:-1]] + model.intercept))
        return pa.array(np.concatenate(out), pa.float64())

    return F.arrow_udf(scored, "double")(text)
