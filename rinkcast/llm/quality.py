"""Quality scores learned from trusted positives and unlabelled text.

Positive-unlabelled learning: with the share of good documents estimated, the risk
of calling unlabelled text bad, less the part of it that good documents cause,
estimates the risk on bad documents without a single bad example. The
non-negative form keeps that estimate from falling below zero, which is where
the plain one starts to overfit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]
N_FEATURES = len(PUNCTUATION) + 10


def features(text: str) -> np.ndarray:
    """Shares of character kinds and how words repeat, over the whole text; an empty text has zeros."""
    found = np.zeros(N_FEATURES, dtype=np.float32)
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    if not len(raw):
        return found
    counts = np.bincount(raw, minlength=256)
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    found[:5] = np.array([upper, lower, digits, counts[128:].sum(), counts[10]]) / len(raw)
    words = text.split()
    if words:
        repeated = Counter(words)
        found[5:10] = (len(repeated) / len(words), max(repeated.values()) / len(words),
                       len(raw) / len(words) / 20, np.log1p(len(words)) / 10, upper / (upper + lower + 1))
    found[10:] = counts[PUNCTUATION] / len(raw)
    return np.sqrt(found)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each row is of good quality."""
        w, b, v, c = self.weights
        return _sigmoid(np.tanh((rows - self.mean) / self.scale @ w + b) @ v + c[0])


def train(positives: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, steps: int = 600,
          rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> QualityModel:
    """Minimise the non-negative risk with Adam over all given rows.

    Without positives or unlabelled rows the model returns the prior for every text.
    """
    everything = np.concatenate([positives, unlabelled])
    mean = everything.mean(axis=0) if len(everything) else np.zeros(N_FEATURES)
    scale = everything.std(axis=0) + 1e-3 if len(everything) else np.ones(N_FEATURES)
    random = np.random.default_rng(seed)
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    weights = [random.normal(0, N_FEATURES**-0.5, (N_FEATURES, hidden)), np.zeros(hidden),
               np.zeros(hidden), np.array([np.log(prior / (1 - prior))])]
    if not len(positives) or not len(unlabelled):
        return QualityModel(mean, scale, weights)
    rows, n = (everything - mean) / scale, len(positives)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, steps + 1):
        w, b, v, c = weights
        layer = np.tanh(rows @ w + b)
        bad = _sigmoid(layer @ v + c[0])
        logits = np.log1p(np.exp(np.clip(layer @ v + c[0], -50, 50)))
        slope = np.empty(len(rows))  # of the risk of calling a row bad when it is good
        slope[:n], slope[n:] = -prior * bad[:n] / n, bad[n:] / (len(rows) - n)
        if logits[n:].mean() - prior * logits[:n].mean() < 0:
            slope = -slope
        else:
            slope[:n] += prior * (bad[:n] - 1) / n
        back = slope[:, None] * v * (1 - layer**2)
        gradients = [rows.T @ back + decay * w, back.sum(axis=0), layer.T @ slope + decay * v, np.array([slope.sum()])]
        for i, g in enumerate(gradients):
            first, second = moments[i]
            first += 0.1 * (g - first)
            second += 0.001 * (g * g - second)
            weights[i] = weights[i] - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good rows among ``unlabelled``, from these and good rows alone.

    A model learns to tell the two kinds apart on every other row. On the rest,
    above some score hardly any row is bad, so that unlabelled rows are as much
    rarer there than good ones as good rows are rare among them. The best such
    score has the smallest ratio, with an allowance for the few rows that high
    scores have. That ratio is an upper bound. A model with a somewhat smaller
    share still sets bad rows apart, one with a larger share no longer does: what
    the former finds good among rows that it did not learn from gives the
    estimate. Without rows of both kinds, the share is a half.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 0.5
    model = train(positives[::2], unlabelled[::2], 0.5)
    good, mixed = np.sort(model.scores(positives[1::2])), np.sort(model.scores(unlabelled[1::2]))
    above_good = 1 - np.arange(len(good)) / len(good)
    above_mixed = 1 - np.searchsorted(mixed, good) / len(mixed)
    doubt = np.sqrt(np.log(40) / 2 / len(good)) + np.sqrt(np.log(40) / 2 / len(mixed))
    best = np.argmin((above_mixed + doubt) / above_good)
    bound = min(above_mixed[best] / above_good[best], 1)
    estimates = []
    for half in (0, 1):
        model = train(positives[half::2], unlabelled[half::2], 0.95 * bound)
        good, mixed = ((model.scores(rows[1 - half::2]) >= 0.5).mean() for rows in (positives, unlabelled))
        estimates.append(min(mixed / good, 1) if good else bound)
    return float(np.mean(estimates))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(t.as_py() or "") for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("trusted"), pa.array(rows, pa.list_(pa.float32()))],
                                         names=["trusted", "features"])


def fit(docs: DataFrame, trusted: DataFrame, prior: float | None = None, id_column: str = "doc_id", text_column: str = "text",
        sample_rows: int = 10_000) -> QualityModel:
    """Learn from ``trusted`` (ids of good documents) and from ``docs`` as unlabelled text.

    ``prior`` is the share of good documents in ``docs``; without it, it is estimated.

    ``sample_rows`` bounds each of the two samples, which the driver holds as
    feature rows; they are the rows with the smallest hashes of their ids, so
    the same tables give the same model on any cluster.
    """
    def sample(ids: DataFrame, is_trusted: bool) -> DataFrame:
        return (ids.select(F.col(id_column).alias("sampled")).where("sampled is not null").distinct()
                .orderBy(F.xxhash64("sampled"), "sampled").limit(sample_rows).withColumn("trusted", F.lit(is_trusted)))

    # At most twice ``sample_rows`` ids, so this side may always be broadcast.
    chosen = F.broadcast(sample(trusted, True).union(sample(docs, False)))
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .join(chosen, F.col("id") == F.col("sampled")).select("trusted", "text")
            .mapInArrow(_feature_rows, "trusted boolean, features array<float>").toPandas())
    table = np.stack(rows["features"]) if len(rows) else np.empty((0, N_FEATURES), np.float32)
    # The sum of the rows must not depend on the order in which tasks end.
    order = np.lexsort(table.T) if len(rows) else []
    table, good = table[order].astype(np.float64), rows["trusted"].to_numpy(dtype=bool)[order]
    return train(table[good], table[~good], estimate_prior(table[good], table[~good]) if prior is None else prior)


def quality_scores(docs: DataFrame, model: QualityModel, text_column: str = "text",
                   score_column: str = "quality_score") -> DataFrame:
    """``docs`` with the model's score of each whole text; null counts as empty. An equal-named column is replaced."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack([features(t or "") for t in texts])) if len(texts) else [], dtype="float64")

    return docs.withColumn(score_column, score(F.col(text_column)))
