"""Document quality by regularised quadratic discriminant analysis.

Whole texts are reduced to smoothed logarithmic statistics: shares of capitals,
symbols, sentence marks and spaces, and how varied words are. Each class of
the training rows gets a mean and a covariance, shrunk towards its diagonal and
towards the classes' common covariance, so that few or uniform rows still give
a usable density. The score is the logistic of the difference between both
log-densities, computed from Cholesky factors kept with the model.

Spark sums the moments over all training rows; the driver sees one row per
class. NULL and empty texts have statistics like any other. Without rows of
either class every score is 0.5.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = np.frombuffer(b"#$%&*<=>[\\]^`{|}~!", np.uint8)
N_STATISTICS = 6
SHRINK = 0.1
PRIOR_ROWS = 20


def statistics(text: str | None) -> list[float]:
    """Log-ratios of one text; the added constants keep short texts near ordinary values."""
    text = text or ""
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    chars = len(text)
    words = text.split()
    distinct = len(set(words))

    def share(part: float, whole: float, usual: float, weight: float) -> float:
        return math.log((part + usual * weight) / (whole + weight))

    return [
        share(int(counts[65:91].sum()), chars, 0.02, 100),
        share(int(counts[SYMBOLS].sum()), chars, 0.005, 100),
        share(len(words), chars, 0.16, 100),
        share(distinct, len(words), 0.8, 20),
        math.log(len(words) + 20),
        share(int(counts[[33, 44, 46, 63]].sum()), len(words), 0.15, 20),
    ]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    return pa.array((statistics(t.as_py()) for t in texts), pa.list_(pa.float64()))


@dataclass(frozen=True)
class Discriminant:
    """Class means, inverse Cholesky factors and log-determinants for the labels 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        density = [o - 0.5 * np.square((rows - m) @ f.T).sum(axis=1)
                   for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(training: DataFrame, statistics_col: str, label_col: str) -> Discriminant | None:
    """Model of rows with label 0 or 1; other and NULL labels are left out. None if a class has no rows."""
    x = [F.col(statistics_col)[i] for i in range(N_STATISTICS)]
    products = [F.sum(x[i] * x[j]) for i in range(N_STATISTICS) for j in range(i + 1)]
    moments = training.where(F.col(label_col).isin(0, 1)).groupBy(F.col(label_col)).agg(
        F.count("*"), F.array(*map(F.sum, x)), F.array(*products)).collect()
    if len(moments) < 2:
        return None
    sizes, means, spreads = [], [], []
    for _, n, sums, squares in sorted(moments, key=lambda r: r[0]):
        mean, spread = np.array(sums) / n, np.zeros((N_STATISTICS, N_STATISTICS))
        spread[np.tril_indices(N_STATISTICS)] = np.array(squares) / n
        spread += np.tril(spread, -1).T
        sizes.append(n)
        means.append(mean)
        spreads.append(spread - np.outer(mean, mean))
    common = np.average(spreads, axis=0, weights=sizes)
    factors, offsets = [], []
    for n, spread in zip(sizes, spreads):
        pooled = PRIOR_ROWS / (n + PRIOR_ROWS)
        mixed = (1 - pooled) * spread + pooled * common
        mixed = (1 - SHRINK) * mixed + SHRINK * np.diag(np.diag(mixed)) + 1e-4 * np.eye(N_STATISTICS)
        lower = np.linalg.cholesky(mixed)
        factors.append(np.linalg.inv(lower))
        offsets.append(math.log(n / sum(sizes)) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(offsets))


def score(statistics_col: Column | str, model: Discriminant | None) -> Column:
    """Probability of label 1 for a column of text statistics."""
    if model is None:
        return F.lit(0.5)

    def run(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(rows.flatten().to_numpy().reshape(-1, N_STATISTICS)))

    return F.arrow_udf(run, "double")(statistics_col)
