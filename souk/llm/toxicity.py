"""Toxic documents by subword embeddings and a linear softmax.

A word is a bag of hashed character n-grams plus itself; a document is the mean
of its words' mean embeddings. Embeddings and the softmax layer are trained
together, so a misspelt insult scores like those it shares n-grams with. As the
model is linear after the mean, each word has one scalar that a task computes
once.

The model is trained on a sample of at most :data:`TRAINING_ROWS` labelled
texts, half of either class where there are enough, picked by a hash of their
ids; scores cover all documents and whole texts. NULL and empty texts score by
the bias alone. Without rows of either class every score is 0.5.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 4000
BUCKETS = 1 << 18
DIMENSIONS = 8
STEPS = 40
# Spread of the random part of an embedding's start, as a share of the spread that class frequencies give it.
RANDOM_START = 0.1
# Buckets seen in fewer training texts are left out: they say more about those texts than about the class.
LEAST_TEXTS = 4
WORDS_KEPT = 400_000


def subwords(word: str) -> list[int]:
    """Hash buckets of a word's n-grams of four and five characters and of the word itself."""
    marked = f"<{word.lower().strip('.,;:!?')}>"
    grams = {marked[i:i + n] for n in (4, 5) for i in range(len(marked) - n + 1)}
    return [zlib.crc32(g.encode()) % BUCKETS for g in grams | {marked}]


@dataclass(frozen=True)
class ToxicityModel:
    """What a bucket adds to the log-odds (embedding times softmax weights), and the bias."""

    weights: np.ndarray
    bias: float


def _bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows (row, bucket, share) of the texts' mean subword bags."""
    known: dict[str, np.ndarray] = {}
    rows, buckets, shares = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
    for i, text in enumerate(texts):
        counts = Counter(text.split())
        if not counts:
            continue
        if len(known) > WORDS_KEPT:
            known.clear()
        for word in counts.keys() - known.keys():
            known[word] = np.array(subwords(word), np.int32)
        parts = [known[w] for w in counts]
        sizes = np.array([len(p) for p in parts])
        each = np.fromiter(counts.values(), float) / (sum(counts.values()) * sizes)
        used, where = np.unique(np.concatenate(parts), return_inverse=True)
        rows.append(np.full(len(used), i, np.int32))
        buckets.append(used)
        shares.append(np.bincount(where, np.repeat(each, sizes)).astype(np.float32))
    return np.concatenate(rows), np.concatenate(buckets), np.concatenate(shares)


def _evidence(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """Log-ratio of each bucket's frequency in both classes, times how many standard errors they lie apart."""
    totals = np.array([(~toxic).sum(), toxic.sum()])
    seen = np.array([np.bincount(columns, toxic[rows] == c, size) for c in (False, True)])
    clean, bad = (seen + 1) / (totals + 2)[:, None]
    usual = (seen.sum(axis=0) + 1) / (totals.sum() + 2)
    apart = (seen[1] / totals[1] - seen[0] / totals[0]) / np.sqrt(usual * (1 - usual) * (1 / totals).sum())
    return np.log(bad / clean) * np.abs(apart)


def train(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Fit a model to texts and their 0/1 labels; both classes weigh the same."""
    used, embedding, layer, bias = train_embeddings(texts, labels)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = embedding @ layer
    return ToxicityModel(weights, bias)


def train_embeddings(texts: list[str], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Fit embeddings and softmax layer together by gradient descent with momentum.

    Returns the buckets that have an embedding, their embeddings, the layer's
    weights and its bias. An embedding starts at random in all dimensions, moved
    along the layer as far as its bucket's frequencies in both classes differ.
    """
    rows, buckets, shares = _bags(texts)
    texts_with = np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(texts_with >= LEAST_TEXTS)
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    kept = place[buckets] >= 0
    rows, columns, shares = rows[kept], place[buckets[kept]], shares[kept]
    rarity = np.log((len(texts) + 1) / texts_with[used])
    values = shares * rarity[columns]
    gain = 1 / np.sqrt(max(np.square(values).sum(), 1e-12) / len(texts))
    values *= gain

    toxic = labels == 1
    weight = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    # Two-class softmax: only the difference between both classes' weights and biases matters.
    rng = np.random.default_rng(0)
    layer = rng.normal(size=DIMENSIONS)
    layer /= np.linalg.norm(layer)
    evidence = _evidence(rows, columns, toxic, len(used))
    start = np.bincount(rows, values * evidence[columns], len(texts))
    middle = (np.median(start[toxic]) + np.median(start[~toxic])) / 2
    scale = 2 / max(np.abs(start - middle).mean(), 1e-12)
    embedding, bias = np.outer(evidence * scale, layer), -middle * scale
    embedding += rng.normal(scale=RANDOM_START * np.std(evidence * scale), size=embedding.shape)
    speed = [np.zeros_like(embedding), np.zeros_like(layer), 0.0]
    for _ in range(STEPS):
        logits = np.bincount(rows, values * (embedding @ layer)[columns], len(texts)) + bias
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - toxic) * weight
        pull = np.bincount(columns, values * error[rows], len(used))
        slopes = np.outer(pull, layer), pull @ embedding, error.sum()
        speed = [0.9 * v + g for v, g in zip(speed, slopes)]
        embedding, layer, bias = embedding - 3 * speed[0], layer - 0.02 * speed[1], bias - 0.3 * speed[2]
    return used, embedding * (gain * rarity)[:, None], layer, float(bias)


def fit(labelled: DataFrame, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> ToxicityModel | None:
    """Train on a sample of ``labelled`` (ids and 0/1 labels) that has texts in ``docs``; None if a class is missing."""
    known = labelled.join(docs.select(id_col), id_col, "left_semi").select(
        id_col, F.col(label_col).alias("label"), F.xxhash64(id_col).alias("order"))
    picked = [known.where(F.col("label") == c).orderBy("order", id_col).limit(TRAINING_ROWS // 2) for c in (0, 1)]
    sample = picked[0].union(picked[1]).select(id_col, "label")
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(sample), id_col).select(
        "text", "label").collect()
    labels = np.array([r.label for r in rows])
    if len(set(labels.tolist())) < 2:
        return None
    return train([r.text or "" for r in rows], labels)


def score(text: Column | str, model: ToxicityModel | None) -> Column:
    """Probability of label 1 for a text column."""
    if model is None:
        return F.lit(0.5)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, known = model.weights, {}
        for texts in batches:
            logits = []
            for text in texts:
                words = (text.as_py() or "").split()
                found = list(map(known.get, words))
                if None in found:
                    if len(known) > WORDS_KEPT:
                        known.clear()
                        found = [None] * len(words)
                    for word in {w for w, value in zip(words, found) if value is None}:
                        known[word] = float(weights[subwords(word)].mean())
                    found = [known[w] if value is None else value for w, value in zip(words, found)]
                logits.append(model.bias + sum(found) / max(1, len(found)))
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(logits, float), -500, 500))))

    return F.arrow_udf(run, "double")(text)
