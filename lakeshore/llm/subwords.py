"""Text classifiers over hashed words and character n-grams.

A document is the average of the vectors of its features; a softmax layer turns
the average into the probability of label 1. Vectors and layer are learned
together by stochastic gradient descent on a bounded sample of labelled texts.
As everything behind the average is linear, a trained model boils down to one
number for each feature bucket, so scoring is a table lookup and models are small
enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
BLOCK_BYTES = 1 << 19
SPACE = 32


@dataclass(frozen=True)
class Features:
    """Which features a text has: n-grams of the sizes in ``grams`` within a word and its borders, and whole words."""

    grams: tuple[int, ...]
    words: bool
    lower: bool

    def of(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The bucket of every feature, and the text (its position) that each belongs to."""
        parts = [b" " + b" ".join(((text or "").lower() if self.lower else text or "").encode().split()) + b" " for text in texts]
        data = np.frombuffer(b"".join(parts), np.uint8)
        owner = np.repeat(np.arange(len(parts), dtype=np.int32), [len(part) for part in parts])
        spaces = np.cumsum(data == SPACE, dtype=np.int32)
        found, owners = [], []
        hashed, size = data.astype(np.uint32), 1
        for n in range(2, max(self.grams) + 1):
            hashed, size = hashed[:-1] * np.uint32(0x01000193) + data[n - 1 :], n
            if n in self.grams:
                inside = np.flatnonzero(spaces[n - 2 : len(data) - 1] == spaces[: len(data) - n + 1])
                found.append(_bucket(hashed.take(inside), size))
                owners.append(owner.take(inside))
        if self.words:
            start = np.flatnonzero((data[:-1] == SPACE) & (data[1:] != SPACE)) + 1
            if len(start):
                place = np.arange(len(data)) - np.repeat(np.append(0, start), np.diff(np.append([0, *start], len(data))))
                mixed = (data.astype(np.uint32) + np.uint32(1)) * _POWERS[place % len(_POWERS)] * (data != SPACE)
                found.append(_bucket(np.add.reduceat(mixed, start, dtype=np.uint32), 0))
                owners.append(owner.take(start))
        return np.concatenate(found), np.concatenate(owners)


_POWERS = np.cumprod(np.full(256, 0x9E3779B1, np.uint32), dtype=np.uint32)


def _bucket(hashed: np.ndarray, kind: int) -> np.ndarray:
    hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * kind)
    return ((hashed ^ (hashed >> np.uint32(13))) % np.uint32(BUCKETS)).astype(np.int32)


@dataclass(frozen=True)
class Model:
    """A trained classifier: the score of a text is the logistic of ``bias`` plus the mean of its features' ``weights``."""

    features: Features
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        buckets, owner = self.features.of(texts)
        total = np.bincount(owner, self.weights.take(buckets), len(texts))
        mean = total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        return 1 / (1 + np.exp(-(mean + self.bias)))

    def column(self, text: Column) -> Column:
        """The scores of a text column."""
        model = self

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            result, block, size = [np.zeros(0)], [], 0
            for value in texts:
                block.append(value)
                size += len(value or "")
                if size >= BLOCK_BYTES:
                    result.append(model.scores(block))
                    block, size = [], 0
            return pd.Series(np.concatenate([*result, model.scores(block)] if block else result))

        return score(text)


def train(
    texts: Sequence[str | None], labels: Sequence[int], features: Features,
    dimensions: int = 8, epochs: int = 12, rate: float = 1.0, batch: int = 32, seed: int = 5,
) -> Model:
    """Learns feature vectors and softmax layer together.

    With only one kind of label, or none, every text gets the share of label 1
    (0 without labels).
    """
    labels = np.asarray(labels, np.int64)
    share = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 1e-6
    bias = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Model(features, np.zeros(BUCKETS), bias)
    bags = []
    for text in texts:
        bucket, count = np.unique(features.of([text])[0], return_counts=True)
        bags.append((bucket, (count / max(1, count.sum())).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, dimensions)).astype(np.float32) / dimensions
    layer = random.normal(0, 0.1, (dimensions, 2)).astype(np.float32)
    offset = np.array([0, bias], np.float32)
    seen_vectors, seen_layer = np.full(vectors.shape, 1e-8, np.float32), np.full(layer.shape, 1e-8, np.float32)
    for epoch in range(epochs):
        order = random.permutation(len(bags))
        step = rate * (1 - epoch / epochs)
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            sizes = [len(bags[i][0]) for i in chosen]
            bucket = np.concatenate([bags[i][0] for i in chosen])
            part = np.concatenate([bags[i][1] for i in chosen])
            row = np.repeat(np.arange(len(chosen)), sizes)
            used, place = np.unique(bucket, return_inverse=True)
            mine = vectors[used]
            hidden = np.stack([np.bincount(row, part * mine[place, d], len(chosen)) for d in range(dimensions)], 1)
            logits = hidden @ layer + offset
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            back = error @ layer.T
            slope = np.stack([np.bincount(place, part * back[row, d], len(used)) for d in range(dimensions)], 1)
            seen_vectors[used] += slope**2
            vectors[used] = mine - step * slope / np.sqrt(seen_vectors[used])
            slope = hidden.T @ error
            seen_layer += slope**2
            layer -= step * slope / np.sqrt(seen_layer)
            offset -= step * error.mean(0)
    return Model(features, (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(offset[1] - offset[0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> tuple[list[str | None], list[int]]:
    """Texts and labels of at most ``limit`` labelled documents, drawn by a hash of their ids."""
    chosen = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["text"] or "", row["label"]))
    return [row["text"] for row in rows], [row["label"] for row in rows]
