"""Text quality by positive-unlabelled learning.

Trusted good texts and unlabelled web text train a small network.  The risk of taking unlabelled texts for
bad is corrected by the share of good ones among them, and never lets the part for bad texts
fall below zero (the non-negative unbiased risk).  The features are shares of
characters and words, which say nothing of language, source or topic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwash.llm.shingles import slices, text_bytes, word_hashes

_CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "#*$%&|<>", "!?", "0123456789", ".,;:", "\n", " \t")
_TABLE = np.zeros((256, len(_CLASSES) + 1), np.float32)
for _k, _own in enumerate(_CLASSES):
    _TABLE[[ord(x) for x in _own], _k] = 1
_TABLE[128:192, -1] = 1  # inner bytes of characters
_KIND = np.where(_TABLE.any(axis=1), _TABLE.argmax(axis=1), len(_CLASSES) + 1)


def features(texts: pa.Array) -> np.ndarray:
    """A row for each text: characters of each class for each word, word length, and how often words repeat."""
    data, bounds = text_bytes(texts)
    words, at = word_hashes(texts)
    kinds, n = len(_CLASSES) + 2, len(bounds) - 1
    rows = np.repeat(np.arange(n), np.diff(bounds))
    counts = np.bincount(rows * kinds + _KIND[data], minlength=n * kinds).reshape(n, kinds)
    size = np.diff(at)
    owner = np.repeat(np.arange(n), size)
    order = np.lexsort((words, owner))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order][new], minlength=n)
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    per = (size + 1.0)[:, None]
    shares = np.sqrt(np.concatenate((counts, np.bincount(owner[same], minlength=n)[:, None]), axis=1) / per)
    return np.column_stack((shares, np.log1p(size), np.log((distinct + 1) / (size + 1.0)))).astype(np.float32)


class Network:
    """One hidden layer, trained on the non-negative risk with the logistic loss."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, steps: int = 1500, seed: int = 3) -> None:
        draw = np.random.default_rng(seed)
        both = np.concatenate((good, unlabelled))
        self.mean, self.scale = both.mean(axis=0), both.std(axis=0) + 1e-3
        width = both.shape[1]
        self.w = [draw.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), draw.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        x = self._scaled(both)
        first, second = ([np.zeros_like(w) for w in self.w] for _ in range(2))
        k = len(good)
        for step in range(1, steps + 1):
            inner = np.tanh(x @ self.w[0] + self.w[1])
            p = 1 / (1 + np.exp(-(inner @ self.w[2] + self.w[3])))
            loss = -np.log(np.maximum(1 - p, 1e-9))  # of taking a text for bad
            pull = np.zeros(len(x))
            if loss[k:].mean() - prior * loss[:k].mean() >= 0:
                pull[:k] = prior * (p[:k] - 1) / k - prior * p[:k] / k
                pull[k:] = p[k:] / (len(x) - k)
            else:  # the part for bad texts is below zero: undo it
                pull[:k], pull[k:] = prior * p[:k] / k, -p[k:] / (len(x) - k)
            down = np.outer(pull, self.w[2]) * (1 - inner**2)
            for i, g in enumerate((x.T @ down, down.sum(axis=0), inner.T @ pull, pull.sum(keepdims=True))):
                g = g + 1e-4 * self.w[i]
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                self.w[i] = self.w[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def score(self, x: np.ndarray) -> np.ndarray:
        """How likely each text is good, from 0 to 1."""
        return 1 / (1 + np.exp(-(np.tanh(self._scaled(x) @ self.w[0] + self.w[1]) @ self.w[2] + self.w[3])))


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            rows = features(part.column("text"))
            yield pa.record_batch([part.column("good"), pa.array(list(rows), pa.list_(pa.float32()))], names=["good", "x"])


def _scores(network: Network, cut: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = network.score(features(part.column("text")))
                yield pa.record_batch([part.column("doc_id"), pa.array(score), pa.array((score >= cut).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return run


def fit(documents: DataFrame, labels: DataFrame, most: int = 10_000) -> Network | None:
    """Train on up to ``most`` good texts (label 1) and as many unlabelled ones, drawn by a hash of doc_id.

    ``documents`` needs doc_id and text, ``labels`` doc_id and quality.  The share of good texts among
    unlabelled ones is taken to be their share among the labels.  Without any good text, or any text at all, there is
    nothing to learn, and the result is None.
    """
    by = F.xxhash64("doc_id")
    share = labels.agg(F.avg(F.expr("if(quality = 1, 1D, 0D)"))).first()[0] or 0.5
    good = labels.where("quality = 1").select("doc_id", F.lit(True).alias("good")).orderBy(by, "doc_id").limit(most)
    other = documents.select("doc_id", F.lit(False).alias("good")).orderBy(by, "doc_id").limit(most)
    drawn = documents.select("doc_id", "text").join(F.broadcast(good.union(other)), "doc_id").select("good", "text")
    rows = drawn.mapInArrow(_vectors, "good boolean, x array<float>").toPandas()  # at most 2 * most short rows
    if not rows["good"].any():
        return None
    x = np.stack(rows["x"].to_numpy())
    return Network(x[rows["good"].to_numpy(bool)], x[~rows["good"].to_numpy(bool)], float(np.clip(share, 0.05, 0.95)))


def score(documents: DataFrame, network: Network | None, cut: float = 0.7) -> DataFrame:
    """Each document's score and whether it reaches ``cut``: doc_id, score, predicted.

    Null texts count as empty.  Repeated rows give repeated results.  Without a network every score is one half.
    """
    if network is None:
        return documents.selectExpr("cast(doc_id as long) as doc_id", "0.5D as score", f"{int(cut <= 0.5)} as predicted")
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scores(network, cut), "doc_id long, score double, predicted int")
