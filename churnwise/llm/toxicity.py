"""Toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams.

A text's features are its words, their stems, pairs of neighbouring words and
pairs with one word between them, hashed to a fixed number of places.  Stems let
the forms of an inflected or compound word share what one of them teaches.
Every weight learns at its own rate and L1 keeps most of them at zero, so the
model is a short list of places and weights whatever the size of the corpus.

Training takes a bounded sample of labelled texts, deals it to shards that learn
side by side, and averages their weights.  Scoring is one pass over the table.
"""

from __future__ import annotations

import math
import string
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.batches import in_small_batches

PLACES = 1 << 20
# Upper case to lower, punctuation to spaces; bytes of other letters stay.
_PLAIN = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(), (string.ascii_lowercase + " " * len(string.punctuation)).encode()
)
_PAIR, _SKIP = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)
# A stem is this many leading bytes of a longer word.
STEMS = (4, 5, 6)


def features(text: str | None) -> np.ndarray:
    """Hashed places of a text's words, stems, neighbouring pairs and skip pairs, repeats included; place 0 is the bias."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    hashed = lambda parts: np.fromiter(map(zlib.crc32, parts), np.uint32, len(parts))
    single = hashed(words)
    stems = [hashed([w[:n] for w in words if len(w) > n]) * np.uint32(2 * n + 1) for n in STEMS]
    pair = (single[:-1] * _PAIR) ^ (single[1:] >> np.uint32(3))
    skip = (single[:-2] * _SKIP) ^ (single[2:] >> np.uint32(5))
    return np.concatenate([np.zeros(1, np.int64), np.concatenate([single, pair, skip, *stems]) % (PLACES - 1) + 1])


class Ftrl:
    """FTRL-proximal learner with one sum of gradients and one learning rate per place."""

    def __init__(self, rate: float = 1.0, smooth: float = 1.0, l1: float = 2.0, l2: float = 0.0):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.z, self.n = np.zeros(PLACES), np.zeros(PLACES)

    def weights(self, places: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[places], self.n[places]
        scale = (self.smooth + np.sqrt(n)) / self.rate + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / scale)

    def learn(self, places: np.ndarray, label: int) -> None:
        """One step on a text that has each of ``places`` once."""
        weights = self.weights(places)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        before = self.n[places]
        after = before + error * error
        self.z[places] += error - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.n[places] = after


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, shard_rows: int = 5_000, epochs: int = 10, least_texts: int = 3
) -> dict[int, float]:
    """Weights by place, learned from texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``most_rows`` labelled texts take part, chosen by a hash of their id.  An id with
    several labels counts as toxic if any of them does.  A place enters the model of a shard if it
    occurs in ``least_texts`` of its texts.  Without labelled texts the model is empty and every
    text scores 0.5.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)  # small enough to broadcast by its bound
    shards = max(1, math.ceil(sample.count() / shard_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def learned(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        rows = [(np.unique(features(table.column("text")[int(i)].as_py())), table.column("toxic")[int(i)].as_py()) for i in order]
        texts_with = np.bincount(np.concatenate([places for places, _ in rows]), minlength=PLACES)
        rows = [(places[texts_with[places] >= least_texts], label) for places, label in rows]
        model = Ftrl()
        for _ in range(epochs):
            for places, label in rows:
                model.learn(places, label)
        weights = model.weights(slice(None))
        places = np.nonzero(weights)[0]
        return pa.table({"place": places, "weight": weights[places]})

    shard = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(shards))
    models = texts.withColumn("shard", shard).groupBy("shard").applyInArrow(learned, "place long, weight double")
    # Up to PLACES rows in all, in practice some thousands.
    mean = models.groupBy("place").agg((F.sum("weight") / shards).alias("weight")).collect()
    return {row["place"]: row["weight"] for row in mean}


def score_toxicity(docs: DataFrame, model: dict[int, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``; only the text decides it.

    Null and empty texts get the score of a text without words; repeated rows are kept; an empty
    table gives an empty result; other columns are ignored.
    """
    return in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), _scorer(model)("text").alias("score"))


def _scorer(model: dict[int, float]):
    """Vectorised function from texts to scores; the weights travel with it."""
    places, weights = np.array(sorted(model), np.int64), np.array([model[p] for p in sorted(model)], np.float64)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        dense = np.zeros(PLACES)
        dense[places] = weights
        sums = np.zeros(len(texts))
        for i, text in enumerate(texts):
            found = features(text)
            sums[i] = dense[np.unique(found[dense[found] != 0])].sum()
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return score


def keep_clean(docs: DataFrame, model: dict[int, float], reject_at: float = 0.7) -> DataFrame:
    """Rows of ``docs``, with all their columns, whose text scores below ``reject_at``."""
    return in_small_batches(docs).where(_scorer(model)("text") < reject_at)
