"""Toxicity scores from non-negative positive-unlabelled learning.

The classifier learns from documents confirmed as toxic and from unlabelled
text, whose share of toxic documents (the class prior) is known or estimated.
The risk of calling clean text toxic is estimated on the unlabelled text less
the part that its toxic documents contribute, and is held at zero or above, so
that a flexible model can't profit from driving it negative.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.llm.hashing import U64, Words, chunks

#: Documents of each kind that the model is fitted on, at most (about, as they are drawn by hash).
MAX_TOXIC = 3000
MAX_UNLABELLED = 6000
#: Bytes of the word beginnings that are features besides whole words; they catch inflected forms.
BEGINNINGS = range(4, 11)
MAX_FEATURES = 1 << 14
#: Documents that score this much or more count as toxic.
REJECTED_SCORE = 0.7

_FILTER_BITS = 22


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text number and hash of every word and word beginning."""
    kinds = [(words.text, words.hashes), *(words.beginnings(n) for n in BEGINNINGS)]
    return np.concatenate([text for text, _ in kinds]), np.concatenate([found for _, found in kinds])


@dataclass(frozen=True)
class Model:
    """Feature hashes in rising order, their weights, and the score of a text with none of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """For each text, the probability of being toxic."""
        out = np.full(len(texts), self.bias)
        if len(self.features):
            known = np.zeros(1 << _FILTER_BITS, dtype=bool)
            shift = U64(64 - _FILTER_BITS)
            known[self.features >> shift] = True
            for first, last, words in chunks(texts):
                text, found = _features(words)
                likely = known[found >> shift]
                text, found = text[likely], found[likely]
                at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
                hit = self.features[at] == found
                once = np.unique(text[hit] * len(self.features) + at[hit])
                weight = self.weights[once % len(self.features)]
                out[first:last] += np.bincount(once // len(self.features), weight, last - first)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


#: For want of examples: every text scores near zero.
NO_MODEL = Model(np.zeros(0, np.uint64), np.zeros(0), -4.0)


def _sampled_features(rows: DataFrame, n: int) -> DataFrame:
    """The distinct features, as bytes, of about ``n`` texts chosen by hash, or of all if there are fewer."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in chunks(batch.column(0)):
                text, found = _features(words)
                order = np.argsort(text, kind="stable")
                parts = np.split(found[order], np.cumsum(np.bincount(text, minlength=len(words.counts)))[:-1])
                packed = pa.array([np.unique(p).tobytes() for p in parts], pa.binary())
                yield pa.RecordBatch.from_arrays([packed], names=["features"])

    share = min(1.0, n / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)).select("text")
    return chosen.mapInArrow(extract, "features binary")


def _fit(toxic: list[np.ndarray], other: list[np.ndarray], prior: float, rounds: int = 400) -> Model:
    """Minimise the non-negative risk of a linear classifier over word features.

    Only features over-represented among toxic texts get a weight, so text
    without any of them scores as the bias does.
    """
    if not toxic or not other:
        return NO_MODEL
    seen, counts = np.unique(np.concatenate(toxic), return_counts=True)

    def places(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Text number and place among ``seen`` of the texts' features that toxic texts have."""
        found = []
        for text in texts:
            at = np.minimum(np.searchsorted(seen, text), len(seen) - 1)
            found.append(at[seen[at] == text].astype(np.int32))
        return np.repeat(np.arange(len(texts)), [len(f) for f in found]), np.concatenate(found)

    (pr, pc), (ur, uc) = places(toxic), places(other)
    elsewhere = np.bincount(uc, minlength=len(seen))
    share, base = counts / len(toxic), elsewhere / len(other)
    clean = np.maximum(base - prior * share, 0) / (1 - prior) + 0.5 / len(other)
    # How surprising that many toxic texts would be if the feature had nothing to do with toxicity.
    expected = clean * len(toxic)
    surprise = np.where(counts > expected, counts * np.log(counts / expected) - counts + expected, 0)
    chosen = np.flatnonzero((surprise > np.log(len(seen))) & (share > 8 * clean))
    best = chosen[np.argsort(-surprise[chosen], kind="stable")[:MAX_FEATURES]]
    if not len(best):
        return NO_MODEL
    features = np.sort(seen[best])

    column = np.full(len(seen), -1)
    column[np.sort(best)] = np.arange(len(best))
    pr, pc, ur, uc = pr[column[pc] >= 0], column[pc][column[pc] >= 0], ur[column[uc] >= 0], column[uc][column[uc] >= 0]
    # A weight must explain this many toxic texts that no other feature explains.
    charge = prior * 0.15 * np.sqrt(len(toxic)) / len(toxic)
    weights, bias = np.zeros(len(features)), -2.0
    mean, square, step = np.zeros(len(features) + 1), np.zeros(len(features) + 1), 0.05
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for i in range(1, rounds + 1):
        p = sigmoid(bias + np.bincount(pr, weights[pc], len(toxic)))
        u = sigmoid(bias + np.bincount(ur, weights[uc], len(other)))
        negative = -np.log1p(-np.minimum(u, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-9)).mean()
        gp, gu = prior * (p - 1) / len(toxic), np.zeros(len(other))
        if negative >= 0:
            gp, gu = gp - prior * p / len(toxic), u / len(other)
        else:  # undo the overfit part of the risk instead of following it below zero
            gp, gu = gp + prior * p / len(toxic), -u / len(other)
        slope = np.append(
            np.bincount(pc, gp[pr], len(features)) + np.bincount(uc, gu[ur], len(features)) + charge,
            gp.sum() + gu.sum(),
        )
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = step * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
        weights, bias = np.maximum(weights - move[:-1], 0), bias - move[-1]
    return Model(features, weights, float(min(bias, -2.0)))


def train(texts: DataFrame, toxic: Column, prior: float) -> Model:
    """Fit a model on ``texts`` with columns ``id`` and ``text``.

    ``toxic`` is true for confirmed toxic rows; the rest count as unlabelled.
    At most ``MAX_TOXIC`` and ``MAX_UNLABELLED`` texts are used, chosen by a
    hash of their id. One task fits the model on this bounded sample, so only
    the model reaches the driver. Without toxic rows every text scores near zero.
    """
    toxic = F.coalesce(toxic, F.lit(False))
    # The unlabelled sample leaves the confirmed rows out, so only their unseen fellows remain in it.
    prior = min(max(prior, 1e-3), 0.5)

    def fit(sample: pa.Table) -> pa.Table:
        texts = [np.frombuffer(f, dtype=np.uint64) for f in sample.column("features").to_pylist()]
        marks = sample.column("confirmed").to_pylist()
        confirmed, others = ([t for t, m in zip(texts, marks, strict=True) if m == kind] for kind in (True, False))
        found = _fit(confirmed, others, prior)
        return pa.table({"features": [found.features.tobytes()], "weights": [found.weights.tobytes()], "bias": [found.bias]})

    positive = _sampled_features(texts.where(toxic), MAX_TOXIC).withColumn("confirmed", F.lit(True))
    unlabelled = _sampled_features(texts.where(~toxic), MAX_UNLABELLED).withColumn("confirmed", F.lit(False))
    found = positive.union(unlabelled).groupBy().applyInArrow(fit, "features binary, weights binary, bias double").first()
    if found is None:
        return NO_MODEL
    return Model(np.frombuffer(found.features, np.uint64), np.frombuffer(found.weights), found.bias)


def label_model(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on documents and their ``toxic`` labels of 0 or 1, joined by ``doc_id``.

    Labels of 1 confirm toxic documents, and their share among the labels is
    the class prior among documents without a label. All other documents, labelled or not, are unlabelled text.
    Repeated and null labels are allowed; one label of 1 is enough.
    """
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled, confirmed = marks.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    # Confirmed documents are not among the unlabelled ones, which therefore hold fewer toxic ones.
    rest = documents.count() - labelled
    prior = confirmed / labelled * max(rest, 0) / max(rest + labelled - confirmed, 1) if labelled else 0.0
    texts = documents.select("doc_id", "text").join(marks, "doc_id", "left")
    return train(texts.withColumnRenamed("doc_id", "id"), F.col("toxic") == 1, prior)


def toxicity(documents: DataFrame, model: Model, text_col: str = "text", name: str = "score") -> DataFrame:
    """``documents`` with the score of each whole text, from 0 to 1, in a new last column.

    Null and empty texts get the score of a text without any toxic feature. A
    column that already has the new name is replaced.
    """
    kept = documents.drop(name)
    text_at, names = kept.columns.index(text_col), [*kept.columns, name]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(shared.value.scores(batch.column(text_at)))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=names)

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField(name, T.DoubleType())]))
