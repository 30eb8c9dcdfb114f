"""A text quality classifier that learns from trusted positives and unlabelled text.

Good examples are easy to vouch for; a fair sample of bad ones is not. The
classifier therefore compares trusted positives with unlabelled documents,
which hold an unknown mixture of both. With the share of positives among all
documents (the class prior), the risk on the unseen negatives follows from the
two samples. That estimate can fall below zero when the model overfits, which
true risks cannot; training then steps back until it is positive again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions.hashing import unit_hash
from tagwise.llm.common import WordHasher, bounded, free_name

#: Rows of each kind that training draws; scoring covers every document.
SAMPLE = 20_000

_KIND = np.full(256, 6)
for _i, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\x0b\x0c\r", b".,;:'\"-()", b"!?")):
    _KIND[list(_chars)] = _i
FEATURES = 20


def text_features(data: bytes, hasher: WordHasher) -> np.ndarray:
    """Numbers that describe how a text (UTF-8) is written, whatever its language and length."""
    out = np.zeros(FEATURES)
    starts, ends, words = hasher.words(data)
    n = len(words)
    if not n:
        return out
    letters = np.frombuffer(data, np.uint8)
    kinds = np.bincount(_KIND[letters], minlength=7) / len(letters)
    last, first, lengths = _KIND[letters[ends - 1]], _KIND[letters[starts]], ends - starts
    _, repeats = np.unique(words, return_counts=True)
    out[0] = 1
    out[1:8] = kinds
    out[8], out[9] = np.log1p(n), np.log1p(lengths.mean())
    out[10], out[11], out[12] = (last == 6).mean(), (last == 5).mean(), (first == 1).mean()
    out[13] = (words[1:] == words[:-1]).mean() if n > 1 else 0
    out[14], out[15] = repeats.max() / n if n > 4 else 0, len(repeats) / n
    out[16], out[17] = (lengths == 1).mean(), ((first == 6) & (lengths == 1)).mean()
    out[18], out[19] = (kinds[1] > 0.3), np.log1p(lengths.max())
    return out


def with_features(docs: DataFrame, text_column: str, target: str, keep_text: bool = False) -> DataFrame:
    """Add the features of the text, in its place unless ``keep_text``; a null text counts as empty."""
    keep = [c for c in docs.columns if keep_text or c != text_column]
    schema = docs.select(*keep, F.array(F.lit(0.0)).alias(target)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for whole in batches:
            for batch in bounded(whole, text_column, 1024):
                rows = np.concatenate([text_features((t or "").encode(), hasher) for t in batch.column(text_column).to_pylist()])
                lists = pa.ListArray.from_arrays(np.arange(0, len(rows) + 1, FEATURES, dtype=np.int32), pa.array(rows))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), lists], names=schema.names)

    return docs.mapInArrow(run, schema)


@dataclass(frozen=True)
class QualityModel:
    """A logistic model on scaled features."""

    mean: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]

    def score(self, features: str):
        """Probability of good quality as a column of the features column."""
        weights = [w / s for w, s in zip(self.weights, self.scale)]
        bias = -sum(w * m for w, m in zip(weights, self.mean))
        terms = [F.col(features)[i] * F.lit(w) for i, w in enumerate(weights)]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-sum(terms, F.lit(bias))))


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk of a logistic model over two feature matrices.

    The bias is the first feature, which is 1 for every text with words.
    """
    mean, scale = unlabelled.mean(0), np.maximum(unlabelled.std(0), 1e-6)
    mean[0], scale[0] = 0, 1
    p, u = (np.clip((x - mean) / scale, -8, 8) for x in (positive, unlabelled))
    w, m, v = np.zeros(p.shape[1]), 0.0, 0.0
    chance = lambda x: 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    for step in range(1, steps + 1):
        on_p, on_u = chance(p), chance(u)
        # Risks of calling texts negative, from the unlabelled without the positives among them.
        negative = -np.log1p(-on_u + 1e-12).mean() + prior * np.log1p(-on_p + 1e-12).mean()
        gradient = (on_u[:, None] * u).mean(0) - prior * (on_p[:, None] * p).mean(0)
        if negative >= 0:
            gradient = gradient - prior * ((1 - on_p)[:, None] * p).mean(0)
        else:
            gradient = -gradient
        gradient = gradient + decay * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return QualityModel(tuple(mean.tolist()), tuple(scale.tolist()), tuple(w.tolist()))


def _drawn(docs: DataFrame, id_column: str, text_column: str, sample: int, among: DataFrame | None = None) -> np.ndarray:
    """Features of at most ``sample`` documents, chosen by a hash of their ids, which ``among`` may narrow down."""
    ids = docs.select(id_column)
    if among is not None:
        ids = ids.join(among, id_column, "left_semi")
    total = ids.count()
    # Slightly more than needed, so that few rows compete for the last places.
    share = (1.2 * sample + 100) / max(total, 1)
    chance = unit_hash("quality", 0, id_column)
    some = docs.select(id_column, text_column).filter(chance < share)
    if among is not None:
        # Hardly more ids than the sample takes, so the texts need no shuffle.
        some = some.join(F.broadcast(ids.filter(chance < share).distinct()), id_column, "left_semi")
    some = with_features(some, text_column, "features")
    rows = some.orderBy(chance, "features").limit(sample).select("features").collect()
    return np.array([r[0] for r in rows])


def train(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, sample: int = SAMPLE) -> QualityModel:
    """Fit the model from documents and ``labels`` (id, quality).

    Positives are at most ``sample`` documents labelled 1 and the unlabelled
    text is at most ``sample`` of all documents, both drawn by a hash of the
    id. The class prior is the share of ones among the labels given. Without
    any positive label every document scores one half.
    """
    trusted = labels.filter("quality is not null").groupBy(id_column).agg(F.max("quality").alias("quality"))
    prior = trusted.agg(F.avg("quality")).first()[0]
    positive = _drawn(docs, id_column, text_column, sample, trusted.filter("quality = 1"))
    if not len(positive):
        return QualityModel((0.0,) * FEATURES, (1.0,) * FEATURES, (0.0,) * FEATURES)
    return fit_non_negative(positive, _drawn(docs, id_column, text_column, sample), min(max(prior, 0.01), 0.99))


def held_out(id_column: str):
    """Whether a document's label is kept for testing: the CRC-32 of its id leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", target: str = "score") -> DataFrame:
    """Add the probability that each text is of good quality; only the text counts.

    Labels of held-out documents are not used. Texts without words get the
    score of the features' zero point, bias excluded. All rows and columns stay.
    """
    features, score = free_name(docs, "features", target)
    narrow = docs.select(id_column, text_column)
    model = train(narrow, labels.filter(~held_out(id_column)).select(id_column, "quality"), id_column, text_column)
    featured = with_features(docs, text_column, features, keep_text=True)
    return featured.withColumn(score, model.score(features)).drop(features)
