"""Text quality scores from trusted good documents and unlabelled ones.

The model learns what sets trusted positives apart without any trusted
negatives: unlabelled text is a blend of good and bad in a known proportion, so
the risk of the bad part is the blend's less the good part's.  That difference
is kept from going below zero while it is minimised.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_marts.llm.common import read_table

#: Most trusted positives, and most unlabelled documents, that the model is fitted to.
SAMPLE_ROWS = 8000
#: Documents with this remainder of crc32(doc_id) by FOLDS are never learnt from.
FOLDS, HELD_OUT = 5, 0
#: From this score on a document counts as good.
MIN_SCORE = 0.3

_UPPER = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)


def features(text: str | None) -> np.ndarray:
    """What a whole text looks like: shares of bytes, of capitals and of repeated words and lines.

    A null text counts as empty.
    """
    raw = (text or "").encode()
    words, lines = raw.split(), raw.split(b"\n")
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / max(1, len(raw))
    some = max(1, len(words))
    return np.concatenate([
        np.sqrt(shares),
        [shares[_UPPER].sum(), np.log1p(len(words)), len(set(words)) / some,
         sum(map(eq, words, words[1:])) / some, len(set(lines)) / len(lines),
         len(raw) / some / 10, float(not words)]])


@dataclass(frozen=True)
class QualityModel:
    """A linear model over standardised features; the score is the chance that a text is good."""

    weights: np.ndarray
    bias: float
    mean: np.ndarray
    scale: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((rows - self.mean) / self.scale @ self.weights + self.bias, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
        rate: float = 0.03, decay: float = 1e-3) -> QualityModel:
    """Minimise the non-negative risk with the logistic loss.

    ``prior`` is the share of good documents among the unlabelled ones.
    """
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 1e-3
    good, blend = ((x - mean) / scale for x in (positive, unlabelled))
    w, first, second = (np.zeros(both.shape[1] + 1) for _ in range(3))
    good, blend = (np.column_stack([x, np.ones(len(x))]) for x in (good, blend))
    for step in range(1, steps + 1):
        z_good, z_blend = np.clip(good @ w, -30, 30), np.clip(blend @ w, -30, 30)
        bad_part = np.logaddexp(0, z_blend).mean() - prior * np.logaddexp(0, z_good).mean()
        sure = 1 / (1 + np.exp(-z_good))
        bad_slope = (1 / (1 + np.exp(-z_blend))) @ blend / len(blend) - prior * (sure @ good) / len(good)
        good_slope = -prior * ((1 - sure) @ good) / len(good)
        # Below zero the bad part is overfitted: step back from it alone.
        slope = good_slope + bad_slope if bad_part >= 0 else -bad_slope
        slope = slope + decay * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(w[:-1], float(w[-1]), mean, scale)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing and never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit the model to documents labelled good and to unlabelled ones, both outside the held-out fold.

    Two bounded samples of up to SAMPLE_ROWS documents are read, chosen by the
    hash of their ids.  The prior is the share of good among all labels of those
    folds.  Returns None when there is nothing to learn from: no document
    labelled good, or no document at all.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    if not prior:
        return None

    def sample(ids: DataFrame, trusted: bool) -> DataFrame:
        return (ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(trusted)), "doc_id")
                .limit(SAMPLE_ROWS).withColumn("trusted", F.lit(trusted)))

    chosen = sample(known.where("quality = 1"), True).unionByName(
        sample(docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()), False))

    def described(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"trusted": batch["trusted"],
                                "features": [features(t) for t in batch["text"]]})

    # At most 2 * SAMPLE_ROWS ids are broadcast, and as many rows of numbers come back.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("trusted", "text")
            .mapInPandas(described, "trusted boolean, features array<float>").toArrow())
    if not rows.num_rows:
        return None
    trusted = rows["trusted"].to_numpy(zero_copy_only=False).astype(bool)
    table = rows["features"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(trusted), -1)
    if trusted.all() or not trusted.any():
        return None
    return fit(table[trusted], table[~trusted], min(prior, 0.99))


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Score from 0 to 1 of each row of ``docs``, beside the row itself in the struct ``row``.

    Null texts are scored as empty ones.  Without a model every score is 1.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    if model is None:
        return rows.select("row", F.lit(1.0).alias("score"))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(np.stack([features(t) for t in texts])) if len(texts) else [], dtype=float)

    return rows.select("row", scored("text").alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` and keep the documents that score MIN_SCORE or more, with all their columns."""
    return score(docs, train(docs, labels)).where(F.col("score") >= MIN_SCORE).select("row.*")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` (doc_id, quality) and score every document.

    Returns doc_id, held_out, score and predicted (1 from MIN_SCORE on), a row
    per row of ``docs``.  Rows without doc_id are scored but not learnt from.
    """
    docs = docs.select("doc_id", "text")
    return score(docs, train(docs, labels)).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the whole document table."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
