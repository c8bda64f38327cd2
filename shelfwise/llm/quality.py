"""Document quality from preference pairs, by the Bradley-Terry model.

A document's score is linear in a few measures of its whole text.  The weights
are learnt from pairs of a good and a poor document: the logistic loss falls on
the difference of their measures, so only the order of scores counts.  The
cut-off is the quantile of scores that parts as many documents as are poor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import marked, slices, summed, word_hashes, word_spans

# Width of a group of scores near the middle of all scores.
SPAN = 0.02

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_STOPS = b".,;:?"
_SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"


def _rates(counts: np.ndarray, of: np.ndarray) -> list[np.ndarray]:
    """A share, and its root, which tells small shares apart."""
    share = counts / np.maximum(of, 1)
    return [share, np.sqrt(share)]


def measure(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Measures of each text: sizes, character classes, and repeated words."""
    starts, ends, bounds = word_spans(text, offsets)
    size, words = np.diff(offsets), np.diff(bounds)

    def inside(marks, edges):
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[edges])

    hashes, length = word_hashes(text, starts, ends), ends - starts
    again, step = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    step[2:] = hashes[2:] == hashes[:-2]
    columns = [np.log1p(size), np.log1p(words), inside(length, bounds) / np.maximum(words, 1)]
    for members in (_UPPER, _DIGITS, _STOPS, _SYMBOLS, b"\n"):
        columns += _rates(inside(marked(text, members), offsets), size)
    for marks in (again, step, length == 1, length > 15):
        columns += _rates(inside(marks, bounds), words)
    return np.stack(columns, 1).astype(np.float64)


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id, measures`` for each row; a null text counts as empty."""
    def rows(batches):
        for part, data, offsets in slices(batches):
            values = measure(data, offsets)
            arrays = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), arrays.cast(pa.list_(pa.float64()))], ["doc_id", "measures"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, measures array<double>"
    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(rows, schema)


@dataclass
class QualityModel:
    """A score is 1 / (1 + exp(-(weights . measures - cut) / spread))."""

    weights: np.ndarray
    cut: float
    spread: float


def _class_sums(labelled: DataFrame, width: int) -> np.ndarray:
    """For the poor and the good rows: their number, the sum of their measures, and of all products of two."""
    def count(batches):
        sums = np.zeros((2, 1 + width, 1 + width))
        for batch in batches:
            good = batch.column("quality").to_numpy() == 1
            values = batch.column("measures").flatten().to_numpy().reshape(-1, width)
            values = np.column_stack([np.ones(len(values)), values])
            for side in (0, 1):
                part = values[good == side]
                sums[side] += part.T @ part
        return sums.ravel()

    return summed(labelled, count, 2 * (1 + width) ** 2, np.float64).reshape(2, 1 + width, 1 + width)


def _raw_score(weights: np.ndarray) -> Column:
    terms = F.zip_with("measures", F.lit(weights.tolist()), lambda x, w: x * w)
    return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)


def _score_groups(labelled: DataFrame, weights: np.ndarray, middle: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Number and mean measures of the rows in each narrow span of scores, for the poor and the good rows.

    Spans widen with the distance from ``middle``, so a few thousand cover any scores.
    """
    span = F.floor(F.asinh(_raw_score(weights) - F.lit(middle)) / F.lit(SPAN))
    means = [F.avg(F.col("measures")[k]) for k in range(len(weights))]
    found = labelled.groupBy("quality", span.alias("span")).agg(F.count(F.lit(1)), *means).toPandas().to_numpy(np.float64)
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    return [(side[:, 2], side[:, 3:]) for side in (found[found[:, 0] == mark] for mark in (0, 1))]


def fit(measured: DataFrame, labels: DataFrame, ridge: float = 1e-3) -> QualityModel:
    """Learn from the measures of all documents that ``labels`` (doc_id, quality) marks 0 or 1.

    Every good document is compared with every poor one.  The loss of a pair
    depends on its two scores only, so documents of nearly equal score are added
    up on the executors, and the driver compares those groups.  Where one of the
    two marks is missing, every score is 0.5.
    """
    marks = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = measured.join(marks, "doc_id").select("measures", "quality").checkpoint()
    width = measure(np.zeros(0, np.uint8), np.zeros(1, np.int64)).shape[1]
    sums = _class_sums(labelled, width)
    poor, good = sums[:, 0, 0]
    if not poor or not good:
        return QualityModel(np.zeros(width), 0.0, 1.0)
    mean = sums[:, 0, 1:].sum(0) / (poor + good)
    scale = np.sqrt(np.maximum(np.diagonal(sums.sum(0))[1:] / (poor + good) - mean ** 2, 0))
    scale[scale < 1e-5] = 1.0
    # Mean products of two scaled measures, for each mark.
    spread = [(s[1:, 1:] / s[0, 0] - np.outer(m := s[0, 1:] / s[0, 0], mean) - np.outer(mean, m) + np.outer(mean, mean))
              / np.outer(scale, scale) for s in sums]
    weights = np.zeros(width)
    for _ in range(25):  # Newton steps on the mean logistic loss with a ridge
        groups = _score_groups(labelled, weights / scale, float(mean @ (weights / scale)))
        (low, x), (high, y) = ((n / n.sum(), (values - mean) / scale) for n, values in groups)
        wrong = 1 / (1 + np.exp(np.clip((y @ weights)[:, None] - x @ weights, -500, 500)))
        shares = high[:, None] * low
        lost, bend = shares * wrong, shares * wrong * (1 - wrong)
        slope = ridge * weights - lost.sum(1) @ y + lost.sum(0) @ x
        # How measures vary inside a group is taken as equal for all groups of a mark.
        inside = spread[0] - (x.T * low) @ x + spread[1] - (y.T * high) @ y
        across = y.T @ bend @ x
        curve = (y.T * bend.sum(1)) @ y + (x.T * bend.sum(0)) @ x - across - across.T + bend.sum() * inside
        move = np.linalg.solve(curve + ridge * np.eye(width), slope)
        weights -= move / max(1.0, np.abs(move).max())
        if np.abs(move).max() < 1e-3:
            break
    weights /= scale
    # The cut lies between the score that ends the share of poor documents and the next one.
    scores = labelled.select(_raw_score(weights).alias("score"))
    last = scores.agg(F.percentile_approx("score", float(poor / (poor + good)), 100_000)).first()[0]
    following = scores.filter(F.col("score") > last).agg(F.min("score")).first()[0]
    return QualityModel(weights, last if following is None else (last + following) / 2, 1.0)


def score(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score, predicted`` for each row of ``measured``."""
    value = 1 / (1 + F.exp((F.lit(model.cut) - _raw_score(model.weights)) / F.lit(model.spread)))
    return (measured.select("doc_id", value.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
