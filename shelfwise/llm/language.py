"""Language identification with error-correcting output codes.

Each language gets a codeword, a row of signs.  For each place of the
codewords one binary classifier tells the languages with a plus from those
with a minus by the 3-byte grams of a text.  A text gets the language whose
codeword costs least: each place adds the logistic loss of the classifier's
margin, weighted by how well that classifier separates its two sides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import slices, summed

BUCKETS = 1 << 16
UNDETERMINED = "und"

_LOWER = bytes(b + 32 if ord("A") <= b <= ord("Z") else
               b if b >= 128 or ord("a") <= b <= ord("z") else 32 for b in range(256))


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A matrix of signs: a row for each language, a column for each binary classifier.

    Up to six languages get every way to split them in two; more get random
    columns, the best of several draws by the least distance between rows.
    """
    if languages <= 6:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1).astype(np.int8)
    rng, places = np.random.default_rng(seed), int(np.ceil(10 * np.log2(languages)))
    best, distance = None, -1
    for _ in range(50):
        signs = rng.choice(np.array([-1, 1], np.int8), (languages, places))
        signs[0, (signs == signs[0]).all(0)] *= -1
        same = signs.astype(int) @ signs.T
        np.fill_diagonal(same, -places)
        if (places - same.max()) // 2 > distance:
            best, distance = signs, (places - same.max()) // 2
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords, and the classifiers' weight for each gram bucket."""

    languages: list[str]
    signs: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, totals: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, ...]:
        """Best language, its probability and its lead over the next, for each text."""
        margins = totals / np.sqrt(np.maximum(grams, 1))[:, None]
        losses = np.logaddexp(0, -margins[:, None, :] * self.signs) @ self.trust
        odds = np.exp(losses.min(1, keepdims=True) - losses)
        shares = odds / odds.sum(1, keepdims=True)
        ranked = np.sort(shares, 1)
        lead = ranked[:, -1] - (ranked[:, -2] if shares.shape[1] > 1 else 0)
        return losses.argmin(1), shares.max(1), lead


def _grams(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the 3-byte grams that start at each byte, and which of them lie in one text."""
    plain = np.frombuffer(text.tobytes().translate(_LOWER) + b"  ", np.uint8).astype(np.uint32)
    codes = plain[:-2] << np.uint32(16) | plain[1:-1] << np.uint32(8) | plain[2:]
    whole = np.ones(len(text), bool)
    for back in (1, 2):
        ends = offsets[1:] - back
        whole[ends[ends >= offsets[:-1]]] = False
    return (codes * np.uint32(2654435761)) >> np.uint32(16), whole


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row of ``docs`` that has a language.

    What reaches the driver is one count for each language and gram bucket,
    half a megabyte a language.  Without such rows the model knows no language
    and every text is undetermined.
    """
    known = docs.filter(F.col(lang).isNotNull()).select(F.col(text).alias("text"),
                                                        F.col(lang).alias("lang"))
    languages = sorted(row.lang for row in known.select("lang").distinct().collect())
    place = {language: i for i, language in enumerate(languages)}

    def count(batches):
        counts = np.zeros(len(languages) * BUCKETS, np.int64)
        for rows, data, offsets in slices(batches):
            buckets, whole = _grams(data, offsets)
            row = np.array([place[x] for x in rows.column("lang").to_pylist()], np.int64)
            keys = np.repeat(row * BUCKETS, np.diff(offsets)) + buckets
            counts += np.bincount(keys[whole], minlength=len(counts))
        return counts

    signs = codewords(len(languages))
    if not languages:
        return LanguageModel([], signs, np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    counts = summed(known, count, len(languages) * BUCKETS).reshape(-1, BUCKETS) + 0.05
    shares = counts / counts.sum(1, keepdims=True)
    plus, minus = ((signs == side).astype(float) for side in (1, -1))
    weights = (np.log(plus.T @ shares / np.maximum(plus.sum(0), 1)[:, None] + 1e-12)
               - np.log(minus.T @ shares / np.maximum(minus.sum(0), 1)[:, None] + 1e-12))
    separation = (signs * (shares @ weights.T)).mean(0)
    trust = separation / separation.sum() * len(separation) if len(separation) else separation
    return LanguageModel(languages, signs, weights.T.astype(np.float32), trust)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text",
             least_lead: float = 0.02) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``ambiguous`` to ``docs``.

    Columns of these names are replaced.  Texts that are null or have no letter
    are ``und`` with score 0.  ``ambiguous`` marks texts whose best language
    leads the next by less than ``least_lead`` of probability, and ``und``.
    """
    languages = np.array([*model.languages, UNDETERMINED], object)
    added = [("lang_pred", pa.string()), ("lang_score", pa.float64()), ("ambiguous", pa.bool_())]
    docs = docs.drop(*(name for name, _ in added))

    def predict(batches):
        for rows, data, offsets in slices(batches, text):
            sizes = np.diff(offsets)
            best = np.full(len(sizes), len(model.languages))
            score, lead = np.zeros(len(sizes)), np.zeros(len(sizes))
            letters = rows.column("_has_letter").to_numpy(zero_copy_only=False).astype(bool)
            if model.languages and letters.any():
                buckets, whole = _grams(data, offsets)
                values = model.weights[buckets]
                values[~whole] = 0
                full = sizes > 0
                totals = np.zeros((len(sizes), values.shape[1]))
                totals[full] = np.add.reduceat(values, offsets[:-1][full], 0)
                found = model.decode(totals, sizes - 2)
                best[letters], score[letters], lead[letters] = (x[letters] for x in found)
            unsure = lead < least_lead
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], pa.array(languages[best], pa.string()), pa.array(score),
                 pa.array(unsure)], [*rows.schema.names[:-1], *(name for name, _ in added)])

    schema = docs.schema
    for name, kind in zip(("lang_pred", "lang_score", "ambiguous"), ("string", "double", "boolean"),
                          strict=True):
        schema = schema.add(name, kind) if name not in schema.names else schema
    return docs.withColumn("_has_letter", has_letter(F.col(text))).mapInArrow(predict, schema)
