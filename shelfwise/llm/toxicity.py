"""Toxicity of texts, seen through disguised spelling.

Writers hide abuse as ``1d10t``, ``i d i o t`` or ``idiooot``.  Such a
spelling is taken as a noisy copy of a plain word: every symbol may stand for
a few letters, every long repetition for one or two, and the Viterbi algorithm
picks the reading that a character model of the corpus finds likeliest.  Then
the plain text and the restored words are scored together: each short gram
has a chance of being in a toxic text, learnt from labels, and the most telling
grams decide.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import marked, slices, summed, word_spans

# Buckets for each of the two kinds of grams, and of both with one that stays empty.
BUCKETS = 1 << 20
GRAMS = 2 * BUCKETS + 1

# At most this many labelled rows are used, those with the smallest hash of their id.
LABELLED_ROWS = 40_000

# Letters that a digit or symbol may stand for.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "il", "|": "il", "+": "t"}

_LETTERS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
_APART = bytes(b for b in range(256) if b not in _LETTERS + "".join(READINGS).encode())
_PLAIN = bytes(b + 32 if ord("A") <= b <= ord("Z") else
               b if b >= 128 or ord("a") <= b <= ord("z") else 32 for b in range(256))
_CLASS = bytes(_PLAIN[b] - 96 if _PLAIN[b] in _LETTERS else 0 for b in range(256))


def character_model(docs: DataFrame) -> np.ndarray:
    """Log chance of a letter after two others, from all texts: a 27 x 27 x 27 table.

    Place 0 stands for whatever is no letter from a to z.
    """
    def count(batches):
        counts = np.zeros(27 ** 3, np.int64)
        for _, data, _ in slices(batches):
            kinds = np.frombuffer(data.tobytes().translate(_CLASS), np.uint8).astype(np.int16)
            codes = (kinds[:-2] * 27 + kinds[1:-1]) * np.int16(27) + kinds[2:] if len(kinds) > 2 else kinds[:0]
            counts += np.bincount(codes, minlength=27 ** 3)
        return counts

    counts = summed(docs.select("text"), count, 27 ** 3).reshape(27, 27, 27) + 0.1
    return np.log(counts / counts.sum(2, keepdims=True))


def restore(word: str, model: list[list[list[float]]]) -> str:
    """The likeliest plain word behind a disguised one (letters and keys of READINGS only).

    A run of three or more equal characters stands for one or two letters.  Each
    path points back to the one it continues, so the work grows with the length.
    """
    steps: list[list[str]] = []
    at = 0
    while at < len(word):
        run = at
        while run < len(word) and word[run] == word[at]:
            run += 1
        letters = READINGS.get(word[at], word[at])
        if run - at >= 3:
            steps.append([letter * n for letter in letters for n in (1, 2)])
        else:
            steps += [list(letters)] * (run - at)
        at = run
    paths: dict = {(0, 0): (0.0, None)}
    for options in [*steps, ["`"]]:  # the character before a: place 0, the end of the word
        found: dict = {}
        for (first, second), (chance, before) in paths.items():
            for option in options:
                a, b, total = first, second, chance
                for letter in option:
                    c = ord(letter) - 96
                    total += model[a][b][c]
                    a, b = b, c
                if (a, b) not in found or total > found[a, b][0]:
                    found[a, b] = (total, (before, option))
        paths = found
    _, (path, _) = max(paths.values(), key=lambda found: found[0])
    plain = []
    while path:
        path, option = path
        plain.append(option)
    return "".join(reversed(plain))


def disguised_words(text: np.ndarray, offsets: np.ndarray) -> list[tuple[int, str]]:
    """Spellings that may hide a word: (number of the text, word in small letters).

    Those are words with both a letter and a symbol of READINGS, words with
    three equal letters in a row, and three or more single letters with single
    separators between them.
    """
    letter = marked(text, _LETTERS)
    lower = np.frombuffer(text.tobytes().translate(_PLAIN), np.uint8)
    thrice = np.zeros(len(text), bool)
    thrice[:-2] = letter[:-2] & (lower[:-2] == lower[1:-1]) & (lower[1:-1] == lower[2:])
    starts, ends, bounds = word_spans(text, offsets, _APART)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    letters, repeats = (np.concatenate([[0], np.cumsum(kind)]) for kind in (letter, thrice))
    own = letters[ends] - letters[starts]
    some = (own > 0) & (own < ends - starts) | (repeats[np.maximum(ends - 2, starts)] > repeats[starts])
    found = [(t, text[a:b].tobytes().decode("ascii").lower())
             for t, a, b in zip(text_of[some], starts[some], ends[some], strict=True)]
    single = (ends - starts == 1)
    near = np.zeros(len(starts), bool)
    near[1:] = single[1:] & single[:-1] & (starts[1:] - ends[:-1] == 1) & (text_of[1:] == text_of[:-1])
    runs = np.flatnonzero(np.diff(np.concatenate([[False], near, [False]]).astype(np.int8)))
    for first, last in zip(runs[::2] - 1, runs[1::2], strict=True):
        places = starts[first:last]
        if len(places) >= 3:
            found.append((text_of[first], text[places].tobytes().decode("ascii").lower()))
    return found


def _grams(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Two buckets for each byte: of the 5 bytes from it on, and of a word's first 8 from a space on.

    Grams that reach into the next text, and bytes at which no word begins, get
    the last bucket, which stands for nothing.
    """
    plain = np.frombuffer(text.tobytes().translate(_PLAIN) + bytes(8), np.uint8)
    n = len(text)
    eights = np.ndarray((n,), "<u8", plain, 0, (1,))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)
    found = np.full((n, 2), GRAMS - 1, np.int64)
    for column, width, use in ((0, 5, left >= 5), (1, 8, (left >= 8) & (plain[:n] == 32) & (plain[1:n + 1] != 32))):
        codes = eights[use] << np.uint64(64 - 8 * width)
        codes = (codes ^ codes >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
        found[use, column] = (codes >> np.uint64(44)).astype(np.int64) + column * BUCKETS
    return found


@dataclass
class ToxicityModel:
    """Chances by gram bucket, the character model, and the curve from evidence to score."""

    chances: np.ndarray
    characters: np.ndarray
    slope: float
    shift: float


def _with_restored(data, offsets, characters, remembered):
    """The texts with their restored words behind them, a space around each."""
    found = disguised_words(data, offsets)
    if not found:
        return data, offsets
    model = characters.tolist()
    extra: dict[int, list[str]] = {}
    for text, word in found:
        plain = remembered.get(word)
        if plain is None:
            plain = restore(word, model)
            if len(remembered) > 100_000:
                remembered.clear()
            if len(word) <= 40:  # longer ones seldom come again
                remembered[word] = plain
        extra.setdefault(int(text), []).append(plain)
    parts = []
    for i in range(len(offsets) - 1):
        parts.append(data[offsets[i]:offsets[i + 1]].tobytes()
                     + (f" {' '.join(extra[i])} ".encode() if i in extra else b""))
    return (np.frombuffer(b"".join(parts), np.uint8),
            np.concatenate([[0], np.cumsum([len(part) for part in parts])]))


def _strongest(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The largest value within each text, 0 for an empty one."""
    best, full = np.zeros(len(offsets) - 1), np.diff(offsets) > 0
    if full.any():
        best[full] = np.maximum.reduceat(values, offsets[:-1][full])
    return best


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS,
        prior: float = 4.0) -> ToxicityModel:
    """Learn from the texts that ``labels`` (doc_id, toxic) marks 0 or 1.

    The character model covers all texts.  At most ``rows`` labelled documents
    take part, those with the smallest hash of their id.  ``prior`` is the
    number of texts that a gram's chance starts from, at the general rate.
    """
    characters = character_model(docs)
    chosen = (labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    marked_texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def count(batches):
        counts, remembered = np.zeros(2 * GRAMS + 2, np.int64), {}
        for part, data, offsets in slices(batches):
            toxic = part.column("toxic").to_numpy().astype(np.int64)
            data, offsets = _with_restored(data, offsets, characters, remembered)
            grams = _grams(data, offsets)
            text = np.repeat(np.arange(len(toxic)), np.diff(offsets))[:, None]
            once = np.unique((text * GRAMS + grams)[grams < GRAMS - 1])
            counts[:-2] += np.bincount(toxic[once // GRAMS] * GRAMS + once % GRAMS,
                                       minlength=2 * GRAMS)
            counts[-2:] += np.bincount(toxic, minlength=2)
        return counts

    counts = summed(marked_texts, count, 2 * GRAMS + 2)
    clean, toxic, texts = counts[:GRAMS], counts[GRAMS:-2], counts[-2:]
    rate = (texts[1] + 1) / (texts.sum() + 2)
    chances = ((toxic + prior * rate) / (toxic + clean + prior)).astype(np.float32)
    chances[-1] = 0
    # A marked text is judged by what the other texts say: its own count is taken out.
    without = {0: ((toxic + prior * rate) / np.maximum(toxic + clean - 1 + prior, prior)).astype(np.float32),
               1: ((np.maximum(toxic - 1, 0) + prior * rate)
                   / np.maximum(toxic + clean - 1 + prior, prior)).astype(np.float32)}

    without[0][-1] = without[1][-1] = 0

    def judge(batches):
        remembered = {}
        for part, data, offsets in slices(batches):
            label = part.column("toxic").to_numpy().astype(np.int64)
            data, offsets = _with_restored(data, offsets, characters, remembered)
            grams = _grams(data, offsets)
            found = np.where(label == 1, *(_strongest(without[k][grams].max(1), offsets) for k in (1, 0)))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(label)], ["evidence", "toxic"])

    judged = marked_texts.mapInArrow(judge, "evidence double, toxic long").toPandas()
    slope, shift = _curve(judged["evidence"].to_numpy(), judged["toxic"].to_numpy(), rate)
    return ToxicityModel(chances, characters, slope, shift)


def _logit(chance: np.ndarray) -> np.ndarray:
    chance = np.clip(chance, 1e-4, 1 - 1e-4)
    return np.log(chance / (1 - chance))


def _curve(evidence: np.ndarray, toxic: np.ndarray, rate: float) -> tuple[float, float]:
    """Logistic regression of the label on the evidence: (slope, shift)."""
    if len(set(toxic.tolist())) < 2:
        return 0.0, float(_logit(np.array(rate)))
    x = np.stack([_logit(evidence), np.ones(len(evidence))], 1)
    weights = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (chance - toxic) + 0.1 * weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(2)
        move = np.linalg.solve(curve, slope)
        weights -= move / max(1.0, np.abs(move).max())
    return float(max(weights[0], 0.0)), float(weights[1])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` (0 to 1, higher: likelier toxic) for each row; null texts count as empty."""
    chances, characters, slope, shift = model.chances, model.characters, model.slope, model.shift

    def judge(batches):
        remembered = {}
        for part, data, offsets in slices(batches):
            data, offsets = _with_restored(data, offsets, characters, remembered)
            grams = _grams(data, offsets)
            found = _strongest(chances[grams].max(1), offsets)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(1 / (1 + np.exp(-slope * _logit(found) - shift)))],
                ["doc_id", "score"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    return docs.select("doc_id", "text").mapInArrow(judge, schema)
