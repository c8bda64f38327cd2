"""The language model: exact counts, a slow reading of the same network, and held-out likelihood."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import likelihood, recurrent

SCHEMA = "doc_id long, text string, learn boolean"


def made_up_texts(n):
    """Two made-up languages: a model that reads on knows which words to expect."""
    rng = random.Random(7)
    words = [[a + b + end for a in "kmst" for b in "aeiou" for end in ends] for ends in (("lo", "ri", "."), ("nk", "sch", ","))]
    return [" ".join(rng.choices(words[i % 2], k=rng.randint(20, 60))) for i in range(n)]


def test_counts_are_exact_and_reading_on_beats_counting(spark):
    texts = [*made_up_texts(400), None, "", " \n", "NEW Words", "new words", "x" * 5000, "é É"]
    rows = [(i, text, i % 5 > 0) for i, text in enumerate(texts)] + [(None, "KALO", None)]
    got = {r.doc_id: r for r in likelihood.score_documents(
        spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}

    def tokens(text):
        small = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", small), None]

    count = Counter(token for _, text, learn in rows if learn for token in tokens(text))
    total, different = sum(count.values()), len(count)
    assert len(got) == len(rows)
    for i, text, learn in rows:
        own, row = tokens(text), got[i]
        base = sum(math.log10((count[t] + 0.1) / (total + 0.1 * (different + 1))) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(count[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(base, abs=1e-9) and row.learn == bool(learn) and row.score <= 0
    held = [got[i] for i in range(0, 400, 5)]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_documents_read_in_lanes_score_as_read_one_by_one():
    rng = np.random.default_rng(1)
    classes = 7
    followers = np.log(rng.dirichlet(np.ones(classes), classes))
    weights = rng.standard_normal(len(recurrent.start_weights(classes))) * 0.5
    documents = [rng.integers(0, classes, n).astype(np.uint8) for n in (1, 2, 40, 3, 17, 16, 90)]
    gates, recur, out, bias = recurrent.unpack(weights, classes)
    size, want = recurrent.HIDDEN, []
    for document in documents:
        state, before, total = np.zeros(size), 0, 0.0
        for token in document:
            own, past = gates[before], state @ recur
            keep, reset = (1 / (1 + np.exp(-(own + past)[k * size:(k + 1) * size])) for k in (0, 1))
            state = keep * state + (1 - keep) * np.tanh(own[2 * size:] + reset * past[2 * size:])
            scores = followers[before] + state @ out + bias[0]
            total += scores[token] - np.log(np.exp(scores).sum())
            before = token
        want.append(total)
    for most in (1, 3, 512):
        assert recurrent.log_likelihoods(weights, followers, documents, 0, most) == pytest.approx(want, rel=1e-4)


def test_gradients_are_those_of_small_changes():
    rng = np.random.default_rng(2)
    classes = 5
    followers = np.log(rng.dirichlet(np.ones(classes), classes))
    weights = rng.standard_normal(len(recurrent.start_weights(classes))) * 0.5
    document = rng.integers(0, classes, recurrent.WINDOW).astype(np.uint8)
    before, new = np.append(0, document[:-1])[:, None], np.arange(len(document))[:, None] == 0
    network = recurrent.Network(weights, followers)
    states, saved = network.forward(before, new, np.zeros((1, recurrent.HIDDEN), np.float32))
    wrong, total = network.chances(before, states)
    wrong /= total[:, None]
    wrong[np.arange(len(wrong)), document] -= 1
    slopes = np.concatenate([part.ravel() for part in network.backward(before, new, states, saved, wrong)])
    for i in rng.choice(len(weights), 40, replace=False):
        moved = [weights + sign * 0.01 * (np.arange(len(weights)) == i) for sign in (1, -1)]
        up, down = (recurrent.log_likelihoods(w, followers, [document], 0)[0] for w in moved)
        assert slopes[i] == pytest.approx((down - up) / 0.02, abs=0.02)


def test_nothing_to_learn_from_or_to_score(spark):
    assert likelihood.score_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = likelihood.score_documents(spark.createDataFrame([(1, "a b", False), (2, None, None)], SCHEMA)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows} == {(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)}
