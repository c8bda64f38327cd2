"""A gated recurrent network over classes of tokens, trained by truncated backpropagation in numpy.

Many documents are read side by side in lanes.  A lane holds whole documents
one after the other; the state starts anew with each document and is carried
from one window of steps to the next, so a document of any length is scored as
one sequence in memory that depends on the window only.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

HIDDEN = 16
WINDOW = 16


def shapes(classes: int) -> list[tuple[int, int]]:
    """Input gates for each class, recurrent gates, output weights and output bias."""
    return [(classes, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (HIDDEN, classes), (1, classes)]


def start_weights(classes: int, seed: int = 3) -> np.ndarray:
    """All weights in one array; the outputs start at zero, so training starts from the table of followers."""
    rng = np.random.default_rng(seed)
    scale = (0.3, HIDDEN ** -0.5, 0.0, 0.0)
    return np.concatenate([(s * rng.standard_normal(shape)).ravel() for s, shape in zip(scale, shapes(classes), strict=True)])


def unpack(weights: np.ndarray, classes: int) -> list[np.ndarray]:
    sizes = np.cumsum([a * b for a, b in shapes(classes)])
    return [part.reshape(shape) for part, shape in zip(np.split(weights, sizes[:-1]), shapes(classes), strict=True)]


def lanes(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deal documents to lanes of about equal length: their order, and the start and length of each lane, longest first.

    The tokens are then laid out in this order of documents.
    """
    heap = [(0, lane) for lane in range(max(1, min(most, len(lengths))))]
    lane_of = np.zeros(len(lengths), np.int64)
    for document in np.argsort(-lengths, kind="stable"):
        held, lane = heap[0]
        lane_of[document] = lane
        heapq.heapreplace(heap, (held + int(lengths[document]), lane))
    size = np.bincount(lane_of, lengths, len(heap)).astype(np.int64)
    rank = np.empty(len(heap), np.int64)
    rank[np.argsort(-size, kind="stable")] = np.arange(len(heap))
    order = np.argsort(rank[lane_of], kind="stable")
    size = np.sort(size)[::-1]
    return order, np.cumsum(size) - size, size


def windows(start: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the tokens in each window, steps by lanes, and whether a lane still has a token there."""
    for at in range(0, int(size[0]) if len(size) else 0, WINDOW):
        active = int(np.searchsorted(-size, -at, "left"))
        step = at + np.arange(min(WINDOW, int(size[0]) - at))[:, None]
        inside = step < size[:active]
        yield np.where(inside, start[:active] + step, start[:active]), inside


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.tanh(0.5 * x, out=x)
    x += 1
    x *= 0.5
    return x


class Network:
    """The network with some weights: reads windows of classes and keeps the state of each lane."""

    def __init__(self, weights: np.ndarray, followers: np.ndarray):
        self.classes = len(followers)
        self.followers = followers.astype(np.float32)
        self.parts = [part.astype(np.float32) for part in unpack(weights, self.classes)]
        self.ones = np.ones(self.classes, np.float32)
        self._rooms: dict[str, np.ndarray] = {}

    def _room(self, name: str, *shape: int) -> np.ndarray:
        """An array to write to, the same memory in each window: fetching new memory takes longer than the sums."""
        size = int(np.prod(shape))
        if name not in self._rooms or len(self._rooms[name]) < size:
            self._rooms[name] = np.empty(size, np.float32)
        return self._rooms[name][:size].reshape(shape)

    def forward(self, before: np.ndarray, new: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step, from the classes ``before`` each token; ``new`` marks where documents start."""
        gates, recurrent, *_ = self.parts
        inputs = gates.take(before, 0, out=self._room("inputs", *before.shape, 3 * HIDDEN), mode="clip")
        states, saved = self._room("states", *before.shape, HIDDEN), []
        state = state[:before.shape[1]].copy()
        for t in range(len(before)):
            state[new[t]] = 0
            past = state @ recurrent
            both = _sigmoid(inputs[t, :, :2 * HIDDEN] + past[:, :2 * HIDDEN])
            keep, reset = both[:, :HIDDEN], both[:, HIDDEN:]
            fresh = np.tanh(inputs[t, :, 2 * HIDDEN:] + reset * past[:, 2 * HIDDEN:])
            saved.append((state, past[:, 2 * HIDDEN:], keep, reset, fresh))
            state = state - fresh
            state *= keep
            state += fresh
            states[t] = state
        return states, saved

    def chances(self, before: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Softmax over the classes: unnormalised chances and their sums, one row for each token."""
        _, _, out, bias = self.parts
        shape = before.size, self.classes
        scores = np.matmul(states.reshape(-1, HIDDEN), out, out=self._room("scores", *shape))
        scores += (self.followers + bias).take(before.ravel(), 0, out=self._room("known", *shape), mode="clip")
        if np.abs(out).sum(0).max() + bias.max() > 80:  # else no score can overflow, as states are below 1
            np.minimum(scores, 80, out=scores)
        np.exp(scores, out=scores)
        return scores, scores @ self.ones

    def backward(self, before, new, states, saved, wrong) -> list[np.ndarray]:
        """Gradients of all weights from the errors ``wrong`` of the outputs, cut off at the start of the window."""
        gates, recurrent, out, _ = self.parts
        flat = states.reshape(-1, HIDDEN)
        to_states = np.matmul(wrong, out.T, out=self._room("errors", *flat.shape)).reshape(states.shape)
        inputs = self._room("gates", *before.shape, 3 * HIDDEN)
        by_recurrent, later = np.zeros_like(recurrent), np.zeros_like(states[0])
        for t in reversed(range(len(before))):
            state, past, keep, reset, fresh = saved[t]
            later += to_states[t]
            rest = later * (1 - keep)
            to_fresh = rest * (1 - fresh * fresh)
            to_past = inputs[t]
            np.multiply(rest * keep, state - fresh, out=to_past[:, :HIDDEN])
            np.multiply(to_fresh * reset, past * (1 - reset), out=to_past[:, HIDDEN:2 * HIDDEN])
            np.multiply(to_fresh, reset, out=to_past[:, 2 * HIDDEN:])
            by_recurrent += state.T @ to_past
            later *= keep
            later += to_past @ recurrent.T
            later[new[t]] = 0
            to_past[:, 2 * HIDDEN:] = to_fresh
        order = np.argsort(before.ravel(), kind="stable")
        kinds, first = np.unique(before.ravel()[order], return_index=True)
        by_class = np.zeros_like(gates)
        by_class[kinds] = np.add.reduceat(
            inputs.reshape(-1, 3 * HIDDEN).take(order, 0, out=self._room("inputs", before.size, 3 * HIDDEN), mode="clip"), first)
        return [by_class, by_recurrent, flat.T @ wrong, wrong.sum(0, keepdims=True)]


def _laid_out(sequences: list[np.ndarray], first: int, most: int):
    """Tokens in the order of their lanes, the class before each, where documents start, and the lanes."""
    lengths = np.array([len(s) for s in sequences], np.int64)
    order, start, size = lanes(lengths, most)
    tokens = np.concatenate([sequences[i] for i in order])
    begins = np.cumsum(lengths[order]) - lengths[order]
    new = np.zeros(len(tokens), bool)
    new[begins] = True
    before = np.roll(tokens, 1)
    before[new] = first
    return tokens, before, new, order, begins, start, size


def train(weights: np.ndarray, followers: np.ndarray, sequences: list[np.ndarray], first: int,
          rate: float = 0.01, most: int = 256) -> np.ndarray:
    """One pass over some documents (arrays of classes, not empty), with steps scaled as by Adam."""
    network = Network(weights, followers)
    tokens, before, new, _, _, start, size = _laid_out(sequences, first, most)
    means, squares = ([np.zeros_like(part) for part in network.parts] for _ in range(2))
    state, step = np.zeros((len(start), HIDDEN), np.float32), 0
    for places, inside in windows(start, size):
        past, begins = before[places].astype(np.int64), new[places]
        states, saved = network.forward(past, begins, state)
        wrong, total = network.chances(past, states)
        weight = (inside.ravel() / inside.sum()).astype(np.float32)
        wrong *= (weight / total)[:, None]
        wrong[np.arange(len(wrong)), tokens[places].ravel()] -= weight
        state, step = states[-1], step + 1
        for part, slope, mean, square in zip(
                network.parts, network.backward(past, begins, states, saved, wrong), means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            part -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return np.concatenate([part.ravel() for part in network.parts]).astype(np.float64)


def log_likelihoods(weights: np.ndarray, followers: np.ndarray, sequences: list[np.ndarray], first: int,
                    most: int = 512) -> np.ndarray:
    """The natural log chance of each whole document (arrays of classes, not empty)."""
    network = Network(weights, followers)
    tokens, before, new, order, begins, start, size = _laid_out(sequences, first, most)
    found, state = np.zeros(len(tokens)), np.zeros((len(start), HIDDEN), np.float32)
    for places, inside in windows(start, size):
        past = before[places].astype(np.int64)
        states, _ = network.forward(past, new[places], state)
        chance, total = network.chances(past, states)
        own = np.log(chance[np.arange(len(chance)), tokens[places].ravel()]) - np.log(total)
        found[places[inside]] = own.reshape(places.shape)[inside]
        state = states[-1]
    sums = np.empty(len(sequences))
    sums[order] = np.add.reduceat(found, begins)
    return sums
