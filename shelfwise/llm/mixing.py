"""Logistic context mixing over the bits of words.

Each bit of a word's bytes is predicted from hashed contexts of one to four
bytes before it.  The predictions are mixed in the logistic domain by weights
that a gate selects (place in the word).  The weights are those that predict all
words best: sums over any split of the words tell the next step towards them.
Arrays run over many words at once, so the work stays vectorized.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

ORDERS = (1, 2, 3, 4)
SLOTS = 1 << 18
GATES = 12
#: The weights start equal, and are held there as if by this many bits.
EVEN, HOLD = 1 / len(ORDERS), 100.0
RUN = 1 << 17
_MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 62, len(ORDERS), dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all words, a space closing each, and where each begins."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    return data, np.r_[0, np.cumsum(sizes)]


def walk(words: list[bytes], visit: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], None]) -> None:
    """Call ``visit`` (word numbers, table slots per order, bits, places in the word) until it saw every bit of all words.

    A context reaches back a few bytes only, so any run of bytes can be visited at once, however long a word is.
    """
    data, starts = _letters(words)
    for first in range(0, len(data), RUN):
        at = np.arange(first, min(first + RUN, len(data)))
        word = np.searchsorted(starts, at, side="right") - 1
        place = at - starts[word]
        # each order's context: its last bytes, the newest first
        past, recent = np.zeros((len(ORDERS), len(at)), np.uint64), np.zeros(len(at), np.uint64)
        for back in range(1, max(ORDERS) + 1):
            recent = np.where(place >= back, recent * np.uint64(257) + data[at - back] + np.uint64(1), recent)
            if back in ORDERS:
                past[ORDERS.index(back)] = recent * _MULTIPLIERS[ORDERS.index(back)]
        letter, node = data[at].astype(np.uint64), np.ones(len(at), np.uint64)
        for shift in range(7, -1, -1):
            bit = (letter >> np.uint64(shift)) & np.uint64(1)
            slots = (((past + node * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(46)).astype(np.int64)
            visit(word, slots, bit.astype(np.int64), place)
            node = node * np.uint64(2) + bit


def count_contexts(words: list[bytes]) -> np.ndarray:
    """How often each context saw a 0 and a 1: float32 array (order, slot, bit)."""
    counts = np.zeros(len(ORDERS) * SLOTS * 2, np.int64)
    offsets = np.arange(len(ORDERS))[:, None] * SLOTS
    walk(words, lambda _, slots, bit, place: np.add.at(counts, (((slots + offsets) * 2) + bit).ravel(), 1))
    return counts.astype(np.float32).reshape(len(ORDERS), SLOTS, 2)


def stretched(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-odds of a 1, weaker when little was seen."""
    return np.log((ones + 0.4) / (zeros + 0.4))


def _mix(weights: np.ndarray, gate: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Log-odds of a 1 by all orders together."""
    return sum(weights[gate, k] * inputs[k] for k in range(len(ORDERS)))


def weight_sums(words: list[bytes], counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What ``words`` say about the weights (gate, order), each word predicted without its own counts.

    Per gate a square of sums over all bits: the curvature of the loss, in the
    last column the way to a lower loss, and in the corner the loss itself.
    """
    size, orders = len(ORDERS), np.arange(len(ORDERS))[:, None]
    sums = np.zeros((GATES, size + 1, size + 1))

    def add(_, slots: np.ndarray, bit: np.ndarray, place: np.ndarray) -> None:
        zeros, ones = counts[orders, slots, 0] - (1 - bit), counts[orders, slots, 1] - bit
        inputs = stretched(np.maximum(zeros, 0), np.maximum(ones, 0))
        gate = np.minimum(place, GATES - 1)
        share = 1 / (1 + np.exp(-np.clip(_mix(weights, gate, inputs), -30, 30)))
        over = lambda values: np.bincount(gate, values, GATES)
        for i in range(size):
            curved = inputs[i] * share * (1 - share)
            for j in range(i + 1):
                sums[:, i, j] += over(curved * inputs[j])
            sums[:, i, size] += over(inputs[i] * (bit - share))
        sums[:, size, size] -= over(np.log(np.where(bit == 1, share, 1 - share)))

    walk(words, add)
    for i in range(size):
        sums[:, :i, i] = sums[:, i, :i]
    return sums


def fit_weights(sums_of: Callable[[np.ndarray], np.ndarray], passes: int = 8) -> np.ndarray:
    """The weights (gate, order) of least loss by Newton's method; ``sums_of`` gives :func:`weight_sums` over all words."""
    size = len(ORDERS)
    best = weights = np.full((GATES, size), EVEN)
    least, step = np.full(GATES, np.inf), np.zeros((GATES, size))
    for _ in range(passes):
        sums = sums_of(weights)
        loss = sums[:, size, size] + HOLD / 2 * ((weights - EVEN) ** 2).sum(axis=1)
        better = loss <= least
        downhill = sums[:, :size, size] - HOLD * (weights - EVEN)
        newton = np.linalg.solve(sums[:, :size, :size] + HOLD * np.eye(size), downhill[..., None])[..., 0]
        best, least = np.where(better[:, None], weights, best), np.minimum(loss, least)
        step = np.where(better[:, None], newton, step / 2)  # a step that went too far is tried again at half its length
        weights = best + step
        if better.all() and (newton * downhill).sum() <= 1e-3 * loss.sum():
            return weights
    return best


def word_scores(words: list[bytes], odds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log10 probability of each word's bytes and its end; ``odds`` are the stretched counts."""
    total, orders = np.zeros(len(words)), np.arange(len(ORDERS))[:, None]

    def add(word: np.ndarray, slots: np.ndarray, bit: np.ndarray, place: np.ndarray) -> None:
        mixed = _mix(weights, np.minimum(place, GATES - 1), odds[orders, slots])
        first = word[0]
        found = np.bincount(word - first, np.logaddexp(0, np.where(bit == 1, -mixed, mixed)))
        total[first:first + len(found)] -= found

    walk(words, add)
    return total / np.log(10)
