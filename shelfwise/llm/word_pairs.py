"""What the word before tells about the next one, and how far to trust it, learnt along each text.

A pair of neighbouring words is known by a hash.  Its number of uses in the
training texts over those of its first word predicts the second word.  Whether
to believe that or the words' plain frequencies is a binary prediction for every
token: several signs are combined in the logistic domain by weights that a gate
selects (how often the word before was seen), and after each block of tokens
the text's own weights take a gradient step on what turned out to be right.
"""

from __future__ import annotations

import numpy as np

from .hashing import mixed

BLOCK = 32
RATE = 0.1
RECENT = 16
#: The word before was seen: never, once, up to 3, 15, 255 times, more often.
_GATES = np.array([1, 2, 4, 16, 256])
#: Where the weights of each text start, for the signs in :func:`_signs`.
_START = np.array([-1.0, 0.5, 0.5, 0.5], np.float32)


def pair_keys(tokens: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """A key of ``bits`` bits for each token with the one before it; a text begins after the end of another."""
    own = hashes[tokens].astype(np.uint64)
    return mixed(np.r_[own[-1:], own[:-1]] * np.uint64(0x9E3779B97F4A7C15) + own) >> np.uint64(64 - bits)


def numbered(keys: np.ndarray) -> np.ndarray:
    """Each key's number among the distinct keys in order."""
    order = np.argsort(keys)
    keys = keys[order]
    number = np.cumsum(np.r_[False, keys[1:] != keys[:-1]], dtype=np.uint32)
    out = np.empty_like(number)
    out[order] = number
    return out


def _stretch(share: np.ndarray) -> np.ndarray:
    return np.log(share / (1 - share)).astype(np.float32)


def _signs(hit: np.ndarray, seldom: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per token: a constant; how often pairs were known of late, in the text so far, and of late after seldom words (log-odds)."""
    first = np.repeat(starts, sizes)
    here = np.arange(len(hit))
    recent = np.maximum(here - RECENT, first)

    def share(of: np.ndarray, among: np.ndarray, since: np.ndarray) -> np.ndarray:
        hits, tries = (np.r_[0, np.cumsum(x, dtype=np.int32)] for x in (of, among))
        return _stretch((hits[here] - hits[since] + 0.4) / (tries[here] - tries[since] + 0.8))

    every = np.ones(len(hit), bool)
    return np.stack([every.astype(np.float32), share(hit, every, recent), share(hit, every, first), share(hit & seldom, seldom, recent)], axis=1)


def trust(from_pair: np.ndarray, plain: np.ndarray, before: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How far to trust each token's probability ``from_pair`` over its ``plain`` one, judged by the tokens before it only."""
    signs = _signs(from_pair > 0, (before > 0) & (before < 16), starts, sizes)
    gate = np.searchsorted(_GATES, before, side="right")
    out = np.empty(len(from_pair))
    longest_first = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[longest_first], sizes[longest_first]
    gates, kinds = len(_GATES) + 1, len(_START)
    weights = np.tile(_START, (len(sizes) * gates, 1))
    for done in range(0, int(sizes.max(initial=0)), BLOCK):
        active = int(np.searchsorted(-sizes, -done))
        place = np.arange(done, done + BLOCK)
        fits = place < sizes[:active, None]
        at = (starts[:active, None] + place)[fits]
        row = np.repeat(np.arange(active) * gates, fits.sum(axis=1)) + gate[at]
        sign = signs[at]
        share = 1 / (1 + np.exp(-np.clip(np.einsum("ij,ij->i", weights[row], sign), -12, 12)))
        out[at] = share
        right = share * from_pair[at]
        error = right / (right + (1 - share) * plain[at]) - share
        for k in range(kinds):
            weights[:active * gates, k] += RATE * np.bincount(row, error * sign[:, k], active * gates)
    return out
