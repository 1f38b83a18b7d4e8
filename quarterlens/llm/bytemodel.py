"""Byte model: logistic mixing of bit predictors over the bytes before each byte of a text.

A text is predicted byte by byte up to its end, across the limits of words and
lines, and each byte as eight binary decisions. For every context length there is one
predictor: the share of ones seen after the same last bytes and the same first
bits. Their logits are added with weights that depend on the longest context known, and
the result is refined by how often such predictions came true.

All that the model says about a byte follows from its window: the byte and the
``LENGTHS - 1`` bytes before it. So the model works on the different windows
with their counts, which are exact, and a text's score is a sum over its windows. In
a window's number the predicted byte comes first, then the bytes before it, nearest first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LENGTHS = 6
BEFORE = LENGTHS - 1
# UTF-8 never has this byte. It ends a text and stands before its first byte.
EDGE = b"\xff"
LEVELS = 33
REACH = 8.0
# Counts of contexts up to this length are held by every task. Windows that
# share one byte more than that are handled together.
SHORT = 2


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the joined texts, whether each belongs to a text, and each text's first place."""
    edge = EDGE * BEFORE
    joined = b"".join((bytes(7 - BEFORE), edge, *(part for text in texts for part in (text, edge))))
    found = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,)) >> np.uint64(8 * (8 - LENGTHS))
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + BEFORE)
    own = np.ones(len(found), bool)
    for back in range(1, BEFORE):
        own[ends - back] = False
    return found.view(np.int64), own, np.append(0, ends)[:-1]


def context_keys(found: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes before each window's byte, followed by that byte."""
    before = (found & ((1 << 8 * BEFORE) - 1)) >> 8 * (BEFORE - length)
    return before << 8 | found >> 8 * BEFORE


def prefix_counts(keys: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each key's context occurs with the first 0 to 8 bits of its byte: nine rows."""
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    out = np.empty((9, len(keys)))
    for bits in range(9):
        part = keys >> (8 - bits)
        group = np.cumsum(np.diff(part, prepend=part[:1]) != 0)
        out[bits, order] = np.bincount(group, times)[group]
    return out


@dataclass
class ByteModel:
    """short: keys and prefix counts of short contexts; weights by longest known context; refinement counts."""
    short: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray
    refined: np.ndarray


def empty_model(keys: np.ndarray, times: np.ndarray) -> ByteModel:
    """A model that has not learned its weights; ``keys`` have ``SHORT`` bytes before the predicted one."""
    short = []
    for length in range(SHORT + 1):
        own = (keys >> 8 * (SHORT - length + 1)) << 8 | keys & 255
        different, place = np.unique(own, return_inverse=True)
        short.append((different, prefix_counts(different, np.bincount(place, times, len(different)))))
    return ByteModel(short, np.full((LENGTHS + 1, LENGTHS), 1.5 / LENGTHS), np.zeros((LENGTHS + 1, LEVELS, 2)))


def _bits(model: ByteModel, found: np.ndarray, times: np.ndarray, left_out: int):
    """For each of the eight bit places: the predictors' logits, the longest known context, the bits.

    ``found`` has all windows that share their last ``SHORT + 1`` bytes before
    the predicted one. ``left_out`` occurrences of each window are not counted for itself.
    """
    counts = []
    for length in range(LENGTHS):
        keys = context_keys(found, length)
        if length <= SHORT:
            different, known = model.short[length]
            counts.append(known[:, np.searchsorted(different, keys)])
        else:
            counts.append(prefix_counts(keys, times))
    seen = np.maximum(np.stack(counts, axis=1) - left_out, 0)
    for place in range(8):
        bits = found >> (8 * BEFORE + 7 - place) & 1
        same, other = seen[place + 1], seen[place] - seen[place + 1]
        logits = np.log((same + 0.05) / (other + 0.05)) * (2 * bits - 1)
        gate = ((same + other >= 1) * np.arange(1, LENGTHS + 1)[:, None]).max(axis=0)
        yield np.clip(logits, -REACH, REACH), gate, bits


def _mixed(model: ByteModel, logits: np.ndarray, gate: np.ndarray) -> np.ndarray:
    return np.clip(np.einsum("on,no->n", logits, model.weights[gate]), -REACH, REACH)


def _level(logit: np.ndarray) -> np.ndarray:
    return np.rint((logit + REACH) / (2 * REACH) * (LEVELS - 1)).astype(np.int64)


def slopes(model: ByteModel, found: np.ndarray, times: np.ndarray) -> np.ndarray:
    """What a Newton step for the weights sums up over all windows: by longest known context, slope and curvature.

    Each occurrence is predicted from all others.
    """
    out = np.zeros((LENGTHS + 1, LENGTHS, LENGTHS + 1))
    for logits, gate, bits in _bits(model, found, times, 1):
        one = 1 / (1 + np.exp(-_mixed(model, logits, gate)))
        for known in np.unique(gate[times > 0]):
            same = (gate == known) & (times > 0)
            x, p, n = logits[:, same], one[same], times[same]
            out[known, :, 0] += x @ (n * (bits[same] - p))
            out[known, :, 1:] += (x * (n * p * (1 - p))) @ x.T
    return out


def step(model: ByteModel, total: np.ndarray) -> None:
    """Move the weights by the sums of ``slopes``; where little was seen they hardly move."""
    for known in range(LENGTHS + 1):
        model.weights[known] += np.linalg.solve(total[known, :, 1:] + 10 * np.eye(LENGTHS), total[known, :, 0])


def outcomes(model: ByteModel, found: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often predictions of each level came true, by longest known context."""
    out = np.zeros(model.refined.size)
    for logits, gate, bits in _bits(model, found, times, 1):
        place = (gate * LEVELS + _level(_mixed(model, logits, gate))) * 2 + bits
        out += np.bincount(place, times, len(out))
    return out.reshape(model.refined.shape)


def log10_probabilities(model: ByteModel, found: np.ndarray, times: np.ndarray) -> np.ndarray:
    """log10 of the probability of each window's byte after the bytes before it; over all bytes they add up to 1."""
    total = np.zeros(len(found))
    seen = model.refined.sum(axis=2)
    rate = (model.refined[..., 1] + 0.5) / (seen + 1)
    for logits, gate, bits in _bits(model, found, times, 0):
        logit = _mixed(model, logits, gate)
        place = gate, _level(logit)
        # Where few such predictions were seen, the refinement hardly moves the mixed one.
        trust = 0.5 * seen[place] / (seen[place] + 100)
        one = (1 - trust) / (1 + np.exp(-logit)) + trust * rate[place]
        total += np.log10(np.where(bits == 1, one, 1 - one))
    return total


def _place(found: np.ndarray, level: int, bits: int) -> np.ndarray:
    factor = np.uint64(0x9E3779B97F4A7C15 * (2 * level + 1) & (1 << 64) - 1)
    return ((found.view(np.uint64) * factor) >> np.uint64(64 - bits)).view(np.int64)


class Lookup:
    """Values by window: hashed tables, each for the windows whose place was taken in the one before."""

    def __init__(self, found: np.ndarray, values: np.ndarray) -> None:
        self.tables = []
        while len(found):
            bits = max(4, len(found).bit_length() + 1)
            keys, held = np.full(1 << bits, -1), np.zeros(1 << bits, np.float32)
            place = _place(found, len(self.tables), bits)
            keys[place], held[place] = found, values
            self.tables.append((keys, held))
            lost = keys[place] != found
            found, values = found[lost], values[lost]

    def get(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each window, 0 for unknown ones, and the places of these."""
        out, left = np.zeros(len(found)), np.arange(len(found))
        for level, (keys, held) in enumerate(self.tables):
            place = _place(found, level, len(keys).bit_length() - 1)
            hit = keys[place] == found
            out[left[hit]] = held[place[hit]]
            found, left = found[~hit], left[~hit]
        return out, left
