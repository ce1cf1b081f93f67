"""Fitted tree ensembles on binned features, and their scores.

A model is a dictionary of arrays: the ``roots`` of its trees, and for every node
the ``feature`` it splits (-1: a leaf), the highest bin that goes to the left
``child`` (the right one follows it) and its ``value``.  Features are min-max
scaled and cut into at most ``BINS`` bins; missing values fall in the highest.
"""

from __future__ import annotations

import io

import numpy as np

BINS = 64
ENTRIES_AT_ONCE = 1_000_000


def _scaled(x: np.ndarray, low: np.ndarray, span: np.ndarray) -> np.ndarray:
    return np.where(span > 0, (x - low) / np.where(span > 0, span, 1), 0.0)


def prepared(quantiles: list[list[float]]) -> dict:
    """Range and bin borders of every column, from its values at even steps of rank, ends included."""
    found = [np.unique(np.array(q if q else [0.0], float)) for q in quantiles]
    low, span = np.array([q[0] for q in found]), np.array([q[-1] - q[0] for q in found])
    borders = np.full((len(found), BINS - 1), np.inf)
    for f, values in enumerate(found):
        values = values[:-1] if len(values) > BINS - 1 else values
        borders[f, :len(values)] = _scaled(values, low[f], span[f])
    return {"low": low, "span": span, "borders": borders}


def to_bins(prepared: dict, x: np.ndarray) -> np.ndarray:
    """The bin of every value of ``x``, a column for each feature."""
    scaled = _scaled(x, prepared["low"], prepared["span"])
    return np.stack([np.searchsorted(b, v) for b, v in zip(prepared["borders"], scaled.T)], axis=1)


def descend(trees: dict, node: np.ndarray, bins: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Where the rows ``row`` of ``bins`` end up when they start at ``node``."""
    while (inner := trees["feature"][node] >= 0).any():
        right = bins[row, trees["feature"][node]] > trees["cut"][node]
        node = np.where(inner, trees["child"][node] + right, node)
    return node


def probabilities(model: dict, x: np.ndarray) -> np.ndarray:
    """Probability of class 1 for every row; a row's value doesn't depend on the other rows."""
    return binned_probabilities(model, to_bins(model, x))


def binned_probabilities(model: dict, bins: np.ndarray) -> np.ndarray:
    """Probability of class 1 for every row of ``bins``."""
    n, total = len(bins), np.zeros(len(bins))
    at_once = max(1, ENTRIES_AT_ONCE // max(n, 1))
    for first in range(0, len(model["roots"]), at_once):
        roots = model["roots"][first:first + at_once]
        for tree in descend(model, np.repeat(roots[:, None], n, axis=1), bins, np.arange(n)):
            total += model["value"][tree]
    if "steepness" not in model:
        return total / len(model["roots"])
    return 1 / (1 + np.exp(-np.clip(model["steepness"] * (model["start"] + total), -700, 700)))


def to_bytes(model: dict) -> bytes:
    out = io.BytesIO()
    np.savez_compressed(out, **model)
    return out.getvalue()


def from_bytes(data: bytes) -> dict:
    with np.load(io.BytesIO(data), allow_pickle=False) as found:
        return {name: found[name] for name in found.files}
