"""Connected components of a graph in memory."""

from __future__ import annotations

import numpy as np


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 in memory: the smallest node that the links connect each one with."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while (label[label] != label).any():
            label = label[label]
        if np.array_equal(label[left], label[right]):
            return label
