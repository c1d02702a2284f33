"""Vectorized union-find that reduces a task's edges to one per node."""

import numpy as np


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Update ``roots`` in place so that both endpoints of every edge share a root."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
