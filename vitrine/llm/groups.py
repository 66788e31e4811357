"""Groups of work of a bounded size."""

from __future__ import annotations

import numpy as np


def packed(sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """First group and number of groups of each part: neighbours share one until it is full, a larger part has several."""
    first, groups = np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64)
    group, filled = 0, 0
    for part, own in enumerate(sizes.tolist()):
        if filled and filled + own > most:
            group, filled = group + 1, 0
        first[part], groups[part] = group, max(1, -(-own // most))
        filled += own
        if groups[part] > 1:
            group, filled = group + int(groups[part]), 0
    return first, groups
