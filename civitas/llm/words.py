"""Words of a text as 64-bit hashes, for whole-array work inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A hash of each word; the same in every process. ``bytes.split()`` gives such words, divided
    by ASCII white space."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)
