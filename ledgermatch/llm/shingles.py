"""Word shingles as 64-bit hashes, over whole Arrow batches at a time.

Words are hashed by Spark, so Python never splits a text. A shingle is a run of
consecutive words of one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch.llm.text import ascii_lower, text_or_empty

SHINGLE_WORDS = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str = "text") -> Column:
    """The hashes of a text's words: runs of letters and digits, A-Z lower-cased."""
    found = F.array_remove(F.split(ascii_lower(text_or_empty(text)), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    return F.transform(found, lambda word: F.xxhash64(word))


def flat_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in one array of uint64, and where each row's begin and end."""
    starts = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)[starts[0] : starts[-1]]
    return values.view(np.uint64), starts - starts[0]


def scramble(x: np.ndarray) -> np.ndarray:
    """An invertible mix of 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of each run of ``size`` words, by its first word. Shorter input is one run; no words, none."""
    size = min(size, len(words))
    if not size:
        return words
    total = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        total = total * _ODD + words[k : len(words) - size + 1 + k]
    return scramble(total)
