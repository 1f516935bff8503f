"""Byte n-grams of whole Arrow batches, packed in 64-bit integers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Never occurs in UTF-8: stands before and after each text.
EDGE = 0xFF
#: Positions worked on at once, which bounds memory for texts of any length.
CHUNK = 1 << 21


def gram_chunks(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each byte and each text's end: the last ``order`` bytes (latest lowest) and the row.

    A text begins after ``order - 1`` edge bytes and ends with one.
    """
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        # As many texts as fit a chunk, at least one.
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK, side="right")) - 1)
        lengths = np.diff(bounds[first : last + 1])
        rows = np.repeat(np.arange(first, last), lengths + order)
        stream = np.full(len(rows), EDGE, np.uint8)
        begins = np.cumsum(lengths + order) - lengths - 1
        inside = np.arange(int(lengths.sum())) + np.repeat(begins - (np.cumsum(lengths) - lengths), lengths)
        stream[inside] = data[bounds[first] : bounds[last]]
        counted = np.zeros(len(rows), bool)
        counted[inside] = True
        counted[begins + lengths] = True
        for a in range(0, len(stream), CHUNK):
            part = stream[max(0, a - order + 1) : a + CHUNK]
            skip = min(a, order - 1)
            grams = np.zeros(len(part) - skip, np.uint64)
            for k in range(order):
                shifted = part[max(0, skip - k) : len(part) - k].astype(np.uint64) << np.uint64(8 * k)
                grams[len(grams) - len(shifted) :] |= shifted
            use = counted[a : a + CHUNK]
            yield grams[use], rows[a : a + CHUNK][use]
        first = last
