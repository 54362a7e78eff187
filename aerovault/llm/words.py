"""Splits Arrow columns of text into words, a bounded amount of text at a time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that one vectorised step works on. A longer single text forms a step of its own.
STEP_BYTES = 8 << 20


def steps(texts: pa.Array, max_bytes: int = STEP_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a text column that hold about max_bytes each; nulls become empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield texts.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """The words of several texts: text number and dictionary code of each word, in order."""

    text: np.ndarray
    code: np.ndarray
    distinct: pa.Array
    n_texts: int

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts).astype(np.int64)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words are runs of characters other than space and U+0009 to U+000D; lower folds A-Z only."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(pieces).to_numpy(zero_copy_only=False))
    flat = pieces.flatten()
    full = pc.not_equal(flat, "")
    coded = flat.filter(full).dictionary_encode()
    return Words(text[full.to_numpy(zero_copy_only=False)],
                 coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary, len(texts))
