"""Columnar helpers for functions that Spark calls with Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Fills a shingle whose text has fewer words than the shingle is wide.
NO_WORD = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 4 << 20,
           free_every: int = 0) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of ``column`` at
    most, or as many elements of its lists; a longer value stands alone.
    Bounds the memory of what follows. Memory no longer used is given back
    once slices of ``free_every`` bytes have passed, and at the end."""
    passed = 0
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = np.cumsum(pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(sizes // most_bytes)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
                passed += int(sizes[end - 1] - (sizes[start - 1] if start else 0))
                if passed >= free_every:
                    pa.default_memory_pool().release_unused()
                    passed = 0
    pa.default_memory_pool().release_unused()


class Words(NamedTuple):
    """The words of several texts: text i has ``codes[starts[i]:starts[i + 1]]``,
    each an index into ``vocabulary``."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Words are maximal runs of characters other than blank and U+0009 to
    U+000D. A null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    real = pc.not_equal(flat, "")  # white space at either end of a text leaves an empty string
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy()
    coded = flat.filter(real).dictionary_encode()
    return Words(before[offsets - offsets[0]], coded.indices.to_numpy().astype(np.int64), coded.dictionary)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text, the sorted distinct 64-bit hashes of its ``width``-word
    shingles, A-Z taken as a-z. A text of fewer words is one shingle; one
    without words has none."""
    starts, codes, vocabulary = split_words(pc.ascii_lower(texts))
    hashed = pd.util.hash_array(np.asarray(vocabulary.to_pylist(), dtype=object), categorize=False)
    counts = np.diff(starts)
    windows = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    ends = np.cumsum(windows)
    first = np.arange(windows.sum()) + np.repeat(starts[:-1] - (ends - windows), windows)
    until = np.repeat(starts[1:], windows)
    mixed = np.zeros(len(first), dtype=np.uint64)
    for step in range(width):
        at = first + step
        inside = at < until
        word = np.where(inside, hashed[codes[np.where(inside, at, 0)]], NO_WORD) if len(first) else mixed
        mixed = (mixed ^ word) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(32)
    return [np.unique(x) for x in np.split(mixed, ends[:-1])] if len(counts) else []
