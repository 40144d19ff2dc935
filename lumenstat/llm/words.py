"""Splitting Arrow batches of texts into words, for the vectorised operators.

Words are runs of characters other than ASCII white space. A batch becomes
one array of word numbers with document offsets and the distinct words, so
costly steps run once per distinct word and the rest is array arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once; bounds the memory of a task whatever a batch holds.
SLICE_BYTES = 8 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batches: Iterable[pa.RecordBatch], text: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of text.
    A longer text stands alone."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


@dataclass
class Words:
    """``distinct[index[starts[d]:starts[d + 1]]]`` are the words of row ``d``."""

    index: np.ndarray
    starts: np.ndarray
    distinct: pa.Array

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def rows(self) -> np.ndarray:
        """Row number of each word."""
        return np.repeat(np.arange(len(self.starts) - 1), self.lengths)

    def keys(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        return pd.util.hash_array(self.distinct.to_numpy(zero_copy_only=False), categorize=False)


def from_lists(lists: pa.ListArray) -> Words:
    """Number the strings of a list array; empty strings are left out."""
    coded = lists.values.dictionary_encode()
    index, starts = coded.indices.to_numpy(), lists.offsets.to_numpy().astype(np.int64)
    blank = pc.index(coded.dictionary, "").as_py()
    if blank >= 0:
        real = index != blank
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        index = index[real]
    return Words(index, starts, coded.dictionary)


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Words of each text, with A-Z in lower case if ``lower``. NULL has none."""
    texts = pc.fill_null(texts, "")
    return from_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each bit depends on all of them."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def row_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the values of each row; rows without any sum to 0."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]
