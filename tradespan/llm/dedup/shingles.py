"""Hashed word shingles, MinHash signatures and exact intersection sizes for near-duplicate detection."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradespan.llm.support.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    splitmix64,
)
from tradespan.llm.support.pieces import split_words, window_hashes

TOKEN_DTYPE = np.dtype("<u2")

_COLUMNS_PER_BATCH = 4096
_PRODUCTS_PER_BATCH = 1 << 18


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each ASCII-lowercased text, and the row offsets.

    A text with fewer than ``width`` words yields one shingle of all its words. A text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    windows, is_shingle = window_hashes(words, width)
    is_shingle[words.offsets[:-1][words.counts > 0]] = True
    hashes = windows[is_shingle]
    offsets = lengths_to_offsets(is_shingle)[words.offsets]
    for row in np.split(hashes, offsets[1:-1]):
        row.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_tokens: int
) -> np.ndarray:
    """Compute one MinHash signature per set, with a 16-bit token for each of ``n_tokens`` permutations.

    The probability that two signatures match in a column equals the Jaccard similarity of their sets.
    """
    elements = hashes.astype(np.uint32)
    non_empty = np.diff(offsets) > 0
    multipliers = splitmix64(np.arange(1, n_tokens + 1)).astype(np.uint32) | 1
    minima = np.zeros((len(non_empty), n_tokens), np.uint32)
    for column, multiplier in enumerate(multipliers):
        minima[non_empty, column] = np.minimum.reduceat(
            elements * multiplier, offsets[:-1][non_empty]
        )
    return splitmix64(minima).astype(TOKEN_DTYPE)


def seeded_minhashes(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Compute one MinHash value per permutation seed for a single non-empty set."""
    multipliers = splitmix64(seeds)[:, None] | 1
    step = max(_PRODUCTS_PER_BATCH // len(hashes), 1)
    return np.concatenate(
        [
            (multipliers[i : i + step] * hashes).min(axis=1)
            for i in range(0, len(seeds), step)
        ]
    )


def intersection_sizes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute intersection sizes for all pairs of different sets, as the incidence matrix times its transpose."""
    _, elements, occurrences = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_shared = occurrences > 1
    entry_mask = is_shared[elements]
    rows = offsets_to_row_indices(offsets)[entry_mask]
    columns = lengths_to_offsets(is_shared)[elements[entry_mask]]
    n_sets = len(offsets) - 1
    n_columns = int(is_shared.sum())
    sizes = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, n_columns, _COLUMNS_PER_BATCH):
        incidence = np.zeros(
            (n_sets, min(_COLUMNS_PER_BATCH, n_columns - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _COLUMNS_PER_BATCH)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
