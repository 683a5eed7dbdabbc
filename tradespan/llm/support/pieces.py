"""Split a batch of texts into dictionary-encoded pieces, so that each distinct piece is processed only once."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradespan.llm.support.arrays import (
    get_byte_buffers,
    hash_strings,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    splitmix64,
    to_lists,
    to_strings,
)


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded text pieces: text ``i`` consists of ``distinct[ids[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, pieces: pa.Array, offsets: np.ndarray) -> "Pieces":
        encoded = pieces.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of pieces in each text."""
        return np.diff(self.offsets)

    def total(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``values`` (one integer or boolean per distinct piece) over the pieces of each text."""
        return row_sums(np.asarray(values)[self.ids], self.offsets)

    def chain(self, lists: pa.Array) -> pa.Array:
        """Concatenate ``lists`` (one per distinct piece) over the pieces of each text."""
        piece_lists = lists.take(self.ids)
        return to_lists(
            piece_lists.values, piece_lists.offsets.to_numpy()[self.offsets]
        )


def split_words(texts: pa.Array) -> Pieces:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values if is_word.all() else parts.values.filter(is_word)
    return Pieces.of(words, lengths_to_offsets(is_word)[parts.offsets.to_numpy()])


def window_hashes(words: Pieces, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each word, and whether it has all ``ngram_size`` words.

    N-grams that would run past the end of their text are truncated before hashing.
    """
    n_words = len(words.ids)
    word_hashes = np.concatenate(
        [hash_strings(words.distinct)[words.ids], np.zeros(ngram_size, np.uint64)]
    )
    remaining = np.repeat(words.offsets[1:], words.counts) - np.arange(n_words)
    ngram_hashes = word_hashes[:n_words]
    for step in range(1, ngram_size):
        ngram_hashes = splitmix64(ngram_hashes) + word_hashes[step : step + n_words] * (
            remaining > step
        )
    return splitmix64(ngram_hashes), remaining >= ngram_size


def count_repeated_words(words: Pieces, ngram_size: int) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    ngram_hashes, is_complete = window_hashes(words, ngram_size)
    starts = np.flatnonzero(is_complete)
    keys = (ngram_hashes + splitmix64(offsets_to_row_indices(words.offsets)))[starts]
    sorted_keys = np.sort(keys)
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    starts = starts[np.asarray(pc.is_in(keys, duplicate_keys))]
    is_covered = np.zeros(len(ngram_hashes), bool)
    for step in range(ngram_size):
        is_covered[starts + step] = True
    return row_sums(is_covered, words.offsets)


def run_starts(data: np.ndarray) -> np.ndarray:
    """Flag space and line feed bytes that follow a character known not to be whitespace.

    Non-ASCII whitespace uses the UTF-8 lead bytes C2, E1, E2 and E3, so nothing is flagged after any character that
    starts with one of them.
    """
    is_start = (data == ord(" ")) | (data == ord("\n"))
    is_start[1:] &= data[:-1] > ord(" ")
    is_start[2:] &= data[:-2] != 0xC2
    is_start[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_start


def match_starts(data: np.ndarray) -> np.ndarray:
    """Flag ``run_starts`` plus periods and commas after a lowercase letter, where the byte-level pattern splits."""
    is_punctuation = (data == ord(".")) | (data == ord(","))
    ends_lowercase = (data >= ord("a")) & (data <= ord("z"))
    # The letters from sharp s to y with diaeresis are C3 9F to C3 BF in UTF-8, excluding the division sign (C3 B7).
    ends_lowercase[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x9F) & (data[1:] != 0xB7)
    is_punctuation[1:] &= ends_lowercase[:-1]
    return is_punctuation | run_starts(data)


def split_runs(
    texts: pa.Array, boundary_fn: Callable[[np.ndarray], np.ndarray] = run_starts
) -> Pieces:
    """Split texts into runs (words with their leading whitespace) that concatenate back to the original text.

    Tokenizers that attach whitespace to the next word never merge across runs, so each can be encoded independently.
    """
    data, offsets = get_byte_buffers(texts)
    is_boundary = np.append(boundary_fn(data), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Pieces.of(to_strings(data, boundaries), np.searchsorted(boundaries, offsets))
