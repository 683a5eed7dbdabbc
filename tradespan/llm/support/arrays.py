"""Ragged arrays and hashing, for use inside tasks. A ragged array is flat values plus offsets that start at 0."""

import numpy as np
import pyarrow as pa
import xxhash


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of all ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of integers or flags; 0 for an empty row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def get_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary array, without copying the bytes."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary array whose values are the bytes of each row of ``data``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string array over bytes that are known to be UTF-8."""
    return to_binary(data, offsets).view(pa.string())


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a list array. A null list is empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list array with the given rows."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct(**fields) -> pa.Array:
    """A struct array with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same on every machine."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit integers in which every bit depends on all others."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


class HashTable:
    """An open-addressing table from distinct non-negative integers to integers that looks up whole arrays at once."""

    _FREE = -1
    _SPREAD = 0x9E3779B97F4A7C15

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int) -> None:
        self._bits = (3 * len(keys) + 1).bit_length()
        self._keys = np.full(1 << self._bits, self._FREE, np.int64)
        self._values = np.full(1 << self._bits, missing, np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            free = self._keys[slots] == self._FREE
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._values[slots[placed]] = values[placed]
            keys = keys[~placed]
            values = values[~placed]
            slots = (slots[~placed] + 1) % len(self._keys)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or ``missing``."""
        wanted = keys.ravel()
        slots = self._first_slots(wanted)
        probing = np.flatnonzero(self._holds_another(slots, wanted))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._keys)
            probing = probing[self._holds_another(slots[probing], wanted[probing])]
        return self._values[slots].reshape(keys.shape)

    def get_one(self, key: int) -> int:
        """The value of a single key, without the overhead of array operations."""
        slot = key * self._SPREAD % (1 << 64) >> 64 - self._bits
        while self._keys.item(slot) not in (key, self._FREE):
            slot = (slot + 1) % len(self._keys)
        return self._values.item(slot)

    def _holds_another(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        held = self._keys[slots]
        return (held != keys) & (held != self._FREE)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(self._SPREAD)
        return (spread >> np.uint64(64 - self._bits)).view(np.int64)
