"""Byte-aligned variable-length integer encoding with separate control and data streams.

Implements the Stream VByte layout of Lemire, Kurz and Rupp (2018). Each value uses one to four little-endian data
bytes. Its length minus one is stored in a two-bit field. Each control byte holds four fields, starting at the least
significant bits. Every row starts a new control byte, so rows can be decoded independently.
"""

import numpy as np
import pyarrow as pa

from tradespan.llm.support.arrays import (
    get_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)

_VALUES_PER_CONTROL_BYTE = 4

# Lookup tables: the four value lengths for each control byte, and the value bitmask for each length.
_LENGTHS = (
    (np.arange(256)[:, None] >> 2 * np.arange(_VALUES_PER_CONTROL_BYTE) & 3) + 1
).astype(np.uint8)
_VALUE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(5)], np.uint32)


def pack(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each row of unsigned 32-bit values as control bytes and data bytes."""
    values = values.astype("<u4")
    byte_mask = np.stack(
        [values >= threshold for threshold in (0, 1 << 8, 1 << 16, 1 << 24)], axis=1
    )
    length_codes = sum(byte_mask[:, byte].view(np.uint8) for byte in (1, 2, 3))
    control_offsets, field_mask = _control_layout(np.diff(offsets))
    fields = np.zeros(len(field_mask), np.uint8)
    fields[field_mask] = length_codes
    control = sum(
        fields[field::_VALUES_PER_CONTROL_BYTE] << 2 * field
        for field in range(_VALUES_PER_CONTROL_BYTE)
    )
    data = np.compress(byte_mask.ravel(), values.view(np.uint8))
    return to_binary(control, control_offsets), to_binary(
        data, offsets + lengths_to_offsets(length_codes)[offsets]
    )


def unpack(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode rows of ``counts`` values each into a flat array. Raise ``ValueError`` if the input sizes do not match."""
    control_bytes, control_offsets = get_byte_buffers(control)
    data_bytes, data_offsets = get_byte_buffers(data)
    expected_offsets, field_mask = _control_layout(counts)
    if not np.array_equal(control_offsets, expected_offsets):
        raise ValueError("a row has the wrong number of control bytes")
    lengths = _LENGTHS.take(control_bytes, axis=0).ravel()[field_mask]
    value_offsets = lengths_to_offsets(lengths)
    if not np.array_equal(data_offsets, value_offsets[lengths_to_offsets(counts)]):
        raise ValueError("a row has the wrong number of data bytes")
    padded = np.append(data_bytes, np.zeros(3, np.uint8))
    overlapping_words = np.ndarray(len(data_bytes), "<u4", padded, strides=(1,))
    return overlapping_words[value_offsets[:-1]] & _VALUE_MASKS.take(lengths)


def _control_layout(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the control byte offsets of the rows and a mask of the two-bit fields that are not padding."""
    padding = -counts % _VALUES_PER_CONTROL_BYTE
    field_offsets = lengths_to_offsets(counts + padding)
    field_mask = np.ones(field_offsets[-1], bool)
    field_mask[concat_ranges(field_offsets[:-1] + counts, padding)] = False
    return field_offsets // _VALUES_PER_CONTROL_BYTE, field_mask
