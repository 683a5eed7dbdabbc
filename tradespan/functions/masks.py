"""Bitmask helpers for encoding a set of nearby days in a single integer."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    call_function,
    greatest,
    least,
    lit,
    log2,
    when,
)

# Masks stay far below 2**53, which keeps the floating-point logarithm in ``highest_bit`` exact.
MASK_BITS = 32


def bit_mask(position: Column) -> Column:
    """Return a mask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), position)


def bits_below(mask: Column, position: Column) -> Column:
    """Return the bits of ``mask`` below ``position``, which is clamped to ``[0, MASK_BITS]``."""
    clamped_position = greatest(least(position, lit(MASK_BITS)), lit(0))
    return mask.bitwiseAND(bit_mask(clamped_position) - 1)


def clear_lowest_bit(mask: Column) -> Column:
    """Return ``mask`` with its lowest set bit cleared."""
    return mask.bitwiseAND(mask - 1)


def lowest_bit(mask: Column) -> Column:
    """Return the position of the lowest set bit, or null if no bits are set."""
    return when(mask != 0, bit_count(mask.bitwiseXOR(mask - 1)) - 1)


def highest_bit(mask: Column) -> Column:
    """Return the position of the highest set bit, or null if no bits are set."""
    # Add 0.5 to avoid exact powers of two, where the logarithm could round either way.
    return when(mask != 0, log2(mask + 0.5).cast("int"))
