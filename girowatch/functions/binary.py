"""Encode and decode numbers in binary messages. Byte positions are 1-based."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    greatest,
    isnan,
    lit,
    log2,
    lpad,
    rint,
    rpad,
    shiftleft,
    shiftright,
    struct,
    substring,
    unhex,
    when,
)

DOUBLE_BYTES = 8
MAX_VARINT_BYTES = 5


def read_uint_be(data: Column, position: Column | int, length: int = 1) -> Column:
    """Read a big-endian unsigned integer of up to seven bytes, or null if the data ends before ``position``."""
    return conv(F.hex(substring(data, position, length)), 16, 10).try_cast("long")


def read_long_le(data: Column, position: Column | int) -> Column:
    """Read a little-endian 64-bit integer at ``position``."""
    big_endian = concat(
        *(
            substring(data, position + index, 1)
            for index in reversed(range(DOUBLE_BYTES))
        )
    )
    return conv(F.hex(big_endian), 16, -10).try_cast("long")


def double_from_bits(bits: Column) -> Column:
    """Interpret a 64-bit pattern as an IEEE 754 double."""
    exponent = shiftright(bits, 52).bitwiseAND(0x7FF)
    fraction = bits.bitwiseAND(2**52 - 1)
    magnitude = (
        when(
            exponent == 0x7FF, when(fraction == 0, float("inf")).otherwise(float("nan"))
        )
        .when(exponent == 0, fraction * 2.0**-1074)
        .otherwise((fraction + 2**52) * F.pow(2.0, exponent - 1075))
    )
    return magnitude * when(bits < 0, -1.0).otherwise(1.0)


def read_varint_window(data: Column, position: Column) -> Column:
    """Read five bytes at ``position`` as one integer, padding truncated data with continuation bytes (0x80)."""
    window = rpad(
        substring(data, position, MAX_VARINT_BYTES), MAX_VARINT_BYTES, lit(b"\x80")
    )
    return read_uint_be(window, 1, MAX_VARINT_BYTES)


def decode_varint(window: Column) -> Column:
    """Return the ``value`` and ``size`` of the first varint from ``read_varint_window``, or null if unterminated."""
    value = lit(0).cast("long")
    candidates = []
    for index in range(MAX_VARINT_BYTES):
        byte = shiftright(window, 8 * (MAX_VARINT_BYTES - 1 - index))
        value = value + shiftleft(byte.bitwiseAND(0x7F), 7 * index)
        decoded = struct(value.alias("value"), lit(index + 1).alias("size"))
        candidates.append(when(byte.bitwiseAND(0x80) == 0, decoded))
    return coalesce(*candidates)


def decode_zigzag(number: Column) -> Column:
    """Decode a zigzag-encoded signed integer: 0, 1, 2, 3 map to 0, -1, 1, -2."""
    return shiftright(number, 1).bitwiseXOR(-number.bitwiseAND(1))


def encode_uint_be(number: Column, length: int) -> Column:
    """Encode an unsigned integer in big-endian order. The value must fit in ``length`` bytes."""
    return unhex(lpad(F.hex(number), 2 * length, "0"))


def binary_exponent(value: Column) -> Column:
    """Return the base-2 exponent of a finite double, clamped to -1022 for zero and subnormal values."""
    magnitude = greatest(F.abs(value), lit(2.0**-1022))
    nearest_exponent = rint(log2(magnitude))
    return nearest_exponent - (magnitude < F.pow(2.0, nearest_exponent)).cast("int")


def double_to_bits(value: Column, exponent: Column) -> Column:
    """Return the IEEE 754 bit pattern of a double, given its ``binary_exponent``. NaNs are canonicalized."""
    # The significand's leading 1 bit (absent in subnormal numbers) carries into the exponent field.
    significand = (F.abs(value) / F.pow(2.0, exponent - 52)).cast("long")
    finite_bits = shiftleft(exponent.cast("long") + 1022, 52) + significand
    magnitude = (
        when(isnan(value), 0xFFF << 51)
        .when(F.abs(value) == float("inf"), 0x7FF << 52)
        .otherwise(finite_bits)
    )
    is_negative = (value < 0) | ((value == 0) & (F.pow(value, -1.0) < 0))
    return magnitude + when(is_negative, -(2**63)).otherwise(0)


def encode_long_le(bits: Column) -> Column:
    """Encode a long as eight little-endian bytes."""
    swapped_bytes = (
        shiftleft(shiftright(bits, shift).bitwiseAND(0xFF), 56 - shift)
        for shift in range(0, 64, 8)
    )
    return encode_uint_be(
        reduce(lambda left, right: left.bitwiseOR(right), swapped_bytes), DOUBLE_BYTES
    )


def encode_varint(number: Column) -> Column:
    """Encode an integer in [0, 2^35) as a varint: 7-bit groups, lowest first, with the high bit marking continuation."""
    parts = []
    for index in range(MAX_VARINT_BYTES):
        remaining = shiftright(number, 7 * index)
        byte = encode_uint_be(
            when(remaining > 0x7F, remaining.bitwiseAND(0x7F) + 0x80).otherwise(
                remaining
            ),
            1,
        )
        parts.append(when(remaining > 0, byte).otherwise(b"") if index else byte)
    return concat(*parts)
