"""Encoding and decoding of wire-format frames: a zero magic byte, a four-byte schema id, then an Avro binary record.

All of the bank's records consist of required doubles and strings, so a few column expressions can read and
write them. Unlike a generic decoder, they report why a frame is unreadable and reject invalid UTF-8.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    is_valid_utf8,
    isnotnull,
    lit,
    octet_length,
    raise_error,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructType

from girowatch.functions.binary import (
    DOUBLE_BYTES,
    binary_exponent,
    double_to_bits,
    double_from_bits,
    decode_varint,
    read_long_le,
    encode_long_le,
    read_uint_be,
    decode_zigzag,
    encode_varint,
    read_varint_window,
)
from girowatch.functions.evaluation import prevent_filter_pushdown
from girowatch.operators.records import is_complete
from girowatch.schemas import TRANSFER, USER

_HEADER_BYTES = 5


@dataclass(frozen=True)
class WireFormat:
    """A record type with its registered schema id. In a changelog, a null frame is a tombstone."""

    source: str
    record: StructType
    schema_id: int
    is_changelog: bool = False

    def is_readable(self) -> Column:
        """Check whether a decoded frame can be ingested into the log."""
        return col("status").isin(["ok", "null"] if self.is_changelog else ["ok"])


USER_FRAMES = WireFormat("user_frames", USER, schema_id=1, is_changelog=True)
TRANSFER_FRAMES = WireFormat("transfer_frames", TRANSFER, schema_id=2)


def encode_frames(
    log: DataFrame, wire_format: WireFormat = TRANSFER_FRAMES
) -> DataFrame:
    """Replace each record's ``payload`` with its encoded ``frame``. Supports batch and streaming input.

    A null payload produces a null frame. A payload with a missing field cannot be encoded and fails the job.
    """
    parts = [lit(wire_format.schema_id.to_bytes(_HEADER_BYTES, "big"))]
    encoded = log
    for field in wire_format.record:
        value = col("payload")[field.name]
        if field.dataType == DoubleType():
            encoded = encoded.withColumn("_exponent", binary_exponent(value))
            encoded = encoded.withColumn(
                "_bits", double_to_bits(value, col("_exponent"))
            )
            field_bytes = encode_long_le(col("_bits"))
        else:
            field_bytes = concat(
                encode_varint(2 * octet_length(value).cast("long")),
                value.cast("binary"),
            )
        parts.append(f"_{field.name}_bytes")
        encoded = encoded.withColumn(parts[-1], prevent_filter_pushdown(field_bytes))
    missing_field_error = raise_error(
        format_string("a required field is missing in %s", to_json("payload"))
    )
    frame = when(is_complete(wire_format.record), concat(*parts)).when(
        isnotnull("payload"), missing_field_error
    )
    return encoded.select(
        *(name for name in log.columns if name != "payload"), frame.alias("frame")
    )


def decode_frames(
    frames: DataFrame, wire_format: WireFormat = TRANSFER_FRAMES
) -> DataFrame:
    """Add a ``status`` to each record and, where it is ``ok``, the decoded ``payload``.

    The other statuses are ``null``, ``bad_header``, ``wrong_schema`` and ``corrupt``. Trailing bytes are
    ignored. Supports batch and streaming input.
    """
    decode_steps = {
        DoubleType(): _double_decode_steps(),
        StringType(): _string_decode_steps(),
    }
    decoded = frames.withColumn("_cursor", lit(_HEADER_BYTES + 1))
    is_valid = isnotnull("_cursor")
    for field in wire_format.record:
        for projection in decode_steps[field.dataType]:
            decoded = decoded.withColumns(projection)
        decoded = decoded.withColumnRenamed("_value", field.name)
        if field.dataType == StringType():
            is_valid &= is_valid_utf8(field.name)
    frame = col("frame")
    status = (
        when(frame.isNull(), "null")
        .when(
            (F.length(frame) < _HEADER_BYTES) | (read_uint_be(frame, 1) != 0),
            "bad_header",
        )
        .when(read_uint_be(frame, 2, 4) != wire_format.schema_id, "wrong_schema")
        .when(is_valid, "ok")
        .otherwise("corrupt")
    )
    with_status = decoded.withColumn("status", prevent_filter_pushdown(status))
    payload = when(col("status") == "ok", struct(*wire_format.record.names))
    return with_status.select(*frames.columns, "status", payload.alias("payload"))


def _double_decode_steps() -> list[dict[str, Column]]:
    """Return projections that decode the double at ``_cursor`` into ``_value``.

    The cursor is set to null if the frame is truncated.
    """
    frame, cursor = col("frame"), col("_cursor")
    end = cursor + DOUBLE_BYTES
    return [
        {"_bits": read_long_le(frame, cursor)},
        {
            "_value": double_from_bits(col("_bits")),
            "_cursor": when(end <= F.length(frame) + 1, end),
        },
    ]


def _string_decode_steps() -> list[dict[str, Column]]:
    """Return projections that decode the length-prefixed string at ``_cursor`` into ``_value``.

    The cursor is set to null if the byte length is invalid or the frame is truncated.
    """
    frame = col("frame")
    cursor = col("_cursor")
    prefix = col("_prefix")
    start = cursor + prefix["size"]
    length = decode_zigzag(prefix["value"])
    is_in_bounds = (length >= 0) & (start + length <= F.length(frame) + 1)
    text = substring(frame, start, length.try_cast("int")).cast("string")
    return [
        {"_window": prevent_filter_pushdown(read_varint_window(frame, cursor))},
        {"_prefix": decode_varint(col("_window"))},
        {
            "_value": when(is_in_bounds, text),
            "_cursor": when(is_in_bounds, (start + length).try_cast("int")),
        },
    ]
