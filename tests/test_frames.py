"""Tests for encoding and decoding the wire format."""

import math
import random

import pytest
from pyspark.errors import PySparkException
from girowatch.operators.frames import (
    USER_FRAMES,
    WireFormat,
    decode_frames,
    encode_frames,
)
from girowatch.plans.ingestion import (
    decode_transfer_frames,
    encode_transfer_frames,
    stream_decode_frames,
)
from girowatch.schemas import BALANCE, TRANSFER_WITH_USER
from tests.support import (
    assert_rows,
    timestamp_at,
    create_df,
    assign_log_offsets,
    rows,
    select,
    make_transfer,
    make_user,
)


def make_frame_records(frames) -> list[dict]:
    return assign_log_offsets(
        {"ts": timestamp_at(0), "frame": frame} for frame in frames
    )


def decode_frames_to_df(spark, frames):
    return decode_frames(
        create_df(spark, "transfer_frames", make_frame_records(frames))
    )


@pytest.mark.parametrize(
    "record", [BALANCE, TRANSFER_WITH_USER], ids=["balance", "joined"]
)
def test_output_records_round_trip_through_wire_format(spark, record):
    wire_format = WireFormat("outputs", record, schema_id=7)
    values = tuple(
        -1.5 if name.endswith("amount") else f"{name} é" for name in record.names
    )
    log = spark.createDataFrame([values], record).selectExpr("struct(*) AS payload")
    assert_rows(
        decode_frames(encode_frames(log, wire_format), wire_format).select("payload.*"),
        [values],
    )


def test_user_tombstone_round_trips_as_null_frame(spark):
    log = create_df(
        spark,
        "user_log",
        assign_log_offsets([make_user("Zoé", "Metz"), make_user("Zoé", None)]),
    )
    decoded = decode_frames(encode_frames(log, USER_FRAMES), USER_FRAMES).where(
        USER_FRAMES.is_readable()
    )
    assert_rows(
        decoded.select("status", "payload.*"),
        [("ok", "Zoé", "Metz"), ("null", None, None)],
    )


def test_encoding_fails_on_missing_required_field(spark):
    with pytest.raises(PySparkException, match="required field is missing"):
        encode_frames(
            create_df(
                spark,
                "transfer_log",
                assign_log_offsets([make_transfer(location=None)]),
            )
        ).collect()
