"""Schemas for the bank's records and the keyed logs that store them.

All record fields are required. Parquet readers ignore nullability, so this constraint is enforced by
``operators.records`` rather than by these schemas.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


USER = _struct(name=StringType(), city=StringType())
TRANSFER = _struct(
    amount=DoubleType(),
    debtor=StringType(),
    credit=StringType(),
    date=StringType(),
    location=StringType(),
)
TRANSFER_WITH_USER = _struct(
    **{f"banktransfer_{field.name}": field.dataType for field in TRANSFER},
    **{f"user_{field.name}": field.dataType for field in USER},
)
OPERATION = _struct(client=StringType(), amount=DoubleType())
BALANCE = _struct(client=StringType(), amount=DoubleType())

ENVELOPE = _struct(
    log_offset=LongType(),
    log_partition=IntegerType(),
    ts=TimestampType(),
    rec_key=StringType(),
)

TRANSFER_LOG = StructType([*ENVELOPE, StructField("payload", TRANSFER)])
USER_LOG = StructType([*ENVELOPE, StructField("payload", USER)])
BALANCE_LOG = StructType([*ENVELOPE, StructField("payload", BALANCE)])
FRAME_LOG = StructType([*ENVELOPE, StructField("frame", BinaryType())])

# Optional columns a publisher may add alongside the envelope: the source file and line, whether ``ts`` is event time
# rather than ingestion time, and an exact decimal balance for amounts where a double would lose cent precision.
ANNOTATIONS = _struct(
    file_name=StringType(),
    line_no=LongType(),
    is_timed=BooleanType(),
    exact_amount=DecimalType(38, 2),
)

# Flattened transfer schema used by operators, with envelope and payload fields at the top level.
FLAT_TRANSFER = StructType([*ENVELOPE, *TRANSFER])

# Uniquely identifies a log record and defines the changelog order.
POSITION_COLUMNS = ("log_offset", "log_partition")
# Orders records by event time, regardless of arrival time.
EVENT_ORDER = ("ts", *POSITION_COLUMNS)
