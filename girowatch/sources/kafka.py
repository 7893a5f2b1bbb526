"""Column mappings between Spark's Kafka connector and the frame log schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def messages_to_frames(messages: DataFrame) -> DataFrame:
    """Convert a batch or stream read with ``format("kafka")`` to ``schemas.FRAME_LOG``."""
    return messages.select(
        col("offset").alias("log_offset"),
        col("partition").alias("log_partition"),
        col("timestamp").alias("ts"),
        col("key").cast("string").alias("rec_key"),
        col("value").alias("frame"),
    )


def frames_to_messages(frames: DataFrame) -> DataFrame:
    """Convert keyed frames for writing with ``format("kafka")``. The broker assigns partitions and offsets."""
    return frames.select(
        col("rec_key").cast("binary").alias("key"), col("frame").alias("value")
    )
