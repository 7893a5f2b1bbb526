"""Decode wire-format messages into a log that downstream jobs can consume."""

from pyspark.sql import DataFrame

from girowatch.operators.frames import TRANSFER_FRAMES, WireFormat, decode_frames
from girowatch.schemas import ENVELOPE, FRAME_LOG
from girowatch.sources.tables import AppendTable
from girowatch.streaming.inputs import Input
from girowatch.streaming.run import StreamRun


def decode_frames_to_log(
    run: StreamRun,
    frames: DataFrame | str,
    output_path: str,
    wire_format: WireFormat = TRANSFER_FRAMES,
) -> AppendTable:
    """Decode a stream of frames and append the records to a log, preserving their partitions and offsets.

    ``frames`` is the path of a frame log, or any streaming DataFrame with the same columns, such as a broker topic.
    """
    source = Input(
        wire_format.source,
        frames if isinstance(frames, str) else "",
        FRAME_LOG,
        wire_format.is_readable(),
        decode=lambda batch_df: decode_frames(batch_df, wire_format),
        shape=lambda decoded_df: decoded_df.select(*ENVELOPE.names, "payload"),
        is_costly=True,
    )
    query_name = f"relay_{wire_format.source}"
    if source.path:
        return run.append(query_name, source, lambda df: df, output_path)
    table = AppendTable(run.spark, output_path, run.schema_after(source, lambda df: df))

    def decode_and_append(batch_df: DataFrame, batch_id: int) -> None:
        with run.screened(
            query_name, batch_id, source, source.decode(batch_df)
        ) as valid_df:
            table.append(batch_id, valid_df)

    run.start(query_name, frames, decode_and_append, [table])
    return table
