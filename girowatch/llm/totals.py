"""Aggregate corpus-wide totals by key and return them to every chunk that contains the key.

Equivalent to a ``groupBy(key).sum()`` joined back to its input, for cases with about one key per word of the corpus,
where one row per key would shuffle several times the text size. Instead, each chunk sends its sorted keys and values
as one compressed row per key range and receives only the totals, in the same order. A chunk sends each key once, even
a hot key. With many chunks, relays pre-aggregate the requests of ``fan_out`` chunks at a time, which limits each task
to a few chunks' worth of keys and avoids tiny rows.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from girowatch.llm.arrays import sizes_to_offsets, distinct, find_run_starts
from girowatch.llm.frames import Columns, map_groups

MESSAGE_SCHEMA = "sender long, part long, data binary"
RESPONSE_SCHEMA = f"{MESSAGE_SCHEMA}, figures array<double>"

Arrays = Sequence[np.ndarray]
# Maps keys and their totals to per-key integer results, plus metrics to be summed across all keys.
Finalizer = Callable[[np.ndarray, Arrays], tuple[Arrays, Sequence[float]]]


def pack_arrays(arrays: Arrays) -> bytes:
    """Compress integer arrays, grouping bytes into planes by significance and dropping unused high bytes."""
    header, planes = [len(arrays)], []
    for values in arrays:
        values = values.astype("<u8")
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        header += [len(values), width]
        planes.append(values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes())
    return np.array(header, "<u4").tobytes() + pa.compress(
        b"".join(planes), "zstd", asbytes=True
    )


def unpack(data: bytes) -> list[np.ndarray]:
    """Decompress the output of ``pack_arrays`` into int64 arrays."""
    num_arrays = int.from_bytes(data[:4], "little")
    shapes = (
        np.frombuffer(data, "<u4", 2 * num_arrays, offset=4)
        .reshape(num_arrays, 2)
        .astype(np.int64)
    )
    offsets = sizes_to_offsets(shapes.prod(axis=1))
    planes = np.frombuffer(
        pa.decompress(data[4 + 8 * num_arrays :], offsets[-1], "zstd"), np.uint8
    )
    arrays = [np.zeros(length, "<i8") for length in shapes[:, 0]]
    for values, (length, width), (start, end) in zip(arrays, shapes, pairwise(offsets)):
        for byte_index, plane in enumerate(planes[start:end].reshape(width, length)):
            values.view(np.uint8)[byte_index::8] = plane
    return arrays


def unpack_parts(messages: pa.RecordBatch) -> list[np.ndarray]:
    """Unpack one sender's messages and concatenate their arrays in partition order."""
    return _concat_parts(map(unpack, messages.sort_by("part")["data"].to_pylist()))


class KeyPartitioner(NamedTuple):
    """Assigns keys to partitions, given the number of key ``ranges`` and the number of ``senders`` per range.

    Each task receives about ``load`` times as many keys as a single sender has.
    """

    senders: int
    fan_out: int = 1024
    ranges: int = 1
    load: int = 1

    @property
    def relays(self) -> int:
        return ceil(self.senders / self.fan_out) or 1

    @property
    def parts(self) -> int:
        return self.ranges * (ceil(self.senders / self.relays / self.load) or 1)

    def requests(self, sender: int, keys: np.ndarray, values: Arrays) -> Columns:
        """Build a sender's requests. Keys must be distinct hashes in ascending order, uniform over the int64 range."""
        partition_ids = ((keys >> 32) + (1 << 31)) * self.parts >> 32
        starts = find_run_starts(partition_ids)
        partition_bounds = pairwise([*starts, len(keys)])
        payloads = [
            pack_arrays([column[start:end] for column in (keys, *values)])
            for start, end in partition_bounds
        ]
        return {
            "sender": [sender] * len(starts),
            "part": partition_ids[starts],
            "data": payloads,
        }


def process_requests(
    requests: DataFrame, partitioner: KeyPartitioner, finalize: Finalizer
) -> DataFrame:
    """Respond to each request with arrays aligned to its keys: an ownership flag, then the finalizer's results.

    Exactly one sender owns each key. The finalizer's metrics are distributed across the responses in ``figures``.
    """
    if partitioner.relays == 1:
        return map_groups(
            requests,
            ["part"],
            lambda messages: _RequestBatch(messages).concluded(finalize),
            RESPONSE_SCHEMA,
        )
    relay_partitioner = KeyPartitioner(
        partitioner.relays, partitioner.fan_out, partitioner.parts
    )

    def combine_requests(messages: pa.RecordBatch) -> Columns:
        batch = _RequestBatch(messages)
        return relay_partitioner.requests(
            messages["relay"][0].as_py(), batch.keys, batch.totals()
        )

    def fan_out_responses(messages: pa.RecordBatch) -> Columns:
        responses = messages.filter(messages["sender"].is_null())
        is_owner, *results = unpack_parts(responses)
        metrics = responses["figures"].drop_null().to_pylist()
        batch = _RequestBatch(messages.filter(messages["sender"].is_valid()))
        return batch.replies(
            is_owner, results, np.sum(metrics, axis=0) if metrics else None
        )

    routed_requests = requests.withColumn(
        "relay",
        col("part") * partitioner.relays
        + pmod(F.hash("sender"), lit(partitioner.relays)),
    )
    responses = process_requests(
        map_groups(routed_requests, ["relay"], combine_requests, MESSAGE_SCHEMA),
        relay_partitioner,
        finalize,
    )
    relay_messages = routed_requests.unionByName(
        responses.withColumnRenamed("sender", "relay"), allowMissingColumns=True
    )
    return map_groups(relay_messages, ["relay"], fan_out_responses, RESPONSE_SCHEMA)


class _RequestBatch:
    """Requests from multiple senders for a single key range."""

    def __init__(self, messages: pa.RecordBatch):
        self._messages = messages.sort_by("sender")
        requests = [unpack(data) for data in self._messages["data"].to_pylist()]
        self._bounds = sizes_to_offsets([len(request[0]) for request in requests])
        requested_keys, *self._values = _concat_parts(requests)
        self.keys, self._owners, self._places = distinct(requested_keys)

    def totals(self) -> Arrays:
        return [
            np.bincount(self._places, values).astype(np.int64)
            for values in self._values
        ]

    def concluded(self, finalize: Finalizer) -> Columns:
        return self.replies(
            np.ones(len(self.keys), bool), *finalize(self.keys, self.totals())
        )

    def replies(
        self, is_owned: np.ndarray, results: Arrays, metrics: Sequence[float] | None
    ) -> Columns:
        is_owner = np.zeros(len(self._places), bool)
        is_owner[self._owners] = is_owned
        payloads = [
            pack_arrays(
                [
                    is_owner[start:end],
                    *(values[self._places[start:end]] for values in results),
                ]
            )
            for start, end in pairwise(self._bounds)
        ]
        metrics = [None if metrics is None else list(map(float, metrics))] + [None] * (
            len(payloads) - 1
        )
        return {
            "sender": self._messages["sender"],
            "part": self._messages["part"],
            "data": payloads,
            "figures": metrics,
        }


def _concat_parts(parts: Iterable[Arrays]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*parts)]
