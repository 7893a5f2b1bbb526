"""Read-only access to a Spark streaming query's checkpoint directory."""

import json

from pyspark.sql import SparkSession

from girowatch.sources.folders import Folder


class QueryCheckpoint:
    """The checkpoint of the named query in a run's progress folder."""

    def __init__(self, spark: SparkSession, progress: str, name: str):
        self._spark = spark
        self._name = name
        self.path = f"{progress}/queries/{name}"

    def next_batch(self) -> int:
        """Return the ID of the first uncommitted batch."""
        return max(self._file("commits").numbers(), default=-1) + 1

    def is_begun(self, batch_id: int) -> bool:
        return self._file(f"offsets/{batch_id}").exists()

    def job_id(self) -> str:
        """Return an ID for a started query. It is stable across restarts, but changes if the checkpoint is lost."""
        return f"{self._name}-{json.loads(self._file('metadata').read_text())['id']}"

    def files(self, batch_id: int, source_index: int) -> list[str]:
        """Return the URIs of the files that a batch reads from the given file source, oldest first."""
        files = []
        for log_offset in range(
            self._entries_read(batch_id - 1, source_index),
            self._entries_read(batch_id, source_index),
        ):
            log_file, compact_file = (
                self._file(f"sources/{source_index}/{log_offset}{suffix}")
                for suffix in ("", ".compact")
            )
            entries = map(
                json.loads,
                (log_file if log_file.exists() else compact_file)
                .read_text()
                .split("\n")[1:],
            )
            files += [
                entry["path"] for entry in entries if entry["batchId"] == log_offset
            ]
        return files

    def _entries_read(self, batch_id: int, source_index: int) -> int:
        """Return the number of source log entries read up to and including a batch.

        An offsets file has a version line, a metadata line, then one line per source with its offset or a dash.
        """
        offset = (
            self._file(f"offsets/{batch_id}").read_text().split("\n")[2 + source_index]
            if batch_id >= 0
            else "-"
        )
        return 0 if offset == "-" else json.loads(offset)["logOffset"] + 1

    def _file(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")
