"""Schema validation for a stream's input files, applied before a job processes their records."""

from collections.abc import Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from girowatch.sources.folders import Folder, uri_to_path
from girowatch.sources.logs import read_log_files
from girowatch.sources.schema_check import MISMATCH_SCHEMA, find_schema_mismatches
from girowatch.sources.tables import AppendTable
from girowatch.streaming.inputs import Input
from girowatch.streaming.progress import QueryCheckpoint


class FileSchemaValidator:
    """Validates a log's files against its schema. ``source`` is the log's index among the query's sources.

    A mismatched file raises an error, unless there is a ``report_dir`` to record it in.
    """

    def __init__(
        self,
        spark: SparkSession,
        log: Input,
        progress: QueryCheckpoint,
        source: int,
        report_dir: str | None,
    ):
        self._spark = spark
        self._log = log
        self._progress = progress
        self._source = source
        self._report = report_dir
        self._root = Folder(spark, log.path)
        self._known_sound: set[str] = set()

    def admit(
        self, batch_id: int, avoidable: Collection[str] | None = None
    ) -> DataFrame:
        """Return the decoded records of a batch's valid files. If ``avoidable`` is given, only those files may mismatch."""
        files = self._picked(batch_id)
        mismatches = {
            mismatch.file: mismatch
            for mismatch in find_schema_mismatches(self._spark, files, self._log.schema)
        }
        if mismatches and self._report:
            report_path = (
                f"{self._report}/log={self._log.name}/job={self._progress.job_id()}"
            )
            report_df = self._spark.createDataFrame(
                list(mismatches.values()), MISMATCH_SCHEMA
            ).coalesce(1)
            AppendTable(self._spark, report_path, MISMATCH_SCHEMA).append(
                batch_id, report_df
            )
        for file, mismatch in mismatches.items():
            if not self._report or (
                avoidable is not None and self._root.relative(file) not in avoidable
            ):
                raise mismatch.as_error()
        return self._read([file for file in files if file not in mismatches])

    def to_report(self) -> set[str]:
        """Return the log-relative paths of existing files that will be reported as mismatches when processed."""
        files = self._present() if self._report else []
        return {
            self._root.relative(mismatch.file)
            for mismatch in find_schema_mismatches(self._spark, files, self._log.schema)
        }

    def admitted(self, batch_id: int) -> list[str]:
        """Return the log-relative paths of the files that ``admit`` accepted for a batch."""
        files = self._picked(batch_id)
        return list(
            map(self._root.relative, self._sound(files) if self._report else files)
        )

    def look_ahead(self, batch_id: int) -> DataFrame | None:
        """Return valid records from other files modified around the same time as the batch's or later, or None if none exist."""
        batch_files = self._picked(batch_id)
        if not batch_files:
            return None
        modified_after = datetime.fromtimestamp(
            Folder(self._spark, uri_to_path(batch_files[0])).modified() - 1, UTC
        )
        recent_files = self._present(
            timeZone="UTC", modifiedAfter=f"{modified_after:%FT%T}"
        )
        batch_paths = set(map(self._root.relative, batch_files))
        other_files = self._sound(
            [
                file
                for file in recent_files
                if self._root.relative(file) not in batch_paths
            ]
        )
        return (
            self._log.shape(self._read(other_files).where(self._log.valid))
            if other_files
            else None
        )

    def _picked(self, batch_id: int) -> list[str]:
        files = self._progress.files(batch_id, self._source)
        if self._log.may_shrink:
            files = [
                file
                for file in files
                if Folder(self._spark, uri_to_path(file)).exists()
            ]
        return [
            file for file in files if self._root.relative(file) not in self._log.done
        ]

    def _present(self, **filters: str) -> list[str]:
        return (
            self._spark.read.schema(self._log.schema)
            .options(**filters)
            .parquet(self._log.path)
            .inputFiles()
        )

    def _sound(self, files: Sequence[str]) -> list[str]:
        unchecked_files = [file for file in files if file not in self._known_sound]
        mismatches = find_schema_mismatches(
            self._spark, unchecked_files, self._log.schema
        )
        if mismatches and not self._report:
            raise mismatches[0].as_error()
        self._known_sound |= set(unchecked_files) - {
            mismatch.file for mismatch in mismatches
        }
        return [file for file in files if file in self._known_sound]

    def _read(self, files: Sequence[str]) -> DataFrame:
        return self._log.decode(
            read_log_files(self._spark, self._log.path, files, self._log.schema)
        )
