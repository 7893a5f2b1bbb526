"""Validate and ingest input files so that every line is either applied or quarantined, exactly once.

A load commits atomically as the next batch of its target, together with its file names. Its bad lines are staged in
a hidden quarantine directory and made visible right after the commit or, failing that, by the next load. A load that
fails before committing therefore has no effect, and one that conflicts with a concurrent load is retried.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    isnotnull,
    when,
    xxhash64,
    zeroifnull,
)

from girowatch.errors import BatchConflictError
from girowatch.operators.joins import lookup_join
from girowatch.operators.lines import (
    LINE_COLUMNS,
    LineFormat,
    filter_invalid_lines,
    filter_valid_lines,
)
from girowatch.operators.records import require_no_bad_records
from girowatch.sources.folders import Folder, ManagedFolder
from girowatch.sources.scratch import MaterializedTable, scratch_scope, store
from girowatch.sources.tables import AppendTable, Label

LOADED_FILES = "files"


def read_quarantined_lines(
    spark: SparkSession, quarantine_path: str, line_format: LineFormat
) -> DataFrame:
    """Read the lines of the given format that were quarantined for repair."""
    folder = Folder(spark, f"{quarantine_path}/{line_format.source}")
    folder.create()
    schema = "source string, line_no bigint, file_name string, raw_line string, reason string, load string"
    return spark.read.schema(schema).parquet(folder.path).drop("load")


def read_loaded_files(target: AppendTable) -> DataFrame:
    """Return the ``file_name`` and ``line_count`` of each file recorded as loaded into the table."""
    return target.attachment(
        LOADED_FILES, "file_name string, line_count bigint"
    ).distinct()


def parse_and_materialize(
    lines: DataFrame, line_format: LineFormat
) -> MaterializedTable:
    """Parse and materialize lines, collecting the total (``size``) and ``bad`` counts, ``first_line`` and a ``digest``."""
    return store(
        line_format.parse(lines)
        .withColumn("digest", xxhash64(*LINE_COLUMNS))
        .withColumn("raw_line", when(isnotnull("reason"), col("raw_line"))),
        size=count("*"),
        bad=count("reason"),
        first_line=zeroifnull(F.min("line_no")),
        digest=F.hex(zeroifnull(bit_xor("digest"))),
    )


def quarantine_bad_lines(
    parsed: MaterializedTable, line_format: LineFormat, quarantine_path: str
) -> None:
    """Quarantine the bad lines, unless identical input has already been validated."""
    staging_dir = _stage_bad_lines(parsed, line_format, quarantine_path)
    if staging_dir and not staging_dir.move_to(
        f"{quarantine_path}/{line_format.source}/load=screened-{parsed.figures['digest']}"
    ):
        staging_dir.remove()


def load_lines(
    lines: DataFrame,
    line_format: LineFormat,
    target: AppendTable,
    commit: Callable[[int, DataFrame, Label], None],
    quarantine_path: str | None,
    new_only: bool,
) -> None:
    """Call ``commit`` to write the valid lines, each with a zero-based ``sequence``, as the target's next batch.

    A bad line fails the load before anything is written, unless ``quarantine_path`` is set. With ``new_only``, file
    names are recorded and previously recorded files are skipped.
    """
    while True:
        batch_id = target.next_batch()
        _commit_bad_lines(target)
        new_lines = (
            lookup_join(lines, read_loaded_files(target), ["file_name"], "anti")
            if new_only and batch_id
            else lines
        )
        with scratch_scope():
            parsed = parse_and_materialize(new_lines, line_format)
            if batch_id and not parsed.figures["size"]:
                return
            staging_dir = _stage_bad_lines(parsed, line_format, quarantine_path)
            file_manifest = parsed.rows.groupBy("file_name").agg(
                count("*").alias("line_count")
            )
            label = Label(
                uuid4().hex,
                {"bad_lines": staging_dir and staging_dir.path},
                {LOADED_FILES: file_manifest} if new_only else {},
            )
            valid_lines = filter_valid_lines(parsed.rows).withColumn(
                "sequence", col("line_no") - parsed.figures["first_line"]
            )
            try:
                commit(batch_id, valid_lines, label)
            except BatchConflictError:
                if staging_dir:
                    staging_dir.remove()
                continue
        _commit_bad_lines(target)
        return


def _stage_bad_lines(
    parsed: MaterializedTable, line_format: LineFormat, quarantine_path: str | None
) -> ManagedFolder | None:
    """Write any bad lines to a hidden staging directory in the quarantine, or raise on them if no quarantine is set."""
    if not parsed.figures["bad"]:
        return None
    bad_lines = filter_invalid_lines(parsed.rows, line_format.source)
    if quarantine_path is None:
        require_no_bad_records(bad_lines, "a line cannot be loaded")
    staging_dir = ManagedFolder(
        bad_lines.sparkSession, f"{quarantine_path}/{line_format.source}", "_held"
    )
    bad_lines.write.parquet(staging_dir.path)
    return staging_dir


def _commit_bad_lines(target: AppendTable) -> None:
    """Make the bad lines staged by the target's last load visible. No-op if they already are."""
    staging_path = target.last_notes().get("bad_lines")
    if staging_path:
        parent, _, name = staging_path.rpartition("/_")
        Folder(target.spark, staging_path).rename_if_there(f"{parent}/load={name}")
