"""Validate each Parquet file's schema against the declared schema of its log.

Readers fill missing columns with nulls, and schema merging hides a missing column if any other file has it, so
files are validated individually from their footers.
"""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, udf
from pyspark.sql.types import StructType

from girowatch.errors import SchemaMismatchError
from girowatch.schemas import ANNOTATIONS
from girowatch.sources.folders import Folder, literal_path

MISMATCH_SCHEMA = (
    "file string, missing array<string>, extra array<string>, retyped array<string>"
)

# Up to this many files are opened concurrently. Larger sets are first grouped by footer schema on the executors.
_FEW_FILES = 16


class Mismatch(NamedTuple):
    """The fields, named like ``payload.amount``, in which a file differs from the declared schema."""

    file: str
    missing: list[str]
    extra: list[str]
    retyped: list[str]

    def as_error(self) -> SchemaMismatchError:
        details = (
            f"{kind} {', '.join(fields)}"
            for kind, fields in zip(self._fields[1:], self[1:])
            if fields
        )
        return SchemaMismatchError(f"{self.file}: {'; '.join(details)}")


def find_schema_mismatches(
    spark: SparkSession, files: Sequence[str], schema: StructType
) -> list[Mismatch]:
    """Return a ``Mismatch`` for each file, given as a URI, that differs from the schema.

    Partition columns in the file path count as present, and the columns of ``schemas.ANNOTATIONS`` are optional.
    """
    groups = (
        [[file] for file in files]
        if len(files) <= _FEW_FILES
        else _group_files_by_schema(spark, files)
    )
    with ThreadPoolExecutor(_FEW_FILES) as pool:
        schemas = list(
            pool.map(
                lambda group: _flatten_schema(
                    spark.read.parquet(literal_path(group[0])).schema
                ),
                groups,
            )
        )
    expected = _flatten_schema(schema)
    optional = _flatten_schema(ANNOTATIONS)
    allowed, mismatches = expected | optional, []
    for group, actual in zip(groups, schemas):
        extra = [name for name in actual if name not in allowed]
        retyped = [
            name for name in actual if allowed.get(name, actual[name]) != actual[name]
        ]
        for file in group:
            present = {*actual, *optional, *re.findall(r"/(\w+)=", file)}
            mismatches.append(
                Mismatch(
                    file,
                    [name for name in expected if name not in present],
                    extra,
                    retyped,
                )
            )
    return sorted(mismatch for mismatch in mismatches if any(mismatch[1:]))


def require_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` if any file in the log has a missing field, extra field or type mismatch."""
    mismatches = find_schema_mismatches(
        spark, spark.read.schema(schema).parquet(path).inputFiles(), schema
    )
    if mismatches:
        raise mismatches[0].as_error()


def read_rejected_files(spark: SparkSession, report_path: str) -> DataFrame:
    """Read the ``Mismatch`` records reported by streaming jobs, with their ``log`` and ``job`` columns."""
    Folder(spark, report_path).create()
    return (
        spark.read.schema(f"{MISMATCH_SCHEMA}, log string, job string")
        .parquet(report_path)
        .drop("batch")
    )


def _flatten_schema(schema: StructType, prefix: str = "") -> dict[str, str]:
    leaves = {}
    for field in schema:
        name, dtype = prefix + field.name, field.dataType
        leaves |= (
            _flatten_schema(dtype, f"{name}.")
            if isinstance(dtype, StructType)
            else {name: dtype.simpleString()}
        )
    return leaves


def _group_files_by_schema(
    spark: SparkSession, files: Sequence[str]
) -> list[list[str]]:
    """Group files by schema. Each file that PyArrow cannot read gets its own group."""

    @udf(returnType="string", useArrow=False)
    def read_footer_schema(file: str) -> str:
        import pyarrow.parquet

        try:
            return pyarrow.parquet.read_schema(file).to_string(
                show_schema_metadata=False, element_size_limit=10**6
            )
        except (OSError, pyarrow.ArrowException):
            return file

    files_df = spark.createDataFrame([(file,) for file in files], "file string")
    return [
        group
        for _, group in files_df.groupBy(read_footer_schema("file"))
        .agg(collect_list("file"))
        .collect()
    ]
