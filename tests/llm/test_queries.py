"""Tests for the built-in corpus queries and pipeline, using the supplied tables plus edge-case rows."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from girowatch.llm import queries, statements
from tests.llm import brute_force
from tests.llm.corpus import ODD_TEXTS, create_documents_df
from tests.support import assert_rows, rows, get_test_data_dir

TABLES = ("documents", "embeddings", "benchmark", "labels")


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = pq.read_table(f"{get_test_data_dir('sf0.001')}/{name}.parquet")
        if name == "documents":
            edge_cases = [
                {"doc_id": doc_id, "text": text}
                for doc_id, text in enumerate(ODD_TEXTS * 2, 10**12)
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(edge_cases, table.schema)]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_table_as_dict(corpus_dir: str, table_name: str) -> dict:
    """Read a table into a dict mapping its first column to its second."""
    return dict(
        row[:2] for row in rows(pq.read_table(f"{corpus_dir}/{table_name}.parquet"))
    )


def get_fold_id(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.mark.parametrize(
    "name",
    [name.removesuffix("_SQL").lower() for name in dir(statements) if "SQL" in name],
)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            getattr(statements, f"{name.upper()}_SQL")
        ).to_arrow_table()
    actual = getattr(queries, name)(spark, corpus_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows(actual, rows(expected))


def test_language_model_outperforms_unigram_baseline_on_held_out_fold(
    spark, corpus_dir
):
    scored = rows(queries.language_model_scores(spark, corpus_dir))
    expected = brute_force.unigram_scores(
        read_table_as_dict(corpus_dir, "documents").items(),
        lambda doc_id: get_fold_id(doc_id) == 1,
    )
    brute_force.assert_unigram_scores(scored, expected)
    assert sum(row[6] - row[5] for row in scored if row[1]) > 0


def test_pii_counts_and_span_hashes_match_brute_force(spark, corpus_dir):
    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        spans = brute_force.personal_spans(text)
        counts_by_kind = Counter(span[0] for span in spans)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (counts_by_kind[kind] for kind in ("email", "ip", "card", "phone"))
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    actual_df = queries.personal_data_spans(spark, corpus_dir).drop("spans")
    assert_rows(
        actual_df,
        [
            build_expected_row(*document)
            for document in read_table_as_dict(corpus_dir, "documents").items()
        ],
    )


def test_quality_model_predicts_held_out_labels(spark, corpus_dir):
    scored = queries.quality_scores(spark, corpus_dir).collect()
    labels = read_table_as_dict(corpus_dir, "labels")
    assert all(
        row.held_out == (get_fold_id(row.doc_id) == 0)
        and row.predicted == (row.score >= 0.3)
        for row in scored
    )
    eval_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.9


def test_shards_report_size_and_checksum_per_document(spark, corpus_dir):
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in read_table_as_dict(corpus_dir, "documents").items()
    }
    sharded_df = queries.balanced_shards(spark, corpus_dir).drop("shard", "slot")
    assert_rows(
        sharded_df,
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
            for doc_id, text in texts.items()
        ],
    )


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, corpus_dir, tokenizer, monkeypatch
):
    stage_inputs = []

    def capture_inputs(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.dtypes == queries.read_table(spark, sf_dir, "documents").dtypes
            stage_inputs.append(dict(sorted(rows(docs.select("doc_id", "text")))))
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect()
    raw, filtered, deduplicated, decontaminated, masked = stage_inputs

    assert raw == read_table_as_dict(corpus_dir, "documents")
    assert (
        np.mean(
            [
                (doc_id in filtered) == label
                for doc_id, label in read_table_as_dict(corpus_dir, "labels").items()
            ]
        )
        > 0.95
    )
    groups = brute_force.near_duplicate_groups(list(filtered.values()), 5)
    assert list(deduplicated) == [
        doc_id for doc_id, group in zip(filtered, groups) if group[-1]
    ]
    contamination = brute_force.measure_contamination(
        deduplicated.items(), read_table_as_dict(corpus_dir, "benchmark").items()
    )
    assert decontaminated == {
        row[0]: raw[row[0]] for row in contamination if not row[-1]
    }
    assert (
        len(raw)
        > len(filtered)
        > len(deduplicated)
        > len(decontaminated)
        == len(masked)
    )
    assert [
        any(map(brute_force.personal_spans, texts.values()))
        for texts in (decontaminated, masked)
    ] == [True, False]
    for doc_id, text in masked.items():
        ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert tokenizer.decode(ids[:-1].tolist()) == (text or "")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_accepts_empty_input_with_extra_columns(spark, corpus_dir, name, stage):
    docs = create_documents_df(spark, [])
    result_df = stage(spark, docs, corpus_dir)
    assert rows(result_df) == [] and (
        name == "packing" or result_df.columns == docs.columns
    )
