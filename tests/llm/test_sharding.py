import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from girowatch.llm.sharding import (
    assign_shards,
    link_equal_values,
    compute_move_quotas,
    write_shards,
)
from tests.llm.corpus import create_documents_df
from tests.support import rows


def get_validated_shard_assignments(docs, edges_df, num_shards: int) -> list[tuple]:
    """Assert that shards are balanced and their slots contiguous, then return (doc_id, text, shard) rows."""
    sharded_df = assign_shards(docs, edges_df, num_shards)
    assert sharded_df.columns == [*docs.drop("shard").columns, "shard", "slot"]
    result = rows(sharded_df.select("doc_id", "text", "shard", "slot"))
    slots = [
        sorted(row[3] for row in result if row[2] == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == docs.count()
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )
    return [row[:3] for row in result]


def test_duplicate_texts_are_colocated_up_to_shard_capacity(spark):
    texts = [
        *["hot"] * 400,
        *(f"copy {n % 60}" for n in range(180)),
        *(f"own {n}" for n in range(621)),
    ]
    random.Random(12).shuffle(texts)
    docs = create_documents_df(spark, enumerate(texts))
    shard_counts_by_text = defaultdict(Counter)
    for _, text, shard in get_validated_shard_assignments(
        docs, link_equal_values(docs, col("text")), 4
    ):
        shard_counts_by_text[text][shard] += 1
    assert max(shard_counts_by_text.pop("hot").values()) > 240
    assert all(len(shard_counts) == 1 for shard_counts in shard_counts_by_text.values())


def test_full_shards_swap_documents_to_reduce_edge_cut_regardless_of_partitioning(
    spark,
):
    pairs = [(2 * i, 2 * i + 1) for i in range(60)]
    edges_df = spark.createDataFrame(
        [*pairs, (1, 0), (5, 5), (7, 999), (None, 3)], "src long, dst long"
    )
    assignments, repartitioned = (
        get_validated_shard_assignments(
            create_documents_df(spark, [(n, "") for n in range(120)], num_partitions),
            edges_df,
            2,
        )
        for num_partitions in (1, 5)
    )
    shard_by_doc = {doc_id: shard for doc_id, _, shard in assignments}
    assert sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in pairs) <= 6
    assert sorted(assignments) == sorted(repartitioned)


def test_assigns_shards_to_all_edge_case_rows(spark):
    records = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (None, "a"),
        (None, None),
        (3, None),
        (4, ""),
    ]
    docs = create_documents_df(spark, records).withColumn("shard", lit("old"))
    assert Counter(
        row[:2]
        for row in get_validated_shard_assignments(
            docs, link_equal_values(docs, col("text")), 16
        )
    ) == Counter(records)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        spark.range(20).selectExpr("id % 2 AS shard", "9 - id div 2 AS slot"),
        str(tmp_path / "shards"),
    )
    assert rows(pq.read_table(tmp_path / "shards" / "shard=1", columns=["slot"])) == [
        (slot,) for slot in range(10)
    ]


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert (
        get_validated_shard_assignments(docs, link_equal_values(docs, col("text")), 16)
        == []
    )


@given(
    st.dictionaries(
        st.permutations(range(4)).map(lambda shards: tuple(shards[:2])),
        st.integers(1, 9),
    ),
    st.lists(st.integers(0, 5), min_size=4, max_size=4),
)
def test_move_quotas_respect_shard_capacity(requested_moves, free_slots):
    for (source, target), quota in compute_move_quotas(
        requested_moves, free_slots
    ).items():
        assert (
            min(
                requested_moves[source, target],
                requested_moves.get((target, source), 0),
            )
            <= quota
            <= requested_moves[source, target]
        )
        free_slots[source] += quota
        free_slots[target] -= quota
    assert min(free_slots) >= 0
