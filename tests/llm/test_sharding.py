import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_dicts, collect_sorted_tuples
from wordtrail.llm.queries import shuffled_shards
from wordtrail.llm.sharding import Permutation, assign_shards, write_shards


def assert_contiguous_positions(rows: list[dict], num_shards: int) -> None:
    assert all(0 <= row["shard"] < num_shards for row in rows)
    assert sorted(row["slot"] * num_shards + row["shard"] for row in rows) == list(
        range(len(rows))
    )


@pytest.mark.parametrize("count", [1, 2, 5, 16, 17, 9802])
def test_permutation_is_bijective_and_round_trips(spark, count):
    permutation = Permutation(count, seed=3)
    permuted = spark.range(count).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    rows = collect_sorted_tuples(
        permuted.withColumn("back", permutation.backward(F.col("position")))
    )
    assert sorted(position for _, position, _ in rows) == list(range(count))
    assert all(original_id == restored_id for original_id, _, restored_id in rows)


def test_permutation_round_trips_at_trillion_row_scale(spark):
    permutation = Permutation(10**12 + 1)
    restored_id = permutation.backward(permutation.forward(F.col("id")))
    assert (
        spark.range(0, 10**12 + 1, 10**9).filter(restored_id != F.col("id")).isEmpty()
    )


def test_shuffle_randomizes_order_and_depends_only_on_seed(spark):
    def get_positions(num_partitions: int, seed: int) -> list[int]:
        docs = make_documents_df(
            spark, [(i * i, "same") for i in range(2000)], num_partitions
        )
        return [
            slot
            for _, slot in collect_sorted_tuples(
                assign_shards(docs, 1, seed), "doc_id", "slot"
            )
        ]

    baseline = get_positions(1, seed=0)
    assert baseline == get_positions(7, seed=0) != get_positions(7, seed=1)
    assert abs(np.corrcoef(baseline, range(2000))[0, 1]) < 0.1
    assert abs(np.corrcoef(baseline[1:], baseline[:-1])[0, 1]) < 0.1


def test_assigns_shard_and_slot_to_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, None), (3, "again")] * 20,
        (99, "w " * 10**6),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows), "shard", "slot")
    sharded_rows = collect_dicts(
        assign_shards(docs.withColumn("tags", F.create_map(F.lit(1), "text")), 24)
    )
    assert len(sharded_rows) == len(rows)
    assert_extra_columns_preserved(sharded_rows)
    assert_contiguous_positions(sharded_rows, 24)
    assert assign_shards(docs.limit(0), 24).count() == 0


def test_written_shards_are_sorted_by_slot(spark, tmp_path, sql_settings):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_shards(
        assign_shards(make_documents_df(spark, zip(range(300))), 3),
        str(tmp_path / "out"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(100))


def test_query_returns_metadata_for_every_document(spark, medium_data):
    docs = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    contents = sorted((doc["doc_id"], (doc["text"] or "").encode()) for doc in docs)
    result = shuffled_shards(spark, medium_data)
    expected = [
        (i, len(data) + 8, zlib.crc32(data), "rows", None) for i, data in contents
    ]
    assert (
        collect_sorted_tuples(
            result, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert_contiguous_positions(collect_dicts(result), 24)
    assert "Python" not in get_physical_plan(result)
