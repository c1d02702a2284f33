"""Test that block-wise running aggregates and row indices match a single-window computation."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted_tuples
from wordtrail import schemas
from wordtrail.operators.sequences import (
    integer_blocks,
    max_of,
    with_row_index,
    sum_of,
    with_preceding_aggregates,
)

ROW = schemas.make_schema(
    key=schemas.STRING, position=schemas.BIGINT, value=schemas.BIGINT
)


@pytest.mark.parametrize("levels", [0, 1, 2])
def test_running_aggregates_cover_exactly_the_preceding_rows_in_group(spark, levels):
    rng = random.Random(2)
    positions = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (4, 22, 44, 63)
        for _ in range(60)
    }
    values = [None, *range(-9, 99)]
    rows = sorted(
        (rng.choice("aaab"), position, rng.choice(values)) for position in positions
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        preceding_values = []
        for row in group:
            expected.append(
                (*row, sum(preceding_values), max(preceding_values, default=None))
            )
            preceding_values += [] if row[2] is None else [row[2]]
    result_df = with_preceding_aggregates(
        make_df(spark, ROW, [dict(zip(ROW.names, row)) for row in rows]),
        ["key"],
        ["position"],
        integer_blocks(F.col("position"))[:levels],
        total=sum_of(F.col("value")),
        highest=max_of(F.col("value")),
    )
    assert collect_sorted_tuples(result_df) == expected


def test_row_index_is_contiguous_across_range_partitions(spark, sql_settings):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).select((F.col("id") % 3 > 0).alias("hot"), "id")
    actual = collect_sorted_tuples(
        with_row_index(df, [F.desc("hot"), "id"], "place"), "place", "id"
    )
    assert actual == list(
        enumerate(sorted(range(1000), key=lambda row_id: row_id % 3 == 0))
    )
