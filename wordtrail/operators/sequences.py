"""Running aggregates over ordered groups of any size.

A standard window processes an entire group in one task. These operators split each group into
blocks, scan the blocks independently, and combine only one summary row per block.
"""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtrail.session import materialize

ROW_INDEX_BITS = 33


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be combined."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[..., Column]


def sum_of(value: Column) -> MergeableAggregate:
    """Build a sum aggregate that returns 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda *partials: sum(F.coalesce(x, F.lit(0)) for x in partials)
    )


def max_of(value: Column) -> MergeableAggregate:
    """Build a max aggregate that ignores nulls and returns null for empty input."""
    return MergeableAggregate(
        value,
        F.max,
        lambda *partials: F.greatest(*partials) if partials[1:] else partials[0],
    )


def min_of(value: Column) -> MergeableAggregate:
    """Build a min aggregate that ignores nulls and returns null for empty input."""
    return MergeableAggregate(
        value,
        F.min,
        lambda *partials: F.least(*partials) if partials[1:] else partials[0],
    )


def integer_blocks(value: Column) -> list[Column]:
    """Return nested block keys for distinct BIGINT values, limiting each scan to 2**22 rows."""
    return [F.shiftright(value, 42), F.shiftright(value, 20)]


def with_preceding_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    blocks: Sequence[Column],
    **aggs: MergeableAggregate,
) -> DataFrame:
    """Add each aggregate, computed over the group's preceding rows, excluding the current row.

    ``blocks`` must be listed from coarse to fine and be non-decreasing along ``order``. Block keys
    and group columns must be non-null.
    """
    block_names = [f"block_{level}" for level in range(len(blocks))]
    partition_cols = [*group, *block_names]
    with_blocks = df.withColumns(dict(zip(block_names, blocks)))
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_block = {
        name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()
    }
    if not blocks:
        return with_blocks.withColumns(
            {name: aggs[name].combine(within_block[name]) for name in aggs}
        )

    summaries = with_blocks.groupBy(*partition_cols).agg(
        *(
            agg.aggregate(agg.value).alias(f"{name}_inside")
            for name, agg in aggs.items()
        )
    )
    prefix_totals = _scan_summaries(summaries, group, block_names, aggs)
    totals = {
        n: agg.combine(within_block[n], F.col(f"{n}_carried"))
        for n, agg in aggs.items()
    }
    return (
        with_blocks.join(prefix_totals, partition_cols)
        .withColumns(totals)
        .select(*df.columns, *aggs)
    )


def _scan_summaries(
    summaries: DataFrame,
    group: Sequence[str],
    block_names: list[str],
    aggs: dict[str, MergeableAggregate],
) -> DataFrame:
    """For each block, compute the aggregates over all preceding blocks in its group."""
    *coarser, finest = block_names
    prefix_aggs = {
        f"{name}_carried": agg._replace(value=F.col(f"{name}_inside"))
        for name, agg in aggs.items()
    }
    scanned = with_preceding_aggregates(
        summaries, group, [finest], [F.col(c) for c in coarser], **prefix_aggs
    )
    return scanned.select(*group, *block_names, *prefix_aggs)


def with_row_index(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a consecutive 0-based row index following ``order``, which must have no ties.

    Rows are range-partitioned, sorted and materialized with their index within the partition.
    Only partition sizes are collected, to convert local indexes to global ones at read time.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(sorted_rows.withColumn(name, F.monotonically_increasing_id()))
    # The generated ID has the partition ID in its upper bits and the local index in its lower bits.
    partition_id = F.shiftright(name, ROW_INDEX_BITS)
    local_index = F.col(name).bitwiseAND(2**ROW_INDEX_BITS - 1)
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(i, 0) for i in range(max(sizes, default=0)))
    offsets = accumulate(ordered_sizes, initial=0)
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    return indexed.withColumn(name, offset + local_index)
