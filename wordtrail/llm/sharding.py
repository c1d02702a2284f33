"""Deterministic shuffling into balanced shards, using only Spark expressions.

Rows are indexed in ID order, and a keyed Feistel network permutes the indices. Shard and slot
depend only on the permuted index, so a reader can also map a slot back to its row.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

from wordtrail.llm.columns import evaluate_once, make_unique_column_name
from wordtrail.operators.sequences import with_row_index

FEISTEL_ROUNDS = 8


class Permutation:
    """A pseudo-random permutation of the integers from 0 to ``count - 1``, determined by ``seed``.

    The Feistel network's domain size is the smallest square that covers the range. An out-of-range
    result is re-encrypted until it is in range (cycle walking: Black and Rogaway, 2002).
    """

    def __init__(self, count: int, seed: int = 0) -> None:
        self.count, self.seed = count, seed
        self.side = isqrt(max(count - 1, 0)) + 1

    def forward(self, index: Column) -> Column:
        """Map an index to its permuted position."""
        return self._walk(index, self._encipher)

    def backward(self, position: Column) -> Column:
        """Map a permuted position back to its original index."""
        return self._walk(position, self._decipher)

    def _walk(self, index: Column, cipher) -> Column:
        # The number of out-of-range values bounds both the walk length and the rows that need one.
        iterations = F.array_repeat(F.lit(0), self.side**2 - self.count)

        def step(value: Column, _: Column) -> Column:
            return F.when(value < self.count, value).otherwise(cipher(value))

        def cycle_walk(initial: Column) -> Column:
            return F.when(initial < self.count, initial).otherwise(
                F.aggregate(iterations, initial, step)
            )

        return evaluate_once(cipher(index.cast("long")), cycle_walk)

    def _encipher(self, index: Column) -> Column:
        def apply_round(value: Column, round_key: Column) -> Column:
            left = _quotient(value, self.side)
            right = value % self.side
            return right * self.side + F.pmod(
                left + self._noise(round_key, right), self.side
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), index, apply_round
        )

    def _decipher(self, position: Column) -> Column:
        def invert_round(value: Column, round_key: Column) -> Column:
            left = _quotient(value, self.side)
            right = value % self.side
            return (
                F.pmod(right - self._noise(round_key, left), self.side) * self.side
                + left
            )

        return F.aggregate(
            F.sequence(F.lit(FEISTEL_ROUNDS), F.lit(1)), position, invert_round
        )

    def _noise(self, round_key: Column, half: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(self.seed), round_key, half), self.side)


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Shard row counts differ by at most one, regardless of input partitioning. Null IDs are indexed
    first, and ties on ID are broken by a hash of the string, binary and numeric columns. Duplicate
    rows and texts get their own slots and are shuffled like any others. Null, empty and very long
    texts each count as one row. Existing columns with the same names are overwritten, and empty
    input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    hashable_types = BinaryType | NumericType | StringType
    col_names = (
        field.name
        for field in docs.schema
        if isinstance(field.dataType, hashable_types)
    )
    quoted_cols = [f"`{name.replace('`', '``')}`" for name in col_names]
    temp_col = make_unique_column_name(docs, "position")
    indexed = with_row_index(docs, ["doc_id", F.xxhash64(*quoted_cols)], temp_col)

    position = F.col(temp_col)
    shuffled = indexed.withColumn(
        temp_col, Permutation(indexed.count(), seed).forward(position)
    )
    shard_cols = {
        "shard": (position % num_shards).cast("int"),
        "slot": _quotient(position, num_shards),
    }
    return shuffled.withColumns(shard_cols).drop(temp_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order gives slot order."""
    range_partitioned = sharded.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    range_partitioned.write.partitionBy("shard").parquet(path)


def _quotient(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
