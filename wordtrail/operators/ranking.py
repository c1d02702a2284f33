"""Grouped counts, top-k rankings and the latest row per key.

Each operator reduces its input map-side before the shuffle, so a skewed key costs no more than
any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtrail.operators.records import all_not_null


def count_by(df: DataFrame, *keys: str, name: str = "checks") -> DataFrame:
    """Count rows per key combination. Null keys are excluded, but empty strings are counted."""
    return df.filter(all_not_null(*keys)).groupBy(*keys).agg(F.count("*").alias(name))


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based ``rank`` as the first column."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group: group columns, 1-based ``rank``, then other columns.

    Spark applies the limit on both sides of the shuffle, so each task emits at most ``k`` rows
    per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    other_cols = (column for column in df.columns if column not in group)
    return df.select(*group, rank.alias("rank"), *other_cols).filter(F.col("rank") <= k)


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest version for each non-null key."""
    valid_rows = df.filter(all_not_null(*keys))
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(version_col))
    )
    return (
        valid_rows.withColumn("newness", row_number)
        .filter(F.col("newness") == 1)
        .drop("newness")
    )


def collect_ranked_list(*fields: str) -> Column:
    """Collect ``fields`` into an array of structs ordered by ``rank``."""
    entries = F.sort_array(
        F.collect_list(F.struct("rank", F.struct(*fields).alias("entry")))
    )
    return entries["entry"]
