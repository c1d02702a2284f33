"""Helpers for staging intermediate tables in shared storage and joining them back to wide rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtrail.llm.columns import make_unique_column_name
from wordtrail.session import scratch_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as compressed Parquet and read it back.

    The copy survives executor loss. The upstream shuffle files are never read again, so Spark is
    configured to clean them up immediately.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def left_join_on_keys(
    df: DataFrame, lookup_df: DataFrame, hint: str | None = None, **keys: Column
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``df`` with a null-safe left join.

    ``keys`` maps each key column of ``lookup_df`` to an expression over ``df``. The lookup table
    is staged, so without a join ``hint`` Spark broadcasts it only if its actual size is small.
    Join keys are computed first, so text that is only used to derive a key is not shuffled.
    """
    key_col = make_unique_column_name(df, "join_key")
    lookup_col = make_unique_column_name(df, "facts")
    value_cols = [name for name in lookup_df.columns if name not in keys]
    keyed = df.withColumn(
        key_col, F.struct(*(expr.alias(name) for name, expr in keys.items()))
    )
    staged = stage(lookup_df).select(
        F.struct(*keys).alias(key_col), F.struct(*value_cols).alias(lookup_col)
    )
    joined = keyed.join(staged.hint(hint) if hint else staged, key_col, "left").drop(
        key_col
    )
    return joined.withColumns(
        {name: F.col(lookup_col)[name] for name in value_cols}
    ).drop(lookup_col)


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on a potentially skewed key.

    Spark splits a hot key across tasks only if both sides are shuffled for the join itself, so the
    aggregate must not already be partitioned by the join key.
    """
    return df.join(aggregate_df.hint("rebalance"), key, how)
