"""Exact top-k search over word vectors. Scores are ranked in the task that computes them."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtrail import kernels
from wordtrail.kernels.factors import WordIndex
from wordtrail.operators.ranking import top_k_per_group

MATCH_SCHEMA = "label string, rank int, lemma string, score float"
MAX_INDEX_BYTES = 128 * 2**20
QUERIES_PER_TASK = 500_000


def search_top_k_words(
    queries: DataFrame, words: DataFrame, k: int, max_index_bytes: int = MAX_INDEX_BYTES
) -> DataFrame:
    """Return the top ``k`` words per query by dot product, breaking ties by ascending lemma.

    ``queries`` has ``label``, non-negative ``factors`` and optionally an array of ``excluded``
    lemmas; ``words`` has ``lemma`` and non-negative ``factors``. A vocabulary within
    ``max_index_bytes`` is broadcast. A larger one is searched in shards of that size.
    """
    if "excluded" not in queries.columns:
        queries = queries.withColumn("excluded", F.array().cast("array<string>"))
    excluded = F.coalesce("excluded", F.array()).alias("excluded")
    queries = queries.select("label", "factors", excluded)
    words = words.select("lemma", "factors")
    word_bytes = F.octet_length("lemma") + 8 * (F.size("factors") + 3)
    num_shards = math.ceil(
        (words.agg(F.sum(word_bytes)).first()[0] or 0) / max_index_bytes
    )
    if num_shards > 1:
        return _search_shards(queries, words, k, num_shards)
    broadcast_index = kernels.broadcast(words.sparkSession, WordIndex(words.toArrow()))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from broadcast_index.value.search(pa.table(batch), k).to_batches()

    return queries.mapInArrow(search_partition, MATCH_SCHEMA)


def _search_shards(
    queries: DataFrame, words: DataFrame, k: int, num_shards: int
) -> DataFrame:
    """Run each group of queries against every shard and merge the per-shard top-k results."""
    num_groups = max(math.ceil(queries.count() / QUERIES_PER_TASK), 1)

    def hash_to_bucket(num_buckets: int, key: str) -> Column:
        return F.pmod(F.hash(key), F.lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def search_shard(query_group: pa.Table, shard: pa.Table) -> pa.Table:
        return WordIndex(shard).search(query_group, k)

    replicated_queries = queries.select(
        "*",
        hash_to_bucket(num_groups, "label").alias("group"),
        explode_buckets(num_shards).alias("shard"),
    )
    shards = words.select(
        "*",
        explode_buckets(num_groups).alias("group"),
        hash_to_bucket(num_shards, "lemma").alias("shard"),
    )
    cogrouped = replicated_queries.groupBy("group", "shard").cogroup(
        shards.groupBy("group", "shard")
    )
    candidates = cogrouped.applyInArrow(search_shard, MATCH_SCHEMA).drop("rank")
    return top_k_per_group(candidates, ["label"], [F.desc("score"), "lemma"], k)
