"""Jaccard similarity between words (by shared learners) and learners (by shared words)."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtrail.functions.times import floor_div
from wordtrail.kernels.overlap import (
    PAIRS_PER_PASS,
    WORD_BITS,
    find_neighbors_in_block,
    count_pairs,
    rank_neighbors,
)
from wordtrail.operators.lookups import ANONYMOUS
from wordtrail.operators.ranking import top_k_per_group
from wordtrail.operators.records import all_not_null
from wordtrail.operators.sequences import with_row_index
from wordtrail.session import materialize

SIGNATURE_LENGTH = 4
# Minimum cost per word, in pairs. Tasks hold their users' lists in memory, even the short ones.
MIN_WORD_WEIGHT = 32


def filter_identified_checks(checks: DataFrame) -> DataFrame:
    """Return the user and lemma of each check, dropping unidentified users and null lemmas."""
    is_valid = ~F.col("user_id").isin("", ANONYMOUS) & all_not_null("lemma")
    return checks.filter(is_valid).select("user_id", "lemma")


def words_checked_together(
    checks: DataFrame,
    k: int = 10,
    min_shared: int = 2,
    counts_per_task: int = 16_000_000,
) -> DataFrame:
    """Return each word's exact top ``k`` neighbors by Jaccard similarity of their user sets.

    Users are hash-partitioned across tasks once. Each task counts word pairs in memory and emits
    one row of partial counts per word. These are summed by block of words, and each block emits
    only the top neighbors, so a hot word costs one row per task. Spark sorts each block into small
    groups of words, and Python holds the sums for only one group at a time.

    For users with enough word pairs to skew a task, such as crawlers, only the word list is sent
    to each block instead. List length is bounded by the vocabulary size.
    """
    user_words = materialize(filter_identified_checks(checks).distinct())
    support_counts = (
        user_words.groupBy("lemma").count().filter(F.col("count") >= min_shared)
    )
    # Pack the lemma's sort index and user count into one integer; ranking needs nothing else.
    encoded_word = F.shiftleft("word", WORD_BITS) + F.col("count")
    vocabulary = with_row_index(support_counts, ["lemma"], "word").select(
        "lemma", encoded_word.alias("word")
    )
    by_user = user_words.join(vocabulary, "lemma").groupBy("user_id")
    word_lists = materialize(
        by_user.agg(F.sort_array(F.collect_list("word")).alias("words"))
    )

    size = F.size("words").cast("double")
    num_pairs = size * size
    weight = size * F.greatest(size, F.lit(MIN_WORD_WEIGHT))
    is_heavy = num_pairs > counts_per_task / 16
    totals = (
        word_lists.agg(F.sum(F.when(~is_heavy, weight)), F.sum(num_pairs))
        .fillna(1)
        .first()
    )
    num_tasks, num_blocks = (math.ceil(total / counts_per_task) for total in totals)
    num_groups = num_blocks * math.ceil(totals[1] / num_blocks / PAIRS_PER_PASS)
    partial_counts = (
        word_lists.filter(~is_heavy)
        .select(
            F.pmod(F.xxhash64("user_id"), num_tasks).cast("int").alias("task"), "words"
        )
        .repartitionById(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(
            count_pairs, "word bigint, words array<bigint>, counts array<bigint>"
        )
    )
    block = (
        F.pmod(F.shiftright("word", WORD_BITS), num_blocks).cast("int").alias("block")
    )
    heavy_users = word_lists.filter(is_heavy)
    anchors = heavy_users.select("user_id", F.explode("words").alias("word")).groupBy(
        "user_id", block
    )
    heavy_lists = anchors.agg(F.collect_list("word").alias("anchors")).join(
        heavy_users, "user_id"
    )
    unit_counts = F.array_repeat(F.lit(1), F.size("words"))

    def get_group_id(word: Column) -> Column:
        return F.pmod(F.shiftright(word, WORD_BITS), num_groups)

    def rank_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rank_neighbors(batches, k, min_shared)

    neighbors = (
        partial_counts.select(
            block, F.array("word").alias("anchors"), "words", "counts"
        )
        .union(heavy_lists.select("block", "anchors", "words", unit_counts))
        .repartitionById(num_blocks, "block")
        # Shuffle each heavy user's list once per block, then replicate it to the block's groups.
        .withColumn(
            "group", F.explode(F.array_distinct(F.transform("anchors", get_group_id)))
        )
        .withColumn(
            "anchors",
            F.filter("anchors", lambda word: get_group_id(word) == F.col("group")),
        )
        .groupBy("block", "group")
        .applyInArrow(
            rank_group,
            "word bigint, other bigint, shared_users bigint, similarity double",
        )
        .join(vocabulary, "word")
        .join(vocabulary.toDF("other_lemma", "other"), "other")
        .select("lemma", "other_lemma", "shared_users", "similarity")
    )
    return top_k_per_group(
        neighbors, ["lemma"], [F.desc("similarity"), "other_lemma"], k
    )


def similar_learners(
    checks: DataFrame,
    k: int = 5,
    min_words: int = 10,
    num_orderings: int = 8,
    block_size: int = 256,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbors per learner. The reported word overlaps are exact.

    Learners are sorted by MinHash signature to cluster similar ones, then compared only within
    blocks of that order. Multiple orderings help recover pairs split by a block boundary. Cost is
    linear in the number of learners, and a hot word cannot increase the block size. Each word
    list is bounded by the vocabulary size, regardless of click volume.
    """

    def compute_signature(seed: Column) -> Column:
        hashes = F.transform("words", lambda word: F.xxhash64(seed, word))
        return F.slice(F.sort_array(hashes), 1, SIGNATURE_LENGTH)

    learners = materialize(
        filter_identified_checks(checks)
        .groupBy("user_id")
        .agg(F.collect_set("lemma").alias("words"))
        .filter(F.size("words") >= min_words)
        .withColumn(
            "signatures",
            F.transform(F.sequence(F.lit(1), F.lit(num_orderings)), compute_signature),
        )
    )
    signatures = learners.select(
        "user_id", F.posexplode("signatures").alias("ordering", "key")
    )

    def find_neighbors(block: pa.Table) -> pa.Table:
        return find_neighbors_in_block(block, k)

    candidates = (
        with_row_index(signatures, ["ordering", "key", "user_id"], "place")
        .select(
            "user_id", "ordering", floor_div(F.col("place"), block_size).alias("block")
        )
        .join(learners, "user_id")
        .groupBy("ordering", "block")
        .applyInArrow(
            find_neighbors,
            "user_id string, other_user_id string, shared_words int, similarity double",
        )
    )
    # Each learner has at most k rows per ordering. Deduplication and ranking share one shuffle.
    deduplicated = candidates.repartition("user_id").distinct()
    return top_k_per_group(
        deduplicated, ["user_id"], [F.desc("similarity"), "other_user_id"], k
    )
