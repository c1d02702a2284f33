"""Tests for query plan properties that matter only on large or skewed data."""

import re
import tracemalloc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    run_reference_sql,
    get_physical_plan,
    tasks_run,
    collect_sorted_tuples,
    write_data_dir,
)
from wordtrail.kernels import overlap
from wordtrail.models.difficulty import fit_difficulty
from wordtrail.models.interactions import count_interactions, interaction_matrix
from wordtrail.operators import (
    audits,
    engagement,
    learners,
    lookups,
    sessions,
    vocabulary,
)
from wordtrail.operators.records import encode
from wordtrail.operators.similarity import words_checked_together
from wordtrail.plans.catalog import get_all_queries
from wordtrail.session import materialize
from wordtrail.sources.data_folder import read_table
from wordtrail.sources.feed import Feed
from wordtrail.sources.logs import FileLog
from wordtrail.streaming import Run
from wordtrail.streaming.alerts import RelookupAlerts
from wordtrail.streaming.counts import InteractionCounts, LearnerStats
from wordtrail.streaming.engagement import SentenceEngagement
from wordtrail.streaming.sessions import LiveSessions

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_query_plan(spark, data_dir: str, name: str) -> str:
    return get_physical_plan(get_all_queries()[name](spark, data_dir))


def add_key_skew(df, **hot_values):
    """Set the given values on about a third of the rows and materialize to multiple files."""
    is_hot = F.pmod(F.hash(df.columns[0]), F.lit(3)) == 0
    skewed_cols = {
        name: F.when(is_hot, value).otherwise(F.col(name))
        for name, value in hot_values.items()
    }
    return materialize(df.withColumns(skewed_cols).repartition(8))


def site_report(checks, results):
    return vocabulary.site_report(results, checks)


def has_skew_join(df) -> bool:
    df.collect()
    return "skew=true" in get_physical_plan(df)


def test_top_words_pushes_down_time_filter_and_prunes_columns(
    spark, small_data, sql_settings
):
    sql_settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_query_plan(spark, small_data, "top_words")
    assert "GreaterThanOrEqual(ts" in plan and "LessThanOrEqual(ts" in plan
    assert (
        "ReadSchema: struct<lemma:string,ts:timestamp>" in plan
        and "TakeOrdered" in plan
    )


@pytest.mark.parametrize(
    "name, fields",
    [
        ("word_lookup_rate", {"lemma", "pos_en"}),
        ("ending_struggle", {"conjugation"}),
        ("audit_check_links", {"surface"}),
        ("example_sentences", {"lemma"}),
        ("serve_results", {"pos"}),
        ("site_report", set()),
    ],
)
def test_unused_token_fields_are_pruned(spark, small_data, sql_settings, name, fields):
    sql_settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_query_plan(spark, small_data, name)
    token_schemas = re.findall(r"ReadSchema: .*tokens:array<struct<(.*?)>", plan)
    assert set(re.findall(r"(\w+):", ",".join(token_schemas))) == fields


@pytest.mark.parametrize(
    "name", ["learner_stats", "trending_words", "serve_recommendations"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_data, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_query_plan(spark, small_data, name)
    )


@pytest.mark.parametrize(
    "operator, table, key",
    [
        (lookups.checks_from_taps, "token_taps", "sentence_id"),
        (lookups.serve_results, "panel_requests", "lookup_id"),
        (audits.audit_check_links, "word_checks", "sentence_id"),
        (site_report, "word_checks", "sentence_id"),
        (learners.flashcards, "word_checks", "sentence_id"),
    ],
)
def test_hot_sentence_key_uses_skew_join(
    spark, large_data, sql_settings, operator, table, key
):
    sql_settings(LARGE_SCALE_CONF)
    results = read_table(spark, large_data, "sentence_results")
    skewed_df = add_key_skew(
        read_table(spark, large_data, table), **{key: results.first().id}
    )
    assert has_skew_join(operator(skewed_df, results))


@pytest.mark.parametrize(
    "name", ["stamp_events", "interaction_matrix", "recommend_unseen_words"]
)
def test_nondeterministic_results_are_stable_after_executor_loss(
    spark, small_data, name
):
    df = get_all_queries()[name](spark, small_data)
    expected = collect_sorted_tuples(df)
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert collect_sorted_tuples(df) == expected


def test_single_user_click_burst_uses_skew_join(spark, medium_data, sql_settings):
    sql_settings(LARGE_SCALE_CONF)
    checks = read_table(spark, medium_data, "word_checks")
    skewed_df = add_key_skew(checks, user_id="hot", ts=F.timestamp_seconds(F.lit(0)))
    assert has_skew_join(sessions.study_sessions(skewed_df))


def test_hot_lemma_key_uses_skew_join(spark, medium_data, sql_settings):
    sql_settings(LARGE_SCALE_CONF)
    checks = read_table(spark, medium_data, "word_checks").withColumn(
        "user_id", F.col("id")
    )
    interactions_df = count_interactions(add_key_skew(checks, lemma="hot"))
    assert has_skew_join(interaction_matrix(interactions_df))


def make_skewed_click_events(spark, start: int, end: int, history_size: int):
    """Generate clicks over 80 days, a third in one continuous session of the anonymous user."""
    millis_expr = (
        f"1706745600000 + id % {history_size} * {80 * 86_400_000 // history_size}"
    )
    field_exprs = {
        "event_type": "'word_check'",
        "id": "md5(string(id))",
        "sentence_id": "string(id div 3)",
        "user_id": "if(id % 3 = 0, 'anonymous', string(id div 60))",
        "lemma": "string(pmod(hash(id), 1000))",
        "ts": millis_expr,
    }
    payload = encode(*(F.expr(expr).alias(name) for name, expr in field_exprs.items()))
    return spark.range(start, end).select(
        *(F.col("id").alias(offset_col) for offset_col in ("feed_seq", "log_offset")),
        F.timestamp_millis(F.expr(millis_expr)).alias("received_at"),
        payload.alias("payload"),
        payload.cast("binary").alias("msg_value"),
        F.lit(b"").alias("msg_key"),
    )


@pytest.mark.parametrize(
    "live_table, source",
    [
        (InteractionCounts, FileLog),
        (RelookupAlerts, FileLog),
        (LiveSessions, FileLog),
        (LearnerStats, Feed),
        (SentenceEngagement, Feed),
    ],
)
def test_incremental_reads_do_not_scale_with_history_size(
    spark, tmp_path, live_table, source
):
    def measure_rows_read(history_size: int) -> Iterator[int]:
        """Yield rows read per micro-batch of one anonymous click and one regular user's click."""
        events = source(spark, tmp_path / f"in{history_size}")
        run = Run(f"{tmp_path}/run{history_size}")
        table = live_table(spark, f"{tmp_path}/out{history_size}")
        events.append(make_skewed_click_events(spark, 0, history_size, history_size))
        table.start(events, run).awaitTermination()
        new_events_df = make_skewed_click_events(
            spark, history_size, 2 * history_size, history_size
        )
        for offset in (0, 3):
            in_batch = F.col("feed_seq").isin(
                history_size + offset, 2 * history_size - 2 - offset
            )
            events.append(new_events_df.filter(in_batch))
            with tasks_run(spark, tmp_path) as tasks:
                table.start(events, run).awaitTermination()
            yield tasks.rows_read.sum()

    short_history_reads = list(measure_rows_read(15_000))
    long_history_reads = list(measure_rows_read(150_000))
    assert (
        sum(long_history_reads) < 2 * sum(short_history_reads)
        and max(long_history_reads) < 150_000 / 20
    )


def test_engagement_distributes_hot_sentence_across_tasks(
    spark, tmp_path, sql_settings
):
    sql_settings(LARGE_SCALE_CONF)
    events = spark.range(30_000).selectExpr(
        "id feed_seq",
        "if(id % 3 = 0, 'hot', string(id div 30)) sentence_id",
        "if(id % 29 > 0, string(id), null) check_id",
        "string(id % 50) lemma",
        "id * 60000 at",
    )
    with tasks_run(spark, tmp_path) as tasks:
        engagement.sentence_engagement(engagement.assign_slots(events)).collect()
    assert tasks.rows_fetched.max() < 10_000


def test_word_pair_shuffle_size_scales_linearly_with_learners(spark, tmp_path):
    def measure_shuffle_bytes(num_learners: int) -> int:
        lemma_expr = "string(int(pow(1500, pmod(hash(id), 1000003) / 1000003))) lemma"
        checks = spark.range(40 * num_learners).selectExpr(
            "string(id div 40) user_id", lemma_expr
        )
        crawler_checks = spark.range(3 * 1500).selectExpr(
            "'crawler' || id % 3", "string(id div 3)"
        )
        with tasks_run(spark, tmp_path) as tasks:
            words_checked_together(
                checks.union(crawler_checks), counts_per_task=1_000_000
            ).collect()
        return tasks.bytes_shuffled.sum()

    assert measure_shuffle_bytes(20_000) < 12 * measure_shuffle_bytes(2000)


@pytest.fixture
def little_memory_for_pairs(monkeypatch):
    """Fail any task whose peak allocation exceeds 64 MB while summing word pair counts."""
    original_sum_cells = overlap._sum_cells

    def sum_cells_with_memory_limit(rows):
        tracemalloc.start()
        try:
            yield from original_sum_cells(rows)
            peak_mb = tracemalloc.get_traced_memory()[1] / 2**20
        finally:
            tracemalloc.stop()
        if peak_mb > 64:
            raise MemoryError(f"summing word pairs took {peak_mb:.0f} MB")

    monkeypatch.setattr(overlap, "_sum_cells", sum_cells_with_memory_limit)


def test_word_pair_aggregation_stays_within_task_memory_limit(
    spark, tmp_path, little_memory_for_pairs
):
    rng = np.random.default_rng(3)
    words_by_user = {f"u{i}": rng.choice(3000, 100, replace=False) for i in range(1000)}
    words_by_user |= {"crawler": range(3000), "second crawler": range(0, 3000, 2)}
    rows = [
        {"user_id": user, "lemma": str(word)}
        for user in words_by_user
        for word in words_by_user[user]
    ]
    data_dir = write_data_dir(tmp_path, word_checks=rows)
    word_pairs_df = words_checked_together(read_table(spark, data_dir, "word_checks"))
    assert_same_rows(
        word_pairs_df, run_reference_sql(data_dir, "words_checked_together")
    )


def test_many_learners_with_few_words_stay_within_task_memory_limit(
    spark, little_memory_for_pairs
):
    checks = spark.range(1_600_000).selectExpr(
        "string(id div 2) user_id", "string(id % 100) lemma"
    )
    actual = collect_sorted_tuples(
        words_checked_together(checks), "lemma", "other_lemma", "shared_users"
    )
    assert actual == sorted((str(word), str(word ^ 1), 16_000) for word in range(100))


def test_hot_word_ranking_memory_does_not_scale_with_row_count():
    def measure_peak_bytes(num_rows: int) -> int:
        anchor, *neighbours = ((i << overlap.WORD_BITS) + num_rows for i in range(5000))
        row = pa.record_batch(
            {"anchors": [[anchor]], "words": [neighbours], "counts": [[1] * 4999]}
        )
        batch = row.take([0] * num_rows)
        tracemalloc.start()
        try:
            actual = pa.Table.from_batches(
                overlap.rank_neighbors([batch], k=3, min_shared=2)
            )
            peak_bytes = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        assert collect_sorted_tuples(actual) == [
            (anchor, neighbour, num_rows, 1.0) for neighbour in neighbours[:3]
        ]
        return peak_bytes

    assert measure_peak_bytes(1200) < 1.5 * measure_peak_bytes(300)


def test_difficulty_fit_shuffles_trials_only_once(spark, tmp_path, sql_settings):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    trials_df = spark.range(90_000).selectExpr(
        "string(id div 300) user_id",
        "string(id % 300) lemma",
        "2 trials",
        "id % 7 div 3 checked",
    )
    with tasks_run(spark, tmp_path) as tasks:
        fit_difficulty(trials_df)
    assert tasks.rows_fetched.sum() < 1.5 * 90_000
