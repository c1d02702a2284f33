"""Tests that compare sketches and similarity search with exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_df,
    to_epoch_millis,
    collect_dicts,
    collect_sorted_tuples,
)
from wordtrail import schemas
from wordtrail.kernels.overlap import WORD_BITS, rank_neighbors
from wordtrail.operators import similarity, sketches
from wordtrail.operators.records import decode_log
from wordtrail.plans.dashboard import queries
from wordtrail.sources.data_folder import read_table


@pytest.fixture(params=["large_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_heavy_hitters_accurate(checks):
    counts = dict(
        collect_sorted_tuples(checks.dropna(subset="lemma").groupBy("lemma").count())
    )
    total = sum(counts.values())
    estimates = dict(collect_sorted_tuples(sketches.heavy_hitter_words(checks)))
    assert {
        lemma for lemma, count in counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for lemma, estimate in estimates.items():
        assert (
            counts[lemma] >= 0.0015 * total
            and abs(estimate - counts[lemma]) <= 0.0005 * total
        )


def test_heavy_hitters_within_error_bounds(spark, data):
    assert_heavy_hitters_accurate(read_table(spark, data, "word_checks"))


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    lemma = F.when(
        row_id % 3 == 0, -F.floor(F.sqrt(F.pmod(F.hash(row_id), F.lit(60_000))))
    )
    lemma = lemma.otherwise(row_id).cast("string")
    checks = spark.range(0, 300_000, 1, 7).select(lemma.alias("lemma"))
    assert_heavy_hitters_accurate(checks)


def test_approx_active_learners_within_error_bounds(spark, data):
    users_by_day = defaultdict(list)
    for user, ts in collect_sorted_tuples(
        read_table(spark, data, "word_checks").select("user_id", "ts").dropna()
    ):
        users_by_day[ts.date()].append(user)
    rows = collect_dicts(queries.approx_active_learners(spark, data).orderBy("day"))
    assert [row["day"] for row in rows] == [
        date(2024, 2, 1) + timedelta(n) for n in range(90)
    ]
    for row in rows:
        assert row["checks"] == len(users_by_day[row["day"]])
        for window_days in (1, 7, 30):
            exact = len(
                {
                    user
                    for age in range(window_days)
                    for user in users_by_day[row["day"] - timedelta(age)]
                }
            )
            assert abs(row[f"users_{window_days}d"] - exact) <= (
                max(0.05 * exact, 2) if exact else 0
            )


def test_delivery_lag_percentiles_within_error_bounds(spark, data):
    lags = defaultdict(list)
    messages = decode_log(
        read_table(spark, data, "check_log"), schemas.CHECK_EVENT, "ts"
    )
    for logged_at, ts in collect_sorted_tuples(
        messages.select("logged_at", "ts").dropna()
    ):
        lags[logged_at.date()].append(to_epoch_millis(logged_at) - ts)
    rows = collect_dicts(queries.approx_delivery_lag(spark, data))
    assert {row["day"]: row["messages"] for row in rows} == {
        d: len(v) for d, v in lags.items()
    }
    for row in rows:
        sorted_lags = sorted(lags[row["day"]])
        n = row["messages"]
        for percentile in (50, 90, 99):
            min_rank = math.floor((percentile - 0.5) * n / 100)
            max_rank = math.ceil((percentile + 0.5) * n / 100)
            assert (
                row[f"p{percentile}_ms"] in sorted_lags[max(min_rank - 1, 0) : max_rank]
            )


@pytest.mark.parametrize("block_size", [16, 256])
def test_similar_learners_returns_near_optimal_neighbors_with_exact_scores(
    spark, data, block_size
):
    checks, words = read_table(spark, data, "word_checks"), defaultdict(set)
    for user, lemma in collect_sorted_tuples(
        checks.select("user_id", "lemma").dropna()
    ):
        words[user].add(lemma)
    words = {
        u: w for u, w in words.items() if len(w) >= 10 and u not in ("", "anonymous")
    }

    def compute_overlap_and_jaccard(user_a, user_b):
        shared = len(words[user_a] & words[user_b])
        return shared, shared / (len(words[user_a]) + len(words[user_b]) - shared)

    neighbors_by_user = defaultdict(list)
    pairs = similarity.similar_learners(checks, block_size=block_size)
    for user, rank, neighbor, *scores in collect_sorted_tuples(pairs):
        assert (
            neighbor != user
            and tuple(scores) == compute_overlap_and_jaccard(user, neighbor)
            and scores[0] > 0
        )
        neighbors_by_user[user].append((-scores[1], neighbor))
        assert rank == len(neighbors_by_user[user]) <= 5
    assert all(
        neighbors == sorted(set(neighbors)) for neighbors in neighbors_by_user.values()
    )
    optimal_total = sum(
        sum(sorted(compute_overlap_and_jaccard(u, o)[1] for o in words if o != u)[-5:])
        for u in words
    )
    assert (
        -sum(
            score for neighbors in neighbors_by_user.values() for score, _ in neighbors
        )
        >= 0.8 * optimal_total
        > 0
    )


@pytest.mark.parametrize(
    "folder, counts_per_task", [("medium_data", 800), ("awkward_data", 20)]
)
def test_cooccurrence_is_exact_for_words_sharded_by_user(
    request, spark, folder, counts_per_task
):
    folder = request.getfixturevalue(folder)
    checks = read_table(spark, folder, "word_checks")
    neighbors = similarity.words_checked_together(
        checks, counts_per_task=counts_per_task
    )
    assert_same_rows(neighbors, run_reference_sql(folder, "words_checked_together"))


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_cooccurrence_counts_users_who_clicked_every_word(spark, min_shared):
    rng = random.Random(1)
    words = {f"u{i}": rng.sample(range(300), 12) for i in range(80)}
    words |= {"crawler": range(300), "second crawler": range(0, 300, 2)}
    rows = [
        {"user_id": user, "lemma": str(word)} for user in words for word in words[user]
    ]
    pair_counts = Counter(
        (str(a), str(b))
        for vocab in words.values()
        for a in vocab
        for b in vocab
        if a != b
    )
    checks = make_df(spark, schemas.CHECK, rows)
    result_df = similarity.words_checked_together(
        checks, 300, min_shared, counts_per_task=2000
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    )
    assert (
        collect_sorted_tuples(result_df, "lemma", "other_lemma", "shared_users")
        == expected
    )


def test_incremental_aggregation_returns_same_neighbors(monkeypatch):
    rng = random.Random(2)
    word_lists = [
        rng.sample([(word << WORD_BITS) + 50 for word in range(20)], 6)
        for _ in range(50)
    ]
    batches = [
        pa.record_batch({"anchors": [w], "words": [w], "counts": [[1] * 6]})
        for w in word_lists
    ]
    expected = pa.Table.from_batches(rank_neighbors(batches, k=3, min_shared=2))
    monkeypatch.setattr("wordtrail.kernels.overlap.FOLD_BYTES", 1000)
    assert pa.Table.from_batches(rank_neighbors(batches, k=3, min_shared=2)) == expected
