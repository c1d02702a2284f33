import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    apply_random_edits,
    generate_text,
    compute_expected_components,
    add_conflicting_columns,
    words,
)
from tests.support import collect_dicts, collect_sorted_tuples
from wordtrail.llm import jaccard
from wordtrail.llm.jaccard import (
    SimilarityConfig,
    deduplicate_similar_documents,
    cluster_similar_documents,
)
from wordtrail.llm.kernels.shingles import sign
from wordtrail.llm.queries import jaccard_groups


def cluster_brute_force(
    texts: dict[int, str | None], config: SimilarityConfig
) -> list[tuple]:
    shingle_sets = {}
    shingle_size = config.shingle_words
    for doc_id, text in texts.items():
        tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets[doc_id] = {
            " ".join(tokens[start : start + shingle_size]) for start in starts
        }
    numerator, denominator = config.ratio.as_integer_ratio()

    def is_similar(left: set, right: set) -> bool:
        if not left or denominator * min(len(left), len(right)) < numerator * max(
            len(left), len(right)
        ):
            return False
        intersection_size = len(left & right)
        return denominator * intersection_size >= numerator * (
            len(left) + len(right) - intersection_size
        )

    component_ids = compute_expected_components(
        shingle_sets,
        (
            p
            for p in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, p))
        ),
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )


def run_clustering(
    spark, texts: dict[int, str | None], config: SimilarityConfig
) -> list[tuple]:
    result = cluster_similar_documents(make_documents_df(spark, texts.items()), config)
    return collect_sorted_tuples(result, "doc_id", "n_shingles", "component_id")


@pytest.mark.parametrize(
    "likeness",
    [
        SimilarityConfig(),
        SimilarityConfig(4, 0.85, block_shingles=2000, tile_nodes=4),
        SimilarityConfig(1, 0.5, block_shingles=2000, tile_nodes=16),
        SimilarityConfig(2, 1.0),
    ],
)
def test_matches_brute_force_near_threshold(spark, long_routes, likeness):
    rng = random.Random(likeness.shingle_words)
    boilerplate = generate_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Ärger IM Haus",
        "Ärger im haus",
        "ärger im haus",
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 25))}" for _ in range(60)
    ]
    for num_words in (2, 5, 9, 14, 30, 80, 200, 700):
        original = mutated = generate_text(rng, num_words)
        for _ in range(20):
            mutated = apply_random_edits(rng, mutated, 1 + num_words // 60)
            texts += [
                mutated,
                apply_random_edits(rng, original, rng.randint(0, 1 + num_words // 20)),
            ]
    texts_by_id = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    assert run_clustering(spark, texts_by_id, likeness) == cluster_brute_force(
        texts_by_id, likeness
    )


@settings(deadline=None, database=None)
@given(
    st.integers(1, 3000), st.integers(30, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_sets_at_threshold_share_a_signature(
    intersection_size, threshold_pct, split_fraction, seed
):
    union_size = intersection_size * 100 // threshold_pct
    values = np.random.default_rng(seed).integers(0, 2**64, union_size, np.uint64)
    left_only_size = int((union_size - intersection_size) * split_fraction)
    signatures = sign(
        [values[: intersection_size + left_only_size], values[left_only_size:]],
        Fraction(threshold_pct, 100),
    )
    left_mask = signatures.entries < 2
    assert np.intersect1d(
        signatures.values[left_mask], signatures.values[~left_mask]
    ).size


def test_pair_matches_at_threshold_but_not_just_below(spark):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    texts = {
        1: make_text("a", 100),
        2: make_text("a", 85),
        3: make_text("b", 100),
        4: make_text("b", 84),
    }
    assert [
        row[2] for row in run_clustering(spark, texts, SimilarityConfig(1, 0.85))
    ] == [1, 1, 3, 4]


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of candidate pairs that each join step submits for comparison."""
    counts, original_compare = [], jaccard._compare

    def compare_spy(members_df, *args):
        bucket_counts_df = members_df.groupBy("bucket").agg(
            F.count_if(~F.col("passive")), F.count("*")
        )
        counts.append(
            sum(
                num_active * (size - 1)
                for _, num_active, size in bucket_counts_df.collect()
            )
        )
        return original_compare(members_df, *args)

    monkeypatch.setattr(jaccard, "_compare", compare_spy)
    return counts


def test_comparison_count_stays_linear_for_near_duplicates_and_boilerplate(
    spark, comparisons
):
    rng = random.Random(3)
    original = generate_text(rng, 300)
    boilerplate = generate_text(rng, 60)
    texts = [apply_random_edits(rng, original, 2) for _ in range(1000)] + [
        original
    ] * 1000
    texts += [f"{boilerplate} {generate_text(rng, 80)}" for _ in range(1000)]
    component_ids = [
        row[2]
        for row in run_clustering(spark, dict(enumerate(texts)), SimilarityConfig())
    ]
    assert component_ids == [0] * 2000 + list(range(2000, 3000))
    assert sum(comparisons) < 1100


def test_templated_texts_avoid_pairwise_comparison(spark, comparisons):
    template = generate_text(random.Random(5), 100)
    suffixes = [" ".join(f"{n}-{i}" for i in range(1 + n % 35)) for n in range(700)]
    texts = {n: f"{template} {suffix}" for n, suffix in enumerate(suffixes)}
    assert run_clustering(spark, texts, SimilarityConfig()) == cluster_brute_force(
        texts, SimilarityConfig()
    )
    assert sum(comparisons) < len(texts)


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(4)
    prefix = generate_text(rng, 100_000)
    suffix = generate_text(rng, 100_000)
    texts = [
        f"{prefix} {suffix}",
        f"x {prefix} y {suffix}",
        f"{prefix} {generate_text(rng, 100_000)}",
    ]
    assert [
        row[2]
        for row in run_clustering(spark, dict(enumerate(texts)), SimilarityConfig())
    ] == [0, 0, 2]


@pytest.fixture
def awkward_rows(spark):
    rows = [(None, "a b"), (5, "a b"), (5, "a b"), (7, "A B"), (7, "c"), (None, "d")]
    return add_conflicting_columns(
        make_documents_df(spark, [*rows, (8, None), (9, None)]), "component_id"
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(awkward_rows):
    result = cluster_similar_documents(awkward_rows).toArrow()
    assert_extra_columns_preserved(collect_dicts(result))
    assert collect_sorted_tuples(result, "doc_id", "component_id") == [
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (7, 5),
        (7, 7),
        (8, 8),
        (9, 9),
    ]


def test_deduplication_keeps_one_unchanged_row_per_cluster(awkward_rows):
    deduplicated_df = deduplicate_similar_documents(awkward_rows)
    assert deduplicated_df.dtypes == awkward_rows.dtypes
    expected = [(None, "d"), (5, "a b"), (7, "c"), (8, None), (9, None)]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == expected


def test_handles_blocks_containing_only_duplicates(spark):
    texts = dict.fromkeys(range(40), "the same few words")
    assert {
        row[2]
        for row in run_clustering(spark, texts, SimilarityConfig(block_shingles=10))
    } == {0}


def test_empty_input_returns_no_rows(spark):
    assert run_clustering(spark, {}, SimilarityConfig()) == []


def test_query_matches_brute_force(spark, medium_data):
    docs = pq.read_table(f"{medium_data}/documents.parquet").to_pydict()
    expected = cluster_brute_force(
        dict(zip(docs["doc_id"], docs["text"])), SimilarityConfig(4, 0.85)
    )
    assert collect_sorted_tuples(jaccard_groups(spark, medium_data)) == expected
