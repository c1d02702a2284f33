import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    add_conflicting_columns,
    words,
)
from tests.support import collect_dicts, collect_sorted_tuples
from wordtrail.llm.mixing import MixConfig, mix_sources, plan_mix
from wordtrail.llm.queries import TRAINING_MIX, source_mix


def compute_expected_targets(source_sizes: dict, config: MixConfig) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: config.weights[i % len(config.weights)]
        for i, source in enumerate(sorted_sources)
    }
    remaining_budget, capped_targets = config.budget * sum(source_sizes.values()), {}
    while True:
        shares = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        sources_over_cap = [
            s
            for s, share in shares.items()
            if share > config.max_repeats * source_sizes[s]
        ]
        if not sources_over_cap:
            return capped_targets | shares
        for source in sources_over_cap:
            capped_targets[source] = config.max_repeats * source_sizes[source]
            remaining_budget -= capped_targets[source]
            del weights[source]


def assert_meets_targets(rows: list[dict], config: MixConfig) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    source_sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(source_sizes, config).items():
        source_rows, sampling_rate = rows_by_source[source], target / max(
            source_sizes[source], 1
        )
        assert {row["source_size"] for row in source_rows} == {source_sizes[source]}
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert {row["copies"] for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row["copies"] for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            <= 1
        )
        sampled_size = sum(row["copies"] * row["size"] for row in source_rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in source_rows)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(["a", "B", "", None, "￮", "𠀀"], [40, 30, 9, 9, 4, 1], k=900)
    rows = [("w " * int(rng.lognormvariate(3, 1)), source) for source in sources]
    rows += (
        [(text, "odd") for text in EDGE_CASE_TEXTS]
        + [(None, "silent")]
        + [("x y", "tied")] * 200
    )
    return [(i, text, None, source) for i, (text, source) in enumerate(rows)]


@pytest.mark.parametrize(
    "recipe", [TRAINING_MIX, MixConfig([1, 5], 0.3), MixConfig([1], 9, 3)]
)
def test_each_source_is_within_one_document_of_target(spark, corpus, recipe):
    rows = collect_dicts(plan_mix(make_documents_df(spark, corpus), recipe))
    assert len(rows) == len(corpus) and all(
        r["size"] == len(words(r["text"])) for r in rows
    )
    assert_meets_targets(rows, recipe)


def test_sample_depends_on_seed_but_not_partitioning(spark, corpus):
    def sample_doc_ids(num_partitions: int, seed: int) -> list[tuple]:
        config = MixConfig([1], 0.5, seed=seed)
        return collect_sorted_tuples(
            mix_sources(make_documents_df(spark, corpus, num_partitions), config),
            "doc_id",
        )

    assert (
        sample_doc_ids(1, seed=0)
        == sample_doc_ids(7, seed=0)
        != sample_doc_ids(7, seed=1)
    )


def test_handles_named_weights_null_ids_duplicate_rows_and_long_text(spark):
    rows = [(None, "a b", None, None), (1, "c", None, "x"), (1, "c", None, "x")]
    docs = add_conflicting_columns(
        make_documents_df(spark, [*rows, (2, "w " * 500_000, None, "y")]),
        "copies",
        "size",
    )
    config = MixConfig({None: 1, "x": 1}, max_repeats=2)
    plan_rows = collect_dicts(plan_mix(docs, config))
    assert_extra_columns_preserved(plan_rows)
    source_stats = {
        (row["source"], row["source_size"], row["target"]) for row in plan_rows
    }
    assert source_stats == {(None, 2, 4), ("x", 2, 4), ("y", 500_000, 0)}
    mixed_df = mix_sources(docs, config)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(collect_sorted_tuples(mixed_df, "doc_id", "text")) == {
        (None, "a b"): 2,
        (1, "c"): 4,
    }


def test_empty_input_returns_no_rows_and_negative_weight_raises(spark):
    assert mix_sources(make_documents_df(spark, []), TRAINING_MIX).count() == 0
    with pytest.raises(ValueError):
        MixConfig([1, -1])


def test_query_meets_source_targets(spark, medium_data):
    rows = collect_dicts(source_mix(spark, medium_data))
    assert all(
        row["taken"] == row["copies"] * row["size"] <= 2 * row["size"] for row in rows
    )
    assert_meets_targets(rows, TRAINING_MIX)
