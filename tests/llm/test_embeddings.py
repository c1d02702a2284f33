import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    compute_expected_components,
    table,
    add_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples
from wordtrail.llm import embeddings
from wordtrail.llm.embeddings import cluster_embeddings
from wordtrail.llm.queries import embedding_dedup

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = "vec_id", "n_links", "component_id", "kept"


def cluster_brute_force(
    ids: list[int], matrix: np.ndarray, threshold: float = 0.95
) -> list[tuple]:
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = matrix @ matrix.T / np.outer(norms, norms) >= threshold
    component_ids = compute_expected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(np.triu(adjacency, 1)))
    )
    return sorted(
        (i, n - 1, component_ids[i], component_ids[i] == i)
        for i, n in zip(ids, adjacency.sum(axis=1))
    )


@pytest.mark.parametrize(
    "width, threshold, block_size", [(3, 0.999, 40), (16, 0.95, 700), (64, 0.95, 4096)]
)
def test_matches_brute_force(spark, width, threshold, block_size):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(200, width))[rng.zipf(1.3, 1500) % 200]
    matrix = (centroids + rng.normal(size=centroids.shape) * 0.25) * rng.uniform(
        0.1, 9, (1500, 1)
    )
    matrix = np.vstack([matrix, matrix[:20], np.repeat(matrix[:1], 300, axis=0)])
    ids = (rng.permutation(len(matrix)) - 500).tolist()
    vectors_df = table(spark, EMBEDDING_SCHEMA, zip(ids, matrix.tolist()))
    result = cluster_embeddings(vectors_df, threshold, block_size=block_size)
    assert collect_sorted_tuples(result, *RESULT_COLUMNS) == cluster_brute_force(
        ids, matrix, threshold
    )


def test_prunes_distant_blocks_and_merges_long_chain_into_one_component(
    spark, monkeypatch
):
    block_pair_dfs = []
    original_near_blocks = embeddings._near_blocks

    def near_blocks_spy(*args, **kwargs):
        block_pair_dfs.append(original_near_blocks(*args, **kwargs))
        return block_pair_dfs[-1]

    monkeypatch.setattr(embeddings, "_near_blocks", near_blocks_spy)
    angles = np.linspace(0, 2 * math.pi, 600, endpoint=False)
    unit_circle_df = table(
        spark, EMBEDDING_SCHEMA, enumerate([math.cos(a), math.sin(a)] for a in angles)
    )
    result = cluster_embeddings(
        unit_circle_df, math.cos(1.5 * angles[1]), block_size=20
    )
    assert set(collect_sorted_tuples(result, "n_links", "component_id")) == {(2, 0)}
    assert block_pair_dfs[0].count() < 3 * 30


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [-math.inf, 1.0],
    ]
    result = cluster_embeddings(
        table(
            spark,
            EMBEDDING_SCHEMA,
            enumerate([*invalid_vectors, *invalid_vectors, [1.0, 0.0]]),
        )
    )
    assert collect_sorted_tuples(result, *RESULT_COLUMNS) == [
        (i, 0, i, True) for i in range(15)
    ]


def test_handles_edge_case_magnitudes_dimensions_ids_and_conflicting_columns(spark):
    rows = [
        (1, [1e300, 0.0]),
        (2, [1e-300, -0.0]),
        (2, [1e-300, -0.0]),
        (2, [0.0, 1.0]),
    ]
    rows += [
        (3, [1.0, 0.0, 0.0]),
        (4, [1.0] * 5000),
        (5, [2.0] * 5000),
        (None, [1.0, 0.0]),
    ]
    result = cluster_embeddings(
        add_conflicting_columns(table(spark, EMBEDDING_SCHEMA, rows), "kept", "n_links")
    ).toArrow()
    assert_extra_columns_preserved(collect_dicts(result))
    assert collect_sorted_tuples(result, *RESULT_COLUMNS) == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 0, 2, True),
        (2, 1, 1, False),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, EMBEDDING_SCHEMA, [])).count() == 0


def test_query_matches_brute_force(spark, medium_data):
    columns = pq.read_table(f"{medium_data}/embeddings.parquet").to_pydict()
    expected = cluster_brute_force(columns["vec_id"], np.array(columns["embedding"]))
    assert collect_sorted_tuples(embedding_dedup(spark, medium_data)) == expected
