"""Exact near-duplicate detection for embeddings using an epsilon grid order join.

Based on Böhm et al., *Epsilon Grid Order* (2001). Unit vectors that meet a cosine similarity
threshold are within a distance epsilon, as are their projections onto the leading principal axes.
Vectors are sorted by their cell in a grid of width epsilon, so a contiguous range has a small
bounding box. Ranges are then joined recursively, pruning pairs whose boxes are more than epsilon
apart. Spark recurses down to block pairs, and the recursion continues inside each task.

Pruning depends on the data. If vectors are spread uniformly over many dimensions, no bounding boxes
are far enough apart to prune, and the cost is quadratic in the number of vectors.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtrail.llm.components import connected_components, add_component_root
from wordtrail.llm.kernels import grid
from wordtrail.llm.staging import left_join_on_keys, join_aggregate, stage
from wordtrail.operators.sequences import with_row_index

FAN_OUT_BITS = 4
# PCA uses at most this many leading dimensions. The join stays exact for any orthonormal axes.
MAX_AXIS_WIDTH = 1024
ROUNDING_TOLERANCE = 1e-6


def cluster_embeddings(
    vectors: DataFrame, threshold: float = 0.95, n_axes: int = 8, block_size: int = 4096
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding``, adding ``n_links``, ``component_id`` and ``kept``.

    Two vectors match if their cosine similarity, in double precision, is at least ``threshold``.
    ``n_links`` counts the other vectors matched directly, ``component_id`` is the smallest id in
    the connected component, and ``kept`` flags the vector with that id. Identical vectors match;
    vectors of different dimensions never do.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing and
    is kept. The same applies to a row with a null id, whose ``component_id`` is null. Duplicate
    rows count as one vector and get identical results; other rows that share an id are each
    evaluated on their own vector. Output columns overwrite existing columns of the same name, and
    empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    epsilon = math.sqrt(2 - 2 * threshold) + ROUNDING_TOLERANCE
    valid_vectors = vectors.filter(_is_valid_embedding()).select(
        "vec_id", "embedding", _fingerprint().alias("key")
    )
    members = stage(valid_vectors.select("vec_id", "key").distinct())
    duplicate_counts = members.groupBy("key").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")
    )
    unique_vectors = stage(
        valid_vectors.join(duplicate_counts, ["key", "vec_id"]).dropDuplicates(
            ["key", "vec_id"]
        )
    )
    points = _assign_grid_order(
        unique_vectors, _compute_principal_axes(unique_vectors, n_axes), epsilon
    )

    tile_results = stage(_join_tiles(points, threshold, epsilon, block_size))
    link_counts = tile_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    with_roots = add_component_root(
        points, connected_components(tile_results.select("node", "root"))
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("vec_id").alias("component_id")
    )
    n_links = (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links")
    point_results = join_aggregate(
        with_roots.join(link_counts, "node", "left"), component_ids, "root"
    )
    assignments = members.join(
        point_results.select("key", n_links, "component_id"), "key"
    )

    component_id = F.coalesce("component_id", "vec_id")
    output_columns = {
        "n_links": F.zeroifnull("n_links"),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col("vec_id")),
    }
    return left_join_on_keys(
        vectors, assignments, vec_id=F.col("vec_id"), key=_fingerprint()
    ).withColumns(output_columns)


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _fingerprint() -> Column:
    return F.array(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))


def _compute_principal_axes(points: DataFrame, count: int) -> np.ndarray:
    """Return the top ``count`` principal axes of the normalised vectors as matrix columns."""
    n_dims = min(points.agg(F.max(F.size("embedding"))).first()[0] or 1, MAX_AXIS_WIDTH)
    cells = (
        points.select("embedding")
        .mapInArrow(partial(grid.sum_moments, width=n_dims), "cell long, moment double")
        .groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    moments = np.zeros((n_dims + 1, n_dims + 1))
    moments.flat[cells["cell"].to_numpy()] = cells["moment"].to_numpy()
    sums = moments[-1, :-1]
    n_points = max(moments[-1, -1], 1)
    _, eigenvectors = np.linalg.eigh(
        moments[:-1, :-1] - np.outer(sums, sums) / n_points
    )
    return eigenvectors[:, ::-1][:, :count].copy()


def _assign_grid_order(
    points: DataFrame, axes: np.ndarray, epsilon: float
) -> DataFrame:
    """Add each point's ``length``, projected ``coordinates`` and grid order index (``node``)."""

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return grid.project(vectors, axes)

    grid_columns = {"length": F.size("embedding"), "coordinates": project("embedding")}
    cell = F.transform("coordinates", lambda coordinate: F.floor(coordinate / epsilon))
    return with_row_index(
        points.withColumns(grid_columns), ["length", cell, "coordinates", "key"], "node"
    )


def _join_tiles(
    points: DataFrame, threshold: float, epsilon: float, block_size: int
) -> DataFrame:
    """Run the similarity join for each candidate block pair inside a task."""
    points = points.withColumn("block", F.floor(F.col("node") / block_size))
    point = F.struct("node", "copies", "coordinates", "embedding")
    blocks = points.groupBy("length", "block").agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
    pairs = _near_blocks(points, epsilon, last_block=points.count() // block_size)
    exploded_pairs = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )

    def join_block_pair(block_pair: pa.Table) -> pa.Table:
        return grid.join_blocks(block_pair, threshold, epsilon)

    by_pair = exploded_pairs.join(blocks, ["length", "block"]).groupBy(
        "length", "left", "right"
    )
    return by_pair.applyInArrow(join_block_pair, "node long, n_links long, root long")


def _near_blocks(points: DataFrame, epsilon: float, last_block: int) -> DataFrame:
    """Find block pairs that may contain a match, pruning top-down by bounding box distance."""
    block_bounds = stage(
        points.select(
            "length", "block", F.posexplode("coordinates").alias("axis", "value")
        )
        .groupBy("length", "block", "axis")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )

    def compute_gap(left: Column, right: Column) -> Column:
        return F.greatest(
            left["low"] - right["high"], right["low"] - left["high"], F.lit(0.0)
        )

    gaps = F.zip_with("left_box", "right_box", compute_gap)
    within_epsilon = (
        F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap) <= epsilon**2
    )

    pairs = block_bounds.select(
        "length", F.lit(0).alias("left"), F.lit(0).alias("right")
    ).distinct()
    for shift in reversed(range(0, last_block.bit_length(), FAN_OUT_BITS)):
        by_interval_axis = block_bounds.groupBy(
            "length", F.shiftright("block", shift).alias("interval"), "axis"
        )
        boxes = (
            by_interval_axis.agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .groupBy("length", "interval")
            .agg(F.sort_array(F.collect_list(F.struct("axis", "low", "high"))))
        )
        for side in ("left", "right"):
            first_child = F.shiftleft(F.col(side).cast("long"), FAN_OUT_BITS)
            child = F.explode(
                F.sequence(first_child, first_child + 2**FAN_OUT_BITS - 1)
            )
            side_boxes = boxes.toDF("length", side, f"{side}_box")
            pairs = pairs.withColumn(side, child).join(side_boxes, ["length", side])
        candidate_pairs = pairs.filter(
            (F.col("left") <= F.col("right")) & within_epsilon
        )
        pairs = stage(candidate_pairs.select("length", "left", "right"))
    return pairs
