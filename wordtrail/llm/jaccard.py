"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Candidates come from PartEnum signatures (Arasu, Ganti and Kaushik, *Efficient Exact Set-Similarity
Joins*, 2006): two similar sets in the same size band are guaranteed to share a signature.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Signatures are counted globally, and each node keeps only the rare ones it needs. Boilerplate
   therefore generates no candidates, and most nodes have no candidate match at all.
3. Each remaining node is compared with one representative node (its *leader*) that shares a
   signature with it. This connects a near-duplicate cluster of any size at one comparison per member.
4. Nodes that share a signature but are still in different components are also compared, so no
   match is missed. Templated texts are pruned first, based on their counts of unshared shingles.

Full sets of 64-bit shingle hashes are compared in tiles of bounded size. Candidate pairs are never
materialised as rows.
"""

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtrail.llm.columns import make_unique_column_name
from wordtrail.llm.components import connected_components, add_component_root
from wordtrail.llm.kernels import shingles
from wordtrail.llm.kernels.parcels import ShuffleRouter
from wordtrail.llm.shares import (
    PARCEL_SCHEMA,
    group_by_address,
    shuffle_to_destinations,
    compute_partition_count,
)
from wordtrail.llm.staging import left_join_on_keys, join_aggregate, stage

CANDIDATE_SCHEMA = "node long, n_shingles long, typicality double, shingles array<long>, signatures array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Documents match if the similarity of their ``shingle_words``-word shingle sets is at least
    ``threshold``. The other settings only affect performance: ``block_shingles`` is the number of
    shingles a task holds at once, and ``tile_nodes`` is the number of nodes per comparison tile.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 600_000
    tile_nodes: int = 2048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "Shingles need a word, and a threshold lies above 0 and up to 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)


def cluster_similar_documents(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the document's cluster.

    Only ASCII letters are lowercased. A text shorter than a shingle counts as one shingle; a text
    with no words has no shingles and matches nothing. Rows that share an id are each evaluated on
    their own text. Rows with a null id match normally, and ``component_id`` is null only if every
    id in the cluster is null. Texts are compared in full, the threshold is inclusive, and duplicate
    rows get identical results. Output columns overwrite existing columns of the same name, and
    empty input returns no rows.
    """
    clusters = _find_clusters(docs, likeness)
    assignments = clusters.select(
        *_document_key_columns(),
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
    )
    return left_join_on_keys(docs, assignments, **_document_key_columns())


def deduplicate_similar_documents(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each :func:`cluster_similar_documents` cluster.

    Rows are returned unchanged. Ties on id are broken by text hash, and only one copy of a
    duplicate row is kept.
    """
    canonical_docs = stage(
        _find_clusters(docs, likeness).filter(F.col("keeper") == _dedup_sort_key())
    )
    count_col = make_unique_column_name(docs, "n_rows")
    hash_col = make_unique_column_name(docs, "content")
    with_counts = left_join_on_keys(
        docs,
        canonical_docs.select(
            *_document_key_columns(), F.col("n_rows").alias(count_col)
        ),
        **_document_key_columns(),
    )
    unique_docs = with_counts.filter(F.col(count_col) == 1)
    if not _has_duplicate_rows(canonical_docs):
        return unique_docs.drop(count_col)
    duplicate_docs = with_counts.filter(F.col(count_col) > 1).withColumn(
        hash_col, _document_key_columns()["content"]
    )
    return unique_docs.union(
        duplicate_docs.dropDuplicates(["doc_id", hash_col]).drop(hash_col)
    ).drop(count_col)


def _document_key_columns() -> dict[str, Column]:
    """Return the composite key (id and text hash) that distinguishes documents sharing an id."""
    return {"doc_id": F.col("doc_id"), "content": F.xxhash64("text")}


def _dedup_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), *_document_key_columns())


def _has_duplicate_rows(docs: DataFrame) -> bool:
    return not docs.filter("n_rows > 1").isEmpty()


def _find_clusters(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return ``n_rows``, ``n_shingles`` and the cluster representative (``keeper``) per distinct document."""
    shingle_size = likeness.shingle_words

    @F.arrow_udf("n_shingles long, fingerprint binary")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return shingles.fingerprint_sets(texts, shingle_size)

    docs = docs.select("doc_id", "text")
    fingerprinted = docs.withColumns(
        _document_key_columns() | {"set": fingerprint_texts("text")}
    )
    fingerprinted = fingerprinted.groupBy(
        *_document_key_columns(), "set.n_shingles", "set.fingerprint"
    )
    members = stage(fingerprinted.agg(F.count("*").alias("n_rows")))
    min_sort_key = F.min(_dedup_sort_key()).alias("keeper")
    shingle_sets = (
        members.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(min_sort_key)
    )
    nodes = stage(shingle_sets.withColumn("node", F.monotonically_increasing_id()))

    unique_docs = docs.distinct() if _has_duplicate_rows(members) else docs
    blocks = compute_partition_count(
        members, F.col("n_shingles") + 1, likeness.block_shingles
    )
    with_roots = add_component_root(
        nodes,
        _find_similarity_components(
            _candidates(unique_docs, nodes, blocks, likeness), likeness
        ),
    )
    canonical_by_root = with_roots.groupBy("root").agg(F.min("keeper").alias("keeper"))
    canonical_by_set = join_aggregate(
        with_roots.select("fingerprint", "root"), canonical_by_root, "root"
    )
    clustered = members.join(canonical_by_set, "fingerprint", "left")
    canonical_key = F.coalesce("keeper", _dedup_sort_key()).alias("keeper")
    return clustered.select(
        *_document_key_columns(), "n_rows", "n_shingles", canonical_key
    )


def _candidates(
    docs: DataFrame, nodes: DataFrame, blocks: int, likeness: SimilarityConfig
) -> DataFrame:
    """Return the nodes that may match another node.

    A single shuffle hash-partitions the texts into blocks and co-locates each node with its
    canonical document. Signature counts are pre-aggregated per block before being shuffled, so a
    common signature does not become a hot key.
    """
    shingle_size = likeness.shingle_words
    threshold = likeness.ratio
    shard_router = ShuffleRouter(blocks, block="int64", tag="int64", count="int64")
    block_router = ShuffleRouter(blocks, tag="int64", count="int64")

    def count_signatures(block: pa.Table) -> pa.Table:
        return shingles.count_block_signatures(
            block, shingle_size, threshold, shard_router
        )

    def aggregate_counts(shard: pa.Table) -> pa.Table:
        return shingles.aggregate_signature_counts(shard, shard_router, block_router)

    def select_candidates(block: pa.Table, count_messages: pa.Table) -> pa.Table:
        global_counts = block_router.receive(count_messages["parcel"])
        return shingles.select_candidate_signatures(
            block, global_counts, shingle_size, threshold, blocks
        )

    address = (
        F.pmod(F.xxhash64(F.lit(1), "doc_id", "content"), blocks)
        .cast("int")
        .alias("address")
    )
    key = F.xxhash64("doc_id", "content").alias("key")
    docs_and_nodes = docs.withColumns(_document_key_columns()).unionByName(
        nodes.select("node", "keeper.doc_id", "keeper.content"),
        allowMissingColumns=True,
    )
    by_block = group_by_address(
        docs_and_nodes.select(address, key, "node", "text"), block_router
    )
    global_counts = shuffle_to_destinations(
        by_block.applyInArrow(count_signatures, PARCEL_SCHEMA), shard_router
    ).applyInArrow(aggregate_counts, PARCEL_SCHEMA)
    return stage(
        by_block.cogroup(
            shuffle_to_destinations(global_counts, block_router)
        ).applyInArrow(select_candidates, CANDIDATE_SCHEMA)
    )


def _find_similarity_components(
    candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the connected components of the node similarity graph."""
    entries = stage(_build_distinct_buckets(candidates))
    node_leaders = entries.groupBy("node").agg(F.max("leader").alias("leader"))
    leader_buckets = (
        node_leaders.filter("node <> leader.node")
        .select("leader.node", F.explode(F.array("node", "leader.node")))
        .toDF("bucket", "node")
        .distinct()
        .withColumn("passive", F.col("node") != F.col("bucket"))
    )
    components = connected_components(_compare(leader_buckets, candidates, likeness))

    unresolved = _find_multi_component_buckets(
        add_component_root(entries.drop("leader"), components)
    )
    if unresolved.isEmpty():
        return components
    merged = _merge_overlapping_buckets(
        _prune_bucket_entries(unresolved, candidates, likeness), node_leaders, likeness
    )
    return connected_components(
        components.union(
            _compare(_find_multi_component_buckets(merged), candidates, likeness)
        )
    )


def _build_distinct_buckets(candidates: DataFrame) -> DataFrame:
    """Bucket nodes by shared signature, deduplicating buckets with identical members.

    Each bucket's ``leader`` is the node with the highest ``typicality``.
    """
    entries = candidates.select(
        "node", "typicality", F.explode("signatures").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
        F.max(F.struct("typicality", "node")).alias("leader"),
    )
    by_membership = buckets.filter("size > 1").groupBy("leader", "size", "members")
    unique_buckets = by_membership.agg(F.min("bucket").alias("bucket"))
    return entries.join(unique_buckets, "bucket").select("bucket", "node", "leader")


def _find_multi_component_buckets(entries: DataFrame) -> DataFrame:
    """Keep buckets spanning multiple components, marking each one's largest component ``passive``."""
    component_sizes = entries.groupBy("bucket", "root").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"),
        F.count("*").alias("components"),
    )
    unresolved = join_aggregate(entries, buckets.filter("components > 1"), "bucket")
    return stage(
        unresolved.selectExpr("bucket", "node", "root", "root = largest as passive")
    )


def _prune_bucket_entries(
    entries: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Drop entries whose node cannot match any other node in the bucket.

    The symmetric difference of a matching pair is bounded by the sum of two budgets, each
    proportional to one node's size. Shingles unique to a node always count towards that difference.
    A node's slack is its budget minus those shingles, and a pair can match only if its combined
    slack is non-negative.
    """
    numerator, denominator = likeness.ratio.as_integer_ratio()
    nodes = candidates.join(entries, "node", "left_semi")
    by_shingle = nodes.select("node", F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unshared_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    ).filter("n = 1")
    slack = F.col("n_shingles") * (denominator - numerator) - F.zeroifnull("count") * (
        denominator + numerator
    )
    with_counts = nodes.join(unshared_shingles.groupBy("node").count(), "node", "left")
    entries = stage(
        entries.join(with_counts.select("node", slack.alias("slack")), "node")
    )
    max_slack = entries.groupBy("bucket").agg(F.max("slack").alias("most_slack"))
    return join_aggregate(entries, max_slack, "bucket").filter(
        "slack + most_slack >= 0"
    )


def _merge_overlapping_buckets(
    entries: DataFrame, node_leaders: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Merge buckets that share a leader, unless processing them separately is cheaper.

    Near-duplicates share many signatures and would otherwise be compared once per signature.
    """

    def estimate_node_cost(bucket_size: Column) -> Column:
        return bucket_size.cast("double") + likeness.tile_nodes

    by_bucket = entries.join(node_leaders, "node").groupBy("bucket")
    buckets = by_bucket.agg(
        F.max("leader")["node"].alias("family"), F.count("*").alias("size")
    )
    entries = stage(join_aggregate(entries, buckets, "bucket"))
    n_nodes = F.count_distinct("node")
    should_merge = n_nodes * estimate_node_cost(n_nodes) <= F.sum(
        estimate_node_cost(F.col("size"))
    )
    with_merge_flag = join_aggregate(
        entries, entries.groupBy("family").agg(should_merge.alias("unite")), "family"
    )
    return stage(
        with_merge_flag.selectExpr(
            "if(unite, family, bucket) bucket", "node", "root"
        ).distinct()
    )


def _compare(
    members: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges connecting the similar nodes in each bucket, at most one per node per task.

    Large buckets are split into tiles, and each task compares a pair of tiles. ``passive`` nodes
    need not be compared with each other, so they go in separate tiles numbered after the active ones.
    """

    def compute_tile_count(condition: Column) -> Column:
        tiles_by_shingles = (
            F.sum(F.when(condition, F.col("n_shingles"))) / likeness.block_shingles
        )
        return F.ceil(
            F.greatest(tiles_by_shingles, F.count_if(condition) / likeness.tile_nodes)
        )

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return shingles.compare_tiles(tile_pair, threshold)

    threshold = likeness.ratio
    is_passive = F.col("passive")
    tile = F.col("tile")
    members = stage(members.join(candidates.select("node", "n_shingles"), "node"))
    is_large = compute_tile_count(F.lit(True)) > 1
    tile_counts = members.groupBy("bucket").agg(
        compute_tile_count(~is_passive).alias("active_tiles"),
        F.when(is_large, compute_tile_count(is_passive))
        .otherwise(0)
        .alias("passive_tiles"),
    )
    active_tiles = F.col("active_tiles")
    passive_tiles = F.col("passive_tiles")
    node_hash = F.xxhash64("node")
    passive_tile_id = F.when(
        is_passive & (passive_tiles > 0),
        active_tiles + F.pmod(node_hash, passive_tiles),
    )
    n_tiles_to_compare = active_tiles + F.when(
        tile < active_tiles, passive_tiles
    ).otherwise(0)
    return (
        join_aggregate(members, tile_counts, "bucket")
        .withColumn("tile", passive_tile_id.otherwise(F.pmod(node_hash, active_tiles)))
        .join(candidates.select("node", "shingles"), "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles_to_compare - 1)))
        .withColumns(
            {"left": F.least(tile, "other"), "right": F.greatest(tile, "other")}
        )
        .select("bucket", "left", "right", "tile", "node", "shingles")
        .groupBy("bucket", "left", "right")
        .applyInArrow(compare_tile_pair, "node long, root long")
    )
