"""Mix sources to target weights by systematic sampling, using only Spark expressions.

Within a source, documents are assigned consecutive intervals whose lengths equal their expected
copy counts. All intervals are shifted by one random offset, and a document is sampled once for
each integer in its interval. Documents are sorted by size, so a source deviates from its target
by less than its largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtrail.llm.columns import make_unique_column_name, split_words
from wordtrail.llm.staging import left_join_on_keys, stage
from wordtrail.operators.sequences import (
    with_row_index,
    sum_of,
    with_preceding_aggregates,
)

# Decimal sums are exact, so the result does not depend on how Spark partitions them.
COPIES_TYPE = "decimal(18, 12)"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` is either a mapping from source to weight, where omitted sources get zero, or a
    sequence that is cycled over the sources in code point order, nulls last. The total target is
    ``budget`` times the corpus word count, with each source capped at ``max_repeats`` times its own.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative."
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and sampled ``copies``.

    Null sources and IDs are treated as ordinary values. A source with no words gets no copies. Ties
    in size are broken by a seeded hash. Duplicate rows are all counted and get the same copy count.
    A null or empty text has size 0, and long texts are never split. Existing columns with the same
    names are overwritten, and empty input returns no rows.
    """
    return left_join_on_keys(
        docs, _sample_copy_counts(docs, config), **_document_key_columns()
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count from :func:`plan_mix`, with columns unchanged."""
    copies_col = make_unique_column_name(docs, "copies")
    copy_counts = _sample_copy_counts(docs, config).select(
        *_document_key_columns(), F.col("copies").alias(copies_col)
    )
    joined = left_join_on_keys(docs, copy_counts, **_document_key_columns())
    return joined.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), copies_col))
    ).drop(copies_col)


def _document_key_columns() -> dict[str, Column]:
    """Return the composite key that distinguishes documents, even when they share an ID."""
    return {
        "doc_id": F.col("doc_id"),
        "source": F.col("source"),
        "content": F.xxhash64("text"),
    }


def _sample_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Sample a copy count for each distinct document without shuffling the text column."""
    key_cols = [value.alias(name) for name, value in _document_key_columns().items()]
    row_sizes = docs.select(
        *key_cols, F.size(split_words("text")).cast("long").alias("size")
    )
    doc_sizes = stage(
        row_sizes.groupBy(*_document_key_columns(), "size").agg(
            F.sum("size").alias("words")
        )
    )
    with_targets = left_join_on_keys(
        doc_sizes, _compute_source_targets(doc_sizes, config), source=F.col("source")
    )

    seed = F.lit(config.seed)
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        COPIES_TYPE
    )
    tiebreaker = F.xxhash64(seed, "doc_id", "content")
    with_prefix_sums = with_preceding_aggregates(
        with_targets,
        group=["source_rank"],
        order=["words", tiebreaker, "doc_id"],
        blocks=[F.col("words"), F.shiftright(tiebreaker, 54)],
        expected_before=sum_of(expected_copies),
    )
    offset = (F.pmod(F.xxhash64(seed, "source"), 2**32) / 2**32).cast(COPIES_TYPE)
    start = offset + F.col("expected_before").cast("decimal(30, 12)")
    copies = (F.floor(start + expected_copies) - F.floor(start)).cast("int")
    return with_prefix_sums.select(
        *_document_key_columns(),
        "size",
        "source_size",
        "target",
        copies.alias("copies")
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's rank, size and target word count. Supports any number of sources."""
    sources = doc_sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = with_row_index(sources, [F.asc_nulls_last("source")], "source_rank")
    weight = _source_weight(config.weights)
    capacity = F.col("source_size") * float(config.max_repeats)

    # Water-filling: raise the level (words per unit of weight) to reallocate capped sources' excess.
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = capacity <= level * weight
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(capacity, level * weight))
        level = max(
            level, (config.budget * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        source = F.col("source")
        cases = (
            F.when(source.eqNullSafe(name), float(w)) for name, w in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    return F.lit([float(w) for w in weights])[
        (F.col("source_rank") % len(weights)).cast("int")
    ]
