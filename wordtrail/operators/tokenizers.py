"""Tokenizers that split text into morphemes using a lexicon table or an external tagger."""

from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from wordtrail import kernels, schemas
from wordtrail.functions.text import null_to_empty
from wordtrail.kernels.arrays import slice_texts_by_bytes
from wordtrail.kernels.lattice import Lattice, segment_with_entries
from wordtrail.kernels.taggers import FaultTolerantTagger, Tagger
from wordtrail.operators.ranking import latest_per_key, top_k_per_group
from wordtrail.session import materialize

MATCHED_MORPHEMES = ArrayType(
    schemas.make_schema(
        entry_id=schemas.BIGINT,
        **schemas.string_fields(*schemas.MORPHEME.names),
        start=schemas.INT,
        cost=schemas.BIGINT,
    )
)
TAGGED_MORPHEMES = ArrayType(schemas.MORPHEME)

MAX_BROADCAST_BYTES = 192 * 2**20
INDEX_BYTES_PER_ENTRY = 100
MAX_WORD_CLASSES = 1024


class Tokenizer(Protocol):
    """Interface for tokenizing a DataFrame of sentences."""

    def tokenize(self, sentences: DataFrame) -> DataFrame:
        """Split ``text`` into an ordered ``morphemes`` array, empty for null or empty text."""


class DictionaryTokenizer:
    """Tokenizer that matches text against a lexicon table.

    Without ``links``, it uses greedy longest match. With ``links``, it picks the segmentation that
    minimizes total word and link cost, as a full tagger does. ASCII spaces act as delimiters and
    are dropped. A code point where no entry matches becomes a morpheme without features.

    A lexicon that fits in ``max_broadcast_bytes`` is broadcast to avoid a shuffle. A larger one
    stays distributed, and each text is joined to only the entries it contains.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        links: DataFrame | None = None,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        entry_bytes = F.octet_length(F.concat_ws("", *schemas.MORPHEME.names))
        estimated_bytes, self._longest = lexicon.agg(
            F.coalesce(F.sum(entry_bytes + INDEX_BYTES_PER_ENTRY), F.lit(0)),
            F.greatest(F.max(F.length("surface")), F.lit(1)),
        ).first()
        self._links = None if links is None else _collect_links(links)
        entries = lexicon.where(is_matchable_surface(F.col("surface"))).select(
            *schemas.LEXICON_ENTRY.names
        )
        self._entries = self._lattice = None
        if estimated_bytes <= max_broadcast_bytes:
            lattice = Lattice(entries.toArrow(), self._links)
            self._lattice = kernels.broadcast(lexicon.sparkSession, lattice)
        else:
            min_cost_entries = top_k_per_group(
                entries, ["surface", "pos1"], ["word_cost", "entry_id"], 1
            )
            self._entries = materialize(min_cost_entries)

    def tokenize(self, sentences: DataFrame) -> DataFrame:
        """Add ``morphemes``, each with its lexicon entry, ``start`` offset and ``cost``."""
        lattice = self._lattice
        if lattice is None:
            return self._tokenize_by_join(sentences)

        @F.arrow_udf(MATCHED_MORPHEMES)
        def segment_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    lattice.value.split(texts[chunk])
                    for chunk in slice_texts_by_bytes(texts)
                )

        return sentences.withColumn("morphemes", segment_udf(F.make_valid_utf8("text")))

    def _tokenize_by_join(self, sentences: DataFrame) -> DataFrame:
        links = self._links

        @F.arrow_udf(MATCHED_MORPHEMES)
        def segment_udf(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, entries in batches:
                for chunk in slice_texts_by_bytes(texts):
                    yield segment_with_entries(texts[chunk], entries[chunk], links)

        keyed_sentences = sentences.withColumn(
            "text_key", F.unhex(F.sha2(null_to_empty(F.col("text")), 256))
        )
        lookaheads = F.regexp_extract_all(
            "text", F.lit(f"(?=([^ ]{{1,{self._longest}}}))[^ ]"), 1
        )
        entries_by_text = (
            keyed_sentences.select("text_key", "text")
            .distinct()
            .select("text_key", F.explode(lookaheads).alias("ahead"))
            .select(
                "*", F.explode(F.sequence(F.lit(1), F.length("ahead"))).alias("length")
            )
            .select("text_key", F.left("ahead", "length").alias("surface"))
            .distinct()
            .join(self._entries, "surface")
            .groupBy("text_key")
            .agg(
                F.collect_list(F.struct(*schemas.LEXICON_ENTRY.names)).alias("entries")
            )
        )
        return keyed_sentences.join(
            materialize(entries_by_text), "text_key", "left"
        ).select(
            *sentences.columns,
            segment_udf(F.make_valid_utf8("text"), "entries").alias("morphemes"),
        )


class ExternalTokenizer:
    """Tokenizer that wraps a pluggable tagger, such as ``kernels.taggers.load_mecab``.

    ``load_tagger`` runs once per Python worker and returns a function that maps a list of texts to
    one list of morphemes per text. Each morpheme is a mapping with ``surface`` and, optionally,
    ``lemma``, ``kana``, ``pos1``, ``ctype`` and ``cform``. If the function raises on a text, that
    text gets an empty ``morphemes`` array.
    """

    def __init__(self, spark: SparkSession, load_tagger: Callable[[], Tagger]) -> None:
        tagger = FaultTolerantTagger(load_tagger, to_arrow_type(TAGGED_MORPHEMES))
        self._tagger = kernels.broadcast(spark, tagger)

    def tokenize(self, sentences: DataFrame) -> DataFrame:
        """Add ``morphemes`` to a batch or streaming DataFrame without a shuffle."""
        tagger = self._tagger

        @F.arrow_udf(TAGGED_MORPHEMES)
        def tag_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    tagger.value.tag(texts[chunk])
                    for chunk in slice_texts_by_bytes(texts)
                )

        morphemes = F.coalesce(tag_udf(F.make_valid_utf8("text")), F.array())
        return sentences.withColumn("morphemes", morphemes)


class RecordedTokenizer:
    """Tokenizer backed by a table of recorded replies from an external tagger.

    Use it for a tagger that runs as a service, or to avoid tagging the same text twice. Only the
    latest reply per text is used. ``morphemes`` is empty if the text has no reply, the call failed,
    or any morpheme has a null surface.
    """

    def __init__(self, replies: DataFrame) -> None:
        has_all_surfaces = F.forall(
            "morphemes", lambda morpheme: morpheme["surface"].isNotNull()
        )
        latest_replies = latest_per_key(
            replies.where(F.col("text") != ""), ["text"], "reply_id"
        )
        valid_replies = latest_replies.where(F.col("error").isNull() & has_all_surfaces)
        self._replies = materialize(valid_replies.select("text", "morphemes"))

    def tokenize(self, sentences: DataFrame) -> DataFrame:
        """Add ``morphemes`` to a batch or streaming DataFrame."""
        morphemes = F.coalesce("morphemes", F.array()).alias("morphemes")
        return sentences.join(self._replies, "text", "left").select(
            *sentences.columns, morphemes
        )


def is_matchable_surface(surface: Column) -> Column:
    """Return whether a surface form is non-empty and free of spaces, which delimit morphemes."""
    return (surface != "") & ~surface.contains(" ")


def _collect_links(links: DataFrame) -> pa.Table:
    """Collect link costs, enforcing a size limit since each task holds them as a POS matrix."""
    costs = (
        links.select(*schemas.POS_LINK.names).limit(MAX_WORD_CLASSES**2 + 1).toArrow()
    )
    pos_tags = {*costs["left_pos"].to_pylist(), *costs["right_pos"].to_pylist()}
    if len(pos_tags) > MAX_WORD_CLASSES or len(costs) > MAX_WORD_CLASSES**2:
        raise ValueError(
            f"Links must be distinct pairs of at most {MAX_WORD_CLASSES} classes."
        )
    return costs
