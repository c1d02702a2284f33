"""Process tagger output in long format, with one row per morpheme.

Sentence length is unbounded, so sentences are processed in chunks instead of being collected
whole. Chunk boundaries are placed only where they cannot affect the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtrail import schemas
from wordtrail.functions import grammar
from wordtrail.functions.times import floor_div
from wordtrail.operators.tokenizers import DictionaryTokenizer
from wordtrail.session import materialize

CHUNK_KEY = ["sentence_id", "chunk"]
# An INT index has 2**32 values, so a sentence has at most 2**18 chunks of this span.
CHUNK_SPAN = 2**14


def clean_morphemes(tagged: DataFrame) -> DataFrame:
    """Deduplicate morphemes, fill in missing features and add the English part of speech."""
    cleaned = grammar.fill_missing_features(F.struct(*schemas.MORPHEME.names)).alias(
        "morpheme"
    )
    morphemes = tagged.distinct().select("sentence_id", "morph_index", cleaned)
    return morphemes.select("sentence_id", "morph_index", "morpheme.*")


def merge_phrases(tagged: DataFrame, chunk_span: int = CHUNK_SPAN) -> DataFrame:
    """Merge morphemes into one row per phrase, with a 0-based ``token_index`` per sentence."""
    is_phrase_start = ~grammar.is_ending(
        grammar.feature(F.col("pos1")), F.col("surface")
    )
    boundaries = _find_chunk_boundaries(tagged, is_phrase_start, chunk_span)
    chunks = _group_into_chunks(tagged, boundaries, chunk_span)
    if boundaries is None:
        chunks = chunks.withColumn("before", F.lit(0))
    else:
        chunks = chunks.join(
            _count_preceding_phrases(tagged, boundaries, chunk_span), CHUNK_KEY, "left"
        )
    tokens = F.posexplode_outer(grammar.build_phrase_tokens(F.col("pieces"))).alias(
        "place", "token"
    )
    token_index = (F.coalesce("before", F.lit(0)) + F.col("place")).cast("int")
    phrases = chunks.select("sentence_id", "before", tokens)
    return phrases.select("sentence_id", token_index.alias("token_index"), "token.*")


def tagger_agreement(
    tagged: DataFrame, lexicon: DataFrame, chunk_span: int = CHUNK_SPAN
) -> DataFrame:
    """Count the tagged morphemes that longest-match tokenization also finds, by part of speech."""
    boundaries = _find_chunk_boundaries(
        _with_safe_boundaries(tagged, lexicon), F.col("safe_cut"), chunk_span
    )
    with_pos = tagged.select(
        "sentence_id",
        "morph_index",
        "surface",
        grammar.feature(F.col("pos1")).alias("pos"),
    )

    def pad_to_surface_length(morpheme: Column) -> Column:
        return F.transform(
            F.array_repeat(morpheme, F.length(morpheme["surface"])),
            lambda x, i: F.when(i == 0, x),
        )

    chunks = _group_into_chunks(with_pos, boundaries, chunk_span).select(
        "pieces",
        F.array_join("pieces.surface", "").alias("text"),
        F.flatten(F.transform("pieces", pad_to_surface_length)).alias("starting_at"),
    )

    def make_record(pos: Column, same_pos: Column) -> Column:
        return F.struct(pos.alias("pos"), same_pos.alias("same_pos"))

    def match_to_tagged(token: Column) -> Column:
        expected = F.col("starting_at")[token["start"]]
        same_pos = expected["pos"] == grammar.feature(token["pos1"])
        return F.when(
            expected["surface"] == token["surface"],
            make_record(expected["pos"], same_pos),
        )

    # Emit one record with a null same_pos per tagged morpheme, and a second one if it is matched.
    records = F.concat(
        F.transform(
            "pieces.pos", lambda pos: make_record(pos, F.lit(None).cast("boolean"))
        ),
        F.array_compact(F.transform("morphemes", match_to_tagged)),
    )
    return (
        DictionaryTokenizer(lexicon)
        .tokenize(chunks)
        .select(F.inline_outer(records))
        .groupBy("pos")
        .agg(
            F.count_if(F.col("same_pos").isNull()).alias("morphemes"),
            F.count("same_pos").alias("same_span"),
            F.count_if("same_pos").alias("same_pos"),
        )
        .withColumn("span_recall", F.col("same_span") / F.col("morphemes"))
    )


def _preceding_chunks_window() -> Window:
    window = Window.partitionBy("sentence_id").orderBy("chunk")
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_block(morphemes: DataFrame, span: int) -> DataFrame:
    return morphemes.withColumn(
        "chunk", floor_div(F.col("morph_index").cast("bigint"), span)
    )


def _with_safe_boundaries(tagged: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``safe_cut``: whether the first character is never non-initial in a lexicon entry."""
    tail_chars = F.regexp_extract_all(F.substr("surface", F.lit(2)), F.lit("(?s)."), 0)
    non_initial_chars = lexicon.select(F.explode(tail_chars).alias("inner")).distinct()
    # Safe to broadcast: there is at most one row per Unicode code point.
    joined = tagged.join(
        F.broadcast(non_initial_chars),
        F.left("surface", F.lit(1)) == F.col("inner"),
        "left",
    )
    return joined.withColumn(
        "safe_cut", F.col("inner").isNull() & (F.col("surface") != "")
    )


def _find_chunk_boundaries(
    morphemes: DataFrame, can_start_chunk: Column, span: int
) -> DataFrame | None:
    """Return one row per block of ``span`` indexes, excluding each sentence's first block.

    A block's chunk starts at ``opening``, the first index where ``can_start_chunk`` is true.
    Earlier rows belong to the ``previous`` chunk. Return ``None`` if all rows share one block.
    """
    blocks = _with_block(morphemes, span)
    chunk = F.col("chunk")
    if not blocks.agg(F.min(chunk) < F.max(chunk)).first()[0]:
        return None
    previous_chunk = F.max(F.when(F.col("opening").isNotNull(), chunk)).over(
        _preceding_chunks_window()
    )
    return materialize(
        blocks.groupBy(*CHUNK_KEY)
        .agg(F.min(F.when(can_start_chunk, F.col("morph_index"))).alias("opening"))
        .withColumn(
            "previous",
            F.coalesce(previous_chunk, F.min(chunk).over(_preceding_chunks_window())),
        )
        .filter(F.col("previous").isNotNull())
    )


def _group_into_chunks(
    morphemes: DataFrame, boundaries: DataFrame | None, span: int
) -> DataFrame:
    """Return one row per chunk, with its sorted, deduplicated morphemes in ``pieces``."""
    chunked = _with_block(morphemes, span)
    chunk = F.col("chunk")
    if boundaries is not None:
        current_chunk = F.when(F.col("morph_index") >= F.col("opening"), chunk)
        assigned_chunk = F.coalesce(current_chunk, "previous", chunk)
        chunked = chunked.join(boundaries, CHUNK_KEY, "left").withColumn(
            "chunk", assigned_chunk
        )
    fields = (
        name for name in morphemes.columns if name not in ("sentence_id", "morph_index")
    )
    sorted_morphemes = F.sort_array(F.collect_set(F.struct("morph_index", *fields)))
    return chunked.groupBy(*CHUNK_KEY).agg(sorted_morphemes.alias("pieces"))


def _count_preceding_phrases(
    tagged: DataFrame, boundaries: DataFrame, span: int
) -> DataFrame:
    """Count the phrases preceding each chunk as ``before``, for multi-block sentences only."""
    phrase_count = F.size(
        F.array_remove(grammar.compute_phrase_sizes(F.col("pieces")), 0)
    )
    return materialize(
        _group_into_chunks(
            tagged.join(boundaries, "sentence_id", "left_semi"), boundaries, span
        )
        .select(*CHUNK_KEY, phrase_count.alias("phrases"))
        .select(
            *CHUNK_KEY,
            F.sum("phrases").over(_preceding_chunks_window()).alias("before")
        )
    )
