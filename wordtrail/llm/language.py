"""Language identification using prediction by partial matching (PPM).

Each language has a context tree of the bytes that follow each context of up to ``order`` bytes. A
byte is encoded in the longest context in which it was observed, after an escape from every longer
context (method C with exclusions: Moffat, 1990). Counts are frozen after training. The predicted
language is the one that encodes the text in the fewest bits.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtrail.kernels import broadcast
from wordtrail.llm.columns import null_to_empty, make_unique_column_name
from wordtrail.llm.kernels import contexts
from wordtrail.llm.staging import stage

UNDETERMINED = "und"
EMPTY_CONTEXT = 1
GRADES_PER_DOUBLING = 4
# Allowance for a text's first bytes, which lack context and cost more bits in any language.
START_UP_BITS = 64


class LanguageModel(NamedTuple):
    """A PPM model with one context tree per language. Languages are in code point order."""

    order: int
    trees: dict[str, contexts.ContextTree]


def train_language_model(
    docs: DataFrame, order: int = 3, max_nodes: int = 4_000_000
) -> LanguageModel:
    """Train a PPM model from the byte n-gram counts of ``text`` for each ``lang``.

    Rows with a null language or a null or empty text are ignored, and duplicate rows are all
    counted. ``max_nodes`` limits the model size and is split evenly between languages. A tree over
    its limit is pruned of its rarest contexts, whose bytes then back off to shorter contexts.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be from 0 to 6.")
    count_grams = partial(contexts.count_grams, order=order)
    longest_ngrams = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(count_grams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    lengths = F.explode(F.sequence(F.lit(1), F.lit(order + 1)))
    ngrams = stage(
        longest_ngrams.withColumn("length", lengths)
        .filter(F.col("gram") >= _sentinel_bit(F.col("length")))
        .groupBy("lang", "length", _ngram_suffix(F.col("length")).alias("gram"))
        .agg(F.sum("count").alias("count"))
    )
    code_lengths = (
        _compute_ngram_code_lengths(_prune_ngrams(ngrams, max_nodes))
        .toArrow()
        .sort_by("gram")
    )
    langs = sorted(pc.unique(code_lengths["lang"]).to_pylist())
    trees = {
        lang: _build_context_tree(code_lengths.filter(pc.field("lang") == lang))
        for lang in langs
    }
    return LanguageModel(order, trees)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability among the languages as ``score``, and ``bits_per_byte``.

    Only ``text`` is read. A text that is null or has no letters gets ``und`` with score 0 and null
    bits, as does every text if the model has no languages. Ties resolve to the first language.
    Long texts are not truncated, and duplicate rows get identical results. Existing columns with
    the same names are overwritten, and empty input returns no rows. No shuffle is required.
    """
    temp_col = make_unique_column_name(docs, "verdict")
    output_cols = {
        field: F.col(temp_col)[field]
        for field in ("lang_pred", "score", "bits_per_byte")
    }
    return (
        _add_prediction(docs, model, temp_col).withColumns(output_cols).drop(temp_col)
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows that meet the score and bits-per-byte thresholds, with columns unchanged.

    Texts with no letters, or in a script not seen in training, are dropped. If the model has no
    languages, only texts with no letters are dropped.
    """
    if not model.trees:
        return docs.filter(_has_letter())
    temp_col = make_unique_column_name(docs, "verdict")
    prediction = F.col(temp_col)
    excess_bits = (prediction["bits_per_byte"] - max_bits_per_byte) * F.octet_length(
        "text"
    )
    is_confident = (prediction["score"] >= min_score) & (excess_bits <= START_UP_BITS)
    return _add_prediction(docs, model, temp_col).filter(is_confident).drop(temp_col)


def _add_prediction(
    docs: DataFrame, model: LanguageModel, output_col: str
) -> DataFrame:
    trees = broadcast(docs.sparkSession, list(model.trees.values()))
    order = model.order

    @F.arrow_udf("array<double>")
    def code_lengths(texts: pa.Array) -> pa.Array:
        return contexts.compute_code_lengths(texts, trees.value, order)

    bits = F.col(output_col)
    min_bits = F.array_min(bits)
    normalizer = F.aggregate(
        bits, F.lit(0.0), lambda acc, x: acc + F.pow(2.0, min_bits - x)
    )
    langs = F.lit(list(model.trees)).cast("array<string>")
    best_lang = F.get(langs, F.array_position(bits, min_bits).cast("int") - 1)
    can_predict = _has_letter() & F.lit(bool(model.trees))
    prediction = F.struct(
        F.when(can_predict, best_lang).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(can_predict, 1 / normalizer).otherwise(0.0).alias("score"),
        F.when(can_predict, min_bits / F.octet_length("text")).alias("bits_per_byte"),
    )
    return docs.withColumn(output_col, code_lengths("text")).withColumn(
        output_col, prediction
    )


def _has_letter() -> Column:
    return null_to_empty("text").rlike(r"\p{L}")


def _sentinel_bit(length: Column) -> Column:
    """Return the sentinel bit that precedes the bytes of a packed n-gram of the given length."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), 8 * length)


def _ngram_suffix(length: Column) -> Column:
    return F.col("gram") % _sentinel_bit(length) + _sentinel_bit(length)


def _prune_ngrams(ngrams: DataFrame, max_nodes: int) -> DataFrame:
    """Keep each language's unigrams and the most frequent longer n-grams that fit its node budget.

    An n-gram is never more frequent than its suffixes, so keeping it also keeps them.
    """
    num_langs = ngrams.select("lang").distinct().count()
    if 256 * num_langs > max_nodes:
        raise ValueError(f"{num_langs} languages do not fit into {max_nodes} nodes.")
    binned = ngrams.withColumn("grade", F.floor(GRADES_PER_DOUBLING * F.log2("count")))
    histogram = binned.filter("length > 1").groupBy("lang", "grade").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("grade"))
    )
    flagged_bins = histogram.withColumn(
        "fits", (cumulative_count + 256) * num_langs <= max_nodes
    )
    cutoffs = (
        flagged_bins.filter("fits").groupBy("lang").agg(F.min("grade").alias("floor"))
    )
    return binned.join(F.broadcast(cutoffs), "lang", "left").filter(
        "length = 1 or grade >= floor"
    )


def _compute_ngram_code_lengths(ngrams: DataFrame) -> DataFrame:
    """Compute the code length in bits of each n-gram in its context, and of that context's escape.

    Within a context, bytes are weighted by count and the escape by the number of distinct bytes.
    After an escape those bytes are excluded, which raises the probability of all others in the next
    shorter context. That saving is subtracted from the escape cost here. For the empty context,
    the cost of choosing among the unseen bytes is added instead.
    """
    context_window = Window.partitionBy("lang", "context")
    distinct_bytes = F.count("*").over(context_window)
    ngrams = ngrams.withColumn("context", F.shiftright("gram", 8))
    ngrams = ngrams.withColumn(
        "weight", F.sum("count").over(context_window) + distinct_bytes
    )
    suffixes = ngrams.select("lang", "gram", "count", "weight")
    joined = ngrams.withColumn("end", _ngram_suffix(F.col("length") - 1)).join(
        suffixes.toDF("lang", "end", "end_count", "end_weight"), ["lang", "end"], "left"
    )
    exclusion_gain = F.col("end_weight") / (
        F.col("end_weight") - F.sum("end_count").over(context_window)
    )
    unseen_bytes = F.greatest(256 - distinct_bytes, F.lit(1))
    backoff_factor = F.when(
        F.col("context") == EMPTY_CONTEXT, 1 / unseen_bytes
    ).otherwise(exclusion_gain)
    return joined.select(
        "lang",
        "gram",
        F.log2(F.col("weight") / F.col("count")).alias("bits"),
        F.log2(F.col("weight") / distinct_bytes / backoff_factor).alias("escape_bits"),
    )


def _build_context_tree(code_lengths: pa.Table) -> contexts.ContextTree:
    ngrams, bits, escape_bits = (
        code_lengths[c].to_numpy() for c in ("gram", "bits", "escape_bits")
    )
    context_keys, first_indices = np.unique(ngrams >> 8, return_index=True)
    escapes = contexts.CodeLengthTable(context_keys, escape_bits[first_indices])
    return contexts.ContextTree(contexts.CodeLengthTable(ngrams, bits), escapes)
