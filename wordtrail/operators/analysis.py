"""Sentence analysis: tokenize text into phrase tokens and build result table rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtrail import schemas
from wordtrail.functions.grammar import (
    ENDING_MEANINGS,
    POS_ENGLISH,
    build_phrase_tokens,
)
from wordtrail.operators.intake import ACCEPTED, ANALYZED, REJECTED
from wordtrail.operators.records import decode_log
from wordtrail.operators.tokenizers import Tokenizer
from wordtrail.session import materialize

ANALYSIS_FIELDS = ("id", "text", "url", "ts", "status", "token_count", "tokens")
COPIED_FEATURES = ("lemma", "reading", "pos", "pos_en", "cform", "conjugation")


def parse_sentences(log: DataFrame) -> DataFrame:
    """Decode the analysis input fields from the log. Malformed messages are kept as nulls."""
    fields = ("id", "text", "url", "ts")
    offset_cols = (name for name in log.columns if name in ("log_offset", "feed_seq"))
    return decode_log(log, schemas.SENTENCE_EVENT, *fields).select(
        *offset_cols, *fields
    )


def analyze(
    sentences: DataFrame,
    tokenizer: Tokenizer,
    pos_names: Mapping[str, str] = POS_ENGLISH,
    meanings: Mapping[str, str] = ENDING_MEANINGS,
) -> DataFrame:
    """Tokenize the ``text`` column and add ``status``, ``tokens`` and ``token_count``."""
    tokens = build_phrase_tokens(F.col("morphemes"), pos_names, meanings)
    return (
        tokenizer.tokenize(sentences)
        .withColumns({"status": F.lit(ANALYZED), "tokens": tokens})
        .withColumn("token_count", F.size("tokens"))
        .drop("morphemes")
    )


def explode_morphemes(tokenized: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Return one row per morpheme, with a zero-based ``morph_index``."""
    projected = tokenized.select(*keep_cols, "morphemes")
    cols = projected.columns[:-1]
    # An inner explode would make Spark infer a size filter that runs the tokenizer a second time.
    rows = projected.select(
        *cols, F.posexplode_outer("morphemes").alias("morph_index", "morpheme")
    )
    return rows.filter(F.col("morph_index").isNotNull()).select(
        *cols, "morph_index", "morpheme.*"
    )


def path_cost(morphemes: Column) -> Column:
    """Sum the morpheme costs of a cost-based segmentation."""
    return F.aggregate(
        morphemes["cost"], F.lit(0).cast("bigint"), lambda total, cost: total + cost
    )


def build_results(
    validated: DataFrame, tokenizer: Tokenizer, *keep_cols: str
) -> DataFrame:
    """Build result rows by analyzing accepted sentences and passing rejected ones through."""
    accepted = validated.filter(F.col("status") == ACCEPTED).select(
        *keep_cols, "id", "text", "url", "ts"
    )
    return build_rejected_results(validated, *keep_cols).unionByName(
        analyze(accepted, tokenizer), allowMissingColumns=True
    )


def build_rejected_results(validated: DataFrame, *keep_cols: str) -> DataFrame:
    """Build result rows for rejected sentences, which have a title and a reason but no tokens."""
    null_cols = {
        n: F.lit(None).cast(schemas.RESULT[n].dataType)
        for n in ("token_count", "tokens")
    }
    rejected = validated.filter(F.col("status") == REJECTED).withColumns(null_cols)
    return rejected.select(*keep_cols, *schemas.RESULT.names)


def reanalyze(results: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Retokenize the analyzed rows of the result table and pass other rows through.

    Analyzed rows also get ``old_count`` and ``first_difference``, the index of the first token
    whose surface or lemma changed, or null if none did.
    """
    was_analyzed = F.col("status").eqNullSafe(ANALYZED)
    previous = results.filter(was_analyzed).withColumn(
        "old", F.coalesce("tokens", F.array())
    )

    def tokens_match(old: Column, new: Column) -> Column:
        # New tokens have no null fields, so a null means a change or the end of one array.
        is_match = (old["surface"] == new["surface"]) & (old["lemma"] == new["lemma"])
        return F.coalesce(is_match, F.lit(False))

    mismatch_position = F.array_position(
        F.zip_with("old", "tokens", tokens_match), False
    )
    reanalyzed = analyze(previous, tokenizer).select(
        *results.columns,
        F.size("old").alias("old_count"),
        (F.nullifzero(mismatch_position) - 1).cast("int").alias("first_difference"),
    )
    return reanalyzed.unionByName(
        results.filter(~was_analyzed), allowMissingColumns=True
    )


def correct_checks(
    checks: DataFrame, results: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Update each check's token features by reanalyzing its sentence.

    A check is matched to the first stored token with the same surface. ``state`` is ``unlinked``
    if there is none, and ``resplit`` if the new analysis has no token with that surface at that
    offset; such checks are left unchanged. Otherwise it is ``same`` or ``changed``. ``old_lemma``
    holds the previous lemma. ``results`` must still contain the tokens that were clicked.
    """
    new = F.col("successor")
    old = F.struct(*COPIED_FEATURES)
    state = (
        F.when(F.col("start").isNull(), "unlinked")
        .when(new.isNull(), "resplit")
        .when(new == old, "same")
        .otherwise("changed")
    )
    features = {name: F.coalesce(new, old)[name] for name in COPIED_FEATURES}
    replacements = materialize(_find_replacement_tokens(results, tokenizer))
    return (
        checks.join(replacements, ["sentence_id", "surface"], "left")
        .withColumns(features | {"state": state, "old_lemma": F.col("lemma")})
        .select(*checks.columns, "state", "old_lemma")
    )


def _find_replacement_tokens(results: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Find each stored surface's first ``start`` offset per sentence, and any new token there."""
    sentences = results.filter(F.col("status") == ANALYZED).select(
        F.col("id").alias("sentence_id"), "text", F.col("tokens.surface").alias("old")
    )

    def build_entry(i: Column, surface: Column, replacement: Column) -> Column:
        return F.struct(
            i.alias("place"), surface.alias("surface"), replacement.alias("successor")
        )

    def get_features(token: Column) -> Column:
        return F.struct(*(token[name].alias(name) for name in COPIED_FEATURES))

    old = F.transform("old", lambda surface, i: build_entry(i, surface, F.lit(None)))
    new = F.transform(
        "tokens", lambda token, i: build_entry(i, token["surface"], get_features(token))
    )
    is_old = F.col("successor").isNull()
    length = F.length("surface")
    start = (
        F.sum(length).over(Window.partitionBy("sentence_id", is_old).orderBy("place"))
        - length
    )
    return (
        analyze(sentences.filter(F.size("old") > 0), tokenizer)
        # Partition by sentence so the window and both aggregations share a single shuffle.
        .repartition("sentence_id")
        .select("sentence_id", F.inline(F.concat(old, new)))
        .withColumn("start", start)
        .groupBy("sentence_id", "surface", "start")
        .agg(
            F.bool_or(is_old).alias("was_stored"), F.max("successor").alias("successor")
        )
        .filter("was_stored")
        .groupBy("sentence_id", "surface")
        .agg(
            F.min("start").alias("start"),
            F.min_by("successor", "start").alias("successor"),
        )
    )
