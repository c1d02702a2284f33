"""Batch versions of the client's key lookups, applied to tables of clicks and requests.

Many rows may reference the same sentence. These joins have a plain table on each side, so that
Spark's adaptive query execution can split skewed partitions when a join key is hot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtrail import schemas
from wordtrail.functions.display import format_with_note, dictionary_url, form_label
from wordtrail.functions.text import is_visible, default_if_empty, null_to_empty
from wordtrail.operators.intake import CHECK_EVENT_TYPE, NO_JAPANESE, REJECTED

# User ID shared by all learners without an install ID.
ANONYMOUS = "anonymous"


def explode_tokens(results: DataFrame) -> DataFrame:
    """Return one row per visible token, with nulls filled. ``token_index`` also counts blanks."""
    token = F.col("token")
    return (
        results.filter(F.col("status") != REJECTED)
        .select("id", F.posexplode("tokens").alias("token_index", "token"))
        .filter(is_visible(token["surface"]))
        .select(
            F.col("id").alias("sentence_id"),
            "token_index",
            *(null_to_empty(token[name]).alias(name) for name in schemas.TOKEN.names),
        )
    )


def token_glossary(results: DataFrame) -> DataFrame:
    """Build the glossary entry shown on click for each visible token."""
    lemma = default_if_empty(F.col("lemma"), F.col("surface"))
    return explode_tokens(results).select(
        "sentence_id",
        "token_index",
        "surface",
        lemma.alias("lemma"),
        "reading",
        "conjugation",
        default_if_empty(F.col("pos_en"), "other").alias("word_class"),
        format_with_note(F.col("pos"), F.col("pos_en")).alias("pos_label"),
        form_label(F.col("cform")).alias("form_label"),
        dictionary_url(lemma).alias("link"),
    )


def checks_from_taps(taps: DataFrame, results: DataFrame) -> DataFrame:
    """Create a check event for each distinct tap on a visible token."""
    sentences = results.filter(F.col("status") != REJECTED).select(
        F.col("id").alias("sentence_id"), "url", "tokens"
    )
    token = F.get("tokens", F.col("token_index"))
    return (
        taps.distinct()
        .join(sentences, "sentence_id")
        .filter(is_visible(token["surface"]))
        .select(
            F.lit(CHECK_EVENT_TYPE).alias("event_type"),
            "id",
            "sentence_id",
            default_if_empty(F.col("user_id"), ANONYMOUS).alias("user_id"),
            default_if_empty(token["lemma"], token["surface"]).alias("lemma"),
            *(
                null_to_empty(token[name]).alias(name)
                for name in schemas.CLICKED_TOKEN_FIELDS
            ),
            null_to_empty(F.col("url")).alias("url"),
            "ts",
        )
    )


def result_outcome() -> Column:
    """Return the outcome shown to the learner for a row of the result table."""
    is_rejected = F.col("status") == REJECTED
    # Reading a single token field lets the scan prune the other seven.
    has_tokens = F.size("tokens.pos") > 0
    return (
        F.when(is_rejected & (F.col("reason") == NO_JAPANESE), NO_JAPANESE)
        .when(is_rejected, REJECTED)
        .when(has_tokens, "tokens")
        .otherwise("no_tokens")
    )


def serve_results(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return the response to each analysis poll, reporting missing sentences as timeouts."""
    polls = requests.filter(F.col("kind") == "result")
    stored = results.select(
        "id", result_outcome().alias("outcome"), "text", "token_count"
    )
    return polls.join(stored, F.col("lookup_id") == F.col("id"), "left").select(
        "request_id",
        F.col("lookup_id").alias("sentence_id"),
        F.col("id").isNotNull().alias("found"),
        F.coalesce("outcome", F.lit("timeout")).alias("outcome"),
        "text",
        "token_count",
    )
