"""Serve recommendation lists and compute metrics on the published lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtrail import schemas
from wordtrail.functions.display import dictionary_url, score_label
from wordtrail.functions.times import utc_day
from wordtrail.operators.dashboard import top_values
from wordtrail.operators.learners import learner_stats
from wordtrail.operators.ranking import count_by, latest_per_key, collect_ranked_list
from wordtrail.operators.records import decode_log, all_not_null
from wordtrail.operators.sequences import (
    integer_blocks,
    max_of,
    with_preceding_aggregates,
)
from wordtrail.session import materialize

LIST_LENGTH = 10
# Each block spans about 18 minutes, so a user has fewer than 30,000 blocks per year.
MICROSECOND_BLOCK_BITS = 30


def parse_published_lists(log: DataFrame) -> DataFrame:
    """Parse the recommendation log, dropping messages with a null ``user_id``."""
    lists = decode_log(log, schemas.WORD_LIST).filter(all_not_null("user_id"))
    return lists.select("log_offset", "logged_at", "user_id", "recs")


def get_latest_lists(log: DataFrame) -> DataFrame:
    """Return the latest published list for each user."""
    return latest_per_key(parse_published_lists(log), ["user_id"], "log_offset").select(
        "user_id", "recs"
    )


def explode_list_entries(lists: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each list into one row per entry, with its 1-based position as ``rank``."""
    entries = lists.select(
        "user_id", *extra_cols, F.posexplode("recs").alias("place", "entry")
    )
    return entries.select(
        "user_id", (F.col("place") + 1).alias("rank"), *extra_cols, "entry.*"
    )


def popular_words(checks: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the cold-start list: the top ``k`` words, scored by all-time check count."""
    return top_values(checks, "lemma", k).withColumnRenamed("checks", "score")


def get_requesting_users(requests: DataFrame) -> DataFrame:
    """Return the distinct users who requested recommendations."""
    rec_requests = requests.filter(
        (F.col("kind") == "recs") & all_not_null("lookup_id")
    )
    return rec_requests.select(F.col("lookup_id").alias("user_id")).distinct()


def serve_lists(users: DataFrame, lists: DataFrame, checks: DataFrame) -> DataFrame:
    """Return each user's stored entries ranked by score, or popular words if they have no list.

    An empty stored list does not trigger the fallback. ``lists`` may include a ``source`` column.
    """
    if "source" not in lists.columns:
        lists = lists.withColumn("source", F.lit("stored"))
    popular = popular_words(checks).withColumn("score", F.col("score").cast("double"))
    fallback = popular.agg(collect_ranked_list("lemma", "score")).scalar()
    served = users.join(lists, "user_id", "left").select(
        "user_id",
        F.when(all_not_null("source"), _sort_by_score(F.col("recs")))
        .otherwise(fallback)
        .alias("recs"),
        F.coalesce("source", F.lit("popular")).alias("source"),
    )
    return explode_list_entries(served, "source")


def build_learner_panel(
    users: DataFrame | str, lists: DataFrame, checks: DataFrame
) -> DataFrame:
    """Build ranked side panel entries by ``section``, for a DataFrame of users or one user ID.

    The ``word`` and ``conjugation`` sections hold the user's own statistics. They are followed by
    the ``stored`` list, or by the ``popular`` words if the user has no list.
    """
    if isinstance(users, str):
        user_filter = F.col("user_id") == users
        stats = learner_stats(checks.filter(user_filter))
        lists = lists.filter(user_filter)
        users = checks.sparkSession.range(1, numPartitions=1).select(
            F.lit(users).alias("user_id")
        )
    else:
        stats = learner_stats(checks).join(users, "user_id", "left_semi")
    stat_entries = stats.select(
        "user_id", "kind", "rank", "term", "label", F.col("checks").cast("double")
    )
    served = serve_lists(users, lists, checks)
    entries = stat_entries.union(
        served.select("user_id", "source", "rank", "lemma", "lemma", "score")
    )
    return entries.toDF("user_id", "section", "rank", "term", "label", "score")


def with_display_columns(entries: DataFrame) -> DataFrame:
    """Add the formatted score and the dictionary link."""
    return entries.withColumns(
        {
            "score_label": score_label(F.col("score")),
            "link": dictionary_url(F.col("lemma")),
        }
    )


def fallback_rate(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the daily share of requests made before the user's first list was published."""
    first_lists = (
        decode_log(log, schemas.WORD_LIST, "user_id")
        .groupBy(F.col("user_id").alias("lookup_id"))
        .agg(F.min("logged_at").alias("first_listed_at"))
    )
    had_list = F.col("first_listed_at") <= F.col("requested_at")
    return (
        requests.filter(F.col("kind") == "recs")
        .join(materialize(first_lists), "lookup_id", "left")
        .groupBy(utc_day(F.col("requested_at")).alias("day"))
        .agg(F.count("*").alias("requests"), F.count_if(had_list).alias("personal"))
        .withColumn("fallback_rate", 1 - F.col("personal") / F.col("requests"))
    )


def recommendation_hits(checks: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the daily hit rate: how often a word was on the user's list when they clicked it.

    This is an as-of join. Clicks and lists are unioned into one timeline per user, where the
    running maximum offset identifies the active list. Each click matches at most that one list.
    """
    lists = materialize(
        _with_words(parse_published_lists(log))
        .groupBy("user_id", F.col("logged_at").alias("ts"))
        .agg(F.max(F.struct("log_offset", "words")).alias("published"))
    )
    clicks = count_by(checks, "user_id", "ts", "lemma")
    timeline = with_preceding_aggregates(
        clicks.unionByName(lists, allowMissingColumns=True),
        ["user_id"],
        ["ts", all_not_null("lemma")],
        [F.shiftright(F.unix_micros("ts"), MICROSECOND_BLOCK_BITS)],
        in_force=max_of(F.col("published")),
    )

    def count_clicks_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("checks")).otherwise(0))

    return (
        timeline.filter(all_not_null("lemma"))
        .groupBy(utc_day(F.col("ts")).alias("day"))
        .agg(
            F.sum("checks").alias("checks"),
            count_clicks_if(all_not_null("in_force")).alias("with_list"),
            count_clicks_if(F.array_contains("in_force.words", F.col("lemma"))).alias(
                "hits"
            ),
        )
        .withColumn("hit_rate", F.try_divide("hits", "with_list"))
    )


def recommendation_churn(log: DataFrame) -> DataFrame:
    """Count the words each list kept, added and dropped relative to the user's previous list."""
    lists = materialize(_with_words(parse_published_lists(log)).drop("logged_at"))
    with_previous = with_preceding_aggregates(
        lists,
        ["user_id"],
        ["log_offset"],
        integer_blocks(F.col("log_offset")),
        previous=max_of(F.struct("log_offset", "words")),
    )
    kept = F.col("kept")
    added = F.col("added")
    dropped = F.col("dropped")
    return (
        with_previous.filter(all_not_null("previous"))
        .withColumn("kept", F.size(F.array_intersect("words", "previous.words")))
        .select(
            "log_offset",
            "user_id",
            F.col("previous.log_offset").alias("previous_offset"),
            kept,
            (F.size("words") - kept).alias("added"),
            (F.size("previous.words") - kept).alias("dropped"),
        )
        .withColumn("overlap", F.try_divide(kept, kept + added + dropped))
    )


def recommendation_exposure(lists: DataFrame, checks: DataFrame) -> DataFrame:
    """Count the users shown each currently recommended word, and how many of them clicked it."""
    lists = materialize(_with_words(lists))
    recommended = lists.select(
        "user_id", F.explode("words").alias("lemma"), F.lit(True).alias("shown")
    )
    clicked = checks.filter(all_not_null("lemma")).select(
        "user_id", "lemma", F.lit(False).alias("shown")
    )
    shown = F.col("shown")
    return (
        recommended.unionByName(clicked)
        .groupBy("user_id", "lemma")
        .agg(F.bool_or(shown).alias("shown"), F.count_if(~shown).alias("checks"))
        .groupBy("lemma")
        .agg(
            F.count_if(shown).alias("users"),
            F.count_if(shown & (F.col("checks") > 0)).alias("users_who_checked"),
            F.sum("checks").alias("total_checks"),
        )
        .filter(F.col("users") > 0)
        .withColumn("user_share", F.col("users") / lists.agg(F.count("*")).scalar())
        .select("lemma", "users", "user_share", "users_who_checked", "total_checks")
    )


def _with_words(lists: DataFrame) -> DataFrame:
    """Replace ``recs`` with ``words``, an array of its distinct non-null lemmas."""
    lemmas = F.array_distinct(F.array_compact("recs.lemma"))
    return lists.withColumn("words", F.coalesce(lemmas, F.array())).drop("recs")


def _sort_by_score(recs: Column) -> Column:
    """Drop entries with a null lemma or score, and sort by score descending, then by lemma."""
    valid_entries = F.filter(
        recs, lambda entry: entry["lemma"].isNotNull() & entry["score"].isNotNull()
    )
    keyed = F.transform(
        valid_entries, lambda entry: F.struct(-entry["score"], entry.alias("entry"))
    )
    return F.sort_array(keyed)["entry"].cast("array<struct<lemma:string,score:double>>")
