"""Per-learner statistics, study cards and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtrail.functions.display import conjugation_label
from wordtrail.functions.times import utc_week
from wordtrail.operators.ranking import count_by, top_k_per_group
from wordtrail.operators.records import all_not_null
from wordtrail.session import materialize

TERM_KEY = ("user_id", "kind", "term")
TOP_TERMS = 10
CLOZE_GAP = "［…］"


def explode_check_terms(checks: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot each check into ``word`` and ``conjugation`` rows, with ``kind`` and ``term``."""
    terms = checks.select(
        "user_id", *keep_cols, F.col("lemma").alias("word"), "conjugation"
    )
    return terms.unpivot(
        ["user_id", *keep_cols], ["word", "conjugation"], "kind", "term"
    )


def top_terms(term_counts: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Return each user's ``k`` most-checked terms of each kind."""
    return top_k_per_group(
        term_counts, ["user_id", "kind"], [F.desc("checks"), "term"], k
    )


def learner_stats(checks: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Return each user's all-time most-checked words and conjugations, with display labels."""
    term = F.col("term")
    label = F.when(F.col("kind") == "conjugation", conjugation_label(term)).otherwise(
        term
    )
    ranked = top_terms(count_by(explode_check_terms(checks), *TERM_KEY), k)
    return ranked.select(
        "user_id", "kind", "rank", "term", label.alias("label"), "checks"
    )


def weak_grammar(checks: DataFrame, k: int = 3, min_checks: int = 3) -> DataFrame:
    """Return the conjugations each user checks disproportionately often, ranked by lift.

    ``lift`` is a conjugation's share of the user's checks divided by its share across all users.
    """
    pair_counts = materialize(
        count_by(checks.filter(F.col("conjugation") != ""), "user_id", "conjugation")
    )
    by_user = pair_counts.groupBy("user_id").agg(F.sum("checks").alias("user_checks"))
    by_chain = materialize(
        pair_counts.groupBy("conjugation").agg(F.sum("checks").alias("chain_checks"))
    )
    total_checks = by_chain.agg(F.sum("chain_checks")).scalar()
    observed = _to_decimal(F.col("checks")) * _to_decimal(F.col("all_checks"))
    expected = _to_decimal(F.col("user_checks")) * _to_decimal(F.col("chain_checks"))
    overrepresented = (
        pair_counts.filter(F.col("checks") >= min_checks)
        .join(by_chain, "conjugation")
        .join(by_user, "user_id")
        .withColumn("all_checks", total_checks)
        .filter(observed > expected)
        .withColumn("lift", observed.cast("double") / expected.cast("double"))
    )
    # For a given user, ordering by checks / chain_checks is equivalent to ordering by lift.
    digits = _fraction_digits(F.col("checks"), F.col("chain_checks"))
    ranked = top_k_per_group(
        overrepresented, ["user_id"], [*map(F.desc, digits), "conjugation"], k
    )
    return ranked.select("user_id", "rank", "conjugation", "checks", "lift")


def weekly_retention(checks: DataFrame) -> DataFrame:
    """Compute weekly retention for user cohorts defined by the week of their first click."""
    active_weeks = (
        checks.filter(all_not_null("user_id", "ts"))
        .select("user_id", utc_week(F.col("ts")).alias("week"))
        .distinct()
    )
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohort_window = Window.partitionBy("cohort_week")
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", F.max("active_users").over(cohort_window))
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def flashcards(checks: DataFrame, results: DataFrame, k: int = 10) -> DataFrame:
    """Build cards for each user's most-checked words from the latest click and its sentence."""
    click = F.struct("ts", "id", "sentence_id", "surface", "reading", "conjugation")
    words = (
        checks.filter(all_not_null("user_id") & (F.col("lemma") != ""))
        .groupBy("user_id", "lemma")
        .agg(F.count("*").alias("checks"), F.max(click).alias("last"))
    )
    cards = top_k_per_group(words, ["user_id"], [F.desc("checks"), "lemma"], k)
    sentences = results.select("id", F.col("text").alias("example"))
    return cards.join(
        sentences, F.col("last.sentence_id") == F.col("id"), "left"
    ).select(
        "user_id",
        "rank",
        "lemma",
        "checks",
        "last.surface",
        "last.reading",
        "last.conjugation",
        F.col("last.ts").alias("last_ts"),
        "example",
    )


def build_cloze_cards(checks: DataFrame, results: DataFrame) -> DataFrame:
    """Build cloze cards from sentences in which a user checked exactly one distinct word.

    The user understood the rest, so the sentence tests only that word. The card with the fewest
    tokens is kept for each user and word.
    """
    single_word_checks = (
        checks.filter(all_not_null("user_id", "sentence_id") & (F.col("lemma") != ""))
        .groupBy("user_id", "sentence_id")
        .agg(F.min("lemma").alias("lemma"), F.max("lemma").alias("last_lemma"))
        .filter(F.col("lemma") == F.col("last_lemma"))
    )
    sentences = results.select("id", "tokens.lemma", "tokens.surface")

    def mask_target_word(lemma: Column, surface: Column) -> Column:
        return F.when(lemma == F.col("lemma"), CLOZE_GAP).otherwise(surface)

    card = F.struct(
        F.size("lemmas"),
        "sentence_id",
        F.array_join(F.zip_with("lemmas", "surfaces", mask_target_word), "").alias(
            "cloze"
        ),
        F.element_at("surfaces", F.col("place")).alias("answer"),
    )
    return (
        single_word_checks.join(
            sentences.toDF("sentence_id", "lemmas", "surfaces"), "sentence_id"
        )
        .withColumn("place", F.array_position("lemmas", F.col("lemma")).cast("int"))
        .filter(F.col("place") > 0)
        .groupBy("user_id", "lemma")
        .agg(F.min(card).alias("card"))
        .select("user_id", "lemma", "card.sentence_id", "card.cloze", "card.answer")
    )


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal so that multiplying two counts cannot overflow."""
    return count.cast("decimal(18, 0)")


def _fraction_digits(numerator: Column, denominator: Column) -> list[Column]:
    """Return a ratio's first 36 decimal places, enough to distinguish any two ratios of counts."""
    scaled = _to_decimal(numerator) * F.lit(10**18)
    remainder = _to_decimal(scaled % denominator) * F.lit(10**18)
    return [
        F.call_function("div", dividend, denominator)
        for dividend in (scaled, remainder)
    ]
