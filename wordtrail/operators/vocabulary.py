"""Reading frequency and lookup metrics by word, grammar point, sentence and site."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtrail.functions.grammar import (
    conjugation_meanings,
    is_head,
    extract_word_lemmas,
    get_lemmas_by_position,
)
from wordtrail.functions.text import KANJI, null_to_empty, url_host
from wordtrail.functions.times import utc_week
from wordtrail.operators.intake import REJECTED
from wordtrail.operators.ranking import count_by, top_k_per_group
from wordtrail.operators.records import all_not_null
from wordtrail.operators.sequences import (
    with_row_index,
    sum_of,
    with_preceding_aggregates,
)
from wordtrail.session import materialize


def sentence_words(results: DataFrame) -> DataFrame:
    """Return each ``sentence_id`` with an array of its distinct ``words``."""
    words = F.array_distinct(extract_word_lemmas(F.col("tokens")))
    return results.select(F.col("id").alias("sentence_id"), words.alias("words"))


def lemma_frequency(results: DataFrame) -> DataFrame:
    """Rank lemmas by frequency and compute their cumulative coverage of all word occurrences."""
    # Sorting makes duplicate lemmas adjacent, so counting sentences needs no extra shuffle.
    is_duplicate = F.col("lemma").eqNullSafe(F.get("lemmas", F.col("place") - 1))
    occurrences = F.col("occurrences")
    counts = (
        results.select(
            F.sort_array(extract_word_lemmas(F.col("tokens"))).alias("lemmas")
        )
        .select("lemmas", F.posexplode_outer("lemmas").alias("place", "lemma"))
        .filter(all_not_null("lemma"))
        .groupBy("lemma")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(~is_duplicate).alias("sentences"),
        )
    )
    ranked = with_row_index(counts, [occurrences.desc(), "lemma"], "place")
    rank_bucket = F.shiftright("place", 12)
    total_occurrences = ranked.agg(F.sum(occurrences)).scalar()
    return with_preceding_aggregates(
        ranked, [], ["place"], [rank_bucket], covered=sum_of(occurrences)
    ).select(
        *counts.columns,
        (F.col("place") + 1).alias("rank"),
        ((F.col("covered") + occurrences) / total_occurrences).alias("coverage"),
    )


def word_lookup_rate(results: DataFrame, checks: DataFrame) -> DataFrame:
    """Compute, per lemma, the fraction of sentences containing it in which any user clicked it."""
    sentences = sentence_words(results)
    # Join without exploding, to shuffle one row per sentence instead of one per word.
    clicked_words = (
        checks.select("sentence_id", "lemma")
        .distinct()
        .join(sentences, "sentence_id")
        .filter(F.array_contains("words", F.col("lemma")))
    )
    return (
        _explode_words(sentences)
        .select("lemma", F.lit(False).alias("clicked"))
        .union(clicked_words.select("lemma", F.lit(True)))
        .groupBy("lemma")
        .agg(
            F.count_if(~F.col("clicked")).alias("sentences"),
            F.count_if("clicked").alias("checked_sentences"),
        )
        .withColumn("lookup_rate", F.col("checked_sentences") / F.col("sentences"))
    )


def kanji_lookup_rate(results: DataFrame, checks: DataFrame) -> DataFrame:
    """Compute the lookup rate per kanji, aggregated over the lemmas that contain it."""
    kanji = F.array_distinct(F.regexp_extract_all("lemma", F.lit(KANJI), 0))
    return (
        word_lookup_rate(results, checks)
        .select("*", F.explode(kanji).alias("kanji"))
        .groupBy("kanji")
        .agg(
            F.count("*").alias("words"),
            F.min(F.struct(-F.col("sentences"), "lemma"))["lemma"].alias(
                "commonest_lemma"
            ),
            F.sum("sentences").alias("sightings"),
            F.sum("checked_sentences").alias("lookups"),
        )
        .withColumn("lookup_rate", F.col("lookups") / F.col("sightings"))
    )


def collocations(results: DataFrame, k: int = 5, min_occurrences: int = 2) -> DataFrame:
    """Return the top ``k`` next words for each lemma, ranked by Dice coefficient.

    ``dice`` normalizes a bigram's count by how often its first word starts a bigram and its second
    word ends one, so that particles do not rank highly just because they follow many words.
    """
    words = get_lemmas_by_position(F.col("tokens"))
    bigrams = (
        results.select(words.alias("words"))
        .select("words", F.posexplode_outer("words").alias("place", "lemma"))
        .select("lemma", F.get("words", F.col("place") + 1).alias("next_lemma"))
    )
    bigram_counts = materialize(
        count_by(bigrams, "lemma", "next_lemma", name="occurrences")
    )
    lemma_totals, next_lemma_totals = (
        materialize(
            bigram_counts.groupBy(key).agg(F.sum("occurrences").alias(f"{key}_total"))
        )
        for key in ("lemma", "next_lemma")
    )
    dice = 2 * F.col("occurrences") / (F.col("lemma_total") + F.col("next_lemma_total"))
    scored_bigrams = (
        bigram_counts.filter(F.col("occurrences") >= min_occurrences)
        .join(lemma_totals, "lemma")
        .join(next_lemma_totals, "next_lemma")
        .select(*bigram_counts.columns, dice.alias("dice"))
    )
    return top_k_per_group(scored_bigrams, ["lemma"], [F.desc("dice"), "next_lemma"], k)


def sentence_difficulty(results: DataFrame, checks: DataFrame) -> DataFrame:
    """Score each sentence's difficulty from the lookup rates of its distinct words."""
    rates = materialize(
        word_lookup_rate(results, checks).select("lemma", "lookup_rate")
    )
    rate = F.col("lookup_rate")
    return (
        _explode_words(sentence_words(results))
        .join(rates, "lemma")
        .groupBy("sentence_id")
        .agg(
            F.count("*").cast("int").alias("words"),
            F.sum(rate).alias("expected_lookups"),
            F.avg(rate).alias("difficulty"),
            F.min(F.struct(-rate, "lemma"))["lemma"].alias("hardest_lemma"),
        )
    )


def ending_struggle(results: DataFrame, checks: DataFrame) -> DataFrame:
    """Compute the number of checks per token read for each individual grammar point."""
    meaning = F.explode(conjugation_meanings(F.col("conjugation"))).alias("meaning")
    conjugations = results.select(F.explode("tokens.conjugation").alias("conjugation"))
    token_counts = (
        count_by(conjugations, "conjugation", name="tokens")
        .select(meaning, "tokens")
        .groupBy("meaning")
        .agg(F.sum("tokens").alias("tokens"))
    )
    check_counts = (
        checks.filter(F.col("conjugation") != "")
        .select(meaning, "user_id")
        .groupBy("meaning")
        .agg(F.count("*").alias("checks"), F.count_distinct("user_id").alias("users"))
    )
    joined_counts = token_counts.join(check_counts, "meaning", "full").fillna(0)
    return joined_counts.withColumn(
        "checks_per_token", F.try_divide("checks", "tokens")
    )


def inflection_table(results: DataFrame, checks: DataFrame) -> DataFrame:
    """Return each observed verb and adjective form with its most common reading and check count."""
    fields = ("pos", "lemma", "surface", "reading", "conjugation")
    tokens = (
        results.select(*(F.col("tokens")[name].alias(name) for name in fields))
        .select(F.inline(F.arrays_zip(*fields)))
        .filter(is_head(F.col("pos")))
        .withColumns(
            {name: null_to_empty(F.col(name)) for name in ("reading", "conjugation")}
        )
    )
    surface_forms = (
        count_by(tokens, "lemma", "surface", "reading", "conjugation", name="seen")
        .groupBy("lemma", "surface")
        .agg(
            F.min(F.struct(-F.col("seen"), "reading", "conjugation")).alias("usual"),
            F.sum("seen").alias("occurrences"),
        )
    )
    lemma_total = F.sum("occurrences").over(Window.partitionBy("lemma"))
    return surface_forms.join(
        count_by(checks, "lemma", "surface"), ["lemma", "surface"], "left"
    ).select(
        "lemma",
        "surface",
        "usual.reading",
        "usual.conjugation",
        "occurrences",
        (F.col("occurrences") / lemma_total).alias("share"),
        F.coalesce("checks", F.lit(0)).alias("checks"),
    )


def example_sentences(
    results: DataFrame, checks: DataFrame, k: int = 3, min_tokens: int = 5
) -> DataFrame:
    """Return the ``k`` shortest distinct sentences for each lemma that any user has clicked.

    Only sentences with one of a lemma's ``k`` smallest lengths can qualify. Candidates are pruned
    by length before the text is joined back, to avoid copying a long text once per word.
    """
    sentences = results.filter(
        all_not_null("text") & (F.size("tokens.lemma") >= min_tokens)
    )
    sentence_lemmas = sentences.select(
        "id", F.length("text").alias("length"), F.col("tokens.lemma").alias("lemmas")
    ).select("id", "length", F.explode(F.array_distinct("lemmas")).alias("lemma"))
    clicked_lemmas = checks.filter(F.col("lemma") != "").select("lemma").distinct()
    shortest_lengths = materialize(
        top_k_per_group(
            sentence_lemmas.select("lemma", "length").distinct(),
            ["lemma"],
            ["length"],
            k,
        )
        .join(clicked_lemmas, "lemma")
        .select("lemma", "length")
    )
    candidates = (
        sentence_lemmas.join(shortest_lengths, ["lemma", "length"])
        .join(results.select("id", "text"), "id")
        .groupBy("lemma", "length", "text")
        .agg(F.min("id").alias("sentence_id"))
    )
    shortest_sentences = top_k_per_group(candidates, ["lemma"], ["length", "text"], k)
    return shortest_sentences.select("lemma", "rank", "sentence_id", "text")


def trending_words(checks: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top ``k`` lemmas by week-over-week increase in checks."""
    weekly_counts = count_by(
        checks.withColumn("week", utc_week(F.col("ts"))), "week", "lemma"
    )
    previous_week_window = (
        Window.partitionBy("lemma").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    )
    previous_checks = F.coalesce(F.sum("checks").over(previous_week_window), F.lit(0))
    increase = F.col("checks") - F.col("previous_checks")
    trending = weekly_counts.withColumn("previous_checks", previous_checks).filter(
        increase > 0
    )
    return top_k_per_group(trending, ["week"], [increase.desc(), "lemma"], k)


def site_report(results: DataFrame, checks: DataFrame) -> DataFrame:
    """Report total and rejected sentences, checks, users with checks and the top lemma per host."""
    sentences = results.select(
        F.col("id").alias("sentence_id"), url_host(F.col("url")).alias("host"), "status"
    )
    sentence_stats = sentences.groupBy("host").agg(
        F.count("*").alias("sentences"),
        F.count_if(F.col("status") == REJECTED).alias("rejected"),
    )
    is_user_row = F.col("field") == "user_id"
    is_lemma_row = F.col("field") == "lemma"
    top_lemma = F.min(
        F.when(is_lemma_row & all_not_null("value"), F.struct(-F.col("count"), "value"))
    )
    check_stats = (
        checks.join(sentences, "sentence_id")
        .unpivot("host", ["user_id", "lemma"], "field", "value")
        .groupBy("host", "field", "value")
        .count()
        .groupBy("host")
        .agg(
            F.sum(F.when(is_user_row, F.col("count"))).alias("checks"),
            F.count_if(is_user_row & all_not_null("value")).alias("users"),
            top_lemma["value"].alias("top_lemma"),
        )
    )
    return sentence_stats.join(check_stats, "host", "left").fillna(
        0, ["checks", "users"]
    )


def _explode_words(sentences: DataFrame) -> DataFrame:
    # Use explode_outer: explode adds a size filter that would evaluate each word array twice.
    words = sentences.select("sentence_id", F.explode_outer("words").alias("lemma"))
    return words.filter(all_not_null("lemma"))
