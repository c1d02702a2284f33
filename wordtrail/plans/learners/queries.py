"""Per-learner queries on difficult words and grammar, study sessions and vocabulary recall."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wordtrail.functions.times import Period
from wordtrail.jobs import publishing
from wordtrail.models import relookup, segments
from wordtrail.operators import learners, memory, sessions, similarity
from wordtrail.plans.defaults import REPORT_PERIOD, TRAINING_CUTOFF
from wordtrail.session import scratch_path
from wordtrail.sources.data_folder import read_table
from wordtrail.sources.snapshots import Snapshots


def learner_stats(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Return the top 10 checked words and top 10 conjugations per user, or for ``user_id`` only."""
    checks = read_table(spark, data_dir, "word_checks")
    return learners.learner_stats(
        checks if user_id is None else checks[checks.user_id == user_id]
    )


def learner_weak_grammar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conjugations that each user clicks disproportionately often."""
    return learners.weak_grammar(read_table(spark, data_dir, "word_checks"))


def learner_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new users, based on click activity."""
    return learners.weekly_retention(read_table(spark, data_dir, "word_checks"))


def learner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into four segments by the POS tags of the words they click."""
    return segments.segment_learners(read_table(spark, data_dir, "word_checks"))


def approx_similar_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors per learner by overlap in clicked words."""
    return similarity.similar_learners(read_table(spark, data_dir, "word_checks"))


def study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's checks and report the words new to that user in each session."""
    return sessions.study_sessions(read_table(spark, data_dir, "word_checks"))


def forgotten_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that each user looked up again on a later day."""
    return memory.forgotten_words(read_table(spark, data_dir, "word_checks"))


def forgetting_curve(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute the fraction of words not yet looked up again, by number of days elapsed."""
    return memory.forgetting_curve(read_table(spark, data_dir, "word_checks"), period)


def relookup_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Fit and save a model of repeat lookups within 30 days, then score each user-word pair."""
    checks = read_table(spark, data_dir, "word_checks")
    model = relookup.fit_relookup(checks, cutoff)
    Snapshots(spark, scratch_path(spark, "relookup-model")).publish(model.save)
    return relookup.predict_relookup(model, checks, cutoff)


def flashcard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's 10 most-checked words as CSV flashcards and return the cards."""
    checks = read_table(spark, data_dir, "word_checks")
    results = read_table(spark, data_dir, "sentence_results")
    target = Snapshots(spark, scratch_path(spark, "flashcards"))
    return publishing.export_flashcards(checks, results, target)


def cloze_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cloze cards from the sentences in which a user clicked exactly one word."""
    checks = read_table(spark, data_dir, "word_checks")
    return learners.build_cloze_cards(
        checks, read_table(spark, data_dir, "sentence_results")
    )
