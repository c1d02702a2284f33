"""Frequency and difficulty queries for words, inflected forms, sentences and sites."""

from pyspark.sql import DataFrame, SparkSession

from wordtrail.models import difficulty
from wordtrail.operators import similarity, vocabulary
from wordtrail.sources.data_folder import read_table


def lemma_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lemma frequencies and their coverage of the text read."""
    return vocabulary.lemma_frequency(read_table(spark, data_dir, "sentence_results"))


def word_lookup_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word, compute the fraction of its sentences in which it was clicked."""
    return vocabulary.word_lookup_rate(*_read_results_and_checks(spark, data_dir))


def kanji_lookup_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each kanji, compute the lookup rate of the words that contain it."""
    return vocabulary.kanji_lookup_rate(*_read_results_and_checks(spark, data_dir))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five words that most typically follow each word."""
    return vocabulary.collocations(read_table(spark, data_dir, "sentence_results"))


def ending_struggle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grammar point's lookup rate: clicks relative to times read."""
    return vocabulary.ending_struggle(*_read_results_and_checks(spark, data_dir))


def inflection_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inflected forms that learners encountered for each verb and adjective."""
    return vocabulary.inflection_table(*_read_results_and_checks(spark, data_dir))


def sentence_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each analysed sentence by how often its words are clicked."""
    return vocabulary.sentence_difficulty(*_read_results_and_checks(spark, data_dir))


def example_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three short example sentences for each clicked word."""
    return vocabulary.example_sentences(*_read_results_and_checks(spark, data_dir))


def site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sentences read, rejections and clicks per website."""
    return vocabulary.site_report(*_read_results_and_checks(spark, data_dir))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words with the largest increase in checks for each week."""
    return vocabulary.trending_words(read_table(spark, data_dir, "word_checks"))


def words_checked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's ten most similar words, by overlap in the learners who clicked them."""
    return similarity.words_checked_together(read_table(spark, data_dir, "word_checks"))


def word_difficulty_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate each word's difficulty and each user's ability."""
    results_df, checks_df = _read_results_and_checks(spark, data_dir)
    return difficulty.fit_difficulty(difficulty.count_trials(checks_df, results_df))


def _read_results_and_checks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    results_df = read_table(spark, data_dir, "sentence_results")
    return results_df, read_table(spark, data_dir, "word_checks")
