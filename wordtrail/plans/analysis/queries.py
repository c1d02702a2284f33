"""Queries that transform text into morphemes, phrase tokens and glossary entries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtrail import schemas
from wordtrail.jobs import maintenance
from wordtrail.kernels.taggers import Tagger
from wordtrail.operators import analysis, dictionary, lookups, morphemes
from wordtrail.operators.records import decode_log
from wordtrail.operators.tokenizers import ExternalTokenizer, RecordedTokenizer
from wordtrail.plans.inputs import (
    replay_to_landing_feed,
    build_longest_match_tokenizer,
    build_lowest_cost_tokenizer,
    stored_log,
)
from wordtrail.session import scratch_path, repartition_small_input
from wordtrail.sources.data_folder import read_table
from wordtrail.sources.keyed import result_table
from wordtrail.sources.logs import FileLog
from wordtrail.sources.snapshots import Snapshots
from wordtrail.streaming import Run
from wordtrail.streaming.sentences import start_analysis, start_sentence_flow


def analysis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming analysis on the sentence log and return the published results."""
    work_dir = scratch_path(spark, "analysis")
    sentence_log = stored_log(spark, data_dir, "sentence_log")
    result_log = FileLog(spark, f"{work_dir}/result_log")
    tokenizer = build_longest_match_tokenizer(spark, data_dir)
    start_analysis(
        sentence_log, result_log, tokenizer, Run(f"{work_dir}/progress")
    ).awaitTermination()
    fields = analysis.ANALYSIS_FIELDS
    return decode_log(result_log.read(), schemas.RESULT, *fields).select(
        "log_offset", *fields
    )


def feed_to_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed through intake and analysis into a single result table."""
    work_dir = scratch_path(spark, "sentence-flow")
    results = result_table(spark, f"{work_dir}/sentence_results")
    feed = replay_to_landing_feed(spark, data_dir)
    tokenizer = build_longest_match_tokenizer(spark, data_dir)
    start_sentence_flow(
        feed, results, tokenizer, Run(f"{work_dir}/progress")
    ).awaitTermination()
    return results.read()


def analyze_with_outside_tagger(
    spark: SparkSession, data_dir: str, load_tagger: Callable[[], Tagger] | None = None
) -> DataFrame:
    """Analyze the sentence log with an external tagger. Texts that fail tagging get no tokens.

    Pass ``load_tagger``, such as ``kernels.taggers.load_mecab``, to run a tagger on the executors.
    By default, recorded replies are read from the data directory's ``tagger_replies`` table.
    """
    if load_tagger:
        tokenizer = ExternalTokenizer(spark, load_tagger)
    else:
        tokenizer = RecordedTokenizer(read_table(spark, data_dir, "tagger_replies"))
    return analysis.analyze(_read_logged_sentences(spark, data_dir), tokenizer).select(
        "log_offset", *analysis.ANALYSIS_FIELDS
    )


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the sentence log by longest dictionary match, returning one row per morpheme."""
    tokenized = build_longest_match_tokenizer(spark, data_dir).tokenize(
        _read_logged_sentences(spark, data_dir)
    )
    exploded = analysis.explode_morphemes(tokenized, "log_offset")
    return exploded.select(
        "log_offset", "morph_index", "surface", "entry_id", *schemas.FEATURES
    )


def tokenize_best_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the sentence log by lowest total path cost, returning one row per morpheme."""
    tokenized = build_lowest_cost_tokenizer(spark, data_dir).tokenize(
        _read_logged_sentences(spark, data_dir)
    )
    cost = analysis.path_cost(F.col("morphemes")).alias("path_cost")
    exploded = analysis.explode_morphemes(tokenized, "log_offset", cost)
    return exploded.select(
        "log_offset", "morph_index", "surface", "entry_id", "pos1", "path_cost"
    )


def clean_morphemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing features in externally tagged morphemes and map POS tags to English names."""
    return morphemes.clean_morphemes(read_table(spark, data_dir, "tagged_morphemes"))


def merge_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge verbs and adjectives with their endings in externally tagged morphemes."""
    return morphemes.merge_phrases(read_table(spark, data_dir, "tagged_morphemes"))


def token_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a glossary entry for each visible token in the stored sentences."""
    return lookups.token_glossary(read_table(spark, data_dir, "sentence_results"))


def reanalyze_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reanalyze the stored sentences and report those whose words changed."""
    results = repartition_small_input(read_table(spark, data_dir, "sentence_results"))
    target = Snapshots(spark, scratch_path(spark, "reanalyzed-results"))
    return maintenance.reanalyze_results(
        results, build_longest_match_tokenizer(spark, data_dir), target
    )


def backfill_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the denormalized word features of stored checks and report each check's outcome."""
    checks = read_table(spark, data_dir, "word_checks")
    results = repartition_small_input(read_table(spark, data_dir, "sentence_results"))
    target = Snapshots(spark, scratch_path(spark, "backfilled-checks"))
    return maintenance.backfill_checks(
        checks, results, build_longest_match_tokenizer(spark, data_dir), target
    )


def dictionary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tagged words missing from the lexicon, with their check counts."""
    table_names = ("tagged_morphemes", "lexicon", "word_checks")
    return dictionary.find_dictionary_gaps(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def propose_lexicon_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidate entries for tagged words missing from the lexicon."""
    tagged_morphemes = read_table(spark, data_dir, "tagged_morphemes")
    return dictionary.propose_entries(
        tagged_morphemes, read_table(spark, data_dir, "lexicon")
    )


def learn_link_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transition costs between POS tags from tagged text."""
    return dictionary.learn_link_costs(read_table(spark, data_dir, "tagged_morphemes"))


def tagger_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the dictionary tokenizer and the external tagger per POS tag."""
    tagged_morphemes = read_table(spark, data_dir, "tagged_morphemes")
    return morphemes.tagger_agreement(
        tagged_morphemes, read_table(spark, data_dir, "lexicon")
    )


def _read_logged_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.parse_sentences(
        repartition_small_input(read_table(spark, data_dir, "sentence_log"))
    )
