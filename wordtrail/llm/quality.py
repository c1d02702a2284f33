"""Quality filtering with two base rules and a learned decision list, using only Spark expressions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtrail.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    null_to_empty,
    make_unique_column_name,
    split_words,
)
from wordtrail.llm.decision_list import Rule, build_first_match_expr, learn_rules

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> list[Rule]:
    """Learn rules to reject documents that pass the base rules but have a ``quality`` label of 0.

    Rules are fitted on a seeded sample of at most ``max_examples`` labeled documents. Labels with
    a null ID or quality are ignored, and conflicting labels resolve to the minimum. No rules are
    returned unless both classes have examples.
    """
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    doc_labels = labels.select("doc_id", "quality").dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("poor"))
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = matched_labels.orderBy(sample_hash, "doc_id").limit(max_examples)

    counts = F.col("counts")
    features = _features(counts)
    sample_counts = _with_counts(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    )
    examples = sample_counts.filter(~_fails_base_rules(counts)).select(
        sample_hash.alias("draw"),
        "poor",
        *(value.alias(name) for name, value in features.items()),
    )
    rows = examples.distinct().orderBy(*examples.columns).limit(max_examples).collect()
    columns = {name: np.array([row[name] for row in rows], float) for name in features}
    return learn_rules(columns, np.array([row.poor for row in rows], bool))


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add text counts, ``base_failed``, the rejecting ``rule`` (if any), and ``kept``.

    The counts are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, the lines that contain a word and duplicate an earlier line; and
    ``n_repeat_words``, the words covered by repeated 5-grams. A text fails the base rules if it has
    fewer than ten words (including null or empty text) or over 20% of its words in repeats. Only
    ``text`` is read, without truncation, so duplicate rows get identical results. Existing columns
    with the same names are overwritten, and empty input returns no rows. No shuffle is required.
    """
    temp_col = make_unique_column_name(docs, "counts")
    counts = F.col(temp_col)
    base_failed = _fails_base_rules(counts)
    rule = F.when(~base_failed, build_first_match_expr(rules, _features(counts)))
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & rule.isNull(),
        "rule": rule,
    }
    count_cols = {field: counts[field] for field in REPORTED_COUNTS}
    return (
        _with_counts(docs, temp_col)
        .withColumns(count_cols | result_cols)
        .drop(temp_col)
    )


def _with_counts(docs: DataFrame, output_col: str = "counts") -> DataFrame:
    text = null_to_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": evaluate_once(_word_ngrams(words), _count_repeated_words),
        }
        return F.struct(
            *(value.cast("long").alias(field) for field, value in counts.items())
        )

    # Unlike a plain projection, an exploded column is not recomputed by each filter that uses it.
    counts_array = F.zip_with(
        F.array(split_words(text)), F.array(lines), compute_counts
    )
    return docs.withColumn(output_col, F.explode_outer(counts_array))


def _word_ngrams(words: Column) -> Column:
    placeholders = F.array_repeat(F.lit(0), F.size(words) - REPEAT_WINDOW + 1)
    return F.transform(
        placeholders,
        lambda _, i: F.concat_ws(" ", F.slice(words, i + 1, REPEAT_WINDOW)),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent, avoiding quadratic cost."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)["window"]
            next_ngram = F.get(sorted_ngrams, i + 1)["window"]
            return (prev_ngram == ngram["window"]) | (next_ngram == ngram["window"])

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, n: acc + n
        )

    indexed_ngrams = F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
    )
    num_repeated = evaluate_once(
        evaluate_once(F.sort_array(indexed_ngrams), find_duplicate_starts),
        count_covered_words,
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        num_repeated
    )


def _fails_base_rules(counts: Column) -> Column:
    num_words = counts["n_words"]
    return (num_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * num_words
    )


def _features(counts: Column) -> dict[str, Column]:
    """Return the features that rules can threshold on. The ratios do not drift with text length."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "words": counts["n_words"],
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "stutter_share": ratio("n_stutters", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
    }
