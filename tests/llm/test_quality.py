import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)
from tests.support import get_physical_plan, collect_dicts, collect_sorted_tuples
from wordtrail.llm.decision_list import Condition, Rule, learn_rules
from wordtrail.llm.quality import (
    REPORTED_COUNTS,
    apply_quality_rules,
    learn_quality_rules,
)
from wordtrail.llm.queries import quality_rules

LABEL_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = "doc_id", *REPORTED_COUNTS, "base_failed"


def compute_expected_base_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(start, start + 5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "#<", "🐈", " ", " ", " ", "\n", "\r\n", "a b c d e "]
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 9), generate_text(rng, 10)]
    texts += [f"1 2 3 4 5 {generate_text(rng, size)} 1 2 3 4 5" for size in (39, 40)]
    texts += [f"{generate_text(rng, 60_000)}\n" * 3, "la " * 100_000]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(400)]
    result = apply_quality_rules(
        make_documents_df(spark, enumerate(texts)), rules=[]
    ).toArrow()
    assert collect_sorted_tuples(result, *BASE_COLUMNS) == [
        (i, *compute_expected_base_counts(text)) for i, text in enumerate(texts)
    ]
    assert all(
        failed != kept
        for failed, kept in collect_sorted_tuples(result, "base_failed", "kept")
    )


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(1)
    features = {name: rng.random(6000) for name in ("a", "b", "c", "unrelated")}
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.5) | (features["c"] > 0.9)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    rules = learn_rules(
        {name: values[:4000] for name, values in features.items()}, noisy_labels[:4000]
    )
    predicted = np.any([rule.holds(features) for rule in rules], axis=0)
    assert len(rules) <= 4 and (predicted == true_labels)[4000:].mean() > 0.98


def test_constant_features_or_single_class_labels_yield_no_rules():
    assert learn_rules({"a": np.ones(50)}, np.arange(50) % 2 == 0) == []
    assert learn_rules({"a": np.arange(50.0)}, np.ones(50, bool)) == []
    assert learn_rules({"a": np.arange(50.0)}, np.zeros(50, bool)) == []


def test_reports_first_matching_rule(spark):
    is_mostly_digits = Condition("digit_share", True, 0.5)
    is_long = Condition("words", True, 11)
    texts = [
        " ".join(map(str, range(12))),
        " ".join("abcdefghijkl"),
        " ".join("abcdefghij"),
        "1",
    ]
    rules = [Rule((is_mostly_digits, is_long)), Rule((is_long,))]
    result = apply_quality_rules(make_documents_df(spark, enumerate(texts)), rules)
    assert collect_sorted_tuples(result, "doc_id", "kept", "rule") == [
        (0, False, "digit_share > 0.5 and words > 11"),
        (1, False, "words > 11"),
        (2, True, None),
        (3, False, None),
    ]


def test_handles_edge_case_labels_duplicate_rows_and_conflicting_columns(spark):
    rng = random.Random(2)
    rows = [
        (i, generate_text(rng, 50) if i % 3 else generate_text(rng, 50).upper())
        for i in range(90)
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, [*rows, *rows[:9], (None, None)]),
        "kept",
        "poor",
        "rule",
    )
    labels = [(i, int(i % 3 > 0)) for i in range(60)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    rules = learn_quality_rules(
        docs, table(spark, LABEL_SCHEMA, labels), max_examples=40
    )
    result_rows = collect_dicts(apply_quality_rules(docs, rules))
    assert_extra_columns_preserved(result_rows)
    assert len(result_rows) == 100
    assert all(row["kept"] == bool((row["doc_id"] or 0) % 3) for row in result_rows)


def test_rule_learned_from_short_repetitive_texts_keeps_long_clean_text(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(30):
        texts += [
            " ".join(f"{word} {word}" for word in words(generate_text(rng, 15))),
            generate_text(rng, 30),
        ]
    docs = make_documents_df(spark, enumerate([*texts, generate_text(rng, 30_000)]))
    rules = learn_quality_rules(
        docs, table(spark, LABEL_SCHEMA, [(i, i % 2) for i in range(60)])
    )
    kept_flags = [
        kept
        for _, kept in collect_sorted_tuples(
            apply_quality_rules(docs, rules), "doc_id", "kept"
        )
    ]
    assert kept_flags == [False, True] * 30 + [True]


def test_handles_empty_input(spark):
    assert (
        learn_quality_rules(
            make_documents_df(spark, []), table(spark, LABEL_SCHEMA, [])
        )
        == []
    )
    assert apply_quality_rules(make_documents_df(spark, []), []).count() == 0


def test_learned_rules_generalize_to_holdout_set(spark, medium_data):
    docs = spark.read.parquet(f"{medium_data}/documents.parquet")
    labels = spark.read.parquet(f"{medium_data}/labels.parquet")
    result = apply_quality_rules(
        docs, learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    )
    holdout = result.filter("not base_failed").join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(collect_sorted_tuples(holdout, "quality", "kept"))
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]


def test_query_matches_brute_force_without_python_udfs_or_shuffle(spark, medium_data):
    docs = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    result = quality_rules(spark, medium_data)
    assert collect_sorted_tuples(result, *BASE_COLUMNS) == sorted(
        (d["doc_id"], *compute_expected_base_counts(d["text"])) for d in docs
    )
    assert "Python" not in get_physical_plan(
        result
    ) and "Exchange" not in get_physical_plan(result)
