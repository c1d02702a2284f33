import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_dicts, collect_sorted_tuples
from wordtrail.llm.language import (
    identify_language,
    filter_by_language_confidence,
    train_language_model,
)
from wordtrail.llm.queries import language_id

SYLLABLES = {"aa": "ta re mi so lu", "bb": "ön kä sch ti re", "cc": "ção lu nh mi é"}


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (1, generate_text(rng, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(9)
    ]
    return [
        *rows,
        rows[0],
        (None, "zz", "aa"),
        (2, "qq", None),
        (3, None, "dd"),
        (4, "", "ee"),
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_language_model(
        add_conflicting_columns(make_documents_df(spark, examples), "gram")
    )


def compute_expected_code_length(
    text: str, training_texts: list[str], order: int
) -> float:
    """Compute the code length in bits, byte by byte, using PPM method C with exclusions."""
    context_counts = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for i, byte in enumerate(data):
            for length in range(min(i, order) + 1):
                context_counts[data[i - length : i]][byte] += 1
    data, bits = text.encode(), 0.0
    for i, byte in enumerate(data):
        excluded = set()
        for length in range(min(i, order), -1, -1):
            counts = context_counts[data[i - length : i]]
            total_weight = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            if byte in counts:
                bits += math.log2(total_weight / counts[byte])
                break
            if counts:
                bits += math.log2(total_weight / len(counts))
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_implementation(spark, examples, order):
    rng = random.Random(order)
    texts = [text for text in EDGE_CASE_TEXTS if text and text.strip()]
    texts += [
        generate_text(rng, num_words, syllables)
        for syllables in SYLLABLES.values()
        for num_words in (1, 1, 2, 30)
    ]
    model = train_language_model(make_documents_df(spark, examples), order)
    assert list(model.trees) == list(SYLLABLES)

    training_texts = {
        lang: [text for _, text, label in examples if label == lang]
        for lang in SYLLABLES
    }
    for row in collect_dicts(
        identify_language(make_documents_df(spark, enumerate(texts)), model)
    ):
        bits = {
            lang: compute_expected_code_length(row["text"], training_texts[lang], order)
            for lang in SYLLABLES
        }
        min_bits = min(bits.values())
        assert bits[row["lang_pred"]] == pytest.approx(min_bits)
        assert row["bits_per_byte"] == pytest.approx(
            min_bits / len(row["text"].encode())
        )
        assert row["score"] == pytest.approx(
            1 / sum(2 ** (min_bits - n) for n in bits.values())
        )


def test_pruned_tree_respects_node_limit_and_probabilities_sum_to_one(spark, examples):
    model = train_language_model(make_documents_df(spark, examples), max_nodes=3 * 300)
    for tree in model.trees.values():
        assert len(tree.symbols.keys) <= 300
        for context in (b"", b"t", b"ta ", b"rem", b"xyz"):
            ngrams = int.from_bytes(b"\x01" + context) * 256 + np.arange(256)
            assert (
                2 ** -tree.code_lengths(ngrams, model.order)
            ).sum() == pytest.approx(1)


def test_texts_without_letters_are_undetermined(spark, model):
    docs = make_documents_df(
        spark, [(None, text) for text in (None, "", " \n", "12 + 3!", "🐈", "🐈")]
    )
    predictions = collect_sorted_tuples(
        identify_language(docs, model), "lang_pred", "score", "bits_per_byte"
    )
    assert predictions == [("und", 0.0, None)] * 6


def test_language_ties_are_broken_alphabetically(spark):
    docs = make_documents_df(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    predictions_df = identify_language(docs, train_language_model(docs))
    assert (
        collect_sorted_tuples(predictions_df, "lang_pred", "score") == [("yy", 0.5)] * 2
    )


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 100_000, SYLLABLES['aa'])} {generate_text(rng, 400_000, SYLLABLES['bb'])}"
    predictions = collect_dicts(
        identify_language(
            add_conflicting_columns(make_documents_df(spark, [(1, text)]), "score"),
            model,
        )
    )
    assert_extra_columns_preserved(predictions)
    assert (predictions[0]["lang_pred"], predictions[0]["score"]) == ("bb", 1.0)


def test_filtering_drops_unknown_scripts_and_scores_each_text_once(spark, model):
    docs = make_documents_df(
        spark, enumerate(["tare misolu", "猫が好きです", "1234", None])
    )
    filtered_df = filter_by_language_confidence(docs, model)
    assert get_physical_plan(filtered_df).count("code_lengths(") == 1
    assert filtered_df.dtypes == docs.dtypes and collect_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(0,)]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    docs = make_documents_df(spark, [(1, "tare"), (2, "12")])
    model = train_language_model(docs.limit(0))
    assert (
        collect_sorted_tuples(identify_language(docs, model), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_sorted_tuples(
        filter_by_language_confidence(docs, model), "doc_id"
    ) == [(1,)]
    assert identify_language(docs.limit(0), model).count() == 0


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    docs = pq.read_table(f"{medium_data}/documents.parquet").to_pydict()
    labels = dict(zip(docs["doc_id"], docs["lang"]))
    rows = collect_dicts(language_id(spark, medium_data))
    assert len(rows) == len(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert (
        np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]])
        > 0.98
    )
