import random
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import get_physical_plan, collect_dicts, collect_sorted_tuples
from wordtrail.llm.queries import substring_dedup
from wordtrail.llm.substrings import (
    remove_repeated_spans,
    find_repeated_spans,
    deduplicate_substrings,
)


def compute_expected_kept_words(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen_ngrams, kept_words_by_id = set(), {}
    for doc_id in sorted(texts):
        tokens, removed_positions = words(texts[doc_id]), set()
        for start in range(len(tokens) - window + 1):
            ngram = tuple(tokens[start : start + window])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        kept_words_by_id[doc_id] = [
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        ]
    return kept_words_by_id


@pytest.mark.parametrize(
    "window, block_bytes", [(1, 2**20), (3, 500), (20, 4000), (20, 2**23)]
)
def test_matches_brute_force_across_block_sizes(
    spark, long_routes, window, block_bytes
):
    rng = random.Random(window)
    passages = [generate_text(rng, size) for size in (19, 20, 21, 60)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "la " * 300, "tick tock " * 100]
    texts += [
        "\n".join(rng.choices([*passages, generate_text(rng, 7)], k=4))
        for _ in range(80)
    ]
    texts_by_id = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))

    cleaned = collect_dicts(
        remove_repeated_spans(
            make_documents_df(spark, texts_by_id.items()), window, block_bytes
        )
    )
    expected = compute_expected_kept_words(texts_by_id, window)
    assert {row["doc_id"]: words(row["text"]) for row in cleaned} == expected
    for row in cleaned:
        assert row["n_words"] == len(words(texts_by_id[row["doc_id"]]))
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row["spans"]
        )
        assert row["n_words"] - row["n_removed"] == len(expected[row["doc_id"]])


def test_merges_overlapping_and_adjacent_windows_into_one_span(spark):
    docs = make_documents_df(spark, [(1, "a b c"), (2, "d e"), (3, "a b c d e x a b")])
    spans = [{"start": 0, "end": 5}, {"start": 6, "end": 8}]
    assert collect_dicts(find_repeated_spans(docs, window=2)) == [
        {"doc_id": 3, "spans": spans}
    ]


def test_preserves_whitespace_of_remaining_words(spark):
    texts = ["a b", " x\ty\na  b\nz ", "u\n\nv a b\n", "\na b\n", "a b w", None, " "]
    cleaned = remove_repeated_spans(
        make_documents_df(spark, enumerate(texts)), window=2
    )
    expected = ["a b", " x\ty\nz ", "u\n\nv", "", "w", None, " "]
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == list(enumerate(expected))


def test_detects_repeated_span_at_end_of_long_text(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 20)
    docs = make_documents_df(
        spark, [(1, f"{passage} | {generate_text(rng, 400_000)} ! {passage}")]
    )
    assert collect_sorted_tuples(
        remove_repeated_spans(docs), "n_words", "n_removed"
    ) == [(400_042, 20)]


def test_skips_null_ids_and_treats_rows_with_same_id_as_one_document(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "x y z a b"),
        (2, "p q r s"),
        (2, "k"),
    ]
    cleaned = remove_repeated_spans(make_documents_df(spark, rows), window=2)
    expected = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "k"),
        (2, "p q r"),
        (2, "x y z"),
    ]
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == expected


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs = make_documents_df(spark, enumerate(["a b", "a b", "a b c", "", None]))
    docs = add_conflicting_columns(docs, "spans", "n_words")
    deduped = deduplicate_substrings(docs, window=2)
    assert (
        deduped.dtypes == docs.dtypes
        and get_physical_plan(deduped).count("cut_spans(") == 1
    )
    assert collect_sorted_tuples(deduped, "doc_id", "text") == [
        (0, "a b"),
        (2, "c"),
        (3, ""),
        (4, None),
    ]


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = add_conflicting_columns(
        make_documents_df(spark, [(1, "a a a")]), "spans", "n_removed"
    )
    cleaned = collect_dicts(remove_repeated_spans(docs, window=2))
    assert_extra_columns_preserved(cleaned)
    assert cleaned[0]["n_removed"] == 2
    assert remove_repeated_spans(docs.limit(0)).count() == 0


def test_query_matches_brute_force(spark, medium_data):
    docs = pq.read_table(f"{medium_data}/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    expected = []
    for doc_id, kept_words in compute_expected_kept_words(texts, 20).items():
        word_count = len(words(texts[doc_id]))
        digest = sha256(" ".join(kept_words).encode()).hexdigest()
        expected.append((doc_id, word_count, word_count - len(kept_words), digest))
    assert collect_sorted_tuples(substring_dedup(spark, medium_data)) == expected
