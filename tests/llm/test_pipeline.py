import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples
from wordtrail.llm.pieces import PieceCodec
from wordtrail.llm.staging import stage


def run_stages(spark, docs) -> list:
    outputs = [docs]
    for _, stage_fn in corpus_pipeline.STAGES:
        outputs.append(stage(stage_fn(spark, outputs[-1], "unused")))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    return outputs[1:]


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    texts = {i: generate_text(rng, 150) for i in range(40)}
    passage = " ".join(texts[0].split()[:60])
    unique_text = generate_text(rng, 150).replace(" ", "\n")
    injected_texts = {
        40: "12 34 !!",
        41: texts[1],
        42: apply_random_edits(rng, texts[2], 1),
        43: passage,
    }
    injected_texts[44] = f"{unique_text} {passage}"
    rows = [
        (i, t, "aa", f"source{i % 2}", len(t))
        for i, t in (texts | injected_texts).items()
    ]
    language_filtered, doc_deduped, substring_deduped, mixed, encoded = run_stages(
        spark, make_documents_df(spark, rows)
    )

    assert [i for (i,) in collect_sorted_tuples(language_filtered, "doc_id")] == [
        *texts,
        41,
        42,
        43,
        44,
    ]
    assert [i for (i,) in collect_sorted_tuples(doc_deduped, "doc_id")] == [
        *texts,
        43,
        44,
    ]
    expected_texts = texts | {44: unique_text}
    assert collect_sorted_tuples(substring_deduped, "doc_id", "text", "n_chars") == [
        (i, t, len(t)) for i, t in expected_texts.items()
    ]
    source_counts = Counter(row["source"] for row in collect_dicts(mixed))
    assert source_counts["source0"] == 2 * 21 and source_counts["source1"] in (19, 20)
    decoded = encoded.select("doc_id", PieceCodec(spark).decode("ids"))
    assert collect_sorted_tuples(decoded) == collect_sorted_tuples(
        mixed, "doc_id", "text"
    )


@pytest.mark.parametrize(
    "name, rows_left",
    [
        ("language_id", 2 * 7 + 2),
        ("jaccard_join", len(EDGE_CASE_TEXTS) + 3),
        ("substring_dedup", 2 * len(EDGE_CASE_TEXTS) + 3),
        ("sentencepiece", 2 * len(EDGE_CASE_TEXTS) + 3),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, odd_documents, name, rows_left
):
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    assert stage(stage_fn(spark, odd_documents, "unused")).count() == rows_left
    assert stage(stage_fn(spark, odd_documents.limit(0), "unused")).count() == 0


def test_mixing_handles_edge_case_rows_and_empty_input(spark, odd_documents):
    mixed = corpus_pipeline.mix_sources(spark, odd_documents, "unused")
    assert mixed.filter("source = 'odd'").count() == 2 * 2 * len(EDGE_CASE_TEXTS)
    assert (
        corpus_pipeline.mix_sources(spark, odd_documents.limit(0), "unused").count()
        == 0
    )


def test_extra_columns_pass_through_all_stages(spark, odd_documents):
    assert run_stages(spark, odd_documents)[-1].count() > 0


def test_end_to_end_run_produces_tokens(spark, small_data):
    rows = collect_dicts(corpus_pipeline.run(spark, small_data))
    assert rows and all(row["n_tokens"] == len(row["ids"]) > 2 for row in rows)
    assert max(Counter(row["doc_id"] for row in rows).values()) == 2


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i, text, "aa", "odd") for i, text in enumerate(EDGE_CASE_TEXTS)] * 2
    rows += [
        (None, "tare misolu"),
        (None,),
        (99, generate_text(random.Random(2), 200_000), "bb", "long"),
    ]
    return stage(
        add_conflicting_columns(
            make_documents_df(spark, rows), "score", "spans", "copies", "component_id"
        )
    )
