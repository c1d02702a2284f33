"""Tests for tokenization and phrase merging, using brute-force references and known examples."""

import random
import sys
from collections import defaultdict
from itertools import product
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.awkward import TEXT_FRAGMENTS, make_lexicon_rows, make_connection_cost_rows
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    make_message,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from wordtrail import schemas
from wordtrail.kernels.lattice import Lattice
from wordtrail.kernels.taggers import load_mecab
from wordtrail.operators import dictionary, morphemes
from wordtrail.operators.analysis import analyze, explode_morphemes, parse_sentences
from wordtrail.operators.tokenizers import DictionaryTokenizer, ExternalTokenizer
from wordtrail.plans.analysis import queries
from wordtrail.sources.data_folder import read_table

TEXT_SCHEMA = schemas.make_schema(text=schemas.STRING)


def make_texts_df(spark, *texts):
    return make_df(spark, TEXT_SCHEMA, [{"text": text} for text in texts])


@pytest.fixture(scope="module")
def lexicon(spark):
    return make_df(spark, schemas.LEXICON_ENTRY, make_lexicon_rows())


@pytest.fixture(scope="module")
def links(spark):
    return make_df(spark, schemas.POS_LINK, make_connection_cost_rows())


def find_prefix_candidates(text, entries):
    matches = [
        e
        for e in entries
        if e["surface"] and text.split(" ")[0].startswith(e["surface"])
    ]
    return matches or [
        {"surface": text[0], "entry_id": None, "pos1": None, "word_cost": 10000}
    ]


def enumerate_segmentations(text, entries):
    if not (text := text.lstrip(" ")):
        yield []
        return
    for entry in find_prefix_candidates(text, entries):
        for rest in enumerate_segmentations(text[len(entry["surface"]) :], entries):
            yield [entry, *rest]


def compute_segmentation_cost(segmentation, costs):
    pos_tags = ["BOS", *(entry["pos1"] for entry in segmentation), "EOS"]
    connection_costs = (costs.get(pair, 0) for pair in zip(pos_tags, pos_tags[1:]))
    return sum(entry["word_cost"] for entry in segmentation) + sum(connection_costs)


ENTRIES = st.fixed_dictionaries(
    {
        "surface": st.text("ab𠮷", min_size=1, max_size=3),
        "pos1": st.sampled_from(["N", "V", "", None]),
        "word_cost": st.sampled_from([-1, 0, 1, 2, 30000]),
    }
)
LINK_COSTS = st.dictionaries(
    st.tuples(
        st.sampled_from(["BOS", "N", "V", ""]), st.sampled_from(["N", "V", "", "EOS"])
    ),
    st.integers(-2, 2),
)
BATCHES = st.lists(st.none() | st.text("aab𠮷c ", max_size=7))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(ENTRIES, max_size=9), LINK_COSTS, BATCHES)
def test_lattice_segmentation_matches_brute_force(entries, costs, batch):
    entries = [entry | {"entry_id": i * 7 % 10} for i, entry in enumerate(entries)]
    lexicon_table = make_arrow_table(schemas.LEXICON_ENTRY, entries)
    cost_table = make_arrow_table(
        schemas.POS_LINK,
        [dict(zip(schemas.POS_LINK.names, (*p, c))) for p, c in costs.items()],
    )

    def longest_match_key(path):
        return [(-len(e["surface"]), e["word_cost"], e["entry_id"]) for e in path]

    def lowest_cost_key(path):
        return compute_segmentation_cost(path, costs), [
            (-len(e["surface"]), e["entry_id"]) for e in path
        ]

    lattices = {
        longest_match_key: Lattice(lexicon_table),
        lowest_cost_key: Lattice(lexicon_table, cost_table),
    }
    for sort_key, lattice in lattices.items():
        for text, actual in zip(
            batch, lattice.split(pa.array(batch, pa.string())).to_pylist()
        ):
            expected = min(enumerate_segmentations(text or "", entries), key=sort_key)
            assert [(m["surface"], m["entry_id"]) for m in actual] == [
                (e["surface"], e["entry_id"]) for e in expected
            ]
            assert all(text.startswith(m["surface"], m["start"]) for m in actual)
            if expected and sort_key is lowest_cost_key:
                assert sum(m["cost"] for m in actual) == compute_segmentation_cost(
                    expected, costs
                )


def test_best_path_tokenization_minimizes_total_cost(spark, medium_data):
    entries_by_first_char = defaultdict(list)
    entries = {
        e["entry_id"]: e
        for e in collect_dicts(read_table(spark, medium_data, "lexicon"))
    }
    for entry in entries.values():
        entries_by_first_char[entry["surface"][:1]].append(entry)
    costs = {
        (a, b): cost
        for a, b, cost in collect_sorted_tuples(
            read_table(spark, medium_data, "pos_links")
        )
    }

    def compute_min_cost(text):
        best_costs = defaultdict(dict, {0: {"BOS": 0}})
        for start in (i for i, char in enumerate(text) if char != " "):
            prev_end = len(text[:start].rstrip(" "))
            candidates = find_prefix_candidates(
                text[start:], entries_by_first_char[text[start]]
            )
            for entry, (pos, cost) in product(candidates, best_costs[prev_end].items()):
                total = cost + entry["word_cost"] + costs.get((pos, entry["pos1"]), 0)
                next_costs = best_costs[start + len(entry["surface"])]
                next_costs[entry["pos1"]] = min(
                    total, next_costs.get(entry["pos1"], total)
                )
        final_costs = best_costs[len(text.rstrip(" "))]
        return min(
            cost + costs.get((pos, "EOS"), 0) for pos, cost in final_costs.items()
        )

    paths = defaultdict(list)
    for row in collect_dicts(
        queries.tokenize_best_path(spark, medium_data).orderBy("morph_index")
    ):
        entry = entries.get(row["entry_id"], {"word_cost": 10000})
        paths[row["log_offset"]].append(entry | row)
    for sentence in collect_dicts(
        parse_sentences(read_table(spark, medium_data, "sentence_log"))
    ):
        text, path = sentence["text"] or "", paths[sentence["log_offset"]]
        assert "".join(m["surface"] for m in path) == text.replace(" ", "")
        if path:
            assert (
                {m["path_cost"] for m in path}
                == {compute_segmentation_cost(path, costs)}
                == {compute_min_cost(text)}
            )


@pytest.mark.parametrize("by_cost", [False, True])
def test_join_fallback_matches_broadcast_tokenization(spark, lexicon, links, by_cost):
    rng = random.Random(3)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=size)) for size in range(40)]
    sentences = make_texts_df(spark, None, " ", "鰯", *texts, *texts)
    links = links if by_cost else None
    joined_df = DictionaryTokenizer(lexicon, links, max_broadcast_bytes=0).tokenize(
        sentences
    )
    assert_same_rows(joined_df, DictionaryTokenizer(lexicon, links).tokenize(sentences))


def test_analyze_returns_expected_tokens(spark, lexicon):
    expected = {
        "猫食べられなかった。": [
            ("猫", "描く", "", "語幹", ""),
            (
                "食べられなかった",
                "食べる",
                "タベラレナカッタ",
                "終止形-一般",
                "potential/passive · negative · past",
            ),
            ("。", "。", "", "", ""),
        ],
        "食べでたた": [
            ("食べでたた", "食べる", "タベタタ", "終止形-一般", "te-form · past")
        ],
        "高 さ": [("高さ", "高い", "タカサ", "語幹", "")],
        "た鰯た": [("た", "た", "タ", "終止形-一般", ""), ("鰯", "鰯", "", "", "")]
        + [("た", "た", "タ", "終止形-一般", "")],
        "": [],
        None: [],
    }
    fields = ("surface", "lemma", "reading", "cform", "conjugation")
    for row in collect_dicts(
        analyze(make_texts_df(spark, *expected), DictionaryTokenizer(lexicon))
    ):
        assert [tuple(token[f] for f in fields) for token in row["tokens"]] == expected[
            row["text"]
        ]
        assert (row["status"], row["token_count"]) == ("analyzed", len(row["tokens"]))


def test_grammar_tables_can_be_overridden(spark, lexicon):
    german_overrides = {"pos_names": {"動詞": "Verb"}, "meanings": {"た": "vorbei"}}
    result_df = analyze(
        make_texts_df(spark, "食べた"), DictionaryTokenizer(lexicon), **german_overrides
    )
    token = result_df.first().tokens[0]
    assert (token.pos_en, token.conjugation) == ("Verb", "vorbei")


def test_long_text_is_not_truncated(spark, lexicon):
    text = "食べられた。鰯" * 30_000
    result_df = analyze(make_texts_df(spark, text), DictionaryTokenizer(lexicon))
    assert collect_sorted_tuples(
        result_df, "token_count", F.array_join("tokens.surface", "")
    ) == [(90_000, text)]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_batch_of_long_texts_is_tokenized_in_chunks(
    spark, lexicon, max_broadcast_bytes
):
    sizes = [100_000 + i for i in range(8)]
    sentences = make_texts_df(spark, *("猫" * size for size in sizes)).coalesce(1)
    result_df = DictionaryTokenizer(lexicon, None, max_broadcast_bytes).tokenize(
        sentences
    )
    assert collect_sorted_tuples(
        result_df, F.length("text"), F.size("morphemes")
    ) == list(zip(sizes, sizes))


def test_analyze_handles_invalid_utf8(spark, lexicon):
    # Synthetic text whose first byte is invalid UTF-8.
    sentences = spark.sql("SELECT cast(X'FFE78CAB' AS STRING) AS text")
    result_df = analyze(sentences, DictionaryTokenizer(lexicon))
    assert collect_sorted_tuples(result_df, "tokens.surface") == [(["\ufffd", "猫"],)]


def test_analysis_plan_has_one_python_udf_and_no_shuffle(spark, lexicon):
    tokenizer = DictionaryTokenizer(lexicon)
    sentences = make_texts_df(spark, "猫")
    for df in analyze(sentences, tokenizer), explode_morphemes(
        tokenizer.tokenize(sentences), "text"
    ):
        plan = get_physical_plan(df)
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_merge_phrases_matches_reference_for_all_short_pos_sequences(spark):
    pos_by_role = {"h": "動詞", "e": "助動詞", "o": "名詞"}
    sequences = [
        "".join(seq)
        for size in range(1, 7)
        for seq in product(pos_by_role, repeat=size)
    ]
    rows = [
        {
            "sentence_id": seq,
            "morph_index": index,
            "surface": role,
            "pos1": pos_by_role[role],
        }
        for seq in sequences
        for index, role in enumerate(seq)
    ]
    expected = []
    for seq in sequences:
        phrases = []
        for role in seq:
            if role == "e" and phrases and phrases[-1][0] == "h":
                phrases[-1] += role
            else:
                phrases.append(role)
        expected += [(seq, index, phrase) for index, phrase in enumerate(phrases)]
    merged_df = morphemes.merge_phrases(
        make_df(spark, schemas.TAGGED_MORPHEME, rows), chunk_span=2
    )
    assert collect_sorted_tuples(
        merged_df, "sentence_id", "token_index", "surface"
    ) == sorted(expected)


def test_external_tagger_error_yields_no_tokens_for_failing_text(spark):
    def load_tagger():
        def tag(batch):
            if any("!" in text for text in batch):
                raise RuntimeError("cannot tag this")
            pos_tags = {"見": "動詞", "た": "助動詞"}
            return [
                [{"surface": c, "pos1": pos_tags.get(c)} for c in text]
                for text in batch
            ]

        return tag

    sentences = make_texts_df(spark, "見た", "見!", "猫見", None, "!", "た").coalesce(1)
    rows = collect_dicts(analyze(sentences, ExternalTokenizer(spark, load_tagger)))
    surfaces = [[token["surface"] for token in row["tokens"]] for row in rows]
    assert surfaces == [["見た"], [], ["猫", "見"], [], [], ["た"]]
    assert rows[0]["tokens"][0]["conjugation"] == "past"


def test_external_tagger_query_reads_only_sentence_log(spark, tmp_path):
    def load_tagger():
        pos_tags = {"見": "動詞", "た": "助動詞"}
        return lambda batch: [
            [{"surface": c, "pos1": pos_tags[c]} for c in text] for text in batch
        ]

    messages = [
        make_message(n, {"text": text})
        for n, text in enumerate(["見た", "見る", "た見", None])
    ]
    pq.write_table(
        make_arrow_table(schemas.LOG, messages), tmp_path / "sentence_log.parquet"
    )
    result_df = queries.analyze_with_outside_tagger(spark, str(tmp_path), load_tagger)
    assert collect_sorted_tuples(
        result_df, "log_offset", "tokens.surface", "tokens.conjugation"
    ) == [
        (0, ["見た"], ["past"]),
        (1, [], []),
        (2, ["た", "見"], ["", ""]),
        (3, [], []),
    ]


def test_tagger_load_error_fails_job(spark):
    def load_tagger():
        raise OSError("no dictionary here")

    with pytest.raises(PythonException, match="no dictionary here"):
        analyze(
            make_texts_df(spark, "猫"), ExternalTokenizer(spark, load_tagger)
        ).collect()


def test_external_tagger_can_return_arrow_arrays(spark, lexicon, links):
    lattice = Lattice(lexicon.toArrow(), links.toArrow())
    sentences = make_texts_df(spark, "食べられたて猫舌", None)
    external = ExternalTokenizer(
        spark, lambda: lambda batch: lattice.split(pa.array(batch))
    )
    built_in = DictionaryTokenizer(lexicon, links)
    assert_same_rows(analyze(sentences, external), analyze(sentences, built_in))


def test_mecab_features_are_renamed_and_default_to_none(monkeypatch):
    # Stub the fugashi package with synthetic output.
    node = SimpleNamespace(
        surface="見", feature=SimpleNamespace(pos1="動詞", cForm="連用形-一般")
    )
    monkeypatch.setitem(
        sys.modules, "fugashi", SimpleNamespace(Tagger=lambda: lambda text: [node])
    )
    missing = dict.fromkeys(["lemma", "kana", "ctype"])
    assert load_mecab()(["見"]) == [
        [{"surface": "見", "pos1": "動詞", "cform": "連用形-一般", **missing}]
    ]


def test_proposed_entries_fill_dictionary_gaps_with_unique_ids(spark, medium_data):
    table_names = ("tagged_morphemes", "lexicon", "word_checks")
    tagged_df, lexicon, checks = (
        read_table(spark, medium_data, name) for name in table_names
    )
    extended_df = lexicon.unionByName(dictionary.propose_entries(tagged_df, lexicon))
    assert (
        extended_df.select("entry_id").distinct().count()
        == extended_df.count()
        > lexicon.count()
    )
    assert dictionary.find_dictionary_gaps(tagged_df, extended_df, checks).count() == 0


def test_learned_connection_costs_improve_holdout_tagging_accuracy(spark, large_data):
    tagged_df = read_table(spark, large_data, "tagged_morphemes").distinct()
    is_holdout = F.crc32("sentence_id") % 2 == 0
    sorted_morphemes = F.sort_array(
        F.collect_list(F.struct("morph_index", "surface", "pos1"))
    )
    sentences = (
        tagged_df.filter(is_holdout)
        .groupBy("sentence_id")
        .agg(
            F.array_join(sorted_morphemes["surface"], "").alias("text"),
            sorted_morphemes["pos1"].alias("classes"),
        )
    )

    def count_correctly_tagged(costs) -> int:
        tokenizer = DictionaryTokenizer(read_table(spark, large_data, "lexicon"), costs)
        return tokenizer.tokenize(sentences).filter("morphemes.pos1 = classes").count()

    learned_costs = dictionary.learn_link_costs(tagged_df.filter(~is_holdout))
    assert count_correctly_tagged(learned_costs) > count_correctly_tagged(
        learned_costs.limit(0)
    )
