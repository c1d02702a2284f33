import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import compute_expected_components, table, words
from tests.support import collect_sorted_tuples
from wordtrail.llm.components import connected_components
from wordtrail.llm.kernels.parcels import FAN_OUT, ShuffleRouter, pack, unpack
from wordtrail.llm.kernels.words import find_words, hash_words
from wordtrail.llm.staging import SHUFFLE_CLEANUP_CONF, stage

LONGS = st.integers(-(2**63), 2**63 - 1)
property_test_settings = settings(deadline=None, database=None)


@property_test_settings
@given(st.lists(LONGS))
def test_pack_unpack_round_trip(numbers):
    for values in (numbers, sorted(numbers)):
        assert unpack(pack(np.array(values, np.int64))).tolist() == values


@property_test_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 2), LONGS, st.text(), st.lists(st.integers(-9, 9)))
    )
)
def test_router_send_receive_round_trip(rows):
    router = ShuffleRouter(3, number="int64", text="string", ids=pa.list_(pa.int32()))
    input_table = pa.Table.from_pylist(
        [dict(zip(router.schema.names, row)) for row in rows], router.schema
    )
    assert router.receive(router.send(0, input_table)["parcel"]) == input_table.sort_by(
        "to"
    )


def test_shuffle_batches_stay_large_with_millions_of_destinations():
    router = ShuffleRouter(12_000_000)
    batches = router.send(
        7, {"to": np.random.default_rng(0).integers(0, 12_000_000, 1_000_000)}
    )
    assert len(router.widths) == 2 and len(batches) <= FAN_OUT
    assert (
        np.median(batches["size"]) > 200
        and np.max(batches["address"]) < router.addresses
    )


@property_test_settings
@given(st.lists(st.none() | st.text("aab\x00é \n\x1f")))
def test_word_hashes_match_only_for_equal_words(texts):
    tokenized = find_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]
    expected = [word for text in texts for word in words(text)]
    hashes = hash_words(tokenized).tolist()
    assert (
        len(set(expected))
        == len(set(hashes))
        == len(set(zip(expected, hashes, strict=True)))
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    component_ids = compute_expected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(table(spark, "one long, other long", edges * 2))
    assert collect_sorted_tuples(result) == sorted(
        item for item in component_ids.items() if item[0] != item[1]
    )


def test_staging_preserves_session_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    assert stage(spark.range(9).distinct()).count() == 9
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_value
