"""Tests for JSON decoding and encoding. The malformed payloads are synthetic."""

import json

from pyspark.sql import functions as F

from tests.support import make_df, get_physical_plan, collect_dicts
from wordtrail import schemas
from wordtrail.operators.records import (
    update_payload_fields,
    decode,
    encode,
    all_not_null,
)

PAYLOAD_SCHEMA = schemas.make_schema(payload=schemas.STRING)


def decode_payloads(spark, payloads, schema=schemas.SENTENCE_EVENT):
    df = make_df(spark, PAYLOAD_SCHEMA, [{"payload": payload} for payload in payloads])
    return decode(df, "payload", schema)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    payloads = [
        '{"id":"a","text":"x","ts":1,"unlisted":{"deep":[1]}}',
        ' {"ts": "12", "id": 7, "text": "\\u732b"} ',
        '{"ts":1.5,"id":"","text":null}',
        '{"ts":99999999999999999999,"id":"big"}',
        "{}",
    ]
    rows = collect_dicts(decode_payloads(spark, payloads))
    assert [(row["readable"], row["id"], row["text"], row["ts"]) for row in rows] == [
        (True, "a", "x", 1),
        (True, "7", "猫", None),
        (True, "", None, None),
        (True, "big", None, None),
        (True, None, None, None),
    ]


def test_payload_is_unreadable_unless_single_valid_json_object(spark):
    payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        '"id"',
        "[]",
        '[{"id":"a"}]',
        "{oops",
        "{'id':'a'}",
    ]
    payloads += [
        '{"id":"a"} more',
        '{"id":"a"}{"id":"b"}',
        '{"id":"a"}}',
        '{"id":"a",}',
    ]
    payloads += ['{"id":"a\tb"}', '{"id":"a","n":NaN}']
    payloads += [
        '{"id":"a","text":"猫"},"x":1',
        '{"id":"a"},"body":{"id":"b","text":"犬"}',
    ]
    payloads += [
        '{"id":"a"},{"id":"b"}',
        '{"id":"a"},null],"x":[{}',
        '{"id":"a"},{}]} rest',
    ]
    for row in collect_dicts(decode_payloads(spark, payloads)):
        assert (row["readable"], row["id"]) == (False, None), row


def test_truncated_payload_decodes_to_null_fields(spark):
    tokens = [
        {"surface": "猫}", "lemma": 5},
        None,
        {"extra": {"a": [1, {}]}, "pos": "名詞"},
    ]
    payloads = [
        json.dumps({"id": "a", "ts": ts, "tokens": tokens, "url": "u"})
        for ts in (1, "1")
    ]
    prefixes = [
        payload[:length] for payload in payloads for length in range(len(payload) + 1)
    ]
    for row in collect_dicts(decode_payloads(spark, prefixes, schemas.RESULT)):
        is_complete = row["payload"] in payloads
        assert row["readable"] == is_complete, row
        assert (row["id"], row["url"]) == (
            ("a", "u") if is_complete else (None, None)
        ), row


def test_filters_do_not_reparse_payload(spark):
    decoded_df = decode_payloads(spark, ["{}"])
    filtered_df = decoded_df.filter(all_not_null("id", "text", "ts"))
    assert (
        get_physical_plan(filtered_df).count("ArrayType(StructType(StructField(id,")
        == 1
    )


def test_encode_omits_nulls_but_keeps_empty_values(spark):
    row = {"id": "", "tokens": [{"surface": "猫"}], "ts": 0}
    payload = (
        make_df(spark, schemas.RESULT, [row])
        .select(encode(*schemas.RESULT.names))
        .first()[0]
    )
    assert payload == '{"id":"","ts":0,"tokens":[{"surface":"猫"}]}'


def test_payload_update_replaces_named_fields_and_preserves_others(spark):
    extra_fields = {
        "title": 'a "b"\n𠮷',
        "tab": {"ids": [1, None, 2.5], "open": True},
        "none": None,
    }
    payloads = [
        json.dumps({"text": "old", "url": "gone", **extra_fields}),
        "{}",
        '{"n":1,"n":2}',
    ]
    df = decode_payloads(spark, payloads).withColumns(
        {"text": F.lit("new"), "url": F.lit(None).cast("string")}
    )
    updated_rows = df.select(
        update_payload_fields(F.col("payload"), "text", "url")
    ).collect()
    assert [json.loads(row[0]) for row in updated_rows] == [
        {"text": "new", **extra_fields},
        {"text": "new"},
        {"text": "new", "n": 2},
    ]


def test_payload_update_preserves_other_fields_verbatim(spark):
    other_fields = [
        '"tab":1,"m":{"k":1,"k":2}',
        '"huge":1e400, "fine" : 0.10000000000000000000000000000000000000001',
        '"deep":{"text":[{"text":","},[]]},"marks":"}],\\\\","quote":"\\",\\"text\\":"',
        f'"long":{json.dumps("猫" * 100_000)}',
    ]
    payloads = [
        f' {{"te\\u0078t":{{"a":[1,2]}},{members},"text":"old"}}\n'
        for members in other_fields
    ]
    df = (
        decode_payloads(spark, payloads)
        .filter("readable")
        .withColumn("text", F.lit("new"))
    )
    updated_rows = df.select(update_payload_fields(F.col("payload"), "text")).collect()
    assert [row[0] for row in updated_rows] == [
        f'{{"text":"new",{members}}}' for members in other_fields
    ]
