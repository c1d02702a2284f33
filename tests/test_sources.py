"""Tests for logs, keyed tables, snapshots and delimited files."""

import json
import random
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    parse_utc,
    make_event,
    make_df,
    get_physical_plan,
    collect_dicts,
    tasks_run,
    collect_sorted_tuples,
)
from wordtrail import schemas, session
from wordtrail.plans.inputs import stored_log
from wordtrail.sources import layout
from wordtrail.sources.data_folder import read_table, table_path
from wordtrail.sources.delimited import read_delimited, write_delimited
from wordtrail.sources.feed import Feed
from wordtrail.sources.folders import Batch, Folder
from wordtrail.sources.keyed import (
    DELETED_COLUMN,
    EXPIRE_MINUTES_CONF,
    VERSION_COLUMN,
    KeyedTable,
    check_table,
)
from wordtrail.sources.logs import FileLog, KafkaLog, open_log
from wordtrail.sources.snapshots import Snapshots
from wordtrail.sources.tables import AppendOnlyTable

KEY_VALUE_SCHEMA = schemas.make_schema(key=schemas.STRING, value=schemas.STRING)
VERSIONED_SCHEMA = schemas.make_schema(
    key=schemas.STRING, value=schemas.STRING, **{VERSION_COLUMN: schemas.BIGINT}
)


def make_key_value_df(spark, *rows):
    schema = VERSIONED_SCHEMA if len(rows[0]) == 3 else KEY_VALUE_SCHEMA
    return make_df(
        spark, schema, [dict(zip(schema.names, row)) for row in rows]
    ).coalesce(1)


def inject_failure(df):
    return df.withColumn("value", F.raise_error(F.lit("disk full")).cast("string"))


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, tmp_path / "a table, 表", KEY_VALUE_SCHEMA, ["key"], max_parts=3
    )


def test_upsert_keeps_highest_version_row_regardless_of_order(spark, table):
    assert collect_sorted_tuples(table.read()) == []
    table.seed(make_key_value_df(spark, ("a", "seed"), ("b", "seed"), (None, "seed")))
    table.upsert(
        make_key_value_df(
            spark, ("a", None, 9), ("c", "old", -5), ("c", "new", -4), (None, "x", 1)
        )
    )
    table.upsert(make_key_value_df(spark, ("a", "late", 8)))
    assert collect_sorted_tuples(table.read()) == [
        ("a", None),
        ("b", "seed"),
        ("c", "new"),
    ]
    keys_df = make_key_value_df(spark, ("a", ""), ("a", ""), ("z", "")).select("key")
    assert collect_sorted_tuples(table.lookup(keys_df)) == [("a", None, 9)]


def test_upsert_is_idempotent_per_writer_and_batch(spark, table):
    table.upsert(make_key_value_df(spark, ("a", "first")), Batch("one", 0))
    table.upsert(make_key_value_df(spark, ("a", "repeat")), Batch("one", 0))
    table.upsert(make_key_value_df(spark, ("b", "other")), Batch("two", 0))
    assert collect_sorted_tuples(table.read()) == [("a", "first"), ("b", "other")]


def test_failed_write_is_not_visible_and_can_be_retried(spark, table):
    df = make_key_value_df(spark, ("a", "x"))
    with pytest.raises(Exception, match="disk full"):
        table.upsert(inject_failure(df), Batch("one", 0))
    assert collect_sorted_tuples(table.read()) == []
    table.upsert(df, Batch("one", 0))
    assert collect_sorted_tuples(table.read()) == [("a", "x")]


def test_delete_persists_through_compaction_until_key_is_reinserted(spark, table):
    table.seed(make_key_value_df(spark, ("a", "x"), ("b", "x")))
    table.upsert(
        make_key_value_df(spark, ("a", None)).withColumn(DELETED_COLUMN, F.lit(True))
    )
    table.compact()
    assert collect_sorted_tuples(table.read()) == [("b", "x")]
    table.upsert(make_key_value_df(spark, ("a", "back")))
    assert collect_sorted_tuples(table.read()) == [("a", "back"), ("b", "x")]


def test_compaction_preserves_rows_without_rewriting_large_part(spark, table):
    rng = random.Random(5)
    expected = {f"k{i}": (-1, str(rng.random())) for i in range(3000)}
    table.seed(
        make_key_value_df(
            spark, *((key, value) for key, (_, value) in expected.items())
        )
    )
    versions = rng.sample(range(1000), 40)
    for batch_id in range(8):
        rows = [
            (f"k{rng.randrange(2995, 3005)}", str(v), v) for v in versions[batch_id::8]
        ]
        table.upsert(
            make_key_value_df(spark, *rows), Batch("ab"[batch_id % 2], batch_id)
        )
        for key, value, version in rows:
            expected[key] = max(expected.get(key, (-1, "")), (version, value))
        if batch_id == 5:
            assert table.superseded() and not any(
                "seed-" in path for path in table.superseded()
            )
            table.compact()
        assert dict(collect_sorted_tuples(table.read())) == {
            key: value for key, (_, value) in expected.items()
        }
    active_parts = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_parts) <= 3 and not active_parts & {
        Path(path).name for path in table.superseded()
    }


@pytest.mark.parametrize("minutes, most_folders", [("0", 3), ("60", 99)])
def test_compacted_parts_expire_after_retention_period(
    spark, table, minutes, most_folders
):
    table.spark = spark.newSession()
    table.spark.conf.set(EXPIRE_MINUTES_CONF, minutes)
    for batch_id in range(8):
        table.upsert(
            make_key_value_df(spark, ("ab"[batch_id % 2], str(batch_id))),
            Batch("one", batch_id),
        )
    table.upsert(make_key_value_df(spark, ("a", "repeat")), Batch("one", 0))
    assert collect_sorted_tuples(table.read()) == [("a", "6"), ("b", "7")]
    assert len(table.folder.names()) <= most_folders
    assert bool(table.superseded()) == (minutes != "0")


@pytest.mark.parametrize("sought", [0, 1, 60, 3000])
def test_lookup_returns_matching_rows_for_any_key_count(
    spark, tmp_path, monkeypatch, sought
):
    monkeypatch.setattr(layout, "BUCKET_ROWS", 3000)
    table = KeyedTable(
        spark,
        tmp_path / "table",
        KEY_VALUE_SCHEMA,
        KEY_VALUE_SCHEMA.names,
        sought_by=KEY_VALUE_SCHEMA.names,
    )
    key = F.lit(["", "a", "～", "𠮷"])[(F.col("id") % 4).cast("int")].alias("key")
    df = spark.range(40_000).select(
        "id", key, F.md5(F.col("id").cast("string")).alias("value")
    )
    table.seed(df.filter("id % 10 > 1"))
    table.upsert(df.filter("id % 10 = 1"))
    KeyedTable(
        spark, table.folder.path, KEY_VALUE_SCHEMA, KEY_VALUE_SCHEMA.names
    ).upsert(df.filter("id % 10 = 0"))
    keys_df = df.filter(F.col("id") < sought).drop("id")
    assert_same_rows(table.lookup(keys_df).drop(VERSION_COLUMN), keys_df)
    assert table.lookup(keys_df.select("key")).count() == 10_000 * min(sought, 4)


def test_lookup_prunes_buckets_when_key_limit_is_exceeded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "BUCKET_ROWS", 500)
    monkeypatch.setattr(layout, "MAX_SOUGHT_KEYS", 2)
    for num_rows in (4000, 40_000):
        table = KeyedTable(
            spark,
            tmp_path / str(num_rows),
            KEY_VALUE_SCHEMA,
            ["key"],
            sought_by=["key"],
        )
        table.seed(spark.range(num_rows).selectExpr("string(id) key", "'x' value"))
        keys_df = make_key_value_df(spark, *((key, "x") for key in "123"))
        with tasks_run(spark, tmp_path) as task_metrics:
            assert_same_rows(
                table.lookup(keys_df.select("key")).drop(VERSION_COLUMN), keys_df
            )
        assert task_metrics.rows_read.sum() <= 3 * 500


def test_filters_are_pushed_down_to_base_scan(spark, table):
    table.seed(make_key_value_df(spark, ("a", "x"), ("b", "x")))
    table.upsert(make_key_value_df(spark, ("a", "y")))
    df = table.read().filter(F.col("value") == "x")
    assert "EqualTo(value,x)" in get_physical_plan(df) and collect_sorted_tuples(
        df
    ) == [("b", "x")]


def test_read_table_supports_keyed_tables(spark, tmp_path):
    checks = check_table(spark, table_path(tmp_path, "word_checks"))
    for lemma in ("old", "new"):
        checks.upsert(make_df(spark, schemas.CHECK, [{"id": "c1", "lemma": lemma}]))
    assert collect_sorted_tuples(
        read_table(spark, tmp_path, "word_checks"), "id", "lemma"
    ) == [("c1", "new")]


def test_keyed_table_cannot_be_streamed_as_append_only(spark, table):
    table.upsert(make_key_value_df(spark, ("a", "x")))
    with pytest.raises(ValueError, match="repeat keys"):
        AppendOnlyTable(spark, table.folder.path, KEY_VALUE_SCHEMA).stream()


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="check_log"):
        stored_log(spark, tmp_path, "check_log")


def test_upsert_rejects_existing_plain_parquet_table(spark, table):
    make_key_value_df(spark, ("a", "x")).write.parquet(table.folder.path)
    with pytest.raises(ValueError, match="holds other data"):
        table.upsert(make_key_value_df(spark, ("a", "y")))
    assert not table.exists()


def test_duplicate_batch_commit_is_rejected(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    write = make_key_value_df(spark, ("a", "x")).write.parquet
    folder.commit(Batch("w", 0), write)
    with pytest.raises(OSError, match="another job"):
        folder.commit(Batch("w", 0), write)
    assert spark.read.parquet(folder.path, recursiveFileLookup=True).count() == 1


def test_later_messages_get_higher_offsets(spark, tmp_path):
    log = FileLog(spark, tmp_path / "log")
    for batch_label in "12":
        value = F.lit(batch_label).cast("binary")
        log.append(
            spark.range(0, 6, 1, 3).select(
                value.alias("msg_key"), value.alias("msg_value")
            )
        )
    offsets, values = zip(*collect_sorted_tuples(log.read(), "log_offset", "msg_value"))
    assert len(set(offsets)) == 12 and b"".join(values) == b"111111222222"


def test_offsets_continue_after_empty_batches_and_explicit_offsets(spark, tmp_path):
    log = FileLog(spark, tmp_path / "log")
    with_offset_df = make_df(spark, schemas.LOG, [{"log_offset": 50}]).coalesce(1)
    no_offset_df = with_offset_df.drop("log_offset")
    for batch_df in (
        no_offset_df,
        no_offset_df.limit(0),
        no_offset_df,
        with_offset_df,
        no_offset_df,
        no_offset_df,
    ):
        log.append(batch_df)
    assert collect_sorted_tuples(log.read(), "log_offset") == [
        (0,),
        (1,),
        (50,),
        (51,),
        (52,),
    ]


def test_json_feed_preserves_payloads_and_timestamps(spark, tmp_path):
    # Synthetic payloads, some intentionally malformed.
    payloads = ['{"text":"a\\n𠮷"}', '{"cut', "", None, "two\nlines"]
    events = [
        make_event(n, text, parse_utc("2024-03-10T05:30:00.000001"))
        for n, text in enumerate(payloads)
    ]
    feed = Feed(spark, tmp_path / "feed")
    feed.append(make_df(spark, schemas.FEED, events))
    (tmp_path / "lines.jsonl").write_text('{"id":"a"}\n{"id":"b"}\n')
    feed.load_lines(str(tmp_path / "lines.jsonl"))
    ingested_rows = collect_dicts(feed.read().orderBy("feed_seq"))
    assert ingested_rows[:5] == events
    assert [json.loads(row["payload"])["id"] for row in ingested_rows[5:]] == ["a", "b"]


def test_kafka_records_are_mapped_to_log_messages(spark):
    # Mock the reader because the Kafka connector is not on the classpath.
    reader = MagicMock()
    reader.format.return_value = reader.option.return_value = (
        reader.options.return_value
    ) = reader
    reader.load.return_value = spark.sql(
        "SELECT X'6B' key, X'76' value, * , now() timestamp,"
        " array(named_struct('key', header, 'value', X'37')) headers FROM VALUES"
        " (0, 1L, 'feed_seq'), (1, 1L, 'other'), (0, 2L, NULL) AS t(partition, offset, header)"
    )
    mock_spark = SimpleNamespace(readStream=reader, sparkContext=spark.sparkContext)
    log = open_log(mock_spark, "kafka://broker.example:9092/results", 500)
    assert isinstance(log, KafkaLog)
    messages_df = log.stream()
    assert messages_df.dtypes == make_df(spark, schemas.MESSAGE, []).dtypes
    assert [row.feed_seq for row in messages_df.collect()] == [7, None, None]
    first_offset, other_partition_offset, second_offset = (
        row.log_offset for row in messages_df.collect()
    )
    assert first_offset < other_partition_offset < second_offset
    reader.options.assert_called_with(subscribe="results", startingOffsets="earliest")
    reader.option.assert_any_call("maxOffsetsPerTrigger", 500)
    reader.load.assert_called_with(**{"kafka.bootstrap.servers": "broker.example:9092"})


def test_kafka_append_publishes_only_key_value_and_feed_seq_header(spark, monkeypatch):
    save_calls = []

    def mock_save(writer, **options):
        save_calls.append((collect_dicts(writer._df), options))

    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    messages_df = make_df(
        spark, schemas.MESSAGE, [{"msg_key": b"k", "log_offset": 1, "feed_seq": 7}]
    )
    KafkaLog(spark, "broker.example:9092", "results").append(messages_df)
    options = {"format": "kafka", "mode": "append", "topic": "results"}
    options["kafka.bootstrap.servers"] = "broker.example:9092"
    headers = [{"key": "feed_seq", "value": b"7"}]
    assert save_calls == [([{"key": b"k", "value": None, "headers": headers}], options)]


def test_snapshot_publish_is_atomic_and_does_not_affect_existing_readers(
    spark, tmp_path
):
    snapshots = Snapshots(spark, tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        snapshots.latest()
    first_df = snapshots.publish_table(make_key_value_df(spark, ("a", "1")))
    first_path = snapshots.latest()
    with pytest.raises(Exception, match="disk full"):
        snapshots.publish_table(inject_failure(first_df))
    assert snapshots.latest() == first_path
    snapshots.publish_table(make_key_value_df(spark, ("b", "2")))
    assert collect_sorted_tuples(spark.read.parquet(snapshots.latest())) == [("b", "2")]
    assert collect_sorted_tuples(first_df) == [
        ("a", "1")
    ] and snapshots.superseded() == [first_path]


@pytest.mark.parametrize("delimiter", [",", "\t"])
def test_delimited_round_trip_preserves_nulls_and_special_characters(
    spark, tmp_path, delimiter
):
    special_chars = [
        "",
        '"',
        ",",
        "\t",
        "\n",
        "\r",
        "\\",
        " ",
        "#",
        "N",
        "𠮷",
        "\ufeff",
        "\x00",
    ]
    values = [
        None,
        *sorted({"".join(triple) for triple in product(special_chars, repeat=3)}),
    ]
    df = make_key_value_df(
        spark, *zip(values, reversed(values)), (None, None), ("", "")
    )
    write_delimited(df, str(tmp_path / "out"), delimiter)
    assert_same_rows(
        read_delimited(spark, str(tmp_path / "out"), KEY_VALUE_SCHEMA, delimiter), df
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = session.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert Path(spark.sparkContext.getCheckpointDir()).name in file


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.scratch_path(mock_spark, "rows")
