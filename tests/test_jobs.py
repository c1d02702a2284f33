"""Tests for batch job output and idempotency."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    parse_utc,
    run_reference_sql,
    make_event,
    make_df,
    make_message,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from wordtrail import schemas
from wordtrail.functions.times import Period
from wordtrail.jobs import maintenance, publishing
from wordtrail.operators import intake
from wordtrail.operators.records import decode_feed
from wordtrail.plans.inputs import build_longest_match_tokenizer
from wordtrail.plans.stores.queries import republish_results
from wordtrail.sources.data_folder import read_standard_table, read_checks, read_table
from wordtrail.sources.feed import Feed
from wordtrail.sources.folders import PrunableFolder
from wordtrail.sources.keyed import check_table
from wordtrail.sources.logs import FileLog
from wordtrail.sources.snapshots import Snapshots
from wordtrail.streaming import Run
from wordtrail.streaming.shipping import start_shipping_checks


@pytest.fixture
def table(spark, awkward_data):
    return lambda name: read_table(spark, awkward_data, name)


@pytest.fixture
def target(spark, tmp_path):
    return Snapshots(spark, tmp_path / "out")


def test_only_missing_ids_and_timestamps_are_filled_and_values_are_stable(
    spark, target
):
    payloads = [
        {"id": "", "ts": 0},
        {"id": 7, "ts": "1", "tab": [1]},
        {},
        {},
        '{"id"',
        None,
    ]
    feed = make_df(
        spark, schemas.FEED, [make_event(*row) for row in enumerate(payloads)]
    )
    filled_df = publishing.stamp_events(feed, target)
    rows = collect_sorted_tuples(
        filled_df, "feed_seq", "id", "ts", "id_stamped", "ts_stamped"
    )
    now = rows[1][2]
    first_id = rows[2][1]
    second_id = rows[3][1]
    assert rows == [
        (0, "", 0, False, False),
        (1, "7", now, False, True),
        (2, first_id, now, True, True),
        (3, second_id, now, True, True),
    ]
    assert first_id != second_id and str(uuid.UUID(first_id, version=4)) == first_id
    reloaded_df = decode_feed(
        Feed(spark, target.latest(), "parquet").read(), "id", "ts"
    )
    assert collect_sorted_tuples(reloaded_df, "feed_seq", "id", "ts") == [
        row[:3] for row in rows
    ]
    assert json.loads(collect_sorted_tuples(reloaded_df)[1][1])["tab"] == [1]


def test_emitted_checks_are_routed_as_checks(spark, table, awkward_data, tmp_path):
    feed = Feed(spark, tmp_path / "feed")
    publishing.emit_checks(table("token_taps"), table("sentence_results"), feed)
    routed_df = intake.route_events(feed.read()).filter(
        F.col("destination") == intake.CHECKS_DESTINATION
    )
    expected = run_reference_sql(awkward_data, "emit_word_checks")
    assert collect_sorted_tuples(routed_df, "id", "msg_key") == collect_sorted_tuples(
        expected, "id", "lemma"
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_republished_messages_match_stored_rows_without_null_fields(
    request, spark, data
):
    def drop_null_fields(value):
        if isinstance(value, dict):
            return [
                (key, drop_null_fields(item))
                for key, item in value.items()
                if item is not None
            ]
        return list(map(drop_null_fields, value)) if isinstance(value, list) else value

    data = request.getfixturevalue(data)
    stored_by_id = {
        row["id"]: row
        for row in collect_dicts(read_table(spark, data, "sentence_results"))
    }
    for key, value, field_count in collect_sorted_tuples(
        republish_results(spark, data)
    ):
        fields = drop_null_fields(stored_by_id.pop(key))
        assert json.loads(value, object_pairs_hook=list) == fields
        assert field_count == len(fields) and "\n" not in value
    assert not stored_by_id


def test_dashboard_refresh_replaces_all_panels(spark, table, target):
    def refresh_and_list_panels(end: str) -> set[str]:
        publishing.refresh_dashboard(
            table("word_checks"), Period.trailing(parse_utc(end), 30), target
        )
        return {
            path.name.removeprefix("panel=")
            for path in Path(target.latest()).glob("panel=*")
        }

    assert refresh_and_list_panels("2024-02-20") == {
        "words",
        "conjugations",
        "time",
        "pos",
        "total",
    }
    assert refresh_and_list_panels("2030-01-01") == {"total"}
    assert collect_sorted_tuples(
        spark.read.parquet(f"{target.latest()}/panel=total"), "checks"
    ) == [(0,)]


def test_compaction_by_day_is_idempotent_and_enables_partition_pruning(
    spark, table, target
):
    checks = table("word_checks")
    first_run, second_run = (
        maintenance.compact_checks_by_day(checks, target) for _ in range(2)
    )
    assert_same_rows(first_run, second_run)
    assert_same_rows(read_standard_table(spark, target.latest(), "word_checks"), checks)
    assert_same_rows(
        read_standard_table(spark, target.folder.path, "word_checks"), checks
    )
    period = Period(parse_utc("2024-02-05"), parse_utc("2024-02-12T00:10"))
    filtered_df = read_checks(spark, target.folder.path, period)
    assert_same_rows(filtered_df, checks.filter(period.contains(F.col("ts"))))
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(filtered_df)


def test_quarantine_preserves_raw_messages(table, target):
    log = table("check_log")
    invalid_df = maintenance.quarantine_invalid_messages({"check_log": log}, target)
    assert_same_rows(
        invalid_df.select(*log.columns), log.join(invalid_df, "log_offset", "left_semi")
    )
    assert len(set(collect_sorted_tuples(invalid_df, "fault"))) == 5


def test_reanalysis_updates_only_analyzed_tokens_and_is_idempotent(
    spark, table, awkward_data, target
):
    results = table("sentence_results")
    tokenizer = build_longest_match_tokenizer(spark, awkward_data)
    assert maintenance.reanalyze_results(results, tokenizer, target).count() > 0
    written_df = read_standard_table(spark, target.latest(), "sentence_results")
    assert_same_rows(
        *(df.filter("status != 'analyzed'") for df in (written_df, results))
    )
    assert_same_rows(
        *(df.drop("tokens", "token_count") for df in (written_df, results))
    )
    assert maintenance.reanalyze_results(written_df, tokenizer, target).count() == 0


def test_reanalysis_counts_removed_all_null_token_as_change(
    spark, awkward_data, target
):
    tokens = [{"surface": "。", "lemma": "。"}, {}]
    stored_rows = [{"id": "s", "text": "。", "status": "analyzed", "tokens": tokens}]
    results = make_df(spark, schemas.RESULT, stored_rows)
    tokenizer = build_longest_match_tokenizer(spark, awkward_data)
    assert collect_sorted_tuples(
        maintenance.reanalyze_results(results, tokenizer, target)
    ) == [("s", 2, 1, 1)]


def test_backfill_updates_only_features_of_tokens_with_unchanged_spans(
    spark, awkward_data, target
):
    surfaces = ["𠮷", None, "食べた", "。", "食べ", "た", "食べた"]
    stored_row = {"id": "s", "text": "𠮷食べた。食べた食べた", "status": "analyzed"}
    stored_row["tokens"] = [{"surface": surface} for surface in surfaces]
    results = make_df(spark, schemas.RESULT, [stored_row])
    click = {"sentence_id": "s", "lemma": "old"}
    clicks = [
        click | {"id": surface, "surface": surface}
        for surface in ("食べた", "た", "猫")
    ]
    checks = make_df(spark, schemas.CHECK, clicks)
    tokenizer = build_longest_match_tokenizer(spark, awkward_data)

    report = maintenance.backfill_checks(checks, results, tokenizer, target)
    assert collect_sorted_tuples(
        report, "id", "state", "old_lemma", "lemma", "conjugation"
    ) == [
        ("た", "resplit", "old", "old", None),
        ("猫", "unlinked", "old", "old", None),
        ("食べた", "changed", "old", "食べる", "past"),
    ]
    written_df = read_standard_table(spark, target.folder.path, "word_checks")
    assert_same_rows(*(df.drop(*report.columns[3:]) for df in (written_df, checks)))
    rerun_report = maintenance.backfill_checks(written_df, results, tokenizer, target)
    assert collect_sorted_tuples(rerun_report, "state") == [
        ("resplit",),
        ("same",),
        ("unlinked",),
    ]
    assert_same_rows(
        read_standard_table(spark, target.folder.path, "word_checks"), written_df
    )


@pytest.fixture
def ship(spark, tmp_path):
    """Return a helper that logs (offset, id, lemma) clicks, ingests them and returns the table."""
    log = FileLog(spark, tmp_path / "log")
    checks = check_table(spark, tmp_path / "checks")

    def ingest_clicks(*clicks: tuple):
        messages = [
            make_message(offset, {"id": key, "lemma": lemma})
            for offset, key, lemma in clicks
        ]
        log.append(make_df(spark, schemas.LOG, messages))
        start_shipping_checks(
            log, checks, Run(str(tmp_path / "progress"))
        ).awaitTermination()
        return checks

    return ingest_clicks


def test_expiry_removes_superseded_rows_and_snapshots_and_ingestion_resumes(
    spark, ship, target, monkeypatch
):
    ship((1, "c1", "old"), (2, "c2", "kept"))
    checks = ship((5, "c1", "new"))
    for _ in range(2):
        target.publish_table(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PrunableFolder, "discard", lambda *_: 1 / 0)
        maintenance.expire_old_versions([checks])

    assert maintenance.expire_old_versions([checks], [target]) == []
    assert collect_sorted_tuples(checks.all_versions(), "id", "lemma") == [
        ("c1", "new"),
        ("c2", "kept"),
    ]
    assert [target.folder.child(name) for name in target.folder.names()] == [
        target.latest()
    ]
    folders = checks.folder.names()
    assert (
        maintenance.expire_old_versions([checks]) == []
        and checks.folder.names() == folders
    )
    resumed_df = ship((3, "c1", "late"), (6, "c3", "added")).read()
    assert collect_sorted_tuples(resumed_df, "lemma") == [
        ("added",),
        ("kept",),
        ("new",),
    ]


def test_expiry_reports_folders_from_previous_runs_without_deleting_them(
    ship, monkeypatch
):
    (previous_folder,) = ship((1, "c1", "old")).folder.names()
    monkeypatch.setattr(PrunableFolder, "_made_in_this_run", set())
    checks = ship((2, "c1", "new"))
    assert maintenance.expire_old_versions([checks]) == [
        checks.folder.child(previous_folder)
    ]
    assert collect_sorted_tuples(checks.all_versions(), "lemma") == [("new",), ("old",)]
