"""Test that streaming results match batch results across micro-batch splits, crashes and replays."""

import json
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    parse_utc,
    run_reference_sql,
    make_event,
    make_df,
    make_message,
    to_epoch_millis,
    collect_dicts,
    collect_sorted_tuples,
)
from wordtrail import schemas
from wordtrail.operators.analysis import ANALYSIS_FIELDS
from wordtrail.operators.intake import union_forwarded_events
from wordtrail.operators.records import decode_log
from wordtrail.plans.defaults import REPORT_PERIOD
from wordtrail.plans.inputs import build_longest_match_tokenizer
from wordtrail.sources.data_folder import read_table
from wordtrail.sources.feed import Feed, LandingFeed
from wordtrail.sources.folders import Folder
from wordtrail.sources.keyed import KeyedTable, check_table, list_table, result_table
from wordtrail.sources.logs import FileLog
from wordtrail.sources.tables import AppendOnlyTable
from wordtrail.streaming import Run, sentences, shipping
from wordtrail.streaming.alerts import RelookupAlerts
from wordtrail.streaming.counts import InteractionCounts, LearnerStats
from wordtrail.streaming.engagement import SentenceEngagement
from wordtrail.streaming.landing import start_landing
from wordtrail.streaming.runner import COALESCE_CACHED_PARTITIONS_CONF
from wordtrail.streaming.sessions import LiveSessions
from wordtrail.streaming.tallies import (
    CheckSeries,
    HotWords,
    PopularWords,
    stream_distinct_clicks,
)


class Scenarios:
    """Run each streaming job over several micro-batches, restarting after simulated crashes.

    Each public method is named after the reference query that its result must match.
    """

    def __init__(self, spark, data_dir: str, tables: dict, work_dir: Path) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.tables = tables
        self.work = work_dir
        self.out = str(work_dir / "out")
        self.batches = 3
        self.crashes = 0

    def intake_stream(self):
        check_log, sentence_log, rejection_log = logs = [
            FileLog(self.spark, f"{self.out}/{n}") for n in "abc"
        ]
        results = result_table(self.spark, f"{self.out}/results")
        results.max_parts = 1
        start = partial(sentences.start_intake, rejection_log=rejection_log)
        self._run(start, self._feed(), check_log, sentence_log, results)
        return union_forwarded_events(*(log.read() for log in logs))

    def analysis_stream(self):
        result_log = FileLog(self.spark, self.out)
        tokenizer = build_longest_match_tokenizer(self.spark, self.data_dir)
        self._run(
            sentences.start_analysis, self._log("sentence_log"), result_log, tokenizer
        )
        return decode_log(result_log.read(), schemas.RESULT).select(
            "log_offset", *ANALYSIS_FIELDS
        )

    def feed_to_result_table(self):
        table = result_table(self.spark, self.out)
        tokenizer = build_longest_match_tokenizer(self.spark, self.data_dir)
        self._run(sentences.start_sentence_flow, self._feed(), table, tokenizer)
        return table.read()

    def ship_results(self):
        table = result_table(self.spark, self.out)
        table.seed(read_table(self.spark, self.data_dir, "sentence_results"))
        self._run(shipping.start_shipping_results, self._log("result_log"), table)
        return table.read()

    def ship_checks(self):
        table = check_table(self.spark, self.out)
        log = self._log("check_log")
        table.max_parts = 3
        table.seed(read_table(self.spark, self.data_dir, "word_checks"))
        self._run(shipping.start_shipping_checks, log, table)
        self._run(shipping.start_shipping_checks, log, table, progress="replay")
        return table.read()

    def ship_recommendations(self):
        table = list_table(self.spark, self.out)
        self._run(shipping.start_shipping_lists, self._log("rec_log"), table)
        return table.read().select("user_id", F.inline_outer("recs"))

    def feed_to_learner_stats(self):
        return self._live(LearnerStats(self.spark, self.out), self._feed())

    def stream_checks_over_time(self):
        series = CheckSeries(
            self.spark, self.out, REPORT_PERIOD.chart_width(), REPORT_PERIOD
        )
        return self._live(series, self._log("check_log"))

    def stream_popular_words(self):
        return self._live(PopularWords(self.spark, self.out), self._log("check_log"))

    def stream_hot_words(self):
        source = AppendOnlyTable(
            self.spark, self.work / "in", schemas.CHECK, files_per_batch=1
        )
        checks_df = self._fill(source, "word_checks").stream()
        return self._live(HotWords(self.spark, self.out), checks_df)

    def stream_interaction_counts(self):
        counts = InteractionCounts(self.spark, self.out)
        counts.seed(read_table(self.spark, self.data_dir, "word_checks"))
        return self._live(counts, self._log("check_log"))

    def stream_study_sessions(self):
        return self._live(
            LiveSessions(self.spark, self.out, REPORT_PERIOD), self._log("check_log")
        )

    def stream_relookup_alerts(self):
        return self._live(RelookupAlerts(self.spark, self.out), self._log("check_log"))

    def stream_sentence_engagement(self):
        return self._live(SentenceEngagement(self.spark, self.out), self._feed())

    def _feed(self) -> Feed:
        return self._fill(
            Feed(self.spark, self.work / "in", files_per_batch=1), "event_feed"
        )

    def _log(self, table_name: str) -> FileLog:
        return self._fill(
            FileLog(self.spark, self.work / "in", files_per_batch=1), table_name
        )

    def _fill(self, source, table_name: str):
        for batch_id in range(self.batches):
            batch_df = make_df(
                self.spark,
                source.schema,
                self.tables[table_name][batch_id :: self.batches],
            )
            source.append(batch_df.coalesce(1))
        return source

    def _live(self, table, source):
        for attr in vars(table).values():
            if isinstance(attr, KeyedTable):
                attr.max_parts = 1
        self._run(table.start, source)
        return table.read()

    def _run(self, start, *args, progress: str = "progress") -> None:
        while True:
            try:
                start(*args, Run(str(self.work / progress))).awaitTermination()
                return
            except StreamingQueryException as error:
                if "power cut" not in str(error):
                    raise
                self.crashes += 1


JOBS = [name for name in vars(Scenarios) if not name.startswith("_")]


class TestCrashes:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, awkward_data, awkward_tables, tmp_path_factory):
        """Run the selected jobs concurrently, injecting a crash after each commit of batch 1."""
        original_commit = Folder.commit
        root_dir = tmp_path_factory.mktemp("crashes")

        def commit_then_crash(folder, batch, write):
            path = original_commit(folder, batch, write)
            if batch.number == 1:
                raise RuntimeError("power cut")
            return path

        def run_job(name: str):
            scenarios = Scenarios(spark, awkward_data, awkward_tables, root_dir / name)
            return getattr(scenarios, name)().toArrow(), scenarios.crashes

        job_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]
        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
            patch.setattr(Folder, "commit", commit_then_crash)
            yield {name: pool.submit(run_job, name) for name in job_names}

    @pytest.mark.parametrize("name", JOBS)
    def test_recovers_without_data_loss_or_duplicates(
        self, outcomes, awkward_data, name
    ):
        actual, crash_count = outcomes[name].result()
        assert crash_count > 0
        assert_same_rows(
            actual, run_reference_sql(awkward_data, name).select(actual.column_names)
        )


def test_intake_matches_reference_across_thirty_micro_batches(
    spark, awkward_data, awkward_tables, tmp_path
):
    scenarios = Scenarios(spark, awkward_data, awkward_tables, tmp_path)
    scenarios.batches = 30
    expected = run_reference_sql(awkward_data, "intake_stream")
    assert_same_rows(scenarios.intake_stream(), expected)
    rejections = (
        row for row in collect_dicts(expected.sort_by("feed_seq")) if row["reason"]
    )
    latest_text_by_id = {
        row["id"]: row["text"] for row in rejections if row["id"] is not None
    }
    results_df = result_table(spark, tmp_path / "out/results").read()
    assert dict(collect_sorted_tuples(results_df, "id", "text")) == latest_text_by_id


class FakeBrokerLog(FileLog):
    """A fake Kafka topic that assigns its own large offsets to messages."""

    def append(self, df, batch=None) -> None:
        offset = F.monotonically_increasing_id() + (
            (len(self.folder.names()) + 1) << 40
        )
        super().append(df.withColumn("log_offset", offset), batch)


def test_result_table_keeps_latest_event_whether_accepted_or_rejected(
    spark, awkward_data, tmp_path
):
    feed = Feed(spark, tmp_path / "feed")
    results = result_table(spark, tmp_path / "results")
    check_log, sentence_log, result_log = (
        FakeBrokerLog(spark, tmp_path / name) for name in "abc"
    )
    submissions = [("s1", "猫"), ("s1", "cat"), ("s2", "dog"), ("s2", "犬")]
    events = [
        make_event(n, {"id": sentence_id, "text": text})
        for n, (sentence_id, text) in enumerate(submissions)
    ]
    feed.append(make_df(spark, schemas.FEED, events))
    for start, *args in (
        (sentences.start_intake, feed, check_log, sentence_log, results),
        (
            sentences.start_analysis,
            sentence_log,
            result_log,
            build_longest_match_tokenizer(spark, awkward_data),
        ),
        (shipping.start_shipping_results, result_log, results),
    ):
        start(*args, Run(str(tmp_path / start.__name__))).awaitTermination()
    assert collect_sorted_tuples(results.read(), "id", "text") == [
        ("s1", "cat"),
        ("s2", "犬"),
    ]


@pytest.mark.parametrize(
    "start, open_table, record",
    [
        (shipping.start_shipping_results, result_table, {"id": "echoed"}),
        (shipping.start_shipping_checks, check_table, {"id": "echoed"}),
        (shipping.start_shipping_lists, list_table, {"user_id": "echoed"}),
    ],
)
def test_shipping_prints_records_only_when_echo_is_enabled(
    spark, tmp_path, capsys, start, open_table, record
):
    log = FileLog(spark, tmp_path / "log")
    table = open_table(spark, tmp_path / "table")
    log.append(make_df(spark, schemas.LOG, [make_message(1, record)]))
    for echo in (0, 5):
        start(log, table, Run(str(tmp_path / str(echo)), echo=echo)).awaitTermination()
        assert ("echoed" in capsys.readouterr().out) == bool(echo)


def test_client_files_are_ingested_exactly_once_in_order(
    spark, tmp_path, sql_settings, monkeypatch
):
    sql_settings({"spark.sql.files.maxPartitionBytes": "1000"})
    input_dir = tmp_path / "clients"
    feed = LandingFeed(spark, tmp_path / "feed")
    input_dir.mkdir()
    # Synthetic lines, some intentionally malformed. File names do not sort in arrival order.
    lines_by_file = {
        "z": [json.dumps({"id": n, "text": "猫"}) if n % 7 else "" for n in range(300)],
        "y": ["{}", "{}", " ", '{"cut', "a\rb\x00\u2028𠮷"],
        "x": [""],
        "w": ["", "last"],
    }

    def ingest_files(*file_names: str) -> list[tuple]:
        for name in file_names:
            (input_dir / name).write_bytes(
                "\n".join(lines_by_file[name]).encode() + b"\n"
            )
            os.utime(input_dir / name, (0, 1e9 + list(lines_by_file).index(name)))
        start_landing(
            str(input_dir), feed, Run(str(tmp_path / "progress")), 2
        ).awaitTermination()
        return collect_sorted_tuples(feed.read(), "feed_seq", "line_number", "payload")

    def commit_then_crash(*args, original_commit=Folder.commit):
        original_commit(*args)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Folder, "commit", commit_then_crash)
        ingest_files("z", "y")
    first = ingest_files("x")
    second = ingest_files("w")
    expected = [
        (n, line)
        for lines in lines_by_file.values()
        for n, line in enumerate(lines, 1)
        if line
    ]
    assert (
        [row[1:] for row in second] == expected
        and second[:-1] == first
        and ingest_files() == second
    )
    assert len({row[0] for row in second}) == len(second)
    assert Feed(spark, tmp_path / "feed").read().dropna().count() == len(expected)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that logs check events, runs a table's stream and collects its rows."""
    log = FileLog(spark, tmp_path / "log")
    offsets = iter(range(1000))

    def process_checks(table, *checks):
        log.append(
            make_df(
                spark,
                schemas.LOG,
                [make_message(next(offsets), check) for check in checks],
            )
        )
        table.start(log, Run(str(tmp_path / "progress"))).awaitTermination()
        return collect_sorted_tuples(table.read())

    return process_checks


def test_correction_reassigns_count_and_deletes_zero_count_pair(
    spark, tmp_path, deliver
):
    counts = InteractionCounts(spark, tmp_path / "counts")
    click = {"id": "c1", "user_id": "u"}
    assert deliver(counts, click | {"lemma": "猫"}, click | {"lemma": "猫"}) == [
        ("u", "猫", 1)
    ]
    assert deliver(counts, click | {"lemma": "犬"}) == [("u", "犬", 1)]


def test_small_batch_writes_one_file_and_preserves_session_config(
    spark, tmp_path, deliver
):
    counts = InteractionCounts(spark, tmp_path / "counts")
    deliver(
        counts, *({"id": str(n), "user_id": str(n), "lemma": "猫"} for n in range(50))
    )
    assert (
        len(counts.read().inputFiles()) == len(counts.clicks.read().inputFiles()) == 1
    )
    assert spark.conf.get(COALESCE_CACHED_PARTITIONS_CONF) == "false"


def test_hot_words_stream_deduplicates_redelivered_clicks(spark, tmp_path):
    log = FileLog(spark, tmp_path / "log")
    hot_words = HotWords(spark, tmp_path / "hot", days=2)
    for offset, click_id in enumerate(["c1", "c1", "c2"]):
        click = {"id": click_id, "lemma": "猫", "ts": to_epoch_millis("2024-03-02")}
        log.append(make_df(spark, schemas.LOG, [make_message(offset, click)]))
    hot_words.start(
        stream_distinct_clicks(log), Run(str(tmp_path / "progress"))
    ).awaitTermination()
    assert collect_sorted_tuples(hot_words.read()) == [
        (date(2024, 3, day), 1, "猫", 2) for day in (1, 2)
    ]


def test_late_click_merges_two_sessions(spark, tmp_path, deliver):
    def make_click(time: str) -> dict:
        return {
            "id": time,
            "user_id": "u",
            "lemma": "猫",
            "ts": to_epoch_millis(f"2024-03-01T{time}"),
        }

    sessions = LiveSessions(spark, tmp_path / "sessions")
    assert len(deliver(sessions, make_click("10:00"), make_click("11:00"))) == 2
    merged_session = (
        "u",
        parse_utc("2024-03-01T10:00"),
        parse_utc("2024-03-01T11:00"),
        3,
        1,
    )
    assert deliver(sessions, make_click("10:30"), make_click("11:00")) == [
        merged_session
    ]


def test_running_intake_routes_new_events_and_preserves_extra_fields(
    spark, tmp_path, capsys
):
    feed = Feed(spark, tmp_path / "feed")
    results = result_table(spark, tmp_path / "results")
    check_log = FileLog(spark, tmp_path / "checks")
    sentence_log = FileLog(spark, tmp_path / "sentences")
    check = '{ "event_type": "word_check", "lemma": "猫", "ts": "soon", "tab": 3 }'
    sentence = {
        "id": "s1",
        "text": " 猫\tだ ",
        "title": "題",
        "tab": [3],
        "reason": "forged",
    }
    events = [
        check,
        sentence,
        {"id": "s2", "text": "old"},
        {"id": "s2", "text": "new\n"},
    ]
    run_config = Run(str(tmp_path / "progress"), every="100 milliseconds", echo=10)
    query = sentences.start_intake(feed, check_log, sentence_log, results, run_config)
    try:
        feed.append(
            make_df(
                spark, schemas.FEED, [make_event(*row) for row in enumerate(events)]
            )
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(check_log.read(), "msg_key", "msg_value") == [
        ("猫".encode(), check.encode())
    ]
    (message,) = collect_dicts(sentence_log.read())
    expected = {
        "id": "s1",
        "text": "猫 だ",
        "title": "題",
        "tab": [3],
        "status": "accepted",
    }
    assert json.loads(message["msg_value"]) == expected
    assert collect_sorted_tuples(results.read(), "id", "text", "reason") == [
        ("s2", "new", "no_japanese")
    ]
    assert check in capsys.readouterr().out
