"""Tests for the column functions, using hand-picked inputs."""

from datetime import date, datetime, timedelta
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tests.support import parse_utc, make_df, collect_dicts
from wordtrail import schemas
from wordtrail.functions import display, grammar, text, times
from wordtrail.functions.times import Period


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(function, cases, data_type=schemas.STRING):
        df = make_df(
            spark,
            schemas.make_schema(value=data_type),
            [{"value": value} for value in cases],
        )
        results = collect_dicts(df.select(function(F.col("value")).alias("result")))
        assert dict(zip(cases, (row["result"] for row in results))) == cases

    return assert_cases


def test_only_ascii_controls_and_spaces_are_normalized(check):
    cases = {
        None: None,
        " \t\n": "",
        "  猫が\t\n好き  ": "猫が 好き",
        "a\b \f\x00\x7fb": "a b",
    }
    cases |= {"\u3000猫\xa0": "\u3000猫\xa0", "\x85": "\x85"}
    check(text.normalize_text, cases)
    check(lambda value: text.normalize_text(text.normalize_text(value)), cases)


def test_has_japanese_matches_single_code_point_range(check):
    matching = dict.fromkeys(["你好", "abc。", "\u3000", "鿿"], True)
    check(
        text.has_japanese,
        matching | dict.fromkeys(["⿿", "ꀀ", "ｶﾀｶﾅ", "𠮷", "안녕"], False),
    )


def test_is_visible_is_false_for_blank_text(check):
    blank = dict.fromkeys(["", "\t\n\x0b\f\r", "\u3000\xa0 \ufeff"], False)
    check(
        text.is_visible, blank | dict.fromkeys([" 。", "\x1f", "\x85", "\u200b"], True)
    )


def test_url_host_extracts_host_from_http_urls(check):
    hostless = dict.fromkeys(
        [None, "", "https:///x", "ftp://a", " http://a", "httpſ://a"], ""
    )
    check(text.url_host, hostless | {"HTTPS://A.É:80/x": "a.É", "http://a b#c": "a b"})


def test_dictionary_url_percent_encodes_lemma(check):
    lemmas = [*map(chr, range(128)), "食べる", "𠮷", "%21", "a+b c"]
    prefix = display.DICTIONARY_SEARCH_URL
    check(display.dictionary_url, {w: prefix + quote(w, safe="!*'()") for w in lemmas})


def test_display_label_formatting(check):
    check(display.form_label, {"命令形": "命令形 (imperative)", "語幹": "語幹", "": ""})
    check(
        display.conjugation_label,
        {"": "base form (no conjugation)", "past": "past", None: None},
    )
    scores = {
        3.0: "3",
        -0.0: "0",
        0.999: "1.00",
        -1.26: "-1.26",
        3e10: "30000000000",
        None: None,
    }
    check(display.score_label, scores, DoubleType())


def test_pos_and_conjugation_mappings(check):
    check(
        grammar.pos_english, {"補助記号": "symbol", "固有": "固有", "*": "", None: ""}
    )
    check(
        grammar.ending_meaning,
        {"だ": "past", "られ": "potential/passive", "まし": None},
    )
    check(
        grammar.conjugation_meanings,
        {"a · b · a ·  · c ": ["a", "b", "c "], "": [], None: None},
    )


def test_utc_functions_ignore_session_time_zone(check):
    timestamps = [
        parse_utc("1969-12-31T23:59:59.999999"),
        parse_utc("2024-03-10T02:30"),
        parse_utc("2024-03-11"),
    ]

    def assert_outputs(function, *expected):
        check(function, dict(zip(timestamps, expected)), schemas.TIMESTAMP)

    assert_outputs(
        times.utc_day, date(1969, 12, 31), date(2024, 3, 10), date(2024, 3, 11)
    )
    assert_outputs(
        times.utc_week, date(1969, 12, 29), date(2024, 3, 4), date(2024, 3, 11)
    )
    assert_outputs(
        times.utc_minute_label,
        "1969-12-31 23:59",
        "2024-03-10 02:30",
        "2024-03-11 00:00",
    )


def test_timestamps_outside_years_1_to_9999_are_null(check):
    min_ms, max_ms = -62135596800000, 253402300799999
    cases = {
        min_ms - 1: None,
        min_ms: min_ms,
        max_ms: max_ms,
        max_ms + 1: None,
        2**63 - 1: None,
    }
    check(
        lambda ms: F.unix_millis(times.timestamp_from_millis(ms)), cases, schemas.BIGINT
    )


@pytest.mark.parametrize(
    "length, width",
    [
        (timedelta(minutes=199), timedelta(minutes=1)),
        (timedelta(minutes=200), timedelta(minutes=5)),
        (timedelta(days=7), timedelta(hours=1)),
        (timedelta(days=90), timedelta(hours=12)),
        (timedelta(days=9000), timedelta(days=7)),
    ],
)
def test_chart_width_yields_at_most_200_buckets_when_possible(length, width):
    assert (
        Period(parse_utc("2024-01-01"), parse_utc("2024-01-01") + length).chart_width()
        == width
    )


def test_period_rejects_naive_or_reversed_bounds():
    with pytest.raises(ValueError, match="time zone"):
        Period.trailing(datetime(2024, 1, 1))
    with pytest.raises(ValueError, match="before it starts"):
        Period(parse_utc("2024-01-02"), parse_utc("2024-01-01"))
