"""Tests for dashboard panel parameters, using a small set of word checks."""

from datetime import date, timedelta

import pytest

from tests.support import parse_utc, make_df, collect_sorted_tuples
from wordtrail import schemas
from wordtrail.functions.times import Period
from wordtrail.operators import dashboard

PERIOD = Period(parse_utc("2024-01-01"), parse_utc("2024-01-04"))
FIELDS = ("user_id", "lemma", "pos_en", "conjugation", "ts")
CHECKS = [
    ("u1", "食べる", "verb", "past", parse_utc("2024-01-01")),
    ("u1", "食べる", "verb", "negative · past", parse_utc("2024-01-01T01:00")),
    ("u1", "猫", "noun", "", parse_utc("2024-01-03")),
    ("u2", "猫", "noun", "", parse_utc("2024-01-03T01:00")),
    ("u2", "読む", "verb", "te-form", parse_utc("2024-01-03T02:00")),
    ("", "猫", "noun", "", parse_utc("2024-01-04")),
    ("u2", None, None, None, parse_utc("2024-01-04")),
    ("u1", "読む", "verb", "past", parse_utc("2023-01-01")),
    ("u1", "読む", "verb", "past", None),
]


@pytest.fixture(scope="module")
def checks(spark):
    return make_df(spark, schemas.CHECK, [dict(zip(FIELDS, row)) for row in CHECKS])


def test_top_words_with_and_without_user_filter(checks):
    assert collect_sorted_tuples(dashboard.top_words(checks, PERIOD, k=2)) == [
        (1, "猫", 3),
        (2, "食べる", 2),
    ]
    assert collect_sorted_tuples(dashboard.top_words(checks, PERIOD, "u2")) == [
        (1, "猫", 1),
        (2, "読む", 1),
    ]
    assert collect_sorted_tuples(dashboard.top_words(checks, PERIOD, "")) == [
        (1, "猫", 1)
    ]


def test_top_conjugations_can_exclude_base_form(checks):
    all_forms = dashboard.top_conjugations(checks, PERIOD, "u2")
    assert collect_sorted_tuples(all_forms) == [(1, "", 1), (2, "te-form", 1)]
    inflected_forms = dashboard.top_conjugations(
        checks, PERIOD, "u2", include_base_form=False
    )
    assert collect_sorted_tuples(inflected_forms) == [(1, "te-form", 1)]


def test_pos_shares_are_normalized_over_top_k(checks):
    assert collect_sorted_tuples(dashboard.pos_distribution(checks, PERIOD, k=1)) == [
        (1, "noun", 3, 1.0)
    ]


def test_checks_over_time_uses_custom_bucket_width(checks):
    series = dashboard.checks_over_time(checks, PERIOD, "u1", timedelta(days=1))
    assert [count for _, count in collect_sorted_tuples(series)] == [2, 0, 1, 0]


def test_daily_checks_respect_time_zone_and_sum_to_total(checks):
    assert collect_sorted_tuples(dashboard.total_checks(checks, PERIOD)) == [(7,)]
    assert [
        row[1] for row in collect_sorted_tuples(dashboard.daily_checks(checks, PERIOD))
    ] == [2, 0, 3, 2]
    assert collect_sorted_tuples(
        dashboard.daily_checks(checks, PERIOD, "America/Noronha")
    ) == [
        (date(2023, 12, 31), 2, 7),
        (date(2024, 1, 1), 0, 7),
        (date(2024, 1, 2), 2, 7),
        (date(2024, 1, 3), 3, 7),
    ]
