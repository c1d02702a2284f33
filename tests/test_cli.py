"""End-to-end tests for the CLI commands, chained as they are in a deployment."""

import json
import re
import shlex
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    run_reference_sql,
    to_epoch_millis,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
    write_data_dir,
)
from wordtrail import cli
from wordtrail.plans.dashboard.queries import top_words
from wordtrail.sources.keyed import list_table, result_table
from wordtrail.sources.snapshots import Snapshots

README = Path(__file__).parents[1] / "README.md"
INPUT_TABLES = {
    "--feed": "event_feed",
    "--check-log": "check_log",
    "--sentence-log": "sentence_log",
    "--result-log": "result_log",
    "--rec-log": "rec_log",
    "--checks": "word_checks",
    "--seed": "word_checks",
    "--results": "sentence_results",
    "--requests": "panel_requests",
    "--taps": "token_taps",
    "--lexicon": "lexicon",
    "--links": "pos_links",
}
OUTPUT_OPTION_BY_COMMAND = {
    "sentence-flow": "--results",
    "retrain-and-serve": "--rec-log",
    "emit-checks": "--feed",
    "republish": "--result-log",
}


def run_cli(command: str) -> None:
    cli.main(shlex.split(command))


def test_pipeline_builds_results_dashboard_and_recommendations(
    spark, awkward_data, tmp_path
):
    click = {
        "event_type": "word_check",
        "user_id": "u1",
        "ts": to_epoch_millis("2024-04-02"),
    }
    events = [
        {"id": "s1", "text": " 食べた。\n"},
        {"id": "s2", "text": "hello"},
        {"id": "s3"},
    ]
    events += [click | {"id": f"c{i}", "lemma": "食べる"} for i in (1, 2, 2)]
    (tmp_path / "incoming").mkdir()
    (tmp_path / "incoming/events.jsonl").write_text("\n".join(map(json.dumps, events)))
    shutil.copy(f"{awkward_data}/lexicon.parquet", tmp_path)
    for command in (
        "land-events --lines @/incoming --feed @/feed --progress @/p0",
        "load-events --lines @/incoming/events.jsonl --feed @/feed",
        "intake --feed @/feed --check-log @/checks --sentence-log @/sentences"
        " --results @/sentence_results.parquet --progress @/p1",
        "analyze --sentence-log @/sentences --result-log @/results"
        " --lexicon @/lexicon.parquet --progress @/p2",
        "ship results --log @/results --table @/sentence_results.parquet --progress @/p3",
        "ship checks --log @/checks --table @/word_checks.parquet --progress @/p4",
        "compact checks --table @/word_checks.parquet",
        "train --check-log @/checks --rec-log @/recs --model @/model --factors 2",
        "ship lists --log @/recs --table @/lists --progress @/p5",
        "dashboard --checks @/word_checks.parquet --out @/dashboard --end 2024-04-03 --days 7",
        "report top_words --data @ --save @/top --end 2024-04-02T09:00+09:00 --user u1",
        "report learner_stats --data @ --save @/stats --user u1",
        "serve --checks @/word_checks.parquet --lists @/lists --user u1 --save @/panel",
    ):
        run_cli(command.replace("@", str(tmp_path)))

    def read_latest_snapshot(name: str):
        return spark.read.parquet(Snapshots(spark, tmp_path / name).latest())

    results = result_table(spark, tmp_path / "sentence_results.parquet").read()
    assert collect_sorted_tuples(results, "id", "status", "tokens.conjugation") == [
        ("s1", "analyzed", ["past", ""]),
        ("s2", "rejected", None),
    ]
    assert collect_sorted_tuples(read_latest_snapshot("top")) == [(1, "食べる", 2)]
    assert collect_sorted_tuples(
        read_latest_snapshot("dashboard").filter("panel = 'total'"), "checks"
    ) == [(2,)]
    (stored_recs,) = collect_dicts(list_table(spark, tmp_path / "lists").read())
    assert (stored_recs["user_id"], stored_recs["recs"][0]["lemma"]) == ("u1", "食べる")
    assert collect_sorted_tuples(read_latest_snapshot("stats"), "term", "checks") == [
        ("食べる", 2)
    ]
    assert collect_sorted_tuples(read_latest_snapshot("panel"), "section", "term") == [
        ("stored", "食べる"),
        ("word", "食べる"),
    ]


def test_dashboard_matches_reference_after_partitioning_by_day_twice(
    spark, awkward_data, tmp_path
):
    partitioned_path = tmp_path / "word_checks.parquet"
    output_path = tmp_path / "dashboard"
    for _ in range(2):
        run_cli(
            f"checks-by-day --checks {awkward_data}/word_checks.parquet --out {partitioned_path}"
        )
    run_cli(
        f"dashboard --checks {partitioned_path} --out {output_path} --end 2024-05-01"
    )
    expected = run_reference_sql(awkward_data, "dashboard_refresh")
    panels = spark.read.parquet(Snapshots(spark, output_path).latest())
    assert_same_rows(panels.select(expected.column_names), expected)
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(
        top_words(spark, str(tmp_path))
    )


def test_report_defaults_to_last_90_days(spark, tmp_path):
    ages = [-1, 1, 89, 91]
    checks = [
        {"id": str(age), "ts": datetime.now(UTC) - timedelta(days=age)} for age in ages
    ]
    data_dir = write_data_dir(tmp_path, word_checks=checks)
    run_cli(f"report total_checks --data {data_dir} --save {data_dir}/total")
    assert collect_sorted_tuples(
        spark.read.parquet(Snapshots(spark, f"{data_dir}/total").latest())
    ) == [(2,)]


@pytest.mark.parametrize(
    "name",
    [
        "stamp-events",
        "sentence-flow",
        "click-flow",
        "retrain-and-serve",
        "flashcards",
        "live-series",
        "live-popular-words",
        "live-hot-words",
        "live-counts",
        "live-sessions",
        "live-alerts",
        "live-engagement",
        "quarantine",
        "reanalyze",
        "backfill-checks",
        "checks-by-day",
        "emit-checks",
        "republish",
    ],
)
def test_command_writes_nonempty_output(spark, awkward_data, tmp_path, name):
    inputs = {
        option: f"{awkward_data}/{table}.parquet"
        for option, table in INPUT_TABLES.items()
    }
    outputs = [
        "--out",
        "--table",
        "--model",
        "--progress",
        OUTPUT_OPTION_BY_COMMAND.get(name, "--out"),
    ]
    values = inputs | {option: tmp_path / option for option in outputs}
    values["--feed-format"] = "parquet"
    options = cli.COMMANDS[getattr(cli, name.replace("-", "_"))]
    cli.main(
        [
            name,
            *(f"{option}={values[option]}" for option in options if option in values),
        ]
    )
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    row_counts += [
        len(file.read_bytes().splitlines()) - 1 for file in tmp_path.rglob("*.csv")
    ]
    assert sum(row_counts) > 0


@pytest.mark.parametrize(
    "function", cli.COMMANDS, ids=lambda function: function.__name__
)
def test_command_help_includes_docstring(function, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.parse([function.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and function.__doc__[:20] in capsys.readouterr().out


def test_report_rejects_unsupported_option(spark, awkward_data):
    with pytest.raises(SystemExit, match="takes no user_id"):
        run_cli(f"report pos_distribution --data {awkward_data} --user u1")


def test_readme_commands_parse():
    text = README.read_text("utf-8").replace("\\\n", " ")
    commands = re.findall(r"^python -m wordtrail ([a-z].*)$", text, re.MULTILINE)
    assert commands and all(cli.parse(shlex.split(command)) for command in commands)


def test_readme_lists_every_query():
    text = README.read_text("utf-8")
    assert [
        name for name in cli.OPTIONS["query"]["choices"] if f"`{name}`" not in text
    ] == []
