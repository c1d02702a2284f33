"""Command-line interface with a subcommand for each job and one for running predefined queries."""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordtrail.functions.times import Period
from wordtrail.jobs import maintenance, publishing, training
from wordtrail.kernels.taggers import load_mecab
from wordtrail.models.recommender import Settings
from wordtrail.operators.audits import LOG_RULES
from wordtrail.operators.lists import get_requesting_users, build_learner_panel
from wordtrail.operators.tokenizers import (
    DictionaryTokenizer,
    ExternalTokenizer,
    Tokenizer,
)
from wordtrail.plans.catalog import get_all_queries
from wordtrail.session import build_session
from wordtrail.sources.data_folder import read_standard_table, read_checks
from wordtrail.sources.feed import Feed, LandingFeed
from wordtrail.sources.keyed import (
    EXPIRE_MINUTES_CONF,
    check_table,
    list_table,
    result_table,
)
from wordtrail.sources.logs import Log, open_log
from wordtrail.sources.snapshots import Snapshots
from wordtrail.streaming import Run, sentences, shipping
from wordtrail.streaming.alerts import RelookupAlerts
from wordtrail.streaming.counts import InteractionCounts, LearnerStats
from wordtrail.streaming.engagement import SentenceEngagement
from wordtrail.streaming.landing import start_landing
from wordtrail.streaming.sessions import LiveSessions
from wordtrail.streaming.tallies import (
    CheckSeries,
    HotWords,
    PopularWords,
    stream_distinct_clicks,
)

Command = Callable[[SparkSession, Namespace], StreamingQuery | None]

STORES = {
    "results": (result_table, shipping.start_shipping_results),
    "checks": (check_table, shipping.start_shipping_checks),
    "lists": (list_table, shipping.start_shipping_lists),
}


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


LOG_ADDRESS_HELP = "a folder, or kafka://host:port/topic"
OPTIONS = {
    "query": dict(
        choices=sorted(get_all_queries()), metavar="QUERY", help="one of: %(choices)s"
    ),
    "store": dict(choices=STORES),
    "--data": dict(required=True, help="data folder"),
    "--feed": dict(required=True, help="folder of landed events"),
    "--feed-format": dict(choices=("json", "parquet"), default="json"),
    "--lines": dict(required=True, help="text files with one JSON event per line"),
    "--log": dict(required=True, help=LOG_ADDRESS_HELP),
    "--check-log": dict(required=True, help=LOG_ADDRESS_HELP),
    "--sentence-log": dict(required=True, help=LOG_ADDRESS_HELP),
    "--result-log": dict(required=True, help=LOG_ADDRESS_HELP),
    "--rec-log": dict(required=True, help=LOG_ADDRESS_HELP),
    "--rejection-log": dict(
        help=f"also log every rejected sentence to {LOG_ADDRESS_HELP}"
    ),
    "--checks": dict(required=True, help="check table"),
    "--results": dict(required=True, help="result table"),
    "--requests": dict(required=True, help="table of the clients' reads"),
    "--lists": dict(required=True, help="list table"),
    "--asking": dict(
        help="table of the clients' reads: serve all who asked, not one user"
    ),
    "--taps": dict(required=True, help="table of raw clicks"),
    "--table": dict(required=True, help="folder that the job keeps current"),
    "--seed": dict(help="Parquet table whose rows a new table starts from"),
    "--out": dict(required=True, help="folder that gets a new version of the output"),
    "--model": dict(required=True, help="folder that gets a new version of the model"),
    "--progress": dict(required=True, help="checkpoint folder to resume from"),
    "--every": dict(
        help="keep running at this interval, e.g. '1 second' (default: catch up once)"
    ),
    "--echo": dict(
        type=int, default=0, help="print this many records of each micro-batch"
    ),
    "--batch-limit": dict(
        type=int, help="most files, or Kafka messages, in one micro-batch"
    ),
    "--expire-minutes": dict(
        type=float, help="remove what this run merged away after this time"
    ),
    "--tagger": dict(
        type=resolve_name, help="module:function that loads an outside tagger"
    ),
    "--lexicon": dict(
        help="dictionary table to split by (default: --tagger, or else MeCab)"
    ),
    "--links": dict(
        help="table of link costs: split by lowest cost, not by longest match"
    ),
    "--factors": dict(type=int, default=Settings.factors),
    "--regularisation": dict(type=float, default=Settings.regularisation),
    "--blocks": dict(
        type=int, default=Settings.blocks, help="about one per five million pairs"
    ),
    "--end": dict(type=instant, help="end of the period (default: now)"),
    "--days": dict(type=int, help="length of the period (default: 90)"),
    "--user": dict(help="show only this user's checks"),
    "--zone": dict(help="the viewer's time zone, e.g. Asia/Tokyo"),
    "--cutoff": dict(type=instant, help="train only on the checks before this time"),
    "--bucket-minutes": dict(
        type=int, default=720, help="width of a bucket (default: 720)"
    ),
    "--delimiter": dict(default=","),
    "--save": dict(
        help="write the result to this folder instead of showing its first rows"
    ),
}
FEED_OPTIONS = ("--feed", "--feed-format")
STREAM_OPTIONS = (
    "--progress",
    "--every",
    "--echo",
    "--batch-limit",
    "--expire-minutes",
)
TAGGER_OPTIONS = ("--tagger", "--lexicon", "--links")
TRAINING_OPTIONS = (
    "--check-log",
    "--rec-log",
    "--model",
    "--factors",
    "--regularisation",
    "--blocks",
)

COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand with the given options."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


@command(
    "query",
    "--data",
    "--save",
    "--end",
    "--days",
    "--user",
    "--zone",
    "--cutoff",
    "--tagger",
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data directory."""
    query = get_all_queries()[args.query]
    supported_params = inspect.signature(query).parameters.keys()
    cli_params = dict(
        user_id=args.user, zone=args.zone, cutoff=args.cutoff, load_tagger=args.tagger
    )
    cli_params["period"] = (
        _get_period(args)
        if args.end or args.days or "period" in supported_params
        else None
    )
    query_params = {
        name: value for name, value in cli_params.items() if value is not None
    }
    if unsupported_params := query_params.keys() - supported_params:
        raise SystemExit(
            f"{args.query} takes no {' or '.join(sorted(unsupported_params))}."
        )
    _save_or_show(query(spark, args.data, **query_params), args)


@command("--lines", *FEED_OPTIONS, *STREAM_OPTIONS)
def land_events(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Ingest lines from a directory of client files into the feed, exactly once and in order."""
    feed = LandingFeed(spark, args.feed, args.feed_format)
    return start_landing(args.lines, feed, _run(args), args.batch_limit)


@command("--lines", *FEED_OPTIONS)
def load_events(spark: SparkSession, args: Namespace) -> None:
    """Append raw JSON event files to the feed, even if they were already ingested."""
    _feed(spark, args).load_lines(args.lines)


@command(*FEED_OPTIONS, "--out")
def stamp_events(spark: SparkSession, args: Namespace) -> None:
    """Copy a feed, filling in missing event IDs and timestamps."""
    publishing.stamp_events(_feed(spark, args).read(), Snapshots(spark, args.out))


@command("--taps", "--results", *FEED_OPTIONS)
def emit_checks(spark: SparkSession, args: Namespace) -> None:
    """Resolve raw taps into check events and append them to the feed."""
    taps_df = read_standard_table(spark, args.taps, "token_taps")
    publishing.emit_checks(taps_df, _read_results(spark, args), _feed(spark, args))


@command(
    *FEED_OPTIONS,
    "--check-log",
    "--sentence-log",
    "--results",
    "--rejection-log",
    *STREAM_OPTIONS,
)
def intake(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Route checks and Japanese sentences to their logs, and rejections to the result table."""
    logs = _log(spark, args, "check_log"), _log(spark, args, "sentence_log")
    results = result_table(spark, args.results)
    rejection_log = _log(spark, args, "rejection_log") if args.rejection_log else None
    return sentences.start_intake(
        _feed(spark, args), *logs, results, _run(args), rejection_log
    )


@command("--sentence-log", "--result-log", *TAGGER_OPTIONS, *STREAM_OPTIONS)
def analyze(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Tokenize each sentence in the sentence log and publish the tokens to the result log."""
    logs = _log(spark, args, "sentence_log"), _log(spark, args, "result_log")
    return sentences.start_analysis(*logs, _build_tokenizer(spark, args), _run(args))


@command("store", "--log", "--table", "--seed", *STREAM_OPTIONS)
def ship(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Upsert results, checks or recommendation lists from a log into the corresponding table."""
    open_table, start_stream = STORES[args.store]
    table = open_table(spark, args.table)
    if args.seed:
        table.seed(spark.read.schema(table.schema).parquet(args.seed))
    return start_stream(_log(spark, args, "log"), table, _run(args))


@command(*FEED_OPTIONS, "--results", *TAGGER_OPTIONS, *STREAM_OPTIONS)
def sentence_flow(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update the result table directly from the feed."""
    results = result_table(spark, args.results)
    tokenizer = _build_tokenizer(spark, args)
    return sentences.start_sentence_flow(
        _feed(spark, args), results, tokenizer, _run(args)
    )


@command(*FEED_OPTIONS, "--table", *STREAM_OPTIONS)
def click_flow(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update the check table and per-user statistics directly from the feed."""
    return LearnerStats(spark, args.table).start(_feed(spark, args), _run(args))


@command(*TRAINING_OPTIONS)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train the recommender on the full check log, save the model and publish recommendations."""
    logs = _log(spark, args, "check_log"), _log(spark, args, "rec_log")
    training.train_and_publish(*logs, args.model, _settings(args))


@command(*TRAINING_OPTIONS, "--table", "--progress", "--requests", "--checks", "--out")
def retrain_and_serve(spark: SparkSession, args: Namespace) -> None:
    """Retrain the model, upsert the new recommendation lists and serve all requesting users."""
    responses_df = training.retrain_and_serve(
        check_log=_log(spark, args, "check_log"),
        list_log=_log(spark, args, "rec_log"),
        list_table=list_table(spark, args.table),
        model_path=args.model,
        progress=args.progress,
        requests=read_standard_table(spark, args.requests, "panel_requests"),
        checks=_read_checks(spark, args),
        settings=_settings(args),
    )
    Snapshots(spark, args.out).publish_table(responses_df)


@command("--checks", "--lists", "--user", "--asking", "--save")
def serve(spark: SparkSession, args: Namespace) -> None:
    """Build the side panel for one user or all requesting users from the check and list tables."""
    if (args.user is None) == (args.asking is None):
        raise SystemExit("Give either --user or --asking.")
    users = args.user
    if args.asking:
        users = get_requesting_users(
            read_standard_table(spark, args.asking, "panel_requests")
        )
    recommendations_df = list_table(spark, args.lists).read()
    _save_or_show(
        build_learner_panel(users, recommendations_df, _read_checks(spark, args)), args
    )


@command("--checks", "--out", "--end", "--days")
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh every panel of the dashboard."""
    period = _get_period(args)
    target = Snapshots(spark, args.out)
    publishing.refresh_dashboard(
        read_checks(spark, args.checks, period), period, target
    )


@command("--checks", "--results", "--out", "--delimiter")
def flashcards(spark: SparkSession, args: Namespace) -> None:
    """Export each user's most-checked words as delimited text."""
    target = Snapshots(spark, args.out)
    checks_df = _read_checks(spark, args)
    results_df = _read_results(spark, args)
    publishing.export_flashcards(checks_df, results_df, target, args.delimiter)


@command("--check-log", "--table", "--bucket-minutes", *STREAM_OPTIONS)
def live_series(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update click and user counts per time bucket."""
    series = CheckSeries(spark, args.table, timedelta(minutes=args.bucket_minutes))
    return series.start(_log(spark, args, "check_log"), _run(args))


@command("--check-log", "--table", *STREAM_OPTIONS)
def live_popular_words(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update the popular words used for cold-start recommendations."""
    return PopularWords(spark, args.table).start(
        _log(spark, args, "check_log"), _run(args)
    )


@command("--check-log", "--table", *STREAM_OPTIONS)
def live_hot_words(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update the top words in each seven-day sliding window."""
    clicks_df = stream_distinct_clicks(_log(spark, args, "check_log"))
    return HotWords(spark, args.table).start(clicks_df, _run(args))


@command("--check-log", "--table", "--seed", *STREAM_OPTIONS)
def live_counts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update click counts per user and word."""
    counts = InteractionCounts(spark, args.table)
    if args.seed:
        counts.seed(read_standard_table(spark, args.seed, "word_checks"))
    return counts.start(_log(spark, args, "check_log"), _run(args))


@command("--check-log", "--table", *STREAM_OPTIONS)
def live_sessions(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update each user's study sessions."""
    return LiveSessions(spark, args.table).start(
        _log(spark, args, "check_log"), _run(args)
    )


@command("--check-log", "--table", *STREAM_OPTIONS)
def live_alerts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Emit an alert when a user clicks the same word for the third time."""
    return RelookupAlerts(spark, args.table).start(
        _log(spark, args, "check_log"), _run(args)
    )


@command(*FEED_OPTIONS, "--table", *STREAM_OPTIONS)
def live_engagement(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update click counts per accepted sentence."""
    return SentenceEngagement(spark, args.table).start(_feed(spark, args), _run(args))


@command("--sentence-log", "--check-log", "--result-log", "--rec-log", "--out")
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine invalid messages from the four logs, recording the failure reason for each."""
    log_dfs = {name: _log(spark, args, name).read() for name in LOG_RULES}
    maintenance.quarantine_invalid_messages(log_dfs, Snapshots(spark, args.out))


@command("--results", "--out", *TAGGER_OPTIONS)
def reanalyze(spark: SparkSession, args: Namespace) -> None:
    """Write a retokenized copy of the result table after a dictionary change."""
    target = Snapshots(spark, args.out)
    changed_df = maintenance.reanalyze_results(
        _read_results(spark, args), _build_tokenizer(spark, args), target
    )
    print(f"The words of {changed_df.count()} sentences changed.")


@command("--checks", "--results", "--out", *TAGGER_OPTIONS)
def backfill_checks(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the check table with recomputed word features after a dictionary change."""
    input_dfs = (_read_checks(spark, args), _read_results(spark, args))
    target = Snapshots(spark, args.out)
    outcomes_df = maintenance.backfill_checks(
        *input_dfs, _build_tokenizer(spark, args), target
    )
    outcomes_df.groupBy("state").count().show()


@command("--results", "--result-log")
def republish(spark: SparkSession, args: Namespace) -> None:
    """Republish stored results to a log to rebuild or migrate the result table."""
    table = result_table(spark, args.results)
    results_df = (
        table.read(with_version=True) if table.exists() else _read_results(spark, args)
    )
    publishing.republish_results(results_df, _log(spark, args, "result_log"))


@command("--checks", "--out")
def checks_by_day(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the check table partitioned by day."""
    maintenance.compact_checks_by_day(
        _read_checks(spark, args), Snapshots(spark, args.out)
    )


@command("store", "--table")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a keyed table and print its superseded subdirectories."""
    table = STORES[args.store][0](spark, args.table)
    table.compact()
    print(*table.superseded(), sep="\n")


def parse(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, setting ``command`` to the subcommand's handler."""
    parser = argparse.ArgumentParser(prog="wordtrail", description=__doc__)
    parser.set_defaults(batch_limit=None, expire_minutes=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and, if it starts a streaming query, wait for the query to terminate."""
    args = parse(argv)
    spark = build_session(f"wordtrail {args.command.__name__}")
    if args.expire_minutes is not None:
        spark.conf.set(EXPIRE_MINUTES_CONF, str(args.expire_minutes))
    query = args.command(spark, args)
    if query:
        query.awaitTermination()


def _feed(spark: SparkSession, args: Namespace) -> Feed:
    return Feed(spark, args.feed, args.feed_format, args.batch_limit)


def _log(spark: SparkSession, args: Namespace, option: str) -> Log:
    return open_log(spark, getattr(args, option), args.batch_limit)


def _get_period(args: Namespace) -> Period:
    return Period.trailing(args.end or datetime.now(UTC), args.days or 90)


def _read_checks(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_standard_table(spark, args.checks, "word_checks")


def _read_results(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_standard_table(spark, args.results, "sentence_results")


def _run(args: Namespace) -> Run:
    return Run(args.progress, args.every, args.echo)


def _settings(args: Namespace) -> Settings:
    return Settings(args.factors, args.regularisation, blocks=args.blocks)


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        Snapshots(df.sparkSession, args.save).publish_table(df)
    else:
        df.show(50)


def _build_tokenizer(spark: SparkSession, args: Namespace) -> Tokenizer:
    if not args.lexicon:
        return ExternalTokenizer(spark, args.tagger or load_mecab)
    link_costs_df = (
        read_standard_table(spark, args.links, "pos_links") if args.links else None
    )
    return DictionaryTokenizer(
        read_standard_table(spark, args.lexicon, "lexicon"), link_costs_df
    )
