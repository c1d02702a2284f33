"""Helpers that build job inputs from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wordtrail import schemas
from wordtrail.operators.tokenizers import DictionaryTokenizer
from wordtrail.session import scratch_path
from wordtrail.sources.data_folder import read_table, table_path
from wordtrail.sources.feed import Feed
from wordtrail.sources.folders import Folder
from wordtrail.sources.logs import FileLog
from wordtrail.sources.tables import AppendOnlyTable


def open_archived_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Open the event feed archived as Parquet in the data directory."""
    return Feed(spark, _require_table_path(spark, data_dir, "event_feed"), "parquet")


def replay_to_landing_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Replay the archived events unchanged into a new JSON landing directory and return its feed."""
    feed = Feed(spark, scratch_path(spark, "landed-events"))
    feed.append(open_archived_feed(spark, data_dir).read())
    return feed


def stored_log(spark: SparkSession, data_dir: str, table_name: str) -> FileLog:
    """Open one of the four keyed logs in the data directory."""
    return FileLog(spark, _require_table_path(spark, data_dir, table_name))


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an append-only table as a streaming DataFrame."""
    table = AppendOnlyTable(
        spark,
        _require_table_path(spark, data_dir, table_name),
        schemas.TABLES[table_name],
    )
    return table.stream()


def build_longest_match_tokenizer(
    spark: SparkSession, data_dir: str
) -> DictionaryTokenizer:
    """Build a tokenizer that picks the longest matching lexicon entry at each position."""
    return DictionaryTokenizer(read_table(spark, data_dir, "lexicon"))


def build_lowest_cost_tokenizer(
    spark: SparkSession, data_dir: str
) -> DictionaryTokenizer:
    """Build a tokenizer that picks the segmentation with the lowest total word and link cost."""
    links = read_table(spark, data_dir, "pos_links")
    return DictionaryTokenizer(read_table(spark, data_dir, "lexicon"), links)


def _require_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the table's path. Raise if it is missing, since a stream would treat it as empty."""
    path = table_path(data_dir, table_name)
    if not Folder(spark, path).exists():
        raise FileNotFoundError(path)
    return path
