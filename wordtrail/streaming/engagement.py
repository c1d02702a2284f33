"""Streaming join of accepted sentences with the clicks attributed to them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordtrail import schemas
from wordtrail.operators import engagement
from wordtrail.schemas import BIGINT, INT, STRING
from wordtrail.sources.feed import Feed
from wordtrail.sources.folders import Batch
from wordtrail.sources.keyed import KeyedTable
from wordtrail.streaming.runner import Run, pinned


class SentenceEngagement:
    """Maintains one row per sentence delivery, written immediately and updated as clicks arrive.

    A stream-stream outer join would delay a sentence until the watermark passed it, and would
    match every delivery with every click. Instead, events are stored sorted by time slot, and each
    micro-batch reads back and recomputes only the affected slots and sentences.
    """

    EVENT = schemas.make_schema(
        slot=BIGINT,
        side=INT,
        edge=BIGINT,
        feed_seq=BIGINT,
        **schemas.string_fields("sentence_id", "check_id", "lemma"),
        at=BIGINT,
    )
    ROW = schemas.make_schema(
        feed_seq=BIGINT,
        sentence_id=STRING,
        checks=BIGINT,
        words=BIGINT,
        first_check_ms=BIGINT,
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        attribution_window: timedelta = engagement.ATTRIBUTION_WINDOW,
    ) -> None:
        key_columns = ["slot", "sentence_id", "feed_seq"]
        self.events = KeyedTable(
            spark, f"{path}/events", self.EVENT, key_columns, sought_by=key_columns[:2]
        )
        self.table = KeyedTable(spark, f"{path}/engagement", self.ROW, ["feed_seq"])
        self.reach = attribution_window

    def start(self, feed: Feed, run: Run) -> StreamingQuery:
        """Start the streaming query that updates the engagement table."""
        events_df = engagement.extract_engagement_events(feed.stream())
        return run.start(engagement.assign_slots(events_df, self.reach), self._apply)

    def read(self) -> DataFrame:
        """Return all sentence deliveries, including those without clicks."""
        return self.table.read()

    def _apply(self, events_df: DataFrame, batch: Batch) -> None:
        with pinned(events_df):
            stored_df = self.events.lookup(
                events_df.select(*engagement.SLOT_KEY), before=batch
            )
            with pinned(
                events_df.unionByName(stored_df.select(*events_df.columns))
            ) as affected_df:
                self.table.upsert(engagement.sentence_engagement(affected_df), batch)
            self.events.upsert(events_df, batch)
