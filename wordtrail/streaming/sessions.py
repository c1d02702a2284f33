"""Streaming sessionization in which arbitrarily late clicks can extend or merge study sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtrail import schemas
from wordtrail.functions.times import Period, timestamp_from_millis
from wordtrail.operators import sessions
from wordtrail.operators.records import decode_log, all_not_null
from wordtrail.schemas import BIGINT, STRING, TIMESTAMP
from wordtrail.sources.folders import Batch
from wordtrail.sources.keyed import DELETED_COLUMN, KeyedTable
from wordtrail.sources.logs import Log
from wordtrail.streaming.runner import Run, pinned

SESSION_KEY = ["user_id", "started_at"]
SESSION_SPAN_COLUMNS = [*SESSION_KEY, "ended_at"]
SESSION_LABEL_KEY = ["label", "user_id"]


class LiveSessions:
    """Maintains each user's sessions with their distinct click and word counts.

    Spark's built-in session windows require a watermark, which would drop late clicks. Instead,
    each session's distinct click ids and words (its *members*) are stored under a label that stays
    stable as the session grows. A micro-batch looks up only its own ids and words and inserts the
    new ones. When a late click merges sessions, members of the smaller ones are copied to the largest.
    """

    MEMBER = schemas.make_schema(
        label=BIGINT, user_id=STRING, field=STRING, value=STRING
    )
    SESSION = schemas.make_schema(
        user_id=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        checks=BIGINT,
        words=BIGINT,
        label=BIGINT,
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: Period | None = None,
        session_gap: timedelta = sessions.SESSION_GAP,
    ) -> None:
        member_key = self.MEMBER.names
        self.members = KeyedTable(
            spark, f"{path}/members", self.MEMBER, member_key, sought_by=member_key
        )
        self.sessions = KeyedTable(
            spark,
            f"{path}/sessions",
            self.SESSION,
            SESSION_KEY,
            sought_by=SESSION_KEY[:1],
        )
        self.period = period
        self.pause = session_gap

    def start(self, check_log: Log, run: Run) -> StreamingQuery:
        """Start the streaming query that updates the sessions."""
        ts = F.col("ts")
        clicks_df = (
            decode_log(
                check_log.stream(), schemas.CHECK_EVENT, "id", "user_id", "lemma", "ts"
            )
            .select("id", "user_id", "lemma", timestamp_from_millis(ts).alias("ts"))
            .filter(all_not_null("id", "user_id"))
            .filter(self.period.contains(ts) if self.period else all_not_null("ts"))
        )
        return run.start(sessions.with_slot(clicks_df, self.pause), self._apply)

    def read(self) -> DataFrame:
        """Return all sessions, including those that may still be extended."""
        return self.sessions.read().drop("label")

    def _apply(self, clicks_df: DataFrame, batch: Batch) -> None:
        with (
            pinned(clicks_df),
            pinned(self._grown_sessions(clicks_df, batch)) as merged_sessions_df,
            pinned(
                self._arrivals(clicks_df, merged_sessions_df, batch)
            ) as candidate_members_df,
            pinned(self._unknown(candidate_members_df, batch)) as new_members_df,
            pinned(
                self._revised(merged_sessions_df, new_members_df)
            ) as session_updates_df,
        ):
            self.members.upsert(new_members_df, batch)
            self.sessions.upsert(session_updates_df, batch)

    def _grown_sessions(self, clicks_df: DataFrame, batch: Batch) -> DataFrame:
        """Return affected sessions with their new clicks' ``slots`` and merged ``stored`` sessions.

        Each inherits the label and counts of its largest stored session. A new session is labelled
        with its first slot, which can never belong to another session of the same user.
        """
        stored_df = self.sessions.lookup(clicks_df.select("user_id"), before=batch)
        summary = F.struct("checks", "label", "words", "started_at").alias("stored")
        spans_df = sessions.aggregate_slot_spans(clicks_df).select(
            *SESSION_SPAN_COLUMNS, "slot"
        )
        spans_df = spans_df.unionByName(
            stored_df.select(*SESSION_SPAN_COLUMNS, summary), allowMissingColumns=True
        )
        largest_session = F.max("stored")
        return (
            sessions.assign_session_numbers(spans_df, self.pause)
            .groupBy(*sessions.SESSION)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.coalesce(largest_session["label"], F.min("slot")).alias("label"),
                *(
                    F.zeroifnull(largest_session[metric]).alias(metric)
                    for metric in ("checks", "words")
                ),
                F.collect_list("slot").alias("slots"),
                F.collect_list("stored").alias("stored"),
            )
            .filter(F.size("slots") > 0)
        )

    def _arrivals(
        self, clicks_df: DataFrame, merged_sessions_df: DataFrame, batch: Batch
    ) -> DataFrame:
        """Return each session's candidate members, from new clicks and smaller merged sessions."""
        slots_df = merged_sessions_df.select(
            *SESSION_LABEL_KEY, F.explode("slots").alias("slot")
        )
        click_members_df = clicks_df.unpivot(
            ["user_id", "slot"], ["id", "lemma"], "field", "value"
        )
        click_members_df = (
            click_members_df.filter(all_not_null("value"))
            .distinct()
            .join(slots_df, ["user_id", "slot"])
        )
        label_mapping_df = merged_sessions_df.select(
            "user_id",
            F.col("label").alias("heir"),
            F.explode("stored.label").alias("label"),
        ).filter("label <> heir")
        reassigned_df = self.members.lookup(
            label_mapping_df.select(*SESSION_LABEL_KEY), before=batch
        ).join(label_mapping_df, SESSION_LABEL_KEY)
        reassigned_df = reassigned_df.select("heir", "user_id", "field", "value")
        return (
            click_members_df.select(*self.members.key).union(reassigned_df).distinct()
        )

    def _unknown(self, candidate_members_df: DataFrame, batch: Batch) -> DataFrame:
        existing_members_df = self.members.lookup(candidate_members_df, before=batch)
        return candidate_members_df.join(
            existing_members_df, self.members.key, "left_anti"
        )

    def _revised(
        self, merged_sessions_df: DataFrame, new_members_df: DataFrame
    ) -> DataFrame:
        """Return the merged sessions with updated counts, plus tombstones for superseded keys."""
        field_by_metric = {"checks": "id", "words": "lemma"}
        increments_df = new_members_df.groupBy(*SESSION_LABEL_KEY).agg(
            *(
                F.count_if(F.col("field") == field).alias(field)
                for field in field_by_metric.values()
            )
        )
        updated_counts = {
            metric: F.col(metric) + F.zeroifnull(field)
            for metric, field in field_by_metric.items()
        }
        updated_df = merged_sessions_df.join(
            increments_df, SESSION_LABEL_KEY, "left"
        ).withColumns(updated_counts | {DELETED_COLUMN: F.lit(False)})
        superseded_start = F.explode(
            F.array_remove("stored.started_at", F.col("started_at"))
        )
        tombstones_df = merged_sessions_df.select(
            "user_id",
            superseded_start.alias("started_at"),
            F.lit(True).alias(DELETED_COLUMN),
        )
        current_df = updated_df.select(*self.SESSION.names, DELETED_COLUMN)
        return current_df.unionByName(tombstones_df, allowMissingColumns=True)
