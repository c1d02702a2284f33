"""Raise one alert for each word that a user looks up repeatedly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from wordtrail import schemas
from wordtrail.operators.ranking import collect_ranked_list, top_k_per_group
from wordtrail.operators.records import decode_log, all_not_null
from wordtrail.schemas import BIGINT, STRING
from wordtrail.sources.folders import Batch
from wordtrail.sources.keyed import KeyedTable
from wordtrail.sources.logs import Log
from wordtrail.streaming.runner import Run, pinned

USER_LEMMA_KEY = ["user_id", "lemma"]
CLICK = {"log_offset": BIGINT, "check_id": STRING, "ts": BIGINT}


class RelookupAlerts:
    """Flags a word as forgotten on a user's ``threshold``-th distinct click on it, in log order.

    State is limited to the first ``threshold`` distinct clicks per user and lemma, which is enough
    to produce the same result when parts of the log are read out of order.
    """

    FIRST_CLICKS = schemas.make_schema(
        **schemas.string_fields(*USER_LEMMA_KEY),
        clicks=ArrayType(schemas.make_schema(**CLICK)),
    )
    ALERT = schemas.make_schema(
        **schemas.string_fields(*USER_LEMMA_KEY), **CLICK, first_offset=BIGINT
    )

    def __init__(self, spark: SparkSession, path: str, threshold: int = 3) -> None:
        self.first_clicks = KeyedTable(
            spark,
            f"{path}/first_clicks",
            self.FIRST_CLICKS,
            USER_LEMMA_KEY,
            sought_by=USER_LEMMA_KEY,
        )
        self.alerts = KeyedTable(spark, f"{path}/alerts", self.ALERT, USER_LEMMA_KEY)
        self.nth = threshold

    def start(self, check_log: Log, run: Run) -> StreamingQuery:
        """Start the streaming query that updates the alerts."""
        clicks_df = (
            decode_log(
                check_log.stream(), schemas.CHECK_EVENT, "id", *USER_LEMMA_KEY, "ts"
            )
            .filter(all_not_null("id", *USER_LEMMA_KEY))
            .withColumnRenamed("id", "check_id")
        )
        return run.start(clicks_df.select(*USER_LEMMA_KEY, *CLICK), self._apply)

    def read(self) -> DataFrame:
        """Return one row per alert, with the click that triggered it."""
        return self.alerts.read()

    def _apply(self, clicks_df: DataFrame, batch: Batch) -> None:
        with pinned(clicks_df), pinned(
            self._first_clicks_with(clicks_df)
        ) as first_clicks_df:
            alerts_df = first_clicks_df.filter(F.size("clicks") == self.nth).select(
                *USER_LEMMA_KEY,
                *(F.element_at("clicks", -1)[name].alias(name) for name in CLICK),
                F.col("clicks")[0]["log_offset"].alias("first_offset"),
            )
            self.alerts.upsert(alerts_df, batch)
            self.first_clicks.upsert(first_clicks_df, batch)

    def _first_clicks_with(self, clicks_df: DataFrame) -> DataFrame:
        """Merge new and stored clicks and return the earliest distinct ones per affected key."""
        state_df = self.first_clicks.lookup(clicks_df.select(*USER_LEMMA_KEY))
        stored_clicks_df = state_df.select(*USER_LEMMA_KEY, F.inline("clicks"))
        deduplicated_df = (
            clicks_df.unionByName(stored_clicks_df)
            .groupBy(*USER_LEMMA_KEY, "check_id")
            .agg(
                F.min("log_offset").alias("log_offset"),
                F.min_by("ts", "log_offset").alias("ts"),
            )
        )
        earliest_df = top_k_per_group(
            deduplicated_df, USER_LEMMA_KEY, ["log_offset"], self.nth
        )
        return earliest_df.groupBy(*USER_LEMMA_KEY).agg(
            collect_ranked_list(*CLICK).alias("clicks")
        )
