"""The user-word interaction matrix used to train the recommender."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtrail import schemas
from wordtrail.operators.ranking import count_by, latest_per_key
from wordtrail.operators.records import decode_log
from wordtrail.operators.sequences import with_row_index
from wordtrail.session import materialize

USER = "user"
LEMMA = "lemma"


def count_interactions(checks: DataFrame) -> DataFrame:
    """Count ``checks`` per user and word."""
    return count_by(checks, "user_id", "lemma")


def count_logged_interactions(
    log: DataFrame, count_redeliveries: bool = True
) -> DataFrame:
    """Count interactions in a raw check log, deduplicating by id unless ``count_redeliveries``."""
    if count_redeliveries:
        return count_interactions(
            decode_log(log, schemas.CHECK_EVENT, "user_id", "lemma")
        )
    messages = decode_log(log, schemas.CHECK_EVENT, "id", "user_id", "lemma")
    return count_interactions(latest_per_key(messages, ["id"], "log_offset"))


def index_labels(interactions: DataFrame) -> DataFrame:
    """Assign a dense ``index`` to each ``label`` within its ``side``, by descending ``partners``.

    The labels stay distributed, so the users do not need to fit in memory on one machine.
    """
    sides = interactions.select(
        F.col("user_id").alias(USER), F.col("lemma").alias(LEMMA)
    )
    labels = sides.unpivot([], [USER, LEMMA], "side", "label")
    label_counts = count_by(labels, "side", "label", name="partners")
    indexed = with_row_index(
        label_counts, ["side", F.desc("partners"), "label"], "index"
    )
    num_words = indexed.filter(F.col("side") == LEMMA).count()
    offset = F.when(F.col("side") == USER, num_words).otherwise(0)
    return indexed.withColumn("index", F.col("index") - offset)


def with_indexes(interactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``user_index`` and ``lemma_index`` from the output of :func:`index_labels`."""
    indexed = interactions
    for side, join_key in ((USER, "user_id"), (LEMMA, "lemma")):
        index_lookup = labels.filter(F.col("side") == side).select("label", "index")
        indexed = indexed.join(index_lookup.toDF(join_key, f"{side}_index"), join_key)
    return indexed.select(*interactions.columns, "user_index", "lemma_index")


def interaction_matrix(interactions: DataFrame) -> DataFrame:
    """Return the interaction counts with dense numeric ids for users and words."""
    interactions = materialize(interactions)
    return with_indexes(interactions, index_labels(interactions))
