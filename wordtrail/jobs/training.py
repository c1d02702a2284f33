"""Jobs that train the recommender, then publish and serve its recommendation lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtrail.models.interactions import count_logged_interactions
from wordtrail.models.recommender import Settings, TrainingSet
from wordtrail.operators.lists import get_requesting_users, serve_lists
from wordtrail.operators.ranking import collect_ranked_list
from wordtrail.operators.records import encode, to_messages
from wordtrail.session import materialize
from wordtrail.sources.keyed import KeyedTable
from wordtrail.sources.logs import Log
from wordtrail.streaming import Run
from wordtrail.streaming.shipping import start_shipping_lists


def train_and_publish(
    check_log: Log,
    list_log: Log,
    model_path: str,
    settings: Settings = Settings(),
    count_redeliveries: bool = True,
) -> DataFrame:
    """Train on the full check log, save the model, and publish and return one list per user.

    Recommendations are scored with the saved model. If the log is empty, no lists are published
    and the previous model is kept.
    """
    training_set = TrainingSet(
        count_logged_interactions(check_log.read(), count_redeliveries)
    )
    model = training_set.fit(settings)
    if training_set.size:
        model = model.save(model_path)
    recs_by_user = model.recommend().groupBy("user_id")
    rec_lists = materialize(
        recs_by_user.agg(collect_ranked_list("lemma", "score").alias("recs"))
    )
    list_log.append(to_messages(rec_lists, "user_id", encode("user_id", "recs")))
    return rec_lists


def retrain_and_serve(
    check_log: Log,
    list_log: Log,
    list_table: KeyedTable,
    model_path: str,
    progress: str,
    requests: DataFrame,
    checks: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Retrain, upsert the new lists into the list table, and serve every requesting user.

    Each recommendation's ``source`` is ``model`` for a list from this run, ``stored`` for one from
    an earlier run, or ``popular`` for a user who has never had a list.
    """
    new_lists = train_and_publish(check_log, list_log, model_path, settings)
    start_shipping_lists(list_log, list_table, Run(progress)).awaitTermination()
    updated_users = new_lists.select("user_id", F.lit("model").alias("source"))
    rec_lists = (
        list_table.read()
        .join(updated_users, "user_id", "left")
        .fillna("stored", "source")
    )
    return serve_lists(get_requesting_users(requests), rec_lists, checks)
