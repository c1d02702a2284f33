"""Data skew tests: no task fetches a whole group when a third of the rows are exact or near duplicates."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df, generate_text
from tests.support import parse_utc, tasks_run
from wordtrail.llm.components import connected_components
from wordtrail.llm.jaccard import SimilarityConfig, cluster_similar_documents
from wordtrail.llm.mixing import MixConfig, plan_mix
from wordtrail.llm.sharding import assign_shards
from wordtrail.llm.staging import stage
from wordtrail.llm.substrings import remove_repeated_spans
from wordtrail.llm.warc import WebArchive

GROUP_SIZE = 3000
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 12)
    near_duplicate_prefix = generate_text(rng, 16)
    texts = [duplicate_text] * GROUP_SIZE + [
        f"{near_duplicate_prefix} {n}" for n in range(GROUP_SIZE)
    ]
    texts += [generate_text(rng, 12) for _ in range(GROUP_SIZE)]
    return stage(
        make_documents_df(
            spark, ((i, t, "aa", "hot") for i, t in enumerate(texts)), parts=8
        )
    )


def archive(docs, folder):
    pages = docs.select("doc_id", "source", "text").toDF("page_id", "url", "html")
    web_archive = WebArchive(docs.sparkSession, str(folder / "archive"))
    web_archive.write(pages, parse_utc("2024-03-01"))
    return web_archive.index()


def two_stars(docs, _):
    hub = F.when(F.col("doc_id") == 1, 0).otherwise(1).alias("hub")
    return connected_components(
        docs.filter(F.col("doc_id") <= GROUP_SIZE).select("doc_id", hub)
    )


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(lambda docs, _: plan_mix(docs, MixConfig([1], 0.5)), id="mixing"),
        pytest.param(lambda docs, _: assign_shards(docs, 2), id="sharding"),
        pytest.param(
            lambda docs, _: remove_repeated_spans(docs, 5, 50_000), id="substrings"
        ),
        archive,
        two_stars,
    ],
)
def test_no_task_fetches_entire_skewed_group(
    spark, docs, sql_settings, tmp_path, operator
):
    sql_settings(LARGE_SCALE_CONF)
    with tasks_run(spark, tmp_path) as task_metrics:
        stage(operator(docs, tmp_path))
    assert task_metrics.rows_fetched.max() < GROUP_SIZE


def test_no_jaccard_join_task_fetches_entire_skewed_group(
    spark, docs, sql_settings, tmp_path
):
    sql_settings(LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "64"})
    with tasks_run(spark, tmp_path) as task_metrics:
        clustered = stage(
            cluster_similar_documents(docs, SimilarityConfig(block_shingles=5000))
        )
    assert task_metrics.rows_fetched.max() < GROUP_SIZE
    assert clustered.select("component_id").distinct().count() == GROUP_SIZE + 2
