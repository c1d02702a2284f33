"""Queries that run each corpus operator with production settings on a full table in ``data_dir``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtrail.llm import (
    embeddings,
    jaccard,
    language,
    licenses,
    mixing,
    pieces,
    quality,
    sharding,
    substrings,
    warc,
)
from wordtrail.llm.columns import null_to_empty, split_words
from wordtrail.llm.staging import stage
from wordtrail.session import scratch_path
from wordtrail.sources.data_folder import table_path

TRAINING_MIX = mixing.MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)
SHARDS = 24
LANGUAGE_FOLDS = 5


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    docs = _read_table(spark, data_dir, "documents")
    encoded = pieces.PieceCodec(spark).encode(docs, as_bytes=True, with_decoded=True)
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    config = jaccard.SimilarityConfig(shingle_words=4, threshold=0.85)
    clustered = jaccard.cluster_similar_documents(
        _read_table(spark, data_dir, "documents"), config
    )
    return clustered.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, and its source's target."""
    mix_plan = mixing.plan_mix(_read_table(spark, data_dir, "documents"), TRAINING_MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 20+ words, and return word counts and the remaining text's digest."""
    cleaned = substrings.remove_repeated_spans(
        _read_table(spark, data_dir, "documents")
    )
    digest = F.sha2(F.concat_ws(" ", split_words("text")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return each record's metadata."""
    archive = warc.WebArchive(spark, scratch_path(spark, "archive"))
    archive.write(_read_table(spark, data_dir, "pages"), captured_at=datetime.now(UTC))
    with_sizes = archive.read().withColumn("size", F.length("payload").cast("long"))
    records = warc.resolve_revisits(
        stage(with_sizes.drop("payload", "url")),
        payload_bytes=F.col("size"),
        original=F.col("page_id"),
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original")).alias(
        "refers_to"
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and filter result under the base and learned quality rules."""
    docs = _read_table(spark, data_dir, "documents")
    rules = quality.learn_quality_rules(docs, _read_table(spark, data_dir, "labels"))
    evaluated = quality.apply_quality_rules(docs, rules)
    return evaluated.select(
        "doc_id", *quality.REPORTED_COUNTS, "base_failed", "kept", "rule"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their most restrictive terms."""
    scanned = licenses.scan_licenses(_read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "terms", "sentences")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of five folds held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    docs = _read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.train_language_model(docs.filter("not held_out"))
    predictions = language.identify_language(docs, model)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count, and report each document's stored size."""
    content = null_to_empty("text").cast("binary")
    metadata = _read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = sharding.assign_shards(stage(metadata), SHARDS)
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, cluster and ``kept`` flag at a cosine threshold of 0.95."""
    clustered = embeddings.cluster_embeddings(
        _read_table(spark, data_dir, "embeddings"), threshold=0.95
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
