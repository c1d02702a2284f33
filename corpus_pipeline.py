"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. Its output
is materialized to shared storage and read back, so losing an executor recomputes at most one
stage's tasks. Every stage processes texts without truncation and returns no rows for empty input.
All but the last preserve the input columns, including extra columns of any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtrail.llm import jaccard, language, mixing, pieces, substrings
from wordtrail.llm.queries import TRAINING_MIX
from wordtrail.llm.staging import stage
from wordtrail.sources.data_folder import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts matching no language.

    Null and empty texts are dropped because they contain no letters. Rows with a null label or id
    are scored like any other, and duplicate rows are either all kept or all dropped.
    """
    return language.filter_by_language_confidence(
        docs, language.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Texts without words match no other text and are kept.
    """
    return jaccard.deduplicate_similar_documents(
        docs, jaccard.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every previously seen span of 20 or more words and recompute ``n_chars``.

    Documents with all their words removed are dropped. Those with none removed, including null or
    empty ones, keep their text. Rows with a null id are left intact, and copies of the same row
    are not deduplicated against each other.
    """
    return substrings.deduplicate_substrings(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times so each source reaches its target share of words.

    Copies keep their id. A null source forms its own group, a null text counts as zero words, and
    duplicate rows are sampled the same number of times.
    """
    return mixing.mix_sources(docs, TRAINING_MIX)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, adding its token ``ids``, token count and the decoded text's SHA-256.

    A null or empty text gets only the BOS and EOS ids. Duplicate rows are each encoded.
    """
    encoded_df = pieces.PieceCodec(spark).encode(docs, with_decoded=True)
    summary_columns = {
        "n_tokens": F.size("ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(summary_columns).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
