"""Word recommendations by non-negative alternating least squares on implicit feedback.

The method is that of Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback
Datasets" (2008): a check count is the confidence that a user needs a word, not a rating.
"""

import json
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wordtrail import schemas
from wordtrail.kernels.factors import solve_non_negative
from wordtrail.models.interactions import LEMMA, USER, index_labels, with_indexes
from wordtrail.models.search import search_top_k_words
from wordtrail.operators.lists import LIST_LENGTH
from wordtrail.operators.ranking import collect_ranked_list
from wordtrail.session import materialize
from wordtrail.sources.folders import Folder
from wordtrail.sources.snapshots import Snapshots
from wordtrail.sources.tables import create_empty_df

VECTOR_SCHEMA = schemas.make_schema(
    **schemas.string_fields("side", "label"),
    partners=schemas.BIGINT,
    factors=ArrayType(schemas.FLOAT)
)
SETTINGS_FILE = "_settings.json"


@dataclass(frozen=True)
class Settings:
    """ALS hyperparameters. The same counts and parameters produce the same model on any cluster.

    ``blocks`` is the number of user blocks and of item blocks. Raise it to about one for every
    five million pairs. Like the seed, it also affects the random initialization.
    """

    factors: int = 16
    regularisation: float = 0.1
    iterations: int = 10
    seed: int = 1
    blocks: int = 4


class TrainingSet:
    """Interaction counts per user and word, indexed once and reused across fits."""

    def __init__(self, interactions: DataFrame) -> None:
        self.pairs = materialize(interactions)
        self.size = self.pairs.count()
        self._labels = index_labels(self.pairs)

    def fit(self, params: Settings = Settings()) -> "Recommender":
        """Fit a model. If the training set is empty, it has no vectors and recommends nothing."""
        if self.size == 0:
            return Recommender(
                create_empty_df(self.pairs.sparkSession, VECTOR_SCHEMA), params
            )
        als_model = ALS(
            userCol="user_index",
            itemCol="lemma_index",
            ratingCol="checks",
            rank=params.factors,
            regParam=params.regularisation,
            maxIter=params.iterations,
            seed=params.seed,
            numUserBlocks=params.blocks,
            numItemBlocks=params.blocks,
            implicitPrefs=True,
            nonnegative=True,
        ).fit(with_indexes(self.pairs, self._labels))
        users = als_model.userFactors.select(F.lit(USER), "id", "features")
        words = als_model.itemFactors.select(F.lit(LEMMA), "id", "features")
        factors = users.union(words).toDF("side", "index", "factors")
        vectors = self._labels.join(factors, ["side", "index"]).select(
            *VECTOR_SCHEMA.names
        )
        return Recommender(vectors, params)


@dataclass(frozen=True)
class Recommender:
    """A fitted model, stored as a DataFrame with one labelled vector per user and per word."""

    vectors: DataFrame
    settings: Settings

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recommender":
        """Load the latest model snapshot under ``path``."""
        snapshot_path = Snapshots(spark, path).latest()
        params = Settings(
            **json.loads(Folder(spark, snapshot_path).read_text(SETTINGS_FILE))
        )
        return cls(spark.read.schema(VECTOR_SCHEMA).parquet(snapshot_path), params)

    def save(self, path: str) -> "Recommender":
        """Replace the model under ``path``, including labels and settings, and reload it."""
        spark = self.vectors.sparkSession

        def write_snapshot(snapshot_path: str) -> None:
            self.vectors.write.parquet(snapshot_path)
            Folder(spark, snapshot_path).write_text(
                SETTINGS_FILE, json.dumps(asdict(self.settings))
            )

        Snapshots(spark, path).publish(write_snapshot)
        return Recommender.load(spark, path)

    def materialized(self) -> "Recommender":
        """Return a copy materialized to scratch storage, for using a model without saving it."""
        return replace(self, vectors=materialize(self.vectors))

    @property
    def users(self) -> DataFrame:
        """User vectors, with columns ``user_id`` and ``factors``."""
        return self._side(USER).toDF("user_id", "factors")

    @property
    def words(self) -> DataFrame:
        """Word vectors, with columns ``lemma`` and ``factors``."""
        return self._side(LEMMA).toDF("lemma", "factors")

    def recommend(
        self,
        k: int = LIST_LENGTH,
        users: DataFrame | None = None,
        seen: DataFrame | None = None,
    ) -> DataFrame:
        """Return the top ``k`` words for the model's users, or for the given user vectors.

        Words that a user has checked stay eligible, since learners forget, unless the pair is
        listed in ``seen``. A user's set of seen words is bounded by the vocabulary size.
        """
        users = self.users if users is None else users
        if seen is not None:
            excluded = seen.groupBy("user_id").agg(
                F.collect_set("lemma").alias("excluded")
            )
            users = users.join(excluded, "user_id", "left")
        matches = search_top_k_words(
            users.withColumnRenamed("user_id", "label"), self.words, k
        )
        return matches.withColumnRenamed("label", "user_id")

    def fold_in(self, interactions: DataFrame) -> DataFrame:
        """Compute vectors for new users from their counts of known words, with word vectors fixed.

        This is the user half of one ALS iteration. Spark aggregates each user's normal equations,
        and only that small system is passed to the solver.
        """
        rank = self.settings.factors
        reg_param = self.settings.regularisation
        checks = F.col("checks")
        value = F.col("value").cast("double")

        def build_gram_row(weight: Column) -> Column:
            return F.array(
                *(F.sum(weight * value * F.col("factors")[i]) for i in range(rank))
            )

        exploded_factors = F.posexplode("factors").alias("axis", "value")
        # The Gram matrix has one row per factor, regardless of vocabulary size.
        gram_matrix = (
            self.words.select("*", exploded_factors)
            .groupBy("axis")
            .agg(build_gram_row(F.lit(1)))
        )
        user_terms = (
            interactions.join(self.words, "lemma")
            .select("*", exploded_factors)
            .groupBy("user_id", "axis")
            .agg(
                build_gram_row(checks).alias("own"),
                F.sum((1 + checks) * value).alias("target"),
                (F.count("*") * reg_param).alias("ridge"),
            )
        )

        def compute_coefficient(user_term: Column, i: Column) -> Column:
            return (
                user_term
                + F.col("all")[i]
                + F.when(i == F.col("axis"), F.col("ridge")).otherwise(0)
            )

        @F.arrow_udf(ArrayType(schemas.FLOAT))
        def solve(systems: pa.Array) -> pa.Array:
            return solve_non_negative(systems, rank)

        equation = F.array_append(
            F.transform("own", compute_coefficient), F.col("target")
        ).alias("row")
        system = F.flatten(
            F.sort_array(F.collect_list(F.struct("axis", equation)))["row"]
        )
        return (
            user_terms.join(F.broadcast(gram_matrix.toDF("axis", "all")), "axis")
            .groupBy("user_id")
            .agg(system.alias("system"))
            .select("user_id", solve("system").alias("factors"))
        )

    def similar_words(self, k: int = LIST_LENGTH) -> DataFrame:
        """Return each word with its ``k`` nearest neighbours by cosine similarity.

        A word with an all-zero vector has no neighbours and is never returned as one.
        """
        squared_norm = F.aggregate(
            "factors", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        unit_vectors = (
            self.words.withColumn("length", F.sqrt(squared_norm))
            .filter(F.col("length") > 0)
            .select(
                "lemma",
                F.transform("factors", lambda x: x / F.col("length")).alias("factors"),
            )
        )
        queries = unit_vectors.select("lemma", "factors", F.array("lemma"))
        neighbours = (
            search_top_k_words(
                queries.toDF("label", "factors", "excluded"), unit_vectors, k
            )
            .groupBy("label")
            .agg(collect_ranked_list("lemma")["lemma"])
            .toDF("lemma", "neighbours")
        )
        joined = self.words.join(neighbours, "lemma", "left")
        return joined.withColumn("neighbours", F.coalesce("neighbours", F.array()))

    def _side(self, side: str) -> DataFrame:
        return self.vectors.filter(F.col("side") == side).select("label", "factors")
