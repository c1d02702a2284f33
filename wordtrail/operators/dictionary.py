"""Dictionary maintenance from tagged text: find gaps, propose entries and learn link costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtrail import schemas
from wordtrail.functions.grammar import MISSING_FEATURE_MARKER, feature
from wordtrail.functions.text import default_if_empty
from wordtrail.kernels.lattice import EOS_TAG, BOS_TAG, UNKNOWN_COST
from wordtrail.operators.ranking import count_by
from wordtrail.operators.sequences import (
    max_of,
    with_row_index,
    with_preceding_aggregates,
)
from wordtrail.operators.tokenizers import is_matchable_surface

# Costs are natural log-odds, scaled by this factor and stored as integers.
COST_SCALE = 700


def find_dictionary_gaps(
    tagged: DataFrame, lexicon: DataFrame, checks: DataFrame
) -> DataFrame:
    """Return tagged surfaces missing from the lexicon, with occurrence and click counts."""
    # Spark pushes the anti join below the aggregation if and only if it can broadcast the lexicon.
    gaps = (
        tagged.groupBy("surface", "sentence_id")
        .agg(F.count_distinct("morph_index").alias("occurrences"))
        .groupBy("surface")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count("*").alias("sentences"),
            F.min("sentence_id").alias("example_id"),
        )
        .join(lexicon.select("surface").distinct(), "surface", "left_anti")
    )
    return gaps.join(count_by(checks, "surface"), "surface", "left").fillna(0, "checks")


def propose_entries(tagged: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Build rows to append to the lexicon for the tagged surfaces missing from it.

    Each entry gets its most frequently tagged features, a cost that decreases with its
    frequency, and an id greater than all existing ids.
    """
    morphemes = tagged.distinct()
    features = [
        default_if_empty(F.col(name), MISSING_FEATURE_MARKER).alias(name)
        for name in schemas.FEATURES
    ]
    missing = (
        morphemes.filter(is_matchable_surface(F.col("surface")))
        .groupBy("surface", *features)
        .count()
        .join(lexicon.select("surface").distinct(), "surface", "left_anti")
        .groupBy("surface")
        .agg(
            F.min(F.struct((-F.col("count")).alias("rarity"), *schemas.FEATURES)).alias(
                "usual"
            ),
            F.sum("count").alias("occurrences"),
        )
    )
    morpheme_count = tagged.agg(F.count_distinct("sentence_id", "morph_index")).scalar()
    cost = F.floor(COST_SCALE * F.log(morpheme_count / F.col("occurrences")))
    next_id = lexicon.agg(F.coalesce(F.max("entry_id") + 1, F.lit(0))).scalar()
    return with_row_index(missing, ["surface"], "place").select(
        (next_id + F.col("place")).alias("entry_id"),
        "surface",
        *(f"usual.{name}" for name in schemas.FEATURES),
        F.least(cost, F.lit(UNKNOWN_COST)).cast("int").alias("word_cost"),
    )


def learn_link_costs(tagged: DataFrame) -> DataFrame:
    """Estimate link costs for the lowest-cost tokenizer from part-of-speech transition counts.

    Unseen pairs have no row and default to a cost of 0. The more frequent a pair is relative to
    chance, the more negative its cost.
    """
    index = F.col("morph_index")
    pos_tags = tagged.select(
        "sentence_id", index, feature(F.col("pos1")).alias("pos")
    ).distinct()
    indexed_tag = F.struct(index, "pos")
    bigrams = with_preceding_aggregates(
        pos_tags,
        ["sentence_id"],
        [index],
        [F.shiftright(index, 14)],
        previous=max_of(indexed_tag),
    ).select(F.coalesce("previous.pos", F.lit(BOS_TAG)), "pos")
    eos_bigrams = pos_tags.groupBy("sentence_id").agg(
        F.max(indexed_tag)["pos"], F.lit(EOS_TAG)
    )
    transitions = bigrams.union(eos_bigrams.drop("sentence_id")).toDF(
        "left_pos", "right_pos"
    )
    valid_transitions = transitions.filter(
        (F.col("left_pos") != "") & (F.col("right_pos") != "")
    )

    # These windows run over aggregated data, with only one row per pair of POS tags.
    total, left_total, right_total = (
        F.sum("transitions").over(Window.partitionBy(*partition_cols)).cast("double")
        for partition_cols in ([], ["left_pos"], ["right_pos"])
    )
    cost = F.floor(
        -COST_SCALE * F.log1p(F.col("transitions") * total / (left_total * right_total))
    )
    transition_counts = count_by(
        valid_transitions, "left_pos", "right_pos", name="transitions"
    )
    return transition_counts.withColumn("link_cost", cost.cast("int"))
