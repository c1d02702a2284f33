"""Word difficulty and user ability, estimated jointly with a Rasch model.

A user who clicks in a sentence is assumed to have read it, so each of its words is a *trial* that
was checked or not. A trial is checked with probability ``1 / (1 + exp(ability - difficulty))``,
and every estimate has a standard normal prior.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtrail.models.interactions import LEMMA, USER
from wordtrail.operators.records import all_not_null
from wordtrail.operators.vocabulary import sentence_words
from wordtrail.session import materialize

# A step on a logistic loss can overshoot when it starts far from the minimum.
MAX_STEP_SIZE = 2.0
PAIRS_PER_TASK = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20


class Side(NamedTuple):
    """The user or word side of the model. ``sign`` is its coefficient in a check's log-odds."""

    key: str
    estimate: str
    sign: int


USERS = Side("user_id", "ability", -1)
WORDS = Side("lemma", "difficulty", 1)


def count_trials(checks: DataFrame, results: DataFrame) -> DataFrame:
    """Count the ``trials`` per user and word, and how many of them were ``checked``."""
    # A null lemma marks a sentence read; a non-null lemma marks a click in that sentence.
    events = (
        checks.filter(all_not_null("user_id", "sentence_id"))
        .select(
            "user_id",
            "sentence_id",
            F.explode(F.array(F.lit(None), "lemma")).alias("clicked"),
        )
        .distinct()
    )
    is_click = all_not_null("clicked")
    event_lemmas = F.when(is_click, F.array("clicked")).otherwise(F.col("words"))
    return (
        events.join(sentence_words(results), "sentence_id")
        .filter(~is_click | F.array_contains("words", F.col("clicked")))
        .select("user_id", "clicked", F.explode(event_lemmas).alias("lemma"))
        .groupBy("user_id", "lemma")
        .agg(
            F.count_if(~is_click).alias("trials"), F.count_if(is_click).alias("checked")
        )
    )


def fit_difficulty(
    trials: DataFrame,
    tolerance: float = 0.03,
    max_sweeps: int = 1000,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per user and per word, with its counts and maximum a posteriori ``estimate``.

    Each sweep updates all words and then all users. Fitting stops once the estimated maximum error
    before the last sweep is below ``tolerance``, and raises if it does not converge within
    ``max_sweeps``.

    The trials are partitioned by user once, and a user has at most one row per word. After that,
    only estimates are transferred: abilities are shuffled to their users' partitions, and
    difficulties are broadcast. A vocabulary over ``max_broadcast_bytes`` uses a regular join.
    """
    trials = materialize(trials)
    word_counts = trials.groupBy(WORDS.key).count()
    word_bytes = F.sum(F.octet_length(WORDS.key) + 64)
    num_pairs, vocab_bytes = (
        word_counts.agg(F.sum("count"), word_bytes).fillna(0).first()
    )
    num_partitions = num_pairs // PAIRS_PER_TASK + 2
    # Cached partitions lost with an executor are recomputed from the materialized trials.
    by_user = (
        trials.repartition(num_partitions, USERS.key)
        .sortWithinPartitions(USERS.key)
        .persist()
    )
    try:
        return _run_sweeps(
            by_user,
            tolerance,
            max_sweeps,
            broadcast_words=vocab_bytes <= max_broadcast_bytes,
        )
    finally:
        by_user.unpersist()


def _run_sweeps(
    trials: DataFrame, tolerance: float, max_sweeps: int, broadcast_words: bool
) -> DataFrame:
    updates = {side: _halley_update(side) for side in (USERS, WORDS)}

    def select_estimates(side: Side, estimates: DataFrame, value: Column) -> DataFrame:
        return estimates.select(side.key, value.alias(side.estimate))

    def update_side(
        side: Side, abilities: DataFrame, difficulties: DataFrame
    ) -> DataFrame:
        difficulties = F.broadcast(difficulties) if broadcast_words else difficulties
        joined = trials.join(abilities.hint("merge"), USERS.key).join(
            difficulties, WORDS.key
        )
        return materialize(joined.groupBy(side.key).agg(*updates[side]))

    unchecked_odds = (F.sum("trials") - F.sum("checked") + 2) / (F.sum("checked") + 2)
    abilities = materialize(
        trials.groupBy(USERS.key).agg(F.log(unchecked_odds).alias(USERS.estimate))
    )
    difficulties = select_estimates(
        WORDS, trials.select(WORDS.key).distinct(), F.lit(0.0)
    )
    residuals = []
    for _ in range(max_sweeps):
        words = update_side(WORDS, abilities, difficulties)
        users = update_side(
            USERS, abilities, select_estimates(WORDS, words, F.col("estimate"))
        )
        combined = users.select(F.lit(USER), "*").union(words.select(F.lit(LEMMA), "*"))
        # Shifting all estimates equally affects only the prior term, which is minimized at mean 0.
        # Center them explicitly, since the sweeps alone would converge to that very slowly.
        shift, max_residual = (
            combined.agg(F.avg("estimate"), F.max("strain")).fillna(0.0).first()
        )
        centered = F.col("estimate") - shift
        residuals.append(max_residual + abs(shift))
        if _estimate_remaining_error(residuals) < tolerance:
            result = combined.withColumn("estimate", centered).drop("step", "strain")
            return result.toDF("side", "label", "trials", "checked", "estimate")
        if aitken_factor := _aitken_extrapolation_factor(residuals):
            centered = centered - (F.col("step") + shift) * aitken_factor
            residuals = []
        abilities, difficulties = select_estimates(
            USERS, users, centered
        ), select_estimates(WORDS, words, centered)
    raise RuntimeError(f"The estimates had not settled after {max_sweeps} sweeps.")


def _halley_update(side: Side) -> list[Column]:
    """Build the aggregates for one step of Halley's method on one side, holding the other fixed.

    ``strain`` is the convergence residual: the step that would be needed if the other side also
    adjusted. It far exceeds the actual step for a user and word that mostly occur with each other.
    """
    probability = 1 / (1 + F.exp(F.col(USERS.estimate) - F.col(WORDS.estimate)))
    variance = F.col("trials") * probability * (1 - probability)
    current = F.max(side.estimate)
    gradient = (
        side.sign * F.sum(F.col("trials") * probability - F.col("checked")) + current
    )
    curvature = F.sum(variance) + 1
    third_derivative = side.sign * F.sum(variance * (1 - 2 * probability))
    step = gradient / F.greatest(
        curvature - gradient * third_derivative / (2 * curvature), curvature / 2
    )
    step = F.greatest(F.lit(-MAX_STEP_SIZE), F.least(F.lit(MAX_STEP_SIZE), step))
    return [
        F.sum("trials").alias("trials"),
        F.sum("checked").alias("checked"),
        (current - step).alias("estimate"),
        step.alias("step"),
        (F.abs(gradient) / (F.sum(variance / (1 + variance)) + 1)).alias("strain"),
    ]


def _estimate_remaining_error(residuals: list[float]) -> float:
    """Sum the latest and all future residuals, assuming geometric decay at the current rate."""
    if residuals[-1] < 1e-9:
        return 0.0
    if len(residuals) < 2 or residuals[-1] >= residuals[-2]:
        return float("inf")
    return residuals[-1] / (1 - residuals[-1] / residuals[-2])


def _aitken_extrapolation_factor(residuals: list[float]) -> float:
    """Return the Aitken multiplier for the last step if convergence is slow but steady, else 0."""
    if len(residuals) < 3:
        return 0.0
    rate = residuals[-1] / residuals[-2]
    previous_rate = residuals[-2] / residuals[-3]
    is_steady = 0.5 < rate < 1 and abs(rate - previous_rate) < (1 - rate) / 5
    return rate / (1 - rate) if is_steady else 0.0
