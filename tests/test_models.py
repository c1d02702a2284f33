"""Tests for the word difficulty model, the relookup model and learner segmentation."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)
from wordtrail import schemas
from wordtrail.models import difficulty, relookup, segments
from wordtrail.plans.defaults import TRAINING_CUTOFF
from wordtrail.plans.learners.queries import learner_segments, relookup_model
from wordtrail.plans.vocabulary.queries import word_difficulty_fit
from wordtrail.sources.data_folder import read_table
from wordtrail.sources.snapshots import Snapshots

TRIALS_SCHEMA = schemas.make_schema(
    **schemas.string_fields("user_id", "lemma"),
    trials=schemas.BIGINT,
    checked=schemas.BIGINT,
)


def compute_exact_estimates(
    trials: list[tuple[str, str, bool]],
) -> dict[tuple[str, str], float]:
    """Minimise the penalised loss over all estimates jointly using Newton's method."""
    labels = sorted(
        {label for u, w, _ in trials for label in (("user", u), ("lemma", w))}
    )
    label_index = {label: index for index, label in enumerate(labels)}
    indexed = [
        (label_index["user", u], label_index["lemma", w], checked)
        for u, w, checked in trials
    ]
    user_idx, word_idx, checked = np.array(indexed).T
    x = np.zeros(len(labels))
    for _ in range(25):
        prob = 1 / (1 + np.exp(x[user_idx] - x[word_idx]))
        gradient, hessian = x.copy(), np.eye(len(x))
        for idx, sign in (word_idx, 1), (user_idx, -1):
            np.add.at(gradient, idx, sign * (prob - checked))
            np.add.at(hessian, (idx, word_idx), sign * prob * (1 - prob))
            np.add.at(hessian, (idx, user_idx), -sign * prob * (1 - prob))
        if np.abs(gradient).max() < 1e-6:
            return dict(zip(labels, x))
        x -= np.linalg.solve(hessian, gradient)
    raise AssertionError("Newton's method did not converge")


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_difficulties_and_abilities_match_exact_estimates(request, spark, data):
    data = request.getfixturevalue(data)
    lemmas_by_sentence = defaultdict(set)
    for sentence in collect_dicts(read_table(spark, data, "sentence_results")):
        for token in filter(None, sentence["tokens"] or []):
            if token["lemma"] and token["pos_en"] not in ("symbol", "whitespace"):
                lemmas_by_sentence[sentence["id"]].add(token["lemma"])
    clicks = set(
        collect_sorted_tuples(
            read_table(spark, data, "word_checks"), "user_id", "sentence_id", "lemma"
        )
    )
    user_sentences = {
        (user, sentence) for user, sentence, _ in clicks if user is not None
    }
    trials = [
        (u, w, (u, s, w) in clicks)
        for u, s in user_sentences
        for w in lemmas_by_sentence[s]
    ]
    trial_counts = Counter(
        label for u, w, _ in trials for label in (("user", u), ("lemma", w))
    )
    check_counts = Counter(
        label
        for u, w, checked in trials
        if checked
        for label in (("user", u), ("lemma", w))
    )
    assert collect_sorted_tuples(word_difficulty_fit(spark, data)) == [
        (*label, trial_counts[label], check_counts[label], pytest.approx(x, abs=0.05))
        for label, x in compute_exact_estimates(trials).items()
    ]


def assert_fit_matches_exact_estimates(
    spark, counts: list[tuple[str, str, int, int]]
) -> None:
    trials_df = make_df(
        spark, TRIALS_SCHEMA, [dict(zip(TRIALS_SCHEMA.names, row)) for row in counts]
    )
    fitted_df = difficulty.fit_difficulty(trials_df.coalesce(1))
    estimates = {
        (side, label): x for side, label, _, _, x in collect_sorted_tuples(fitted_df)
    }
    trials = [
        (u, w, n < checked)
        for u, w, num_trials, checked in counts
        for n in range(num_trials)
    ]
    assert estimates == pytest.approx(compute_exact_estimates(trials), abs=0.05)


def test_difficulty_fit_converges_for_disconnected_groups(spark):
    counts = [
        (f"{group}{user}", f"{group}{word}", 20, checked)
        for group, checked in (("easy", 3), ("hard", 15))
        for user in range(2)
        for word in range(5)
    ]
    assert_fit_matches_exact_estimates(spark, counts)


def test_difficulty_fit_raises_when_not_converged(spark):
    trials_df = make_df(
        spark,
        TRIALS_SCHEMA,
        [{"user_id": "u", "lemma": "w", "trials": 900, "checked": 100}],
    )
    with pytest.raises(RuntimeError, match="not settled"):
        difficulty.fit_difficulty(trials_df, max_sweeps=1)


def test_difficulty_fit_is_unchanged_when_vocabulary_exceeds_broadcast_limit(spark):
    counts = [(f"u{u}", f"w{w}", 3, (u * w) % 3) for u in range(4) for w in range(9)]
    trials_df = make_df(
        spark, TRIALS_SCHEMA, [dict(zip(TRIALS_SCHEMA.names, row)) for row in counts]
    )
    no_broadcast_df = difficulty.fit_difficulty(trials_df, max_broadcast_bytes=0)
    assert_same_rows(no_broadcast_df, difficulty.fit_difficulty(trials_df))


def test_difficulty_fit_converges_for_isolated_user_word_pair(spark):
    connected_counts = [
        (f"u{u}", f"w{w}", 1, (u + w) % 5 // 4) for u in range(4) for w in range(200)
    ]
    assert_fit_matches_exact_estimates(
        spark, [*connected_counts, ("loner", "pet word", 2000, 500)]
    )


def test_relookup_model_meets_auc_threshold(spark, large_data):
    past_counts, relookup_pairs = Counter(), set()
    checks = (
        read_table(spark, large_data, "word_checks")
        .select("user_id", "lemma", "ts")
        .dropna()
    )
    for user, lemma, ts in collect_sorted_tuples(checks):
        if ts < TRAINING_CUTOFF:
            past_counts[user, lemma] += 1
        elif ts < TRAINING_CUTOFF + timedelta(days=30):
            relookup_pairs.add((user, lemma))
    rows = collect_sorted_tuples(relookup_model(spark, large_data))
    expected = [
        (*pair, count, pair in relookup_pairs) for pair, count in past_counts.items()
    ]
    assert [row[:4] for row in rows] == sorted(expected)
    labels, probabilities = (
        pd.Series([row[column] for row in rows]) for column in (3, 4)
    )
    auc = (probabilities.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert probabilities.between(0, 1).all() and auc >= 0.75


def test_reloaded_relookup_model_predicts_same_probabilities(
    spark, awkward_data, tmp_path
):
    checks = read_table(spark, awkward_data, "word_checks")
    snapshots = Snapshots(spark, tmp_path)
    model = relookup.fit_relookup(checks, TRAINING_CUTOFF)
    snapshots.publish(model.save)
    models = model, GeneralizedLinearRegressionModel.load(snapshots.latest())
    assert_same_rows(
        *(relookup.predict_relookup(m, checks, TRAINING_CUTOFF) for m in models)
    )


def test_checks_after_cutoff_do_not_leak_into_predictions(spark, medium_data):
    def fit_and_predict(checks):
        model = relookup.fit_relookup(checks, TRAINING_CUTOFF)
        scored_df = relookup.predict_relookup(model, checks, TRAINING_CUTOFF)
        return [
            row[-1]
            for row in collect_sorted_tuples(
                scored_df, "user_id", "lemma", "probability"
            )
        ]

    checks = read_table(spark, medium_data, "word_checks")
    expected = fit_and_predict(checks.where(F.col("ts") < TRAINING_CUTOFF))
    assert fit_and_predict(checks) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("data", ["small_data", "medium_data", "large_data"])
def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    request, spark, data
):
    data = request.getfixturevalue(data)
    counts = defaultdict(lambda: np.zeros(5))
    pos_index = {"noun": 0, "verb": 1, "adjective": 2, "adj-na": 2, "particle": 3}
    for user, pos in collect_sorted_tuples(
        read_table(spark, data, "word_checks"), "user_id", "pos_en"
    ):
        counts[user][pos_index.get(pos, 4)] += 1
    users, checks, segment_ids, distances = map(
        np.array, zip(*collect_sorted_tuples(learner_segments(spark, data)))
    )
    counts.pop(None, None)
    active_totals = {
        user: pos_counts.sum()
        for user, pos_counts in counts.items()
        if pos_counts.sum() >= 20
    }
    assert dict(zip(users, checks)) == active_totals and set(segment_ids) == {
        0,
        1,
        2,
        3,
    }
    profiles = np.array([counts[user] / active_totals[user] for user in users])
    centroids = np.array(
        [profiles[segment_ids == segment_id].mean(0) for segment_id in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(users)), segment_ids], abs=1e-9
    )
    assert (distances <= centroid_distances.min(1) + 1e-9).mean() >= 0.98
    assert (distances**2).sum() <= 0.6 * ((profiles - profiles.mean(0)) ** 2).sum()


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_no_segment_is_empty_when_one_profile_dominates(spark, kinds):
    pos_tags = ["noun"] * 60 + ["verb", "adj-na", "particle", None][: kinds - 1]
    rows = [{"user_id": f"u{i}", "pos_en": pos} for i, pos in enumerate(pos_tags)]
    segments_df = segments.segment_learners(
        make_df(spark, schemas.CHECK, rows), min_checks=1
    )
    assert {row["segment"] for row in collect_dicts(segments_df)} == set(
        range(min(kinds, 4))
    )
