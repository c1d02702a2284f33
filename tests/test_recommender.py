"""Tests for the recommender: exact search, least-squares fits, invariants and holdout quality."""

import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_df,
    make_message,
    collect_dicts,
    collect_sorted_tuples,
)
from wordtrail import schemas
from wordtrail.jobs import training
from wordtrail.models import evaluation
from wordtrail.models.interactions import count_interactions, count_logged_interactions
from wordtrail.models.recommender import VECTOR_SCHEMA, Recommender, Settings
from wordtrail.models.search import search_top_k_words
from wordtrail.operators.lists import (
    get_latest_lists,
    build_learner_panel,
    explode_list_entries,
)
from wordtrail.plans.defaults import TRAINING_CUTOFF
from wordtrail.plans.inputs import stored_log
from wordtrail.plans.recommendations import queries
from wordtrail.sources.data_folder import read_table
from wordtrail.sources.keyed import list_table
from wordtrail.sources.logs import FileLog

COUNTS_SCHEMA = schemas.make_schema(
    user_id=schemas.STRING, lemma=schemas.STRING, checks=schemas.BIGINT
)


def make_recommender(spark, user_vectors: dict, word_vectors: dict) -> Recommender:
    rows = [
        {"side": side, "label": label, "factors": list(map(float, factors))}
        for side, vectors in (("user", user_vectors), ("lemma", word_vectors))
        for label, factors in vectors.items()
    ]
    return Recommender(
        make_df(spark, VECTOR_SCHEMA, rows), Settings(factors=len(rows[0]["factors"]))
    )


def collect_pair_counts(interactions_df) -> dict[tuple[str, str], int]:
    return {
        (user, lemma): checks
        for user, lemma, checks in collect_sorted_tuples(interactions_df)
    }


def rank_by_popularity(counts: dict) -> list[str]:
    totals = Counter()
    for (_, lemma), checks in counts.items():
        totals[lemma] += checks
    return sorted(totals, key=lambda lemma: (-totals[lemma], lemma))


def collect_validated_recommendations(
    entries_df, length: int = 10
) -> dict[str, list[str]]:
    """Return each user's recommended lemmas, validating list length, uniqueness and rank order."""
    entries_by_user = defaultdict(list)
    for user, rank, lemma, score in collect_sorted_tuples(
        entries_df, "user_id", "rank", "lemma", "score"
    ):
        entries_by_user[user].append((-score, lemma))
        assert rank == len(entries_by_user[user]) and 0 <= score < np.inf
    assert all(entries == sorted(entries) for entries in entries_by_user.values())
    lemmas_by_user = {
        user: [lemma for _, lemma in entries]
        for user, entries in entries_by_user.items()
    }
    assert all(
        len(set(lemmas)) == len(lemmas) == length for lemmas in lemmas_by_user.values()
    )
    return lemmas_by_user


def count_hits(recs: dict, counts: dict) -> int:
    return sum(
        (user, lemma) in counts for user, lemmas in recs.items() for lemma in lemmas
    )


@pytest.fixture(scope="module")
def before_and_after(spark, large_data):
    splits = evaluation.split_by_cutoff(
        read_table(spark, large_data, "word_checks"), TRAINING_CUTOFF
    )
    return [collect_pair_counts(count_interactions(split)) for split in splits]


@pytest.mark.parametrize("max_index_bytes", [2**20, 20_000])
def test_search_is_exact_with_ties_and_exclusions(spark, max_index_bytes):
    rng = np.random.default_rng(0)
    labels = ["w～𠮷"[i % 3] + str(i) for i in range(1300)]
    words = {label: rng.integers(0, 3, 3) ** rng.integers(1, 4) for label in labels}
    users = {f"u{i}": rng.integers(0, 3, 3) for i in range(1100)}
    lemmas = sorted(words)
    scores = (
        np.array(list(users.values())) @ np.array([words[lemma] for lemma in lemmas]).T
    )
    ranking = np.argsort(-scores, kind="stable")
    exclusion_counts = [1298 if row == 0 else row % 4 for row in range(len(users))]
    rows = [
        (
            user,
            [*map(float, users[user])],
            ["unknown", *(lemmas[i] for i in ranking[row, :num_excluded])],
        )
        for (row, user), num_excluded in zip(enumerate(users), exclusion_counts)
    ]
    schema = "label string, factors array<float>, excluded array<string>"
    query_df = spark.createDataFrame(rows, schema)
    top_k_df = search_top_k_words(
        query_df.coalesce(1),
        make_recommender(spark, {}, words).words,
        5,
        max_index_bytes,
    )
    assert collect_sorted_tuples(top_k_df) == sorted(
        (user, rank, lemmas[word], scores[row, word])
        for (row, user), num_excluded in zip(enumerate(users), exclusion_counts)
        for rank, word in enumerate(
            ranking[row, num_excluded : num_excluded + 5], start=1
        )
    )


def test_folded_in_vectors_minimise_training_loss(spark):
    rng = np.random.default_rng(1)
    word_vectors = (rng.random((40, 6)) * (rng.random((40, 6)) < 0.6)).astype(
        np.float32
    )
    counts = rng.integers(1, 9, (5, 40)) * (rng.random((5, 40)) < 0.15)
    rows = [
        {"user_id": str(user), "lemma": str(word), "checks": int(counts[user, word])}
        for user, word in zip(*counts.nonzero())
    ]
    rows += [
        {"user_id": user, "lemma": "unknown", "checks": 9} for user in ("0", "stranger")
    ]
    model = make_recommender(
        spark, {}, {str(i): vector for i, vector in enumerate(word_vectors)}
    )
    user_vectors = collect_sorted_tuples(
        model.fold_in(make_df(spark, COUNTS_SCHEMA, rows))
    )
    assert [user for user, _ in user_vectors] == list("01234")
    for user_counts, (_, vector) in zip(counts, user_vectors):
        x = np.array(vector)
        gradient = (
            word_vectors.T
            @ ((1 + user_counts) * (word_vectors @ x - (user_counts > 0)))
            + 0.1 * (user_counts > 0).sum() * x
        )
        assert (
            (x >= 0).all()
            and (gradient > -1e-4).all()
            and np.abs(gradient[x > 0]).max() < 1e-4
        )


def test_zero_vector_has_no_neighbours_and_is_never_a_neighbour(spark):
    model = make_recommender(
        spark, {}, {"a": [9, 0], "b": [1, 1], "c": [0, 1], "zero": [0, 0]}
    )
    neighbours = dict(
        collect_sorted_tuples(model.similar_words(), "lemma", "neighbours")
    )
    assert neighbours == {"a": ["b", "c"], "b": ["a", "c"], "c": ["b", "a"], "zero": []}


def test_redeliveries_are_counted_unless_disabled(spark):
    click = {"id": "c1", "user_id": "u", "lemma": "猫"}
    log_df = make_df(
        spark, schemas.LOG, [make_message(1, click), make_message(2, click)]
    )
    assert collect_sorted_tuples(count_logged_interactions(log_df)) == [("u", "猫", 2)]
    assert collect_sorted_tuples(
        count_logged_interactions(log_df, count_redeliveries=False)
    ) == [("u", "猫", 1)]


def test_training_publishes_recommendations_from_saved_model(
    spark, medium_data, tmp_path
):
    check_log = stored_log(spark, medium_data, "check_log")
    rec_log = FileLog(spark, tmp_path / "log")
    entries_df = explode_list_entries(
        training.train_and_publish(check_log, rec_log, tmp_path / "model")
    )
    counts = collect_pair_counts(count_logged_interactions(check_log.read()))
    recs = collect_validated_recommendations(entries_df)
    assert recs.keys() == {user for user, _ in counts}
    baseline = dict.fromkeys(recs, rank_by_popularity(counts)[:10])
    assert count_hits(recs, counts) >= 1.5 * count_hits(baseline, counts)
    assert_same_rows(
        Recommender.load(spark, tmp_path / "model").recommend(), entries_df
    )
    assert_same_rows(explode_list_entries(get_latest_lists(rec_log.read())), entries_df)
    for key, value in collect_sorted_tuples(rec_log.read(), "msg_key", "msg_value"):
        assert key.decode() == json.loads(value)["user_id"]


def test_block_count_is_saved_and_empty_log_preserves_model(
    spark, empty_data, tmp_path
):
    check_log = FileLog(spark, tmp_path / "checks")
    rec_log = FileLog(spark, tmp_path / "lists")
    check_log.append(
        make_df(spark, schemas.LOG, [make_message(1, {"user_id": "u", "lemma": "猫"})])
    )
    for log in (check_log, stored_log(spark, empty_data, "check_log")):
        training.train_and_publish(
            log, rec_log, str(tmp_path / "model"), Settings(iterations=1)
        )
    (settings_path,) = tmp_path.glob("model/*/_settings.json")
    assert json.loads(settings_path.read_text())["blocks"] == Settings.blocks == 4
    assert Recommender.load(spark, str(tmp_path / "model")).vectors.count() == 2


def test_single_user_panel_matches_batch_panel(spark, awkward_data):
    lists_df = get_latest_lists(read_table(spark, awkward_data, "rec_log"))
    checks = read_table(spark, awkward_data, "word_checks")
    panels = build_learner_panel(
        checks.select("user_id").dropna().distinct(), lists_df, checks
    ).toArrow()
    user_by_section = dict(collect_sorted_tuples(panels, "section", "user_id"))
    for user_id in (user_by_section["stored"], user_by_section["popular"]):
        expected = [row for row in collect_sorted_tuples(panels) if row[0] == user_id]
        assert (
            collect_sorted_tuples(build_learner_panel(user_id, lists_df, checks))
            == expected
        )


def test_fitted_vectors_approximately_minimise_loss(spark, medium_data):
    rows = collect_dicts(queries.recommender_factors(spark, medium_data))
    rows_by_side = [
        [row for row in rows if row["side"] == side] for side in ("user", "lemma")
    ]
    user_index, word_index = (
        {row["label"]: i for i, row in enumerate(side_rows)}
        for side_rows in rows_by_side
    )
    x, y = (
        np.array([row["factors"] for row in side_rows]) for side_rows in rows_by_side
    )
    counts = np.zeros((len(user_index), len(word_index)))
    log_df = read_table(spark, medium_data, "check_log")
    for user, lemma, checks in collect_sorted_tuples(count_logged_interactions(log_df)):
        counts[user_index[user], word_index[lemma]] = checks

    def compute_loss(x, y, counts):
        observed = counts > 0
        penalty = observed.sum(1) @ (x**2).sum(1) + observed.sum(0) @ (y**2).sum(1)
        return ((1 + counts) * (observed - x @ y.T) ** 2).sum() + 0.1 * penalty

    def refit(x, y, counts):
        x, ridge = x.copy(), 0.1 * (counts > 0).sum(1)
        for dim in [*range(16)] * 30:
            gradient = ((1 + counts) * (x @ y.T - (counts > 0))) @ y[
                :, dim
            ] + ridge * x[:, dim]
            hessian_diag = (1 + counts) @ y[:, dim] ** 2 + ridge
            x[:, dim] = np.maximum(x[:, dim] - gradient / hessian_diag, 0)
        return x

    assert x.shape[1] == 16 and min(x.min(), y.min()) >= 0
    assert [row["partners"] for row in rows_by_side[0]] == list((counts > 0).sum(1))
    assert compute_loss(x, y, counts) < 0.9 * compute_loss(0 * x, 0 * y, counts)
    for factors, fixed_factors, matrix in (x, y, counts), (y, x, counts.T):
        assert compute_loss(
            refit(factors, fixed_factors, matrix), fixed_factors, matrix
        ) > 0.98 * compute_loss(x, y, counts)


def test_retraining_replaces_recommendations_only_for_trained_users(
    spark, medium_data, tmp_path
):
    table = list_table(spark, tmp_path / "lists")
    table.seed(get_latest_lists(read_table(spark, medium_data, "rec_log")))
    check_log = stored_log(spark, medium_data, "check_log")
    for factors in (4, 2):
        served_df = training.retrain_and_serve(
            check_log,
            FileLog(spark, tmp_path / "log"),
            table,
            tmp_path / "model",
            tmp_path / "progress",
            read_table(spark, medium_data, "panel_requests"),
            read_table(spark, medium_data, "word_checks"),
            Settings(factors=factors, iterations=2),
        )
    model = Recommender.load(spark, tmp_path / "model")
    assert model.settings.factors == 2
    served_recs = collect_validated_recommendations(
        served_df.filter("source = 'model'")
    )
    model_recs = collect_validated_recommendations(model.recommend())
    assert served_recs and all(
        model_recs[user] == lemmas for user, lemmas in served_recs.items()
    )
    original_rows = collect_sorted_tuples(
        run_reference_sql(medium_data, "serve_recommendations"), *served_df.columns
    )
    untrained_user_rows = [row for row in original_rows if row[0] not in model_recs]
    assert (
        collect_sorted_tuples(served_df.filter("source != 'model'"))
        == untrained_user_rows
    )


def test_unseen_word_recommendations_beat_popularity_on_held_out_clicks(
    spark, large_data
):
    train_counts = collect_pair_counts(
        count_interactions(read_table(spark, large_data, "word_checks"))
    )
    holdout_counts = collect_pair_counts(
        count_logged_interactions(read_table(spark, large_data, "check_log"))
    )
    recs = collect_validated_recommendations(
        queries.recommend_unseen_words(spark, large_data)
    )
    popular = rank_by_popularity(train_counts)
    assert (
        recs.keys() == {user for user, _ in train_counts}
        and count_hits(recs, train_counts) == 0
    )
    baseline = {
        user: [w for w in popular if (user, w) not in train_counts][:10]
        for user in recs
    }
    assert count_hits(recs, holdout_counts) > count_hits(baseline, holdout_counts)


def test_fold_in_beats_popularity_for_new_users(spark, large_data, before_and_after):
    train_counts, holdout_counts = before_and_after
    train_users, train_lemmas = ({pair[i] for pair in train_counts} for i in (0, 1))
    recs = collect_validated_recommendations(
        queries.fold_in_new_learners(spark, large_data)
    )
    assert (
        recs.keys()
        == {user for user, lemma in holdout_counts if lemma in train_lemmas}
        - train_users
    )
    assert count_hits(recs, holdout_counts) > count_hits(
        dict.fromkeys(recs, rank_by_popularity(train_counts)[:10]), holdout_counts
    )


def test_model_beats_popularity_on_temporal_holdout(
    spark, large_data, before_and_after
):
    train_counts, holdout_counts = before_and_after
    popular = rank_by_popularity(train_counts)[:10]
    holdout_words_per_user = Counter(user for user, _ in holdout_counts)
    rows = collect_sorted_tuples(queries.recommender_holdout(spark, large_data))
    assert {row[0] for row in rows} == {
        user for user, _ in train_counts
    } & holdout_words_per_user.keys()
    for user, lemmas, *metrics in rows:
        assert len(set(lemmas)) == 10
        expected_hits = [
            count_hits({user: recommended}, holdout_counts)
            for recommended in (lemmas, popular)
        ]
        assert metrics == [holdout_words_per_user[user], *expected_hits]
    assert sum(row[3] for row in rows) > sum(row[4] for row in rows)


def test_tuning_selects_hyperparameters_with_most_hits(
    spark, large_data, before_and_after
):
    train_counts, holdout_counts = before_and_after
    best_model, report_df = evaluation.tune(
        read_table(spark, large_data, "word_checks"), TRAINING_CUTOFF
    )
    total_hits = Counter()
    chosen_params = set()
    users = set()
    for factors, regularisation, user, lemmas, hits, is_chosen in collect_sorted_tuples(
        report_df
    ):
        assert hits == count_hits({user: lemmas}, holdout_counts)
        total_hits[factors, regularisation] += hits
        users.add(user)
        if is_chosen:
            chosen_params.add((factors, regularisation))
    assert total_hits.keys() == {
        (rank, penalty) for rank in (8, 16, 32) for penalty in ("0.1", "1.0")
    }
    best_params = min(total_hits, key=lambda params: (-total_hits[params], params))
    assert (
        chosen_params
        == {best_params}
        == {(best_model.settings.factors, str(best_model.settings.regularisation))}
    )
    assert total_hits[best_params] > count_hits(
        dict.fromkeys(users, rank_by_popularity(train_counts)[:10]), holdout_counts
    )


def test_similar_words_are_nearest_neighbours_and_share_users(spark, medium_data):
    rows = collect_sorted_tuples(queries.similar_words(spark, medium_data))
    lemma_index = {lemma: index for index, (lemma, _, _) in enumerate(rows)}
    vectors = np.array([factors for _, factors, _ in rows])
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / np.where(norms > 0, norms, 1)[:, None]
    cosines = np.where(norms > 0, unit_vectors @ unit_vectors.T, -1) - 3 * np.eye(
        len(rows)
    )
    neighbour_indices = [
        [lemma_index[neighbour] for neighbour in neighbours]
        for _, _, neighbours in rows
    ]
    for scores, indices, norm in zip(cosines, neighbour_indices, norms):
        assert scores[indices] == pytest.approx(
            np.sort(scores)[:-11:-1] if norm else [], abs=1e-5
        )

    interactions_df = count_interactions(read_table(spark, medium_data, "word_checks"))
    user_lemmas = collect_sorted_tuples(
        interactions_df.groupBy("user_id").agg(F.collect_list("lemma"))
    )
    clicked = np.array(
        [np.isin(list(lemma_index), lemmas) for _, lemmas in user_lemmas], float
    )
    cooccurrence = clicked.T @ clicked
    jaccard = cooccurrence / (
        np.add.outer(cooccurrence.diagonal(), cooccurrence.diagonal()) - cooccurrence
    ) - np.eye(len(rows))
    neighbour_jaccard = np.concatenate(
        [scores[indices] for scores, indices in zip(jaccard, neighbour_indices)]
    )
    assert neighbour_jaccard.mean() >= 2 * jaccard.sum() / (len(rows) * (len(rows) - 1))
