"""Tests that validate the models against optimality conditions and holdout data."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from drillbook.functions.rates import ANSWER_CATEGORIES
from drillbook.functions.times import timestamp_ntz_literal
from drillbook.models import recommender, tracing
from drillbook.plans import models
from drillbook.plans.inputs import HOLDOUT_START, mapped_events
from drillbook.sources.tables import Table
from tests.odd_rows import generate_edge_case_tables
from tests.support import NOON, make_df, line, question, rows, sql

HOLDOUT_FILTER = f"saved_at >= '{HOLDOUT_START}'"
OUTCOME_COUNTS_SQL = "count(*) FILTER (category = 'finish') AS n_finish, count(*) FILTER (category = 'wrong') AS n_wrong"


@pytest.fixture
def flipped_dir(dataset):
    """Build the edge-case dataset with correct and wrong answers swapped in the holdout period."""
    tables = generate_edge_case_tables()
    finish = tables["finish_lines"]
    wrong = tables["wrong_lines"]

    def is_holdout(record):
        return record[1] is not None and record[1].date() >= HOLDOUT_START

    def swap_holdout(lines, other_lines):
        return [record for record in lines if not is_holdout(record)] + [
            record for record in other_lines if is_holdout(record)
        ]

    return dataset(
        **{
            **tables,
            "finish_lines": swap_holdout(finish, wrong),
            "wrong_lines": swap_holdout(wrong, finish),
        }
    )


def log_loss(outcomes):
    return -sum(
        n_correct * math.log(1 - p_wrong) + n_wrong * math.log(p_wrong)
        for n_correct, n_wrong, p_wrong in outcomes
    )


def test_ability_and_difficulty_converge_to_optimum(spark, data_dir):
    fitted = {
        (entity, key): rest
        for entity, key, *rest in rows(models.ability_and_difficulty(spark, data_dir))
    }
    answers_sql = f"SELECT user_id, question_id, {OUTCOME_COUNTS_SQL} FROM behaviour_events WHERE category <> 'collect' GROUP BY ALL"
    counts, gradients = Counter(), Counter()
    for user_id, question_id, n_finish, n_wrong in rows(
        sql(data_dir, answers_sql, "behaviour_events")
    ):
        user = ("user", user_id)
        item = ("question", question_id)
        residual = n_wrong - (n_finish + n_wrong) / (
            1 + math.exp(fitted[user][1] - fitted[item][1])
        )
        counts.update({user: n_finish + n_wrong, item: n_finish + n_wrong})
        gradients.update({user: -residual, item: residual})

    assert {key: n_answers for key, (n_answers, _) in fitted.items()} == counts
    assert all(
        abs(score - gradients[key]) <= 0.001 * (1 + n_answers)
        for key, (n_answers, score) in fitted.items()
    )


def test_wrong_answer_model_beats_global_rate_baseline(spark, medium_dir):
    predictions = rows(models.wrong_answer_model(spark, medium_dir))
    training_sql = (
        f"SELECT {OUTCOME_COUNTS_SQL} FROM behaviour_events WHERE NOT {HOLDOUT_FILTER}"
    )
    ((n_finish, n_wrong),) = rows(sql(medium_dir, training_sql, "behaviour_events"))
    baseline = [(*row[2:4], n_wrong / (n_finish + n_wrong)) for row in predictions]
    assert log_loss(row[2:] for row in predictions) <= 0.96 * log_loss(baseline)


def test_wrong_answer_model_scores_all_holdout_answers_without_leakage(
    spark, odd_dir, flipped_dir
):
    holdout_sql = f"SELECT user_id, question_id, {OUTCOME_COUNTS_SQL} FROM behaviour_events WHERE {HOLDOUT_FILTER} AND category <> 'collect'"
    predictions, flipped = (
        rows(models.wrong_answer_model(spark, folder))
        for folder in (odd_dir, flipped_dir)
    )
    assert [row[:4] for row in predictions] == rows(
        sql(odd_dir, f"{holdout_sql} GROUP BY ALL", "behaviour_events")
    )
    assert all(0 < row[4] < 1 for row in predictions)
    assert [row[4] for row in flipped] == pytest.approx(
        [row[4] for row in predictions], rel=1e-9
    )


def test_wrong_answer_model_predicts_even_odds_without_training_data(spark, dataset):
    data_dir = dataset(wrong_lines=[line(1, [2], datetime(2024, 4, 1))])
    assert rows(models.wrong_answer_model(spark, data_dir)) == [
        (1, 2, 0, 1, pytest.approx(0.5))
    ]


def first_encounters(data_dir):
    query = f"""
        WITH answers AS (
            SELECT *, (category = 'wrong')::INT AS is_wrong FROM mapped_events WHERE category <> 'collect'
        ),
        training AS (SELECT * FROM answers WHERE NOT {HOLDOUT_FILTER})
        SELECT user_id, point_id, avg(is_wrong) AS actual_rate, point_rate
        FROM answers
        JOIN (SELECT point_id, avg(is_wrong) AS point_rate FROM training GROUP BY ALL) USING (point_id)
        SEMI JOIN training known USING (user_id)
        ANTI JOIN training USING (user_id, point_id)
        WHERE {HOLDOUT_FILTER} GROUP BY ALL
    """
    return rows(sql(data_dir, query, "mapped_events"))


def test_forecast_beats_point_rate_baseline(spark, medium_dir):
    def l2_error(records):
        return math.dist(*zip(*(record[2:] for record in records)))

    forecast = rows(models.unseen_point_forecast(spark, medium_dir))
    assert l2_error(forecast) <= 0.98 * l2_error(first_encounters(medium_dir))


def test_forecast_covers_unseen_points_without_leakage(spark, odd_dir, flipped_dir):
    forecast, flipped = (
        rows(models.unseen_point_forecast(spark, folder))
        for folder in (odd_dir, flipped_dir)
    )
    assert forecast and [row[:3] for row in forecast] == [
        row[:3] for row in first_encounters(odd_dir)
    ]
    assert all(0 <= row[3] <= 1 for row in forecast)
    assert [row[3] for row in flipped] == pytest.approx(
        [row[3] for row in forecast], rel=1e-9
    )


def questions_by_user(records):
    grouped = defaultdict(set)
    for user_id, question_id in records:
        grouped[user_id].add(question_id)
    return grouped


def get_practised_questions(data_dir, condition):
    query = f"SELECT user_id, question_id FROM mapped_events WHERE {condition}"
    return questions_by_user(rows(sql(data_dir, query, "mapped_events")))


def assert_full_lists_of_new_questions(recommendations, history):
    known = set().union(*history.values())
    ranked_by_user = defaultdict(list)
    for user_id, rank, question_id, score in recommendations:
        ranked_by_user[user_id].append((-score, question_id))
        assert rank == len(ranked_by_user[user_id]) and math.isfinite(score)
    assert set(ranked_by_user) <= set(history)
    for user_id, seen in history.items():
        recommended = {question_id for _, question_id in ranked_by_user[user_id]}
        assert ranked_by_user[user_id] == sorted(ranked_by_user[user_id])
        assert (
            len(ranked_by_user[user_id])
            == len(recommended & known - seen)
            == min(10, len(known) - len(seen))
        )


def test_learned_lists_beat_random_baseline(spark, medium_dir):
    recommendations = rows(models.learned_practice_lists(spark, medium_dir))
    history = get_practised_questions(medium_dir, f"NOT {HOLDOUT_FILTER}")
    holdout = get_practised_questions(medium_dir, HOLDOUT_FILTER)
    known = set().union(*history.values())
    expected_random_hits = sum(
        10 * len(holdout[user] & known - seen) / len(known - seen)
        for user, seen in history.items()
    )

    assert_full_lists_of_new_questions(recommendations, history)
    assert (
        sum(
            question_id in holdout[user_id]
            for user_id, _, question_id, _ in recommendations
        )
        >= 3 * expected_random_hits
    )
    assert max(Counter(row[2] for row in recommendations).values()) <= len(history) / 2


def test_learned_lists_are_full_on_edge_case_data(spark, odd_dir):
    recommendations = rows(models.learned_practice_lists(spark, odd_dir))
    assert_full_lists_of_new_questions(
        recommendations, get_practised_questions(odd_dir, f"NOT {HOLDOUT_FILTER}")
    )


def make_single_track_events(spark, events):
    return make_df(spark, events, "user_id long, question_id long").withColumns(
        {"subject": F.lit(1), "area": F.lit(1)}
    )


def test_recommender_caps_question_exposure_when_all_users_share_one_track(spark):
    events = [
        (user, item)
        for user in range(100)
        for item in (user % 5, *range(10 * user + 5, 10 * user + 15))
    ]
    recommendations = rows(
        recommender.recommend(make_single_track_events(spark, events))
    )
    exposure_counts = Counter(row[2] for row in recommendations)
    assert_full_lists_of_new_questions(recommendations, questions_by_user(events))
    assert max(exposure_counts.values()) <= 50

    # Any skipped question that outranks a user's last recommendation must have hit the cap of half the users.
    recommended = {(user, item) for user, _, item, _ in recommendations}
    cutoffs = {row[0]: (-row[3], row[2]) for row in recommendations}
    uncapped = rows(
        recommender.recommend(
            make_single_track_events(spark, events), length=100, max_audience=1
        )
    )
    above_cutoff = {
        (user, item)
        for user, _, item, score in uncapped
        if (-score, item) < cutoffs[user]
    }
    skipped_items = {item for _, item in above_cutoff - recommended}
    assert {exposure_counts[item] for item in skipped_items} == {50}


def test_recommendations_come_from_similar_users_within_track(spark):
    rng = random.Random(0)
    events = [
        (user, 60 * (user // 30) + item)
        for user in range(600)
        for item in rng.sample(range(60), 25)
    ]
    recommendations = rows(
        recommender.recommend(make_single_track_events(spark, events))
    )
    assert_full_lists_of_new_questions(recommendations, questions_by_user(events))
    assert sum(
        item // 60 == user // 30 for user, _, item, _ in recommendations
    ) >= 0.9 * len(recommendations)


def test_user_segments_forms_compact_clusters_and_writes_centroids(
    spark, data_dir, output
):
    wrong_counts_sql = """
        SELECT user_id, root_id, count(*) AS n FROM behaviour_events
        JOIN (SELECT question_id, min(root_id) AS root_id FROM valid_questions GROUP BY ALL) USING (question_id)
        WHERE category = 'wrong' GROUP BY ALL
    """
    counts = sql(
        data_dir, wrong_counts_sql, "behaviour_events", "valid_questions"
    ).to_pandas()
    counts = counts.pivot(index="user_id", columns="root_id", values="n").fillna(0)
    vectors = counts.div(counts.sum(axis=1), axis=0)
    users = rows(models.user_segments(spark, data_dir, output))
    assert [user[:2] for user in users] == list(counts.sum(axis=1).items())

    segments = np.array([user[2] for user in users])
    centroids = vectors.groupby(segments).mean()
    sq_distances = ((vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(users)), centroids.index.get_indexer(segments)
    ]
    assert set(segments) <= set(range(8))
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.75 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )

    written = rows(
        Table(spark, f"{output}/segment_centres")
        .read()
        .select("segment_no", "root_id", "share")
    )
    expected = {key: share for key, share in centroids.stack().items() if share}
    assert {row[:2]: row[2] for row in written} == pytest.approx(expected)


def test_single_user_forms_one_segment(spark, dataset):
    data_dir = dataset(questions=[question(1)], wrong_lines=[line(7, [1, 1])])
    assert rows(models.user_segments(spark, data_dir)) == [(7, 2, 0)]


def test_tracing_matches_daily_bayesian_update(spark, odd_dir):
    daily_counts_sql = f"""
        SELECT user_id, point_id, coalesce(saved_at::DATE, exported_on) AS day, {OUTCOME_COUNTS_SQL}
        FROM mapped_events WHERE category <> 'collect' GROUP BY ALL
    """
    histories = defaultdict(list)
    for user_id, point_id, _, *outcomes in rows(
        sql(odd_dir, daily_counts_sql, "mapped_events")
    ):
        histories[user_id, point_id].append(outcomes)

    estimates = models.knowledge_tracing(spark, odd_dir).collect()
    assert sorted(row[:3] for row in estimates) == [
        (*key, sum(map(sum, days))) for key, days in histories.items()
    ]
    for row in estimates:
        log_known = math.log(row.p_init)
        log_unknown = math.log(1 - row.p_init)
        for n_finish, n_wrong in histories[row.user_id, row.point_id]:
            log_known += n_finish * math.log(1 - row.p_slip) + n_wrong * math.log(
                row.p_slip
            )
            log_unknown += n_finish * math.log(row.p_guess) + n_wrong * math.log(
                1 - row.p_guess
            )
            log_known, log_unknown = (
                np.logaddexp(
                    log_known + math.log(1 - row.p_forget),
                    log_unknown + math.log(row.p_learn),
                ),
                np.logaddexp(
                    log_known + math.log(row.p_forget),
                    log_unknown + math.log(1 - row.p_learn),
                ),
            )
        assert row.p_mastery == pytest.approx(
            math.exp(log_known - np.logaddexp(log_known, log_unknown))
        )


def test_tracing_recovers_parameters_from_simulated_learners(spark):
    rng = random.Random(0)
    true_params = {
        "p_init": 0.2,
        "p_learn": 0.3,
        "p_forget": 0.04,
        "p_guess": 0.15,
        "p_slip": 0.05,
    }
    answers = []
    for user_id in range(1000):
        is_mastered = rng.random() < true_params["p_init"]
        for day in range(5):
            p_correct = (
                1 - true_params["p_slip"] if is_mastered else true_params["p_guess"]
            )
            outcomes = rng.choices(ANSWER_CATEGORIES, [p_correct, 1 - p_correct], k=3)
            answers += [
                (user_id, 1, outcome, NOON + timedelta(days=day), None)
                for outcome in outcomes
            ]
            is_mastered = rng.random() < (
                1 - true_params["p_forget"] if is_mastered else true_params["p_learn"]
            )
    schema = "user_id long, point_id long, category string, saved_at timestamp_ntz, exported_on date"
    fitted_params = (
        tracing.trace_knowledge(make_df(spark, answers, schema))
        .select(*true_params)
        .first()
    )
    assert fitted_params.asDict() == pytest.approx(true_params, abs=0.03)


def test_tracing_mastery_converges_at_default_tolerance(spark, medium_dir):
    answers_df = mapped_events(spark, medium_dir, *ANSWER_CATEGORIES)
    default_fit, strict_fit = (
        rows(df)
        for df in (
            tracing.trace_knowledge(answers_df),
            tracing.trace_knowledge(answers_df, tolerance=1e-11),
        )
    )
    assert [row[3] for row in default_fit] == pytest.approx(
        [row[3] for row in strict_fit], abs=0.01
    )


def test_distributed_tracing_fit_matches_single_task_fit(spark):
    rng = random.Random(0)
    histories = [(min(n % 10, 1), rng.choices([0, 6], k=3)) for n in range(60)]
    histories = [
        (point_id, correct_counts, [6 - n for n in correct_counts])
        for point_id, correct_counts in histories
    ]
    df = make_df(
        spark, histories, "point_id long, right array<long>, wrong array<long>"
    )
    assert np.allclose(rows(tracing.fit(df, task_histories=6)), rows(tracing.fit(df)))


def test_tracing_beats_constant_baseline_on_holdout(spark, medium_dir):
    training_df = mapped_events(spark, medium_dir, *ANSWER_CATEGORIES).where(
        F.col("saved_at") < timestamp_ntz_literal(HOLDOUT_START)
    )
    p_wrong = {
        row[:2]: 1 - row.p_next_correct
        for row in tracing.trace_knowledge(training_df).collect()
    }
    holdout_sql = f"SELECT user_id, point_id, {OUTCOME_COUNTS_SQL} FROM mapped_events WHERE {HOLDOUT_FILTER} GROUP BY ALL"
    holdout = sql(medium_dir, holdout_sql, "mapped_events")
    outcomes = np.array(
        [(*row[2:], p_wrong[row[:2]]) for row in rows(holdout) if row[:2] in p_wrong]
    )
    n_finish, n_wrong, _ = outcomes.sum(axis=0)
    assert log_loss(outcomes) < 0.99 * log_loss(
        [(n_finish, n_wrong, n_wrong / (n_finish + n_wrong))]
    )
