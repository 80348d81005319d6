"""Tests for model invariants and prediction quality on unseen data."""

import hashlib
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from auditloom.models import habits, jobs, rhythms
from auditloom.sources.tables import Tables
from tests.builders import at, event, make_df, hour, make_query_stats, write_tables
from tests.compare import assert_rows_equal, connect_duckdb, collect_sorted_rows


def assert_valid_clusters(clusters_df, summary_rows):
    hourly_hits = defaultdict(lambda: np.zeros(24))
    for ts, _, _, login, _, count in summary_rows:
        hourly_hits[login.rstrip(" ").lower()][ts.hour] += count
    totals = {
        login: hits.sum()
        for login, hits in hourly_hits.items()
        if login and hits.sum() > 0
    }
    rows = clusters_df.collect()
    assert sorted((row.login_name, row.total_hits) for row in rows) == sorted(
        totals.items()
    )

    profiles = np.array([hourly_hits[row.login_name] / row.total_hits for row in rows])
    labels = np.array([row.cluster_id for row in rows])
    count = min(4, len(np.unique(profiles, axis=0)))
    assert set(labels) == set(range(count))

    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(count)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    np.testing.assert_allclose(
        [row.squared_distance for row in rows], assigned_distances, atol=1e-10
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-10).mean() >= 0.99


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_clusters_are_valid_and_independent_of_partitioning(
    spark, request, configure, tables
):
    summary_df = Tables(spark, request.getfixturevalue(tables))["stored_summary"]
    clusters_df = rhythms.cluster_logins_by_activity(summary_df)
    assert_valid_clusters(clusters_df, summary_df.collect())

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_rows_equal(
        rhythms.cluster_logins_by_activity(summary_df.repartition(5)),
        collect_sorted_rows(clusters_df),
    )


@pytest.mark.parametrize(
    "hours", [[9], [9, 9, 10], [9, 10, 11, 12], [9] * 20 + [10, 11, 12, 13]]
)
def test_no_empty_clusters_given_enough_distinct_profiles(spark, hours):
    rows = [
        hour(f"{hour_of_day:02d}:00", login_name=f"user{n}")
        for n, hour_of_day in enumerate(hours)
    ]
    summary_df = make_df(spark, "stored_summary", rows)
    assert_valid_clusters(
        rhythms.cluster_logins_by_activity(summary_df), summary_df.collect()
    )


def test_typical_activity_profiles_get_expected_cluster_ids(spark):
    active_hours_by_login = {
        "clerk": range(9, 17),
        "backup": range(1, 3),
        "reports": range(19, 22),
        "service": range(24),
    }
    rows = [
        hour(f"{hour_of_day:02d}:00", login_name=login)
        for login, hours in active_hours_by_login.items()
        for hour_of_day in hours
    ]
    clusters_df = rhythms.cluster_logins_by_activity(
        make_df(spark, "stored_summary", rows)
    )
    assert_rows_equal(
        clusters_df.select("login_name", "cluster_id"),
        zip(active_hours_by_login, range(4)),
    )


def test_classifier_meets_held_out_auc_threshold_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    predictions = jobs.toxic_statement_classifier(
        spark, sample_dir, model_dir=model_dir
    ).collect()
    texts_query = "SELECT '0x' || hex(sql_handle), query_text FROM sql_text"
    text_by_handle = dict(connect_duckdb(sample_dir).sql(texts_query).fetchall())
    for row in predictions:
        digest = hashlib.sha256(text_by_handle[row.sql_handle].encode()).hexdigest()
        assert row.is_held_out == (digest[0] in "012")

    held_out = [row for row in predictions if row.is_held_out]
    positive_scores = np.array(
        [row.toxic_probability for row in held_out if row.is_toxic]
    )
    negative_scores = np.array(
        [row.toxic_probability for row in held_out if not row.is_toxic]
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.7
    metrics = json.loads((tmp_path / "model" / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)

    reference_row = min(
        predictions, key=lambda row: len(text_by_handle[row.sql_handle])
    )
    traced_texts = [text_by_handle[reference_row.sql_handle]] * 2 + [
        "x" * 1000 + "is cached",
        None,
    ]
    other_server_dir = write_tables(
        tmp_path / "other",
        trace_events=[event(text_data=text) for text in traced_texts],
        sql_text=[(b"a", traced_texts[2]), (b"b", None)],
    )
    assert_rows_equal(
        jobs.screen_new_statements(spark, other_server_dir, model_dir=model_dir),
        [("sales", traced_texts[0], 2, at("10:00"), reference_row.toxic_probability)],
    )


def test_screening_compares_full_text_and_trains_on_all_labels(spark, tmp_path):
    prefix = "select " + "x, " * 400
    texts = [f"{prefix}{'cross' if n % 2 else 'inner'} {n}" for n in range(400)]
    held_out = [
        text for text in texts if hashlib.sha256(text.encode()).hexdigest()[0] in "012"
    ]
    data_dir = write_tables(
        tmp_path,
        sql_text=[(text.encode(), text) for text in held_out],
        query_stats=[
            make_query_stats(
                slowest=10**8 if "cross" in text else 1, sql_handle=text.encode()
            )
            for text in held_out
        ],
        trace_events=[
            event(text_data=t)
            for t in (f"{prefix}cross", f"{prefix}inner", held_out[0])
        ],
    )
    screened_df = jobs.screen_new_statements(spark, data_dir)
    scores = dict(screened_df.select("query_text", "toxic_probability").collect())
    assert (
        len(scores) == 2
        and scores[f"{prefix}inner"] < 0.2
        and scores[f"{prefix}cross"] > 0.8
    )


def test_screening_scores_new_statements_like_similar_cached_statements(
    spark, tmp_path
):
    texts = [
        f"delete from big where n < {n}" if n % 2 else f"select {n}" for n in range(80)
    ]
    data_dir = write_tables(
        tmp_path,
        sql_text=[(bytes([n]), text) for n, text in enumerate(texts)],
        query_stats=[
            make_query_stats(slowest=9 * (n % 2), sql_handle=bytes([n]))
            for n in range(80)
        ],
        trace_events=[
            event(text_data=text) for text in ["DELETE FROM new", "SELECT 99", *texts]
        ],
    )
    screened_df = jobs.screen_new_statements(spark, data_dir)
    scores = dict(screened_df.select("query_text", "toxic_probability").collect())
    assert len(scores) == 2 and scores["SELECT 99"] < 0.5 < scores["DELETE FROM new"]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    texts = ["select " + "x" * n + " cross" * (n % 2) for n in range(40)]
    held_out = {
        text for text in texts if hashlib.sha256(text.encode()).hexdigest()[0] in "012"
    }

    def train_and_score(run_name, flipped_texts):
        labels = {text: ("cross" in text) != (text in flipped_texts) for text in texts}
        data_dir = write_tables(
            tmp_path / run_name,
            sql_text=[(text.encode(), text) for text in texts],
            query_stats=[
                make_query_stats(slowest=9 * labels[t], sql_handle=t.encode())
                for t in texts
            ],
        )
        return jobs.toxic_statement_classifier(spark, data_dir).drop("is_toxic")

    baseline_df = train_and_score("plain", set())
    flipped_df = train_and_score("flipped", held_out)
    assert baseline_df.filter("is_held_out").count() == len(held_out) > 0
    assert_rows_equal(baseline_df, collect_sorted_rows(flipped_df))


def test_deviations_from_login_baseline_increase_anomaly_score(spark):
    history = [hour(f"2024-06-{day:02d} 10:00") for day in range(1, 29)]
    history += [
        hour(f"2024-06-{day:02d} 10:00", login_name="roamer", host_name=f"ws{day}")
        for day in range(1, 29)
    ]
    activity = [
        hour(
            "03:00",
            database_name="payroll",
            host_name="laptop",
            application_name="console",
        ),
        hour(host_name="laptop"),
        hour(host_name="laptop", login_name="roamer"),
        hour(login_name="newcomer"),
        hour(),
    ]
    baselines = habits.build_login_baselines(make_df(spark, "stored_summary", history))
    least_anomalous_first_df = make_df(spark, "stored_summary", activity[::-1])
    scored_rows = habits.score_activity(least_anomalous_first_df, baselines).collect()
    assert [
        (row.login_name, row.known_login, row.never_seen) for row in scored_rows
    ] == [
        ("ann", True, "database,host,application,hour"),
        ("ann", True, "host"),
        ("newcomer", False, "database,host,application,hour"),
        ("roamer", True, "host"),
        ("ann", True, ""),
    ]


def test_anomaly_scores_match_reference_calculation(spark, awkward_dir):
    def extract_features(ts, database, host, login, application):
        return login, zip(habits.FEATURES, (database, host, application, ts.hour))

    login_histograms = defaultdict(Counter)
    global_histograms = defaultdict(Counter)
    for ts, *names, _ in Tables(spark, awkward_dir)["stored_summary"].collect():
        login, features = extract_features(
            ts, *(name.rstrip(" ").lower() for name in names)
        )
        for feature, value in features:
            login_histograms[login, feature][value] += 1
            global_histograms[feature][value] += 1

    scored_rows = jobs.unusual_access_scores(spark, awkward_dir).collect()
    assert {row.known_login for row in scored_rows} == {True, False}
    for row in scored_rows:
        login, features = extract_features(*row[:5])
        surprisal = (
            0
            if login_histograms[login, "hour"]
            else math.log2(global_histograms["hour"].total() + 2)
        )
        for feature, value in features:
            login_counts = login_histograms[login, feature]
            global_counts = global_histograms[feature]
            prob = (global_counts[value] + 1) / (
                global_counts.total() + len(global_counts) + 1
            )
            if login_counts:
                prob = (login_counts[value] + len(login_counts) * prob) / (
                    login_counts.total() + len(login_counts)
                )
            surprisal -= math.log2(prob)
        assert row.unusual_score == pytest.approx(surprisal, abs=1e-5)
