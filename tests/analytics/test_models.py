"""Model tests on the largest sample dataset, where holdout metrics are meaningful."""

from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgelens.analytics.circles import developer_communities
from forgelens.models import segments
from forgelens.models.bots import score_bots
from forgelens.models.merges import predict_merge_probabilities
from forgelens.models.recommendations import recommend_popular_repos, recommend_repos
from forgelens.models.screening import label_reviewed_accounts, screen_candidates
from forgelens.models.segments import developer_segments
from forgelens.models.staged_activity import score_staged_activity
from forgelens.sources.datasets import read_table, read_tables
from forgelens.tables import (
    ACCOUNT_REVIEWS,
    COMMITS,
    CONTRIBUTIONS,
    EVENTS,
    SCREENING_TABLES,
)
from tests.support.builders import at, make_commit, make_event, make_merged_pr_event
from tests.support.frames import (
    assert_rows,
    collect_multiset,
    make_df,
    collect_dicts,
    collect_tuples,
)
from tests.support.graphs import group_pairs_by_key

CUTOFF = at(days=4)


@pytest.fixture(scope="module")
def events(spark, test_data):
    return read_table(spark, str(test_data / "sf0.1"), EVENTS)


def held_out_auc(df, label_col, score_col) -> float:
    holdout_rows = [row for row in collect_dicts(df) if row["held_out"]]
    positive, negative = (
        [r[score_col] for r in holdout_rows if r[label_col] == label]
        for label in (True, False)
    )
    return (np.sign(np.subtract.outer(positive, negative)).mean() + 1) / 2


def test_detects_bots_without_leaking_holdout_labels(events):
    result = score_bots(events)
    auc = held_out_auc(result.rows, "flagged", "bot_score")
    assert auc >= 0.85 and result.quality["held_out_auc"] == pytest.approx(auc)
    assert np.mean(collect_tuples(result.rows, "held_out")) == pytest.approx(
        0.25, abs=0.03
    )

    joined_df = events.join(
        result.rows.select("actor_login", "held_out"), "actor_login"
    )
    flipped_df = joined_df.withColumn(
        "is_bot", F.col("is_bot") != F.col("held_out")
    ).repartition(5)
    columns = ("actor_login", "bot_score")
    assert collect_multiset(
        score_bots(flipped_df.drop("held_out")).rows, *columns
    ) == collect_multiset(result.rows, *columns)


def test_single_class_labels_give_constant_bot_scores(events):
    scores_df = score_bots(events.withColumn("is_bot", F.lit(False))).rows.select(
        "bot_score"
    )
    assert_rows(scores_df.distinct(), [(0.5,)])


def test_merge_prediction_uses_only_features_from_opened_events(events):
    result = predict_merge_probabilities(events, CUTOFF)
    auc = held_out_auc(result.rows, "was_merged", "merge_probability")
    assert auc >= 0.65 and result.quality["held_out_auc"] == pytest.approx(auc)

    joined_df = events.join(result.rows, ["repo_id", "pr_number"])
    masked_columns = {
        "pr_merged": F.col("pr_merged") & ~F.col("held_out"),
        "raw_payload": F.when(
            F.col("pr_action") == "opened", F.col("raw_payload")
        ).otherwise("{}"),
    }
    masked_result = predict_merge_probabilities(
        joined_df.withColumns(masked_columns).select(events.columns), CUTOFF
    )
    assert collect_multiset(masked_result.rows.drop("was_merged")) == collect_multiset(
        result.rows.drop("was_merged")
    )


def test_recommendations_beat_popularity_baseline_without_temporal_leakage(
    spark, test_data
):
    edges = read_table(spark, str(test_data / "sf0.1"), CONTRIBUTIONS)
    train_df = edges.filter(F.col("first_contributed") < CUTOFF)
    pair_cols = ("actor_login", "repo_id")
    train_pairs = set(collect_tuples(train_df, *pair_cols))
    train_repos = group_pairs_by_key(train_pairs)
    holdout_repos = group_pairs_by_key(
        set(collect_tuples(edges, *pair_cols)) - train_pairs
    )
    contributor_counts = Counter(repo_id for _, repo_id in train_pairs)
    popular_repos = sorted(
        contributor_counts, key=lambda repo_id: (-contributor_counts[repo_id], repo_id)
    )

    def compute_hit_rate(recommend):
        return np.mean(
            [
                bool(holdout_repos[login] & set(recommend(login)))
                for login in holdout_repos.keys() & train_repos.keys()
            ]
        )

    result = recommend_repos(edges, CUTOFF)
    model_hit_rate = compute_hit_rate(
        group_pairs_by_key(collect_tuples(result.rows, *pair_cols)).get
    )
    baseline_hit_rate = compute_hit_rate(
        lambda login: [
            repo for repo in popular_repos if repo not in train_repos[login]
        ][:10]
    )
    assert model_hit_rate >= max(2 * baseline_hit_rate, 0.65)
    assert result.quality["hit_rate"] == pytest.approx(model_hit_rate)
    assert result.quality["popularity_hit_rate"] == pytest.approx(baseline_hit_rate)
    assert collect_multiset(recommend_repos(train_df, CUTOFF).rows) == collect_multiset(
        result.rows
    )


def test_contributor_to_all_top_repos_is_recommended_the_next_most_popular(spark):
    rows = [("busy", repo_id) for repo_id in range(30)] + [
        ("new", 50),
        ("new", 51),
        ("new", 52),
    ]
    result_df = recommend_popular_repos(
        make_df(spark, "actor_login string, repo_id bigint", rows), 2
    )
    expected = [("busy", 50), ("busy", 51), ("new", 0), ("new", 1)]
    assert_rows(result_df, expected, "actor_login", "repo_id")


def test_communities_match_repo_owners_without_using_repo_names(spark, test_data):
    edges = read_table(spark, str(test_data / "sf0.1"), CONTRIBUTIONS)
    most_common_owner = F.mode(
        F.lower(F.substring_index("repo_name", "/", 1)), deterministic=True
    )
    owners_df = edges.groupBy("actor_login").agg(most_common_owner.alias("owner"))
    assignments = collect_dicts(
        developer_communities(edges.drop("repo_name")).join(owners_df, "actor_login")
    )

    def count_matching_pairs(*columns):
        return sum(
            comb(group_size, 2)
            for group_size in collect_multiset(assignments, *columns).values()
        )

    true_positives = count_matching_pairs("community", "owner")
    assert (
        2
        * true_positives
        / (count_matching_pairs("community") + count_matching_pairs("owner"))
        >= 0.7
    )


def test_segments_are_independent_of_partition_count(events, configure, monkeypatch):
    partition_counts = []
    original_fit = segments.fit_centres

    def fit_spy(points, *args):
        partition_counts.append(
            points.select(F.spark_partition_id()).distinct().count()
        )
        return original_fit(points, *args)

    monkeypatch.setattr(segments, "fit_centres", fit_spy)
    first = developer_segments(events)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    second = developer_segments(events.repartition(7))
    assert partition_counts[0] < partition_counts[1] and first.quality == second.quality
    assert collect_multiset(first.rows) == collect_multiset(second.rows)
    segment_sizes = {
        (summary["segment"],): summary["developers"]
        for summary in first.quality["segments"]
    }
    assert segment_sizes == collect_multiset(first.rows, "segment")


def test_identical_profiles_form_one_segment(spark):
    rows = [
        make_event(actor_login=login)
        for login in ("ida", "joe", "kim")
        for _ in range(5)
    ]
    result_df = developer_segments(make_df(spark, EVENTS, rows)).rows
    assert_rows(result_df, [(0, 0.0)] * 3, "segment", "centre_distance")


def test_detects_each_staged_activity_signal(spark):
    def make_pushes(
        login, offset_minutes=lambda n: n * n, message=lambda n: "word" * n
    ):
        for n in range(1, 40):
            payload = {"commits": [{"message": text}] if (text := message(n)) else []}
            yield make_event(
                payload=payload,
                actor_login=login,
                created_at=at(minutes=offset_minutes(n)),
            )

    def make_self_merges(login, additions):
        payload = {"pull_request": {"additions": additions}}
        return [
            make_merged_pr_event(login, actor_login=login, pr_number=n, payload=payload)
            for n in range(40)
        ]

    rows = [
        *make_pushes("honest"),
        *make_self_merges("honest", 200),
        *make_self_merges("vain", 1),
        *make_pushes("echo"),
    ]
    rows += [
        *make_pushes("cron", offset_minutes=lambda n: 30 * n),
        *make_pushes("hollow", message=lambda n: None),
    ]
    rows += make_pushes("parrot", message=lambda n: f"update {n}")
    rows += make_pushes("burst", offset_minutes=lambda n: n / 3)
    for overrides in ({"pr_action": "opened", "pr_merged": None}, {}):
        rows += [
            make_merged_pr_event("hasty", actor_login="hasty", pr_number=n, **overrides)
            for n in range(100, 140)
        ]
    commits = [make_commit(pusher="echo", sha="same") for _ in range(40)] + [
        make_commit(pusher="honest")
    ]
    scored_df = score_staged_activity(
        make_df(spark, EVENTS, rows), make_df(spark, COMMITS, commits)
    )
    expected = [
        ("honest", None, False),
        ("vain", "trivial_self_merges", True),
        ("parrot", "repeated_messages", True),
        ("echo", "recycled_commits", True),
        ("hollow", "empty_pushes", True),
        ("cron", "clockwork_timing", True),
        ("burst", "push_bursts", True),
        ("hasty", "rushed_merges", True),
    ]
    assert_rows(
        scored_df.select("actor_login", "main_sign", F.col("score") > 0.4), expected
    )


def test_review_labels_use_majority_vote_and_tolerate_case_and_whitespace(spark):
    raw_verdicts = [
        ("ida", "staged"),
        ("IDA ", "Staged"),
        ("ida", "genuine"),
        ("Joe", "genuine"),
    ]
    raw_verdicts += [
        ("JOE", "staged"),
        ("kim", "staged"),
        ("kim", "genuine"),
        ("lee", "unsure"),
    ]
    raw_verdicts += [("lee", None), ("nobody", "staged")]
    reviews = [
        (n, login, at(), verdict) for n, (login, verdict) in enumerate(raw_verdicts)
    ]
    logins = [(login,) for login in ("ida", "joe", "Joe", "kim", "lee")]
    accounts_df = make_df(spark, "actor_login string", logins)
    result_df = label_reviewed_accounts(
        make_df(spark, ACCOUNT_REVIEWS, reviews), accounts_df
    )
    assert_rows(result_df, [("ida", True), ("Joe", False)])


def test_supervised_and_heuristic_scores_predict_holdout_verdicts(spark, test_data):
    events, commits, reviews = read_tables(
        spark, str(test_data / "sf0.1"), *SCREENING_TABLES
    )
    result = screen_candidates(events, commits, reviews)
    auc = held_out_auc(result.rows, "reviewed_as_staged", "staged_probability")
    assert auc >= 0.85 and result.quality["held_out_auc"] == pytest.approx(auc)
    heuristic_scores_df = score_staged_activity(events, commits).select(
        "actor_login", "score"
    )
    joined_df = result.rows.join(heuristic_scores_df, "actor_login")
    assert held_out_auc(joined_df, "reviewed_as_staged", "score") >= 0.8
