"""Plans that train and apply a model in a single run. Evaluation metrics are logged."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from forgelens.models import (
    bots,
    merges,
    recommendations,
    screening,
    segments,
    staged_activity,
)
from forgelens.sources.datasets import read_table, read_tables
from forgelens.tables import COMMITS, CONTRIBUTIONS, EVENTS, SCREENING_TABLES

# By default, the last two days of the default window are held out as the test set.
DEFAULT_HELD_OUT_FROM = datetime(2024, 1, 19, tzinfo=UTC)


def bot_behaviour_model(
    spark: SparkSession, location: str, min_events: int = 5
) -> DataFrame:
    """Score each account by how closely its behaviour resembles that of known bots."""
    return bots.score_bots(read_table(spark, location, EVENTS), min_events).rows


def merge_outcome_model(
    spark: SparkSession, location: str, held_out_from: datetime = DEFAULT_HELD_OUT_FROM
) -> DataFrame:
    """Predict each pull request's merge probability using only features known when it opened."""
    return merges.predict_merge_probabilities(
        read_table(spark, location, EVENTS), held_out_from
    ).rows


def repo_recommendations(
    spark: SparkSession, location: str, held_out_from: datetime = DEFAULT_HELD_OUT_FROM
) -> DataFrame:
    """Recommend ten repositories that each developer is likely to contribute to next."""
    contributions = read_table(spark, location, CONTRIBUTIONS)
    return recommendations.recommend_repos(contributions, held_out_from).rows


def developer_segments(
    spark: SparkSession, location: str, max_segments: int = 6
) -> DataFrame:
    """Segment developers by activity profile, such as mostly pushing or mostly reviewing."""
    return segments.developer_segments(
        read_table(spark, location, EVENTS), max_segments
    ).rows


def performative_activity_score(spark: SparkSession, location: str) -> DataFrame:
    """Score each account for staged (inauthentic) activity and report the reasons."""
    return staged_activity.score_staged_activity(
        *read_tables(spark, location, EVENTS, COMMITS)
    )


def candidate_screening(spark: SparkSession, location: str) -> DataFrame:
    """Predict how likely each screened account is to be staged, using manual reviews as labels."""
    return screening.screen_candidates(
        *read_tables(spark, location, *SCREENING_TABLES)
    ).rows
