"""Programming language usage per author, based on merged pull requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.analytics.pull_requests import filter_merge_events
from forgelens.operators.ranking import top_per_group


def get_credited_merges(events: DataFrame) -> DataFrame:
    """Return the merge events that count towards a language, with the author as ``actor``.

    ``is_bot`` refers to the account that merged: a bot's pull request merged by a human is
    included, while a human's pull request merged by a bot is not.
    """
    return (
        filter_merge_events(events)
        .withColumns(
            {"actor": F.col("pr_author_login"), "language": F.col("pr_language")}
        )
        .filter(
            ~F.col("is_bot")
            & F.col("actor").isNotNull()
            & F.col("language").isNotNull()
        )
    )


def language_counts(events: DataFrame, *more_aggregates: Column) -> DataFrame:
    """Compute ``merge_count`` per author and language. Also supports streaming DataFrames."""
    grouped = get_credited_merges(events).groupBy("actor", "language")
    return grouped.agg(F.count("*").alias("merge_count"), *more_aggregates)


def filter_by_min_merges(counts: DataFrame, min_merges: int) -> DataFrame:
    """Keep authors whose ``total_merges`` across all languages is at least ``min_merges``."""
    total_merges = F.sum("merge_count").over(Window.partitionBy("actor"))
    return counts.withColumn("total_merges", total_merges).filter(
        F.col("total_merges") >= min_merges
    )


def rank_languages(
    counts: DataFrame, min_merges: int = 10, top_n: int = 3
) -> DataFrame:
    """Rank the ``top_n`` languages of each author with at least ``min_merges`` merges."""
    eligible_counts = filter_by_min_merges(counts, min_merges).drop("total_merges")
    order_by = [F.desc("merge_count"), "language"]
    return top_per_group(eligible_counts, ["actor"], order_by, top_n, "language_rank")


def top_languages(events: DataFrame, min_merges: int = 10, top_n: int = 3) -> DataFrame:
    """Return the top languages of authors who meet ``min_merges``, sorted by author and rank."""
    ranked = rank_languages(language_counts(events), min_merges, top_n)
    return ranked.orderBy("actor", "language_rank").drop("language_rank")


def find_language_experts(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` authors per language by merge count.

    ``focus`` is the language's share of the author's total merges.
    """
    counts = language_counts(events, F.count_distinct("repo_id").alias("repos"))
    order_by = [F.desc("merge_count"), F.desc("repos"), "actor"]
    experts = top_per_group(
        filter_by_min_merges(counts, 1), ["language"], order_by, top_n
    )
    return experts.select(
        "language",
        "actor",
        F.col("rank").alias("expert_rank"),
        "merge_count",
        "repos",
        (F.col("merge_count") / F.col("total_merges")).alias("focus"),
    )
