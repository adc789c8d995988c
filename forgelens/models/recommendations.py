"""Suggesting the repositories that a developer is likely to contribute to next.

The model learns each developer's team from all known contributions, by label propagation. A
repository scores by the share of that team which contributes to it. All other repositories follow
in order of popularity, so that everyone gets a full list. The lists are exact for these scores:
nothing is left out before ranking, and no two developers or repositories are ever paired.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.analytics.circles import developer_communities
from forgelens.functions.hours import as_utc
from forgelens.models.results import ModelResult, log_and_build_result
from forgelens.operators.joins import lookup_join, hint_shuffle_join
from forgelens.operators.ranking import rank_all, top_per_group
from forgelens.store.parallel import run_concurrently
from forgelens.store.scratch import materialize

_LOGIN_REPO_KEY = ["actor_login", "repo_id"]


def recommend_repos(
    contributions: DataFrame, future_from: datetime, places: int = 10
) -> ModelResult:
    """For each login, ``places`` repositories that it had not joined before ``future_from``.

    Later contributions are used only to measure the ``hit_rate``, and the ``popularity_hit_rate``
    that suggesting the most popular repositories would have.
    """
    is_known = F.min("first_contributed") < F.lit(as_utc(future_from))
    pairs = materialize(
        contributions.groupBy(*_LOGIN_REPO_KEY).agg(is_known.alias("known"))
    )
    known, future = (
        pairs.filter(side).select(_LOGIN_REPO_KEY) for side in ("known", "NOT known")
    )

    lists = run_concurrently(
        contributions.sparkSession,
        {
            "team": lambda: _recommend_from_team(known, places),
            "popular": lambda: materialize(recommend_popular_repos(known, places)),
        },
    )
    candidates = lists["team"].unionByName(lists["popular"])
    scores = candidates.groupBy(*_LOGIN_REPO_KEY).agg(F.max("score").alias("score"))
    best = top_per_group(
        scores, ["actor_login"], [F.desc("score"), "repo_id"], places, "place"
    )
    rows = materialize(
        best.select("actor_login", F.col("place").cast("int"), "repo_id", "score")
    )
    return log_and_build_result(
        "recommendations",
        rows,
        _compute_hit_rates(known, future, rows, lists["popular"]),
    )


def _recommend_from_team(known: DataFrame, places: int) -> DataFrame:
    """Scores above 0."""
    teams = materialize(developer_communities(known)).withColumnRenamed(
        "community", "circle"
    )
    best = _top_unjoined_repos(
        lookup_join(known, hint_shuffle_join(teams), "actor_login").drop("developers"),
        places,
    )
    share = (F.col("contributors") / F.col("developers")).alias("score")
    return best.join(hint_shuffle_join(teams), "actor_login").select(
        *_LOGIN_REPO_KEY, share
    )


def recommend_popular_repos(known: DataFrame, places: int) -> DataFrame:
    """For each login, the ``places`` repositories with most contributors that are not its own.

    Scores lie below 0.
    """
    best = _top_unjoined_repos(known.withColumn("circle", F.lit("")), places)
    return best.select(*_LOGIN_REPO_KEY, (-1 / F.col("contributors")).alias("score"))


def _top_unjoined_repos(known: DataFrame, places: int) -> DataFrame:
    """Each login's first ``places`` other repositories by ``contributors`` from its ``circle``.

    In the circle's chart, each of those stands at most ``places`` behind the top or behind one of
    the login's own. Looking only there keeps the work linear, even for a bot that has joined nearly
    everything.
    """
    repos = known.groupBy("circle", "repo_id").agg(F.count("*").alias("contributors"))
    charts = materialize(rank_all(repos, ["circle", F.desc("contributors"), "repo_id"]))
    # One circle may hold every login, so this row per circle is left free to be broadcast.
    tops = charts.groupBy("circle").agg((F.min("rank") - 1).alias("top"))
    logins = lookup_join(known.groupBy("actor_login", "circle").count(), tops, "circle")
    charted = lookup_join(known, hint_shuffle_join(charts), ["circle", "repo_id"])
    own = lookup_join(charted, hint_shuffle_join(logins.drop("circle")), "actor_login")
    in_the_way = own.filter(F.col("rank") <= F.col("top") + F.col("count") + places)
    taken = in_the_way.select("actor_login", "circle", "rank")
    starts = taken.union(logins.select("actor_login", "circle", "top"))
    behind = F.explode(F.sequence(F.col("rank") + 1, F.col("rank") + places))
    near = starts.withColumn("rank", behind).distinct()
    free = lookup_join(near, hint_shuffle_join(taken), taken.columns, "left_anti")
    first_free = top_per_group(free, ["actor_login"], ["rank"], places, "place")
    return lookup_join(
        first_free, hint_shuffle_join(charts), ["circle", "rank"]
    ).select(*_LOGIN_REPO_KEY, "contributors")


def _compute_hit_rates(
    known: DataFrame, future: DataFrame, suggested: DataFrame, popular: DataFrame
) -> dict[str, float | None]:
    """Among known logins that joined further repositories, the share whose list had one."""
    known_logins = known.select("actor_login").distinct()
    outcomes = lookup_join(
        future, hint_shuffle_join(known_logins), "actor_login", "left_semi"
    )
    lists = {"hit_rate": suggested, "popularity_hit_rate": popular}
    for name, rows in lists.items():
        outcomes = outcomes.join(
            hint_shuffle_join(rows.select(*_LOGIN_REPO_KEY, F.lit(1).alias(name))),
            _LOGIN_REPO_KEY,
            "left",
        )
    logins = (
        outcomes.fillna(0)
        .groupBy("actor_login")
        .agg(*(F.max(n).alias(n) for n in lists))
    )
    rates = logins.agg(
        F.count("*").alias("logins_judged"), *(F.avg(n).alias(n) for n in lists)
    )
    return rates.first().asDict()
