"""Pairwise collaboration metrics. Two logins collaborate if they contribute to the same repository."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.logins import BOT_PATTERNS, looks_like_bot
from forgelens.operators import overlap
from forgelens.vocabulary import PULL_REQUEST, PUSH

# Minimum number of shared repositories for two logins to count as frequent collaborators.
MIN_SHARED_REPOS = 3

_PAIR_COLUMNS = {
    "member_a": "actor_a",
    "member_b": "actor_b",
    "shared": "shared_repos",
    "weight_product": "combined_contributions",
}


def build_repo_memberships(contributions: DataFrame) -> DataFrame:
    """Build login-to-repository memberships, weighted by the number of contribution types."""
    member = F.col("actor_login").alias("member")
    group = F.col("repo_id").alias("group")
    return contributions.groupBy(member, group).agg(F.count("*").alias("weight"))


def _rename_pair_columns(pairs: DataFrame) -> DataFrame:
    return pairs.select(*_PAIR_COLUMNS).withColumnsRenamed(_PAIR_COLUMNS)


def find_frequent_pairs(
    contributions: DataFrame,
    min_shared: int = MIN_SHARED_REPOS,
    involving: DataFrame | None = None,
) -> DataFrame:
    """Find frequent collaborator pairs, optionally only those with a login in ``involving``.

    ``combined_contributions`` is the product of the two logins' contribution type counts, summed
    over their shared repositories. It does not measure contribution volume.
    """
    members = (
        None
        if involving is None
        else involving.select(F.col("actor_login").alias("member"))
    )
    memberships = build_repo_memberships(contributions)
    return _rename_pair_columns(
        overlap.find_overlapping_pairs(memberships, min_shared, members)
    )


def get_top_pairs(
    contributions: DataFrame, min_shared: int = MIN_SHARED_REPOS, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` rows of ``find_frequent_pairs`` by shared repository count."""
    memberships = build_repo_memberships(contributions)
    return _rename_pair_columns(overlap.find_top_pairs(memberships, min_shared, limit))


def find_closest_collaborators(
    contributions: DataFrame, min_shared: int = MIN_SHARED_REPOS, top_n: int = 5
) -> DataFrame:
    """Return each login's top ``top_n`` partners by shared repository count."""
    partners = overlap.find_top_partners(
        build_repo_memberships(contributions), min_shared, top_n, "shared"
    )
    return partners.select(
        F.col("member").alias("actor_login"),
        "partner",
        F.col("rank").alias("partner_rank"),
        F.col("shared").alias("shared_repos"),
        "jaccard",
    )


def compute_pair_volumes(
    events: DataFrame,
    min_shared: int = MIN_SHARED_REPOS,
    bot_patterns: Sequence[str] = BOT_PATTERNS,
) -> DataFrame:
    """Compute contribution volumes in shared repositories for non-bot frequent collaborators.

    A login's volume is its push count plus the number of pull requests it authored.
    """
    is_push = F.col("event_type") == PUSH
    login = F.when(is_push, F.col("actor_login")).otherwise(F.col("pr_author_login"))
    volume = F.count_if(is_push) + F.count_distinct(
        F.when(~is_push, F.col("pr_number"))
    )
    volumes = (
        events.filter(F.col("event_type").isin(PUSH, PULL_REQUEST))
        .filter((login != "") & ~looks_like_bot(login, bot_patterns))
        .groupBy(login.alias("member"), F.col("repo_id").alias("group"))
        .agg(volume.alias("weight"))
        .filter(F.col("weight") > 0)
    )
    return overlap.find_overlapping_pairs(volumes, min_shared).select(
        F.col("member_a").alias("actor_a"),
        F.col("member_b").alias("actor_b"),
        F.col("shared").alias("shared_repos"),
        F.col("weight_a").alias("volume_a"),
        F.col("weight_b").alias("volume_b"),
        (F.col("weight_a") + F.col("weight_b")).alias("combined_volume"),
    )


def find_similar_developers(
    contributions: DataFrame, min_jaccard: float = 0.5, min_repos: int = 3
) -> DataFrame:
    """Find login pairs by Jaccard similarity of their repository sets, with no false negatives."""
    pairs = overlap.find_similar_pairs(
        build_repo_memberships(contributions), min_jaccard, min_repos
    )
    return pairs.withColumnsRenamed(_PAIR_COLUMNS).select(
        "actor_a", "actor_b", "jaccard"
    )


def find_similar_repos(
    contributions: DataFrame,
    min_shared: int = 2,
    top_n: int = 5,
    bot_patterns: Sequence[str] = BOT_PATTERNS,
) -> DataFrame:
    """Return each repository's top ``top_n`` matches by Jaccard similarity of contributor sets.

    Bots are excluded because a shared bot does not indicate shared developers.
    """
    human_memberships = contributions.filter(
        ~looks_like_bot("actor_login", bot_patterns)
    ).select(
        F.col("repo_id").alias("member"),
        F.col("actor_login").alias("group"),
        F.lit(1).alias("weight"),
    )
    return overlap.find_top_partners(
        human_memberships.distinct(), min_shared, top_n, "jaccard"
    ).select(
        F.col("member").alias("repo_id"),
        F.col("partner").alias("similar_repo_id"),
        F.col("rank").alias("similarity_rank"),
        F.col("shared").alias("shared_people"),
        "jaccard",
    )
