"""Set similarity self-join: find members that share groups without a full per-group cross join.

The input is a table of memberships: ``member``, ``group`` and a positive ``weight``, one row per
member and group. Members may be logins and groups repositories, or the reverse. Results are exact.

Candidate pairs are generated by :mod:`forgelens.operators.candidates` and then verified against
the full memberships.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.operators.candidates import (
    generate_candidate_pairs,
    compute_hot_group_bounds,
    is_hot_group,
    build_member_profiles,
    place,
)
from forgelens.operators.joins import lookup_join, hint_shuffle_join
from forgelens.operators.ranking import top_per_group
from forgelens.store.scratch import MaterializedResult, materialize, save

# Number of highest-degree members that find_top_pairs compares first to get a pruning threshold.
LEADERS = 256


def find_overlapping_pairs(
    memberships: DataFrame, min_shared: int, involving: DataFrame | None = None
) -> DataFrame:
    """Return all pairs that share at least ``min_shared`` groups, with ``member_a < member_b``.

    Over the ``shared`` groups, ``weight_a`` and ``weight_b`` sum each side's weights and
    ``weight_product`` sums their products. ``jaccard`` is the Jaccard similarity of the group sets.
    If ``involving``, a table of members, is given, only pairs that include one are returned.
    """
    sized = _add_group_sizes(memberships).rows
    profiles = build_member_profiles(sized, min_shared)
    if involving is not None:
        target_members = (
            involving.select("member").distinct().withColumn("sought", F.lit(True))
        )
        profiles = profiles.join(
            hint_shuffle_join(target_members), "member", "left"
        ).fillna(False, ["sought"])
    is_target = F.lit(True) if involving is None else F.col("sought")
    return _compute_pair_overlaps(sized, profiles, min_shared, is_target)


def find_similar_pairs(
    memberships: DataFrame, min_jaccard: float, min_groups: int = 1
) -> DataFrame:
    """Return pairs with ``jaccard >= min_jaccard`` among members in at least ``min_groups`` groups.

    The lower-degree member of such a pair must share an even larger fraction of its groups, so it
    can be indexed on a shorter prefix of them (Xiao, Wang, Lin and Yu, WWW 2008).
    """
    sized = _add_group_sizes(memberships).rows
    min_overlap_ratio = 2 * min_jaccard / (1 + min_jaccard)
    min_shared = max(math.ceil(min_overlap_ratio * min_groups - 1e-6), 1)
    index_profiles = build_member_profiles(sized, min_shared, min_overlap_ratio)
    profiles = (
        build_member_profiles(sized, min_shared, min_jaccard)
        .filter(F.col("degree") >= min_groups)
        .join(
            index_profiles.select("member", F.col("cutoff").alias("sought_up_to")),
            "member",
            "left",
        )
    )
    in_index_prefix = (place() <= F.col("sought_up_to")).eqNullSafe(True)
    return _compute_pair_overlaps(sized, profiles, min_shared, in_index_prefix).filter(
        F.col("jaccard") >= min_jaccard
    )


def find_top_partners(
    memberships: DataFrame, min_shared: int, n: int, metric: str
) -> DataFrame:
    """Return each member's top ``n`` partners by ``metric``, ``"shared"`` or ``"jaccard"``.

    Ties are broken by ``partner`` in ascending order.
    """
    return _rank_partners(
        _find_top_pair_candidates(memberships, min_shared, n, metric), n, metric
    )


def _rank_partners(pairs: DataFrame, n: int, metric: str) -> DataFrame:
    directions = F.array(
        F.struct(F.col("member_a").alias("member"), F.col("member_b").alias("partner")),
        F.struct(F.col("member_b").alias("member"), F.col("member_a").alias("partner")),
    )
    partners = pairs.select(F.inline(directions), "shared", "jaccard")
    return top_per_group(partners, ["member"], [F.desc(metric), "partner"], n)


def find_top_pairs(
    memberships: DataFrame,
    min_shared: int,
    limit: int,
    then_by: Column | str = "weight_product",
) -> DataFrame:
    """Return the top ``limit`` pairs, ordered by ``shared``, then ``then_by``, then the members.

    A member cannot share more groups than its degree. The top pairs among the highest-degree
    members therefore give a threshold, and members whose degree is below it can be pruned.
    """
    order_by = [F.desc("shared"), F.desc(then_by), "member_a", "member_b"]

    def find_top_pairs_among(members: DataFrame, threshold: int) -> DataFrame:
        filtered_memberships = lookup_join(
            memberships, members.select("member"), "member", "left_semi"
        )
        return (
            _find_top_pair_candidates(filtered_memberships, threshold, limit, "shared")
            .orderBy(*order_by)
            .limit(limit)
        )

    degree = F.col("degree")
    member_degrees = memberships.groupBy("member").agg(F.count("*").alias("degree"))
    top_members = save(
        member_degrees.filter(degree >= min_shared)
        .orderBy(degree.desc(), "member")
        .limit(LEADERS),
        fewest_groups=F.min("degree"),
    )
    initial_pairs = find_top_pairs_among(top_members.rows, min_shared)
    if top_members.count < LEADERS:
        return initial_pairs
    saved_pairs = save(initial_pairs, weakest=F.min("shared"))
    threshold = (
        saved_pairs.metrics["weakest"] if 0 < limit == saved_pairs.count else min_shared
    )
    if threshold > top_members.metrics["fewest_groups"]:
        return saved_pairs.rows.orderBy(*order_by)
    return find_top_pairs_among(member_degrees.filter(degree >= threshold), threshold)


def _find_top_pair_candidates(
    memberships: DataFrame, min_shared: int, n: int, metric: str
) -> DataFrame:
    """Return a superset of every member's top ``n`` pairs, and hence of the global top ``n``.

    Small groups are searched first, and the score of a member's n-th best partner there becomes its
    threshold. The member probes a hot group only if a partner first matched there could reach that
    threshold, and is compared only with the few members that are not outranked by others with the
    same larger groups.
    """
    sized = _add_group_sizes(memberships)
    profiles = build_member_profiles(sized.rows, min_shared)
    is_small_group = ~is_hot_group()
    if not sized.metrics["has_crowds"]:
        return _compute_pair_overlaps(sized.rows, profiles, min_shared, is_small_group)
    profiles = materialize(profiles)
    small_group_pairs = materialize(
        _compute_pair_overlaps(
            sized.rows,
            profiles,
            min_shared,
            sought=is_small_group,
            seeks=is_small_group,
        )
    )
    nth_partners = _rank_partners(small_group_pairs, n, metric).filter(
        F.col("rank") == n
    )
    profiles_with_thresholds = profiles.join(
        nth_partners.select("member", F.col(metric).alias("bar")), "member", "left"
    )

    tie_breakers = ["degree", "member"] if metric == "jaccard" else ["member"]
    hot_group_bounds = compute_hot_group_bounds(sized.rows, profiles, n, tie_breakers)
    upper_bound = (
        F.col("reach") / F.col("degree") if metric == "jaccard" else F.col("reach")
    )
    hot_group_candidates = generate_candidate_pairs(
        sized.rows.filter(is_hot_group()).join(
            hot_group_bounds, ["member", "group"], "left"
        ),
        profiles_with_thresholds,
        min_shared,
        sought=~F.col("outranked").eqNullSafe(True),
        seeks=~(upper_bound < F.col("bar")).eqNullSafe(True),
    )
    hot_group_pairs = _counted(hot_group_candidates, sized.rows).filter(
        F.col("shared") >= min_shared
    )
    return small_group_pairs.unionByName(hot_group_pairs).distinct()


def _add_group_sizes(memberships: DataFrame) -> MaterializedResult:
    """Add the ``size`` of its group to each membership and materialize the result."""
    # Reading the weight on both sides of the join lets them share one computation of the input.
    group_sizes = memberships.groupBy("group").agg(
        F.count_if(F.col("weight") > 0).alias("size")
    )
    return save(
        lookup_join(memberships, hint_shuffle_join(group_sizes), "group"),
        has_crowds=F.bool_or(is_hot_group()),
    )


def _compute_pair_overlaps(
    sized: DataFrame,
    profiles: DataFrame,
    min_shared: int,
    sought: Column,
    seeks: Column | bool = True,
) -> DataFrame:
    overlaps = _counted(
        generate_candidate_pairs(sized, profiles, min_shared, sought, F.lit(seeks)),
        sized,
    )
    return overlaps.filter(F.col("shared") >= min_shared)


def _counted(candidates: DataFrame, sized: DataFrame) -> DataFrame:
    """Compute the exact overlap metrics of each candidate pair.

    The groups of the lower-degree member (``narrow``) are looked up among those of the other
    (``wide``), so a high-degree member such as a bot does not increase the cost per pair.
    """

    def select_memberships(side: str) -> DataFrame:
        shared_memberships = sized.filter(F.col("size") > 1)
        return shared_memberships.select(
            F.col("member").alias(side),
            "group",
            F.col("weight").alias(f"{side}_weight"),
        )

    narrow_groups = lookup_join(
        candidates, hint_shuffle_join(select_memberships("narrow")), "narrow"
    )
    shared_groups = lookup_join(
        narrow_groups, hint_shuffle_join(select_memberships("wide")), ["wide", "group"]
    )
    is_narrow_first = F.col("narrow") < F.col("wide")
    shared_count = F.count("*")
    narrow_weight = F.sum("narrow_weight")
    wide_weight = F.sum("wide_weight")
    return (
        shared_groups.groupBy("narrow", "wide", "degrees")
        .agg(
            F.least("narrow", "wide").alias("member_a"),
            F.greatest("narrow", "wide").alias("member_b"),
            shared_count.alias("shared"),
            (shared_count / (F.col("degrees") - shared_count)).alias("jaccard"),
            F.when(is_narrow_first, narrow_weight)
            .otherwise(wide_weight)
            .alias("weight_a"),
            F.when(is_narrow_first, wide_weight)
            .otherwise(narrow_weight)
            .alias("weight_b"),
            F.sum(F.col("narrow_weight") * F.col("wide_weight")).alias(
                "weight_product"
            ),
        )
        .drop("narrow", "wide", "degrees")
    )
