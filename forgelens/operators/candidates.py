"""Generate candidate member pairs that may share enough groups, with no false negatives.

Groups are ordered globally by ascending size. A pair is searched for in the first group it shares,
and three lossless filters keep the candidates far below all pairs within a group:

* Two members with ``k`` groups in common share one before the ``k - 1`` largest groups of either
  (prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006). So a group that holds a third of all
  rows generates no pairs.
* A hot group is subpartitioned by the larger groups of its members, and only members in the same
  subpartition are paired.
* A 64-bit bitmap of each member's groups prunes most of the remaining pairs inside the join.

The ``memberships`` passed to these functions must include the ``size`` of each group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.operators.joins import lookup_join, hint_shuffle_join
from forgelens.operators.ranking import top_per_group
from forgelens.store.scratch import materialize, save

# A group with more members than this is treated as hot.
CROWDED = 200

# Skipping more of a member's largest groups than this has diminishing returns.
MAX_SKIPPED_GROUPS = 15

# A hot group is subpartitioned by up to two further groups. A member with more larger groups than
# ``MAX_LARGER_GROUPS`` would land in too many subpartitions, so it joins the whole group instead.
MAX_SPLITS = 2
MAX_LARGER_GROUPS = 8

# Hot groups ranked per member. In any further ones, the member is paired without top-n pruning.
_MAX_RANKED_HOT_GROUPS = 1000


def is_hot_group() -> Column:
    return F.col("size") > CROWDED


def place() -> Column:
    """Return a group's sort key in the global group order."""
    return F.struct("size", "group")


def build_member_profiles(
    memberships: DataFrame, min_shared: int, min_fraction: float = 0.0
) -> DataFrame:
    """Return one row per member with enough non-singleton groups; ``degree`` counts all its groups.

    A match must share ``needed`` groups: at least ``min_shared``, and at least ``min_fraction`` of
    the member's own. ``cutoff`` is the sort key of the largest group in the member's prefix.
    """
    if min_shared < 1:
        raise ValueError(f"min_shared must be at least 1, not {min_shared}")
    is_shared_group = F.col("size") > 1
    group_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.hash("group").bitwiseAND(63)
    )
    # The epsilon stops floating-point error from rounding a product such as 0.1 * 30 up past 3.
    min_overlap = F.greatest(
        F.lit(min_shared), F.ceil(F.count("*") * min_fraction - 1e-6)
    )
    member_stats = memberships.groupBy("member").agg(
        F.count("*").alias("degree"),
        F.count_if(is_shared_group).alias("shareable"),
        min_overlap.alias("needed"),
        F.bit_or(F.when(is_shared_group, group_bit)).alias("bits"),
    )
    max_rank = (
        MAX_SKIPPED_GROUPS if min_fraction else min(min_shared - 1, MAX_SKIPPED_GROUPS)
    ) + 1
    largest = _largest_groups(memberships.filter(is_shared_group), max_rank)
    return (
        member_stats.filter(F.col("shareable") >= F.col("needed"))
        .join(
            hint_shuffle_join(
                largest.select("member", "rank", place().alias("cutoff"))
            ),
            "member",
        )
        .filter(F.col("rank") == F.least("needed", F.lit(max_rank)))
        .drop("rank")
    )


def compute_hot_group_bounds(
    memberships: DataFrame, profiles: DataFrame, n: int, tie_order: list[str]
) -> DataFrame:
    """Bound each ``member``'s overlap with any match whose first shared ``group`` is hot.

    The pair shares at most that group and the member's larger ones; ``reach`` is their count.
    Members for which these groups and weights are identical are equally good matches there, so
    ``tie_order`` decides, and all but the first ``n + 1`` are ``outranked`` in any top ``n``.
    """
    largest_first = Window.partitionBy("member").orderBy("reach")
    hash_parts = [
        F.bit_xor(F.xxhash64(F.lit(seed), "group", "weight")) for seed in range(2)
    ]
    ranked = materialize(
        _largest_groups(memberships.filter(is_hot_group()), _MAX_RANKED_HOT_GROUPS)
        .withColumnRenamed("rank", "reach")
        .withColumn("kind", F.array(*(part.over(largest_first) for part in hash_parts)))
        .join(profiles.select("member", "degree"), "member")
    )
    top_members = top_per_group(ranked, ["kind"], tie_order, n + 1).select(
        "member", "group", "rank"
    )
    return ranked.join(top_members, ["member", "group"], "left").select(
        "member", "group", "reach", F.col("rank").isNull().alias("outranked")
    )


def generate_candidate_pairs(
    memberships: DataFrame,
    profiles: DataFrame,
    min_shared: int,
    sought: Column,
    seeks: Column,
) -> DataFrame:
    """Return distinct pairs as ``narrow`` (lower degree), ``wide`` and their summed ``degrees``.

    Two members are paired in a group only if ``seeks`` holds there for one (the query side) and
    ``sought`` for the other (the target side).
    """
    profile_columns = ("member", "degree", "shareable", "needed", "bits")
    prefixes = save(
        lookup_join(
            memberships.filter(F.col("size") > 1), hint_shuffle_join(profiles), "member"
        )
        .filter((place() <= F.col("cutoff")) & (sought | seeks))
        .select(
            "group",
            "size",
            *profile_columns,
            sought.alias("sought"),
            seeks.alias("seeks"),
        ),
        crowded=F.bool_or(is_hot_group()),
    )
    small_groups = prefixes.rows.filter(~is_hot_group())
    pairs = _join_candidates(
        small_groups.filter("seeks"), small_groups.filter("sought"), ["group"]
    )
    if prefixes.metrics["crowded"]:
        num_splits = min(min_shared - 1, MAX_SPLITS)
        pairs = pairs.union(
            _join_in_hot_groups(
                prefixes.rows.filter(is_hot_group()), memberships, num_splits
            )
        )
    return pairs.distinct()


def _largest_groups(memberships: DataFrame, n: int) -> DataFrame:
    return top_per_group(memberships, ["member"], [F.desc("size"), F.desc("group")], n)


def _join_candidates(
    queries: DataFrame, sought: DataFrame, key: list[str]
) -> DataFrame:
    def passes_bitmap_filter(side: str, other_side: str) -> Column:
        # Each bit set on only one side implies at least one group that is not shared.
        exclusive_bits = F.col(f"{side}.bits").bitwiseAND(
            F.bitwise_not(f"{other_side}.bits")
        )
        max_overlap = F.col(f"{side}.shareable") - F.bit_count(exclusive_bits)
        return max_overlap >= F.greatest("l.needed", "r.needed")

    is_canonical_pair = ~(F.col("l.sought") & F.col("r.seeks")) | (
        F.col("l.member") < F.col("r.member")
    )
    sort_keys = [F.struct(f"{side}.degree", f"{side}.member") for side in "lr"]
    return (
        queries.alias("l")
        .join(hint_shuffle_join(sought).alias("r"), key)
        .filter(
            passes_bitmap_filter("l", "r")
            & passes_bitmap_filter("r", "l")
            & is_canonical_pair
        )
        .select(
            F.least(*sort_keys)["member"].alias("narrow"),
            F.greatest(*sort_keys)["member"].alias("wide"),
            (F.col("l.degree") + F.col("r.degree")).alias("degrees"),
        )
    )


def _join_in_hot_groups(
    prefixes: DataFrame, memberships: DataFrame, num_splits: int
) -> DataFrame:
    """Join members on ``venue``, a bucket hashed from the group and ``num_splits`` larger ones.

    Each group also has two fallback buckets for members with too many groups to subpartition: one
    where they are targets of every query, and one where they query every target.
    """
    largest = (
        _largest_groups(memberships.filter(is_hot_group()), MAX_LARGER_GROUPS + 1)
        .groupBy("member")
        .agg(F.sort_array(F.collect_list(place()))["group"].alias("largest"))
    )
    enriched = materialize(lookup_join(prefixes, hint_shuffle_join(largest), "member"))
    position = F.array_position("largest", F.col("group")).cast("int")
    split_buckets = _hash_group_combinations(
        F.xxhash64("group"), _slice_after(F.col("largest"), position), num_splits
    )
    unsplit_target_bucket, split_target_bucket = (
        F.xxhash64("group", F.lit(tag)) for tag in ("unsplit", "split")
    )

    def explode_buckets(if_split: Column, if_unsplit: Column) -> Column:
        buckets = F.when(
            position > 0, F.array_append(split_buckets, if_split)
        ).otherwise(if_unsplit)
        return F.explode(buckets)

    fallback_buckets = F.array(unsplit_target_bucket, split_target_bucket)
    queries = enriched.filter("seeks").withColumn(
        "venue", explode_buckets(unsplit_target_bucket, fallback_buckets)
    )
    targets = enriched.filter("sought").withColumn(
        "venue", explode_buckets(split_target_bucket, F.array(unsplit_target_bucket))
    )
    return _join_candidates(*_salt_hot_buckets(queries, targets), ["venue", "block"])


def _slice_after(groups: Column, offset: Column) -> Column:
    return F.slice(groups, offset + 1, MAX_LARGER_GROUPS)


def _hash_group_combinations(start: Column, groups: Column, n: int) -> Column:
    """Return the hash of ``start`` with each combination of ``n`` groups."""
    if n == 0:
        return F.array(start)

    def hash_combinations_from(group: Column, index: Column) -> Column:
        return _hash_group_combinations(
            F.xxhash64(start, group), _slice_after(groups, index + 1), n - 1
        )

    return F.flatten(F.transform(groups, hash_combinations_from))


def _salt_hot_buckets(
    queries: DataFrame, sought: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the buckets that are still hot, so that no single task produces all their pairs."""
    hot_buckets = (
        queries.groupBy("venue")
        .agg(F.ceil(F.sqrt(F.count("*") / CROWDED)).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    num_salts = F.coalesce("blocks", F.lit(1))
    member_salt = F.pmod(F.xxhash64("member"), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        lookup_join(queries, hot_buckets, "venue", "left").withColumn(
            "block", member_salt
        ),
        lookup_join(sought, hot_buckets, "venue", "left").withColumn(
            "block", all_salts
        ),
    )
