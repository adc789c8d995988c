import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from forgelens.operators import candidates, overlap
from tests.support.frames import assert_rows, make_df, collect_tuples

MEMBERSHIP_SCHEMA = "member int, group int, weight int"


@pytest.fixture(scope="module")
def weights() -> dict[int, dict[int, int]]:
    """Return weights by member and group for random, near-duplicate and two high-degree members."""
    rng = random.Random(1)
    popularity = [1 / (group + 1) for group in range(120)]
    member_groups = [
        rng.choices(range(120), popularity, k=rng.randint(1, 9)) for _ in range(120)
    ]
    member_groups += [
        [0, 1, 2, *rng.sample(range(100, 160), rng.randint(0, 2))] for _ in range(60)
    ]
    member_groups += [range(110), range(10, 120)]
    rng.shuffle(member_groups)
    return {
        member: {group: rng.choice([1, 1, 1, 2]) for group in groups}
        for member, groups in enumerate(member_groups)
    }


@pytest.fixture
def memberships(spark, weights, monkeypatch):
    # Lower the thresholds to cover every code path: small groups, split large groups
    # and unsplit members.
    monkeypatch.setattr(candidates, "CROWDED", 8)
    monkeypatch.setattr(candidates, "MAX_LARGER_GROUPS", 3)
    rows = [
        (member, *entry)
        for member, groups in weights.items()
        for entry in groups.items()
    ]
    return make_df(spark, MEMBERSHIP_SCHEMA, rows)


@pytest.fixture(scope="module")
def all_pairs(weights) -> list[tuple]:
    pairs = []
    for (a, weights_a), (b, weights_b) in combinations(weights.items(), 2):
        if shared := [
            (weights_a[g], weights_b[g], weights_a[g] * weights_b[g])
            for g in weights_a.keys() & weights_b.keys()
        ]:
            jaccard = len(shared) / len(weights_a.keys() | weights_b.keys())
            pairs.append((a, b, len(shared), jaccard, *map(sum, zip(*shared))))
    return pairs


@pytest.mark.parametrize("min_shared", [1, 3, 40])
def test_overlapping_pairs(memberships, all_pairs, min_shared):
    expected = [pair for pair in all_pairs if pair[2] >= min_shared]
    assert_rows(overlap.find_overlapping_pairs(memberships, min_shared), expected)


def test_overlapping_pairs_involving_member_subset(memberships, all_pairs):
    pairs_df = overlap.find_overlapping_pairs(
        memberships, 2, memberships.filter("member % 7 = 0")
    )
    assert_rows(
        pairs_df, [p for p in all_pairs if p[2] >= 2 and 0 in (p[0] % 7, p[1] % 7)]
    )


@pytest.mark.parametrize("min_jaccard", [0.1, 0.5, 1.0])
def test_similar_pairs(memberships, weights, all_pairs, min_jaccard):
    eligible_members = {
        member for member, groups in weights.items() if len(groups) >= 3
    }
    expected = [
        p for p in all_pairs if p[3] >= min_jaccard and set(p[:2]) <= eligible_members
    ]
    assert_rows(
        overlap.find_similar_pairs(memberships, min_jaccard, min_groups=3), expected
    )


@pytest.mark.parametrize("by", ["shared", "jaccard"])
def test_top_partners(memberships, weights, all_pairs, by):
    expected = []
    for member in weights:
        partners = [
            (a + b - member, *metrics[:2])
            for a, b, *metrics in all_pairs
            if member in (a, b)
        ]
        partners.sort(key=lambda row: (-row[1 if by == "shared" else 2], row[0]))
        top_partners = [row for row in partners if row[1] >= 2][:3]
        expected += [(member, *row, rank) for rank, row in enumerate(top_partners, 1)]
    assert_rows(overlap.find_top_partners(memberships, 2, 3, by), expected)


@pytest.mark.parametrize("leaders, limit", [(500, 10), (5, 1), (6, 10), (2, 400)])
def test_top_pairs_are_independent_of_seed_member_count(
    memberships, all_pairs, monkeypatch, leaders, limit
):
    monkeypatch.setattr(overlap, "LEADERS", leaders)
    ranked = sorted(
        (p for p in all_pairs if p[2] >= 3), key=lambda p: (-p[2], -p[6], p[0], p[1])
    )
    top_pairs_df = overlap.find_top_pairs(memberships, 3, limit)
    columns = ("member_a", "member_b", "shared", "weight_product")
    assert collect_tuples(top_pairs_df, *columns) == [
        (*pair[:3], pair[6]) for pair in ranked[:limit]
    ]


def make_large_membership_df(spark, *group_exprs):
    """Build memberships for 100,000 members, too many to enumerate all five billion pairs."""
    return spark.range(100_000).select(
        F.col("id").alias("member"),
        F.explode(F.array(*map(F.expr, group_exprs))).alias("group"),
        F.lit(1).alias("weight"),
    )


def test_groups_shared_by_all_members_yield_no_pairs_below_min_shared(spark):
    pairs_df = overlap.find_overlapping_pairs(
        make_large_membership_df(spark, "-1", "-2", "id div 2"), min_shared=3
    )
    assert_rows(
        pairs_df.groupBy(F.col("member_b") - F.col("member_a")).count(), [(1, 50_000)]
    )


def test_top_partners_in_large_groups_where_every_pair_qualifies(spark):
    partners_df = overlap.find_top_partners(
        make_large_membership_df(spark, "-1", "-2", "-3", "id div 2"), 3, 2, "shared"
    )
    sample_df = partners_df.filter("member IN (0, 99999)").select(
        "member", "partner", "shared", "rank"
    )
    assert_rows(
        sample_df, [(0, 1, 4, 1), (0, 2, 3, 2), (99999, 99998, 4, 1), (99999, 0, 3, 2)]
    )


@pytest.mark.parametrize("by", ["shared", "jaccard"])
def test_candidate_count_grows_subquadratically(spark, monkeypatch, by):
    """Each member belongs to three groups shared by all members and four random large groups."""
    monkeypatch.setattr(candidates, "CROWDED", 20)
    candidate_counts = []
    original_fn = overlap._counted
    monkeypatch.setattr(
        overlap,
        "_counted",
        lambda pairs_df, df: candidate_counts.append(pairs_df.count())
        or original_fn(pairs_df, df),
    )

    def count_candidates(num_members: int) -> int:
        rng = random.Random(num_members)
        group_pool = range(3, 3 + 4 * num_members // 30)
        member_groups = [
            {0, 1, 2, *rng.sample(group_pool, 4)} for _ in range(num_members)
        ]
        rows = [
            (member, group, 1)
            for member, groups in enumerate(member_groups)
            for group in groups
        ]
        partners_df = overlap.find_top_partners(
            make_df(spark, MEMBERSHIP_SCHEMA, rows), 3, 5, by
        )
        expected = []
        for member, groups in enumerate(member_groups):
            ranked = sorted(
                range(num_members),
                key=lambda other: -len(groups & member_groups[other]),
            )
            expected += [
                (member, partner) for partner in ranked[:6] if partner != member
            ][:5]
        assert_rows(partners_df, expected, "member", "partner")
        return candidate_counts.pop() + candidate_counts.pop()

    assert count_candidates(1000) < 3 * count_candidates(500)


def test_skips_large_groups_when_small_groups_yield_top_partners(spark, monkeypatch):
    candidate_counts = []
    original_fn = overlap._counted
    monkeypatch.setattr(
        overlap,
        "_counted",
        lambda pairs_df, df: candidate_counts.append(pairs_df.count())
        or original_fn(pairs_df, df),
    )
    large_group_exprs = (f"-100 * {n} - hash(id div 2, {n}) % 9" for n in range(1, 5))
    memberships_df = make_large_membership_df(spark, "id div 2", *large_group_exprs)
    partners_df = overlap.find_top_partners(
        memberships_df.filter("member < 10000"), 2, 1, "shared"
    )
    assert_rows(partners_df.groupBy("shared").count(), [(5, 10_000)])
    assert candidate_counts == [5000, 0]


def test_groups_shared_by_all_members_yield_no_pairs_below_min_jaccard(spark):
    pairs_df = overlap.find_similar_pairs(
        make_large_membership_df(spark, "-1", "-2", "id div 2", "-3 - id"),
        min_jaccard=0.5,
    )
    assert_rows(pairs_df.groupBy("jaccard").count(), [(0.6, 50_000)])


def test_members_of_multiple_large_groups_pair_only_when_all_groups_match(spark):
    memberships_df = make_large_membership_df(
        spark, "id % 5", "100 + id div 5 % 100", "1000 + id div 500 % 100"
    )
    pairs_df = overlap.find_overlapping_pairs(memberships_df, min_shared=3)
    assert_rows(
        pairs_df.groupBy(F.col("member_b") - F.col("member_a")).count(),
        [(50_000, 50_000)],
    )
