"""Community detection by label propagation between members and groups (Raghavan et al., 2007)."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.numbers import floor_div
from forgelens.operators.joins import lookup_join, hint_shuffle_join
from forgelens.operators.ranking import first_per_key
from forgelens.store.scratch import save

log = logging.getLogger(__name__)

# Votes are scaled to integers, so that their sums do not depend on the order of addition.
_VOTE_SCALE = 10**9


def detect_communities(
    memberships: DataFrame, degree_threshold: int, size_threshold: int
) -> DataFrame:
    """Return each ``member`` with its community ``label``.

    In each iteration, groups adopt the label with the most votes from their members, then members
    do the same from their groups. Members of more than ``degree_threshold`` groups, and groups with
    more than ``size_threshold`` members, are down-weighted so that hubs do not merge communities.

    Iteration stops when a label assignment repeats, which nearly always means convergence. If some
    labels oscillate instead, a warning is logged and the first repeated state is returned.
    """
    member_weights = memberships.groupBy("member").agg(
        _vote(degree_threshold).alias("member_vote")
    )
    group_weights = memberships.groupBy("group").agg(
        _vote(size_threshold).alias("group_vote")
    )
    checksum = F.bit_xor(F.xxhash64("member", "label"))
    votes = lookup_join(
        lookup_join(memberships, hint_shuffle_join(member_weights), "member"),
        hint_shuffle_join(group_weights),
        "group",
    )
    with save(votes) as saved_votes:
        state = save(
            member_weights.select("member", F.col("member").alias("label")),
            checksum=checksum,
        )
        seen_checksums = []
        while state.metrics not in seen_checksums:
            seen_checksums.append(state.metrics)
            with state as previous:
                group_labels = _elect(
                    saved_votes.rows, previous.rows, voter="member", taker="group"
                )
                member_labels = _elect(
                    saved_votes.rows, group_labels, voter="group", taker="member"
                )
                state = save(member_labels, checksum=checksum)
    if (period := len(seen_checksums) - seen_checksums.index(state.metrics)) > 1:
        log.warning("some labels do not settle, but repeat every %d passes", period)
    return state.rows


def _vote(threshold: int) -> Column:
    return floor_div(
        F.lit(_VOTE_SCALE * threshold), F.greatest(F.count("*"), F.lit(threshold))
    )


def _elect(ballots: DataFrame, labels: DataFrame, voter: str, taker: str) -> DataFrame:
    vote_totals = (
        lookup_join(ballots, hint_shuffle_join(labels), voter)
        .groupBy(taker, "label")
        .agg(F.sum(f"{voter}_vote").alias("votes"))
    )
    order = [F.desc("votes"), F.xxhash64("label"), "label"]
    return first_per_key(vote_totals, [taker], order).select(taker, "label")
