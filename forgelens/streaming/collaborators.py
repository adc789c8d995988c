"""Streaming job that maintains frequent collaborator pairs from contribution edges."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.analytics.collaborators import MIN_SHARED_REPOS, find_frequent_pairs
from forgelens.functions.numbers import zero_if_null
from forgelens.ingest.sinks import StagedBatch, insert_new
from forgelens.operators.joins import (
    lookup_join,
    prefilter_by_batch_keys,
    hint_shuffle_join,
)
from forgelens.operators.ranking import top_per_group
from forgelens.store.parquet import WriteResult
from forgelens.store.scratch import materialize, save
from forgelens.store.versions import Change
from forgelens.streaming.jobs import StreamJob
from forgelens.tables import CONTRIBUTIONS, Table

COLLABORATOR_PAIRS = Table(
    "live_collaborator_pairs",
    """actor_a string NOT NULL, actor_b string NOT NULL, shared_repos bigint NOT NULL,
    combined_contributions bigint NOT NULL""",
    key=("actor_a", "actor_b"),
    upserted=True,
)

_SEEN_EDGES = replace(CONTRIBUTIONS, name="collaborator_pair_edges")


def build_collaborator_pairs_job(min_shared: int = MIN_SHARED_REPOS) -> StreamJob:
    """Build a job that incrementally maintains ``COLLABORATOR_PAIRS``.

    Keeping a running count for every pair would be quadratic in a repository's contributors.
    Instead, the job stores the edges and recomputes only the pairs that a new edge can affect.
    Edges are append-only, so pairs never need to be deleted.
    """

    def apply_batch(change: Change, batch_df: DataFrame) -> None:
        incoming_df = batch_df.withColumn("arrival", F.col("first_contributed"))
        new_edges = insert_new(
            change, _SEEN_EDGES, StagedBatch(incoming_df, batch_df.count())
        )
        if not new_edges.count:
            return
        affected_df = find_edges_to_recount(
            change.read(_SEEN_EDGES), new_edges, min_shared
        )
        change.upsert(
            COLLABORATOR_PAIRS,
            find_frequent_pairs(affected_df, min_shared, involving=new_edges.rows),
        )

    return StreamJob("collaborator_tracking", apply_batch)


def find_edges_to_recount(
    edges: DataFrame, new_edges: WriteResult, min_shared: int
) -> DataFrame:
    """Return the edges needed to recompute the pairs affected by ``new_edges``.

    These are the edges of the actors in ``new_edges`` and of their candidate partners, restricted
    to those actors' repositories.

    The partner in an affected pair must share a repository where the actor has a new edge, and
    also one outside the actor's ``min_shared - 1`` largest. Each actor's candidates come from
    whichever set has fewer contributors, so a new edge in a huge repository stays cheap.
    """
    edge_key = ["actor_login", "repo_id"]
    actor_edges_df = _prefilter_edges_by_batch(
        edges, new_edges.rows, "actor_login", new_edges.count
    )
    actor_repos = save(actor_edges_df.select(edge_key).distinct())
    repo_edges_df = materialize(
        _prefilter_edges_by_batch(
            edges.select(edge_key), actor_repos.rows, "repo_id", actor_repos.count
        )
    )
    repo_sizes_df = lookup_join(
        actor_repos.rows,
        hint_shuffle_join(repo_edges_df.groupBy("repo_id").count()),
        "repo_id",
    )
    largest_repos_df = top_per_group(
        repo_sizes_df, ["actor_login"], [F.desc("count"), "repo_id"], min_shared - 1
    )
    flagged_df = repo_sizes_df.join(
        hint_shuffle_join(largest_repos_df.select(*edge_key, "rank")), edge_key, "left"
    ).join(
        hint_shuffle_join(
            new_edges.rows.select(*edge_key, F.lit(True).alias("gained")).distinct()
        ),
        edge_key,
        "left",
    )
    has_new_edge = F.col("gained").isNotNull()
    is_smaller_repo = F.col("rank").isNull()
    costs = [
        F.sum(F.when(condition, F.col("count")).otherwise(0))
        for condition in (has_new_edge, is_smaller_repo)
    ]
    strategy_df = flagged_df.groupBy("actor_login").agg(
        (costs[0] < costs[1]).alias("where_gained")
    )
    is_selected = F.when(F.col("where_gained"), has_new_edge).otherwise(is_smaller_repo)
    with_strategy_df = lookup_join(
        flagged_df, hint_shuffle_join(strategy_df), "actor_login"
    )
    selected_df = with_strategy_df.filter(is_selected).select("repo_id", "count")
    candidate_repos = save(selected_df.distinct(), members=zero_if_null(F.sum("count")))
    partner_edges_df = _prefilter_edges_by_batch(
        edges, candidate_repos.rows, "repo_id", candidate_repos.count
    )
    actors_df = partner_edges_df.select("actor_login").union(
        new_edges.rows.select("actor_login")
    )
    max_actor_count = candidate_repos.metrics["members"] + new_edges.count
    return materialize(
        _prefilter_edges_by_batch(
            repo_edges_df, actors_df, "actor_login", max_actor_count
        )
    )


def _prefilter_edges_by_batch(
    edges: DataFrame, batch_df: DataFrame, column: str, batch_size: int
) -> DataFrame:
    """Return a superset of the edges whose ``column`` value appears in the batch.

    The values are deduplicated before being broadcast. Every query on the result repeats the
    broadcast, so materialize the result if it is reused.
    """
    return prefilter_by_batch_keys(
        edges, batch_df.select(column).distinct(), [column], batch_size
    )
