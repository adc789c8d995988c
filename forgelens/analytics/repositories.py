"""Repository name history and fork lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.operators.graph.ancestry import find_roots
from forgelens.operators.joins import lookup_join
from forgelens.operators.ranking import first_per_key
from forgelens.operators.runs import find_value_runs
from forgelens.store.scratch import materialize
from forgelens.vocabulary import FORK


def build_repo_name_history(events: DataFrame) -> DataFrame:
    """Build each repository's name history, with one row per validity period (SCD Type 2).

    Most repositories have a single name and need only an aggregation, so only the events of
    renamed repositories are sorted.
    """
    repo_stats = (
        events.groupBy("repo_id", "repo_name")
        .agg(F.min("created_at").alias("started_at"), F.count("*").alias("row_count"))
        .groupBy("repo_id")
        .agg(
            F.count("*").alias("names"),
            *(
                F.min(col_name).alias(col_name)
                for col_name in ("repo_name", "started_at", "row_count")
            ),
        )
    )
    renamed_repos = materialize(repo_stats.filter(F.col("names") > 1).select("repo_id"))
    renamed_repo_events = lookup_join(events, renamed_repos, "repo_id", "left_semi")
    runs = find_value_runs(
        renamed_repo_events, "repo_id", "created_at", "event_id", "repo_name"
    )
    run_ends = runs.select(
        "repo_id",
        (F.col("run_no") - 1).alias("run_no"),
        F.col("started_at").alias("valid_to"),
    )
    single_name_runs = repo_stats.filter(F.col("names") == 1).withColumnRenamed(
        "names", "run_no"
    )
    return (
        runs.join(run_ends, ["repo_id", "run_no"], "left")
        .unionByName(single_name_runs, allowMissingColumns=True)
        .select(
            "repo_id",
            F.col("run_no").alias("period_no"),
            "repo_name",
            F.col("started_at").alias("valid_from"),
            "valid_to",
            F.col("row_count").alias("event_count"),
        )
    )


def build_fork_lineage(events: DataFrame) -> DataFrame:
    """Return each fork with its parent, root repository, depth and the root's total fork count.

    ``root_repo_id``, ``depth`` and ``family_forks`` are null where the parent links form a cycle.
    """
    fork_id = F.col("fork_forkee_repo_id")
    fork_events = events.filter(
        (F.col("event_type") == FORK) & (fork_id != F.col("repo_id"))
    )
    parents = first_per_key(fork_events, [fork_id], ["created_at", "repo_id"])
    lineage = find_roots(
        parents.select(fork_id.alias("node"), F.col("repo_id").alias("parent"))
    )
    forks_per_root = (
        lineage.dropna(subset="root")
        .groupBy("root")
        .agg(F.count("*").alias("family_forks"))
    )
    return lookup_join(lineage, forks_per_root, "root", "left").select(
        F.col("node").alias("fork_repo_id"),
        F.col("parent").alias("parent_repo_id"),
        F.col("root").alias("root_repo_id"),
        F.col("depth").cast("int"),
        "family_forks",
    )
