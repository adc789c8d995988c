"""Resolve commit authors to logins. Commits have a free-form name and email, but no login."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.operators.graph.components import connected_components
from forgelens.operators.joins import lookup_join
from forgelens.operators.ranking import first_per_key
from forgelens.store.scratch import materialize
from forgelens.vocabulary import PULL_REQUEST, PUSH


def _normalize_email() -> Column:
    return F.lower(F.trim("author_email"))


def filter_creditable_commits(commits: DataFrame) -> DataFrame:
    """Keep non-force-pushed commits with a known pusher and email, adding a lowercase ``email``."""
    is_creditable = (
        ~F.col("forced") & (F.col("pusher_login") != "") & (_normalize_email() != "")
    )
    return commits.filter(is_creditable).withColumn("email", _normalize_email())


def map_emails_to_logins(commits: DataFrame) -> DataFrame:
    """Map each author email to its most frequent pusher, with that login's share of the commits."""
    pusher_counts = (
        filter_creditable_commits(commits)
        .groupBy("email", "pusher_login")
        .agg(F.count("*").alias("commits"))
    )
    return pusher_counts.groupBy("email").agg(
        F.sum("commits").alias("commit_count"),
        F.count("*").alias("pushers"),
        F.min(F.struct(-F.col("commits"), "pusher_login"))["pusher_login"].alias(
            "likely_login"
        ),
        (F.max("commits") / F.sum("commits")).alias("confidence"),
    )


def _normalize_handle(name: Column | str) -> Column:
    """Normalize to lowercase letters and digits, for matching logins against emails and names."""
    return F.nullif(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", ""), F.lit(""))


def _normalize_email_local_part(email: Column | str) -> Column:
    return _normalize_handle(F.substring_index(email, "@", 1))


def infer_email_owners(commits: DataFrame, min_confidence: float = 0.6) -> DataFrame:
    """Return each ``email`` with every ``actor_login`` inferred to own it and their commit count.

    A push alone is weak evidence, since maintainers push other people's patches. A pusher owns an
    email if their normalized login matches the email's local part or the author name. They also
    own the email they push most often, provided they push it to multiple repositories and account
    for at least ``min_confidence`` of its commits.
    """
    login = _normalize_handle("pusher_login")
    has_handle_match = F.bool_or(
        (login == _normalize_email_local_part("email"))
        | (login == _normalize_handle("author_name"))
    )
    pusher_stats = materialize(
        filter_creditable_commits(commits)
        .groupBy("email", F.col("pusher_login").alias("actor_login"))
        .agg(
            F.count("*").alias("commits"),
            has_handle_match.alias("resembles"),
            (F.min("repo_id") < F.max("repo_id")).alias("travels"),
        )
    )
    email_totals = pusher_stats.groupBy("email").agg(F.sum("commits").alias("total"))
    top_emails = first_per_key(
        pusher_stats, ["actor_login"], [F.desc("commits"), "email"]
    ).filter("travels")
    frequency_matches = lookup_join(top_emails, email_totals, "email").filter(
        F.expr("commits / total") >= min_confidence
    )
    owners = pusher_stats.filter("resembles").unionByName(
        frequency_matches.drop("total")
    )
    return owners.select("email", "actor_login", "commits").distinct()


def find_hidden_contributors(
    commits: DataFrame,
    events: DataFrame,
    contributions: DataFrame,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Find authors with commits in a repository where they never pushed or opened a pull request.

    The contribution graph credits the pusher, so it misses authors whose patches others apply.
    Authors are identified by ``email``. ``actor_login`` is the email's primary owner according to
    ``infer_email_owners``, or null for an author who never pushes. An author is excluded for a
    repository if an owner of the email, or a login matching its local part, is active there.
    Activity is read from all three tables, since any of them may be incomplete.
    """
    pushes, pull_requests = (
        events.filter(F.col("event_type") == event_type)
        for event_type in (PUSH, PULL_REQUEST)
    )
    active_logins = materialize(
        contributions.select("actor_login", "repo_id")
        .union(commits.select("pusher_login", "repo_id"))
        .union(pushes.select("actor_login", "repo_id"))
        .union(pull_requests.select("pr_author_login", "repo_id"))
        .distinct()
    )
    author_stats = materialize(
        commits.filter(~F.col("forced") & (_normalize_email() != ""))
        .groupBy(_normalize_email().alias("email"), "repo_id")
        .agg(
            F.count("*").alias("commit_count"),
            F.min("pushed_at").alias("first_pushed_at"),
        )
    )
    owners = materialize(infer_email_owners(commits, min_confidence))
    matched_by_owner = lookup_join(author_stats, owners, "email").join(
        active_logins, active_logins.columns, "left_semi"
    )
    active_handles = active_logins.select(
        _normalize_handle("actor_login").alias("handle"), "repo_id"
    )
    hidden_authors = (
        author_stats.join(matched_by_owner, ["email", "repo_id"], "left_anti")
        .withColumn("handle", _normalize_email_local_part("email"))
        .join(active_handles, ["handle", "repo_id"], "left_anti")
    )
    primary_owners = first_per_key(
        owners, ["email"], [F.desc("commits"), "actor_login"]
    )
    return lookup_join(hidden_authors, primary_owners, "email", "left").select(
        "email", "repo_id", "actor_login", "commit_count", "first_pushed_at"
    )


def resolve_author_identities(commits: DataFrame) -> DataFrame:
    """Assign each (author name, email) pair to an identity using connected components.

    Pairs are linked by a shared name or email. Each identity is labelled with its smallest email.
    """
    name = F.trim("author_name")
    name_email_pairs = materialize(
        commits.filter((name != "") & (_normalize_email() != ""))
        .groupBy(name.alias("group"), _normalize_email().alias("member"))
        .agg(F.count("*").alias("commits"))
    )
    labelled_pairs = lookup_join(
        name_email_pairs, connected_components(name_email_pairs), "member"
    )
    identities = labelled_pairs.groupBy("label").agg(
        F.min("member").alias("identity_email"),
        F.count("*").alias("identity_pairs"),
        F.sum("commits").alias("identity_commits"),
    )
    return (
        lookup_join(labelled_pairs, identities, "label")
        .drop("commits", "label")
        .withColumnsRenamed({"group": "author_name", "member": "author_email"})
    )
