"""Plans for developer analytics."""

from pyspark.sql import DataFrame, SparkSession

from forgelens.analytics import developers, identities, languages, pull_requests
from forgelens.sources.datasets import read_table, read_tables
from forgelens.store.versions import Store
from forgelens.tables import COMMITS, CONTRIBUTIONS, EVENTS


def developer_profiles(
    spark: SparkSession, location: str, store_root: str | None = None
) -> DataFrame:
    """Write one profile per developer to a store (new by default) and return the profiles."""
    tables = read_tables(spark, location, EVENTS, COMMITS, CONTRIBUTIONS)
    with Store(spark, store_root).change() as txn:
        return txn.replace(
            developers.PROFILES, developers.build_developer_profiles(*tables)
        ).rows


def language_experts(spark: SparkSession, location: str, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` authors in each language by merged pull requests."""
    return languages.find_language_experts(read_table(spark, location, EVENTS), top_n)


def sustained_activity(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each developer contributes steadily or in a single burst."""
    return developers.compute_sustained_activity(read_table(spark, location, EVENTS))


def maintainer_work_share(spark: SparkSession, location: str) -> DataFrame:
    """Return the share of each repository's work done by the maintainers who merge in it."""
    return pull_requests.compute_maintainer_work_share(
        read_table(spark, location, EVENTS)
    )


def review_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Return the pairs of reviewers and pull request authors."""
    return pull_requests.compute_review_pairs(read_table(spark, location, EVENTS))


def author_login_matching(spark: SparkSession, location: str) -> DataFrame:
    """Map each commit email to its most likely login."""
    return identities.map_emails_to_logins(read_table(spark, location, COMMITS))


def hidden_contributors(
    spark: SparkSession, location: str, min_confidence: float = 0.6
) -> DataFrame:
    """Return a repository's commit authors who never pushed or opened a pull request there."""
    tables = read_tables(spark, location, COMMITS, EVENTS, CONTRIBUTIONS)
    return identities.find_hidden_contributors(*tables, min_confidence)


def author_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster the commit author names and emails that belong to the same person."""
    return identities.resolve_author_identities(read_table(spark, location, COMMITS))
