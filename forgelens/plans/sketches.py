"""Approximate queries with known error bounds, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from forgelens.analytics import estimates
from forgelens.sources.datasets import read_table
from forgelens.store.versions import Store
from forgelens.tables import CONTRIBUTIONS, EVENTS


def approx_active_developers(
    spark: SparkSession, location: str, store_root: str | None = None
) -> DataFrame:
    """Write one sketch per event type and day, then estimate active accounts from the sketches."""
    sketches = estimates.build_daily_actor_sketches(read_table(spark, location, EVENTS))
    store = Store(spark, store_root)
    with store.change() as transaction:
        transaction.replace(estimates.DAILY_ACTOR_SKETCHES, sketches)
    return estimates.estimate_active_developers(
        store.read(estimates.DAILY_ACTOR_SKETCHES)
    )


def approx_merge_time_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate median and tail quantiles of pull request merge time by language."""
    return estimates.estimate_merge_time_quantiles(read_table(spark, location, EVENTS))


def approx_heavy_hitters(
    spark: SparkSession, location: str, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the accounts and repositories that dominate event volume."""
    return estimates.find_heavy_hitters(
        read_table(spark, location, EVENTS), share, error
    )


def approx_network_reach(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of logins within one and two hops of each developer."""
    return estimates.estimate_network_reach(read_table(spark, location, CONTRIBUTIONS))
