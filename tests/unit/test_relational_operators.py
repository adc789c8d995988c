import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from forgelens.operators import joins
from forgelens.operators.asof import asof_join
from forgelens.operators.joins import lookup_join, prefilter_by_batch_keys
from forgelens.operators.ranking import first_per_key, rank_all, top_per_group
from forgelens.operators.runs import find_value_runs
from tests.support.builders import at
from tests.support.frames import assert_rows, make_df, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return (
        spark.range(30_000, numPartitions=8)
        .select(key, F.xxhash64("id"))
        .toDF("key", "x")
    )


def test_window_group_limit_is_applied_before_shuffle(skewed):
    for top_df in (
        first_per_key(skewed, ["key"], ["x"]),
        top_per_group(skewed, ["key"], ["x"], 5),
    ):
        _, before_shuffle = get_physical_plan(top_df).split("Exchange")
        assert "WindowGroupLimit" in before_shuffle


def test_rank_all_numbers_rows_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_rows(
        rank_all(spark.range(500), [F.desc("id")]), [(n, 500 - n) for n in range(500)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_between_aggregations_splits_skewed_partition(
    skewed, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    counts_df = skewed.groupBy("key").count().filter("key % 2 = 0")
    actual_df, baseline_df = (
        joined_df.groupBy("key").max()
        for joined_df in (
            lookup_join(skewed, counts_df, "key", how),
            skewed.join(counts_df, "key", how),
        )
    )
    assert sorted(actual_df.collect()) == sorted(baseline_df.collect())
    assert "skew=true" in get_physical_plan(actual_df)
    assert "skew=true" not in get_physical_plan(baseline_df)


def test_prefilter_applies_only_within_broadcast_limit(spark):
    history_df = spark.range(1000)
    batch_df = spark.range(5, 8)
    assert_rows(
        prefilter_by_batch_keys(history_df, batch_df, ["id"], 3), [(5,), (6,), (7,)]
    )
    assert (
        prefilter_by_batch_keys(
            history_df, batch_df, ["id"], joins.MAX_BROADCAST_HASHES + 1
        )
        is history_df
    )


@pytest.mark.parametrize("within", [None, timedelta(0), timedelta(minutes=35)])
def test_asof_join_matches_brute_force_search(spark, within):
    rng = random.Random(1)

    def make_random_rows(count):
        return [
            (rng.choice("aaabc"), at(minutes=5 * rng.randrange(80)), n)
            for n in range(count)
        ]

    left_rows = [*make_random_rows(300), ("alone", at(), -1)]
    right_rows = make_random_rows(50)
    expected = []
    for key, time, number in left_rows:
        max_time = time + (timedelta(days=1) if within is None else within)
        matches = [
            row[1:]
            for row in right_rows
            if row[0] == key and time <= row[1] <= max_time
        ]
        expected.append((key, time, number, *min(matches, default=(None, None))))
    left_df = make_df(spark, "key string, time timestamp, number int", left_rows)
    right_df = make_df(spark, "key string, later timestamp, tag int", right_rows)
    assert_rows(
        asof_join(left_df, right_df, ["key"], "time", "later", within), expected
    )


def test_value_runs_are_merged_and_numbered_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    values_by_key = {
        1: "a" * 150 + "".join(rng.choices("aab", k=150)),
        2: "a",
        3: "abA" * 5,
    }
    rows, expected = [], []
    for key, values in values_by_key.items():
        history = [
            (key, at(hours=n // 120), n, value) for n, value in enumerate(values)
        ]
        runs = (list(run) for _, run in groupby(history, key=lambda row: row[3]))
        expected += [
            (key, n, run[0][3], run[0][1], len(run)) for n, run in enumerate(runs, 1)
        ]
        rows += history
    rng.shuffle(rows)
    input_df = make_df(spark, "key int, time timestamp, id int, value string", rows)
    assert_rows(find_value_runs(input_df, "key", "time", "id", "value"), expected)
