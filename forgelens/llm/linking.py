"""Connected components of a similarity join, computed without materializing its pairs.

Sets that share a probe (a blocking key) are candidates, but a pair only needs verifying while its
sets are in different components. Sets are partitioned into blocks of bounded size. In each pass,
every probe compares its first few blocks (the leaders) with all of its blocks, then drops the
leaders. A probe is resolved once its remaining sets are all in one component. A million
near-duplicates therefore take one linear-time pass, while dissimilar sets that share probes are
still compared exhaustively, so no edge is missed.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.llm.arrays import from_blocks, parent_indices, concat_ranges, find_runs
from forgelens.llm.frames import save_and_release_shuffles, hash_bucket
from forgelens.operators.graph.components import connected_components
from forgelens.operators.joins import lookup_join
from forgelens.operators.ranking import top_per_group
from forgelens.store.scratch import MaterializedResult

BLOCK_FEATURES = 1 << 18

# Fixed overhead added to each set's size, which also bounds the number of tiny sets in a block.
_FEATURES_PER_SET = 100
_WIDTH_GROWTH_FACTOR = 16


def cluster_similar_sets(
    sets: DataFrame, threshold: Fraction, block_features: int = BLOCK_FEATURES
) -> DataFrame:
    """Return each ``text_no`` that has probes, with a ``label`` unique to its component.

    ``sets`` has the columns ``text_no``, ``size``, ``features`` (packed uint64) and ``probes``.
    """
    sets = sets.filter(F.size("probes") > 0).select(
        "text_no", "size", "features", "probes"
    )
    labels = sets.select("text_no", F.col("text_no").alias("label"))
    members = _init_probe_members(sets)
    num_leaders = 1
    while members.count:
        with members:
            blocked = save_and_release_shuffles(
                _assign_blocks(members.rows, block_features)
            )
        with blocked, save_and_release_shuffles(
            _select_leader_blocks(blocked.rows, num_leaders)
        ) as leaders:
            tiles = lookup_join(
                _build_tiles(blocked.rows, leaders.rows), sets, "text_no"
            )
            with save_and_release_shuffles(_merges(tiles, threshold)) as merges:
                merged = connected_components(merges.rows).toDF("label", "merged")
            labels = save_and_release_shuffles(_apply_label_merges(labels, merged)).rows
            remaining = lookup_join(
                blocked.rows, leaders.rows, ["probe", "block"], "left_anti"
            )
            members = _filter_unresolved_probes(
                _apply_label_merges(remaining.drop("block"), merged)
            )
        num_leaders *= _WIDTH_GROWTH_FACTOR
    return labels


def _init_probe_members(sets: DataFrame) -> MaterializedResult:
    """Return ``probe``, ``text_no``, ``size``, ``label`` and ``home`` (the probe's minimum label).

    Two near-duplicates share hundreds of probes, so probes with identical members are deduplicated.
    """
    members = sets.select("text_no", "size", F.explode("probes").alias("probe"))
    probes = members.groupBy("probe").agg(
        F.min("text_no").alias("home"),
        F.max("text_no").alias("last"),
        F.bit_xor(F.xxhash64("text_no")).alias("everyone"),
    )
    shared_probes = probes.filter(F.col("home") < F.col("last")).groupBy(
        "home", "last", "everyone"
    )
    with save_and_release_shuffles(
        shared_probes.agg(F.min("probe").alias("probe")).select("probe", "home")
    ) as unique_probes:
        return save_and_release_shuffles(
            lookup_join(members, unique_probes.rows, "probe").withColumn(
                "label", F.col("text_no")
            )
        )


def _filter_unresolved_probes(members: DataFrame) -> MaterializedResult:
    with save_and_release_shuffles(members) as saved:
        label_ranges = saved.rows.groupBy("probe").agg(
            F.min("label").alias("home"), F.max("label").alias("last")
        )
        unresolved = label_ranges.filter(F.col("home") < F.col("last")).drop("last")
        return save_and_release_shuffles(lookup_join(saved.rows, unresolved, "probe"))


def _apply_label_merges(rows: DataFrame, merged: DataFrame) -> DataFrame:
    joined = lookup_join(rows, merged, "label", "left")
    return joined.withColumn("label", F.coalesce("merged", "label")).drop("merged")


def _assign_blocks(members: DataFrame, block_features: int) -> DataFrame:
    """Assign each set a ``block``, co-locating sets that are likely to be compared.

    Components are grouped by the minimum label they share a probe with. A component larger than one
    block gets dedicated blocks, which sort last: once the sets outside it have been compared with
    it, its probes are resolved.
    """
    sets = members.groupBy("text_no", "label", "size").agg(F.min("home").alias("home"))
    components = sets.groupBy("label").agg(
        F.min("home").alias("home"),
        F.sum(F.col("size") + _FEATURES_PER_SET).alias("size"),
    )
    is_large = F.col("size") > block_features
    components = components.withColumns(
        {
            "large": is_large,
            "home": F.when(is_large, F.col("label")).otherwise(F.col("home")),
        }
    )
    split_counts = components.groupBy("large", "home").agg(
        F.ceil(F.sum("size") / block_features).alias("splits")
    )
    assignments = lookup_join(components.drop("size"), split_counts, ["large", "home"])
    block = F.struct(
        "large", "home", hash_bucket(F.col("splits"), "text_no").alias("split")
    )
    assigned_members = lookup_join(members.drop("home"), assignments, "label")
    return assigned_members.select(
        "probe", "text_no", "size", "label", block.alias("block")
    )


def _select_leader_blocks(blocked: DataFrame, num_leaders: int) -> DataFrame:
    blocks = blocked.select("probe", "block").distinct()
    return top_per_group(blocks, ["probe"], ["block"], num_leaders).drop("rank")


def _build_tiles(blocked: DataFrame, leaders: DataFrame) -> DataFrame:
    """For each tile (a pair of blocks to compare), return the sets with a probe that pairs them."""
    blocks = blocked.groupBy("probe", "block").agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    )
    leader_blocks = blocks.join(leaders, ["probe", "block"]).toDF(
        "probe", "leader", "least", "most"
    )
    has_multiple_labels = F.least("low", "least") < F.greatest("high", "most")
    pairs = lookup_join(
        blocks,
        leader_blocks,
        "probe",
        condition=(F.col("leader") <= F.col("block")) & has_multiple_labels,
    )
    tile_blocks = pairs.select(
        "probe",
        # Hash collisions are harmless: the colliding tiles are just processed together.
        F.xxhash64("leader", "block").alias("tile"),
        F.explode(F.array_distinct(F.array("leader", "block"))).alias("side"),
    )
    tile_members = lookup_join(
        blocked, tile_blocks.withColumnRenamed("side", "block"), ["probe", "block"]
    )
    return tile_members.select("tile", "text_no", "label").distinct()


def _merges(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (``group``, ``member``) edges, where labels merged within a tile share a group."""

    def merge_tile(tile: pa.Table) -> pa.Table:
        labels, components = np.unique(tile["label"].to_numpy(), return_inverse=True)
        probes = tile["probes"].combine_chunks()
        merged_components = merge_tile_components(
            InvertedIndex(*from_blocks(tile["features"], np.uint64)),
            InvertedIndex(
                probes.flatten().to_numpy(), probes.value_lengths().to_numpy()
            ),
            components,
            threshold,
        )
        changed = merged_components != components
        groups = labels[merged_components[changed]]
        members = labels[components[changed]]
        roots = np.unique(groups)
        return pa.table(
            {"group": np.append(groups, roots), "member": np.append(members, roots)}
        )

    return tiles.groupBy("tile").applyInArrow(merge_tile, "group bigint, member bigint")


class InvertedIndex:
    """An inverted index over concatenated sets, covering values that occur in more than one set."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray) -> None:
        order = np.argsort(values)
        starts, lengths = find_runs(values[order])
        set_indices = parent_indices(sizes)
        posting_ranges = np.empty((2, len(values)), np.int64)
        posting_ranges[:, order] = np.repeat([starts, lengths], lengths, axis=1)
        is_shared = posting_ranges[1] > 1
        self.sizes = sizes
        self.shared = np.bincount(set_indices[is_shared], minlength=len(sizes))
        self._holders = set_indices[order]
        self._lists = np.split(
            posting_ranges[:, is_shared], np.cumsum(self.shared)[:-1], axis=1
        )

    def overlaps(self, set_index: int) -> np.ndarray:
        """Return the size of each set's intersection with the set at ``set_index``."""
        return np.bincount(
            self._holders[concat_ranges(*self._lists[set_index])],
            minlength=len(self.sizes),
        )


def merge_tile_components(
    features: InvertedIndex,
    probes: InvertedIndex,
    components: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Merge the components of similar sets that share a probe, keeping the minimum component id."""

    def meets_threshold(set_index: int, overlaps: np.ndarray) -> np.ndarray:
        unions = features.sizes + features.sizes[set_index] - overlaps
        return overlaps * threshold.denominator >= unions * threshold.numerator

    def iter_candidate_masks(set_index: int) -> Iterator[np.ndarray]:
        yield components != components[set_index]
        yield meets_threshold(
            set_index, np.minimum(features.shared, features.shared[set_index])
        )
        yield probes.overlaps(set_index) > 0
        yield meets_threshold(set_index, features.overlaps(set_index))

    components = components.copy()
    for set_index in range(len(components) - 1):
        candidates = np.arange(len(components)) > set_index
        for mask in iter_candidate_masks(set_index):
            candidates &= mask
            if not candidates.any():
                break
        else:
            to_merge = np.append(components[candidates], components[set_index])
            components[np.isin(components, to_merge)] = to_merge.min()
    return components
