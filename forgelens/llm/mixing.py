"""Mix sources to target weights using capped water-filling.

Each source is allocated a share of the word budget in proportion to its weight, capped at
``max_epochs`` passes over it. The shortfall from capped sources is redistributed to the others,
again by weight. A target of 1.3 epochs is met by taking every document once, then sampling
documents in a seeded order until they add up to 0.3 of the source.

The plan has one row per source, so applying it needs no document-level join. Sources can have high
cardinality (for example, web hosts): only aggregates over them are collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.llm.frames import (
    WORD_PATTERN,
    extend_by_lookup,
    unused_column_name,
    text_or_empty,
)
from forgelens.operators.joins import lookup_join
from forgelens.operators.ranking import rank_all
from forgelens.store.scratch import materialize, save

_HASH_BITS = 52

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: ``sizes`` has one row per document, and ``sources`` one row per source.

    Each document of a source is repeated ``whole`` times, plus once more if its sampling hash is
    below ``cutoff``.
    """

    sizes: DataFrame
    sources: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return each document's ``size``, source size, target, words ``taken`` and ``copies``."""

        def build_report_columns(source: Column) -> dict[str, Column]:
            return {
                "source_size": source["source_size"],
                "target": source["target"],
                "taken": self._copies(source) * F.col("size"),
                "copies": self._copies(source),
            }

        return extend_by_lookup(
            self.sizes, F.col("source"), self.sources, build_report_columns
        ).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: each row of ``docs``, unchanged, repeated as the plan says."""
        copies_col = unused_column_name(docs.columns)
        with_copies = extend_by_lookup(
            docs.withColumn(copies_col, F.lit(0)),
            F.col("source"),
            self.sources,
            lambda source: {copies_col: self._copies(source).cast("int")},
        )
        return with_copies.withColumn(
            copies_col, F.explode(F.array_repeat(F.lit(0), copies_col))
        ).drop(copies_col)

    def _copies(self, source: Column) -> Column:
        return source["whole"] + F.when(
            _sampling_hash(self.seed) < source["cutoff"], 1
        ).otherwise(0)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> MixPlan:
    """Plan how often to sample each document, targeting ``budget`` times the total word count.

    ``weights`` maps sources to weights; unlisted sources get weight 0. A sequence is assigned
    round-robin to the sources in code point order, nulls last. Each source's sampled word count is
    within half a document of its target. If all sources are capped, the mix is under budget.

    A null source is treated like any other. Null or empty text has size 0, and a source with no
    words has target 0. Long texts are never split. Rows of a source with a duplicate or null
    ``doc_id`` each count, but share a sampling hash, so they are sampled together. Empty input
    gives an empty mix. Other columns and the partitioning do not affect the result.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "weights are needed, and no weight, budget or cap may be negative"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    sizes = materialize(docs.select("doc_id", "source", word_count.alias("size")))
    source_totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = water_fill(_assign_weights(source_totals, weights), budget, max_epochs)
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = sources.withColumn("whole", F.floor(epochs))
    source_plans = lookup_join(
        sources, _compute_sampling_cutoffs(sizes, sources, seed), "source", "left"
    )
    return MixPlan(sizes, materialize(source_plans), seed)


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return lookup_join(sources, weights_df, "source", "left").fillna(
            0.0, ["weight"]
        )
    ranked = rank_all(sources, [F.col("source").asc_nulls_last()])
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", weight_array[(F.col("rank") - 1) % len(weights)]
    ).drop("rank")


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` word count to each source, given its ``source_size`` and ``weight``.

    The water level is the number of words per unit of weight. Each iteration clamps the sources at
    their cap and redistributes the remaining budget among the others, until no more are capped.
    """
    saved = save(sources, words=F.sum("source_size"))
    word_budget = budget * (saved.metrics["words"] or 0)
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * level
        num_capped, capped_words, uncapped_weight = saved.rows.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0))
            * float(max_epochs),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return saved.rows.withColumn("target", F.least(cap, weight * level))
        level = max(level, (word_budget - capped_words) / uncapped_weight)
        prev_num_capped = num_capped


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - _HASH_BITS)


def _compute_sampling_cutoffs(
    sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """For each source with a partial epoch, return the sampling hash cutoff that fills its quota.

    The hashes of a source's n documents are split into √n bins. Running sums are computed over the
    bins, then within the one bin where the quota is reached, so no task sorts an entire source.
    """
    quotas = sources.select(
        "source",
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("quota"),
        F.ceil(F.sqrt("documents")).alias("bins"),
    ).filter(F.col("quota") > 0)
    binned = lookup_join(
        sizes.withColumn("draw", _sampling_hash(seed)), quotas, "source"
    ).withColumn("bin", F.floor(F.col("draw") / 2.0**_HASH_BITS * F.col("bins")))
    boundary_bins = materialize(_find_quota_boundary(binned, "bin").drop("size"))
    boundary_docs = _find_quota_boundary(
        lookup_join(binned.drop("quota"), boundary_bins, ["source", "bin"]), "draw"
    )
    should_round_up = F.col("quota") >= F.col("size") / 2
    return boundary_docs.select(
        "source", (F.col("draw") + should_round_up.cast("int")).alias("cutoff")
    )


def _find_quota_boundary(df: DataFrame, order_col: str) -> DataFrame:
    """Return each source's ``order_col`` value at which the running size exceeds ``quota``.

    The returned ``quota`` is the amount remaining just before that value.
    """
    totals = df.groupBy("source", "quota", order_col).agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - F.col("size")
    remaining = totals.withColumn("quota", F.col("quota") - preceding_size)
    return remaining.filter((F.col("quota") >= 0) & (F.col("quota") < F.col("size")))
