"""Near-duplicate detection by an exact Jaccard join of word shingles, using PartEnum signatures.

1. Compute signatures for every distinct text (``partenum``) and count them (``census``).
2. Prune texts with too many unique signatures to have a match, which is most of them. Only the
   remaining candidates store their shingles, along with their rarest signatures as probes.
3. Compare texts that share a probe and cluster the matches into connected components (``linking``).
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from forgelens.llm.arrays import (
    distinct,
    parent_indices,
    splitmix64,
    to_blocks,
    to_lists,
)
from forgelens.llm.census import CHUNK_BYTES, FingerprintCounts, with_fingerprint_counts
from forgelens.llm.frames import (
    id_nulls_last,
    save_and_release_shuffles,
    unused_column_name,
    text_digest,
)
from forgelens.llm.linking import BLOCK_FEATURES, cluster_similar_sets
from forgelens.llm.partenum import PartEnum
from forgelens.operators.joins import lookup_join

# Base of the polynomial hash over word hashes: 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of ``width``-word shingles. A shorter text is one shingle."""
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingle_hashes = word_hashes
    for offset in range(1, min(width, len(words))):
        shingle_hashes = shingle_hashes[:-1] * _HASH_BASE + word_hashes[offset:]
    return distinct(shingle_hashes)


def _build_shingle_sets(
    texts: list[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    sets = [hash_shingles(text, width) for text in texts]
    return splitmix64(np.concatenate(sets)), np.array(
        [len(shingles) for shingles in sets]
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    chunk_bytes: int = CHUNK_BYTES,
    block_features: int = BLOCK_FEATURES,
) -> DataFrame:
    """Assign every row to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``representative`` and ``digest``.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents match if the Jaccard
    similarity of their shingles is at least ``threshold``. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and ``representative`` flags that document. Apart from
    64-bit shingle hash collisions, the result is exact for any chunk and block size.

    A text with fewer than ``width`` words is a single shingle. A text that is null or has no words
    matches nothing. A null ``doc_id`` sorts last. Duplicate rows are all returned with the same
    values, and empty input gives empty output. ``digest`` is the text's SHA-256, and breaks ties
    for the representative between texts with the same ``doc_id``. Long texts are not truncated, and
    other columns are ignored.
    """
    scheme = PartEnum(Fraction(threshold).limit_denominator(10**6))

    def compute_signatures(texts: list[bytes]) -> np.ndarray:
        return scheme.sign(*_build_shingle_sets(texts, width)).values.ravel()

    def build_set_columns(
        texts: list[bytes], counts: FingerprintCounts
    ) -> dict[str, pa.Array]:
        features, sizes = _build_shingle_sets(texts, width)
        text_indices, probes = scheme.probes(scheme.sign(features, sizes), counts.of)
        probe_counts = np.bincount(text_indices, minlength=len(texts))
        is_candidate = probe_counts > 0
        return {
            "size": pa.array(sizes),
            "features": to_blocks(
                features[is_candidate[parent_indices(sizes)]], sizes * is_candidate
            ),
            "probes": to_lists(probes.view(np.int64), probe_counts),
        }

    set_schema = "size bigint, features binary, probes array<bigint>"
    with save_and_release_shuffles(
        with_fingerprint_counts(
            docs, compute_signatures, build_set_columns, set_schema, chunk_bytes
        )
    ) as sets:
        representatives = _find_component_representatives(
            sets.rows, cluster_similar_sets(sets.rows, scheme.threshold, block_features)
        )

    doc_id = F.col("doc_id").cast("bigint")
    doc_digests = docs.select(doc_id.alias("doc_id"), text_digest().alias("digest"))
    doc_key = F.struct(id_nulls_last().alias("doc_id"), "digest")
    representative_key = F.when(F.col("size") > 0, F.col("first")).otherwise(doc_key)
    component_id = F.when(
        representative_key["doc_id"] < id_nulls_last(), representative_key["doc_id"]
    ).otherwise(doc_id)
    return lookup_join(doc_digests, representatives, "digest").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (representative_key == doc_key).alias("representative"),
        "digest",
    )


def _find_component_representatives(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each text's ``digest``, ``size`` and component representative (``first``)."""
    doc_key = F.struct("doc_id", "digest")
    labelled = texts.join(labels, "text_no")
    min_key_by_label = labelled.groupBy("label").agg(F.min(doc_key).alias("first"))
    min_key_by_text = lookup_join(labels, min_key_by_label, "label").drop("label")
    representative_key = F.coalesce("first", doc_key).alias("first")
    return save_and_release_shuffles(
        texts.join(min_key_by_text, "text_no", "left").select(
            "digest", "size", representative_key
        )
    ).rows


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return the representative row of each near-duplicate group in ``docs``, unchanged.

    Rows with the same ``doc_id`` and text are deduplicated to one.
    """
    representatives = find_near_duplicate_groups(docs, threshold, width).filter(
        "representative"
    )
    key_col = unused_column_name(docs.columns)
    representative_keys = representatives.select(
        F.struct("doc_id", "digest").alias(key_col)
    ).distinct()
    doc_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_digest().alias("digest")
    )
    # The window and the join use the same key, so the texts are shuffled only once.
    row_number_col = unused_column_name([*docs.columns, key_col])
    numbered = docs.withColumn(key_col, doc_key).withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
    )
    return (
        numbered.filter(F.col(row_number_col) == 1)
        .join(representative_keys, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )
