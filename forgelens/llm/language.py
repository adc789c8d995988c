"""Language identification with a nearest-centroid classifier on character n-gram TF-IDF vectors.

Each language has several centroids, fitted by spherical k-means, so that its scripts and registers
are not averaged together. A text is assigned the language of the centroid with the highest cosine
similarity, and is rejected if that similarity is far below the expected value for its length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.llm.arrays import decode_utf8, parent_indices, find_runs, start_offsets
from forgelens.llm.characters import CASELESS, MARK, character_kinds, code_points
from forgelens.llm.frames import extend, fields, hash_bucket, text_bytes
from forgelens.llm.sharing import broadcast_with_code
from forgelens.operators.ranking import top_per_group

UNDETERMINED = "und"
MIN_RELATIVE_SIMILARITY = 0.3

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B1
# Added to each n-gram's relative document frequency, so that the rare n-grams of an isolated name
# or code cannot outweigh the surrounding text.
_IDF_SMOOTHING = 0.05
_KMEANS_ITERATIONS = 15

SparseVector = tuple[np.ndarray, np.ndarray]


def count_ngrams(text: str, char_classes: np.ndarray) -> SparseVector:
    """Count hashed n-grams after lowercasing and collapsing each non-letter run to one separator."""
    codes = code_points(f" {text.lower()} ")
    text_classes = char_classes[codes]
    if text_classes.min() > CASELESS:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    in_word = text_classes <= MARK
    keep_mask = np.ones(len(codes), bool)
    keep_mask[1:] = in_word[1:] | in_word[:-1]
    codes = (codes * in_word)[keep_mask] + 1
    hashes = [codes * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ (prefix_hashes >> 15) ^ codes[offset:]) * _HASH_MULTIPLIER
        )
    # Drop separator unigrams, which carry no information about the language.
    hashes[0] = hashes[0][codes > 1]
    features = np.sort(np.concatenate(hashes) >> (32 - _FEATURE_BITS))
    starts, counts = find_runs(features)
    return features[starts].astype(np.int64), counts


@dataclass(frozen=True)
class Vectorizer:
    kinds: np.ndarray
    idf: np.ndarray

    def __call__(self, text: str) -> SparseVector:
        """Return the text's L2-normalised sparse TF-IDF vector, which is empty if it has no letters."""
        features, counts = count_ngrams(text, self.kinds)
        weights = (1 + np.log(counts)) * self.idf[features]
        return features, weights / (np.sqrt(weights @ weights) or 1)


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid model with one ``centroids`` column per ``languages`` and ``richness`` entry.

    A short text covers few of its language's n-grams, so its similarity is low even if it is typical.
    With n distinct n-grams, the expected cosine similarity is modelled as √(n / (n + richness)).
    """

    vectorizer: Vectorizer
    languages: list[str]
    centroids: np.ndarray
    richness: np.ndarray

    def classify(
        self, text: str, min_relative_similarity: float
    ) -> tuple[str, float, bool]:
        features, weights = self.vectorizer(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, not len(features)
        similarities = weights @ self.centroids[features]
        nearest = similarities.argmax()
        expected_similarity = np.sqrt(
            len(features) / (len(features) + self.richness[nearest])
        )
        similarity = min(float(similarities[nearest]), 1.0)
        return (
            self.languages[nearest],
            similarity,
            bool(similarity < min_relative_similarity * expected_similarity),
        )


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    examples_per_language: int = 2000,
    max_languages: int = 250,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all those rows. Each language is clustered in its own
    task, on a deterministic sample of at most ``examples_per_language`` distinct texts. Exceeding
    ``max_languages`` raises ``ValueError``, which bounds the model size: a centroid takes 256 KB.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    lang_counts = dict(labelled_df.groupBy("lang").count().take(max_languages + 1))
    if len(lang_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    char_classes = character_kinds()
    if not lang_counts:
        return _build_model(Vectorizer(char_classes, np.ones(_NUM_FEATURES)), [])
    doc_frequencies = _compute_document_frequencies(labelled_df, char_classes) / sum(
        lang_counts.values()
    )
    vectorizer = Vectorizer(
        char_classes,
        1 + np.log((1 + _IDF_SMOOTHING) / (doc_frequencies + _IDF_SMOOTHING)),
    )
    broadcast_vectorizer = broadcast_with_code(docs.sparkSession, vectorizer)

    def fit_centroids(examples: pa.Table) -> pa.Table:
        vectors = map(
            broadcast_vectorizer.value, decode_utf8(examples.sort_by("draw")["text"])
        )
        clusters = spherical_kmeans(
            [v for v in vectors if len(v[0])], centroids_per_language
        )
        return pa.table(
            {
                "lang": pa.repeat(examples["lang"][0], len(clusters)),
                "centroid": pa.array(
                    [centroid.tobytes() for centroid, _ in clusters], pa.binary()
                ),
                "richness": pa.array(
                    [richness for _, richness in clusters], pa.float64()
                ),
            }
        )

    by_language = _sample_examples(
        labelled_df, lang_counts, examples_per_language
    ).groupBy("lang")
    clusters_df = by_language.applyInArrow(
        fit_centroids, "lang string, centroid binary, richness double"
    )
    return _build_model(vectorizer, sorted(clusters_df.collect()))


def _build_model(vectorizer: Vectorizer, clusters: list) -> LanguageModel:
    centroids = np.frombuffer(b"".join(row.centroid for row in clusters), np.float32)
    return LanguageModel(
        vectorizer,
        [row.lang for row in clusters],
        np.ascontiguousarray(centroids.reshape(-1, _NUM_FEATURES).T),
        np.array([row.richness for row in clusters]),
    )


def _compute_document_frequencies(
    docs: DataFrame, char_classes: np.ndarray
) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for text in decode_utf8(batch["text"]):
                doc_counts[count_ngrams(text, char_classes)[0]] += 1
        nonzero_features = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"feature": nonzero_features, "documents": doc_counts[nonzero_features]}
        )

    texts_df = docs.select(text_bytes().alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        count_partition, "feature bigint, documents bigint"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.zeros(_NUM_FEATURES)
    frequencies[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return frequencies


def _sample_examples(
    labelled_df: DataFrame, lang_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample texts per language, downsampling large languages in the scan to keep the shuffle small."""
    strides = [
        F.lit(x)
        for lang, count in lang_counts.items()
        for x in (lang, max(1, count // sample_size))
    ]
    downsampled_df = labelled_df.filter(
        hash_bucket(F.create_map(*strides)[F.col("lang")], "doc_id", "text") == 0
    )
    texts_df = downsampled_df.select("lang", text_bytes().alias("text")).distinct()
    hashed_df = texts_df.withColumn("draw", F.xxhash64("text"))
    return top_per_group(hashed_df, ["lang"], ["draw"], sample_size)


def spherical_kmeans(
    vectors: list[SparseVector], k: int
) -> list[tuple[np.ndarray, float]]:
    """Return up to ``k`` unit-norm centroids, each paired with the language's overall richness.

    The vectors must be in random order, because the first ``k`` are the initial centroids.
    """
    if not vectors:
        return []
    features, weights = map(np.concatenate, zip(*vectors))
    sizes = np.array([len(vector[0]) for vector in vectors])
    vector_indices = parent_indices(sizes)
    starts = start_offsets(sizes)

    def compute_centroids(assignments: np.ndarray) -> np.ndarray:
        flat_indices = assignments[vector_indices] * _NUM_FEATURES + features
        sums = np.bincount(flat_indices, weights, (k + 1) * _NUM_FEATURES).reshape(
            -1, _NUM_FEATURES
        )[:k]
        norms = np.linalg.norm(sums, axis=1)
        return sums[norms > 0] / norms[norms > 0, None]

    assignments = np.minimum(np.arange(len(vectors)), k)
    for _ in range(_KMEANS_ITERATIONS):
        centroids = compute_centroids(assignments)
        similarities = np.array(
            [np.add.reduceat(c[features] * weights, starts) for c in centroids]
        )
        previous, assignments = assignments, similarities.argmax(axis=0)
        if (assignments == previous).all():
            break
    richness = max(0.0, float(np.median(sizes * (similarities.max(axis=0) ** -2 - 1))))
    return [(centroid.astype(np.float32), richness) for centroid in centroids]


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected``, based only on ``text``.

    A text is rejected if its score is below ``min_relative_similarity`` times the expected score for
    its length; it is still assigned the nearest language. Ties go to the language that sorts first.

    A text that is null or has no letters is labelled ``und`` with score 0, and is rejected. An empty
    model labels all other texts ``und`` too, but does not reject them. Duplicate rows get the same
    prediction, and empty input gives empty output. Other columns are preserved, including nulls,
    unless they share a name with an output column. Long texts are not truncated. No shuffle occurs.
    """
    prediction = _predict_language(docs, model, min_relative_similarity)
    return extend(docs, prediction, fields("lang_pred", "score", "rejected"))


def drop_rejected(
    docs: DataFrame,
    model: LanguageModel,
    min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Return the rows that ``identify_languages`` does not reject, unchanged."""
    return docs.filter(
        ~_predict_language(docs, model, min_relative_similarity)["rejected"]
    )


def _predict_language(
    docs: DataFrame, model: LanguageModel, min_relative_similarity: float
) -> Column:
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    prediction_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    )

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_model.value.classify(t, min_relative_similarity)
                for t in decode_utf8(texts)
            ],
            prediction_type,
        )

    return classify(text_bytes())
