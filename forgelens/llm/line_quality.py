"""A quality classifier that labels every line good or bad with a conditional random field (CRF).

Each line is represented by its own features and those of the previous and next lines. A document's
score is the length-weighted mean of its lines' probabilities of being good, so a page of prose
with a navigation menu scores roughly the fraction of its text that is prose.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.llm.arrays import (
    decode_utf8,
    from_blocks,
    parent_indices,
    concat_ranges,
    start_offsets,
    to_lists,
)
from forgelens.llm.characters import (
    NUM_CHAR_CLASSES,
    SPACE,
    STOP,
    UPPER,
    character_kinds,
    code_points,
)
from forgelens.llm.crf import Crf, fit_crf
from forgelens.llm.frames import extend, text_bytes
from forgelens.store.scratch import save

# Each feature row holds the line's weight, its character class frequencies and its word features.
_NUM_WORD_FEATURES = 9
_ROW_WIDTH = 1 + NUM_CHAR_CLASSES + _NUM_WORD_FEATURES
_LINES_PER_BATCH = 20_000
_CONFIDENCE_THRESHOLD = 0.8


def extract_line_features(text: str, char_classes: np.ndarray) -> np.ndarray:
    """Return one row per line: its non-space character count, then features in about [0, 1]."""
    lines = text.split("\n")
    lengths = np.array([len(line) + 1 for line in lines])
    flat_indices = (
        np.repeat(np.arange(len(lines)) * NUM_CHAR_CLASSES, lengths)
        + char_classes[code_points(text + "\n")]
    )
    counts = np.bincount(flat_indices, minlength=len(lines) * NUM_CHAR_CLASSES).reshape(
        -1, NUM_CHAR_CLASSES
    )
    rows = np.empty((len(lines), _ROW_WIDTH), np.float32)
    seen = set()
    rows[:, 0] = lengths - counts[:, SPACE]
    # The square root makes a few symbols matter more than a few additional letters.
    rows[:, 1 : 1 + NUM_CHAR_CLASSES] = np.sqrt(counts / lengths[:, None])
    for row, line in zip(rows, lines):
        row[1 + NUM_CHAR_CLASSES :] = _extract_word_features(
            line.split(), line in seen, char_classes
        )
        seen.add(line)
    return rows


def _extract_word_features(
    words: list[str], is_duplicate_line: bool, char_classes: np.ndarray
) -> tuple:
    """Return a line's word-level features.

    These are a blank flag, two length measures, three repetition ratios, and flags for an initial
    capital, terminal punctuation and duplicating an earlier line.
    """
    if not (count := len(words)):
        return (1,) + (0,) * (_NUM_WORD_FEATURES - 1)
    return (
        0,
        count / (count + 30),
        1 / count,
        1 - len(set(words)) / count,
        (count - 1 - len(set(zip(words, words[1:])))) / count,
        sum(map(str.__eq__, words, words[1:])) / count,
        char_classes[ord(words[0][0])] == UPPER,
        char_classes[ord(words[-1][-1])] == STOP,
        is_duplicate_line,
    )


def _add_context_features(rows: np.ndarray, line_counts: np.ndarray) -> np.ndarray:
    """Concatenate the features and bias term of each line and its neighbours (zeros if absent)."""
    current = np.column_stack([rows[:, 1:], np.ones(len(rows))])
    has_previous = (concat_ranges(0, line_counts) > 0)[:, None]
    previous = np.roll(current, 1, axis=0) * has_previous
    following = np.roll(current * has_previous, -1, axis=0)
    return np.hstack([current, previous, following])


def _weighted_means(
    values: np.ndarray, rows: np.ndarray, line_counts: np.ndarray
) -> np.ndarray:
    weights = rows[:, 0].astype(np.float64)
    starts = start_offsets(line_counts)
    totals = np.maximum(np.add.reduceat(weights, starts), 1)
    return np.minimum(np.add.reduceat(values * weights, starts) / totals, 1)


def fit_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 100_000,
) -> Crf:
    """Fit a CRF on ``labels``, where ``quality`` is 1 for a good ``doc_id`` and 0 for a bad one.

    Training uses a deterministic sample of whole documents: at most ``max_documents``, with at most
    ``max_lines`` lines in total. Other values of ``quality``, labels without a matching document
    and documents without text are ignored. With no training data, every line scores 0.5.
    """
    rows, line_counts, doc_labels = _sample_training_data(
        docs, labels, max_documents, max_lines
    )
    return fit_crf(
        _add_context_features(rows, line_counts),
        line_counts,
        _infer_line_labels(rows, line_counts, doc_labels),
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    char_classes = character_kinds()

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_line_features(t, char_classes).tobytes()
                for t in decode_utf8(texts)
            ],
            pa.binary(),
        )

    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "quality").limit(
        max_documents
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).filter(
        F.length("text") > 0
    )
    featurized = texts.join(F.broadcast(sampled_labels), "doc_id").select(
        F.xxhash64("doc_id", "text", "quality").alias("draw"),
        F.col("quality").cast("bigint").alias("quality"),
        extract_features("text").alias("rows"),
    )
    with save(featurized) as saved:
        line_count = (F.length("rows") / (4 * _ROW_WIDTH)).alias("lines")
        doc_sizes = (
            saved.rows.select("draw", line_count)
            .distinct()
            .orderBy("draw")
            .take(max_documents)
        )
        selected_hashes, remaining_lines = [], max_lines
        for doc_hash, num_lines in doc_sizes:
            if num_lines <= remaining_lines:
                selected_hashes.append(doc_hash)
                remaining_lines -= num_lines
        selected_df = docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_hashes, pa.int64())})
        )
        examples = (
            saved.rows.join(F.broadcast(selected_df), "draw").distinct().toArrow()
        )
    examples = examples.sort_by("draw")
    values, counts = from_blocks(examples["rows"], np.float32)
    return (
        values.reshape(-1, _ROW_WIDTH),
        counts // _ROW_WIDTH,
        examples["quality"].to_numpy(),
    )


def _infer_line_labels(
    rows: np.ndarray, line_counts: np.ndarray, doc_labels: np.ndarray
) -> np.ndarray:
    """Propagate document labels to lines, flipping a minority of lines that clearly disagree.

    Bad pages can have clean headings and good pages can have boilerplate. Without flipping those
    lines, the CRF would learn that labels never change within a document. They are detected by a
    per-line model trained on lines sampled in proportion to their length, since a document's label
    describes the bulk of its text.
    """
    inherited = np.repeat(doc_labels, line_counts)
    ones = np.ones(len(rows), np.int64)
    features = np.column_stack([rows[:, 1:], ones])
    cumulative_weights = np.cumsum(rows[:, 0], dtype=np.float64)
    sample_indices = np.searchsorted(
        cumulative_weights, np.linspace(0, cumulative_weights.max(initial=0), len(rows))
    )
    prob_good = (
        fit_crf(features[sample_indices], ones, inherited[sample_indices])
        .marginals(features, ones)
        .positive
    )
    disagrees = np.abs(prob_good - inherited) > _CONFIDENCE_THRESHOLD
    in_minority = _weighted_means(disagrees, rows, line_counts) < 0.5
    return inherited ^ (disagrees & in_minority[parent_indices(line_counts)])


def score_quality(docs: DataFrame, model: Crf) -> DataFrame:
    """Add ``line_scores``, their weighted mean ``score``, and ``predicted``, using only the text.

    ``line_scores`` holds the probability of being good for each newline-delimited line of the full
    text. ``predicted`` is 1 if the score is at least 0.5, and 0 otherwise.

    Null, empty or blank text scores 0. Duplicate rows get the same scores, and empty input gives
    empty output. Other columns pass through, including nulls, unless their name matches an output
    column. Each text is scored as a single sequence, regardless of length. No shuffle is needed.
    """
    char_classes = character_kinds()

    @F.arrow_udf("score double, line_scores array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        scored_batches, batch, num_lines = [], [], 0
        for text in decode_utf8(texts):
            if num_lines >= _LINES_PER_BATCH:
                scored_batches.append(_score_batch(batch, model))
                batch, num_lines = [], 0
            batch.append(extract_line_features(text, char_classes))
            num_lines += len(batch[-1])
        return pa.concat_arrays([*scored_batches, _score_batch(batch, model)])

    return extend(
        docs,
        score_texts(text_bytes()),
        lambda result: {
            "score": result["score"],
            "predicted": (result["score"] >= 0.5).cast("int"),
            "line_scores": result["line_scores"],
        },
    )


def _score_batch(doc_features: list[np.ndarray], model: Crf) -> pa.Array:
    rows = np.concatenate([np.empty((0, _ROW_WIDTH), np.float32), *doc_features])
    line_counts = np.array([len(lines) for lines in doc_features], np.int64)
    prob_good = model.marginals(
        _add_context_features(rows, line_counts), line_counts
    ).positive
    columns = [
        pa.array(_weighted_means(prob_good, rows, line_counts)),
        to_lists(prob_good, line_counts),
    ]
    return pa.StructArray.from_arrays(columns, ["score", "line_scores"])
