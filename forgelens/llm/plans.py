"""Plans that run each operator with production settings on a directory of ``NAME.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding). When an operator's output is large, its plan returns checksums
and counts instead, which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.llm.frames import text_bytes
from forgelens.llm.language import fit_language_model, identify_languages
from forgelens.llm.line_quality import fit_line_quality, score_quality
from forgelens.llm.mixing import MixPlan, plan_mix
from forgelens.llm.near_duplicates import find_near_duplicate_groups
from forgelens.llm.neighbours import build_index, search_index
from forgelens.llm.packing import (
    DEFAULT_SEQUENCE_LENGTH,
    pack_pieces,
    estimate_pool_count,
)
from forgelens.llm.quality_rules import evaluate_quality
from forgelens.llm.secret_scan import PATTERN_KINDS, find_secrets, format_findings
from forgelens.llm.substrings import remove_repeated_substrings
from forgelens.llm.surrogates import replace_personal_data
from forgelens.llm.tokens import tokenize_into_pieces

SURROGATE_KEY_SETTING = "spark.forgelens.surrogates.secret"
# This key is public, so it provides no protection. Set your own for real data.
_TRIAL_SURROGATE_KEY = "trial"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    """Flag the third of all documents that is held out from training for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    return fold.eqNullSafe(1).alias("held_out")


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, cycling weights 3, 1, 2, with at most two epochs."""
    return plan_mix(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and the CRC-32 of its token ids."""
    docs = read_corpus_table(spark, data_dir)
    pieces = (
        tokenize_into_pieces(docs, DEFAULT_SEQUENCE_LENGTH)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, estimate_pool_count(docs))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with surrogates, using the key in ``SURROGATE_KEY_SETTING``."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return replace_personal_data(
        docs, spark.conf.get(SURROGATE_KEY_SETTING, _TRIAL_SURROGATE_KEY)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix takes from each document, and its source's target."""
    return plan_standard_mix(read_corpus_table(spark, data_dir)).report()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out(), "lang_pred", "score", "rejected"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a checksum of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_findings(filter_by_kind(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("secrets")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at Jaccard similarity 0.8 on 5-word shingles."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a line-level quality model fitted on the training labels."""
    docs = read_corpus_table(spark, data_dir)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    scored_df = score_quality(docs, fit_line_quality(docs, train_labels))
    return scored_df.select("doc_id", _is_held_out(), "score", "predicted")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much text repeats 50+ bytes of an earlier document, and a checksum of the rest."""
    num_bytes = F.length(text_bytes()).cast("bigint")
    return remove_repeated_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the weighted quality rules."""
    return evaluate_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )
