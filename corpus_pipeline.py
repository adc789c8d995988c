"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output and the table directory. All but the
last return the ``documents`` schema and preserve any extra columns, regardless of name. Every stage
processes text of any length without truncation, accepts nulls in all columns, and returns an empty
DataFrame for empty input.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.llm.frames import save_and_release_shuffles
from forgelens.llm.language import drop_rejected, fit_language_model
from forgelens.llm.near_duplicates import drop_near_duplicates
from forgelens.llm.packing import pack_documents
from forgelens.llm.plans import read_corpus_table, plan_standard_mix
from forgelens.llm.secret_scan import redact_secrets
from forgelens.session import build_session
from forgelens.store.scratch import scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not match any of the languages labelled in the corpus.

    Null, empty and other texts without letters are also dropped. Rows with a null ``lang`` are
    scored but excluded from training. Duplicate rows are kept or dropped together, and a text
    exactly at the threshold is kept.
    """
    return drop_rejected(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Null ids sort last, and identical rows are reduced to one. The 0.8 similarity threshold is
    inclusive. A text that is null or has no words forms its own cluster.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``.

    All rows are kept, including duplicates. Overlapping matches are replaced by a single mask, and
    null text stays null.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share.

    A null source is treated as its own source, and null or empty text counts as zero words. Rows
    with the same id are sampled together.
    """
    return plan_standard_mix(docs).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks, with their token ids, into 2048-token sequences.

    All rows are packed, including duplicates. Null or empty text yields a single end token. Among
    chunks of equal length, the one with the smaller id is placed first.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each to Parquet in scratch space."""
    docs = read_corpus_table(spark, sf_dir)
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = save_and_release_shuffles(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
