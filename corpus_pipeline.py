"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last return rows of the documents table, preserving any extra columns regardless of their names.

Every stage treats null text as empty, processes long texts without truncation, and returns an
empty DataFrame for empty input. Null ids sort last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm import bpe, exact_dedup, mixing, quality, simhash
from matchframe.llm.documents import read_table
from matchframe.llm.queries import SOURCE_WEIGHTS, quality_model
from matchframe.llm.staging import stage
from matchframe.llm.vocabulary import Vocabulary


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier trained on the labels in `sf_dir`.

    Predictions depend only on the text, so duplicate rows are either all kept or all dropped.
    """
    return quality.drop_low_quality_documents(docs, quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster of SimHash fingerprints.

    Texts without words form a single cluster. Identical rows are also deduplicated.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight; upsampled copies keep the original id.

    Null is treated as a separate source. Duplicate rows are each included in the sampling, and
    texts without words are kept once.
    """
    return mixing.mix(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token count, token ids (empty for empty text) and decoded text SHA-256."""
    return bpe.encode_and_decode(docs, Vocabulary.load()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output in a staging table."""
    docs = read_table(spark, sf_dir)
    previous_table = None
    for _, transform in STAGES:
        staged_table = stage(transform(spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs = staged_table.rows
        previous_table = staged_table
    return docs
