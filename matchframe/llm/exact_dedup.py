"""Exact deduplication by content-defined chunking, using only the DataFrame API.

Chunk boundaries depend on a hash of two adjacent words, so identical passages produce identical
chunks at any offset. A chunk's ID is the location of the first occurrence of its exact content:
hashes are only used for partitioning, never to establish equality. A document's manifest (the
`recipe` column) is its ordered list of chunk IDs, and two texts are equal if and only if their
manifests are. Text is therefore shuffled once, in small chunks; later steps only shuffle manifests.

Runs of ASCII whitespace are collapsed to one space before comparison; text is not trimmed. Null and
empty texts are equal. Each duplicate group keeps its smallest ID, with nulls sorted last. Rows with
the same ID and text are reported once, but all count towards `group_size`. Empty input produces
empty output. Long texts are compared in full and shuffled in chunks like any other text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm.documents import (
    document_key,
    drop_documents,
    key_order,
    sanitise_text,
)
from matchframe.llm.expressions import let, split_into_runs
from matchframe.llm.staging import split_hot_keys, stage

MEAN_CHUNK_WORDS = 256
MAX_CHUNK_CHARS = 16_384
# Chunks with more occurrences than this are hot keys and are not shuffled to a single task.
HOT_KEY_THRESHOLD = 256

DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY text)
"""


def normalise_whitespace(text: Column) -> Column:
    """Collapse ASCII whitespace runs to one space. Single spaces, the common case, are skipped."""
    return F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def split_content_defined_chunks(
    text: Column, mean_words: int = MEAN_CHUNK_WORDS
) -> Column:
    """Split text into one or more chunks that concatenate back to the original."""

    def chunk_words(words: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return F.xxhash64(F.get(words, i - 1), F.get(words, i)) % mean_words == 0

        def join_words(run: Column, index: Column) -> Column:
            return F.concat(F.when(index > 0, " ").otherwise(""), F.concat_ws(" ", run))

        return F.transform(split_into_runs(words, is_boundary), join_words)

    def split_oversized(chunk: Column) -> Column:
        # Use a possessive quantifier, or Java recurses where BMP and non-BMP characters alternate.
        parts = F.regexp_extract_all(chunk, F.lit(f"(?s).{{1,{MAX_CHUNK_CHARS}}}+"), 0)
        return F.when(F.octet_length(chunk) > MAX_CHUNK_CHARS, parts).otherwise(
            F.array(chunk)
        )

    return F.flatten(F.transform(let(F.split(text, " "), chunk_words), split_oversized))


def build_chunk_manifests(
    documents: DataFrame, mean_words: int = MEAN_CHUNK_WORDS
) -> DataFrame:
    """Return each document's `key`, manifest (`recipe`), row count (`n_rows`) and `text_sha256`."""
    texts = documents.select(
        document_key(), normalise_whitespace(sanitise_text()).alias("text")
    )
    chunked = texts.select(
        "key",
        F.sha2("text", 256).alias("text_sha256"),
        split_content_defined_chunks(F.col("text"), mean_words).alias("chunks"),
    )
    occurrences = chunked.select(
        "*", F.posexplode_outer("chunks").alias("position", "chunk")
    ).select(
        "key",
        "position",
        "chunk",
        F.xxhash64("chunk").alias("hash"),
        F.when(F.col("position") == 0, F.col("text_sha256")).alias("text_sha256"),
    )
    with stage(occurrences) as chunks:
        ordered_chunks = F.sort_array(F.collect_set(F.struct("position", "chunk_id")))
        manifests = (
            assign_chunk_ids(chunks)
            .groupBy("key")
            .agg(
                ordered_chunks["chunk_id"].alias("recipe"),
                F.count("text_sha256").alias("n_rows"),
                F.max("text_sha256").alias("text_sha256"),
            )
        )
        return stage(manifests).rows


def assign_chunk_ids(chunks: DataFrame) -> DataFrame:
    """Replace `chunk` and `hash` with `chunk_id`, the first (key, position) with equal content."""
    content_cols = ["hash", "chunk"]
    first_occurrence = F.min(F.struct("key.*", "position"))
    regular_rows, hot_rows = split_hot_keys(
        chunks, "hash", F.count("*"), HOT_KEY_THRESHOLD
    )
    with_ids = regular_rows.withColumn(
        "chunk_id", first_occurrence.over(Window.partitionBy(*content_cols))
    )
    if hot_rows is not None:
        hot_chunk_ids = stage(
            hot_rows.groupBy(*content_cols).agg(first_occurrence.alias("chunk_id"))
        ).rows
        with_ids = with_ids.unionByName(hot_rows.join(hot_chunk_ids, content_cols))
    return with_ids.drop(*content_cols)


def find_duplicate_groups(
    documents: DataFrame, mean_words: int = MEAN_CHUNK_WORDS
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 (normalised text) per document."""
    resolved = _resolve_duplicates(build_chunk_manifests(documents, mean_words))
    return resolved.select("key.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    documents: DataFrame, mean_words: int = MEAN_CHUNK_WORDS
) -> DataFrame:
    """Return one unmodified row for each distinct text."""
    resolved = _resolve_duplicates(build_chunk_manifests(documents, mean_words))
    return drop_documents(documents, resolved.where("NOT kept"))


def _resolve_duplicates(manifests: DataFrame) -> DataFrame:
    groups = manifests.groupBy("recipe").agg(
        F.min(key_order())["key"].alias("keeper"), F.sum("n_rows").alias("members")
    )
    canonical_key = F.coalesce("keeper", "key")
    return manifests.join(
        stage(groups.where("members > 1")).rows, "recipe", "left"
    ).select(
        "key",
        canonical_key["doc_id"].alias("keep_id"),
        F.coalesce("members", "n_rows").alias("group_size"),
        (canonical_key == F.col("key")).alias("kept"),
        "text_sha256",
    )
