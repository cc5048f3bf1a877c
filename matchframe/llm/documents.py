"""Helpers for the documents table: text sanitisation, join keys, deduplication and filtering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from matchframe.llm.staging import split_hot_keys, stage
from matchframe.operators.dedupe import first_per_key

KEY_TYPE = "struct<doc_id: long, digest: long>"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def text_bytes(text: Column | str = "text") -> Column:
    return sanitise_text(text).cast("binary").alias("data")


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows with duplicate or null IDs by content."""
    # Cast to nullable fields to match stored keys. Otherwise joins would need an extra shuffle.
    return (
        F.struct(doc_id(), F.xxhash64(sanitise_text(), *extra_cols))
        .cast(KEY_TYPE)
        .alias("key")
    )


def key_order() -> Column:
    """Return a sort key that orders rows by the ID in `key`, nulls last."""
    return F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")


def deduplicate_documents(documents: DataFrame, key: Column) -> DataFrame:
    """Return one full input `row` per `key`: the first when sorted by its other atomic columns.

    IDs are counted without reading the text column, and only rows with duplicate IDs are shuffled.
    """
    row_struct = F.struct("*")
    atomic_cols = [
        row_struct[field.name]
        for field in documents.drop("text").schema
        if isinstance(field.dataType, AtomicType)
        and documents.columns.count(field.name) == 1
    ]
    sort_key = F.struct(F.isnull("text"), *atomic_cols)
    id_struct = F.struct(doc_id()).alias("identity")
    rows = documents.select(
        key, id_struct, row_struct.alias("row"), sort_key.alias("order")
    )
    rows, duplicate_id_rows = split_hot_keys(rows, "identity", F.count("*"), 1)
    if duplicate_id_rows is not None:
        rows = rows.union(first_per_key(duplicate_id_rows, ["key"], "`order`"))
    return rows.select("key", "row")


def drop_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate documents and drop those whose `document_key` is in `keys`, keeping all columns.

    The keys are staged so Spark knows their size and can broadcast a small set instead of
    shuffling the text.
    """
    rows = deduplicate_documents(documents, document_key())
    return rows.join(stage(keys.select("key")).rows, "key", "left_anti").select("row.*")
