"""Byte-level BPE encoding and decoding of DataFrames, without a shuffle.

Token ids match those of the tokenizers library without added special tokens, truncation or padding;
see `merge_trees` for the algorithm. Each input row produces one output row, even if its id is null
or duplicated. Null or empty text produces no tokens. Texts are encoded in full, using memory
proportional to their length. Empty input returns an empty DataFrame.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.batches import map_batches
from matchframe.llm.documents import doc_id, text_bytes
from matchframe.llm.vocabulary import Vocabulary


def encode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, returning `doc_id` and `token_ids`."""

    def encode_batch(batch):
        yield batch["doc_id"], vocabulary.encode(batch["data"]).by_text()

    texts_df = documents_df.select(doc_id(), text_bytes())
    return map_batches(texts_df, encode_batch, "doc_id long, token_ids array<int>")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and `text`.

    Null arrays and unknown token ids produce no text.
    """

    def decode_batch(batch):
        yield batch["doc_id"], vocabulary.decode(batch["token_ids"])

    token_ids_df = encoded_df.select(doc_id(), F.col("token_ids").cast("array<int>"))
    return map_batches(token_ids_df, decode_batch, "doc_id long, text string")


def encode_and_decode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each document in one pass, returning `doc_id`, `token_ids` and `text`."""

    def round_trip_batch(batch):
        token_ids = vocabulary.encode(batch["data"]).by_text()
        yield batch["doc_id"], token_ids, vocabulary.decode(token_ids)

    texts_df = documents_df.select(doc_id(), text_bytes())
    return map_batches(
        texts_df, round_trip_batch, "doc_id long, token_ids array<int>, text string"
    )
