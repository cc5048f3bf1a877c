"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.session import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row place data size hash chunk recipe value copies copy group score count".split()

_SYLLABLES = "ka lo mi ne ra tu shi pol é ñu ß ver on at".split()


def prose(seed: object, words: int) -> str:
    """Generate deterministic text from pseudo-words, with punctuation and line breaks."""
    rng, parts = random.Random(str(seed)), []
    for _ in range(words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        starts_sentence = not parts or parts[-1][-2] == "."
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(parts).rstrip(" ,.\n") + "."


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering null, blank and very long texts, ties, and null or duplicate IDs."""
    return [
        (101, None),
        (102, ""),
        (103, " \t\n\x0b\x0c\r "),
        (104, prose("long", 12_000)),
        (105, "x" * 40_000),
        (106, "日本語の文 🙂🙂 \x00 tail \x85"),
        (107, prose("twice", 80)),
        (107, prose("twice", 80)),
        (108, prose("one id", 70)),
        (108, prose("two texts", 70)),
        (None, prose("no id", 60)),
        (None, None),
        (-(2**63), prose("no id", 60)),
    ]


def make_documents_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame with a few partitions and extra columns that test for name collisions."""
    df = create_local_dataframe(spark, rows, schema).coalesce(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, so that results with nulls and duplicates can be compared."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def min_non_null(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
