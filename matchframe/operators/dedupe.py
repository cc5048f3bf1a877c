"""Deduplicate ingestion logs to one row per key.

Spark applies aggregates and a `row_number() = 1` filter within each input partition before the
shuffle, so even a key with millions of duplicates shuffles only one row per task.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

KEY_HASH = "_key_hash"


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row for each key, ordered by the SQL expression `order_by`."""
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently ingested row for each key."""
    return first_per_key(df, keys, "ingest_seq DESC")


def earliest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the earliest ingested row for each key."""
    return first_per_key(df, keys, "ingest_seq")


def stack(logs: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union several logs, nesting each row's non-key columns in a struct named after its log."""
    payload = f"struct(* EXCEPT ({', '.join(keys)}))"
    dfs = [
        df.selectExpr(
            *keys,
            *[f"{payload if alias == name else 'NULL'} AS {alias}" for alias in logs],
        )
        for name, df in logs.items()
    ]
    return reduce(DataFrame.union, dfs)


def latest_per_key_and_log(
    stacked_df: DataFrame, keys: Sequence[str], log_names: Iterable[str]
) -> DataFrame:
    """Return each log's latest row, or null, for every key in the output of `stack`.

    A single aggregation replaces deduplicating each log and joining the results.
    """
    latest_exprs = [
        F.expr(f"max_by({name}, {name}.ingest_seq) AS {name}") for name in log_names
    ]
    return group_by_hashed_key(stacked_df, keys).agg(*latest_exprs).drop(KEY_HASH)


def group_by_hashed_key(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by `KEY_HASH` followed by `keys` to speed up sort-based aggregation of whole rows.

    Sorting is fast when the key's eight-byte prefix is selective, which a league name is not.
    """
    return df.groupBy(F.expr(f"xxhash64({', '.join(keys)}) AS {KEY_HASH}"), *keys)
