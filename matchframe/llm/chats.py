"""Reconstruct chats from threads of messages that quote each other, using only the DataFrame API.

The input columns are `conv_id` (the thread or mailbox within which messages may quote each other),
`turn` (the message order), `role` and `text`. Quoted passages are hashed and joined to the latest
earlier message that contains them unquoted. A message's parent is the message it quotes most, at
the outermost quote level with a match; a common phrase inside a long external quote does not count
as a match. The resulting reply trees are split into chats, with quotes removed, in which each turn
replies to the previous one.

Null text is treated as empty, a null role becomes `unknown`, null turns sort last, and rows with a
null `conv_id` form one regular thread. Duplicate rows are dropped. Different messages with the same
turn are ordered by content hash. Long messages are parsed and kept without truncation. Other
columns are ignored, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm.documents import sanitise_text
from matchframe.llm.quotes import (
    hash_passage_units,
    extract_unquoted_text,
    parse_passages,
)
from matchframe.llm.staging import stage
from matchframe.session import MAX_GROUP_ROWS, setting

# ChatML template for one turn, formatted with its role and text.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
MAX_TURNS = 256
# Minimum fraction of a quoted passage that a message must match to count as its source.
MIN_QUOTE_SHARE = 0.25

_LAST_TURN = 2**63 - 1
_TURNS_PER_BUCKET = 1 << 12
_NO_QUOTE = 2**31 - 1


def build_chats(
    messages: DataFrame,
    template: str = CHAT_TEMPLATE,
    max_turns: int = MAX_TURNS,
    follow_unquoted: bool = True,
) -> DataFrame:
    """Return one row per chat part: conv_id, chat_id, part, turns and text rendered by `template`.

    The first reply to a message continues its chat. Each later reply starts a new chat that begins
    with the parent message. Chats longer than `max_turns` are split into parts numbered from 0.
    Consecutive parts overlap by one turn, so every reply appears with its parent. A message with
    no matched quote replies to the previous message if `follow_unquoted` is set, and otherwise
    starts a new chat. Each turn is a struct of turn, role, text and `quoted`, which indicates
    whether it was linked to its parent by a quote.
    """
    if max_turns < 2:
        raise ValueError("a part must hold a message and its reply")
    parsed = _parse_messages(messages)
    with stage(parsed) as staged_messages:
        links = stage(_find_reply_links(staged_messages, follow_unquoted)).rows
        turns = staged_messages.select(
            "id", "turn", "role", extract_unquoted_text(F.col("passages")).alias("text")
        )
        turns = stage(turns.join(links, "id", "left")).rows

    quoted = F.coalesce("quoted", F.lit(False)).alias("quoted")
    turn = F.struct("turn", "role", "text", quoted).alias("turn")
    stride = max_turns - 1
    parts = F.expr(
        f"explode(sequence(greatest(place - 1, 0) DIV {stride}, place DIV {stride}))"
    )
    chats = (
        _compute_chat_positions(turns.select("id", "parent"))
        .join(turns, "id")
        .withColumn("part", parts)
        .groupBy("head", "part")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", turn)))["turn"].alias("turns")
        )
        .where("part = 0 OR size(turns) > 1")
    )
    formatted_turns = F.transform(
        "turns", lambda t: F.format_string(template, t["role"], t["text"])
    )
    return chats.select(
        "head.conv_id",
        F.xxhash64("head").alias("chat_id"),
        "part",
        "turns",
        F.array_join(formatted_turns, "").alias("text"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages, parse their passages and add an `id` that sorts in message order."""
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role")
    turn = F.col("turn").cast("long")
    deduplicated = messages.select(
        "conv_id", turn, role, sanitise_text().alias("text")
    ).distinct()
    message_id = F.struct(
        "conv_id",
        F.coalesce(turn, F.lit(_LAST_TURN)).alias("position"),
        F.xxhash64("role", "text").alias("digest"),
    )
    passages = parse_passages(F.col("text")).alias("passages")
    return deduplicated.select(message_id.alias("id"), "turn", "role", passages)


def _find_reply_links(messages: DataFrame, follow_unquoted: bool) -> DataFrame:
    """Return each reply's `id`, its `parent`, and whether it `quoted` that parent."""
    units = messages.select("id", F.inline("passages"))
    units = units.select("id", "level", F.inline(hash_passage_units(F.col("text"))))
    if follow_unquoted:
        # Fall back to the previous message: every message contains and quotes an empty passage.
        levels = F.explode(F.lit([0, _NO_QUOTE]))
        empty_unit = F.xxhash64(F.lit("")), F.lit(0), F.lit(1).cast("float")
        units = units.union(messages.select("id", levels, *empty_unit))
    with stage(units) as staged_units:
        matches = _with_quote_sources(
            with_buckets(staged_units, messages), _find_multi_bucket_threads(messages)
        )
        sums = [F.sum(name).alias(name) for name in ("chars", "share")]
        candidates = matches.groupBy("id", "level", "original").agg(*sums)
        candidates = stage(candidates.where(F.col("share") >= MIN_QUOTE_SHARE)).rows
    best = F.max(F.struct((-F.col("level")).alias("nearness"), "chars", "original"))
    return candidates.groupBy("id").agg(
        best["original"].alias("parent"),
        (best["nearness"] > -_NO_QUOTE).alias("quoted"),
    )


def with_buckets(units: DataFrame, messages: DataFrame) -> DataFrame:
    """Add a `bucket` column that splits each thread of `messages` into bounded `id` ranges.

    A bucket is a range of turns. If a range has too many messages, as can happen with a null
    `conv_id`, each of its turns is split further by message digest.
    """
    position = F.col("id.position")
    max_rows = setting(units.sparkSession, MAX_GROUP_ROWS)
    first_turn = position.bitwiseAND(-_TURNS_PER_BUCKET)
    turn_range = F.struct("id.conv_id", first_turn.alias("first_turn")).alias("stretch")
    part_counts = messages.groupBy(turn_range).agg(
        F.ceil(F.count("*") / max_rows).alias("parts")
    )
    skewed_ranges = stage(part_counts.where("parts > 1")).rows
    part = F.floor(F.col("id.digest") / 2.0**64 * F.col("parts"))
    turn = F.when(part.isNull(), first_turn).otherwise(position)
    bucket = F.struct(turn.alias("turn"), part.alias("part")).alias("bucket")
    joined = units.select("*", turn_range).join(skewed_ranges, "stretch", "left")
    return joined.select(*units.columns, bucket)


def _find_multi_bucket_threads(messages: DataFrame) -> DataFrame:
    """Return each `thread` that `with_buckets` may split into multiple buckets."""
    range_start = F.col("id.position").bitwiseAND(-_TURNS_PER_BUCKET)
    is_oversized = F.count("*") > setting(messages.sparkSession, MAX_GROUP_ROWS)
    threads = messages.groupBy(F.struct("id.conv_id").alias("thread"))
    flagged = threads.agg(
        ((F.min(range_start) < F.max(range_start)) | is_oversized).alias("divided")
    )
    return stage(flagged.where("divided").select("thread")).rows


def _with_quote_sources(units: DataFrame, multi_bucket_threads: DataFrame) -> DataFrame:
    """Match quoted units to their `original`, the latest earlier message containing them unquoted.

    Lookups are partitioned by `bucket` to limit skew when a passage recurs throughout a large
    thread. For `multi_bucket_threads`, a quote with no source in its own bucket falls back to the
    latest source in earlier buckets.
    """
    units = units.withColumn("passage", F.struct("id.conv_id", "hash"))
    latest_source = F.max(F.when(F.col("level") == 0, F.col("id")))

    def preceding_window(*order_by: Column | str, partition_by: list[str]) -> Window:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    multi_bucket_units = units.withColumn("thread", F.struct("id.conv_id")).join(
        multi_bucket_threads, "thread", "left_semi"
    )
    bucket_sources = multi_bucket_units.groupBy("passage", "bucket").agg(
        latest_source.alias("last")
    )
    fallback = (
        F.max("last")
        .over(preceding_window("bucket", partition_by=["passage"]))
        .alias("carried")
    )
    fallback = bucket_sources.select("passage", "bucket", fallback).where(
        "carried IS NOT NULL"
    )
    local_source = latest_source.over(
        preceding_window("id", F.desc("level"), partition_by=["passage", "bucket"])
    )
    return (
        units.withColumn("nearby", local_source)
        .where("level > 0")
        .join(fallback, ["passage", "bucket"], "left")
        .select(
            "id",
            "level",
            "chars",
            "share",
            F.coalesce("nearby", "carried").alias("original"),
        )
        .where("original IS NOT NULL")
    )


def _compute_chat_positions(links: DataFrame) -> DataFrame:
    """Return each message `id` with its position (`place`) in the chat keyed by message `head`.

    Positions are computed by pointer jumping: each iteration doubles the distance covered.
    """
    first_replies = (
        links.where("parent IS NOT NULL").groupBy("parent").agg(F.min("id").alias("id"))
    )
    is_first_reply = F.col("previous").isNotNull()
    chain = links.join(first_replies.toDF("previous", "id"), "id", "left").select(
        "id",
        F.when(~is_first_reply, F.col("parent")).alias("opener"),
        F.coalesce("previous", "id").alias("head"),
        F.col("parent").isNotNull().cast("long").alias("place"),
        is_first_reply.alias("climbing"),
    )
    chain = stage(chain).rows
    branch_parents = chain.where("opener IS NOT NULL").select(
        "opener", "head", F.lit(0)
    )
    chain, current_stage = chain.drop("opener"), None
    while not (unresolved := chain.where("climbing")).isEmpty():
        ancestors = chain.toDF("head", "further", "distance", "still_climbing")
        updated = unresolved.join(ancestors, "head").select(
            "id", "further", F.col("place") + F.col("distance"), "still_climbing"
        )
        previous_stage = current_stage
        current_stage = stage(chain.where("NOT climbing").union(updated))
        chain = current_stage.rows
        if previous_stage:
            previous_stage.discard()
    return chain.select("id", "head", "place").union(branch_parents)
