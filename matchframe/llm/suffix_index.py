"""An incremental suffix array index using the logarithmic method (Bentley and Saxe, 1980).

Level k is the sparse suffix array of 2**k batches, and there is at most one level of each size. A
new batch gets its own array, which is joined to every level to find suffixes with a common prefix.
Levels of equal size are then merged, like carries in a binary counter, so an entry is rewritten
log2(batches) times. All levels are tables with the same bucketing and sort order, so scans and
merges run as sort-merge joins without a shuffle.
"""

import json
import uuid
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm.documents import document_key, text_bytes
from matchframe.llm.staging import frugal_writes, stage
from matchframe.llm.suffix_arrays import (
    EXCERPT_COLUMNS,
    EXCERPT_SCHEMA,
    AnchorSampling,
    sort_blocks,
)
from matchframe.sources.folders import Folder

_STATE_FILE = "index.json"
# `tied` entries have been reported as matches; only the `first` entry of a prefix is scanned.
_LEVEL_SCHEMA = f"prefix binary, {EXCERPT_SCHEMA}, tied boolean, first boolean"


class SuffixIndex:
    """An index in `folder` for repeats of at least `length` bytes. Texts are not copied into it.

    Each batch writes a new version folder that is committed only once complete, so an interrupted
    `add` is safe to retry. Superseded levels are left for a retention job. `shards` is the bucket
    count. It is fixed by the first batch and defaults to the session's shuffle partitions; size it
    for the final corpus.
    """

    def __init__(self, folder: Folder, length: int, shards: int | None = None):
        if length < 1:
            raise ValueError("length must be positive")
        self.sampling = AnchorSampling(length)
        self._folder, self._spark = folder, folder.spark
        shards = shards or int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        self._state = {"length": length, "shards": shards, "batches": {}, "levels": []}
        if latest := folder.latest_version(_STATE_FILE):
            self._state = json.loads(latest.read_text(_STATE_FILE))
        if self._state["length"] != length:
            raise ValueError(
                f"{folder.path} indexes repeats of {self._state['length']} bytes"
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, largest first."""
        return [size for size, _ in self._state["levels"]]

    @property
    def batches(self) -> list[str]:
        """The names of the indexed batches, oldest first."""
        return list(self._state["batches"])

    def add(self, batch_name: str, documents: DataFrame) -> None:
        """Index a batch of new documents. Does nothing if `batch_name` is already indexed."""
        if batch_name in self._state["batches"]:
            return
        version = self._folder.next_version()
        levels = list(self._state["levels"])
        texts = documents.select(document_key(), text_bytes())
        with frugal_writes(self._spark), ExitStack() as cleanup:
            blocks = cleanup.enter_context(stage(sort_blocks(texts, self.sampling)))
            size, path = 1, (version / "level-1").path
            new_level = self._write(
                _build_suffix_array(blocks, self._state["shards"]), path, cleanup
            )
            old_levels = [
                self._spark.table(self._register(level_path, cleanup))
                for _, level_path in levels
            ]

            match_dfs = [
                new_level.where("tied").select(*EXCERPT_COLUMNS),
                *(_scan(new_level, level) for level in old_levels),
            ]
            matches = reduce(DataFrame.union, match_dfs).withColumn(
                "settled", F.lit(False)
            )
            block_matches = blocks.where("tied OR settled").select(*matches.columns)
            matches.union(block_matches).write.parquet((version / "matches").path)

            while levels and levels[-1][0] == size:
                size += levels.pop()[0]
                path = (version / f"level-{size}").path
                new_level = self._write(
                    _merge(new_level, old_levels.pop()), path, cleanup
                )

        batches = self._state["batches"] | {batch_name: (version / "matches").path}
        state = self._state | {"batches": batches, "levels": [*levels, (size, path)]}
        version.write_text(_STATE_FILE, json.dumps(state))
        self._state = state

    def matches(self, batches: list[str] | None = None) -> DataFrame:
        """Return candidate excerpts, possibly with duplicates, and confirmed (`settled`) repeats.

        If `batches` is given, return only the matches found when those batches were added. The
        matched excerpts themselves may belong to any batch.
        """
        names = self.batches if batches is None else batches
        reader = self._spark.read.schema(f"{EXCERPT_SCHEMA}, settled boolean")
        return reader.parquet(*[self._state["batches"][name] for name in names])

    def _register(self, path: str, cleanup: ExitStack) -> str:
        """Register a level as an external table until cleanup, as Spark keeps bucketing in its catalog."""
        table = f"suffix_level_{uuid.uuid4().hex}"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({_LEVEL_SCHEMA}) USING parquet "
            "OPTIONS ('parquet.enable.dictionary' = 'false') "
            f"CLUSTERED BY (prefix) SORTED BY (prefix) INTO {self._state['shards']} BUCKETS "
            f"LOCATION '{location}'"
        )
        cleanup.callback(self._spark.sql, f"DROP TABLE {table}")
        return table

    def _write(self, entries: DataFrame, path: str, cleanup: ExitStack) -> DataFrame:
        table = self._register(Folder(self._spark, path).created().path, cleanup)
        entries.write.insertInto(table)
        return self._spark.table(table)


def _build_suffix_array(blocks: DataFrame, shards: int) -> DataFrame:
    """Combine a batch's sorted blocks into one suffix array, flagging entries that share a prefix."""
    prefix_window = Window.partitionBy("prefix").orderBy(*EXCERPT_COLUMNS)
    is_first = F.row_number().over(prefix_window) == 1
    is_tied = (
        F.col("tied") | ~is_first | F.lead("start").over(prefix_window).isNotNull()
    )
    entries = blocks.where("prefix IS NOT NULL").repartition(shards, "prefix")
    return entries.select(
        "prefix", *EXCERPT_COLUMNS, is_tied.alias("tied"), is_first.alias("first")
    )


def _join_on_prefix(new_level: DataFrame, old_level: DataFrame, how: str) -> DataFrame:
    def select_entries(level: DataFrame, alias: str) -> DataFrame:
        return level.where("first").select(
            "prefix", F.struct(*EXCERPT_COLUMNS, "tied").alias(alias)
        )

    return (
        select_entries(new_level, "new")
        .hint("merge")
        .join(select_entries(old_level, "old"), "prefix", how)
    )


def _scan(new_level: DataFrame, old_level: DataFrame) -> DataFrame:
    """Return the previously unreported entries whose prefix occurs in both levels."""
    matched = _join_on_prefix(new_level, old_level, "inner").select(
        F.inline(F.array("new", "old"))
    )
    return matched.where("NOT tied").select(*EXCERPT_COLUMNS)


def _merge(new_level: DataFrame, old_level: DataFrame) -> DataFrame:
    merged = _join_on_prefix(new_level, old_level, "full").withColumn(
        "entry", F.coalesce("old", "new")
    )
    is_tied = F.col("entry.tied") | (F.isnotnull("old") & F.isnotnull("new"))
    excerpt_columns = [F.col("entry")[name].alias(name) for name in EXCERPT_COLUMNS]
    return merged.select(
        "prefix", *excerpt_columns, is_tied.alias("tied"), F.lit(True).alias("first")
    )
