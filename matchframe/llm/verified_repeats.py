"""Incremental verification of repeats, so that a new batch only requires checking its own matches.

Adding documents never invalidates a repeat, so verified spans are append-only. The deduplicated
bytes of the matched excerpts are stored alongside them. An update fetches the excerpts of the new
matches, and compares them with each other and with the stored excerpts that share a core hash.

The spans cover the same bytes as `repeats.find_repeated_spans`, including for null, empty and very
long texts and for null or duplicate ids. A row that reappears in a later batch counts as a
duplicate of the earlier one. Other columns are ignored, and an index without batches has no spans.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm import repeats
from matchframe.llm.staging import frugal_writes, stage
from matchframe.llm.suffix_index import SuffixIndex
from matchframe.sources.folders import Folder

_STATE_FILE = "verified.json"


class VerifiedRepeats:
    """The verified repeated spans of `index`, stored in a separate `folder`.

    Each update writes a version folder that is committed only once complete, so an interrupted
    update is safe to retry.
    """

    def __init__(self, folder: Folder, index: SuffixIndex):
        self._folder, self._index = folder, index
        self._state = {"batches": [], "versions": []}
        if latest := folder.latest_version(_STATE_FILE):
            self._state = json.loads(latest.read_text(_STATE_FILE))
        if not set(self._state["batches"]) <= set(index.batches):
            raise ValueError(f"{folder.path} holds the repeats of another index")

    def update(
        self, documents: DataFrame, hot_key_threshold: int = repeats.HOT_KEY_THRESHOLD
    ) -> None:
        """Verify the batches added since the last update.

        `documents` must contain the rows of all batches. It is scanned once to fetch the excerpts
        of the new matches.
        """
        new_batches = sorted(set(self._index.batches) - set(self._state["batches"]))
        if not new_batches:
            return
        version = self._folder.next_version()
        matches = self._index.matches(new_batches)
        settled_spans = matches.where("settled").select("key", "start", "size")
        fetched = repeats.fetch_excerpts(matches.where("NOT settled"), documents)
        with frugal_writes(self._folder.spark), stage(fetched) as new_excerpts:
            with stage(self._rivals(new_excerpts)) as candidates:
                verified_spans = repeats.compare_excerpts(
                    new_excerpts.union(candidates),
                    self._index.sampling,
                    hot_key_threshold,
                )
                settled_spans.union(verified_spans).write.parquet(
                    (version / "spans").path
                )
            # Deduplicate: every window of identical excerpts is already a repeat, so one copy is enough.
            unique_excerpts = new_excerpts.groupBy("lead", "data").agg(
                F.min(F.struct("key", "start")).alias("at")
            )
            unique_excerpts.select("at.*", "lead", "data").write.parquet(
                (version / "excerpts").path
            )
        versions = [*self._state["versions"], version.path]
        state = {"batches": self._index.batches, "versions": versions}
        version.write_text(_STATE_FILE, json.dumps(state))
        self._state = state

    def spans(self) -> DataFrame:
        """Return the spans (key, start, size) for `repeats.remove_spans`, as of the last update."""
        return self._read("spans", repeats.SPAN_SCHEMA)

    def _rivals(self, new_excerpts: DataFrame) -> DataFrame:
        """Return distinct stored excerpts that share a core hash with `new_excerpts` but are not in it."""
        core_hash = repeats.core_hash(self._index.sampling)
        new_hashes = stage(new_excerpts.select(core_hash).distinct()).rows
        stored = self._read("excerpts", repeats.FETCHED_EXCERPT_SCHEMA).select(
            "*", core_hash
        )
        return (
            stored.join(new_hashes, "core", "left_semi")
            .select(*new_excerpts.columns)
            .subtract(new_excerpts)
        )

    def _read(self, dataset: str, schema: str) -> DataFrame:
        paths = [f"{version}/{dataset}" for version in self._state["versions"]]
        return self._folder.spark.read.schema(schema).parquet(*paths)
