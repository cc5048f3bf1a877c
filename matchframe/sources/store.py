"""Keyed Parquet tables with atomic commits and upserts.

Plain Parquet cannot be overwritten while it is being read, and an interrupted overwrite loses
rows. Each commit therefore writes added or rewritten rows to new partitions and, as its last step,
a manifest of the partitions that now make up the table. Incomplete commits are never visible, and
no files are deleted. Only one job may write to a table at a time.

Apart from the manifest, a table is ordinary partitioned Parquet. Reads pass Spark all committed
partitions and a filter on the partition columns, and rely on partition pruning.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from matchframe.operators.dedupe import latest_per_key
from matchframe.session import TABLE_BUCKETS, setting
from matchframe.sources.folders import Folder
from matchframe.sources.scratch import checkpoint

_MANIFEST_FILE = "_contents.json"
_PARTITION_COLUMNS = _VERSION, _PART, _ZONE, _BUCKET = (
    "in_version",
    "in_part",
    "in_zone",
    "in_bucket",
)
# Partition value for nulls and for strings that are unsafe as folder names.
_DEFAULT_PARTITION = "_"


@dataclass(frozen=True)
class _Manifest:
    schema: StructType
    folders: list[str]
    buckets: int = 1


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table in `folder` whose rows are identified by `keys`."""

    folder: Folder
    keys: Sequence[str]
    partition_by: str | None = None
    """A low-cardinality SQL expression to partition by, used by `between` for range scans."""
    sort_by: Sequence[str] = ()
    """Sort order within files. When set, the input's partitioning determines the file layout."""
    dictionaries: bool = True
    """Whether to use dictionary encoding, which doubles write time if values do not repeat."""
    bucket_by: Sequence[str] = ()
    """SQL expressions over the keys that are hashed to assign a bucket; see `TABLE_BUCKETS`."""
    zone_by: str | None = None
    """A time-correlated SQL expression over the keys, so that daily loads scan few stored rows."""

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        latest = self.folder.latest_version(_MANIFEST_FILE)
        return latest.number if latest else 0

    def read(self) -> DataFrame:
        """Read the current snapshot; later commits are not visible in the returned DataFrame."""
        return self._scan(self._stored()).drop(*_PARTITION_COLUMNS)

    def between(self, first: str | None, last: str | None) -> DataFrame:
        """Read rows whose `partition_by` string is in an inclusive range; None means unbounded."""

        def is_in_range(value: Column) -> Column:
            return F.lit(first is None or value >= first) & F.lit(
                last is None or value <= last
            )

        candidate_rows = self._scan(self._stored()).where(
            is_in_range(F.col(_PART)) | (F.col(_PART) == _DEFAULT_PARTITION)
        )
        return candidate_rows.where(
            is_in_range(F.expr(f"string({self.partition_by})"))
        ).drop(*_PARTITION_COLUMNS)

    def read_or_empty(self, template: DataFrame) -> DataFrame:
        """Read the table if it exists, or return an empty DataFrame with `template`'s schema."""
        return self.read() if self.exists() else template.limit(0)

    def near(self, rows: DataFrame) -> DataFrame:
        """Read only the zones and buckets that `rows` map to, which hold all possible matches."""
        return self._near(rows, self._stored()).drop(*_PARTITION_COLUMNS)

    def live_folders(self) -> list[str]:
        """Return the current snapshot's partition paths. A retention job may delete all others."""
        manifest = self._contents()
        return (
            [(self._rows / name).path for name in manifest.folders] if manifest else []
        )

    def replace(self, rows: DataFrame, *extra_batches: DataFrame) -> None:
        """Overwrite the table in one commit, writing `rows` and then same-schema `extra_batches`."""
        manifest = self._empty(rows)
        self._commit(
            [self._gathered(batch, manifest) for batch in (rows, *extra_batches)],
            manifest,
        )

    def absent(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose key is not in the table."""
        if not self.exists():
            return rows
        return rows.join(
            self.near(rows).select(*self.keys), list(self.keys), "left_anti"
        )

    def append(self, rows: DataFrame, *extra_batches: DataFrame) -> None:
        """Append `rows` and same-schema `extra_batches`, adding new columns without a rewrite."""
        manifest = self._contents() or self._empty(rows)
        existing_columns = set(manifest.schema.names)
        fields = [
            *manifest.schema,
            *[field for field in rows.schema if field.name not in existing_columns],
        ]
        batches = [self._gathered(batch, manifest) for batch in (rows, *extra_batches)]
        self._commit(batches, replace(manifest, schema=StructType(fields)))

    def insert_absent(self, rows: DataFrame) -> None:
        """Insert the `rows` whose key is not in the table. `rows` must be unique by key."""
        self.append(self.absent(rows))

    def upsert(self, rows: DataFrame) -> None:
        """Upsert `rows`, keeping the entire row with the highest `ingest_seq` for each key."""
        incoming_rows = latest_per_key(rows, self.keys)
        if not self.exists():
            # Deduplication already shuffled the rows into well-sized partitions; skip rebalancing.
            self._commit([incoming_rows], self._empty(incoming_rows))
            return
        manifest = self._stored()
        candidate_rows = self._near(rows, manifest)
        stored_seqs = candidate_rows.groupBy(*self.keys).agg(
            F.max("ingest_seq").alias("_stored_seq")
        )
        joined_rows = incoming_rows.join(stored_seqs, list(self.keys), "left")
        newer_rows = joined_rows.where(
            "_stored_seq IS NULL OR ingest_seq > _stored_seq"
        )
        changes = checkpoint(newer_rows.select(*rows.columns))
        self._swap(changes.select(*self.keys), changes, candidate_rows, manifest)

    def swap(self, delete_keys: DataFrame, rows: DataFrame) -> None:
        """Delete the stored rows that match `delete_keys` on all its columns, and insert `rows`.

        Only the partitions that contain matching rows are rewritten.
        """
        if manifest := self._contents():
            self._swap(delete_keys, rows, self._near(delete_keys, manifest), manifest)
        else:
            self.replace(rows)

    @property
    def _rows(self) -> Folder:
        return self.folder / "rows"

    def _swap(
        self,
        delete_keys: DataFrame,
        rows: DataFrame,
        candidate_rows: DataFrame,
        manifest: _Manifest,
    ) -> None:
        partition_path = F.format_string(
            "/".join(f"{name}=%s" for name in _PARTITION_COLUMNS), *_PARTITION_COLUMNS
        )
        matched_partitions = (
            candidate_rows.join(delete_keys, delete_keys.columns, "left_semi")
            .select(partition_path)
            .distinct()
        )
        affected_paths = [path for (path,) in matched_partitions.collect()]
        affected_rows = candidate_rows.where(partition_path.isin(affected_paths)).drop(
            *_PARTITION_COLUMNS
        )
        retained_rows = affected_rows.join(
            delete_keys, delete_keys.columns, "left_anti"
        )
        # Retained rows come from files that are already partitioned, so they are not rebalanced.
        new_rows = rows.unionByName(retained_rows.limit(0), allowMissingColumns=True)
        merged_rows = self._gathered(new_rows, manifest).unionByName(
            retained_rows, allowMissingColumns=True
        )
        unaffected_paths = list(set(manifest.folders) - set(affected_paths))
        self._commit(
            [merged_rows],
            _Manifest(merged_rows.schema, unaffected_paths, manifest.buckets),
        )

    def _empty(self, template: DataFrame) -> _Manifest:
        num_buckets = setting(self.folder.spark, TABLE_BUCKETS) if self.bucket_by else 1
        return _Manifest(template.schema, [], num_buckets)

    def _near(self, rows: DataFrame, manifest: _Manifest) -> DataFrame:
        if self.zone_by is None and manifest.buckets == 1:
            return self._scan(manifest)
        partition_key = F.concat_ws(
            "/", _sanitize_partition_value(self.zone_by), self._bucket(manifest.buckets)
        )
        target_partitions = [
            key for (key,) in rows.select(partition_key).distinct().collect()
        ]
        return self._scan(manifest).where(
            F.concat_ws("/", _ZONE, _BUCKET).isin(target_partitions)
        )

    def _bucket(self, num_buckets: int) -> Column:
        bucket_sql = f"pmod(xxhash64({', '.join(self.bucket_by)}), {num_buckets})"
        return _sanitize_partition_value(bucket_sql if num_buckets > 1 else None)

    def _placed(self, rows: DataFrame, num_buckets: int) -> DataFrame:
        values = (
            _sanitize_partition_value(self.partition_by),
            _sanitize_partition_value(self.zone_by),
            self._bucket(num_buckets),
        )
        partition_spec = zip(_PARTITION_COLUMNS[1:], values, strict=True)
        return rows.select("*", *[value.alias(name) for name, value in partition_spec])

    def _gathered(self, rows: DataFrame, manifest: _Manifest) -> DataFrame:
        """Rebalance `rows` by partition to avoid small files; skip sorted or unpartitioned tables."""
        if self.sort_by or not (
            self.partition_by or self.zone_by or manifest.buckets > 1
        ):
            return rows
        return (
            self._placed(rows, manifest.buckets)
            .hint("rebalance", *_PARTITION_COLUMNS[1:])
            .drop(*_PARTITION_COLUMNS)
        )

    def _write(
        self, rows: DataFrame, output_path: str, num_buckets: int, mode: str
    ) -> None:
        partition_columns = _PARTITION_COLUMNS[1:]
        output_rows = self._placed(rows, num_buckets)
        if self.sort_by:
            output_rows = output_rows.sortWithinPartitions(
                *partition_columns, *self.sort_by
            )
        writer = output_rows.write.option(
            "parquet.enable.dictionary", self.dictionaries
        )
        writer.partitionBy(*partition_columns).parquet(output_path, mode)

    def _commit(self, batches: Sequence[DataFrame], base_manifest: _Manifest) -> None:
        version_folder = self.folder.next_version().created()
        output_path = (self._rows / f"{_VERSION}={version_folder.number}").path
        for index, batch in enumerate(batches):
            self._write(
                batch,
                output_path,
                base_manifest.buckets,
                "append" if index else "error",
            )
        files = (
            self.folder.spark.read.schema(f"{_PART} string")
            .parquet(output_path)
            .inputFiles()
        )
        new_partitions = {
            "/".join(file.split("/")[-1 - len(_PARTITION_COLUMNS) : -1])
            for file in files
        }
        manifest_data = {
            "schema": base_manifest.schema.jsonValue(),
            "folders": sorted([*base_manifest.folders, *new_partitions]),
        }
        version_folder.write_text(
            _MANIFEST_FILE,
            json.dumps({**manifest_data, "buckets": base_manifest.buckets}),
        )

    def _stored(self) -> _Manifest:
        if (manifest := self._contents()) is None:
            raise FileNotFoundError(f"no table is stored in {self.folder.path}")
        return manifest

    def _contents(self) -> _Manifest | None:
        version_folder = self.folder.latest_version(_MANIFEST_FILE)
        if version_folder is None:
            return None
        manifest_data = json.loads(version_folder.read_text(_MANIFEST_FILE))
        return _Manifest(
            **{**manifest_data, "schema": StructType.fromJson(manifest_data["schema"])}
        )

    def _scan(self, manifest: _Manifest) -> DataFrame:
        """Read all partitions listed in `manifest`, including the partition columns."""
        spark = self.folder.spark
        partition_fields = [
            StructField(name, StringType()) for name in _PARTITION_COLUMNS
        ]
        schema = StructType([*manifest.schema, *partition_fields])
        if not manifest.folders:
            return spark.createDataFrame([], schema).limit(0)
        reader = spark.read.schema(schema).option("basePath", self._rows.path)
        return reader.parquet(*[(self._rows / name).path for name in manifest.folders])


def _sanitize_partition_value(expression: str | None) -> Column:
    """Convert `expression` to a path-safe partition value. Source columns stay in the data files."""
    if expression is None:
        return F.lit("all")
    value = F.expr(expression).cast("string")
    return F.when(value.rlike(r"\A[0-9A-Za-z-]{1,40}\z"), value).otherwise(
        _DEFAULT_PARTITION
    )
