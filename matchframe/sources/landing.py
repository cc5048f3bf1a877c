"""Landing zone for fetched JSON Lines or CSV files awaiting ingestion into stored tables."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from matchframe.sources import csv_files
from matchframe.sources.folders import Folder
from matchframe.sources.schemas import SCHEMAS, TEXT

logger = logging.getLogger(__name__)

_RAW_RECORD_COLUMN = "raw_record"
# Gzip files are not splittable, so each must be small enough for one task.
_MAX_RECORDS_PER_FILE = 100_000
_READ_OPTIONS = {"json": {}, "csv": csv_files.READ_OPTIONS}
_WRITE_OPTIONS = {
    "json": {"timestampNTZFormat": csv_files.TIMESTAMP_FORMAT},
    "csv": csv_files.WRITE_OPTIONS,
}


@dataclass(frozen=True)
class Landing:
    """A folder of raw files with one subfolder per input table; files may be nested to any depth."""

    folder: Folder
    file_format: Literal["json", "csv"] = "json"

    def drop(
        self, table_name: str, df: DataFrame, split_by: Sequence[str] = ()
    ) -> None:
        """Append `df` as new gzip files, partitioned by the `split_by` columns."""
        partition_columns = {f"of_{name}": F.col(name) for name in split_by}
        (
            df.withColumns(partition_columns)
            .write.mode("append")
            .format(self.file_format)
            .options(**_WRITE_OPTIONS[self.file_format])
            .options(compression="gzip", maxRecordsPerFile=_MAX_RECORDS_PER_FILE)
            .partitionBy(*partition_columns)
            .save((self.folder / table_name).path)
        )

    @contextmanager
    def readable(
        self, table_name: str, keys: Sequence[str], quarantine_folder: Folder
    ) -> Iterator[DataFrame]:
        """Yield the table's valid records, parsed once and cached until the context exits.

        Records that do not match the schema, or have a null key or `ingest_seq`, are exported to
        `quarantine_folder` with their source file and rejection reason, and their count is logged.
        """
        schema = SCHEMAS[table_name]
        missing_key_sql = " OR ".join(
            f"{name} IS NULL" for name in ("ingest_seq", *keys)
        )
        records = (
            self.folder.spark.read.format(self.file_format)
            .schema(StructType([*schema, StructField(_RAW_RECORD_COLUMN, TEXT)]))
            .options(**_READ_OPTIONS[self.file_format])
            .options(
                recursiveFileLookup=True, columnNameOfCorruptRecord=_RAW_RECORD_COLUMN
            )
            .load((self.folder / table_name).path)
            .selectExpr(
                "*",
                "_metadata.file_path AS file",
                f"CASE WHEN {_RAW_RECORD_COLUMN} IS NOT NULL THEN 'malformed' "
                f"WHEN {missing_key_sql} THEN 'missing key' END AS reason",
            )
            .persist()
        )
        try:
            _quarantine_records(
                records.where("reason IS NOT NULL"), table_name, quarantine_folder
            )
            yield records.where("reason IS NULL").drop(
                _RAW_RECORD_COLUMN, "file", "reason"
            )
        finally:
            records.unpersist()


def _quarantine_records(
    invalid_records: DataFrame, table_name: str, quarantine_folder: Folder
) -> None:
    record_json_sql = f"to_json(struct({', '.join(SCHEMAS[table_name].names)}))"
    report = invalid_records.selectExpr(
        "file", "reason", f"coalesce({_RAW_RECORD_COLUMN}, {record_json_sql}) AS record"
    )
    output_folder = csv_files.export_csv(report, quarantine_folder)
    if count := invalid_records.count():
        logger.warning(
            "%d unreadable records of %s are listed in %s",
            count,
            table_name,
            output_folder.path,
        )
