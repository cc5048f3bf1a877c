"""Readers and writers for CSV reports and logs that have a header and round-trip losslessly."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from matchframe.sources.folders import Folder

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Values may contain newlines, so files are not splittable and must stay small.
WRITE_OPTIONS = {
    **_DIALECT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "maxRecordsPerFile": 250_000,
}
# An empty field is null. Setting a different null marker stops Spark from reading "" as null too.
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "nullValue": "\x00",
    "enforceSchema": False,
}


def export_csv(df: DataFrame, report_folder: Folder) -> Folder:
    """Write `df` as a new report version, superseding the previous one, and return its folder."""
    version_folder = report_folder.next_version()
    df.write.options(**WRITE_OPTIONS).csv(version_folder.path)
    return version_folder


def append_csv(df: DataFrame, log_folder: Folder) -> None:
    """Append `df` to a folder of CSV files."""
    df.write.mode("append").options(**WRITE_OPTIONS).csv(log_folder.path)


def read_csv(source: Folder, schema: StructType | str) -> DataFrame:
    """Read a CSV file, a folder of CSV files or the latest version of a report.

    Fails on malformed records, or if a report has no committed version.
    """
    location = source.latest_version() if source.has_versions() else source
    if location is None:
        raise FileNotFoundError(f"no version in {source.path} was written to the end")
    reader = source.spark.read.schema(schema).options(**READ_OPTIONS, mode="FAILFAST")
    return reader.csv(location.path)


def stream_csv(log_folder: Folder, schema: StructType | str) -> DataFrame:
    """Stream the files that `append_csv` writes to a folder, failing on malformed records."""
    reader = log_folder.spark.readStream.schema(schema).options(
        **READ_OPTIONS, mode="FAILFAST"
    )
    return reader.csv(log_folder.path)
