"""A catalog of the input tables that can be passed to jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.sources.schemas import BOXSCORE_TABLES, SCHEMAS


class Tables:
    """Lazily loaded input tables, accessed by name; see `SCHEMAS` for the names and columns."""

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open = load_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> Tables:
        """Read tables from `<data_dir>/<name>.parquet` files or folders, with explicit schemas."""
        return cls(
            spark,
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                f"{data_dir}/{name}.parquet"
            ),
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def boxscores(self, kind: str) -> DataFrame:
        """Return the basic, advanced, scoring or tracking team box scores."""
        return self[BOXSCORE_TABLES[kind]]

    @property
    def aliases(self) -> DataFrame:
        return self["team_aliases"]

    def replacing(self, overrides: Mapping[str, DataFrame]) -> Tables:
        """Return a copy in which `overrides` replace the tables of the same name."""
        return Tables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def where(self, condition: Column) -> Tables:
        """Filter every table by a condition on a column they all share, such as `league`."""
        return Tables(self.spark, lambda name: self[name].where(condition))

    def landed_before(self, cutoff_date: date) -> Tables:
        """Return the tables as of the start of `cutoff_date`."""
        return self._landed("<", cutoff_date)

    def landed_since(self, cutoff_date: date) -> Tables:
        """Filter the tables to rows that landed on or after `cutoff_date`."""
        return self._landed(">=", cutoff_date)

    def _landed(self, comparison: str, cutoff_date: date) -> Tables:
        condition = F.expr(
            f"landed_at {comparison} TIMESTAMP_NTZ '{cutoff_date.isoformat()}'"
        )
        return Tables(
            self.spark,
            lambda name: (
                self[name] if name == "team_aliases" else self[name].where(condition)
            ),
        )
