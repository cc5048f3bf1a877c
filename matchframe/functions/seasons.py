"""Helpers for season labels such as "2021-22", which sort chronologically as strings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEASON_START_MONTH = 8

# Feed game ids encode the season just before the sequence number. Tables use these digits to
# cluster games by season; other id formats still work, but data skipping is less effective.
GAME_ID_ERA_SQL = "substring(game_id, -6, 2)"


def season_label(start_year: Column) -> Column:
    """Format a start year as a season label, e.g. 2021 as "2021-22" and 1999 as "1999-00"."""
    return F.format_string("%04d-%02d", start_year, (start_year + 1) % 100)


def season_of(day: Column) -> Column:
    """Return the season label for a date. Seasons start in August."""
    return season_label(F.year(day) - (F.month(day) < _SEASON_START_MONTH).cast("int"))


def start_year_sql(day: str) -> str:
    """Return a SQL expression for the start year of the season containing `day`."""
    return f"year({day}) - int(month({day}) < {_SEASON_START_MONTH})"


def season_of_id(identifier: Column) -> Column:
    """Derive the season label from a feed season id ("22021") or game id ("0022100445").

    After the season phase digit, a season id has the full start year and a game id has its last two
    digits. Two-digit years from 46 up map to the 1900s. Any other format returns null.
    """
    short_year = F.substring(identifier, 4, 2).try_cast("int")
    year = F.when(
        identifier.rlike(r"\A[0-9]{5}\z"), F.substring(identifier, 2, 4).try_cast("int")
    )
    year = year.when(
        identifier.rlike(r"\A[0-9]{10}\z"), 1946 + F.pmod(short_year - 46, F.lit(100))
    )
    return F.when(year.isNotNull(), season_label(year))


def as_season_label(season: Column) -> Column:
    """Convert a four-digit start year to a season label, leaving other values unchanged."""
    is_year_only = season.rlike(r"\A[0-9]{4}\z")
    return F.when(is_year_only, season_label(season.try_cast("int"))).otherwise(season)


@dataclass(frozen=True)
class SeasonRange:
    """An inclusive range of seasons from `first` to `last`; None leaves that end unbounded."""

    first: str | None = None
    last: str | None = None

    def select(self, df: DataFrame) -> DataFrame:
        """Filter `df` to rows whose `season` is within the range."""
        if self.first is not None:
            df = df.where(F.col("season") >= self.first)
        if self.last is not None:
            df = df.where(F.col("season") <= self.last)
        return df


ALL_SEASONS = SeasonRange()
