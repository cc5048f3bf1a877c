"""Run ingestion jobs on a data folder using a scratch warehouse and read back the results."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators.dedupe import latest_per_key
from matchframe.plans.cleaning.odds import MARKETS
from matchframe.plans.ingest import boxscores, gaps, measures, odds
from matchframe.session import run_concurrently
from matchframe.sources.csv_files import export_csv, read_csv
from matchframe.sources.landing import Landing
from matchframe.sources.schemas import BOXSCORE_KEY, BOXSCORE_TABLES, GAME_KEY, ODDS_KEY
from matchframe.sources.scratch import checkpoint, create_scratch_folder
from matchframe.sources.tables import Tables


def odds_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh odds for dates with a missing line and return the reloaded games."""
    return odds.refresh_odds(
        Tables.at(spark, data_dir), create_scratch_folder(spark, "warehouse")
    )


def missing_detail_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch list of games missing an advanced, scoring or tracking box score."""
    return _export_fetch_list(gaps.find_detail_gaps(Tables.at(spark, data_dir)))


def missing_odds_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch list of dates on which a finished game is missing a spread or moneyline."""
    return _export_fetch_list(gaps.find_odds_gaps(Tables.at(spark, data_dir)))


def game_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game dates for each league and season phase, with game and team counts."""
    latest = latest_per_key(Tables.at(spark, data_dir).boxscores("basic"), BOXSCORE_KEY)
    team_rows = checkpoint(
        latest.select(*BOXSCORE_KEY, "season", "season_type", "game_date")
    )
    fetch_lists = gaps.build_season_fetch_lists(team_rows)
    folder = create_scratch_folder(spark, "fetch-lists")
    run_concurrently(
        spark, lambda name: export_csv(fetch_lists[name], folder / name), fetch_lists
    )
    return gaps.build_game_calendar(team_rows)


def daily_measures_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the six daily measure groups into one value per team, day and measure."""
    feed = Tables.at(spark, data_dir)["daily_team_measures"]
    return measures.merge(feed, create_scratch_folder(spark, "warehouse"))


def repeated_measure_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify daily measures that have identical values under different names."""
    team_days = measures.group_by_team_day(
        Tables.at(spark, data_dir)["daily_team_measures"]
    )
    return measures.find_duplicate_measures(measures.explode_measures(team_days))


def _export_fetch_list(wanted: DataFrame) -> DataFrame:
    return read_csv(
        export_csv(wanted, create_scratch_folder(wanted.sparkSession, "fetch-list")),
        wanted.schema,
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
