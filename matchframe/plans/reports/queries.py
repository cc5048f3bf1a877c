"""Data-quality and market reports on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.plans.cleaning.queries import team_game_lines
from matchframe.plans.reports import market, quality, seasons
from matchframe.sources import views
from matchframe.sources.csv_files import export_csv
from matchframe.sources.scratch import create_scratch_folder
from matchframe.sources.tables import Tables


def boxscore_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column and season in the four team box-score tables."""
    return quality.profile_nulls(Tables.at(spark, data_dir))


def odds_quote_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored odds for duplicate games, placeholders, missing quotes and unknown teams."""
    return quality.audit_odds(Tables.at(spark, data_dir))


def market_error_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread's mean absolute error against the final margin, by league and season."""
    return market.compute_spread_error(team_game_lines(spark, data_dir))


def home_and_favourite_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win and cover rates for home teams and favourites, per season and overall."""
    return market.compute_side_rates(team_game_lines(spark, data_dir))


def cover_rate_by_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cover rates for home teams and favourites at each spread."""
    return market.compute_cover_rate_by_spread(team_game_lines(spark, data_dir))


def home_cover_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each league's home cover rate differs from 50%."""
    return market.home_cover_t_test(team_game_lines(spark, data_dir))
