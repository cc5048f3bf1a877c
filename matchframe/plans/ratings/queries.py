"""Elo rating queries over the games in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from matchframe.plans.ratings import elo, jobs
from matchframe.plans.ratings.rules import EloRules
from matchframe.sources.csv_files import read_csv
from matchframe.sources.schemas import GAME_KEY
from matchframe.sources.scratch import create_scratch_folder
from matchframe.sources.tables import Tables

_RATED_GAME_COLUMNS = [*GAME_KEY, *elo.RATING_COLUMNS, "margin_pred"]


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' margin-adjusted Elo ratings before and after every game."""
    table = jobs.get_ratings_table(create_scratch_folder(spark, "warehouse"))
    jobs.rate_all(Tables.at(spark, data_dir), table)
    return table.read().select(*_RATED_GAME_COLUMNS)


def elo_variant_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well four Elo variants predict winners and margins, per league and season."""
    variants = [
        EloRules(home_edge, gap_rule)
        for home_edge in (69, 100)
        for gap_rule in ("winner", "away")
    ]
    return jobs.compare_rules(Tables.at(spark, data_dir), variants)
