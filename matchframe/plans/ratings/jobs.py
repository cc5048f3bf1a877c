"""Jobs to store ratings, save and resume from end-of-season snapshots, and compare Elo rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.plans.cleaning.games import get_finished_games, results
from matchframe.plans.ratings import elo
from matchframe.plans.ratings.rules import DEFAULT_RULES, EloRules
from matchframe.sources.csv_files import export_csv, read_csv
from matchframe.sources.folders import Folder
from matchframe.sources.schemas import GAME_KEY
from matchframe.sources.scratch import checkpoint
from matchframe.sources.store import StoredTable
from matchframe.sources.tables import Tables


def get_ratings_table(warehouse: Folder) -> StoredTable:
    """Return the table of pre- and post-game ratings, partitioned by season."""
    return StoredTable(warehouse / "game_ratings", GAME_KEY, "season")


def rate_all(
    tables: Tables, table: StoredTable, rules: EloRules = DEFAULT_RULES
) -> None:
    """Overwrite `table` with ratings recomputed from all finished games."""
    games = results(get_finished_games(tables))
    table.replace(
        elo.replay(games, rules, large_leagues=elo.find_large_leagues(tables))
    )


def save_snapshot(
    tables: Tables, season: str, output_folder: Folder, rules: EloRules = DEFAULT_RULES
) -> Folder:
    """Export every team's rating at the end of `season` as CSV."""
    games = results(get_finished_games(tables)).where(F.col("season") <= season)
    rated_games = elo.replay(games, rules, large_leagues=elo.find_large_leagues(tables))
    return export_csv(elo.snapshot(rated_games), output_folder)


def resume(
    tables: Tables,
    season: str,
    snapshot_folder: Folder,
    output_folder: Folder,
    rules: EloRules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally rate games after `season` from its snapshot, and export the new snapshot."""
    previous_snapshot = read_csv(snapshot_folder, elo.SNAPSHOT_SCHEMA)
    games = results(get_finished_games(tables)).where(F.col("season") > season)
    rated_games = elo.replay(
        games,
        rules,
        large_leagues=elo.find_large_leagues(tables),
        start=elo.snapshot_to_initial_ratings(previous_snapshot),
    )
    rated_games = checkpoint(rated_games)
    export_csv(elo.snapshot(rated_games, previous_snapshot), output_folder)
    return rated_games


def compare_rules(tables: Tables, variants: Sequence[EloRules]) -> DataFrame:
    """Return `score_ratings` metrics per variant, labelled with its `home_edge` and `gap_rule`."""
    games = results(get_finished_games(tables))
    large_leagues = elo.find_large_leagues(tables)
    metrics = elo.score_ratings(
        elo.replay_variants(games, variants, large_leagues=large_leagues), "variant"
    )
    rule_columns = [
        F.lit([getattr(rules, name) for rules in variants])[F.col("variant")].alias(
            name
        )
        for name in ("home_edge", "gap_rule")
    ]
    return metrics.select(*rule_columns, *metrics.drop("variant").columns)
