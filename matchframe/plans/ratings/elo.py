"""Compute Elo ratings by replaying games.

Every game updates two teams, so a league's games must be processed chronologically. Ordinary
leagues are streamed through tasks that keep one rating per team as state; see `waves`. A league
with too many games or teams for one task, or with several times an average task's games, is
partitioned by team instead, provided it has enough teams to rate games in parallel; see `sweeps`.

A league's `era` counts its season changes. A team's rating is stored with the era of its last game
and lazily regressed to the mean, so a new season never requires updating every team.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.operators.arrays import from_matrix
from matchframe.operators.dedupe import first_per_key
from matchframe.plans.ratings.rules import DEFAULT_RULES, EloRules, stack_rules
from matchframe.plans.ratings.sweeps import ORDER, rate_in_sweeps, team_key_sql
from matchframe.plans.ratings.waves import EraState, LabelEncoder, RatingState
from matchframe.session import (
    MAX_REPLAY_ROWS,
    MIN_SPREAD_TEAMS,
    setting,
    create_local_dataframe,
)
from matchframe.sources.schemas import GAME_KEY
from matchframe.sources.scratch import checkpoint
from matchframe.sources.tables import Tables

RATING_COLUMNS = [
    "home_rating_before",
    "away_rating_before",
    "home_rating_after",
    "away_rating_after",
    "home_win_prob",
]
SNAPSHOT_SCHEMA = (
    "league string, team string, elo double, last_game_id string, last_game_date date"
)

_FIXTURE_COLUMNS = [
    "league",
    "game_id",
    "season",
    "game_date",
    "home_team",
    "away_team",
]
_TEAM_KEY = ["league", "team"]
# Rating state for this many teams uses a few hundred megabytes per task.
_MAX_TEAMS = 2_000_000
# A league with this many times an average task's rows would become a straggler.
_MAX_SKEW_FACTOR = 4
# Lower bound on the average task size; smaller tasks are dominated by startup overhead.
_MIN_TASK_ROWS = 10_000


def find_large_leagues(tables: Tables) -> DataFrame | None:
    """Return the game log's leagues that are too large for one task, or None if there are none."""
    return find_large_leagues_from_appearances(
        tables.boxscores("basic").selectExpr("league", "team_abbreviation AS team")
    )


def find_large_leagues_from_appearances(appearances: DataFrame) -> DataFrame | None:
    """Like `find_large_leagues`, from cheap-to-scan (`league`, `team`) rows, two per game."""
    spark = appearances.sparkSession
    row_count = appearances.count()
    rows_per_task = max(
        row_count // int(spark.conf.get("spark.sql.shuffle.partitions")), _MIN_TASK_ROWS
    )
    max_rows = min(setting(spark, MAX_REPLAY_ROWS), _MAX_SKEW_FACTOR * rows_per_task)
    if row_count <= min(max_rows, _MAX_TEAMS):
        return None
    league_sizes = appearances.groupBy("league").agg(
        F.count("*").alias("sides"), F.approx_count_distinct("team").alias("teams")
    )
    skew_condition = (
        f"sides > {max_rows} AND teams >= {setting(spark, MIN_SPREAD_TEAMS)}"
    )
    large_leagues = checkpoint(
        league_sizes.where(f"{skew_condition} OR teams > {_MAX_TEAMS}")
    )
    return None if large_leagues.isEmpty() else large_leagues.select("league")


def replay(
    results: DataFrame,
    rules: EloRules = DEFAULT_RULES,
    *,
    large_leagues: DataFrame | None,
    start: DataFrame | None = None,
    fixtures: DataFrame | None = None,
) -> DataFrame:
    """Add `era`, the `RATING_COLUMNS` and `margin_pred` to game results.

    `start` holds initial ratings, as returned by `get_latest_ratings`. `fixtures` are rated as of
    the start of their game date and do not update ratings; their rows have `played` set to false.
    """
    kwargs = {"large_leagues": large_leagues, "start": start, "fixtures": fixtures}
    return replay_variants(results, [rules], **kwargs).drop("variant")


def replay_variants(
    results: DataFrame,
    variants: Sequence[EloRules],
    *,
    large_leagues: DataFrame | None,
    start: DataFrame | None = None,
    fixtures: DataFrame | None = None,
) -> DataFrame:
    """Replay several rule sets in one pass, returning a row per game and 0-based `variant`."""
    games = results.selectExpr(
        *_FIXTURE_COLUMNS, "margin", "home_win", "true AS played"
    )
    if fixtures is not None:
        unplayed = fixtures.selectExpr(*_FIXTURE_COLUMNS, "false AS played")
        games = games.unionByName(unplayed, allowMissingColumns=True)
    if start is None:
        start = snapshot_to_initial_ratings(
            create_local_dataframe(games.sparkSession, [], SNAPSHOT_SCHEMA)
        )
    if large_leagues is None:
        rated_games = _rate_sequentially(games, start, stack_rules(variants))
    else:
        rated_games = _rate_by_league_size(
            checkpoint(games), start, stack_rules(variants), large_leagues
        )
    return explode_variant_outcomes(
        rated_games.select(*games.columns, "era", "home", "away"), variants
    )


def explode_variant_outcomes(
    rated_games: DataFrame, variants: Sequence[EloRules]
) -> DataFrame:
    """Explode the `home` and `away` pre-game rating arrays into one outcome row per variant."""
    outcomes = F.array(
        *[_compute_outcome(index, rules) for index, rules in enumerate(variants)]
    )
    return rated_games.select(
        *rated_games.drop("home", "away").columns, F.inline(outcomes)
    )


def get_team_ratings(rated_games: DataFrame) -> DataFrame:
    """Return post-game ratings, with one row per team and played game."""
    unpivot_sql = """inline(array(
        struct(home_team AS team, home_rating_after AS elo),
        struct(away_team AS team, away_rating_after AS elo)))"""
    return rated_games.where("played").selectExpr(
        *GAME_KEY, "game_date", "season", "era", unpivot_sql
    )


def get_latest_ratings(rated_games: DataFrame) -> DataFrame:
    """Return each team's `elo` after its last game, with that game's id, date, season and era."""
    return first_per_key(
        get_team_ratings(rated_games), _TEAM_KEY, "game_date DESC, game_id DESC"
    )


def snapshot(rated_games: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Return the latest ratings in `SNAPSHOT_SCHEMA`; inactive teams keep their `previous` row."""
    current = get_latest_ratings(rated_games).selectExpr(
        *_TEAM_KEY, "elo", "game_id AS last_game_id", "game_date AS last_game_date"
    )
    if previous is None:
        return current
    combined = current.selectExpr("*", "0 AS age").unionByName(
        previous.selectExpr("*", "1 AS age")
    )
    return first_per_key(combined, _TEAM_KEY, "age").drop("age")


def snapshot_to_initial_ratings(snapshot_df: DataFrame) -> DataFrame:
    """Convert a snapshot to the `start` ratings of a replay that begins with a new season."""
    return snapshot_df.selectExpr(
        *_TEAM_KEY, "elo", "0 AS era", "string(NULL) AS season"
    )


def score_ratings(rated_games: DataFrame, *group_keys: str) -> DataFrame:
    """Evaluate how well pre-game ratings predict winners and margins, per league and season."""
    return rated_games.groupBy(*group_keys, "league", "season").agg(
        F.expr("count(1) AS games"),
        F.expr("avg(int((home_win_prob > 0.5D) = (home_win = 1))) AS accuracy"),
        F.expr("avg(home_win_prob) AS mean_home_prob"),
        F.expr("avg(abs(margin - margin_pred)) AS margin_mae"),
    )


def _compute_outcome(variant: int, rules: EloRules) -> Column:
    """Build a struct of one variant's ratings, win probability and predicted margin for a game."""
    home = F.col("home")[variant]
    away = F.col("away")[variant]
    win_prob = rules.home_win_prob(home, away)
    gain = F.nvl(
        rules.home_gain(home, away, F.col("margin"), F.col("home_win"), win_prob),
        F.lit(0),
    )
    values = home, away, home + gain, away - gain, win_prob
    columns = [
        value.alias(name) for value, name in zip(values, RATING_COLUMNS, strict=True)
    ]
    margin_pred = F.bround((home - away) / rules.points_per_margin, 2).alias(
        "margin_pred"
    )
    return F.struct(*columns, margin_pred, F.lit(variant).alias("variant"))


def _rate_by_league_size(
    games: DataFrame, start: DataFrame, rules: EloRules, large_leagues: DataFrame
) -> DataFrame:
    # Safe to broadcast: each large league fills several tasks or has millions of rows, so there
    # can only be a few.
    large_leagues = F.broadcast(large_leagues)

    def filter_leagues(join_type: str) -> tuple[DataFrame, DataFrame]:
        return games.join(large_leagues, "league", join_type), start.join(
            large_leagues, "league", join_type
        )

    small_league_ratings = _rate_sequentially(*filter_leagues("left_anti"), rules)
    return small_league_ratings.unionByName(
        rate_in_sweeps(*filter_leagues("left_semi"), rules)
    )


def _rate_sequentially(
    games: DataFrame, start: DataFrame, rules: EloRules
) -> DataFrame:
    """Compute the same output as `rate_in_sweeps` in a single pass, partitioned by league."""
    null_ratings = [
        f"CAST(NULL AS array<double>) AS {side}" for side in ("home", "away")
    ]
    schema = games.selectExpr("*", "0 AS era", *null_ratings).schema
    game_columns = games.columns

    def rate_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        league_encoder = LabelEncoder()
        season_encoder = LabelEncoder()
        team_encoder = LabelEncoder()
        ratings = RatingState(rules)
        era_state = EraState()
        for batch in batches:
            leagues = league_encoder(batch["league"])
            seasons = season_encoder(batch["season"])
            teams = np.column_stack(
                [team_encoder(batch[side]) for side in ("home", "away")]
            )
            ratings.extend(len(team_encoder))
            era_state.extend(len(league_encoder))
            # Initial ratings have a null date, so they sort before all games.
            initial_elo, initial_eras = (
                batch[name].drop_null().to_numpy() for name in ("elo", "era")
            )
            initial_rows = slice(len(initial_elo))
            game_rows = slice(len(initial_elo), None)
            (
                ratings.elo[teams[initial_rows, 0]],
                ratings.since[teams[initial_rows, 0]],
            ) = (initial_elo[:, None], initial_eras)
            era_state.resume(leagues[initial_rows], seasons[initial_rows], initial_eras)
            if (batch := batch[game_rows]).num_rows:
                eras = era_state.advance(
                    leagues[game_rows],
                    seasons[game_rows],
                    batch["played"].to_numpy(False),
                )
                pregame_ratings = map(
                    from_matrix,
                    ratings.play(batch, teams[game_rows], eras).swapaxes(0, 1),
                )
                columns = [
                    *batch.select(game_columns).columns,
                    pa.array(eras, pa.int32()),
                    *pregame_ratings,
                ]
                yield pa.record_batch(columns, schema.names)

    initial_ratings = start.selectExpr(
        "league", "season", "team AS home_team", "elo", "era"
    )
    team_keys = [
        f"{team_key_sql(f'{side}_team')} AS {side}" for side in ("home", "away")
    ]
    combined = games.unionByName(initial_ratings, allowMissingColumns=True).selectExpr(
        "*", *team_keys
    )
    # Repartition on a hash: Spark may optimise away a repartition on a bare column as redundant,
    # and AQE may then change the plan below it.
    by_league = combined.repartition(F.xxhash64("league"))
    return by_league.sortWithinPartitions(*ORDER).mapInArrow(rate_partition, schema)
