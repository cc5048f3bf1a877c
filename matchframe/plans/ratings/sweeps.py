"""Distributed Elo for leagues with too many games or teams for a single task.

A team's games can be rated independently once its opponents' ratings are known, which allows a
fixed-point iteration. Games are partitioned by team and rated against estimated opponent ratings,
and each result is sent to the opponent as an improved estimate. Each iteration (a sweep) takes one
shuffle and covers many days. Only a few percent of an estimate's error carries into a rating, and
it affects only later games, so the iteration converges. The number of sweeps depends on the games
per team, not on the league's total days, teams or games.

The schedule is therefore split into windows with a fixed number of games per team. Only one window
is shuffled at a time, and only each team's latest rating is carried over from earlier windows. The
number of shuffles per game thus does not grow with the length of the history.

Each team's own games are still processed sequentially.
"""

from collections.abc import Iterable, Iterator
from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.arrays import from_matrix, to_matrix
from matchframe.operators.dedupe import first_per_key
from matchframe.plans.ratings.rules import EloRules
from matchframe.plans.ratings.waves import LabelEncoder, RatingState
from matchframe.session import SWEEP_WINDOW_GAMES, setting
from matchframe.sources.scratch import Staged

ORDER = ("game_date", "played", "game_id")

# Ratings have converged once a sweep changes none of them by more than this many points.
_CONVERGENCE_TOLERANCE = 1e-10
_SWEEPS_PER_CHECK = 4


def team_key_sql(team: str) -> str:
    """Return a SQL expression for a composite string key of league and team."""
    return f"concat(length(league), ':', league, {team})"


def rate_in_sweeps(games: DataFrame, start: DataFrame, rules: EloRules) -> DataFrame:
    """Add `era` and the `home` and `away` pre-game rating arrays, with one element per variant."""
    boundaries = _get_window_boundaries(games)
    end_dates = F.lit(boundaries).cast("array<date>")
    window_index = F.size(
        F.filter(end_dates, lambda end_date: end_date < F.col("game_date"))
    )
    initial_elo = F.array_repeat("elo", len(rules.entry_rating)).alias("own")
    staged_ratings = Staged(start.select("league", "team", initial_elo, "era"))
    rated_windows = []
    with Staged(
        _with_eras(games, start).withColumn("window", window_index), "window"
    ) as schedule:
        for index in range(len(boundaries) + 1):
            with staged_ratings as latest_ratings:
                window_games = schedule.where(F.col("window") == index).drop("window")
                rated_windows.append(_settle(window_games, latest_ratings, rules))
                if index < len(boundaries):
                    staged_ratings = Staged(
                        _update_latest_ratings(rated_windows[-1], latest_ratings, rules)
                    )
    return reduce(DataFrame.union, rated_windows)


def _get_window_boundaries(games: DataFrame) -> list[date]:
    """Return the end date of every window except the last.

    Each date is weighted by the maximum games per team across leagues.
    """
    sides = games.selectExpr("*", "explode(array(home_team, away_team)) AS team")
    team_counts = sides.groupBy("league", "season").agg(
        F.approx_count_distinct("team").alias("teams")
    )
    daily_counts = (
        sides.groupBy("league", "season", "game_date")
        .count()
        .join(team_counts, ["league", "season"])
    )
    daily_loads = sorted(
        daily_counts.groupBy("game_date").agg(F.expr("max(count / teams)")).collect()
    )
    cumulative_load = np.cumsum([0, *(load for _, load in daily_loads)])[:-1]
    window_indices = cumulative_load // setting(games.sparkSession, SWEEP_WINDOW_GAMES)
    return [daily_loads[index][0] for index in np.flatnonzero(np.diff(window_indices))]


def _settle(games: DataFrame, standings: DataFrame, rules: EloRules) -> DataFrame:
    """Run sweeps over one window's games until the ratings converge."""
    initial_estimate = F.lit(rules.entry_rating.tolist()).cast("array<double>")
    sides = games.selectExpr("*", "explode(array(true, false)) AS at_home")
    sides = sides.withColumns(
        {"own": initial_estimate, "rival": initial_estimate, "settled": F.lit(False)}
    )
    initial_ratings = standings.selectExpr(
        "league", "team AS home_team", "true AS at_home", "own", "era"
    )
    rows = sides.unionByName(initial_ratings, allowMissingColumns=True)
    staged = None
    while staged is None or not rows.where("NOT settled").isEmpty():
        for _ in range(_SWEEPS_PER_CHECK):
            rows = _sweep(rows, rules)
        previous_staged, staged = staged, Staged(rows)
        rows = staged.rows
        if previous_staged:
            previous_staged.discard()
    home_sides = rows.where("at_home AND played IS NOT NULL")
    return home_sides.selectExpr(*games.columns, "own AS home", "rival AS away")


def _update_latest_ratings(
    rated_games: DataFrame, earlier: DataFrame, rules: EloRules
) -> DataFrame:
    """Return `earlier` upserted with each team's latest post-game ratings and era."""

    @F.arrow_udf("array<double>")
    def home_gain(
        home: pa.Array, away: pa.Array, margin: pa.Array, home_win: pa.Array
    ) -> pa.Array:
        pregame_ratings = to_matrix(home), to_matrix(away)
        outcome = (
            column.cast("double").to_numpy(False)[:, None]
            for column in (margin, home_win)
        )
        return from_matrix(
            rules.home_gain(
                *pregame_ratings, *outcome, rules.home_win_prob(*pregame_ratings)
            )
        )

    unpivot_sql = """inline(array(
        struct(home_team AS team, zip_with(home, gain, (elo, points) -> elo + points) AS own),
        struct(away_team AS team, zip_with(away, gain, (elo, points) -> elo - points) AS own)))"""
    gain = home_gain("home", "away", "margin", "home_win")
    played_games = rated_games.where("played").withColumn("gain", gain)
    postgame_ratings = played_games.selectExpr(
        "league", "era", "game_date", "game_id", unpivot_sql
    )
    combined = postgame_ratings.unionByName(earlier, allowMissingColumns=True)
    latest = first_per_key(combined, ["league", "team"], "game_date DESC, game_id DESC")
    return latest.select(*earlier.columns)


def _sweep(sides: DataFrame, rules: EloRules) -> DataFrame:
    """Rate each side against its `rival` estimate, then flip the row to the opponent's side."""
    column_names = sides.columns

    def rate_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        team_encoder = LabelEncoder()
        ratings = RatingState(rules)
        for batch in batches:
            teams = team_encoder(batch["team"])
            is_initial = batch["played"].is_null().to_numpy(False)
            eras = batch["era"].to_numpy()
            ratings.extend(len(team_encoder))
            if is_initial.any():
                ratings.elo[teams[is_initial]] = to_matrix(
                    batch["own"].filter(is_initial)
                )
                ratings.since[teams[is_initial]] = eras[is_initial]
                yield batch.filter(is_initial).select(column_names)
            if is_initial.all():
                continue
            games = batch.filter(~is_initial)
            is_own = games["at_home"].to_numpy(False)[:, None] == [True, False]
            team_pairs = np.where(is_own, teams[~is_initial, None], -1)
            own_ratings = ratings.play(
                games, team_pairs, eras[~is_initial], to_matrix(games["rival"])
            )[is_own]
            converged = np.isclose(
                own_ratings,
                to_matrix(games["own"]),
                0,
                _CONVERGENCE_TOLERANCE,
                equal_nan=True,
            )
            flipped = {
                "at_home": pc.invert(games["at_home"]),
                "own": games["rival"],
                "rival": from_matrix(own_ratings),
                "settled": pa.array(converged.all(axis=1)),
            }
            columns = [
                flipped[name] if name in flipped else games[name]
                for name in column_names
            ]
            yield pa.record_batch(columns, schema=games.select(column_names).schema)

    team_key = team_key_sql("IF(at_home, home_team, away_team)")
    by_team = sides.selectExpr("*", f"{team_key} AS team").repartition("team")
    return by_team.sortWithinPartitions(*ORDER).mapInArrow(rate_partition, sides.schema)


def _with_eras(games: DataFrame, start: DataFrame) -> DataFrame:
    """Add `era` by counting each league's season changes within each day, then across days."""
    day_keys = ["league", "game_date"]
    intraday_window = "OVER (PARTITION BY league, game_date ORDER BY played, game_id)"
    prior_days_window = """OVER (PARTITION BY league ORDER BY game_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    intraday = games.selectExpr(
        "*", f"lag(IF(played, season, NULL)) {intraday_window} AS previous"
    )
    intraday = intraday.selectExpr(
        "*", f"count_if(season != previous) {intraday_window} AS changes"
    )
    initial_eras = start.groupBy("league").agg(
        F.expr("max(struct(era, season)) AS saved")
    )
    daily_eras = (
        intraday.groupBy(*day_keys)
        .agg(
            F.expr("min_by(season, game_id) FILTER (WHERE played) AS morning"),
            F.expr("max_by(season, game_id) FILTER (WHERE played) AS evening"),
            F.expr("max(changes) AS in_day"),
        )
        .join(initial_eras, "league", "left")
        .selectExpr(
            "*",
            f"coalesce(last(evening, true) {prior_days_window}, saved.season) AS standing",
        )
        .selectExpr(
            "*", "int(morning IS NOT NULL AND NOT morning <=> standing) AS opens"
        )
        .selectExpr(
            "*",
            f"nvl(saved.era, 0) + nvl(sum(opens + in_day) {prior_days_window}, 0) AS reached",
        )
    )
    era_sql = "int(reached + IF(played, opens + changes, int(NOT season <=> standing))) AS era"
    return intraday.join(daily_eras, day_keys).selectExpr(*games.columns, era_sql)
