"""Incrementally update Elo ratings from a stream of game results.

The first stream pairs box-score rows into games and publishes the games that changed. The second
rates them from each league's checkpointed state (see `league_state`), without reading stored
ratings. A late, corrected or withdrawn game triggers a replay of the league from the earliest
affected date, seeded with the stored ratings of earlier games. The new standings are then published
back to the state store. Leagues with too many games in a batch, or too many teams, for one task
also use the replay path.

Duplicate events and retried batches are safe: a game that was already processed is treated as late.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.dedupe import first_per_key
from matchframe.plans.cleaning.games import results
from matchframe.plans.ratings import elo
from matchframe.plans.ratings.rules import DEFAULT_RULES
from matchframe.session import MAX_GROUP_ROWS, setting
from matchframe.sources.folders import Folder
from matchframe.sources.schemas import GAME_KEY
from matchframe.sources.scratch import checkpoint
from matchframe.sources.store import StoredTable
from matchframe.streaming.game_log import BY_DATE, GameChanges, ResultLog, result_stream
from matchframe.streaming.inbox import Inbox, drain
from matchframe.streaming.league_state import EVENT_SCHEMA, to_events, rate_with_state

_TEAM_KEY = ["league", "team"]
_GAME_COLUMNS = [
    *GAME_KEY,
    "season",
    "game_date",
    "home_team",
    "away_team",
    "margin",
    "home_win",
]
_DATED_GAME_KEY = [*GAME_KEY, "game_date"]
_EVENTS = "events"

# Columns needed, in addition to the rating, to resume from a team's stored state.
RUNNING_COLUMNS = ("last_game_date", "season", "era")


def track_ratings(inbox: Inbox, aliases: DataFrame, warehouse: Folder) -> StoredTable:
    """Process newly arrived results and return the table of current team ratings."""
    state_dir = warehouse / "live_ratings"
    max_rows = setting(warehouse.spark, MAX_GROUP_ROWS)
    history = StoredTable(state_dir / "game_ratings", _DATED_GAME_KEY, **BY_DATE)
    current = StoredTable(state_dir / "teams", _TEAM_KEY, bucket_by=["league"])
    queue = Inbox(state_dir)

    def publish_events(
        events: DataFrame, bypass_events: DataFrame | None = None
    ) -> None:
        df = to_events(events).withColumn("around", F.lit(False))
        if bypass_events is not None:
            df = df.union(to_events(bypass_events).withColumn("around", F.lit(True)))
        queue.deliver(_EVENTS, df)

    def publish_game_changes(batch: DataFrame) -> None:
        games = checkpoint(
            _build_game_events(ResultLog(state_dir, aliases).changes(batch))
        )
        large_leagues = games.groupBy("league").count().where(F.col("count") > max_rows)
        bypass_markers = to_events(
            large_leagues.selectExpr("league", "'spread' AS kind")
        )
        small_league_events = to_events(
            games.join(large_leagues, "league", "left_anti")
        )
        publish_events(
            small_league_events.union(bypass_markers),
            bypass_events=games.join(large_leagues, "league", "left_semi"),
        )

    def write_ratings(batch: DataFrame) -> None:
        output_events = checkpoint(_with_dates(batch))
        pregame_exprs = ["era", "array(home) AS home", "array(away) AS away"]
        in_order_games = output_events.where("kind = 'rated'").selectExpr(
            *_GAME_COLUMNS, "true AS played", *pregame_exprs
        )
        rated_games = elo.explode_variant_outcomes(
            in_order_games, [DEFAULT_RULES]
        ).drop("variant")
        teams = _select_team_state(output_events.where("kind = 'team'"))
        stale_keys = rated_games.select(*_DATED_GAME_KEY)
        replay_requests = output_events.where("kind = 'ticket'").select(
            "league", "kind", "serial"
        )
        if needs_replay := not replay_requests.isEmpty():
            updates = output_events.where("kind IN ('game', 'withdrawn')")
            existing_teams = (
                current.near(replay_requests) if current.exists() else teams
            )
            existing_teams = existing_teams.join(replay_requests, "league", "left_semi")
            invalidated_keys, replayed_games, standings = _recompute_ratings(
                history.read_or_empty(rated_games), existing_teams, updates
            )
            stale_keys = stale_keys.union(invalidated_keys)
            rated_games = rated_games.unionByName(replayed_games)
            teams = teams.unionByName(standings)
        elif output_events.isEmpty():
            return
        history.swap(stale_keys, rated_games)
        current.swap(output_events.select("league").distinct(), teams)
        if needs_replay:
            publish_events(_build_replay_response(replay_requests, standings, max_rows))

    drain(result_stream(inbox), state_dir / "progress", publish_game_changes)
    events = queue.stream(_EVENTS, f"{EVENT_SCHEMA}, around boolean")
    stateful_output = rate_with_state(
        events.where("NOT around").drop("around"), max_rows
    )
    drain(
        stateful_output.union(events.where("around").drop("around")),
        state_dir / "league_states",
        write_ratings,
    )
    return current


def _build_game_events(changes: GameChanges) -> DataFrame:
    """Build one event for each game that is valid now or may have been valid previously."""
    fetch_stats = changes.touched.groupBy(*GAME_KEY).agg(
        F.expr("max(fetches) AS serial"),
        F.expr("min(IF(fetches > 2, game_date, NULL)) AS once"),
    )
    games = fetch_stats.join(results(changes.games), GAME_KEY, "left").selectExpr(
        "*",
        "nvl2(game_date, 'game', 'withdrawn') AS kind",
        "unix_date(least(once, game_date)) AS since",
        "unix_date(game_date) AS day",
    )
    return games.where("since IS NOT NULL").fillna(0, ["day", "home_win"])


def _with_dates(events: DataFrame) -> DataFrame:
    date_sources = {"game_date": "day", "since": "since"}
    date_columns = {
        name: F.date_from_unix_date(F.col(source).cast("int"))
        for name, source in date_sources.items()
    }
    int_columns = {
        name: F.col(name).cast("int") for name in ("margin", "home_win", "era")
    }
    return events.withColumns(date_columns | int_columns)


def _build_replay_response(
    replay_requests: DataFrame, standings: DataFrame, max_rows: int
) -> DataFrame:
    """Build events that restore replayed leagues to the state store, skipping oversized leagues."""
    large_leagues = (
        standings.groupBy("league").count().where(2 * F.col("count") > max_rows)
    )
    replay_requests = replay_requests.join(large_leagues, "league", "left_anti")
    teams = standings.join(replay_requests.drop("kind"), "league").selectExpr(
        "*",
        "'team' AS kind",
        "last_game_id AS game_id",
        "unix_date(last_game_date) AS day",
    )
    # Keep each league's response in one file so an interrupted write cannot publish only part of it.
    return (
        to_events(replay_requests)
        .union(to_events(teams))
        .repartition(F.xxhash64("league"))
    )


def _recompute_ratings(
    history: DataFrame, teams: DataFrame, updates: DataFrame
) -> tuple[DataFrame, ...]:
    """Return the game keys invalidated by `updates`, the replacement ratings and the standings."""
    updates = checkpoint(first_per_key(updates, GAME_KEY, "serial DESC"))
    teams = checkpoint(teams)
    games = updates.where("kind = 'game'").select(*_GAME_COLUMNS)
    stale_keys = games.select(*_DATED_GAME_KEY)
    last_processed = teams.groupBy("league").agg(
        F.expr("max((last_game_date, last_game_id)) AS reached")
    )
    late_updates = updates.join(last_processed, "league").where(
        "(since, game_id) <= reached"
    )
    replay_starts = checkpoint(
        late_updates.groupBy("league").agg(F.min("since").alias("since"))
    )
    if not replay_starts.isEmpty():
        rated_games = history.join(replay_starts, "league")
        affected_games = rated_games.where("game_date >= since")
        games = checkpoint(
            games.union(
                affected_games.join(updates, GAME_KEY, "left_anti").select(
                    *_GAME_COLUMNS
                )
            )
        )
        stale_keys = stale_keys.union(affected_games.select(*_DATED_GAME_KEY))
        restored_teams = _aggregate_team_state(
            _to_team_game_rows(rated_games.where("game_date < since"))
        )
        teams = checkpoint(
            teams.join(replay_starts, "league", "left_anti").unionByName(restored_teams)
        )
    appearances = games.selectExpr(
        "league", "explode(array(home_team, away_team)) AS team"
    )
    large_leagues = elo.find_large_leagues_from_appearances(
        appearances.union(teams.select(*_TEAM_KEY))
    )
    rated_games = checkpoint(
        elo.replay(games, large_leagues=large_leagues, start=teams)
    )
    return (
        stale_keys,
        rated_games,
        checkpoint(
            _aggregate_team_state(teams.unionByName(_to_team_game_rows(rated_games)))
        ),
    )


def _to_team_game_rows(rated_games: DataFrame) -> DataFrame:
    return _select_team_state(
        elo.get_team_ratings(rated_games).selectExpr("*", "1L AS games")
    )


def _select_team_state(df: DataFrame) -> DataFrame:
    last_game_exprs = "game_id AS last_game_id", "elo", "game_date AS last_game_date"
    return df.selectExpr(*_TEAM_KEY, "games", *last_game_exprs, "season", "era")


def _aggregate_team_state(df: DataFrame) -> DataFrame:
    """Return the latest record for each team, with `games` summed over all of its records."""
    latest = F.expr(
        "max(struct(last_game_date, last_game_id, elo, season, era)) AS latest"
    )
    teams = df.groupBy(*_TEAM_KEY).agg(F.sum("games").alias("games"), latest)
    return teams.select("*", "latest.*").select(*df.columns)
