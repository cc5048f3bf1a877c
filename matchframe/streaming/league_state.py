"""Maintain per-league ratings in Spark's state store across micro-batches.

The state holds one row per team and no game history, so it can only rate games that arrive in
order. All other games are forwarded with a new replay request, to be recomputed from the stored
history. The league then waits for the standings that match its latest request and resumes from
them.

Input and output events both have a `kind`:

- `game`, `withdrawn`: a game's current status as of its `serial`-th row, effective from `since`.
- `spread`: the league's batch is too large for one task and bypasses the state store.
- `ticket`: as output, requests a replay of the league; as input, marks that replay as complete.
- `team`: a team's standing. `rated`: a game with its pre-game ratings.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from matchframe.plans.ratings.rules import DEFAULT_RULES, stack_rules
from matchframe.plans.ratings.waves import RatingState

_STRING_COLUMNS = [
    "league",
    "kind",
    "game_id",
    "season",
    "home_team",
    "away_team",
    "team",
]
# Dates are stored as epoch days and missing integers default to 0, so pandas preserves dtypes.
_LONG_COLUMNS = ["serial", "since", "day", "home_win", "games", "era"]
_DOUBLE_COLUMNS = ["margin", "home", "away", "elo"]
_COLUMN_TYPES = dict.fromkeys(_STRING_COLUMNS, "string") | dict.fromkeys(
    _LONG_COLUMNS, "long"
)
_COLUMN_TYPES |= dict.fromkeys(_DOUBLE_COLUMNS, "double")
_EVENT_DEFAULTS = (
    dict.fromkeys(_STRING_COLUMNS)
    | dict.fromkeys(_LONG_COLUMNS, 0)
    | dict.fromkeys(_DOUBLE_COLUMNS, 0.0)
)
_TEAM_STATE_COLUMNS = ["team", "games", "game_id", "day", "season", "era", "elo"]
_SORT_COLUMNS = ["day", "game_id"]

EVENT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMN_TYPES.items())


def to_events(df: DataFrame) -> DataFrame:
    """Conform `df` to `EVENT_SCHEMA`, filling missing columns with defaults."""
    columns = {
        name: F.col(name) if name in df.columns else _EVENT_DEFAULTS[name]
        for name in _COLUMN_TYPES
    }
    return df.select(
        *[
            F.lit(columns[name]).cast(_COLUMN_TYPES[name]).alias(name)
            for name in _COLUMN_TYPES
        ]
    )


def rate_with_state(events: DataFrame, max_rows: int) -> DataFrame:
    """Rate an event stream statefully, buffering up to about `max_rows` games and teams per task."""

    def process_league(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        for output in _update_league_state(chunks, state, max_rows):
            missing = {
                name: default
                for name, default in _EVENT_DEFAULTS.items()
                if name not in output
            }
            yield output.assign(**missing | {"league": key[0]})[list(_COLUMN_TYPES)]

    team_fields = [
        f"{name} array<{_COLUMN_TYPES[name]}>" for name in _TEAM_STATE_COLUMNS
    ]
    state_schema = ", ".join(["ticket long", "waiting boolean", *team_fields])
    return events.groupBy("league").applyInPandasWithState(
        process_league,
        EVENT_SCHEMA,
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _update_league_state(
    chunks: Iterator[pd.DataFrame], state: GroupState, max_rows: int
) -> Iterator:
    replay_id, awaiting_replay, *team_arrays = (
        state.get if state.exists else (0, False, *[[]] * len(_TEAM_STATE_COLUMNS))
    )
    teams, buffer, capacity = (
        pd.DataFrame(dict(zip(_TEAM_STATE_COLUMNS, team_arrays, strict=True))),
        [],
        max_rows,
    )
    for chunk in chunks:
        buffer.append(chunk)
        if (capacity := capacity - len(chunk)) < len(teams):
            break
    events = pd.concat(buffer, ignore_index=True)
    within_limit = capacity >= len(teams)

    response = events[
        events["kind"].isin(["ticket", "team"]) & (events["serial"] == replay_id)
    ]
    if within_limit and awaiting_replay and (response["kind"] == "ticket").any():
        teams, awaiting_replay = (
            response[response["kind"] == "team"].drop_duplicates("team")[
                _TEAM_STATE_COLUMNS
            ],
            False,
        )
    updates = (
        _filter_game_events(events)
        .sort_values("serial")
        .drop_duplicates("game_id", keep="last")
    )
    last_processed = max(
        zip(teams["day"], teams["game_id"], strict=True), default=(-np.inf,)
    )
    has_late_games = (
        min(zip(updates["since"], updates["game_id"], strict=True), default=(np.inf,))
        <= last_processed
    )
    if (
        has_late_games
        or not within_limit
        or (awaiting_replay and len(updates))
        or (events["kind"] == "spread").any()
    ):
        replay_id, awaiting_replay, teams = replay_id + 1, True, teams[:0]
        yield pd.DataFrame({"kind": ["ticket"], "serial": replay_id})
        yield updates
        yield from map(_filter_game_events, chunks)
    elif len(games := updates[updates["kind"] == "game"].sort_values(_SORT_COLUMNS)):
        games, teams = _rate_games(games, teams.sort_values(_SORT_COLUMNS))
        yield games.assign(kind="rated")
        yield teams.assign(kind="team")
    state.update(
        (
            replay_id,
            awaiting_replay,
            *(teams[name].tolist() for name in _TEAM_STATE_COLUMNS),
        )
    )


def _filter_game_events(events: pd.DataFrame) -> pd.DataFrame:
    return events[events["kind"].isin(["game", "withdrawn"])]


def _rate_games(
    games: pd.DataFrame, teams: pd.DataFrame
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the games with their `era` and pre-game ratings, and the updated standings."""
    team_names = games[["home_team", "away_team"]].to_numpy()
    codes, unique_teams = pd.factorize(
        np.append(teams["team"].to_numpy(object), team_names)
    )
    ratings = RatingState(stack_rules([DEFAULT_RULES]))
    team_indices = codes[len(teams) :]
    ratings.extend(len(unique_teams))
    ratings.elo[: len(teams), 0], ratings.since[: len(teams)] = (
        teams["elo"],
        teams["era"],
    )

    season, era = teams[["season", "era"]].iloc[-1] if len(teams) else (None, 0)
    eras = era + np.cumsum(
        games["season"].to_numpy() != [season, *games["season"].iloc[:-1]]
    )
    outcomes = pa.record_batch(games[["margin", "home_win"]].assign(played=True))
    pregame_ratings = ratings.play(outcomes, team_indices.reshape(-1, 2), eras)
    games = games.assign(
        era=eras, home=pregame_ratings[:, 0, 0], away=pregame_ratings[:, 1, 0]
    )

    team_games = games.iloc[np.arange(len(games)).repeat(2)]
    team_games = team_games.assign(
        team=team_names.ravel(), games=1, elo=ratings.elo[team_indices, 0]
    )[_TEAM_STATE_COLUMNS]
    combined = (
        pd.concat([teams, team_games], ignore_index=True) if len(teams) else team_games
    )
    cumulative = combined.assign(games=combined.groupby("team")["games"].cumsum())
    return games, cumulative.drop_duplicates("team", keep="last")
