"""Rating games with NumPy inside a task.

Games that share no team do not depend on each other, so a whole *wave* of them is rated at once:
across all leagues in the task, and under all variants of the rules.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from matchframe.plans.ratings.rules import EloRules


class LabelEncoder:
    """Gives every distinct text a number, from 0 in order of first sight. Null has one too."""

    def __init__(self):
        self._numbers: dict[str | None, int] = {None: 0}

    def __len__(self) -> int:
        return len(self._numbers)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        coded = texts.dictionary_encode(null_encoding="encode")
        known = self._numbers
        distinct = [
            known.setdefault(text, len(known)) for text in coded.dictionary.to_pylist()
        ]
        return np.array(distinct, np.int64)[coded.indices.to_numpy()]


class RatingState:
    """Numbered teams with their `elo` under each variant, and the era that it dates from."""

    def __init__(self, rules: EloRules):
        self.rules = rules
        self.elo = np.empty((0, len(rules.entry_rating)))
        self.since = np.empty(0)

    def extend(self, teams: int) -> None:
        """Make room for so many teams. New ones have no rating until they play."""
        self.elo, self.since = _extend_array(self.elo, teams, np.nan), _extend_array(
            self.since, teams, np.nan
        )

    def play(
        self,
        games: pa.RecordBatch,
        teams: np.ndarray,
        eras: np.ndarray,
        given: np.ndarray | None = None,
    ) -> np.ndarray:
        """Apply games in order; return the ratings before them by game, side and variant.

        `teams` has the home and the away number. A side with the number -1 is rated elsewhere and
        enters with its rating in `given`. Games that are not `played` change nothing.
        """
        margins, home_wins = (
            games[name].cast("double").to_numpy(False)[:, None]
            for name in ("margin", "home_win")
        )
        moves = games["played"].to_numpy(False)[:, None] & (teams >= 0)
        before = np.empty((*teams.shape, self.elo.shape[1]))
        for wave in _iter_topological_batches(teams):
            sides, era = teams[wave], eras[wave, None]
            idle = (era - self.since[sides])[..., None]
            ratings = np.where(
                np.isnan(idle),
                self.rules.entry_rating,
                self.rules.regressed(self.elo[sides], idle),
            )
            if given is not None:
                ratings[sides < 0] = given[wave]
            before[wave] = ratings
            home, away = ratings[:, 0], ratings[:, 1]
            chance = self.rules.home_win_prob(home, away)
            gain = self.rules.home_gain(
                home, away, margins[wave], home_wins[wave], chance
            )
            home += gain
            away -= gain
            moved = moves[wave]
            self.elo[sides[moved]], self.since[sides[moved]] = (
                ratings[moved],
                (era * moved)[moved],
            )
        return before


class EraState:
    """Numbered leagues with their current `era` and the number of their current season."""

    def __init__(self):
        self.era = np.empty(0, np.int64)
        self.season = np.empty(0, np.int64)

    def extend(self, leagues: int) -> None:
        self.era, self.season = _extend_array(self.era, leagues, 0), _extend_array(
            self.season, leagues, 0
        )

    def resume(
        self, leagues: np.ndarray, seasons: np.ndarray, eras: np.ndarray
    ) -> None:
        """Go on from the latest of some saved eras."""
        np.maximum.at(self.era, leagues, eras)
        latest = eras == self.era[leagues]
        self.season[leagues[latest]] = seasons[latest]

    def advance(
        self, leagues: np.ndarray, seasons: np.ndarray, played: np.ndarray
    ) -> np.ndarray:
        """The era of each game in order. Only those that are `played` move their league on."""
        order = np.argsort(leagues, kind="stable")
        leagues = leagues[order]
        seasons = seasons[order]
        played = played[order]
        firsts = np.searchsorted(leagues, leagues)
        latest = np.maximum.accumulate(np.where(played, np.arange(len(order)), -1))
        previous = np.append(-1, latest[:-1])
        opens = seasons != np.where(
            previous >= firsts, seasons[previous], self.season[leagues]
        )
        opened = np.cumsum(opens & played) - (opens & played)
        eras = self.era[leagues] + opened - opened[firsts] + opens
        self.resume(leagues[played], seasons[played], eras[played])
        return eras[np.argsort(order)]


def _iter_topological_batches(teams: np.ndarray) -> Iterator[np.ndarray]:
    """Sets of games, each of which holds those whose teams' earlier games have all been yielded."""
    sides = np.argsort(teams, axis=None, kind="stable")
    in_order = teams.ravel()[sides]
    again = (in_order[1:] == in_order[:-1]) & (in_order[1:] >= 0)
    next_games = np.full(teams.shape, -1)
    next_games.flat[sides[:-1][again]] = sides[1:][again] // 2
    waiting = np.bincount(next_games[next_games >= 0], minlength=len(teams))
    wave = np.flatnonzero(waiting == 0)
    while len(wave):
        yield wave
        following = next_games[wave]
        following = following[following >= 0]
        np.subtract.at(waiting, following, 1)
        wave = np.unique(following[waiting[following] == 0])


def _extend_array(values: np.ndarray, size: int, filler: float) -> np.ndarray:
    if size <= len(values):
        return values
    return np.concatenate(
        [values, np.full((size, *values.shape[1:]), filler, values.dtype)]
    )
