"""Margin-adjusted Elo formulas that work on scalars, NumPy arrays and Spark columns."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import Literal, TypeVar

import numpy as np
from pyspark.sql import Column

Number = TypeVar("Number", float, np.ndarray, Column)


@dataclass(frozen=True)
class EloRules:
    """Parameters for initial ratings, per-game updates and mean reversion between seasons."""

    home_edge: float = 69
    """Home advantage: rating points added to the home team for that game only."""
    gap_rule: Literal["winner", "away"] = "winner"
    """Whose rating lead damps the update. A big win is less informative for a favourite."""
    entry_rating: float = 1300.0
    league_mean: float = 1505.0
    carry_over: float = 0.75
    """The fraction of its rating that a team retains from one season to the next."""
    points_per_margin: float = 28.0

    def home_win_prob(self, home: Number, away: Number) -> Number:
        return 1 / (1 + 10.0 ** ((away - (home + self.home_edge)) / 400))

    def home_gain(
        self,
        home: Number,
        away: Number,
        margin: Number,
        home_win: Number,
        win_prob: Number,
    ) -> Number:
        """Return the rating points transferred from the away team to the home team.

        The K-factor of 20 is scaled by basketball's standard margin-of-victory multiplier.
        """
        home_lead = home + self.home_edge - away
        rating_gap = home_lead * (2 * (self.gap_rule == "winner") * home_win - 1)
        winning_margin = margin * (2.0 * home_win - 1)
        return (
            20
            * (winning_margin + 3) ** 0.8
            / (7.5 + 0.006 * rating_gap)
            * (home_win - win_prob)
        )

    def regressed(self, rating: Number, elapsed_seasons: Number) -> Number:
        """Regress a rating toward the league mean, once per season change."""
        retention = self.carry_over**elapsed_seasons
        return retention * rating + (1 - retention) * self.league_mean


DEFAULT_RULES = EloRules()


def stack_rules(variants: Sequence[EloRules]) -> EloRules:
    """Stack the variants into one `EloRules` with array fields, vectorised along the last axis."""
    return EloRules(*map(np.array, zip(*map(astuple, variants))))
