"""Efficiency ratios, computed from smoothed counts so that each game is weighted by volume."""

from collections.abc import Mapping

import numpy as np

Counts = Mapping[str, np.ndarray]

RATIOS = [
    "oreb_pct",
    "dreb_pct",
    "reb_pct",
    "ts_pct",
    "efg_pct",
    "ast_ratio",
    "tov_pct",
]
# The share of free throws that end a possession.
FREE_THROW_POSSESSIONS = 0.44


def compute_efficiency_ratios(
    team_stats: Counts, opp_stats: Counts, tempo: str, standard_ts_pct: bool = False
) -> dict[str, np.ndarray]:
    """Compute a team's `RATIOS` against its opponent; assists are divided by the `tempo` column.

    By default, the `ts_pct` denominator doubles only field-goal attempts. With `standard_ts_pct`,
    it also doubles the free-throw term.
    """
    fg_attempts = team_stats["fg2a"] + team_stats["fg3a"]
    ft_possessions = FREE_THROW_POSSESSIONS * team_stats["fta"]
    return {
        "oreb_pct": _share(team_stats["oreb"], opp_stats["dreb"]),
        "dreb_pct": _share(team_stats["dreb"], opp_stats["oreb"]),
        "reb_pct": _share(team_stats["reb"], opp_stats["reb"]),
        "ts_pct": _safe_divide(
            team_stats["pts"],
            2 * fg_attempts + (2 if standard_ts_pct else 1) * ft_possessions,
        ),
        "efg_pct": _safe_divide(
            team_stats["fg2m"] + 1.5 * team_stats["fg3m"], fg_attempts
        ),
        "ast_ratio": _safe_divide(100 * team_stats["ast"], team_stats[tempo]),
        "tov_pct": 100 * _share(team_stats["tov"], fg_attempts + ft_possessions),
    }


def compute_pie(team_stats: Counts, opp_stats: Counts) -> np.ndarray:
    """Compute Player Impact Estimate (PIE): a team's share of net positive events in its games."""
    return _share(_compute_net_impact(team_stats), _compute_net_impact(opp_stats))


def _compute_net_impact(stats: Counts) -> np.ndarray:
    positive_events = sum(
        stats[name] for name in ("pts", "fg2m", "fg3m", "ftm", "dreb", "ast", "stl")
    )
    negative_events = sum(stats[name] for name in ("fg2a", "fg3a", "fta", "pf", "tov"))
    return positive_events + (stats["oreb"] + stats["blk"]) / 2 - negative_events


def _share(part: np.ndarray, remainder: np.ndarray) -> np.ndarray:
    return _safe_divide(part, part + remainder)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator == 0, np.nan, denominator)
