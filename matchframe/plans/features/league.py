"""League averages, used to remove long-term, league-wide trends from team form."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.numbers import pack_sql
from matchframe.operators import scan
from matchframe.operators.series import SeriesSpec
from matchframe.operators.smoothing import SmoothingSpec, span_decay
from matchframe.plans.cleaning.boxscores import (
    STATISTICS,
    scale_per_100_possessions,
    adjust_for_pace,
)
from matchframe.plans.cleaning.games import explode_team_views, to_team_rows
from matchframe.plans.features.forecasts import DEFAULT_SPAN
from matchframe.session import MAX_GROUP_ROWS, setting

LEAGUE_DAY_KEY = ["league", "season", "game_date"]

_STAT_INDICES = range(len(STATISTICS))
_TEAM_GAME_COLUMNS = [
    *LEAGUE_DAY_KEY,
    "game_id",
    "team",
    "true AS played",
    "home_game",
    "team_score",
]
_ROWS_PER_PARTITION = 100_000
_SMOOTHING = SmoothingSpec(
    2 * len(STATISTICS),
    span_decay(np.full((1, 2 * len(STATISTICS)), DEFAULT_SPAN)),
    prepare=lambda values: np.hstack(
        [scale_per_100_possessions(stats) for stats in np.hsplit(values, 2)]
    ),
)


def compute_league_averages(games: DataFrame) -> DataFrame:
    """Compute season-to-date means for each game day in `paced_games`, packed into `averages`.

    Same-day games are excluded, and opening day uses the previous season's final means as a prior.
    Rows are pre-aggregated by day, so window size depends on the number of days, not league size.
    """
    agg_exprs = [
        f"{agg_func}(own.stats[{i}]) AS {agg_func}_{i}"
        for i in _STAT_INDICES
        for agg_func in ("sum", "count")
    ]
    daily_totals = (
        explode_team_views(games).groupBy(*LEAGUE_DAY_KEY).agg(*map(F.expr, agg_exprs))
    )
    cumulative_window = (
        "OVER (PARTITION BY league, season ORDER BY game_date ROWS UNBOUNDED PRECEDING)"
    )
    means_expr = pack_sql(
        f"try_divide(sum(sum_{i}) {cumulative_window}, sum(count_{i}) {cumulative_window})"
        for i in _STAT_INDICES
    )
    lagged_means_expr = (
        "lag(means) OVER (PARTITION BY league ORDER BY game_date, season)"
    )
    # Repartition by league so that both windows share one shuffle.
    running_means = daily_totals.repartition("league").selectExpr(
        *LEAGUE_DAY_KEY, f"{means_expr} AS means"
    )
    return running_means.selectExpr(*LEAGUE_DAY_KEY, f"{lagged_means_expr} AS averages")


def compute_relative_form(games: DataFrame, team_series: SeriesSpec) -> DataFrame:
    """Return team rows for `unpaced_games` with that day's league `averages` and `features`.

    The features are the smoothed team, then opponent, statistics per 100 possessions, minus the
    averages. Counts and averages are shuffled once, by league; features are never shuffled. Large
    leagues are hash-partitioned by team, with the averages replicated to each partition.
    """
    rows_per_partition = min(
        _ROWS_PER_PARTITION, setting(games.sparkSession, MAX_GROUP_ROWS)
    )
    num_partitions = F.expr(f"ceil(2 * count(1) / {rows_per_partition}) AS _parts")
    # Each large league has more than one partition of rows, which bounds the broadcast size.
    large_leagues = F.broadcast(
        games.groupBy("league").agg(num_partitions).where("_parts > 1")
    )
    team_rows = to_team_rows(games.join(large_leagues, "league", "left")).selectExpr(
        *_TEAM_GAME_COLUMNS,
        "concat(own.stats, opp.stats) AS `values`",
        "coalesce(pmod(xxhash64(team), _parts), 0) AS _part",
    )
    daily_averages = compute_league_averages(adjust_for_pace(games)).dropna(
        subset=LEAGUE_DAY_KEY
    )
    replicated_averages = daily_averages.join(
        large_leagues, "league", "left"
    ).selectExpr(
        *daily_averages.columns,
        "explode(sequence(0, coalesce(_parts, 1) - 1)) AS _part",
    )
    combined = team_rows.unionByName(
        replicated_averages, allowMissingColumns=True
    ).repartition("league", "_part")
    # A window reuses the existing partitioning; a join would reshuffle on its join keys.
    averages_col = F.expr(
        f"first(averages, true) OVER (PARTITION BY _part, {', '.join(LEAGUE_DAY_KEY)})"
    )
    rows = combined.withColumn("averages", averages_col).where("played")
    partitioned_series = replace(team_series, keys=(*team_series.keys, "_part"))
    smoothed = scan.with_features(
        rows, partitioned_series, _SMOOTHING, lambda _, means: means.weighted[:, 0]
    )
    relative_form_expr = "zip_with(features, concat(averages, averages), (form, average) -> form - average)"
    return smoothed.drop("_part").withColumn("features", F.expr(relative_form_expr))
