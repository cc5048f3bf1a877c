"""Rest days and schedule congestion. Only rows that are `played` count as games."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.series import SeriesSpec
from matchframe.sources.scratch import checkpoint

SCHEDULE_FEATURES = ["rest", "threein4b2b", "threein4"]
MAX_REST_DAYS = 7


def add_rest_days(
    rows: DataFrame, series: SeriesSpec, max_days: int, fill: bool = True
) -> DataFrame:
    """Add `rest`: the days since the previous game in the series, capped at `max_days`.

    If there is no previous game, `rest` is `max_days` when `fill` is set and null otherwise.
    """
    partition_keys = ", ".join(series.keys)

    def build_rest_expr(order_by: str) -> str:
        last_game_date = f"""max(IF(played, game_date, NULL)) OVER (PARTITION BY {partition_keys} ORDER BY {order_by}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        rest_days = f"least(datediff(game_date, {last_game_date}), {max_days})"
        return (
            f"{rest_days} AS rest"
            if fill
            else f"nvl2({last_game_date}, {rest_days}, NULL) AS rest"
        )

    if not series.split:
        return rows.selectExpr("*", build_rest_expr(", ".join(series.order)))
    # Aggregate by day so that window size is bounded by the date range, not the series length.
    rows = checkpoint(rows)
    day_keys = [*series.keys, "game_date"]
    game_days = rows.groupBy(*day_keys).agg(
        F.expr("bool_or(played) AS played"),
        F.expr("min(IF(played, game_id, NULL)) AS _first"),
    )
    return (
        rows.join(
            game_days.selectExpr(*day_keys, "_first", build_rest_expr("game_date")),
            day_keys,
        )
        .withColumn("rest", F.expr("IF(played AND game_id != _first, 0, rest)"))
        .drop("_first")
    )


def add_congestion_features(rows: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add `recent_games` (games in the previous four days) and two third-game-in-four-days flags.

    `threein4b2b` is set if that game is the day after the second, and `threein4` after a day off.
    """
    partition_keys = ", ".join(series.keys)
    lookback_window = f"OVER (PARTITION BY {partition_keys} ORDER BY _day RANGE BETWEEN 4 PRECEDING AND 1 PRECEDING)"

    def build_flag_expr(*game_day_offsets: int) -> str:
        conditions = [
            f"array_contains(_busy, _day - {offset}) = {offset in game_day_offsets}"
            for offset in (1, 2, 3)
        ]
        return f"int({' AND '.join(conditions)})"

    def compute_congestion(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("*", "unix_date(game_date) AS _day")
            .selectExpr(
                "*",
                f"collect_set(IF(_games > 0, _day, NULL)) {lookback_window} AS _busy",
                f"int(coalesce(sum(_games) {lookback_window}, 0)) AS recent_games",
            )
            .selectExpr(
                "* EXCEPT (_games, _day, _busy)",
                f"{build_flag_expr(1, 3)} AS threein4b2b",
                f"{build_flag_expr(2, 3)} AS threein4",
            )
        )

    if not series.split:
        return compute_congestion(rows.selectExpr("*", "int(played) AS _games"))
    rows = checkpoint(rows)
    day_keys = [*series.keys, "game_date"]
    return rows.join(
        compute_congestion(
            rows.groupBy(*day_keys).agg(F.expr("count_if(played) _games"))
        ),
        day_keys,
    )


def add_schedule_features(
    rows: DataFrame, team_series: SeriesSpec, fill_rest: bool = True
) -> DataFrame:
    """Add congestion features across seasons and rest days within each season."""
    return add_rest_days(
        add_congestion_features(rows, team_series),
        partition_by_season(team_series),
        MAX_REST_DAYS,
        fill_rest,
    )


def compute_schedule_load(
    rows: DataFrame, team_series: SeriesSpec, today: date, fill_rest: bool = True
) -> DataFrame:
    """Compute schedule features, game numbers and days until the next game (or `today` if none)."""
    games = rows.selectExpr(
        *team_series.keys, "game_id", "season", "game_date", "true AS played"
    )
    next_date_expr = (
        f"IF(count(1) {{window}} = 2, max(game_date) {{window}}, DATE '{today}')"
    )
    with_schedule = add_schedule_features(
        team_series.numbered(games, "game_no"), team_series, fill_rest
    )
    return team_series.reversed().trailing(
        with_schedule, 2, {"days_to_next": f"datediff({next_date_expr}, game_date)"}
    )


def partition_by_season(team_series: SeriesSpec) -> SeriesSpec:
    """Add `season` to the partition keys so that each team's series resets every season."""
    return replace(team_series, keys=(*team_series.keys, "season"))
