"""Accuracy reports for market spreads. All functions take the output of `join_team_lines`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.significance import student_t_p_value


def compute_spread_error(lines: DataFrame) -> DataFrame:
    """Compute the spread's mean absolute error against the final margin, by league and season."""
    games = lines.where("home_game = 1 AND spread IS NOT NULL")
    return games.groupBy("league", "season").agg(
        F.expr("count(1) AS games"), F.expr("avg(abs(ats_diff)) AS mean_abs_error")
    )


def compute_side_rates(lines: DataFrame) -> DataFrame:
    """Compute home and favourite win and cover rates; a null season is the all-season rollup."""
    group_keys = ["side", "league"]
    return (
        _explode_sides(lines)
        .groupingSets([[*group_keys, "season"], group_keys], *group_keys, "season")
        .agg(
            F.expr("count(1) AS games"),
            F.expr("avg(win) AS win_rate"),
            F.expr("count(team_covered) AS decided"),
            F.expr("avg(team_covered) AS cover_rate"),
        )
    )


def compute_cover_rate_by_spread(lines: DataFrame) -> DataFrame:
    """Compute cover rates for home teams and favourites at each spread, excluding pushes."""
    decided_lines = _explode_sides(lines).where("team_covered IS NOT NULL")
    return decided_lines.groupBy("side", "spread").agg(
        F.expr("count(1) AS games"),
        F.expr("sum(team_covered) AS covers"),
        F.expr("avg(team_covered) AS cover_rate"),
    )


def home_cover_t_test(lines: DataFrame) -> DataFrame:
    """Run a one-sample t-test of per-season home cover rates against 0.5 for each league."""
    season_rates = (
        lines.where("home_game = 1 AND team_covered IS NOT NULL")
        .groupBy("league", "season")
        .agg(F.expr("count(1) AS decided"), F.expr("sum(team_covered) AS covers"))
        .selectExpr("*", "covers / decided AS rate")
    )
    league_stats = season_rates.groupBy("league").agg(
        F.expr("int(count(1)) AS seasons"),
        F.expr("avg(rate) AS mean_rate"),
        F.expr("stddev_samp(rate) * int(min(rate) < max(rate)) AS std_rate"),
        F.expr("sum(covers) / sum(decided) AS pooled_rate"),
    )
    t_stat = "try_divide(mean_rate - 0.5D, std_rate / sqrt(seasons)) AS t_stat"
    return league_stats.selectExpr("*", t_stat).select(
        "*",
        student_t_p_value(F.col("t_stat"), F.col("seasons") - 1).alias("p_value"),
        F.expr("try_divide(pooled_rate - 0.5D, std_rate) AS effect_size"),
    )


def _explode_sides(lines: DataFrame) -> DataFrame:
    """Explode lines that have a spread into one row per matching `side` ("home", "favourite")."""
    sides_sql = "explode(array(IF(home_game = 1, 'home', NULL), IF(spread < 0, 'favourite', NULL)))"
    lines_with_spread = lines.where("spread IS NOT NULL")
    return lines_with_spread.selectExpr(f"{sides_sql} AS side", "*").where(
        "side IS NOT NULL"
    )
