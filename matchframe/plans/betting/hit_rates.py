"""Hit rates and error metrics per model, by segment, team, predicted probability and season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_ATTRIBUTES = [
    "spread_band",
    "home_favored",
    "bet_home",
    "bet_favorite",
    "home_pred_winner",
    "agrees_with_market",
    "big_edge",
]
BIG_EDGE_THRESHOLD = 3

_NUM_PROBABILITY_BINS = 10


def derive_bet_attributes(settled_bets: DataFrame) -> DataFrame:
    """Derive each spread bet's edge band, spread band, backed side and market agreement."""
    return settled_bets.where("edge IS NOT NULL").selectExpr(
        "league",
        "model_name",
        "game_id",
        "edge",
        "bet_home",
        "ats_won",
        "int(nullif(home_spread, 0) < 0) AS home_favored",
        "int(IF(bet_home = 1, home_spread < 0, home_spread > 0)) AS bet_favorite",
        "int(home_score_pred > away_score_pred) AS home_pred_winner",
        "int(sign(home_spread) != sign(home_score_pred - away_score_pred)) AS agrees_with_market",
        "home_covered",
        "int(home_covered = int(nullif(home_spread, 0) < 0)) AS favorite_covered",
        "int(least(abs(edge), 4)) AS edge_band",
        """CASE WHEN abs(home_spread) < 3 THEN '0to3' WHEN abs(home_spread) < 6 THEN '3to5.5'
            WHEN abs(home_spread) < 9 THEN '6to8.5' ELSE '9+' END AS spread_band""",
    )


def compute_segment_hit_rates(bets: DataFrame) -> DataFrame:
    """Compute each model's hit rates, grouped by every subset of `SEGMENT_ATTRIBUTES`.

    Bets are pre-aggregated by all attributes, so only the aggregated counts are cubed.
    """
    outcomes = ["ats_won", "home_covered", "favorite_covered"]
    agg_exprs = {"bets": "count(1)"}
    agg_exprs |= {
        f"{fn}_{name}": f"{fn}({name})" for name in outcomes for fn in ("count", "sum")
    }
    pre_aggregated = (
        bets.selectExpr("*", f"int(edge_band >= {BIG_EDGE_THRESHOLD}) AS big_edge")
        .groupBy("model_name", *SEGMENT_ATTRIBUTES)
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()])
    )
    in_subset = {
        name: f"bit_get(subset, {bit}) = 1"
        for bit, name in enumerate(SEGMENT_ATTRIBUTES)
    }
    names_sql = ", ".join(
        f"IF({cond}, '{name}', NULL)" for name, cond in in_subset.items()
    )
    return (
        pre_aggregated.selectExpr(
            "*", f"explode(sequence(0, {2 ** len(SEGMENT_ATTRIBUTES) - 1})) AS subset"
        )
        .selectExpr(
            "model_name",
            f"IF(subset = 0, 'all', concat_ws('+', {names_sql})) AS segment",
            *[
                f"IF({cond}, {name}, NULL) AS {name}"
                for name, cond in in_subset.items()
            ],
            *agg_exprs,
        )
        .groupBy("model_name", "segment", *SEGMENT_ATTRIBUTES)
        .agg(
            F.expr("sum(bets) AS bets"),
            F.expr("sum(count_ats_won) AS decided"),
            F.expr("coalesce(sum(sum_ats_won), 0) AS wins"),
            *[
                F.expr(
                    f"try_divide(sum(sum_{outcome}), sum(count_{outcome})) AS {rate_column}"
                )
                for outcome, rate_column in zip(
                    outcomes,
                    ["hit_rate", "home_cover_rate", "favorite_cover_rate"],
                    strict=True,
                )
            ],
        )
    )


def compute_team_hit_rates(settled_bets: DataFrame) -> DataFrame:
    """Rank teams, per league and model, by the hit rate of spread bets on their games.

    The ranking window runs over distinct hit rates, so it stays small regardless of team count.
    """
    team_rates = (
        settled_bets.where("ats_won IS NOT NULL")
        .selectExpr("*", "posexplode(array(away_team, home_team)) AS (at_home, team)")
        .groupBy("league", "model_name", "team")
        .agg(
            F.expr("count_if(at_home = 1) AS home_bets"),
            F.expr("count_if(at_home = 1 AND ats_won = 1) AS home_wins"),
            F.expr("count_if(at_home = 0) AS away_bets"),
            F.expr("count_if(at_home = 0 AND ats_won = 1) AS away_wins"),
        )
        .selectExpr(
            "*", "(home_wins + away_wins) / (home_bets + away_bets) AS hit_rate"
        )
    )
    keys = ["league", "model_name", "hit_rate"]
    running_count_sql = (
        "sum(count) OVER (PARTITION BY league, model_name ORDER BY hit_rate DESC)"
    )
    ranks = (
        team_rates.groupBy(*keys)
        .count()
        .selectExpr(*keys, f"int({running_count_sql} - count + 1) AS rank_no")
    )
    return team_rates.join(ranks, keys).select(*team_rates.columns, "rank_no")


def compute_calibration_bins(settled_bets: DataFrame) -> DataFrame:
    """Aggregate outcomes into ten equal-width, right-inclusive bins of home win probability."""
    bin_cases_sql = " ".join(
        f"WHEN home_win_prob <= {k / _NUM_PROBABILITY_BINS}D THEN {k}"
        for k in range(1, _NUM_PROBABILITY_BINS + 1)
    )
    return (
        settled_bets.where("home_win_prob > 0 AND home_win_prob <= 1")
        .groupBy("model_name", F.expr(f"CASE {bin_cases_sql} END AS bin_no"))
        .agg(
            F.expr("count(1) AS games"),
            F.expr("avg(home_win_prob) AS mean_prob"),
            F.expr("avg(int(home_score > away_score)) AS home_win_rate"),
            F.expr("avg(ml_won) AS ml_hit_rate"),
            F.expr("avg(ats_won) AS ats_hit_rate"),
        )
    )


def compute_error_metrics(settled_bets: DataFrame) -> DataFrame:
    """Compute score and margin MAE, RMSE and R2, plus winner accuracy, per model and season."""
    scored_filter = (
        "FILTER (WHERE home_score_pred IS NOT NULL AND away_score_pred IS NOT NULL)"
    )
    targets = {
        "home": ("home_score_pred", "home_score"),
        "away": ("away_score_pred", "away_score"),
        "margin": ("margin_pred", "margin"),
    }
    metric_exprs = [f"count(1) {scored_filter} AS scored"]
    for name, (predicted, actual) in targets.items():
        mse_sql = f"avg(pow({predicted} - {actual}, 2)) {scored_filter}"
        metric_exprs += [
            f"avg(abs({predicted} - {actual})) {scored_filter} AS {name}_mae",
            f"sqrt({mse_sql}) AS {name}_rmse",
            f"1 - try_divide({mse_sql}, var_pop({actual}) {scored_filter}) AS {name}_r2",
        ]
    metric_exprs += [
        "avg(int((margin_pred > 0) = (margin > 0))) AS winner_agreement",
        "count(ml_won) AS picked",
        "avg(ml_won) AS accuracy",
    ]
    with_margins = settled_bets.selectExpr(
        "*",
        "home_score_pred - away_score_pred AS margin_pred",
        "double(home_score) - away_score AS margin",
    )
    return with_margins.groupBy("model_name", "season").agg(*map(F.expr, metric_exprs))


def summarize_betting_record(graded_bets: DataFrame, *group_keys: str) -> DataFrame:
    """Count settled and pending picks, and each market's wins and losses, per league and model."""
    count_exprs = [
        F.expr(f"count_if({market}_won = {value}) AS {market}_{outcome}")
        for market in ("ats", "ml", "total")
        for outcome, value in (("wins", 1), ("losses", 0))
    ]
    return (
        graded_bets.where("model_name IS NOT NULL")
        .groupBy("league", "model_name", *group_keys)
        .agg(
            F.expr("count(game_id) settled"),
            F.expr("count(1) - count(game_id) pending"),
            *count_exprs,
        )
    )
