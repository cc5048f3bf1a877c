"""Find the confidence threshold at which cover picks become profitable.

Step i keeps picks whose probability differs from 0.5 by more than i/1000. A pick that passes one
step also passes all lower steps, so each bet is counted once, at the highest step it passes, and
the sweep is a running sum over those counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_THRESHOLD_STEPS = 499
# A spread bet risks 110 to win 100, which breaks even at this hit rate.
RISK, REWARD, BREAK_EVEN = 110, 100, 0.5238

_MODEL_KEY = ["league", "model_name"]
_SWEEP_COLUMNS = ["step_no", "threshold", "bets", "wins", "hit_rate", "profit"]


def sweep_thresholds(bets: DataFrame) -> DataFrame:
    """Compute bet count, hit rate and profit per league and model at every threshold step."""
    return _compute_step_metrics(bets).where("step_no > 0")


def select_best_thresholds(bets: DataFrame) -> DataFrame:
    """Select the most profitable step above break-even, falling back to step 0 (all bets)."""
    eligible_steps = _compute_step_metrics(bets).where(
        f"step_no = 0 OR hit_rate > {BREAK_EVEN}D"
    )
    sort_key_sql = "struct(step_no > 0, profit, bets, -step_no)"
    best_step = F.expr(
        f"max_by(struct({', '.join(_SWEEP_COLUMNS)}), {sort_key_sql}) AS best"
    )
    return (
        eligible_steps.groupBy(*_MODEL_KEY).agg(best_step).select(*_MODEL_KEY, "best.*")
    )


def filter_bets_by_threshold(bets: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the bets that pass the threshold selected for their league and model."""
    bets_with_step = bets.join(thresholds.select(*_MODEL_KEY, "step_no"), _MODEL_KEY)
    return bets_with_step.where(f"step_no = 0 OR {_threshold_predicate_sql('step_no')}")


def _threshold_predicate_sql(step_sql: str) -> str:
    return f"(prob_avg < 0.5D - ({step_sql}) / 1000D OR prob_avg > 0.5D + ({step_sql}) / 1000D)"


def _compute_step_metrics(bets: DataFrame) -> DataFrame:
    nearest_step_sql = (
        f"int(rint(least(abs(prob_avg - 0.5D) * 1000, {NUM_THRESHOLD_STEPS})))"
    )
    step_counts = (
        bets.selectExpr(
            *_MODEL_KEY, "prob_avg", "bet_won", f"{nearest_step_sql} AS nearest"
        )
        .groupBy(
            *_MODEL_KEY,
            F.expr(
                f"greatest(nearest - int(NOT {_threshold_predicate_sql('nearest')}), 0) last_step"
            ),
        )
        .agg(F.expr("struct(count(1) AS bets, sum(bet_won) AS wins) AS tally"))
        .groupBy(*_MODEL_KEY)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(last_step, tally))) AS tallies"
            )
        )
    )
    window_sql = "OVER (PARTITION BY league, model_name ORDER BY step_no DESC)"
    return (
        step_counts.selectExpr(
            "*", f"explode(sequence(0, {NUM_THRESHOLD_STEPS})) AS step_no"
        )
        .selectExpr(*_MODEL_KEY, "step_no", "tallies[step_no] AS tally")
        .selectExpr(
            *_MODEL_KEY,
            "step_no",
            "0.5D + step_no / 1000D AS threshold",
            f"coalesce(sum(tally.bets) {window_sql}, 0) AS bets",
            f"coalesce(sum(tally.wins) {window_sql}, 0) AS wins",
        )
        .selectExpr(
            "*",
            "try_divide(wins, bets) AS hit_rate",
            f"{REWARD} * wins - {RISK} * (bets - wins) AS profit",
        )
    )
