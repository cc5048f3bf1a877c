"""Resample sources to target weights by entropy balancing (Hainmueller, 2012).

Each source has a target word count. Among all document sampling rates that meet the targets and
stay within a cap, those closest in relative entropy to a uniform rate of 1 are exponential tilts,
`min(cap, exp(tilt * size))`, with one tilt per source. The tilts minimise a convex dual whose
gradient is a source's expected word count minus its target. Newton's method finds them, with one
aggregation over all sources per iteration. The rates are then rounded to integer copy counts, so
that each source ends within half a document of its target. All random draws are derived from row
hashes, so the result is deterministic.

A document's size is its word count, with words separated by ASCII whitespace. Null and blank texts
have size 0 and keep a rate of 1. A null source is treated as a source of its own. Every input row
is included, even with a null or duplicate id, and empty input gives an empty result. Long texts are
never split or truncated. Ties for an extra copy are broken by document id.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm.documents import deduplicate_documents, document_key, sanitise_text
from matchframe.llm.staging import stage
from matchframe.operators.series import SeriesSpec, has_oversized_group

# Adds a `weight` column to a DataFrame that has one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

BUDGET_RATIO = 1.5
MAX_COPIES = 2

_TOLERANCE = 1e-6
_MAX_STEPS = 200
# Draws have a density of at most 1/4, so a bucket's expected share of a source is at most 1/4096.
_BUCKETS_PER_UNIT = 1_024


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up weights by source name."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(default_weight))
    )


def cycled_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles `pattern` over sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        pooled = sources.selectExpr("*", "0 AS pool", "source IS NULL AS unnamed")
        spec = SeriesSpec(
            ("pool",), ("unnamed", "source"), has_oversized_group(pooled, ["pool"])
        )
        weight = F.lit([float(value) for value in pattern])[
            (F.col("place") - 1) % len(pattern)
        ]
        return spec.numbered(pooled, "place").withColumn("weight", weight)

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget: float = BUDGET_RATIO,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Return doc_id, source, size, source_size, target, rate and copies for each input row.

    A total of `budget` times the input word count is allocated to the sources by weight. Each
    target is capped at `max_copies` times its source's size, and the excess is redistributed to the
    other sources up to their caps.
    """
    plan = _build_sampling_plan(documents, weight_fn, budget, max_copies)
    columns = "size", "source_size", "target", "rate", "copies"
    return plan.select("key.doc_id", "group.source", *columns)


def mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget: float = BUDGET_RATIO,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Return the input rows, each repeated according to its copy count in `plan_mix`."""
    plan = _build_sampling_plan(documents, weight_fn, budget, max_copies)
    copy_counts = (
        plan.groupBy("key").agg(F.sum("copies").alias("copies")).where("copies > 0")
    )
    sampled = deduplicate_documents(documents, document_key("source")).join(
        copy_counts, "key"
    )
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _build_sampling_plan(
    documents: DataFrame, weight_fn: WeightFunction, budget: float, max_copies: int
) -> DataFrame:
    if budget < 0 or max_copies < 1:
        raise ValueError("budget must not be negative, and max_copies at least 1")
    size = F.regexp_count(sanitise_text(), F.lit(r"\S+")).cast("long").alias("size")
    group_key = F.struct("source").alias("group")
    sizes = stage(documents.select(document_key("source"), group_key, size)).rows
    with stage(sizes.groupBy("group", "size").count()) as histogram:
        sources = histogram.groupBy("group").agg(
            F.sum(F.col("size") * F.col("count")).alias("source_size"),
            F.min(F.nullif("size", F.lit(0))).alias("least_size"),
        )
        weighted = stage(weight_fn(sources.select("*", "group.source"))).rows
        tilts = _solve_tilts(
            histogram, _with_targets(weighted, budget, max_copies), max_copies
        )
    return _round_rates_to_copies(
        sizes.join(tilts, "group").withColumn("rate", _sampling_rate(max_copies))
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add `target` word counts by water-filling, reallocating any excess to uncapped sources."""
    size = F.col("source_size")
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= size * max_copies
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(size),
            F.sum(F.when(is_capped, size * max_copies).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, size * max_copies)
            )
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _sampling_rate(max_copies: int) -> Column:
    """Return the tilted sampling rate, special-casing zero and capped targets (infinite tilt)."""
    tilted_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return (
        F.when(F.col("size") == 0, 1.0)
        .when(F.col("target") <= 0, 0.0)
        .when(F.col("target") >= F.col("source_size") * max_copies, float(max_copies))
        .otherwise(tilted_rate)
    )


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Minimise each source's dual with a bracketed Newton method that falls back to bisection."""
    size = F.col("size")
    target = F.col("target")
    tilt = F.col("tilt")
    log_target_ratio = F.log(F.try_divide(target, "source_size"))
    bracket = {
        "tilt": F.lit(0.0),
        "low": F.least(log_target_ratio, F.lit(0.0)) / F.col("least_size"),
        "high": math.log(max_copies) / F.col("least_size"),
    }
    columns = ["group", "source_size", "target", *bracket]
    state = sources.withColumns(bracket).select(columns)
    expected_words = _sampling_rate(max_copies) * size * F.col("count")
    below_cap = tilt * size <= math.log(max_copies)
    gradient = F.col("gradient")
    unconverged = F.abs(gradient) > _TOLERANCE * target
    current_stage = None
    for _ in range(_MAX_STEPS):
        derivatives = (
            histogram.join(state, "group")
            .groupBy(columns)
            .agg(
                (F.sum(expected_words) - target).alias("gradient"),
                F.sum(F.when(below_cap, expected_words * size)).alias("curvature"),
            )
        )
        previous_stage = current_stage
        current_stage = stage(derivatives)
        if previous_stage:
            previous_stage.discard()
        state = current_stage.rows
        if state.where(unconverged).isEmpty():
            return state.select("group", "source_size", "target", "tilt")
        low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
        high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
        newton_tilt = tilt - F.try_divide(gradient, "curvature")
        next_tilt = F.when(~unconverged, tilt).when(
            (low < newton_tilt) & (newton_tilt < high), newton_tilt
        )
        updates = {
            "tilt": next_tilt.otherwise((low + high) / 2),
            "low": low,
            "high": high,
        }
        state = state.withColumns(updates).select(columns)
    raise ArithmeticError(f"the tilts did not converge in {_MAX_STEPS} steps")


def with_pareto_draws(rates: DataFrame) -> DataFrame:
    """Add `whole` (the rate's integer part), `wanted` (words in an extra copy), `draw` and `bucket`.

    Draws follow Pareto sampling (Rosén, 1997): selecting the lowest gives each document an
    inclusion probability close to the fractional part of its rate. Draws are log odds, which the
    fraction shifts without compressing, so buckets stay small even when all rates are near integers.
    """

    def log_odds(probability: Column) -> Column:
        return F.log(probability) - F.log1p(-probability)

    fraction = F.col("rate") % 1
    uniform = (F.shiftrightunsigned(F.xxhash64("key"), 12) + 0.5) / 2.0**52
    draw = log_odds(uniform) - F.when(fraction > 0, log_odds(fraction)).otherwise(0.0)
    return rates.withColumns(
        {
            "whole": F.floor("rate"),
            "wanted": F.when(fraction > 0, F.col("size")).otherwise(0),
            "draw": draw,
            "bucket": F.floor(draw * _BUCKETS_PER_UNIT),
        }
    )


def _round_rates_to_copies(rates: DataFrame) -> DataFrame:
    """Add `copies`: the rate's integer part, plus one for the lowest draws that fit the target.

    Each source's running total is computed per bucket, so only the bucket totals are shuffled to a
    single partition.
    """
    draws = with_pareto_draws(rates)
    bucket_totals = draws.groupBy("group", "bucket").agg(
        F.sum("wanted").alias("wanted"),
        F.sum(F.col("whole") * F.col("size")).alias("certain"),
    )
    source_window = Window.partitionBy("group")
    preceding_words = F.sum("wanted").over(source_window.orderBy("bucket")) - F.col(
        "wanted"
    )
    guaranteed_words = F.sum("certain").over(source_window)
    bucket_offsets = bucket_totals.select(
        "group", "bucket", (guaranteed_words + preceding_words).alias("used")
    )

    bucket_window = Window.partitionBy("group", "bucket").orderBy("draw", "key")
    running_total = F.sum("wanted").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint_within_target = F.col("used") + running_total - F.col(
        "wanted"
    ) / 2 <= F.col("target")
    extra_copy = ((F.col("wanted") > 0) & midpoint_within_target).cast("long")
    return draws.join(bucket_offsets, ["group", "bucket"]).withColumn(
        "copies", F.col("whole") + extra_copy
    )
