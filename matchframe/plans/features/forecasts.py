"""Smoothing window tuning: one-step forecasts, their errors, and form at the best span."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators import scan
from matchframe.operators.arrays import to_matrix
from matchframe.operators.series import SeriesSpec
from matchframe.operators.smoothing import RunningMeans, SmoothingSpec, span_decay
from matchframe.plans.cleaning.boxscores import STATISTICS
from matchframe.plans.cleaning.games import to_team_rows
from matchframe.sources.csv_files import export_csv, read_csv
from matchframe.sources.folders import Folder

DEFAULT_SPAN = 19
SWEEP_WINDOWS = range(10, 83)
SWEEP_SCHEMA = "stat string, avg_type string, window_size int, pairs bigint, mae double, rmse double"

_TEAM_GAME_COLUMNS = [
    "league",
    "game_id",
    "team",
    "season",
    "game_date",
    "true AS played",
]
_ERROR_SUMS_SCHEMA = "forecast bigint, pairs bigint, absolute double, squared double"


def compute_one_step_forecasts(
    games: DataFrame, team_series: SeriesSpec, statistic: str, window: int
) -> DataFrame:
    """Return a `paced_games` statistic with its running-mean, moving-average and EWMA forecasts."""
    actual_expr = f"own.stats[{STATISTICS.index(statistic)}]"
    rows = to_team_rows(games).selectExpr(
        *_TEAM_GAME_COLUMNS,
        f"{actual_expr} AS actual",
        f"array({actual_expr}) AS `values`",
    )

    def compute_features(_: pa.RecordBatch, means: RunningMeans) -> np.ndarray:
        return _stack_forecasts(means)[:, :, 0]

    return scan.with_features(
        rows, team_series, _build_forecast_smoothing(1, [window]), compute_features
    ).selectExpr(
        "league",
        "game_id",
        "team",
        "actual",
        "features[0] AS running_pred",
        "features[2] AS moving_pred",
        "features[1] AS ewma_pred",
    )


def smoothing_sweep(
    games: DataFrame, team_series: SeriesSpec, windows: Sequence[int] = SWEEP_WINDOWS
) -> DataFrame:
    """Compute the one-step forecast error of each `paced_games` statistic by method and window.

    Each row yields thousands of errors, which tasks aggregate incrementally so that forecasts are
    never materialized as rows.
    """
    methods = [
        ("running", 0),
        *[(avg_type, size) for avg_type in ("ewma", "moving") for size in windows],
    ]
    num_forecasts = len(methods) * len(STATISTICS)

    def aggregate_errors(chunks: scan.Chunks) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros(num_forecasts, np.int64)
        abs_error_sums = np.zeros(num_forecasts)
        sq_error_sums = np.zeros(num_forecasts)
        for batch, means in chunks:
            errors = _stack_forecasts(means)
            errors -= to_matrix(batch["values"])[:, None]
            errors = np.abs(errors, out=errors).reshape(-1, num_forecasts)
            is_missing = np.isnan(errors)
            errors[is_missing] = 0
            pair_counts += len(errors) - is_missing.sum(axis=0)
            abs_error_sums += errors.sum(axis=0)
            sq_error_sums += np.einsum("ij,ij->j", errors, errors)
        column_names = ["forecast", "pairs", "absolute", "squared"]
        yield pa.record_batch(
            [np.arange(num_forecasts), pair_counts, abs_error_sums, sq_error_sums],
            column_names,
        )

    rows = to_team_rows(games).selectExpr(*_TEAM_GAME_COLUMNS, "own.stats AS `values`")
    partial_sums = scan.scan(
        rows,
        team_series,
        _build_forecast_smoothing(len(STATISTICS), windows),
        aggregate_errors,
        _ERROR_SUMS_SCHEMA,
    )
    zero_sums = games.sparkSession.range(num_forecasts, numPartitions=1).selectExpr(
        "id", "0L", "0D", "0D"
    )
    method_index = F.expr(f"int(forecast DIV {len(STATISTICS)})")
    avg_types, window_sizes = zip(*methods, strict=True)
    return (
        partial_sums.union(zero_sums)
        .groupBy("forecast")
        .agg(
            F.expr("sum(pairs) AS pairs"),
            F.expr("try_divide(sum(absolute), sum(pairs)) AS mae"),
            F.expr("sqrt(try_divide(sum(squared), sum(pairs))) AS rmse"),
        )
        .select(
            F.expr(
                f"array{tuple(STATISTICS)}[int(forecast % {len(STATISTICS)})] AS stat"
            ),
            F.expr(f"array{avg_types}")[method_index].alias("avg_type"),
            F.expr(f"array{window_sizes}")[method_index].alias("window_size"),
            "pairs",
            "mae",
            F.greatest("rmse", "mae").alias("rmse"),
        )
    )


def export_sweep(sweep: DataFrame, output_dir: Folder) -> DataFrame:
    """Export the sweep results as CSV and return a DataFrame that reads them back."""
    return read_csv(export_csv(sweep, output_dir), SWEEP_SCHEMA)


def select_best_windows(sweep: DataFrame) -> DataFrame:
    """Select the method with the lowest MAE and the best EWMA span for each statistic.

    Errors are compared to nine decimal places, with ties broken by the shorter window.
    """
    trials = sweep.where("mae IS NOT NULL").selectExpr(
        "stat", "struct(round(mae, 9) AS rounded, window_size, avg_type, mae) AS trial"
    )
    best_trials = trials.groupBy("stat").agg(
        F.expr("min(trial) AS best"),
        F.expr("min(trial) FILTER (WHERE trial.avg_type = 'ewma') AS ewma"),
    )
    return best_trials.selectExpr(
        "stat",
        "best.avg_type",
        "best.window_size",
        "best.mae",
        "ewma.window_size AS ewma_span",
        "ewma.mae AS ewma_mae",
    )


def select_best_spans(sweep: DataFrame) -> dict[str, int]:
    """Return the best EWMA span for each statistic that the sweep could evaluate."""
    best_windows = select_best_windows(sweep.where(F.col("stat").isin(STATISTICS)))
    return dict(
        best_windows.where("ewma_span IS NOT NULL")
        .select("stat", "ewma_span")
        .collect()
    )


def smooth_matchups(
    games: DataFrame,
    team_series: SeriesSpec,
    spans: Mapping[str, int],
    *extra_columns: str,
) -> DataFrame:
    """Return team rows whose `features` are the 43 team, then 43 opponent, smoothed statistics.

    Each statistic uses its entry in `spans` for both sides, defaulting to `DEFAULT_SPAN`.
    `extra_columns` are additional columns of `to_team_rows` to keep.
    """
    decays = span_decay(
        np.array([[spans.get(name, DEFAULT_SPAN) for name in STATISTICS] * 2])
    )
    rows = to_team_rows(games).selectExpr(
        *_TEAM_GAME_COLUMNS,
        "home_game",
        "team_score",
        *extra_columns,
        "concat(own.stats, opp.stats) AS `values`",
    )
    smoothing = SmoothingSpec(decays.size, decays)
    return scan.with_features(
        rows, team_series, smoothing, lambda _, means: means.weighted[:, 0]
    )


def _build_forecast_smoothing(num_stats: int, windows: Sequence[int]) -> SmoothingSpec:
    decays = np.array([1.0, *span_decay(np.array(windows))])[:, None]
    return SmoothingSpec(num_stats, decays, tuple(windows), num_stats)


def _stack_forecasts(means: RunningMeans) -> np.ndarray:
    """Stack the running, exponential and moving means into a (row, method, statistic) array."""
    return np.concatenate([means.weighted, means.moving], axis=1)
