"""Queries for graded bets, hit rates and ledgers over a data directory's prediction log."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.plans.betting import grading, hit_rates, prices, thresholds
from matchframe.sources.csv_files import append_csv, export_csv
from matchframe.sources.scratch import checkpoint, create_scratch_folder
from matchframe.sources.tables import Tables

_BET_KEY = ["league", "model_name", "game_id"]


def graded_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all predictions and finished games, with spread, moneyline and total picks graded."""
    tables = Tables.at(spark, data_dir)
    log_folder = create_scratch_folder(spark, "prediction-log")
    append_csv(tables["prediction_log"], log_folder)
    return grading.grade_log(
        log_folder, tables, create_scratch_folder(spark, "graded-bets")
    )


def bet_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spread bet's edge and spread bands, and favorite and market agreement flags."""
    return hit_rates.derive_bet_attributes(
        grading.get_settled_bets(Tables.at(spark, data_dir))
    )


def segment_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's spread hit rate, grouped by every subset of the seven bet attributes."""
    return hit_rates.compute_segment_hit_rates(bet_attributes(spark, data_dir))


def team_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by each model's spread hit rate in their games."""
    return hit_rates.compute_team_hit_rates(
        grading.get_settled_bets(Tables.at(spark, data_dir))
    )


def probability_bin_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's win probabilities with actual outcomes in ten equal-width bins."""
    return hit_rates.compute_calibration_bins(
        grading.get_settled_bets(Tables.at(spark, data_dir))
    )


def model_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score error metrics and winner accuracy per model and season."""
    return hit_rates.compute_error_metrics(
        grading.get_settled_bets(Tables.at(spark, data_dir))
    )


def cover_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average both sides' cover probabilities into one graded pick per model and game."""
    return grading.build_cover_bets(Tables.at(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bet count, hit rate and profit at 499 confidence thresholds, per league and model."""
    return thresholds.sweep_thresholds(cover_bets(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most profitable confidence threshold per league and model."""
    bets = checkpoint(cover_bets(spark, data_dir))
    best_thresholds = checkpoint(thresholds.select_best_thresholds(bets))
    export_csv(
        thresholds.filter_bets_by_threshold(bets, best_thresholds),
        create_scratch_folder(spark, "kept-bets"),
    )
    return best_thresholds


def best_price_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return picks settled at the best and extreme quotes, with the running line shopping gain."""
    return prices.run_line_shopping(
        Tables.at(spark, data_dir), create_scratch_folder(spark, "price-reports")
    )
