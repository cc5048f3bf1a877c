"""Command-line interface. Run with `python -m matchframe <command>` or through spark-submit."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matchframe.catalog import QUERIES
from matchframe.functions.seasons import SeasonRange
from matchframe.plans.betting import prices
from matchframe.plans.betting.grading import grade_log
from matchframe.plans.cleaning import games
from matchframe.plans.cleaning.boxscores import paced_games
from matchframe.plans.cleaning.odds import (
    DEFAULT_BOOK,
    MARKETS,
    clean_slate,
    unpriced_fixtures,
)
from matchframe.plans.daily import covers, predictions
from matchframe.plans.features import differences, forecasts, wide
from matchframe.plans.features.fixtures import fixture_games
from matchframe.plans.features.season import Fading
from matchframe.plans.features.stored_form import FormStore
from matchframe.plans.ingest import boxscores, gaps, measures, odds
from matchframe.plans.ingest.warehouse import rejects, reports, stored_tables
from matchframe.plans.models import (
    backtests,
    classifier_tuning,
    component_selection,
    form_wins,
    matrices,
    predictors,
    production,
    selection,
    similarity,
    stacking,
    tuning,
)
from matchframe.plans.models.folds import build_game_folds, build_season_folds
from matchframe.plans.models.learners import CLASSIFIERS, REGRESSORS
from matchframe.plans.ratings import jobs as ratings
from matchframe.plans.reports import quality, seasons
from matchframe.session import get_session, create_local_dataframe
from matchframe.sources import views
from matchframe.sources.csv_files import export_csv
from matchframe.sources.folders import Folder
from matchframe.sources.landing import Landing
from matchframe.sources.schemas import ODDS_KEY
from matchframe.sources.scratch import Staged
from matchframe.sources.tables import Tables
from matchframe.streaming.bets import track_bets
from matchframe.streaming.form import track_form
from matchframe.streaming.inbox import Inbox
from matchframe.streaming.loads import load_odds, upsert_boxscores
from matchframe.streaming.ratings import track_ratings

_STREAMING_LOADERS = {"boxscores": upsert_boxscores, "odds": load_odds}
_TRACKERS = {"ratings": track_ratings, "form": track_form, "bets": track_bets}
_OPTIONS = {
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "see the command `queries`",
    },
    "text": {"help": "a SQL query, which may use the parameter :season"},
    "subject": {"choices": [*_STREAMING_LOADERS, *_TRACKERS]},
    "league": {},
    "home": {"help": "the home team's current code"},
    "away": {"help": "the away team's current code"},
    "--data": {
        "required": True,
        "help": "folder with the input tables as <name>.parquet",
    },
    "--warehouse": {
        "required": True,
        "help": "folder of stored tables, models and reports",
    },
    "--landing": {
        "required": True,
        "help": "folder with a subfolder of landed files per table",
    },
    "--inbox": {
        "required": True,
        "help": "folder in which Parquet files arrive, per table",
    },
    "--format": {
        "choices": ["json", "csv"],
        "default": "json",
        "help": "of the landed files",
    },
    "--adopt": {"metavar": "DATA", "help": "data folder whose odds are stored first"},
    "--mode": {"choices": ["append", "replace"], "default": "append"},
    "--first-season": {"help": "like 2021-22; by default the earliest"},
    "--last-season": {"help": "by default the latest"},
    "--season": {"help": "like 2021-22"},
    "--through": {"required": True, "help": "the last season in the snapshot"},
    "--test-season": {"help": "the first season that is held out"},
    "--dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "default": [],
        "help": "skip the search",
    },
    "--as-of": {"type": date.fromisoformat, "help": "the day of the fixtures"},
    "--book": {"default": DEFAULT_BOOK, "help": "the bookmaker whose lines count"},
    "--table": {
        "default": "matchup_features_wide",
        "help": "name of the feature table",
    },
    "--run-no": {"type": int, "required": True, "help": "stored with the added rows"},
    "--decay": {"type": float, "default": Fading.decay},
    "--warm-up": {"type": int, "default": Fading.warm_up},
    "--count": {"type": int, "default": 20, "help": "number of features"},
    "--neighbours": {"type": int, "default": component_selection.NEIGHBOURS},
    "--variance": {"type": float, "default": component_selection.VARIANCE_SHARE},
    "--setting": {
        "nargs": 3,
        "action": "append",
        "default": [],
        "metavar": ("CLASSIFIER", "NAME", "NUMBER"),
        "help": "like: boosted trees 60, forest bins 15 or hinge regParam 1.0",
    },
    "--trials": {"type": int, "default": classifier_tuning.TRIALS, "help": "per model"},
    "--tuned": {
        "action": "store_true",
        "help": "train with the best trials in the warehouse",
    },
    "--feature-list": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("MODEL", "FOLDER"),
        "help": f"a stored feature list for one of {', '.join(production.STANDARD_RECIPES)}",
    },
    "--validation-season": {
        "default": form_wins.VALIDATION_SEASON,
        "help": "the first of them",
    },
    "--classifier": {"choices": CLASSIFIERS, "default": "logistic"},
    "--classifiers": {
        "choices": CLASSIFIERS,
        "nargs": "+",
        "default": ["logistic", "hinge"],
    },
    "--model": {"required": True, "help": "folder of the saved model"},
    "--snapshot": {"required": True, "help": "folder of the CSV snapshot"},
    "--log": {"required": True, "help": "folder of the CSV prediction log"},
    "--files-per-batch": {"type": int},
    "--out": {
        "help": "new folder for the result as Parquet; by default its start is shown"
    },
}


class Run(argparse.Namespace):
    """Parsed command options, with accessors for the tables and folders they refer to."""

    @cached_property
    def spark(self) -> SparkSession:
        return get_session()

    def folder(self, path: str) -> Folder:
        return Folder(self.spark, path)

    @property
    def store(self) -> Folder:
        return self.folder(self.warehouse)

    @property
    def landed(self) -> Tables:
        return Tables.at(self.spark, self.data)

    @property
    def tables(self) -> Tables:
        """The warehouse tables, falling back to the data directory for any that are missing."""
        return stored_tables(self.store, self.landed)

    @property
    def files(self) -> Landing:
        return Landing(self.folder(self.landing), self.format)

    @property
    def seasons(self) -> SeasonRange:
        return SeasonRange(self.first_season, self.last_season)

    def training(self, tuned: bool) -> predictions.Training:
        feature_lists = {model: self.folder(path) for model, path in self.feature_list}
        return predictions.Training(tuned, self.trials, feature_lists)

    def cells(self) -> AbstractContextManager[DataFrame]:
        return self.files.readable(
            "odds_cells", ODDS_KEY, rejects(self.store, "odds_cells")
        )


Command = Callable[[Run], DataFrame | None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name.

    `options` are keys of `_OPTIONS`. Square brackets, as in "[--data]", make an option optional.
    """

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


@command()
def queries(_: Run) -> None:
    """List the built-in queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query_fn)}")


@command("name", "--data", "--out")
def query(run: Run) -> DataFrame:
    """Run a built-in query."""
    return QUERIES[run.name](run.spark, run.data)


@command("--landing", "--format", "--warehouse", "--first-season", "--last-season")
def backfill_boxscores(run: Run) -> None:
    """Merge basic, advanced and scoring box scores from the landing zone into the warehouse."""
    boxscores.backfill(run.files, run.store, run.seasons)


@command("--landing", "--format", "--warehouse", "--mode")
def backfill_tracking(run: Run) -> None:
    """Load team and player tracking files from the landing zone."""
    boxscores.backfill_tracking(run.files, run.store, run.mode)


@command(
    "--landing", "--format", "--warehouse", "--first-season", "--last-season", "--adopt"
)
def backfill_odds(run: Run) -> None:
    """Backfill missing games in the spread and moneyline tables from landing zone odds pages."""
    if run.adopt:
        for market in MARKETS:
            odds.adopt(Tables.at(run.spark, run.adopt)[market.table], market, run.store)
    with run.cells() as cells_df:
        odds.backfill(cells_df, run.store, run.seasons)


@command("--landing", "--format", "--warehouse", "--mode")
def backfill_totals(run: Run) -> None:
    """Load over/under lines from odds pages in the landing zone."""
    with run.cells() as cells_df:
        odds.backfill_totals(cells_df, run.store, run.mode)


@command("--landing", "--format", "--warehouse")
def load_first_halves(run: Run) -> None:
    """Merge first-half odds from odds pages in the landing zone and export them."""
    with run.cells() as cells_df:
        odds.load_first_halves(cells_df, run.store)


@command("--data", "--warehouse")
def merge_measures(run: Run) -> None:
    """Merge the daily team measures into a wide table with one column per measure."""
    measures.merge(run.landed["daily_team_measures"], run.store)


@command("--data", "--warehouse", "--dates")
def fetch_lists(run: Run) -> None:
    """Export games with missing details, dates with missing odds, and per-season fetch lists."""
    exports = {
        "games_to_fetch": gaps.find_detail_gaps(run.tables, run.dates),
        "odds_days_to_fetch": gaps.find_odds_gaps(run.tables),
        **gaps.build_season_fetch_lists(games.get_latest_team_boxscores(run.tables)),
    }
    for name, df in exports.items():
        export_csv(df, reports(run.store) / name)


@command("--data", "--warehouse", "--book")
def exclusions(run: Run) -> None:
    """Export the games and fixtures rejected during cleaning, with rejection reasons."""
    validated_df = games.validate_games(games.get_latest_team_boxscores(run.tables))
    export_csv(
        games.filter_rejected_games(validated_df),
        reports(run.store) / "games_set_aside",
    )
    export_csv(
        unpriced_fixtures(run.tables, run.book),
        reports(run.store) / "unpriced_fixtures",
    )


@command("--data", "--warehouse", "--dates")
def refresh(run: Run) -> None:
    """Load missing box scores and odds from the data directory into the warehouse."""
    boxscores.refresh_boxscores(run.landed, run.store)
    odds.refresh_odds(run.landed, run.store, run.dates)


@command("--data", "--warehouse", "--table", "--first-season", "--last-season")
def build_features(run: Run) -> None:
    """Rebuild the main feature table."""
    wide.rebuild(run.tables, wide.feature_table(run.store, run.table), run.seasons)


@command("--data", "--warehouse", "--table", "--run-no")
def extend_features(run: Run) -> None:
    """Add new games to the main feature table."""
    wide.extend(run.tables, wide.feature_table(run.store, run.table), run.run_no)


@command(
    "--data", "--warehouse", "--first-season", "--last-season", "--decay", "--warm-up"
)
def build_differences(run: Run) -> None:
    """Rebuild the table of difference features (team minus opponent)."""
    table = differences.get_feature_table(run.store)
    differences.rebuild_feature_table(
        run.tables, table, run.seasons, Fading(run.decay, run.warm_up)
    )


@command("--data", "--warehouse", "--as-of", "--book", "--out")
def slate_features(run: Run) -> DataFrame:
    """Build model features for the fixtures on a given date (default: all fixtures)."""
    slate_df = clean_slate(run.tables, run.book)
    return wide.build_slate_features(run.tables, fixture_games(slate_df, run.as_of))


@command("--data", "--warehouse", "--out")
def update_form(run: Run) -> DataFrame:
    """Update the team form store and report what was recomputed for each team."""
    form_store = FormStore(run.store)
    previous_version = form_store.table.version()
    form_store.update(run.tables)
    return form_store.updates.read().where(f"update_no > {previous_version}")


@command("league", "home", "away", "--warehouse", "--as-of", "--out")
def serve(run: Run) -> DataFrame:
    """Serve model features for any matchup from the team form store (default date: today)."""
    fixture = run.league, run.as_of or date.today(), run.home, run.away
    schema = "league string, game_date date, home_team string, away_team string"
    return FormStore(run.store).serve(
        create_local_dataframe(run.spark, [fixture], schema)
    )


@command("--data", "--warehouse", "--out")
def sweep_windows(run: Run) -> DataFrame:
    """Export forecast errors for all smoothing windows and return the best window per statistic."""
    sweep_df = forecasts.smoothing_sweep(
        paced_games(run.tables), games.build_team_series(run.tables)
    )
    return forecasts.select_best_windows(
        forecasts.export_sweep(sweep_df, reports(run.store) / "smoothing_sweep")
    )


@command("--data", "--warehouse")
def rate(run: Run) -> None:
    """Rebuild the table of Elo ratings before and after every game."""
    ratings.rate_all(run.tables, ratings.get_ratings_table(run.store))


@command("--data", "--warehouse", "--through", "--snapshot")
def snapshot_ratings(run: Run) -> None:
    """Save every team's rating at the end of a season."""
    ratings.save_snapshot(run.tables, run.through, run.folder(run.snapshot))


@command("--data", "--warehouse", "--through", "--snapshot", "--out")
def resume_ratings(run: Run) -> DataFrame:
    """Compute ratings for the games after a snapshot and save a new snapshot to the warehouse."""
    return ratings.resume(
        run.tables, run.through, run.folder(run.snapshot), run.store / "snapshot"
    )


@command("--data", "--warehouse", "--log", "--season")
def grade(run: Run) -> None:
    """Grade a prediction log and publish the report."""
    grade_log(
        run.folder(run.log), run.tables, reports(run.store) / "graded_bets", run.season
    )


@command("--data", "--warehouse", "--out")
def shop_prices(run: Run) -> DataFrame:
    """Settle the logged picks at the best and extreme quotes and report the return for each."""
    return prices.run_line_shopping(run.tables, reports(run.store))


@command("--data", "--warehouse")
def publish(run: Run) -> None:
    """Publish results, cleaned odds, features and ratings as tables for the `sql` command."""
    seasons.publish_tables(run.tables, run.store)


@command("--warehouse", "--out")
def season_report(run: Run) -> DataFrame:
    """Compare Elo, team form and the betting market by season, using the published tables."""
    return seasons.build_season_report(run.store)


@command("[--data]", "--warehouse", "--out")
def tables(run: Run) -> DataFrame:
    """List the tables available to the `sql` command, with their row counts and columns."""
    if run.data:
        quality.register_boxscores(run.tables)
    return views.list_tables(run.store)


@command("text", "[--data]", "--warehouse", "--season", "--out")
def sql(run: Run) -> DataFrame:
    """Run SQL against the warehouse tables, plus the current box scores if --data is given."""
    if run.data:
        quality.register_boxscores(run.tables)
    return views.run_sql(run.store, run.text, season=run.season)


@command("--data", "--warehouse", "--test-season", "--count", "--out")
def select_features(run: Run) -> DataFrame:
    """Run forward feature selection for the score model."""
    test_season = run.test_season or matrices.GAME_TEST_SEASON
    matrix = matrices.build_game_matrix(run.tables, test_season)
    folder = run.store / "score_features"
    return selection.select_for_scores(
        matrix, build_season_folds(test_season), folder, run.count
    )


@command(
    "--data",
    "--warehouse",
    "--test-season",
    "--classifiers",
    "--count",
    "--setting",
    "--out",
)
def select_cover_features(run: Run) -> DataFrame:
    """Select features for each cover classifier, then refit it on those features and save it."""
    matrix = matrices.cover_matrix(
        run.tables, run.test_season or matrices.COVER_TEST_SEASON
    )
    searches = {
        name: selection.cover_searches(run.count)[name] for name in run.classifiers
    }
    for classifier, name, value in run.setting:
        searches[classifier] = searches[classifier].having(**{name: json.loads(value)})
    folds = build_game_folds(matrix.train)
    folder = run.store / "cover_features"
    return selection.select_for_each(matrix, folds, folder, searches)


@command(
    "--data", "--warehouse", "--test-season", "--neighbours", "--variance", "--out"
)
def select_components(run: Run) -> DataFrame:
    """Select and save the principal components that the k-NN model uses to compare matchups."""
    matrix = matrices.cover_matrix(
        run.tables, run.test_season or matrices.COVER_TEST_SEASON
    )
    folds = build_game_folds(matrix.train)
    folder = run.store / "vote_components"
    hyperparameters = run.neighbours, run.variance
    return component_selection.select_components(
        matrix, folds, folder, *hyperparameters
    )


@command("--data", "--warehouse", "--test-season", "--out")
def tune_scores(run: Run) -> DataFrame:
    """Start or resume tuning the score model's regularization penalty."""
    test_season = run.test_season or matrices.GAME_TEST_SEASON
    matrix = matrices.build_game_matrix(run.tables, test_season)
    folder = run.store / production.SCORE_TUNING
    return tuning.tune_score_model(matrix, build_season_folds(test_season), folder)


@command("--data", "--warehouse", "--test-season", "--trials", "--out")
def tune_covers(run: Run) -> DataFrame:
    """Start or resume the search for the best cover classifier."""
    test_season = run.test_season or matrices.COVER_TEST_SEASON
    matrix = matrices.cover_matrix(run.tables, test_season)
    folder = run.store / "cover_tuning"
    return classifier_tuning.tune(
        matrix, build_season_folds(test_season), "team_covered", folder, run.trials
    )


@command("--data", "--warehouse", "--test-season", "--trials", "--out")
def tune_wins(run: Run) -> DataFrame:
    """Start or resume hyperparameter tuning for the three win classifiers."""
    test_season = run.test_season or matrices.GAME_TEST_SEASON
    matrix = matrices.build_game_matrix(run.tables, test_season)
    folder = run.store / production.WIN_TUNING
    return classifier_tuning.tune_wins(
        matrix, build_season_folds(test_season), folder, run.trials
    )


@command("--data", "--warehouse", "--test-season", "--trials", "--out")
def tune_boosted_scores(run: Run) -> DataFrame:
    """Start or resume hyperparameter tuning for the boosted score model."""
    test_season = run.test_season or matrices.GAME_TEST_SEASON
    matrix = matrices.build_game_matrix(run.tables, test_season)
    folder = run.store / production.BOOSTED_SCORE_TUNING
    return classifier_tuning.tune_boosted_scores(
        matrix, build_season_folds(test_season), folder, run.trials
    )


@command("--data", "--warehouse", "--test-season", "--out")
def tune_vote(run: Run) -> DataFrame:
    """Start or resume hyperparameter tuning for the k-NN model."""
    matrix = matrices.cover_matrix(
        run.tables, run.test_season or matrices.COVER_TEST_SEASON
    )
    return similarity.tune_vote(
        matrix, build_game_folds(matrix.train), run.store / "vote_tuning"
    )


@command("--data", "--warehouse", "--test-season", "--out")
def train_stack(run: Run) -> DataFrame:
    """Fit and save the stacked cover model, and score the held-out seasons with it."""
    matrix = matrices.cover_matrix(
        run.tables, run.test_season or matrices.COVER_TEST_SEASON
    )
    folds = build_game_folds(matrix.train)
    folder = run.store / "cover_stack"
    return stacking.stack(matrix, folds, "team_covered", stacking.COVER_BASES, folder)


@command("--data", "--warehouse", "--validation-season", "--test-season", "--out")
def train_form_wins(run: Run) -> DataFrame:
    """Fit and save a win classifier on team form features with tuned smoothing spans."""
    test_season = run.test_season or matrices.GAME_TEST_SEASON
    matrix = form_wins.build_form_matrix(run.tables, run.validation_season, test_season)
    return form_wins.predict_wins(matrix, run.store / "form_win_model")


@command("--data", "--warehouse", "--test-season", "--classifiers")
def train(run: Run) -> None:
    """Fit and save the score models and selected win classifiers, and report their metrics."""
    matrix = matrices.build_game_matrix(
        run.tables, run.test_season or matrices.GAME_TEST_SEASON
    )
    predictors.predict_scores(matrix, REGRESSORS, run.store / "score_models")
    classifiers = {name: CLASSIFIERS[name]("home_wl") for name in run.classifiers}
    predictors.classify(matrix, classifiers, run.store / "win_models")


@command("--data", "--warehouse", "--out")
def backtest_scores(run: Run) -> DataFrame:
    """Backtest spread bets using a score model that is tuned and refitted every season."""
    with Staged(matrices.game_rows(run.tables)) as games_df:
        return backtests.score_backtest(games_df, run.store / "score_backtest")


@command("--data", "--warehouse", "--out")
def backtest_covers(run: Run) -> DataFrame:
    """Backtest the high-confidence picks of a cover model that is refitted every season."""
    return backtests.cover_backtest(
        matrices.cover_matrix(run.tables), run.store / "cover_backtest"
    )


@command("--data", "--warehouse", "--out")
def backtest_stack(run: Run) -> DataFrame:
    """Backtest the stacked cover model and its logistic base model, refitting every season."""
    matrix = matrices.cover_matrix(run.tables)
    return backtests.stacked_backtest(matrix, run.store / "cover_backtest")


@command("--data", "--warehouse", "--classifiers", "--out")
def compare_classifiers(run: Run) -> DataFrame:
    """Grade the picks of cover classifiers that are refitted twice a season."""
    matrix = matrices.cover_matrix(run.tables)
    folder = run.store / "cover_backtest"
    return backtests.half_season_backtest(matrix, folder, run.classifiers)


@command(
    "--data", "--warehouse", "--as-of", "--book", "--trials", "--feature-list", "--out"
)
def deploy(run: Run) -> DataFrame:
    """Refit and save the five models with their best stored trials, and score a day's fixtures."""
    as_of = run.as_of or date.today()
    return predictions.deploy(
        run.tables, run.store, as_of, run.book, run.training(tuned=True)
    )


@command(
    "--data",
    "--warehouse",
    "--as-of",
    "--book",
    "--tuned",
    "--trials",
    "--feature-list",
    "--out",
)
def daily(run: Run) -> DataFrame:
    """Refresh, rebuild, retrain, predict, log and grade for a given date (default: today)."""
    as_of = run.as_of or date.today()
    return predictions.run_day(
        run.landed, run.store, as_of, run.book, run.training(run.tuned)
    )


@command("--data", "--warehouse", "--as-of", "--classifier", "--model")
def train_covers(run: Run) -> None:
    """Fit a cover model on the finished seasons and save it."""
    matrix = covers.build_finished_seasons_matrix(run.tables, run.as_of or date.today())
    covers.train(matrix, run.folder(run.model), run.classifier)


@command("--data", "--warehouse", "--as-of", "--book", "--model", "--out")
def daily_covers(run: Run) -> DataFrame:
    """Score a day's fixtures with a saved cover model and log the predictions (default: today)."""
    model_folder = run.folder(run.model)
    log_folder = run.store / "cover_log"
    return covers.run_day(
        run.tables, model_folder, log_folder, run.as_of or date.today(), run.book
    )


@command("subject", "--inbox", "--data", "--warehouse", "--files-per-batch")
def stream(run: Run) -> None:
    """Ingest the files that have arrived since the last run, then stop."""
    inbox = Inbox(run.folder(run.inbox), run.files_per_batch)
    if run.subject in _TRACKERS:
        _TRACKERS[run.subject](inbox, run.landed.aliases, run.store)
    else:
        _STREAMING_LOADERS[run.subject](inbox, run.store)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="matchframe")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=handler)
        for option in options:
            overrides = {"required": False} if option.startswith("[") else {}
            subparser.add_argument(
                option.strip("[]"), **_OPTIONS[option.strip("[]")] | overrides
            )
    run = parser.parse_args(argv, Run())
    logging.basicConfig(level=logging.WARNING)
    result_df = run.job(run)
    if result_df is not None and run.out:
        result_df.write.parquet(run.out)
    elif result_df is not None:
        result_df.show()
