"""The main feature table: one row per game with both teams' pre-game form."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.numbers import pack_sql, unpack_sql
from matchframe.functions.seasons import ALL_SEASONS, SeasonRange
from matchframe.operators import scan
from matchframe.operators.blocks import task_count
from matchframe.operators.instalments import Instalments
from matchframe.operators.series import SeriesSpec
from matchframe.plans.cleaning.games import game_rows, build_team_series
from matchframe.plans.features import form, schedule
from matchframe.plans.features.fixtures import among_games, fixtures_first
from matchframe.sources.folders import Folder
from matchframe.sources.schemas import GAME_KEY
from matchframe.sources.scratch import Staged, dropping_shuffles
from matchframe.sources.store import StoredTable
from matchframe.sources.tables import Tables

# Excluded from models because they are sums or differences of other statistics.
_REDUNDANT_FEATURES = {
    f"{name}{view}_l{span}"
    for name in ("pts", "plus_minus", "net_rating", "poss", "reb")
    for view in ("", "_opp")
    for span in form.SPANS
}
_SIDE_FEATURES = sorted(
    [*form.FORM_FEATURES, *form.RATIO_FEATURES, *schedule.SCHEDULE_FEATURES]
)
SIDE_FACT_COLUMNS = "home_game matchup win team_score point_diff ml spread ats_diff team_covered".split()
_GAME_FACT_EXPRESSIONS = {
    "season": "home.season",
    "game_date": "home.game_date",
    "matchup": "home.matchup",
    "home_team_abbreviation": "home.team",
    "home_home_game": "home.home_game",
    "home_team_score": "home.team_score",
    "away_team_score": "away.team_score",
    "home_ml": "home.ml",
    "away_ml": "away.ml",
    "home_spread": "home.spread",
    "home_ats_diff": "home.ats_diff",
    "home_team_covered": "home.team_covered",
    "home_point_diff": "home.point_diff",
    "home_wl": "home.win",
}
_TEAM_KEY = ("league", "team")
_SORT_COLUMNS = ("game_date", "game_id")
# Numeric sort key: the epoch day, with the game ID's leading digits as the fractional part.
_SORT_KEY_SQL = (
    "unix_date(game_date) + double(concat('0.', regexp_extract(game_id, '^[0-9]*', 0)))"
)
CONCAT_FEATURES_SQL = "concat(away.features, home.features) AS features"
_TEXT_AND_DATE_COLUMNS = {"season", "game_date", "matchup", "home_team_abbreviation"}

FEATURES = [f"{side}_{name}" for side in ("away", "home") for name in _SIDE_FEATURES]
MODEL_FEATURES = [
    name for name in FEATURES if name.partition("_")[2] not in _REDUNDANT_FEATURES
]


def build_wide_features(
    tables: Tables, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Build a `features` array for each game with betting lines and a full history.

    `feature_names` must be `FEATURES`, in that order, or the same subset of it for both sides. A
    team's first 20 games are excluded because its longest lookback window requires them. Pushes
    are retained.
    """
    team_series = build_team_series(tables)
    return _assemble_features(
        _build_input_blocks(tables, team_series), team_series, feature_names
    )


def build_reusable_features(
    tables: Tables, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Build wide features for repeated reads, persisting only the underlying counts to disk.

    Leagues that fit in one task are smoothed in a single block. Only larger leagues are shuffled
    twice, by team and then by season.
    """
    is_large = form.build_large_league_predicate(tables.boxscores("basic"))
    unsplit_series = SeriesSpec(_TEAM_KEY, split=False)
    small_leagues = tables if is_large is None else tables.where(~is_large)
    team_rows = schedule.add_schedule_features(
        form.build_league_blocks(
            form.build_form_inputs(small_leagues, *SIDE_FACT_COLUMNS)
        ),
        unsplit_series,
    )
    with dropping_shuffles(tables.spark):
        games = _assemble_features(
            team_rows, unsplit_series, feature_names, reread=True
        )
        if is_large is None:
            return games
        team_series = build_team_series(large_leagues := tables.where(is_large))
        return games.union(
            _assemble_features(
                _build_input_blocks(large_leagues, team_series),
                team_series,
                feature_names,
                reread=True,
            )
        )


def build_features_by_game_key(
    tables: Tables, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Build wide features partitioned by game key, for joins on that key or very few features."""
    team_series = build_team_series(tables)
    inputs = _build_inputs_with_schedule(tables, team_series)
    return to_complete_games(
        form.build_form_features(
            inputs,
            team_series,
            get_side_feature_names(feature_names),
            all_or_nothing=True,
        )
    )


def to_complete_games(team_rows: DataFrame) -> DataFrame:
    """Pair team rows with `SIDE_FACT_COLUMNS` and `features` by game, dropping incomplete games."""
    complete_rows = team_rows.where(
        "ml IS NOT NULL AND ats_diff IS NOT NULL AND features[0] IS NOT NULL"
    )
    fact_exprs = [
        f"{source} AS {name}" for name, source in _GAME_FACT_EXPRESSIONS.items()
    ]
    games = game_rows(complete_rows).where("home IS NOT NULL AND away IS NOT NULL")
    return games.selectExpr(*GAME_KEY, *fact_exprs, CONCAT_FEATURES_SQL)


def get_usable_games(tables: Tables) -> DataFrame:
    """Return each `build_wide_features` game's key, season and date without shuffling features."""
    games = build_features_by_game_key(tables, ["away_rest", "home_rest"])
    return games.select(*GAME_KEY, "season", "game_date")


def build_slate_features(tables: Tables, fixtures: DataFrame) -> DataFrame:
    """Build `MODEL_FEATURES` for `fixture_games`, with nulls where history is missing."""
    team_series = fixtures_first(build_team_series(tables))
    inputs = among_games(form.build_form_inputs(tables), fixtures)
    team_features = form.build_form_features(
        schedule.add_schedule_features(inputs, team_series),
        team_series,
        get_side_feature_names(MODEL_FEATURES),
        scan.before_unplayed_rows,
    )
    return game_rows(team_features).selectExpr(
        "league",
        "home.game_date",
        "home.team AS home_team",
        "away.team AS away_team",
        "home.season",
        "concat(home.team, ' vs. ', away.team) AS matchup",
        CONCAT_FEATURES_SQL,
    )


def feature_table(
    warehouse: Folder, name: str = "matchup_features_wide"
) -> StoredTable:
    """Return the stored feature table, partitioned by season and sorted by date and game ID."""
    keys = [*GAME_KEY, "home_team_abbreviation"]
    return StoredTable(
        warehouse / name, keys, "season", _SORT_COLUMNS, dictionaries=False
    )


def rebuild(
    tables: Tables, table: StoredTable, seasons: SeasonRange = ALL_SEASONS
) -> None:
    """Overwrite `table` with the games in `seasons`. Earlier seasons still count as history."""
    with _iter_season_batches(tables, seasons) as batches:
        table.replace(
            *[
                unpack_features(_partition_by_date_range(games, log))
                for games, log in batches
            ]
        )


def extend(tables: Tables, table: StoredTable, run_no: int) -> None:
    """Append games missing from `table`, tagged with `run_no`. Existing rows are never updated."""
    with _iter_season_batches(tables, ALL_SEASONS) as batches:
        new_batches = [
            _partition_by_date_range(table.absent(games), log) for games, log in batches
        ]
        table.append(
            *[
                unpack_features(games.withColumn("run_no", F.lit(run_no)))
                for games in new_batches
            ]
        )


def read_packed(
    table: StoredTable, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Read a stored feature table into the schema returned by `build_wide_features`."""
    return table.read().selectExpr(
        *GAME_KEY, *_GAME_FACT_EXPRESSIONS, f"{pack_sql(feature_names)} AS features"
    )


def compare_builds(
    old_df: DataFrame, new_df: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return games that differ between two wide feature builds, with `old` and `new` structs."""

    def pack_struct(df: DataFrame, name: str) -> DataFrame:
        return df.selectExpr(
            *GAME_KEY,
            f"struct({', '.join(_GAME_FACT_EXPRESSIONS)}, features) AS {name}",
        )

    def build_mismatch_sql(left: str, right: str) -> str:
        return f"coalesce(abs(double({left}) - {right}) > {tolerance}D, NOT {left} <=> {right})"

    facts_changed = " OR ".join(
        (
            f"NOT old.{name} <=> new.{name}"
            if name in _TEXT_AND_DATE_COLUMNS
            else build_mismatch_sql(f"old.{name}", f"new.{name}")
        )
        for name in _GAME_FACT_EXPRESSIONS
    )
    features_changed = (
        f"old.features != new.features AND exists(sequence(0, {len(FEATURES) - 1}), "
        f"i -> {build_mismatch_sql('old.features[i]', 'new.features[i]')})"
    )
    in_both = "old IS NOT NULL AND new IS NOT NULL"
    return (
        pack_struct(old_df, "old")
        .join(pack_struct(new_df, "new"), GAME_KEY, "full")
        .selectExpr(
            *GAME_KEY,
            f"IF({in_both}, 'changed', IF(old IS NULL, 'added', 'removed')) AS change_kind",
            f"IF({in_both}, {features_changed}, NULL) AS features_changed",
            f"IF({in_both}, {facts_changed}, NULL) AS facts_changed",
            "old",
            "new",
        )
        .where("coalesce(facts_changed OR features_changed, true)")
    )


def write_build_diff(
    old_tables: Tables, new_tables: Tables, table: StoredTable
) -> None:
    """Overwrite `table` with the `compare_builds` diff of two snapshots, batched by league."""
    diffs = [
        compare_builds(
            build_features_by_game_key(old_tables.where(league_filter)),
            build_features_by_game_key(new_tables.where(league_filter)),
        )
        for league_filter in Instalments.by("league", new_tables.boxscores("basic"))
    ]
    with dropping_shuffles(new_tables.spark):
        table.replace(*diffs)


def get_side_feature_names(feature_names: Sequence[str]) -> list[str]:
    """Return one side's feature names without the side prefix."""
    return [
        name.removeprefix("home_") for name in feature_names if name.startswith("home_")
    ]


def _build_inputs_with_schedule(tables: Tables, team_series: SeriesSpec) -> DataFrame:
    return schedule.add_schedule_features(
        form.build_form_inputs(tables, *SIDE_FACT_COLUMNS), team_series
    )


def _build_input_blocks(tables: Tables, team_series: SeriesSpec) -> DataFrame:
    return form.build_season_blocks(
        _build_inputs_with_schedule(tables, team_series),
        team_series,
        tables.boxscores("basic"),
    )


def _assemble_features(
    input_blocks: DataFrame,
    team_series: SeriesSpec,
    feature_names: Sequence[str] = FEATURES,
    reread: bool = False,
) -> DataFrame:
    line_columns = [
        f"{side}.{line}" for side in ("home", "away") for line in ("ml", "ats_diff")
    ]
    required_exprs = [
        *line_columns,
        "features[0]",
        f"features[{len(get_side_feature_names(feature_names))}]",
    ]
    fact_exprs = [
        f"{source} AS {name}" for name, source in _GAME_FACT_EXPRESSIONS.items()
    ]
    games = form.build_game_features(
        input_blocks, team_series, get_side_feature_names(feature_names), reread
    )
    complete_games = games.where(
        " AND ".join(f"{expr} IS NOT NULL" for expr in required_exprs)
    )
    return complete_games.selectExpr(*GAME_KEY, *fact_exprs, "features")


@contextmanager
def _iter_season_batches(
    tables: Tables, seasons: SeasonRange
) -> Iterator[list[tuple[DataFrame, DataFrame]]]:
    """Yield a list of (wide features, game log) batches of whole seasons to write sequentially."""
    team_series = build_team_series(tables)
    log = seasons.select(tables.boxscores("basic"))
    team_rows = seasons.select(_build_input_blocks(tables, team_series))
    batches = Instalments.by("season", log)
    with dropping_shuffles(tables.spark):
        if batches.count == 1:
            yield [(_assemble_features(team_rows, team_series), log)]
            return
        with Staged(
            team_rows.withColumn("instalment", batches.number), "instalment"
        ) as staged_df:
            yield [
                (
                    _assemble_features(
                        staged_df.where(F.col("instalment") == batch_id), team_series
                    ),
                    log.where(batch_filter),
                )
                for batch_id, batch_filter in enumerate(batches)
            ]


def _partition_by_date_range(games: DataFrame, log: DataFrame) -> DataFrame:
    """Range-partition `games` in ascending order, using quantiles of the box-score `log` as bounds.

    `repartitionByRange` would sample the wide rows to find its bounds, computing them twice.
    """
    spark = games.sparkSession
    sort_key = F.expr(f"coalesce({_SORT_KEY_SQL}, 0) AS _place")
    target_partitions = task_count(spark, log.count() * len(_SIDE_FEATURES))
    num_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    probabilities = [i / num_partitions for i in range(1, num_partitions)]
    bounds = (
        log.select(sort_key).approxQuantile(
            "_place", probabilities, 0.1 / num_partitions
        )
        if probabilities
        else [0.0]
    )
    splits = [-math.inf, *sorted(set(bounds)), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_place", outputCol="_range")
    bucketed_df = bucketizer.transform(games.select("*", sort_key))
    return bucketed_df.repartitionById(
        num_partitions, F.col("_range").cast("int")
    ).drop("_place", "_range")


def unpack_features(games: DataFrame) -> DataFrame:
    """Expand the `features` array into one column per feature, matching the stored schema."""
    return games.selectExpr("* EXCEPT (features)", *unpack_sql("features", FEATURES))
