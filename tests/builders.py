"""Builders for small test datasets. All teams, leagues and scores are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

from matchframe.operators.arrays import from_matrix
from matchframe.plans.models.matrices import Matrix
from matchframe.sources.folders import Folder
from matchframe.sources.schemas import BOXSCORE_TABLES, SCHEMAS
from matchframe.sources.tables import Tables

OPENING_DAY = date(2023, 11, 1)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a single-league input table in the given ingestion order; omitted fields are null."""
    defaults = {"league": "east", "landed_at": datetime(2024, 1, 1)}
    records = [{"ingest_seq": seq, **defaults, **row} for seq, row in enumerate(rows)]
    schema = SCHEMAS[name]
    return spark.createDataFrame(
        [[row.get(column) for column in schema.names] for row in records], schema
    )


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    return Tables(
        spark, lambda name: table(spark, name, rows.get(name, [])).coalesce(2)
    )


def write(inputs: Tables, target: Path) -> None:
    """Write every input table to `target` as a Parquet file."""
    for name in SCHEMAS:
        pq.write_table(inputs[name].toArrow(), target / f"{name}.parquet")


def make_game(
    game_id: str, day: int, home: str, away: str, score=(100, 90), **overrides
) -> list[dict]:
    """Build the home and away basic box-score rows for a game."""
    sides = (home, f"{home} vs. {away}", *score), (
        away,
        f"{away} @ {home}",
        *score[::-1],
    )
    return [
        {
            "season": "2023-24",
            "season_type": "Regular Season",
            "game_id": game_id,
            "game_date": OPENING_DAY + timedelta(day),
            "team_id": team.lower(),
            "team_abbreviation": team,
            "matchup": matchup,
            "wl": "W" if points > opponent_points else "L",
            "pts": points,
            **overrides,
        }
        for team, matchup, points, opponent_points in sides
    ]


def make_boxscore_tables(basic_rows: list[dict], **overrides) -> dict[str, list[dict]]:
    """Build the four box-score tables from basic rows, defaulting unspecified columns to 1."""
    defaults_by_type = {IntegerType(): 1, DoubleType(): 1.0, StringType(): "1"}

    def build_rows(name: str) -> list[dict]:
        defaults = {
            field.name: defaults_by_type[field.dataType]
            for field in SCHEMAS[name]
            if field.dataType in defaults_by_type
        }
        return [
            {**defaults, "league": "east", **row, **overrides} for row in basic_rows
        ]

    return {name: build_rows(name) for name in BOXSCORE_TABLES.values()}


def read_report(folder: Folder) -> list[dict]:
    """Read the latest version of a CSV report, with all columns as strings."""
    reader = folder.spark.read.options(header=True, multiLine=True, escape='"')
    return [row.asDict() for row in reader.csv(folder.latest_version().path).collect()]


class SyntheticLeague:
    """Eleven seasons of games whose outcomes depend on the first three of eight features."""

    names = [f"x{i}" for i in range(8)]

    def __init__(self, games: int = 1650, seed: int = 1):
        rng = np.random.default_rng(seed)
        samples = rng.normal(size=(games, len(self.names)))
        samples[:, 3] = samples[:, 0] + 0.2 * samples[:, 3]
        samples[:, 4] = samples[:, 4] > 1
        samples[:, 7] = 0.3
        signal = samples[:, :3] @ np.array([[6.0, -3.0], [4.0, 4.0], [-2.0, 5.0]])
        self.scores = np.rint(
            [104, 101] + signal + 6 * rng.normal(size=(games, 2))
        ).astype("i4")
        self.features = 50 + samples * np.arange(1, 9)
        self.years = 2013 + np.arange(games) * 11 // games
        self.days = rng.integers(0, 20, games)
        self.ids = np.array([f"{i:05d}" for i in rng.permutation(games)])

    @property
    def trains(self) -> np.ndarray:
        return self.years < 2021

    @property
    def margins(self) -> np.ndarray:
        return self.scores[:, 0] - self.scores[:, 1]

    @property
    def standardised(self) -> np.ndarray:
        train = self.features[self.trains]
        has_variance = train.std(axis=0) > 1e-9
        return (self.features - train.mean(axis=0)) / np.where(
            has_variance, train.std(axis=0), np.inf
        )

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the games in the output schema of `game_rows`."""
        year_day_pairs = zip(self.years.tolist(), self.days.tolist(), strict=True)
        columns = {
            "league": np.where(np.arange(len(self.ids)) % 3, "east", "west"),
            "game_id": self.ids,
            "season": [f"{year}-{year % 100 + 1}" for year in self.years],
            "game_date": [date(year, 11, 1 + day) for year, day in year_day_pairs],
            "home_team_score": self.scores[:, 0],
            "away_team_score": self.scores[:, 1],
            "home_point_diff": self.margins,
            "home_wl": (self.margins > 0).astype("i4"),
            "home_spread": np.full(len(self.ids), -3.0),
            "features": from_matrix(self.features),
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(3)

    def matrix(self, spark: SparkSession) -> Matrix:
        is_train = F.col("season") < "2021-22"
        return Matrix.split(
            self.rows(spark), ["league", "game_id"], self.names, is_train
        )

    def cover_matrix(self, spark: SparkSession) -> Matrix:
        """Build a matrix with two mirrored rows per game, where the winner covers the spread."""
        df = self.rows(spark).selectExpr("*", "explode(array(0, 1)) AS home_game")
        mirrored = df.selectExpr(
            "league",
            "game_id",
            "string(home_game) AS team",
            "season",
            "game_date",
            "home_game",
            "int(home_game = home_wl) AS team_covered",
            "transform(features, x -> (x - 50) * (2 * home_game - 1)) AS features",
        )
        is_train = F.col("season") < "2021-22"
        return Matrix.split(
            mirrored, ["league", "game_id", "team"], self.names, is_train
        )
