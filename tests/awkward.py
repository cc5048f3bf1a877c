"""Generate a copy of the input tables with edge-case rows injected.

All corrupted data here, including the malformed strings, is synthetic.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matchframe.sources.schemas import SCHEMAS

EDGE_CASE_NUMBERS = [None, float("nan"), float("inf"), float("-inf"), 0.0, -0.0]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    'a "quote", comma',
    "line\nfeed\r\n",
    "slash\\ ",
    "ñ½\U0001f3c0",
    "null",
]
SPREADS = [
    "",
    "[]",
    "-,-",
    "PK-110",
    "-0-110",
    "+½-105, -1-110 ",
    "+2-1000",
    "1e3-110",
    "nan-110",
    "-1-110,PK-110",
    "1.2.3-110",
    "٣-110",
    "-3\n-110",
    "5.-110,-.5-110",
    "\t-3-110",
    "--3-110",
]
PRICES = [
    "",
    "[]",
    "0,-0",
    "-110,+105",
    " -150 ,OFF",
    "1e2",
    "Infinity",
    "+.5",
    "100\n",
    "−120",
]
CELLS = [
    None,
    "",
    "[]",
    "\n",
    "one",
    "a\n\nb\n",
    "[-3-110\n+3-110]",
    "-110\n221½-110",
    "1.2.3-110",
]
FEED_VALUES = [None, "Pk", " −4.5 ", "0", "-0", "1e1", "+.5", ""]
PROBABILITIES = [0.0, 0.1, 0.3, 0.47, 0.5, 0.53, 0.6, 0.7, 0.999, 1.0, 1.5, -0.2]
NON_NULL_COLUMNS = {
    "ingest_seq",
    "landed_at",
    "league",
    "season",
    "season_type",
    "game_id",
    "team_id",
    "player_id",
    "measure_type",
    "gm_date",
    "away_team",
    "home_team",
    "market",
    "bet_period",
    "model_name",
}
FEED_TABLES = {
    "player_tracking_boxscores",
    "daily_team_measures",
    "odds_cells",
    "slate_feed",
}


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Copy the tables in `source` to `target`, corrupting some rows and duplicating others."""
    source_tables = {
        name: pq.read_table(source / f"{name}.parquet") for name in SCHEMAS
    }
    leagues = sorted(set(source_tables["team_aliases"]["league"].to_pylist()))
    league_mapping = dict(zip(leagues, [' a "league",\nñ ', "", "NULL"], strict=False))
    for name, table in source_tables.items():
        chance, rows = random.Random(name), table.to_pylist()
        for row in rows:
            _compress_schedule(row, leagues[-1])
            row["league"] = league_mapping.get(row["league"], row["league"])
        if name == "team_aliases":
            rows += _make_chained_aliases(rows)
        else:
            for row in chance.sample(rows, len(rows) // 25):
                _corrupt_row(row, table.schema, chance)
            for row in chance.sample(rows, len(rows) // 20):
                _TABLE_CORRUPTORS.get(name, lambda *_: None)(row, chance)
            # Rows that share an `ingest_seq` must remain exact duplicates after corruption.
            rows_by_seq = {row["ingest_seq"]: row for row in rows}
            rows = [rows_by_seq[row["ingest_seq"]] for row in rows]
            rows += _make_duplicates(rows, name, chance)
        chance.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def _compress_schedule(row: dict, league: str) -> None:
    """Move one league's games to the first days of their month, so that teams play twice a day."""
    for name in {"game_date", "gm_date"} & row.keys():
        if row["league"] == league and row[name] is not None:
            row[name] = row[name].replace(day=1 + row[name].day // 8)


def _make_chained_aliases(rows: list[dict]) -> list[dict]:
    """Build an alias that points to another alias and must not be resolved transitively."""
    return [{**rows[0], "alias_text": "Nowhere", "team_code": rows[0]["alias_text"]}]


def _corrupt_row(row: dict, schema: pa.Schema, chance: random.Random) -> None:
    protected_columns = (
        NON_NULL_COLUMNS if "matchup" in row else {*NON_NULL_COLUMNS, "game_date"}
    )
    field = chance.choice(
        [field for field in schema if field.name not in protected_columns]
    )
    values_by_type = {
        pa.float64(): EDGE_CASE_NUMBERS,
        pa.string(): EDGE_CASE_STRINGS,
        pa.int32(): [None, 0, -1],
    }
    row[field.name] = chance.choice(values_by_type.get(field.type, [None]))


def _make_duplicates(
    rows: list[dict], table_name: str, chance: random.Random
) -> list[dict]:
    """Build rows for a hot key covering a third of the table, plus exact duplicates for feeds."""
    hot_row = chance.choice(rows)
    max_seq = max(row["ingest_seq"] for row in rows)
    skewed_rows = [
        {**hot_row, "ingest_seq": max_seq + 1 + i} for i in range(len(rows) // 2)
    ]
    return skewed_rows + (
        chance.sample(rows, len(rows) // 20) if table_name in FEED_TABLES else []
    )


def _corrupt_game_row(row: dict, chance: random.Random) -> None:
    changes = [
        {"season": chance.choice(["2015-16", "2022-23", "2021"])},
        {"pts": 100},
        {"wl": "w"},
        {"team_id": "0" + row["team_id"]},
        {"landed_at": row["landed_at"] + timedelta(days=4000)},
        {"ingest_seq": -row["ingest_seq"]},
    ]
    row.update(chance.choice(changes))


def _corrupt_scoring_row(row: dict, chance: random.Random) -> None:
    row["pct_pts_paint"] = chance.choice([1e12, -0.29, 0.29])


def _make_odds_corruptor(suffix: str, values: list[str]):
    def corrupt_odds_row(row: dict, chance: random.Random) -> None:
        side = chance.choice(["home", "away"])
        changes = [{f"{side}_{suffix}": chance.choice(values)}] * 6
        row.update(
            chance.choice(
                [*changes, {f"{side}_team": "Nowhere"}, {"season": "1999-00"}]
            )
        )

    return corrupt_odds_row


def _corrupt_page_row(row: dict, chance: random.Random) -> None:
    changes = [
        {"cell_text": chance.choice(CELLS), "scoreboard_text": chance.choice(CELLS)},
        {"event_status": chance.choice([" POSTPONED ", "postponed\t"])},
        {"away_opener": chance.choice(["O", "O -1", "O .5", "O 221½½"])},
        {"season": chance.choice(["1999", "0099", "20211", ""])},
    ]
    row.update(chance.choice(changes))


def _corrupt_poll_row(row: dict, chance: random.Random) -> None:
    for entry in row["book_lines"] or []:
        entry[chance.choice(["home_spread", "ou", "away_ml"])] = chance.choice(
            FEED_VALUES
        )
    row["book_lines"] = [None, *(row["book_lines"] or []), {"book": "larkspur"}]


def _corrupt_measures_row(row: dict, chance: random.Random) -> None:
    stat_names = ["gp", "GP", "TEAM_ID", "a.b`c", "", "rank", None]
    extra_stats = [
        {"stat_name": name, "stat_value": chance.choice(EDGE_CASE_NUMBERS)}
        for name in stat_names
    ]
    row["stat_list"] = [None, *chance.sample(extra_stats, 3), *(row["stat_list"] or [])]


def _corrupt_prediction_row(row: dict, chance: random.Random) -> None:
    for name in ("home_win_prob", "home_cover_prob", "away_cover_prob"):
        row[name] = chance.choice(PROBABILITIES)


_TABLE_CORRUPTORS = {
    "team_basic_boxscores": _corrupt_game_row,
    "team_scoring_boxscores": _corrupt_scoring_row,
    "spreads": _make_odds_corruptor("spread", SPREADS),
    "moneylines": _make_odds_corruptor("ml", PRICES),
    "odds_cells": _corrupt_page_row,
    "slate_feed": _corrupt_poll_row,
    "daily_team_measures": _corrupt_measures_row,
    "prediction_log": _corrupt_prediction_row,
}
