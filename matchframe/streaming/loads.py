"""Streaming ingestion into the box score and odds tables."""

from matchframe.plans.ingest.boxscores import write_earliest_records
from matchframe.plans.ingest.odds import extract_full_game_quotes
from matchframe.plans.ingest.warehouse import stored
from matchframe.sources.folders import Folder
from matchframe.sources.store import StoredTable
from matchframe.streaming.inbox import Inbox, drain


def upsert_boxscores(inbox: Inbox, warehouse: Folder) -> StoredTable:
    """Upsert new basic box scores into the game log, keeping the latest record per key."""
    name = "team_basic_boxscores"
    table = stored(warehouse, name)
    drain(inbox.stream(name), warehouse / "progress" / name, table.upsert)
    return table


def load_odds(inbox: Inbox, warehouse: Folder) -> StoredTable:
    """Append spread and moneyline quotes for games that have not already been loaded."""
    name = "full_game_odds"
    table = stored(warehouse, name)
    quotes = extract_full_game_quotes(inbox.stream("odds_cells"))
    drain(
        quotes,
        warehouse / "progress" / name,
        lambda batch: write_earliest_records(table, batch, "append"),
    )
    return table
