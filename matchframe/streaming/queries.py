"""Run the streaming jobs over a data folder's tables, split into incremental batches.

Each job stops after a batch and resumes from its checkpoint for the next one.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchframe.sources.schemas import BOXSCORE_KEY, ODDS_KEY
from matchframe.sources.scratch import create_scratch_folder
from matchframe.sources.store import StoredTable
from matchframe.sources.tables import Tables
from matchframe.streaming import loads, ratings

NUM_BATCHES = 3

_RESULTS_TABLE = "team_basic_boxscores"
