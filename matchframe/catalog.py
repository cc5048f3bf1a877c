"""Registry of built-in queries. Each takes a session and data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchframe.plans.betting import queries as betting
from matchframe.plans.cleaning import queries as cleaning
from matchframe.plans.daily import queries as daily
from matchframe.plans.features import queries as features
from matchframe.plans.ingest import queries as ingest
from matchframe.plans.models import queries as models
from matchframe.plans.ratings import queries as ratings
from matchframe.plans.reports import queries as reports
from matchframe.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        ingest,
        cleaning,
        features,
        ratings,
        reports,
        betting,
        models,
        daily,
        streaming,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
