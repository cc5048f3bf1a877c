"""Queries that run today's jobs over a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.plans.daily import covers
from matchframe.session import create_local_dataframe
from matchframe.sources.scratch import create_scratch_folder
from matchframe.sources.tables import Tables
