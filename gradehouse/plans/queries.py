"""Run jobs end to end from a folder of source tables into a new lake in a scratch folder, and return their output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from gradehouse.sources import schemas
from gradehouse.sources.bundle import Sources, to_raw_zone_format
from gradehouse.storage.scratch import scratch_folder

# Default run id for loading a folder of source tables.
DEFAULT_RUN_ID = "2026-03-16_02-00"
