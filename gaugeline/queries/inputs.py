"""Input loaders shared by the predefined jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators.buckets import resample
from gaugeline.operators.cleaning import select_raw_columns, select_valid_readings
from gaugeline.operators.scoring import score_buckets
from gaugeline.sources.files import StoredFiles
from gaugeline.sources.tables import load_table


def load_feed(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the valid rows of the typed feed (the ``readings`` table)."""
    return select_valid_readings(load_table(spark, data_dir, "readings"), keep=keep)


def load_scored_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's buckets, scored with the default parameters."""
    return score_buckets(resample(load_feed(spark, data_dir)))


def load_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparsed text rows of ``raw_readings``."""
    return select_raw_columns(load_table(spark, data_dir, "raw_readings"))


def load_input_trees(spark: SparkSession, data_dir: str) -> StoredFiles:
    """Return the directory trees stored in the ``input_files`` table."""
    return StoredFiles(load_table(spark, data_dir, "input_files"))
