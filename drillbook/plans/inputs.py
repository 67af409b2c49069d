"""Derived inputs shared by the named queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from drillbook.analytics import behaviour, mastery
from drillbook.session import configure
from drillbook.sources.readers import Dataset

# Rules and models are trained on data saved before this date and evaluated on the rest.
HOLDOUT_START = date(2024, 4, 1)


def open_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Open the input tables, applying ``session.configure`` because named queries are entry points."""
    return Dataset(configure(spark), data_dir)


def mapped_events(spark: SparkSession, data_dir: str, *categories: str) -> DataFrame:
    """Return the events in the given categories (default: all three) whose question maps to a point."""
    dataset = open_dataset(spark, data_dir)
    return behaviour.mapped_events(dataset.lines(*categories), dataset.questions())


def load_user_point_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and the error rate for each user and practised point."""
    dataset = open_dataset(spark, data_dir)
    return mastery.compute_pair_rates(dataset.lines(), dataset.questions())
