"""Column expressions for event counts, the wrong-answer rate and weak-point classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ANSWER_CATEGORIES = ("finish", "wrong")
CATEGORIES = (*ANSWER_CATEGORIES, "collect")
COUNT_COLUMNS = [f"n_{category}" for category in CATEGORIES]

WEAK_THRESHOLD = 0.3


def count_by_category(*categories: str) -> list[Column]:
    """Return an ``n_<category>`` event count aggregate for each given category, defaulting to all three."""
    return [
        F.count_if(F.col("category") == name).alias(f"n_{name}")
        for name in categories or CATEGORIES
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]


def n_answers() -> Column:
    """Return the total number of correct and wrong answers."""
    return F.col("n_finish") + F.col("n_wrong")


def n_events() -> Column:
    """Return the total number of answers and bookmarks."""
    return n_answers() + F.col("n_collect")


def wrong_rate() -> Column:
    """Return wrong / (finish + wrong + collect), or null if there are no events."""
    return F.try_divide("n_wrong", n_events())


def is_weak(threshold: float = WEAK_THRESHOLD, rate: Column | None = None) -> Column:
    """Check whether ``rate`` (default: the ``wrong_rate`` column) is strictly above the threshold."""
    return (F.col("wrong_rate") if rate is None else rate) > threshold
