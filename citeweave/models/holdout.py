"""Deterministic train/test splits for evaluating models against ground truth."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_test_paper() -> Column:
    """Return a predicate for the 20% paper holdout: ids that are a multiple of five."""
    return F.col("paper_id") % 5 == 0


def is_test_edge() -> Column:
    """Return a predicate for the 10% edge holdout: endpoint ids that sum to a multiple of ten."""
    return (F.col("src") % 10 + F.col("dst") % 10) % 10 == 0
