"""Conversion of reference lists between arrays and the keyed table's comma-separated strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_empty(refs: Column) -> Column:
    """Remove nulls and empty strings from an array of string ids. A null array becomes empty."""
    return F.coalesce(F.filter(refs, lambda ref: ref != ""), F.array())


def split_refs(refs_csv: Column) -> Column:
    """Split a comma-separated string into non-empty items, preserving whitespace, order and duplicates."""
    return F.array_remove(F.split(F.coalesce(refs_csv, F.lit("")), ","), "")


def join_refs(refs: Column) -> Column:
    """Join an array of ids of any type into a comma-separated string, which is empty if there are no ids."""
    return F.concat_ws(",", refs.cast("array<string>"))
