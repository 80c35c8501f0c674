"""Parsing and validation of integer and UUID paper ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z because $ would also match before a trailing newline.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def as_int_id(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer. Return null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def as_uuid(text: Column) -> Column:
    """Lowercase a UUID in 8-4-4-4-12 format. Return null for any other string."""
    return F.when(text.rlike(_UUID_PATTERN), F.lower(text))


def is_present(text: Column) -> Column:
    """Check that an id is neither null nor empty."""
    return text.isNotNull() & (text != "")
