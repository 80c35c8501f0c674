"""Normalization of catalog venues, authors, years and text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last publication year in the bibliography. Years outside this range are placeholders or typos.
PLAUSIBLE_YEARS = (1936, 2011)


def normal_name(name: Column) -> Column:
    """Trim and lowercase a venue or author name, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def normalize_authors(authors: Column) -> Column:
    """Normalize and deduplicate an array of author names. A null array becomes empty."""
    return F.coalesce(
        F.array_distinct(F.array_compact(F.transform(authors, normal_name))), F.array()
    )


def decade(year: Column) -> Column:
    """Round ``year`` down to a multiple of ten."""
    return (year.cast("long") - F.pmod(year, F.lit(10))).try_cast("int")


def extract_words(*texts: Column) -> Column:
    """Tokenize the text columns into lowercase words of two or more letters or digits."""
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *texts)), F.lit(r"[\p{L}\p{N}]{2,}"), 0
    )
