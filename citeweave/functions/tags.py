"""Field extraction for tagged records, where each line's prefix identifies its field."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The line prefixes of the tagged dump format.
TITLE = "#*"
AUTHORS = "#@"
YEAR = "#t"
VENUE = "#c"
ID = "#index"
REFERENCE = "#%"
ABSTRACT = "#!"
ALL_TAGS = (TITLE, AUTHORS, YEAR, VENUE, ID, REFERENCE, ABSTRACT)


def _normalize_line_endings(record: Column) -> Column:
    return F.replace(record, F.lit("\r\n"), F.lit("\n"))


def split_lines(record: Column) -> Column:
    """Split a record on LF or CRLF, dropping empty lines."""
    return F.array_remove(F.split(_normalize_line_endings(record), "\n"), "")


def values(record: Column, tag: str) -> Column:
    """Return the untrimmed value of every line that starts with ``tag``, in line order."""
    text = F.concat(F.lit("\n"), _normalize_line_endings(record))
    return F.regexp_extract_all(text, F.lit(rf"\n{re.escape(tag)}([^\n]*)"), 1)


def last_tag_value(record: Column, tag: str) -> Column:
    """Return the last value of ``tag``: an empty string if the tag has no value, null if it is absent."""
    return F.try_element_at(values(record, tag), F.lit(-1))


def extract_references(record: Column) -> Column:
    """Return the record's non-empty references in line order, including duplicates."""
    return F.array_remove(values(record, REFERENCE), "")


def extract_publication_year(record: Column) -> Column:
    """Return the record's year if it is exactly four ASCII digits, otherwise null."""
    return F.regexp_extract(last_tag_value(record, YEAR), r"\A[0-9]{4}\z", 0).try_cast(
        "int"
    )
