"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key salt salts size rank count score kept node label block sequence offset runs draw weight target "
    "copies place blob findings repeat rejected tokens first digest locator payload Taken"
).split()
_SYLLABLES = {
    "en": "th the ing er and wh ly ou ed sh".split(),
    "de": "sch ung keit ü ge ver ein ach tz ß".split(),
    "fr": "eau é ment oi que è aux elle ç ier".split(),
}


def generate_text(rng, words, lang="en"):
    """Generate random pseudo-words from the syllables of ``lang``."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, records):
    """Build a documents DataFrame from texts, which get sequential ids, or from tuples of its leading columns."""
    records = [
        record if isinstance(record, tuple) else (doc_id, record)
        for doc_id, record in enumerate(records)
    ]
    padded = [(*record, *("en", "web")[len(record) - 2 :]) for record in records]
    return make_df(
        spark,
        [(*record, record[1] and len(record[1]) or 0) for record in padded],
        DOCUMENTS_SCHEMA,
    )


def make_edge_case_records():
    """Return normal records plus nulls in every field, blank and very long texts, and duplicate ids and rows."""
    rng = random.Random(1)
    duplicate_record = (7, generate_text(rng, 40), "en", "web")
    return [
        *(
            (100 + i, generate_text(rng, 60, lang), lang, "books")
            for i, lang in enumerate(["en", "de"] * 10)
        ),
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \t\r\n ", None, None),
        (4, "\n".join(generate_text(rng, 40) for _ in range(2500)), "en", "web"),
        (5, "th" * 300_000, "en", "web"),
        (6, generate_text(rng, 30, "de"), None, "web"),
        (6, generate_text(rng, 30), "en", None),
        duplicate_record,
        duplicate_record,
        (8, "12345 !!! \U0001f600", "en", "web"),
        (None, generate_text(rng, 30), "en", "web"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df):
    """Add columns that collide with the operators' own, plus a column with a dotted name and a map column."""
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(
        extra_columns | {"a.b": F.lit(1), "tags": F.create_map(F.lit("k"), F.lit("v"))}
    )


def smallest_reachable(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
