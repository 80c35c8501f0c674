"""Strictly typed access to JSON objects.

Spark's JSON reader coerces any value to text when the schema asks for a string, so ``7`` and ``"7"`` would be
indistinguishable. Every string in a line is therefore prefixed with a marker before parsing. In this module, a
*value* is either a marked string or the JSON text of any other type. JSON null maps to null. No function here
accepts an object or a nested array, so such values may be replaced with ``false``.

Keys, strings and numbers may be of any length, and values may be nested to any depth.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeweave.functions.reference_lists import without_empty

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
    **dict.fromkeys(["maxNumLen", "maxStringLen", "maxNestingDepth"], str(2**31 - 1)),
}
_STRING_MARKER = "s"
# Matches the rest of a string after its opening quote. Unterminated strings match too; otherwise each of
# their escaped quotes would start a new search.
_STRING_TAIL_PATTERN = r'(?s:[^"\\]++|\\.)*+"?+'
# Lines up to this size cannot hit any of the parser's hard-coded limits.
_HARMLESS_BYTES = 2000
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def parse_object(line: Column, fields: Sequence[str]) -> Column:
    """Parse the given top-level fields into a struct of values, or null unless the line is one JSON object.

    The parser stops after the first value and would ignore trailing content. The line is therefore parsed as
    the first element of an array, whose second element must be the sentinel appended here. Only the wrapper's
    keys are unmarked, so the input cannot spoof them.
    """
    marked_line = F.regexp_replace(
        line, f'"({_STRING_TAIL_PATTERN})', f'"{_STRING_MARKER}$1'
    )
    marked_line = F.when(
        F.octet_length(line) > _HARMLESS_BYTES,
        _avoid_parser_limits(marked_line, fields),
    ).otherwise(marked_line)
    fields_ddl = ", ".join(f"`{_STRING_MARKER}{name}` STRING" for name in fields)
    parsed = F.from_json(
        F.concat(F.lit('{"items":['), marked_line, F.lit(',{"end":true}]}')),
        f"items ARRAY<STRUCT<{fields_ddl}, end BOOLEAN>>, malformed STRING",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_object(wrapper: Column) -> Column:
        record = F.struct(
            *(
                F.get(wrapper["items"], 0)[_STRING_MARKER + name].alias(name)
                for name in fields
            )
        )
        is_object = (
            F.get(wrapper["items"], 0).isNotNull() & F.get(wrapper["items"], 1)["end"]
        )
        return F.when(wrapper["malformed"].isNull() & is_object, record)

    return _bind_once(parsed, unwrap_object)


def _avoid_parser_limits(marked_line: Column, fields: Sequence[str]) -> Column:
    """Rewrite a marked line to avoid the parser's non-configurable limits, without changing its validity.

    These limits cover key length, key hash collisions and the nesting depth of returned values. The parser
    validates the values of unselected keys without any limit. So ``"other": x`` becomes ``"": "other", "": x``,
    and ``"selected": x`` becomes ``"selected": false, "": x`` if x is nested.
    """
    field_patterns = (
        "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in fields
    )
    selected_key_pattern = f'"{_STRING_MARKER}(?:{"|".join(field_patterns)})"'
    string_pattern = f'"{_STRING_MARKER}{_STRING_TAIL_PATTERN}'
    nested_pattern = rf'(?:\[(?:[^"\[\]{{]++|{string_pattern})*+[\[{{]|\{{)'
    rewritten_line = F.regexp_replace(
        marked_line,
        rf"([{{,]\s*+)(?!{selected_key_pattern})({string_pattern})(?=\s*+:)",
        '$1"":$2,""',
    )
    return F.regexp_replace(
        rewritten_line,
        rf"({selected_key_pattern}\s*+:)(?=\s*+{nested_pattern})",
        '$1false,"":',
    )


def as_text(value: Column) -> Column:
    """Return a JSON string without its marker, or null for any other type."""
    return F.when(
        value.startswith(_STRING_MARKER),
        F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
    )


def as_int(value: Column) -> Column:
    """Return a JSON integer that fits in 32 bits, or null for anything else."""
    return F.when(value.rlike(_INTEGER_PATTERN), value.try_cast("int"))


def as_id(value: Column) -> Column:
    """Return a JSON string or an integer of any length as a string, or null for any other type."""
    return F.coalesce(as_text(value), F.when(value.rlike(_INTEGER_PATTERN), value))


def as_text_array(value: Column) -> Column:
    """Parse a JSON array of strings and nulls. Return null for anything else."""
    return _as_array(value, as_text)


def as_id_array(value: Column) -> Column:
    """Parse a JSON array into string ids, dropping nulls and empty strings.

    Returns an empty array for a null value, and null for anything else that is not an array of only strings,
    integers and nulls.
    """
    ids = _as_array(F.coalesce(value, F.lit("[]")), as_id)
    return _bind_once(
        ids,
        lambda parsed_ids: F.when(parsed_ids.isNotNull(), without_empty(parsed_ids)),
    )


def _as_array(value: Column, convert: Callable[[Column], Column]) -> Column:
    def convert_items(items: Column) -> Column:
        all_valid = F.forall(
            items, lambda item: item.isNull() | convert(item).isNotNull()
        )
        return F.when(all_valid, F.transform(items, convert))

    return _bind_once(
        F.when(
            value.startswith("["),
            F.from_json(value, "ARRAY<STRING>", _STRICT_JSON_OPTIONS),
        ),
        convert_items,
    )


def _bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``expr``, binding it to a lambda variable so that it is evaluated only once."""
    return F.get(F.transform(F.array(expr), func), 0)
