"""JSON text transformations that distinguish string literals from the surrounding syntax."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a single- or double-quoted string. Possessive quantifiers keep matching linear in time
# and constant in stack depth for inputs of any length.
_STRING_PATTERN = "|".join(
    rf"{quote}(?:[^{quote}\\]++|\\.)*+{quote}" for quote in "\"'"
)

# JSON ignores this character outside strings, and no non-string value starts with it.
STRING_TAG = " "


def _replace_next(
    text: Column | str, skip_pattern: str, target: str, replacement: str
) -> Column:
    """Replace each ``target`` match reachable by consuming only ``skip_pattern`` tokens."""
    pattern = rf"(?s)\G((?:(?!{target})(?:{skip_pattern}))*+){target}"
    return F.regexp_replace(text, pattern, f"$1{replacement}")


def python_literal_to_json(col_name: str) -> Column:
    r"""Rewrite the three Python literal forms that a JSON parser rejects.

    ``u'..'`` loses its prefix, a bare ``None`` becomes ``null``, and ``\x96`` becomes ``\u0096``.
    String contents that only resemble these forms are left unchanged.
    """
    token_pattern = rf"{_STRING_PATTERN}|\w++|[^'\"]"
    text = _replace_next(col_name, token_pattern, "u(?=['\"])", "")
    text = _replace_next(text, token_pattern, r"None\b", "null")
    text = _replace_next(text, r"[^\\]++|\\.", r"\\x(?=\p{XDigit}{2})", r"\\u00")
    return F.when(F.col(col_name).rlike(r"u['\"]|None|\\x"), text).otherwise(
        F.col(col_name)
    )


def quote_fractions(text: Column, fields: Sequence[str], in_lists: bool) -> Column:
    """Quote numbers a parser would normalise, in ``fields`` and, if ``in_lists``, in any array.

    This preserves the original formatting of values like ``1.50`` or ``1e2`` when read as strings.
    """
    prefixes = [
        rf"[\"'](?:{'|'.join(fields)})[\"']\s*:",
        *([r"[\[,]"] if in_lists else []),
    ]
    number_pattern = r"-?(?:0|[1-9]\d*)(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?|-0"
    target = rf"((?:{'|'.join(prefixes)})\s*)({number_pattern})(?=\s*[,\]}}])"
    return _replace_next(text, rf"{_STRING_PATTERN}|[^'\"]", target, '$4"$5"')


def deduplicate_fields(text: Column, options: Mapping[str, str]) -> Column:
    """Deduplicate keys in a JSON object and its direct child objects, keeping the last value.

    Returns null if ``text`` does not parse as an object with the given parser ``options``.
    """

    def quote_string(tagged: Column) -> Column:
        return F.regexp_replace(F.to_json(F.array(tagged)), r"\A.|.\z", "")

    def rebuild_object(tagged_object: Column, depth: int) -> Column:
        def serialize_entry(entry: Column) -> Column:
            value = F.when(
                entry.value.startswith(STRING_TAG), quote_string(entry.value)
            )
            if depth:
                value = value.when(
                    entry.value.startswith("{"), rebuild_object(entry.value, depth - 1)
                )
            value = value.otherwise(F.coalesce(entry.value, F.lit("null")))
            return F.concat_ws(":", quote_string(entry.key), value)

        entries = F.map_entries(
            F.from_json(tagged_object, "map<string,string>", dict(options))
        )
        fields = F.transform(
            F.array(entries),
            lambda arr: F.transform(deduplicate_entries(arr), serialize_entry),
        )
        return F.concat(F.lit("{"), F.array_join(fields[0], ","), F.lit("}"))

    return untag(rebuild_object(tag_strings(text), depth=1))


def tag_strings(json_text: Column | str) -> Column:
    """Insert `STRING_TAG` after every quote in JSON text, including Unicode-escaped quotes.

    Parsing JSON as a map of strings loses the distinction between ``12`` and ``"12"``. Prefixing
    every string with the tag preserves it. See `json_type` and `untag`.
    """
    text = F.col(json_text) if isinstance(json_text, str) else json_text
    escaped_quote_pattern = r"(?<!\\)(?:\\\\)*+\\u002[27]"
    tagged = F.regexp_replace(text, escaped_quote_pattern, f"$0{STRING_TAG}")
    tagged = F.when(text.contains(r"\u002"), tagged).otherwise(text)
    for quote in "\"'":
        tagged = F.replace(tagged, F.lit(quote), F.lit(quote + STRING_TAG))
    return tagged


def untag(tagged: Column) -> Column:
    """Remove the tags added by `tag_strings` to restore the original string."""
    return F.regexp_replace(tagged, rf"(\A|[\"']){STRING_TAG}", "$1")


def json_type(value: Column) -> Column:
    """Infer the JSON type of a value parsed as a string from a tagged document."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d+$"), "integer")
        .otherwise("decimal")
    )


def deduplicate_entries(entries: Column) -> Column:
    """Deduplicate a parsed JSON object's entries by ``key``, keeping the last occurrence."""
    entries = F.reverse(entries)
    keys = entries.key
    deduplicated = F.filter(
        entries, lambda entry, i: F.array_position(keys, entry.key) == i + 1
    )
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), deduplicated
    ).otherwise(entries)
