"""Spark expressions for rendering and parsing the chat template.

    <s>[SYS]system[/SYS][INST]user[/INST][REPLY]assistant</s>[ROLE]tool[/ROLE]any other</s>

Within a text or role, the first character of each control string is escaped as an entity, so
content cannot open or close a turn, and rendering and parsing round-trip exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

BEGIN = "<s>"

# Opening and closing markers by role. Other role names go between the first two custom markers.
_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
_CUSTOM_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "</s>")

CONTROL_STRINGS = sorted(
    {BEGIN, *_CUSTOM_ROLE_MARKERS, *(m for pair in _MARKERS.values() for m in pair)}
)

# Applied in order when escaping, and in reverse order when unescaping.
_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}


def _regex_alternation(strings) -> str:
    return f"(?:{'|'.join(map(re.escape, strings))})"


_ROLE_NAME_PATTERN = (
    f"{re.escape(_CUSTOM_ROLE_MARKERS[0])}(.*?){re.escape(_CUSTOM_ROLE_MARKERS[1])}"
)
_OPENING_PATTERN = f"({_regex_alternation(opening for opening, _ in _MARKERS.values())}|{_ROLE_NAME_PATTERN})"
_TURN_PATTERN = f"(?s){_OPENING_PATTERN}(.*?){_regex_alternation(closing for _, closing in _MARKERS.values())}"


def escape(text: Column) -> Column:
    """Escape control strings and the template's entities, leaving all other text unchanged."""
    for character, entity in _ENTITIES.items():
        suffixes = (
            s[1:] for s in (*CONTROL_STRINGS, *_ENTITIES.values()) if s[0] == character
        )
        text = F.regexp_replace(
            text, f"{re.escape(character)}(?={_regex_alternation(suffixes)})", entity
        )
    return text


def unescape(text: Column) -> Column:
    """Restore text escaped by `escape`."""
    for character, entity in reversed(_ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _lookup_or_default(key: Column, mapping: dict[str, str], default: Column) -> Column:
    return F.coalesce(
        *(F.when(key == name, value) for name, value in mapping.items()), default
    )


def opening_marker(role: Column) -> Column:
    """Return the marker that opens a turn for the given role."""
    custom_marker = F.concat(
        F.lit(_CUSTOM_ROLE_MARKERS[0]), escape(role), F.lit(_CUSTOM_ROLE_MARKERS[1])
    )
    return _lookup_or_default(
        role, {name: pair[0] for name, pair in _MARKERS.items()}, custom_marker
    )


def closing_marker(role: Column) -> Column:
    """Return the marker that closes a turn for the given role."""
    return _lookup_or_default(
        role,
        {name: pair[1] for name, pair in _MARKERS.items()},
        F.lit(_CUSTOM_ROLE_MARKERS[2]),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (``role``, ``text``) structs."""
    role_by_marker = {pair[0]: name for name, pair in _MARKERS.items()}

    def parse_turn(turn: Column) -> Column:
        marker, name, text = (
            F.regexp_extract(turn, _TURN_PATTERN, group) for group in (1, 2, 3)
        )
        role = _lookup_or_default(marker, role_by_marker, unescape(name))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), 0), parse_turn
    )
