"""A recursive-descent parser for the loader's JSON dialect, implemented independently of Spark."""

from __future__ import annotations

import re

_ESCAPES = dict(zip("\"'\\/bfnrt", "\"'\\/\b\f\n\r\t"))
_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_LITERALS = {"true": True, "false": False, "null": None}


class JsonFloat(float):
    """A number with a decimal point or exponent that preserves its source ``text``."""

    def __init__(self, text: str):
        self.text = text


class _JsonParser:
    def __init__(self, text: str, python_forms: bool):
        self.text = text
        self.at = 0
        self.python_forms = python_forms

    def take(self, expected: str) -> bool:
        while self.text[self.at] in " \t\r\n":
            self.at += 1
        matched = self.text.startswith(expected, self.at)
        self.at += len(expected) * matched
        return matched

    def need(self, expected: str) -> None:
        if not self.take(expected):
            raise ValueError(f"expected {expected} at {self.at}")

    def sequence(self, closing_delimiter: str, parse_item) -> list:
        items = []
        while not self.take(closing_delimiter):
            if items:
                self.need(",")
            items.append(parse_item())
        return items

    def field(self) -> tuple:
        name = self.string()
        self.need(":")
        return name, self.value()

    def value(self):
        if self.take("{"):
            return dict(self.sequence("}", self.field))
        if self.take("["):
            return self.sequence("]", self.value)
        for token, literal_value in (
            _LITERALS | {"None": None} if self.python_forms else _LITERALS
        ).items():
            if self.take(token):
                return literal_value
        if number := _NUMBER.match(self.text, self.at):
            self.at = number.end()
            return (
                JsonFloat(number.group())
                if any(number.groups())
                else int(number.group())
            )
        return self.string()

    def next_characters(self, count: int) -> str:
        self.at += count
        return self.text[self.at - count : self.at - 1] + self.text[self.at - 1]

    def string(self) -> str:
        self.take("u" if self.python_forms else "")
        quote, characters = self.next_characters(1), []
        if quote not in "'\"":
            raise ValueError(f"expected a string at {self.at}")
        while (character := self.next_characters(1)) != quote:
            if character < " ":
                raise ValueError("unescaped control character")
            characters.append(self.escape() if character == "\\" else character)
        return "".join(characters).encode("utf-16", "surrogatepass").decode("utf-16")

    def escape(self) -> str:
        escape_char = self.next_characters(1)
        if escape_char == "u" or (escape_char == "x" and self.python_forms):
            hex_digits = self.next_characters(4 if escape_char == "u" else 2)
            return chr(int.from_bytes(bytes.fromhex(hex_digits)))
        return _ESCAPES[escape_char]


def parse_object(text: str | None, python_forms: bool = False) -> dict | None:
    """Parse the leading JSON object, or return None if ``text`` does not start with a complete one."""
    try:
        value = _JsonParser(text or "", python_forms).value()
    except (ValueError, LookupError):
        return None
    return value if isinstance(value, dict) else None
