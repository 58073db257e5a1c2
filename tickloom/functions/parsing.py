"""Strict parsers for untrusted text. Malformed input yields null instead of raising."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_EPOCH_MS_PATTERN = r"\A\d{1,13}\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?\z"
_QUOTE_BEFORE_BRACKET = r'(?i)"(?=(?: |\\[tnr]|\\u00(?:20|0[9ad]))*+(?:\[|\\u005b))'
_QUOTE_BEFORE_BOOLEAN = r'"(?=[tf]|\\u0074|\\u0066)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


class JsonField(NamedTuple):
    """Maps a case-sensitive top-level ``key`` to string column ``name``, whatever its JSON type."""

    key: str
    name: str


def finite_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def integer(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def flag(text: Column) -> Column:
    """Parse a boolean, accepting only ``true`` and ``false``."""
    return F.when(text.isin("true", "false"), text == "true")


def epoch_ms(text: Column) -> Column:
    """Parse epoch milliseconds written as 1 to 13 digits."""
    return F.when(text.rlike(_EPOCH_MS_PATTERN), text.try_cast("long"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` as UTC, with a space or ``T`` and up to six fractional digits."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def parse_json_candidates(text: Column, fields: Sequence[JsonField]) -> Column:
    """Parse ``text`` into the intermediate struct that `extract_single_object` validates.

    Spark stops parsing after the first object, so ``{...}junk`` would be accepted. Wrapping the
    text in an array between two sentinel objects forces the parser to consume all of it. The
    sentinel is a hash of the text, so the input cannot close the array early and inject its own.
    The final cast renames fields by position, which disambiguates keys that differ only by case.
    """

    def wrapper_schema(field_ddls: list[str]) -> str:
        return f"struct<items:array<struct<{','.join(field_ddls)},seal:string>>,damage:string>"

    sentinel = F.concat(F.lit('{"seal":"'), _sentinel(text), F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['), F.concat_ws(",", sentinel, text, sentinel), F.lit("]}")
    )
    parsed = F.from_json(
        wrapped,
        wrapper_schema([f"`{f.key}`:string" for f in fields]),
        _STRICT_JSON_OPTIONS,
    )
    return parsed.cast(wrapper_schema([f"{f.name}:string" for f in fields]))


def extract_single_object(candidates: Column, text: Column) -> Column:
    """Return the fields from `parse_json_candidates`, or null unless ``text`` is one valid object."""
    first, payload, last = (F.get(candidates["items"], index) for index in range(3))
    sentinels_match = (first["seal"] == _sentinel(text)) & (
        last["seal"] == first["seal"]
    )
    return F.when(sentinels_match & candidates["damage"].isNull(), payload)


def mark_quoted_lists(text: Column) -> Column:
    """Prefix JSON string values that start like an array with a tilde, preserving JSON validity.

    Parsing strips a field's quotes, so ``"[1]"`` would otherwise be mistaken for the array ``[1]``.
    """
    return F.regexp_replace(text, _QUOTE_BEFORE_BRACKET, '"~')


def mark_quoted_booleans(text: Column) -> Column:
    """Like `mark_quoted_lists`, but distinguishes the string ``"true"`` from the boolean ``true``.

    Every string starting with ``t`` or ``f`` is prefixed, so such keys can no longer be extracted.
    """
    return F.regexp_replace(text, _QUOTE_BEFORE_BOOLEAN, '"~')


def parse_json_rows(text: Column) -> Column:
    """Parse a JSON array of arrays as strings. A non-array element nulls only that element."""
    elements = F.from_json(text, "array<string>")
    parsed_per_element = F.transform(
        elements, lambda element: F.from_json(element, "array<string>")
    )
    return F.coalesce(F.from_json(text, "array<array<string>>"), parsed_per_element)


def _sentinel(text: Column) -> Column:
    return F.md5(text)
