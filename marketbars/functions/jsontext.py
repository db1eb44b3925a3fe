"""Strict parsing of JSON text into Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = " \t\r\n"
# Ends the array that a text is parsed in; only a complete text leaves it in place.
_END = "end of text"


def _head(text: Column) -> Column:
    return F.substring(F.btrim(text, F.lit(_WHITESPACE)), 1, 1)


def parse_json_text(text: Column) -> Column:
    """VARIANT of a JSON text, or null when the text is not valid JSON.

    The parser stops after the first complete value, so the text is parsed as the
    first of two array elements: whatever follows its value breaks the array.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    whole = F.try_variant_get(both, "$[1]", "string") == _END
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def is_json_object(text: Column, parsed: Column) -> Column:
    """Whether ``text`` (already parsed into ``parsed``) is a JSON object,
    judged from its first character rather than by walking the value."""
    return F.coalesce(parsed.isNotNull() & (_head(text) == "{"), F.lit(False))
