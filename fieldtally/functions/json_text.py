"""Strict JSON parsing.

By default, `from_json` accepts single quotes, ignores content after the first value and returns
partial results for truncated input. These helpers return null unless the entire string is valid.
"""

from __future__ import annotations

from collections.abc import Mapping
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, lit, map_keys, when

from fieldtally.functions.binding import bind_once
from fieldtally.schemas import ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
_SENTINEL = f"seal_{token_hex(16)}"


def parse_json(text: Column, data_type: str) -> Column:
    """Parse `text`, returning null unless it is exactly one JSON value of the given type."""
    # The envelope contains just the value and sentinel keys only if the input is a single value.
    # Input that closes the envelope early or injects keys would have to guess the sentinel to pass.
    envelope = concat(
        lit(f'{{"{_SENTINEL}":{{"value":'), text, lit(f',"{_SENTINEL}":null}}}}')
    )
    parsed = from_json(
        envelope,
        f"{_SENTINEL} map<string,{data_type}>, flaw string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_value(result: Column) -> Column:
        has_expected_keys = map_keys(result[_SENTINEL]) == lit(["value", _SENTINEL])
        return when(
            has_expected_keys & result["flaw"].isNull(), result[_SENTINEL]["value"]
        )

    return bind_once(parsed, unwrap_value)


def parse_object(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse top-level fields case-sensitively. Return null unless `text` is a matching object."""
    return parse_json(text, f"struct<{ddl(fields)}>")


def extract_text_fields(text: Column, *keys: str) -> Column:
    """Extract top-level values of any type as strings. Return null unless `text` is an object."""
    return parse_object(text, dict.fromkeys(keys, "string"))
