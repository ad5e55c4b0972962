"""Strict parsers for numbers, dates, CSV fields and JSON. Invalid input returns null.

Spark's casts and readers are too permissive for validation: they accept ``Infinity``, ``1d``,
``2024-5``, stray quotes in a CSV line and arbitrary trailing content after a JSON object.
"""

from __future__ import annotations

from collections.abc import Iterable

from shelfcast.functions.values import comma_separated, literal, only_if

# Capture groups: integer part, fractional part, exponent.
_DECIMAL = r"[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'
_STRICT_JSON = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'corrupt'
)"""


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"regexp_like({text}, {literal(anchored)})"


def decimal_number(text: str) -> str:
    """Parse a number with an optional sign, decimal point and exponent as a double."""
    return only_if(matches(text, _DECIMAL), f"try_cast({text} as double)")


def whole_number(text: str) -> str:
    """Parse an integer value that fits in 64 bits, such as ``203``, ``203.0`` or ``2.03e2``."""
    integer, fraction, exponent = (
        f"regexp_extract({text}, {literal(_DECIMAL)}, {group})" for group in (1, 2, 3)
    )
    significant_digits = f"length(trim(trailing '0' from {integer} || {fraction}))"
    integer_digits = (
        f"greatest(length({integer}) + coalesce(try_cast({exponent} as double), 0), 0)"
    )
    return f"""case
        when {matches(text, "[0-9]++")} then try_cast({text} as bigint)
        when {matches(text, _DECIMAL)} and {significant_digits} <= {integer_digits}
            then try_cast(try_cast({text} as decimal(38, 0)) as bigint)
    end"""


def iso_date(text: str) -> str:
    """Parse a valid date in yyyy-MM-dd format."""
    return only_if(matches(text, _ISO_DATE), f"try_cast({text} as date)")


def csv_fields(line: str) -> str:
    """Split a CSV line into unquoted fields, or return null if its quoting violates RFC 4180."""
    raw_fields = f"regexp_extract_all({line} || ',', {literal(f'({_CSV_FIELD}),')}, 1)"
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return f"""case
        when not contains({line}, '"') then split({line}, ',')
        when {matches(line, f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+")}
            then transform({raw_fields}, field -> if(startswith(field, '"'), {unquoted}, field))
    end"""


def json_object(text: str, fields: Iterable[str]) -> str:
    """Parse top-level fields into a struct of strings; null unless ``text`` is one valid JSON object.

    Strings are decoded and other values are returned as JSON. Duplicate keys use the last value.
    Spark stops parsing after the first value, so the text is placed between two sentinels in an
    array. The sentinels contain the hash of the text, so trailing content cannot forge them.
    """
    item_type = (
        f"struct<{comma_separated(f'{name}: string' for name in (*fields, 'seal'))}>"
    )
    checksum = f"string(xxhash64({text}))"
    sentinel = f"""'{{"seal":', {checksum}, '}}'"""
    wrapped = (
        f"""concat('{{"items":[', {sentinel}, ',', {text}, ',', {sentinel}, ']}}')"""
    )
    parsed = f"from_json({wrapped}, 'items array<{item_type}>, corrupt string', {_STRICT_JSON})"
    sentinels_match = (
        f"get(doc.items, 0).seal = {checksum} and get(doc.items, 2).seal = {checksum}"
    )
    content = only_if(f"doc.corrupt is null and {sentinels_match}", "get(doc.items, 1)")
    return f"transform(array({parsed}), doc -> {content})[0]"


def json_variant(text: str, field: str) -> str:
    """Extract a top-level field as a variant. Preserves its JSON type but parses the text again."""
    return f"from_json({text}, '{field} variant').{field}"
