"""Conversions between dates and the integer date keys used in requests and reports."""

from shelfcast.functions.values import only_if


def date_from_key(key: str) -> str:
    """Convert an eight-digit yyyyMMdd integer to a date, or null if it is not a valid date."""
    midnight = f"try_make_timestamp_ntz({key} div 10000, {key} div 100 % 100, {key} % 100, 0, 0, 0)"
    return only_if(f"{key} >= 10000000 and {key} <= 99999999", f"date({midnight})")


def month_key(date: str) -> str:
    """Convert a date to a yyyyMM integer."""
    return f"(year({date}) * 100 + month({date}))"


def date_key(date: str) -> str:
    """Convert a date to a yyyyMMdd integer."""
    return f"({month_key(date)} * 100 + day({date}))"
