"""Request validation and JSON response serialization for the forecast service.

A validated call has ``seq``, ``endpoint``, ``sku``, ``time_key``, both actual prices and an
``error``, which is null if the call is valid. An invalid call never affects other calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.dates import date_from_key
from shelfcast.functions.text import (
    decimal_number,
    json_object,
    json_variant,
    matches,
    whole_number,
)
from shelfcast.functions.values import (
    all_not_null,
    finite_or_null,
    is_finite,
    literal,
    is_in,
    only_if,
    struct,
)
from shelfcast.operators.frames import assign, project
from shelfcast.schemas import ACTUAL_COLUMNS, ACTUALS, FORECAST_COLUMNS, LEDGER_KEY

FORECAST_ENDPOINT = "/forecast_prices/"
ACTUALS_ENDPOINT = "/actual_prices/"
ENDPOINTS = (FORECAST_ENDPOINT, ACTUALS_ENDPOINT)
IS_REPORT = f"(endpoint = {literal(ACTUALS_ENDPOINT)})"

# Mappings from case-sensitive JSON field names to column names.
_FORECAST_FIELDS = {
    f"pvp_is_{name}": column for name, column in FORECAST_COLUMNS.items()
}
_ACTUAL_FIELDS = {
    f"pvp_is_{name}_actual": column for name, column in ACTUAL_COLUMNS.items()
}


def parse_calls(calls: DataFrame, *endpoints: str) -> DataFrame:
    """Parse and validate logged calls (batch or streaming), optionally filtered to ``endpoints``.

    ``error`` is the first match among ``unknown_endpoint``, ``bad_json``, ``missing_field``,
    ``bad_value`` and, for forecast calls only, ``bad_date``. Rejected calls keep their
    ``payload`` and have null parsed values. Calls are deduplicated by ``seq`` after the
    payloads of valid calls have been cleared.
    """
    if endpoints:
        calls = calls.filter(is_in("endpoint", endpoints))
    parsed_df = _parse_body_fields(
        assign(calls, body=json_object("payload", [*LEDGER_KEY, *_ACTUAL_FIELDS]))
    )
    has_keys = all_not_null(f"body.{name}" for name in LEDGER_KEY)
    has_actuals = all_not_null(f"body.{name}" for name in _ACTUAL_FIELDS)
    error_expr = f"""case
        when not {is_in("endpoint", ENDPOINTS)} then 'unknown_endpoint'
        when body is null then 'bad_json'
        when not {has_keys} or ({IS_REPORT} and not {has_actuals}) then 'missing_field'
        when not {all_not_null(LEDGER_KEY)} or ({IS_REPORT} and not {all_not_null(ACTUALS)})
            then 'bad_value'
        when not {IS_REPORT} and {date_from_key("time_key")} is null then 'bad_date'
    end"""
    return project(
        assign(parsed_df, error=error_expr),
        "seq",
        "sent_at",
        "endpoint",
        **{name: only_if("error is null", name) for name in (*LEDGER_KEY, *ACTUALS)},
        error="error",
        payload=only_if("error is not null", "payload"),
    ).dropDuplicates(["seq"])


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate typed forecast requests. Rejected rows keep their values."""
    error_expr = f"""case
        when not {all_not_null(LEDGER_KEY)} then 'missing_field'
        when {date_from_key("time_key")} is null then 'bad_date'
    end"""
    null_actuals = dict.fromkeys(ACTUALS, "double(null)")
    return assign(
        requests, endpoint=literal(FORECAST_ENDPOINT), **null_actuals, error=error_expr
    )


def validate_reports(reports: DataFrame) -> DataFrame:
    """Validate typed actual-price reports. Rejected rows keep their values."""
    error_expr = f"""case
        when not {all_not_null([*LEDGER_KEY, *ACTUALS])} then 'missing_field'
        when not {is_finite(*ACTUALS)} then 'bad_value'
    end"""
    return assign(reports, endpoint=literal(ACTUALS_ENDPOINT), error=error_expr)


def with_json_response(df: DataFrame) -> DataFrame:
    """Add a JSON ``response`` column to processed calls.

    Forecast responses contain the key and both forecasts, and report responses add both actuals.
    Rejected calls return only the error. Nulls and non-finite numbers serialize as explicit nulls.
    """

    def to_json_expr(fields: dict[str, str]) -> str:
        return f"to_json({struct(**fields)}, map('ignoreNullFields', 'false'))"

    forecast_fields = {name: name for name in LEDGER_KEY}
    forecast_fields |= {
        field: finite_or_null(column) for field, column in _FORECAST_FIELDS.items()
    }
    response_expr = f"""case
        when error is not null then {to_json_expr({"error": "error"})}
        when {IS_REPORT} then {to_json_expr(forecast_fields | _ACTUAL_FIELDS)}
        else {to_json_expr(forecast_fields)}
    end"""
    return assign(df, response=response_expr)


def _parse_body_fields(calls: DataFrame) -> DataFrame:
    """Extract the fields of ``body`` into typed columns, setting invalid values to null.

    A SKU must be a string or an integer, a time key a whole number or a string of digits, and an
    actual a finite number or a string containing one. Plain digits are valid quoted or unquoted,
    so the payload is only reparsed for the rare other values.
    """
    is_valid_sku = f"""{matches("body.sku", "-?[0-9]++")}
        or schema_of_variant({json_variant("payload", "sku")}) = 'STRING'"""
    is_digits = matches("body.time_key", " *+[0-9]++ *+")
    extracted_df = assign(
        calls,
        sku=only_if(f"body is not null and ({is_valid_sku})", "body.sku"),
        time_key=f"""case
            when {is_digits} then trim(body.time_key)
            when body is not null then to_json({json_variant("payload", "time_key")})
        end""",
        **{
            column: only_if(IS_REPORT, decimal_number(f"trim(body.{field})"))
            for field, column in _ACTUAL_FIELDS.items()
        },
    )
    return assign(
        extracted_df,
        time_key=f"try_cast({whole_number('time_key')} as int)",
        **{name: finite_or_null(name) for name in ACTUALS},
    )
