"""Update rules for the forecast ledger, which has one row per sku and ``time_key``.

* The first forecast for a key is inserted and never updated; ``forecast_seq`` identifies its call.
* A report overwrites both actuals of an existing key; ``actual_seq`` identifies the latest report.
* A report that arrives before its key's forecast is permanently rejected.

Calls belong to *runs*: sources, such as one log or one stream, that each have their own ``seq``
numbering. Sequence numbers are compared only within a run, whose name is stored in ``forecast_run``
and ``actual_run``. Values written by another run are treated as earlier, and reapplying the latest
run is idempotent.

Only the first request and the last report for a key can affect the ledger, so each batch is
aggregated to those two instead of being replayed call by call.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.functions.dates import date_key, date_from_key
from shelfcast.functions.values import (
    all_of,
    all_not_null,
    is_finite,
    comma_separated,
    literal,
    inline_structs,
    only_if,
    struct,
)
from shelfcast.operators.calls import IS_REPORT
from shelfcast.operators.daily import clean_observations, pivot_shelf_prices
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.requests import get_distinct_request_keys
from shelfcast.schemas import (
    ACTUAL_COLUMNS,
    ACTUALS,
    FORECAST_COLUMNS,
    FORECASTS,
    LEDGER_KEY,
)
from shelfcast.sellers import COMPETITORS

CALL_LINEAGE_TYPES = {
    "forecast_run": "string",
    "forecast_seq": "bigint",
    "actual_run": "string",
    "actual_seq": "bigint",
}
LEDGER_VALUE_COLUMNS = [*FORECASTS, *ACTUALS, *CALL_LINEAGE_TYPES]

# Error metrics over forecast pairs: count, mean error and mean absolute error.
ERROR_AGGREGATES = {
    "n_pairs": "count(*)",
    "bias": "avg(error)",
    "mae": "avg(abs(error))",
}

# Takes distinct ledger keys and returns them with both forecast columns.
Forecaster = Callable[[DataFrame], DataFrame]


def with_call_lineage(ledger: DataFrame) -> DataFrame:
    """Return the ledger with all ``CALL_LINEAGE_TYPES`` columns, adding missing ones as null."""
    source_exprs = {
        name: name if name in ledger.columns else "null" for name in CALL_LINEAGE_TYPES
    }
    lineage_exprs = {
        name: f"{dtype}({source_exprs[name]})"
        for name, dtype in CALL_LINEAGE_TYPES.items()
    }
    return project(ledger, *LEDGER_KEY, *FORECASTS, *ACTUALS, **lineage_exprs)


def apply_calls(
    ledger: DataFrame, calls: DataFrame, run: str, forecaster: Forecaster | None
) -> DataFrame:
    """Apply validated calls and return the resulting ledger row, if any, for each of their keys.

    ``changed`` flags the rows to upsert. ``fresh`` holds the new forecasts for requested keys, even
    when the ledger keeps older ones. Without a forecaster, all calls must be reports.
    """
    valid_calls = calls.filter("error is null")
    report_seq = only_if(IS_REPORT, "seq")
    updates = aggregate(
        valid_calls,
        LEDGER_KEY,
        first_request=f"min({only_if(f'not {IS_REPORT}', 'seq')})",
        last_report=f"max({report_seq})",
        **{name: f"max_by({name}, {report_seq})" for name in ACTUALS},
    )
    if forecaster is None:
        updates = assign(
            updates, fresh=struct(**dict.fromkeys(FORECASTS, "double(null)"))
        )
    else:
        forecasts = forecaster(
            get_distinct_request_keys(valid_calls.filter(f"not {IS_REPORT}"))
        )
        new_forecasts = project(
            forecasts, *LEDGER_KEY, fresh=f"struct({comma_separated(FORECASTS)})"
        )
        updates = updates.join(new_forecasts, LEDGER_KEY, "left")

    existing = project(
        ledger, *LEDGER_KEY, old=f"struct({comma_separated(LEDGER_VALUE_COLUMNS)})"
    )
    joined = updates.join(existing, LEDGER_KEY, "left")
    joined = joined.filter("old is not null or first_request is not null")
    forecast_seq = (
        f"if(old is null, first_request, {_seq_in_run_expr(run, 'old.forecast')})"
    )
    is_latest = all_of(
        f"coalesce(last_report {comparison}, true)"
        for comparison in (
            f">= {forecast_seq}",
            f"> {_seq_in_run_expr(run, 'old.actual')}",
        )
    )
    return project(
        assign(joined, reported=f"last_report is not null and {is_latest}"),
        *LEDGER_KEY,
        **{name: f"if(old is null, fresh.{name}, old.{name})" for name in FORECASTS},
        **{name: f"if(reported, {name}, old.{name})" for name in ACTUALS},
        forecast_run=f"if(old is null, {literal(run)}, old.forecast_run)",
        forecast_seq="if(old is null, first_request, old.forecast_seq)",
        actual_run=f"if(reported, {literal(run)}, old.actual_run)",
        actual_seq="if(reported, last_report, old.actual_seq)",
        fresh="fresh",
        changed="old is null or reported",
    )


def get_changed_rows(merged_ledger: DataFrame) -> DataFrame:
    """Return the ledger rows from ``apply_calls`` that need to be upserted."""
    return project(merged_ledger.filter("changed"), *LEDGER_KEY, *LEDGER_VALUE_COLUMNS)


def build_responses(calls: DataFrame, run: str, merged_ledger: DataFrame) -> DataFrame:
    """Return each validated call with its outcome.

    A forecast call gets the new forecasts; a report gets the stored ones, or ``not_found``.
    ``inserted`` and ``is_final`` flag the calls whose forecasts and actuals are in the ledger, and
    ``already_stored`` flags those whose key existed before the run.
    """
    entry_expr = (
        f"struct({comma_separated([*FORECASTS, *CALL_LINEAGE_TYPES, 'fresh'])})"
    )
    joined = lookup_join(
        calls,
        project(merged_ledger, *LEDGER_KEY, entry=entry_expr),
        LEDGER_KEY,
        salt_by="seq",
    )
    forecast_seq = _seq_in_run_expr(run, "entry.forecast")
    actual_seq = _seq_in_run_expr(run, "entry.actual")
    is_unknown_key = f"{IS_REPORT} and (entry is null or {forecast_seq} > seq)"
    joined = assign(
        joined,
        error=f"coalesce(error, {only_if(is_unknown_key, literal('not_found'))})",
    )
    return assign(
        joined,
        **{
            name: only_if(
                "error is null", f"if({IS_REPORT}, entry.{name}, entry.fresh.{name})"
            )
            for name in FORECASTS
        },
        inserted=f"error is null and not {IS_REPORT} and seq <=> {forecast_seq}",
        is_final=f"error is null and {IS_REPORT} and seq <=> {actual_seq}",
        already_stored=f"error is null and {forecast_seq} is null",
    ).drop("entry")


def latest_price_forecaster(prices: DataFrame) -> Forecaster:
    """Return a naive forecaster that predicts each competitor's latest finite price, if any."""
    finite_prices = clean_observations(prices.filter(is_finite("pvp_was")), COMPETITORS)
    newest_first = "struct(-unix_date(time_key), src_ord)"
    latest_price_exprs = {
        column: f"min_by(pvp_was, {only_if(f'competitor = {literal(name)}', newest_first)})"
        for name, column in FORECAST_COLUMNS.items()
    }
    return lambda keys: keys.join(
        aggregate(finite_prices, ["sku"], **latest_price_exprs), "sku", "left"
    )


def backfill_actuals(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Backfill and return unreported rows where both competitors have a shelf price that day."""
    shelf_prices = pivot_shelf_prices(prices, ACTUAL_COLUMNS).filter(
        all_not_null(ACTUALS)
    )
    unreported = ledger.filter(all_of(f"{name} is null" for name in ACTUALS)).drop(
        *ACTUALS
    )
    backfilled = unreported.join(
        assign(shelf_prices, time_key=date_key("time_key")), LEDGER_KEY
    )
    return project(backfilled, *ledger.columns)


def unpivot_competitors(ledger: DataFrame, **columns: dict[str, str]) -> DataFrame:
    """Unpivot to one row per competitor; each of ``columns`` maps competitors to source columns."""
    competitor_structs = (
        struct(
            competitor=literal(name),
            **{target: sources[name] for target, sources in columns.items()},
        )
        for name in COMPETITORS
    )
    return project(ledger, *LEDGER_KEY, inline_structs(competitor_structs))


def build_forecast_pairs(ledger: DataFrame) -> DataFrame:
    """Return each competitor's ``forecast`` and ``actual``, if both are finite, with ``error``."""
    pairs = unpivot_competitors(
        ledger, forecast=FORECAST_COLUMNS, actual=ACTUAL_COLUMNS
    )
    return assign(
        pairs.filter(is_finite("forecast", "actual")), error="forecast - actual"
    )


def build_dated_forecast_pairs(ledger: DataFrame) -> DataFrame:
    """Return forecast pairs for valid dates, with ``time_key`` as a date and a ``month_key``."""
    date_expr = date_from_key("time_key")
    pairs = build_forecast_pairs(ledger.filter(f"{date_expr} is not null"))
    return assign(pairs, time_key=date_expr, month_key="int(time_key div 100)")


def _seq_in_run_expr(run: str, column_prefix: str) -> str:
    """Return SQL for a call's stored ``seq`` if it belongs to ``run``, otherwise null."""
    return only_if(f"{column_prefix}_run = {literal(run)}", f"{column_prefix}_seq")
