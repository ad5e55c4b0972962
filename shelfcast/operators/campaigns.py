"""Expand campaign intervals into a daily calendar so that lookups can use an equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.promotions import campaign_type
from shelfcast.functions.values import all_not_null, flag, comma_separated
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.operators.joins import fits_broadcast, lookup_join

SELLER_DAY = ["competitor", "time_key"]
# When campaigns overlap, the one that sorts highest by these columns takes precedence.
PRECEDENCE = ["start_date", "end_date", "chain_campaign"]
CAMPAIGN_KEY = ["competitor", *PRECEDENCE]
CAMPAIGN_LENGTH = "(datediff(end_date, start_date) + 1)"

_IS_VALID = f"{all_not_null(CAMPAIGN_KEY)} and start_date <= end_date"


def filter_valid_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return distinct campaigns with non-null key columns and ``start_date <= end_date``."""
    return project(campaigns.filter(_IS_VALID), *CAMPAIGN_KEY).distinct()


def build_campaign_spans(campaigns: DataFrame, lead_days: int = 0) -> DataFrame:
    """Return valid campaigns with ``first_day`` (start minus ``lead_days``) and ``last_day``."""
    first_day = f"date_sub(start_date, {lead_days})"
    return assign(
        filter_valid_campaigns(campaigns), first_day=first_day, last_day="end_date"
    )


def prepare_spans_for_join(
    campaigns: DataFrame, dated: DataFrame, lead_days: int = 0
) -> tuple[DataFrame, bool]:
    """Return spans covering the dates in ``dated`` and whether they fit a broadcast once exploded.

    A single open-ended campaign explodes into millions of rows. Clipping spans to the date range
    costs an extra scan of ``dated``, so it is only done when they are too large to broadcast.
    """
    spans = build_campaign_spans(campaigns, lead_days)
    length_expr = "datediff(last_day, first_day) + 1"
    if fits_broadcast(spans, copies=length_expr):
        return spans, True
    date_bounds = dated.selectExpr(
        "min(unix_date(time_key))", "max(unix_date(time_key))"
    ).first()
    min_date, max_date = (f"date_from_unix_date({bound or 0})" for bound in date_bounds)
    spans = assign(
        spans,
        first_day=f"greatest(first_day, {min_date})",
        last_day=f"least(last_day, {max_date})",
    )
    spans = spans.filter("first_day <= last_day")
    return spans, fits_broadcast(spans, copies=length_expr)


def explode_span_days(spans: DataFrame) -> DataFrame:
    """Explode each campaign span into one row per day, including both bounds."""
    return project(
        spans, *CAMPAIGN_KEY, time_key="explode(sequence(first_day, last_day))"
    )


def build_campaign_calendar(spans: DataFrame) -> DataFrame:
    """Return the highest-precedence campaign and the campaign count per seller and covered day."""
    daily_df = aggregate(
        explode_span_days(spans),
        SELLER_DAY,
        winner=f"max(struct({comma_separated(PRECEDENCE)}))",
        n_campaigns="count(*)",
    )
    return project(daily_df, *SELLER_DAY, "winner.*", "n_campaigns")


def with_campaign(
    df: DataFrame,
    campaigns: DataFrame,
    salt_by: str = "sku",
    dated: DataFrame | None = None,
) -> DataFrame:
    """Add ``chain_campaign``, ``campaign_active`` and ``campaign_type`` by seller and day.

    ``dated`` has the same date range as ``df`` but is cheaper to scan. If the calendar is too
    large to broadcast even within that range, skewed join keys are salted using ``salt_by``.
    """
    spans, can_broadcast = prepare_spans_for_join(
        campaigns, df if dated is None else dated
    )
    calendar_df = project(build_campaign_calendar(spans), *SELLER_DAY, "chain_campaign")
    return assign(
        lookup_join(df, calendar_df, SELLER_DAY, small=can_broadcast, salt_by=salt_by),
        campaign_active=flag("chain_campaign is not null"),
        campaign_type=campaign_type("chain_campaign"),
    )
