"""Jobs that clean and audit the raw tables.

Price jobs drop rows with a null seller, sku or day and treat NaN as a missing price. Strings are
always matched exactly: case, whitespace and leading zeros are significant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.calendar import holiday_count
from shelfcast.functions.promotions import campaign_type
from shelfcast.functions.values import all_not_null, is_finite
from shelfcast.operators.campaigns import (
    CAMPAIGN_KEY,
    CAMPAIGN_LENGTH,
    SELLER_DAY,
    build_campaign_calendar,
    build_campaign_spans,
)
from shelfcast.operators.categories import CATEGORY
from shelfcast.operators.daily import (
    DAILY_KEY,
    SERIES_WINDOW,
    aggregate_daily,
    get_last_observed_day,
    clean_observations,
)
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.operators.ordering import with_global_row_number, with_series_position
from shelfcast.operators.requests import REQUEST_DAY
from shelfcast.operators.rivals import LAGS
from shelfcast.operators.skew import transform_per_sku
from shelfcast.operators.volatility import compute_rolling_stddevs
from shelfcast.sources.publishing import publish
from shelfcast.sources.scratch import resolve_output_folder
from shelfcast.sources.tables import read_table


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations to one row per seller, sku and day."""
    return aggregate_daily(_read_observations(spark, data_dir))


def duplicate_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate observations and daily keys with conflicting prices for each seller."""
    agg_exprs = {"copies": "count(*)", "conflicts": "min(pvp_was) < max(pvp_was)"}
    observations_df = _read_observations(spark, data_dir)
    daily_df = transform_per_sku(
        observations_df, lambda df: aggregate(df, DAILY_KEY, **agg_exprs)
    )
    return aggregate(
        daily_df,
        ["competitor"],
        n_rows="sum(copies)",
        n_keys="count(*)",
        n_duplicates="sum(copies - 1)",
        n_conflicting_keys="count_if(conflicts)",
        max_rows_per_key="max(copies)",
    )


def ordered_price_series(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Add row numbers within each series (1-based) and in source file order (0-based).

    Writes to ``ordered_prices``. Reading the output files in name order preserves the source order.
    """
    observations_df = project(
        _read_observations(spark, data_dir), "src_ord", *DAILY_KEY, "pvp_was"
    )
    numbered_df = with_global_row_number(
        with_series_position(observations_df), ["src_ord"], "file_position"
    )
    return publish(
        numbered_df, f"{resolve_output_folder(spark, output)}/ordered_prices"
    )


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling price standard deviation over the last 7, 14 and 30 observations."""
    return compute_rolling_stddevs(_read_observations(spark, data_dir))


def price_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's first price with its lags of 1 and 7 observed days."""
    lag_exprs = {
        f"lag{lag}_price": f"lag(first_row_price, {lag}) {SERIES_WINDOW.over}"
        for lag in LAGS
    }
    return transform_per_sku(
        _read_observations(spark, data_dir),
        lambda df: project(
            aggregate_daily(df), *DAILY_KEY, pvp_was="first_row_price", **lag_exprs
        ),
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every price series for gaps, unpriced days and staleness.

    Windows and lags count observations rather than calendar days, so in a sparse series a lag
    of 7 can span months.
    """
    prices_df = read_table(spark, data_dir, "product_prices")
    daily_df = aggregate(
        clean_observations(prices_df),
        DAILY_KEY,
        is_priced=f"bool_or({is_finite('pvp_was')})",
    )
    gap_days = (
        f"coalesce(datediff(time_key, lag(time_key) {SERIES_WINDOW.over}) - 1, 0)"
    )
    return aggregate(
        assign(daily_df, skipped=gap_days),
        ["competitor", "sku"],
        first_day="min(time_key)",
        last_day="max(time_key)",
        n_days="count(*)",
        n_priced_days="count_if(is_priced)",
        n_missing_days="sum(skipped)",
        longest_gap="max(skipped)",
        days_stale=f"datediff({get_last_observed_day(prices_df)}, max(time_key))",
    )


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sku's first and latest category, with its row and distinct category counts."""
    sku_categories_df = aggregate(
        read_table(spark, data_dir, "product_structures").filter("sku is not null"),
        ["sku", CATEGORY],
        first_ord="min(src_ord)",
        last_ord="max(src_ord)",
        copies="count(*)",
    )
    return aggregate(
        sku_categories_df,
        ["sku"],
        structure_level_2=f"min_by({CATEGORY}, first_ord)",
        latest_category=f"max_by({CATEGORY}, last_ord)",
        n_rows="sum(copies)",
        n_categories=f"count({CATEGORY})",
    )


def campaign_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand campaigns to daily rows, resolving overlaps by latest start, then end, then code."""
    return project(
        build_campaign_calendar(
            build_campaign_spans(read_table(spark, data_dir, "chain_campaigns"))
        ),
        *SELLER_DAY,
        "chain_campaign",
        campaign_type=campaign_type("chain_campaign"),
        n_campaigns="n_campaigns",
    )


def campaign_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns that are incomplete, reversed, duplicated or overridden by overlapping ones.

    Reports how many days each distinct campaign takes precedence and how many price rows it covers.
    """
    campaigns_df = read_table(spark, data_dir, "chain_campaigns")
    prices_df = read_table(spark, data_dir, "product_prices")
    daily_counts_df = aggregate(prices_df, SELLER_DAY, n_rows="count(*)")
    coverage_df = aggregate(
        build_campaign_calendar(build_campaign_spans(campaigns_df)).join(
            daily_counts_df, SELLER_DAY, "left"
        ),
        CAMPAIGN_KEY,
        days_won="count(*)",
        n_price_rows="sum(n_rows)",
    )
    audit_df = aggregate(campaigns_df, CAMPAIGN_KEY, n_copies="count(*)").join(
        coverage_df, CAMPAIGN_KEY, "left"
    )
    status_expr = f"""case
        when not {all_not_null(CAMPAIGN_KEY)} then 'incomplete'
        when end_date < start_date then 'reversed'
        when days_won = 0 then 'hidden'
        when days_won < {CAMPAIGN_LENGTH} then 'partly_hidden'
        else 'ok'
    end"""
    return assign(audit_df.fillna(0), status=status_expr)


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Portuguese national holidays for all years spanned by prices and requests."""
    price_dates_df = project(
        read_table(spark, data_dir, "product_prices"), day="time_key"
    )
    request_dates_df = project(
        read_table(spark, data_dir, "forecast_requests"), day=REQUEST_DAY
    )
    date_range_df = aggregate(
        price_dates_df.union(request_dates_df), [], first="min(day)", last="max(day)"
    )
    years_df = project(date_range_df, year="explode(sequence(year(first), year(last)))")
    year_dates_expr = "sequence(make_date(year, 1, 1), make_date(year, 12, 31))"
    dates_df = project(years_df, holiday_date=f"explode({year_dates_expr})")
    return assign(dates_df, n_holidays=holiday_count("holiday_date")).filter(
        "n_holidays > 0"
    )


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_observations(read_table(spark, data_dir, "product_prices"))
