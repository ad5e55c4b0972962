"""Seller pricing reports.

Most use *shelf prices*: the first finite, positive price per seller, sku and day. Prices are not
forward-filled, and products without a category are reported under category 0.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.comparisons import standing_columns
from shelfcast.functions.dates import month_key
from shelfcast.functions.promotions import is_offer
from shelfcast.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    quantile_columns,
)
from shelfcast.functions.values import (
    all_not_null,
    is_finite,
    literal,
    inline_structs,
    only_if,
    struct,
)
from shelfcast.functions.windows import OrderedWindow
from shelfcast.models.promotions import fit_promotion_effects
from shelfcast.operators.campaigns import (
    CAMPAIGN_KEY,
    SELLER_DAY,
    explode_span_days,
    prepare_spans_for_join,
    filter_valid_campaigns,
    with_campaign,
)
from shelfcast.operators.categories import (
    CATEGORY,
    CATEGORY_OR_ZERO,
    categorise_observations,
    with_category,
)
from shelfcast.operators.daily import (
    SERIES_WINDOW,
    clean_observations,
    shelf_prices,
    pivot_shelf_prices,
)
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.ordering import get_top_skus
from shelfcast.schemas import SERIES_KEY
from shelfcast.sellers import COMPETITORS, SELLERS
from shelfcast.sources.tables import read_table

_SELLER_PRICE_COLUMNS = {
    seller: f"price_{index}" for index, seller in enumerate(SELLERS.everyone)
}
_SELLER_CATEGORY_MONTH = ["competitor", CATEGORY, "month_key"]
_PREVIOUS_PRICE = f"lag(pvp_was) {SERIES_WINDOW.over}"


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each competitor's price index (chain = 100) per category and month.

    The index is the geometric mean of same-day price ratios, so ratios of 0.5 and 2 cancel out.
    """
    chain_col = _SELLER_PRICE_COLUMNS[SELLERS.chain]
    price_structs = (
        struct(competitor=literal(name), price=_SELLER_PRICE_COLUMNS[name])
        for name in COMPETITORS
    )
    pairs_df = project(
        _build_daily_market_prices(spark, data_dir), "*", inline_structs(price_structs)
    )
    return aggregate(
        pairs_df.filter(all_not_null(["price", chain_col])),
        _SELLER_CATEGORY_MONTH,
        n_pairs="count(*)",
        price_index=f"100 * exp(avg(ln(price) - ln({chain_col})))",
        n_cheaper=f"count_if(price < {chain_col})",
        n_dearer=f"count_if(price > {chain_col})",
    )


def cheapest_seller_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each seller's price is strictly lowest or highest when all three exist."""
    rank_structs = []
    for seller, price_col in _SELLER_PRICE_COLUMNS.items():
        rival_cols = [
            column for column in _SELLER_PRICE_COLUMNS.values() if column != price_col
        ]
        rank_exprs = standing_columns(
            price_col, dict(zip(("first", "second"), rival_cols))
        )
        rank_structs.append(struct(competitor=literal(seller), **rank_exprs))
    complete_df = _build_daily_market_prices(spark, data_dir).filter(
        all_not_null(_SELLER_PRICE_COLUMNS.values())
    )
    return aggregate(
        project(complete_df, CATEGORY, "month_key", inline_structs(rank_structs)),
        _SELLER_CATEGORY_MONTH,
        n_contests="count(*)",
        cheapest_share="avg(is_cheapest)",
        dearest_share="avg(is_most_expensive)",
        mean_rank="avg(price_rank)",
    )


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse shelf prices into constant-price intervals (spells), ignoring unobserved days."""
    daily_df = assign(
        shelf_prices(_read_prices(spark, data_dir)),
        previous_price=_PREVIOUS_PRICE,
        previous_day=f"lag(time_key) {SERIES_WINDOW.over}",
        days_before=f"count(*) {SERIES_WINDOW.before}",
        final_day=f"max(time_key) {SERIES_WINDOW.whole}",
        all_days=f"count(*) {SERIES_WINDOW.whole}",
    )
    # Keep only each interval's first row and derive its end from the next interval's first row.
    return project(
        daily_df.filter("pvp_was is distinct from previous_price"),
        "competitor",
        "sku",
        first_day="time_key",
        last_day=f"coalesce(lead(previous_day) {SERIES_WINDOW.over}, final_day)",
        pvp_was="pvp_was",
        n_days=f"coalesce(lead(days_before) {SERIES_WINDOW.over}, all_days) - days_before",
        previous_price="previous_price",
        next_change=f"lead(time_key) {SERIES_WINDOW.over}",
    )


def price_follow_delay(
    spark: SparkSession, data_dir: str, *, within_days: int = 7
) -> DataFrame:
    """Measure how often and how quickly each seller follows another's price changes.

    A change is followed if the other seller reprices the same sku in the same direction in the next
    ``within_days`` days. A window function finds the earliest such change without a self-join.
    """
    daily_df = assign(
        shelf_prices(_read_prices(spark, data_dir), SELLERS.everyone),
        before=_PREVIOUS_PRICE,
    )
    changes_df = project(
        daily_df.filter("pvp_was != before"),
        "sku",
        leader="competitor",
        direction="if(pvp_was > before, 'up', 'down')",
        day="unix_date(time_key)",
    )
    lookahead_window = OrderedWindow(["sku", "direction"], ["day"]).frame(
        f"range between 1 following and {within_days} following"
    )
    delay_exprs = {
        f"delay_{index}": f"min({only_if(f'leader = {literal(seller)}', 'day')}) {lookahead_window} - day"
        for index, seller in enumerate(SELLERS.everyone)
    }
    follower_structs = (
        struct(follower=literal(seller), delay=delay_col)
        for seller, delay_col in zip(SELLERS.everyone, delay_exprs)
    )
    pairs_df = project(
        assign(changes_df, **delay_exprs),
        "leader",
        "direction",
        inline_structs(follower_structs),
    )
    return aggregate(
        pairs_df.filter("follower != leader"),
        ["leader", "follower", "direction"],
        n_moves="count(*)",
        n_followed="count(delay)",
        mean_delay="avg(delay)",
    )


def rival_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price match rate and Pearson correlation per sku and seller pair."""
    pair_structs = (
        struct(
            seller_1=literal(left),
            seller_2=literal(right),
            x=_SELLER_PRICE_COLUMNS[left],
            y=_SELLER_PRICE_COLUMNS[right],
        )
        for left, right in combinations(SELLERS.everyone, 2)
    )
    daily_df = pivot_shelf_prices(_read_prices(spark, data_dir), _SELLER_PRICE_COLUMNS)
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    stats_df = aggregate(
        project(daily_df, "sku", inline_structs(pair_structs)).filter(
            all_not_null("xy")
        ),
        ["sku", "seller_1", "seller_2"],
        n_days="count(*)",
        match_share="avg(int(x = y))",
        correlation=only_if("min(x) < max(x) and min(y) < max(y)", pearson),
    )
    return assign(stats_df, correlation="if(abs(correlation) < 1e-9, 0d, correlation)")


def campaign_price_effect(
    spark: SparkSession, data_dir: str, *, lead_days: int = 14
) -> DataFrame:
    """Compare prices during each campaign with the same skus' prices in the days before it."""
    campaigns_df = read_table(spark, data_dir, "chain_campaigns")
    prices_df = _read_prices(spark, data_dir)
    spans_df, can_broadcast = prepare_spans_for_join(campaigns_df, prices_df, lead_days)
    daily_df = shelf_prices(prices_df)
    calendar_df = explode_span_days(spans_df)
    campaign_avg, baseline_avg = (
        f"avg({only_if(f'time_key {op} start_date', 'pvp_was')})" for op in (">=", "<")
    )
    ratios_df = aggregate(
        lookup_join(
            daily_df,
            calendar_df,
            SELLER_DAY,
            "inner",
            small=can_broadcast,
            salt_by="sku",
        ),
        [*CAMPAIGN_KEY, "sku"],
        ratio=f"{campaign_avg} / {baseline_avg}",
    )
    combined_df = ratios_df.unionByName(
        filter_valid_campaigns(campaigns_df), allowMissingColumns=True
    )
    return aggregate(
        combined_df, CAMPAIGN_KEY, n_skus="count(ratio)", mean_ratio="avg(ratio)"
    )


def leaflet_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure discounts from the last regular price per seller, category and leaflet type."""
    is_promoted = is_offer("leaflet")
    regular_price = (
        f"last({only_if(f'not {is_promoted}', 'pvp_was')}, true) {SERIES_WINDOW.so_far}"
    )
    daily_df = assign(
        shelf_prices(_read_prices(spark, data_dir)), regular=regular_price
    )
    offers_df = daily_df.filter(f"{is_promoted} and regular is not null")
    return aggregate(
        with_category(offers_df, _read_structures(spark, data_dir)),
        ["competitor", CATEGORY, "leaflet"],
        n_offers="count(*)",
        n_real_cuts="count_if(pvp_was < regular)",
        mean_ratio="avg(pvp_was / regular)",
    )


def most_volatile_skus(
    spark: SparkSession, data_dir: str, *, recent_days: int = 30, top: int = 10
) -> DataFrame:
    """Return the skus with the most volatile recent shelf prices per seller and category.

    ``variation`` is the coefficient of variation: sample standard deviation divided by the mean.
    """
    recency_window = OrderedWindow(SERIES_KEY, ["time_key desc"])
    daily_df = assign(
        shelf_prices(_read_prices(spark, data_dir)),
        age=f"row_number() {recency_window.over}",
    )
    stats_df = aggregate(
        daily_df.filter(f"age <= {recent_days}"),
        SERIES_KEY,
        n_days="count(*)",
        variation="stddev_samp(pvp_was) / avg(pvp_was)",
        varies="min(pvp_was) < max(pvp_was)",
    )
    skus_df = with_category(
        stats_df.filter("varies"), _read_structures(spark, data_dir)
    )
    ranked_df = get_top_skus(
        skus_df, ["competitor", CATEGORY], "variation", "volatility_rank", top
    )
    return project(
        ranked_df,
        "competitor",
        CATEGORY,
        "volatility_rank",
        "sku",
        "n_days",
        "variation",
    )


def promotion_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate leaflet and campaign effects on log prices, controlling for sku."""
    daily_df = shelf_prices(_read_prices(spark, data_dir), SELLERS.everyone)
    campaigns_df = read_table(spark, data_dir, "chain_campaigns")
    return fit_promotion_effects(with_campaign(daily_df, campaigns_df))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of all finite price observations per seller, category and month."""
    prices_df = clean_observations(
        _read_prices(spark, data_dir).filter(is_finite("pvp_was"))
    )
    categorised_df = categorise_observations(
        prices_df, _read_structures(spark, data_dir)
    )
    return aggregate(
        assign(
            categorised_df,
            month_key=month_key("time_key"),
            **{CATEGORY: CATEGORY_OR_ZERO},
        ),
        _SELLER_CATEGORY_MONTH,
        n_prices="count(*)",
        **quantile_columns("pvp_was", (10, 50, 90)),
    )


def approx_assortment_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many skus each seller lists and promotes, per month and overall (month 0).

    The overall figures come from merging the monthly sketches, so every row is read once.
    """
    group_cols = ["competitor", "month_key"]
    monthly_df = aggregate(
        assign(
            clean_observations(_read_prices(spark, data_dir)),
            month_key=month_key("time_key"),
        ),
        group_cols,
        n_rows="count(*)",
        listed=distinct_sketch("sku"),
        promoted=distinct_sketch(only_if(is_offer("leaflet"), "sku")),
    )
    return aggregate(
        assign(monthly_df, month_key="explode(array(month_key, 0))"),
        group_cols,
        n_rows="sum(n_rows)",
        n_skus=distinct_estimate("listed"),
        n_promoted_skus=distinct_estimate("promoted"),
    )


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_prices")


def _read_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_structures")


def _build_daily_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three sellers' shelf prices per sku and day, with category and month."""
    daily_df = pivot_shelf_prices(_read_prices(spark, data_dir), _SELLER_PRICE_COLUMNS)
    categorised_df = with_category(daily_df, _read_structures(spark, data_dir))
    return assign(categorised_df, month_key=month_key("time_key"))
