"""Build the 30 model features with logic shared between training and inference."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfcast.functions.calendar import calendar_columns
from shelfcast.functions.dates import date_key, date_from_key
from shelfcast.functions.values import (
    first_non_null,
    is_finite,
    comma_separated,
    only_if,
    struct,
    nan_to_null,
)
from shelfcast.operators.campaigns import with_campaign
from shelfcast.operators.categories import CATEGORY, with_category
from shelfcast.operators.daily import DAILY_KEY, clean_observations
from shelfcast.operators.digests import ROLLING_STD_WINDOWS
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.operators.joins import filter_by_skus
from shelfcast.operators.rivals import TIMELINE_WINDOW, RivalFeatureBuilder
from shelfcast.operators.skew import (
    repartition_by_sku,
    get_shuffle_partitions,
    estimate_partition_count,
)
from shelfcast.operators.volatility import NEXT_DEVIATIONS, compute_day_boundary_stddevs
from shelfcast.sellers import SELLERS, Sellers
from shelfcast.sources.scratch import ScratchFolder

_MARKET = RivalFeatureBuilder(SELLERS.competitor_rivalries)
_CALENDAR = calendar_columns("time_key")
_CAMPAIGN = ["campaign_active", "campaign_type"]
_FIRST_ROW_FEATURES = ["leaflet", *ROLLING_STD_WINDOWS]

LABEL = "pvp_was"
FEATURES = [
    *_CALENDAR,
    "leaflet",
    *_CAMPAIGN,
    CATEGORY,
    *ROLLING_STD_WINDOWS,
    *_MARKET.price_columns,
    *_MARKET.lag_columns,
    *_MARKET.standing_columns,
]
# Features derived from the price being predicted (target leakage).
LEAKING_FEATURES = [
    *ROLLING_STD_WINDOWS,
    *(name for name in FEATURES if name.startswith("delta_")),
    *_MARKET.standing_columns,
]
# Features that keep their meaning on future dates, when prices are not yet known.
FUTURE_DAY_FEATURES = [
    *_CALENDAR,
    *_CAMPAIGN,
    CATEGORY,
    *(name for name in _MARKET.price_columns if name not in LEAKING_FEATURES),
]


@dataclass(frozen=True)
class History:
    """Input tables and settings for feature engineering.

    ``extras`` are additional columns of ``prices`` to use as features. ``stored_days`` and
    ``stored_states`` are precomputed results of ``days()`` and ``build_daily_states`` to reuse.
    ``tasks`` is the number of SKU partitions. By default it scales with the number of price rows,
    rounded up to a multiple of the session's shuffle partition count.
    """

    prices: DataFrame
    campaigns: DataFrame
    structures: DataFrame
    sellers: Sellers = SELLERS
    extras: tuple[str, ...] = ()
    stored_days: DataFrame | None = None
    stored_states: DataFrame | None = None
    tasks: int | None = None

    def __post_init__(self) -> None:
        if len({name.lower() for name in self.features}) < len(self.features):
            raise ValueError(
                f"extra columns must be named unlike any feature, got {self.extras}"
            )
        if self.tasks is None:
            step = get_shuffle_partitions(self.prices)
            object.__setattr__(
                self,
                "tasks",
                step * math.ceil(estimate_partition_count(self.prices) / step),
            )

    @property
    def features(self) -> list[str]:
        return [*FEATURES, *self.extras]

    @property
    def market(self) -> RivalFeatureBuilder:
        return RivalFeatureBuilder(self.sellers.competitor_rivalries)

    def until(self, cutoff: str) -> History:
        """Return a copy without any seller's prices after the SQL date ``cutoff``.

        Campaigns are not filtered because they are known in advance.
        """
        return self._of(self.prices.filter(f"time_key <= {cutoff}"), self.tasks)

    def extended_by(self, prices: DataFrame) -> History:
        """Return a copy with ``prices`` appended."""
        return self._of(self.prices.unionByName(prices))

    def narrowed_to(self, skus_df: DataFrame) -> History:
        """Return a copy that is complete for the SKUs in ``skus_df`` but may omit others."""
        if self.stored_days is not None:
            return replace(self, stored_days=filter_by_skus(self.stored_days, skus_df))
        return replace(
            self, prices=filter_by_skus(self.prices, skus_df, salt_by="src_ord")
        )

    def staged(self) -> History:
        """Return a copy with ``days()`` materialized, for jobs that derive several tables from it."""
        return replace(
            self, stored_days=ScratchFolder(self.prices.sparkSession).stage(self.days())
        )

    def days(self) -> DataFrame:
        """Return daily market rows with the competitors' standard deviations.

        This is the step that scans the raw prices, unless ``stored_days`` is set.
        """
        if self.stored_days is not None:
            return self.stored_days
        cleaned_df = clean_observations(self.prices, self.sellers.everyone)
        stddev_df = compute_day_boundary_stddevs(
            cleaned_df, self.sellers.competitors, self.tasks
        )
        closing_cols = [*NEXT_DEVIATIONS.values(), "series_std"]
        return self.market.days(
            stddev_df, opening=_FIRST_ROW_FEATURES, closing=closing_cols
        )

    def _of(self, prices: DataFrame, tasks: int | None = None) -> History:
        return replace(
            self, prices=prices, stored_days=None, stored_states=None, tasks=tasks
        )


def build_training_features(history: History) -> DataFrame:
    """Build the label and features for each competitor, SKU and day that has a price.

    Days without a price still count toward windows and supply rival prices; they are dropped last.
    """
    market = history.market
    daily_df = repartition_by_sku(history.days(), history.tasks)
    df = market.per_seller(market.with_past(daily_df), _FIRST_ROW_FEATURES)
    return _enrich_features(
        df.filter(f"{LABEL} is not null"), history, dated=history.prices
    )


def build_inference_features(
    history: History, keys: DataFrame, with_deviations: bool = True
) -> DataFrame:
    """Build both competitors' features for distinct ``keys`` (SKU, valid yyyyMMdd ``time_key``).

    An observed day uses its historical row. Any other day is treated as the only row added to
    the series, with no price, so keys never affect each other. Pass ``with_deviations=False`` to
    omit the rolling standard deviations if they are available elsewhere.
    """
    market = history.market
    asked = project(keys, "sku", time_key=date_from_key("time_key"))
    lookup_history = (
        _lookup_history_from_timeline
        if history.stored_states is None
        else _lookup_history_from_states
    )

    # Use the same-day stddev, falling back to the forward-filled one, then the series-level one.
    stddev_exprs = {}
    for seller in history.sellers.competitors:
        for name, next_name in NEXT_DEVIATIONS.items():
            candidates = [
                market.column(seller, column)
                for column in (name, next_name, "series_std")
            ]
            stddev_exprs[candidates[0]] = (
                f"coalesce({comma_separated(candidates)})" if with_deviations else "0d"
            )

    df = market.per_seller(
        assign(lookup_history(history, asked), **stddev_exprs), _FIRST_ROW_FEATURES
    )
    df = assign(
        _enrich_features(df, history, dated=asked).drop(LABEL),
        time_key=date_key("time_key"),
    )
    return df if with_deviations else df.drop(*ROLLING_STD_WINDOWS)


def build_daily_states(history: History) -> DataFrame:
    """Precompute window features so a point-in-time lookup reads one row, not a SKU's history.

    A state is valid from ``since`` (inclusive) to ``until`` (exclusive), which is null for a SKU's
    latest state. ``of_the_day`` applies only on ``since``, ``carried`` from that day on, and
    ``of_the_series`` also to days before the state flagged ``is_first``.
    """
    daily_df, (ffill_exprs, series_exprs) = history.days(), _carry_forward_stddevs(
        history
    )
    df = history.market.with_past(
        repartition_by_sku(daily_df, history.tasks), **ffill_exprs, **series_exprs
    )
    history_cols = [name for name in df.columns if name not in daily_df.columns]
    return project(
        df,
        "sku",
        since="time_key",
        until=f"lead(time_key) {TIMELINE_WINDOW.over}",
        is_first=f"row_number() {TIMELINE_WINDOW.over} = 1",
        of_the_day=f"struct({comma_separated(_same_day_columns(daily_df, history))})",
        carried=f"struct({comma_separated([*history_cols, *ffill_exprs])})",
        of_the_series=f"struct({comma_separated(series_exprs)})",
    )


def drop_infinite_rows(df: DataFrame) -> DataFrame:
    """Keep only rows whose double columns are all finite, as required for training."""
    return df.filter(
        is_finite(*(name for name, dtype in df.dtypes if dtype == "double"))
    )


def _carry_forward_stddevs(history: History) -> tuple[dict[str, str], dict[str, str]]:
    """Return window expressions for the forward-filled and series-level standard deviations."""
    market = history.market
    ffill_exprs = {}
    series_exprs = {}
    for seller in history.sellers.competitors:
        series_std = market.column(seller, "series_std")
        series_exprs[series_std] = f"max({series_std}) {TIMELINE_WINDOW.whole}"
        for next_std in (
            market.column(seller, name) for name in NEXT_DEVIATIONS.values()
        ):
            ffill_exprs[next_std] = f"last({next_std}, true) {TIMELINE_WINDOW.so_far}"
    return ffill_exprs, series_exprs


def _same_day_columns(daily_df: DataFrame, history: History) -> list[str]:
    excluded_cols = set().union(
        TIMELINE_WINDOW.key, TIMELINE_WINDOW.order, *_carry_forward_stddevs(history)
    )
    return [name for name in daily_df.columns if name not in excluded_cols]


def _lookup_history_from_timeline(history: History, asked: DataFrame) -> DataFrame:
    """Union the requested keys into the daily timeline and fill them using window functions."""
    daily_df, (ffill_exprs, series_exprs) = history.days(), _carry_forward_stddevs(
        history
    )
    asked = repartition_by_sku(assign(asked, is_observed="false"), history.tasks)
    timeline_df = repartition_by_sku(daily_df, history.tasks).unionByName(
        asked, allowMissingColumns=True
    )

    # An observed row for the same date sorts directly after the requested key. Its stddevs use a
    # separate lead() so that Spark can prune their expensive windows when a job does not read them.
    struct_fields = {"next_row": ["time_key"], "next_deviations": []}
    same_day_exprs = {}
    for name in _same_day_columns(daily_df, history):
        struct_col = (
            "next_deviations"
            if name.endswith(tuple(ROLLING_STD_WINDOWS))
            else "next_row"
        )
        struct_fields[struct_col].append(name)
        same_day_exprs[name] = only_if(
            "next_row.time_key = time_key", f"{struct_col}.{name}"
        )
    lead_exprs = {
        struct_col: f"lead(struct({comma_separated(fields)})) {TIMELINE_WINDOW.over}"
        for struct_col, fields in struct_fields.items()
    }
    df = history.market.with_past(
        timeline_df, **lead_exprs, **ffill_exprs, **series_exprs
    )
    return assign(df.filter("not is_observed"), **same_day_exprs)


def _lookup_history_from_states(history: History, asked: DataFrame) -> DataFrame:
    states_df = history.stored_states.withColumnRenamed("sku", "state_sku")
    join_condition = "sku = state_sku and (since <= time_key or is_first) and nvl(time_key < until, true)"
    validity_conditions = {
        "of_the_day": "since = time_key",
        "carried": "since <= time_key",
        "of_the_series": "true",
    }
    value_exprs = {
        name: only_if(condition, f"{struct_col}.{name}")
        for struct_col, condition in validity_conditions.items()
        for name in states_df.schema[struct_col].dataType.names
    }
    return project(
        asked.join(states_df, expr(join_condition), "left"),
        "sku",
        "time_key",
        **value_exprs,
    )


def _enrich_features(df: DataFrame, history: History, dated: DataFrame) -> DataFrame:
    """Add category, extra, campaign and calendar features, and fill null features with 0.

    Each extra feature is the first non-null value in the competitor's own rows for that day.
    """
    df = with_category(df, history.structures)
    if history.extras:
        agg_exprs = {
            name: first_non_null(nan_to_null(name), "src_ord")
            for name in history.extras
        }
        competitor_df = clean_observations(history.prices, history.sellers.competitors)
        df = df.join(
            aggregate(competitor_df, DAILY_KEY, extras=struct(**agg_exprs)),
            DAILY_KEY,
            "left",
        )
    source_exprs = _CALENDAR | {name: f"extras.{name}" for name in history.extras}
    feature_exprs = {
        name: f"coalesce({source_exprs.get(name, name)}, 0)"
        for name in history.features
    }
    return project(
        with_campaign(df, history.campaigns, dated=dated),
        *DAILY_KEY,
        LABEL,
        **feature_exprs,
    )
