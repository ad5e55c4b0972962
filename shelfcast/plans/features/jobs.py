"""Jobs that build and incrementally refresh the training table, or compute one feature group."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from shelfcast.functions.calendar import calendar_columns
from shelfcast.functions.dates import month_key
from shelfcast.functions.promotions import leaflet_code
from shelfcast.functions.values import (
    case_when,
    finite_or_null,
    literal,
    inline_structs,
    only_if,
    struct,
)
from shelfcast.functions.windows import OrderedWindow
from shelfcast.operators.campaigns import SELLER_DAY, with_campaign
from shelfcast.operators.categories import (
    CATEGORY,
    categorise_observations,
    with_category,
)
from shelfcast.operators.daily import DAILY_KEY, clean_observations
from shelfcast.operators.features import FEATURES, build_training_features
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.operators.joins import filter_by_skus
from shelfcast.operators.ordering import with_global_row_number
from shelfcast.operators.requests import build_request_features
from shelfcast.operators.rivals import RivalFeatureBuilder
from shelfcast.operators.skew import repartition_by_sku
from shelfcast.plans.ingest.delivery import (
    filter_valid_rows,
    get_next_src_ord,
    parse_and_quarantine,
)
from shelfcast.plans.inputs import read_history
from shelfcast.sellers import COMPETITORS, RIVAL_LISTS, SELLERS, RivalLists, Sellers
from shelfcast.sources.csv_files import LINE_ID, LINE_KEY
from shelfcast.sources.publishing import publish
from shelfcast.sources.scratch import ScratchFolder, resolve_output_folder
from shelfcast.sources.store import KeyedTable, Table
from shelfcast.sources.tables import enforce_schema, read_table, create_small_dataframe

logger = logging.getLogger(__name__)

_RIVAL_FEATURE_BUILDER = RivalFeatureBuilder(SELLERS.competitor_rivalries)


def training_features(
    spark: SparkSession,
    data_dir: str,
    *,
    sellers: Sellers = SELLERS,
    competitor: str | None = None,
    extra_columns: Sequence[str] = (),
    delivered: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build the training table: the price and 30 features per competitor, sku and priced day.

    Writes to ``training_features``, partitioned by competitor. If ``competitor`` is given, only
    that partition is overwritten. The number of duplicate observations removed is collected as
    an observed metric and logged.
    """
    if competitor not in (None, *sellers.competitors):
        raise ValueError(f"{competitor!r} is not one of {sellers.competitors}")
    history = read_history(spark, data_dir, sellers, extra_columns, delivered)
    duplicate_metrics = Observation()
    duplicate_counts = (
        expr(f"sum({history.market.column(name, 'n_rows')} - 1)").alias(name)
        for name in sellers.everyone
    )
    features_df = build_training_features(
        replace(
            history,
            stored_days=history.days().observe(duplicate_metrics, *duplicate_counts),
        )
    )
    if competitor is not None:
        features_df = features_df.filter(f"competitor = {literal(competitor)}")
    path = f"{resolve_output_folder(spark, output)}/training_features"
    published_df = publish(
        features_df, path, "competitor", keep_others=competitor is not None
    )
    if not published_df.isEmpty():
        logger.warning(
            "repeated price rows collapsed, per seller: %s", duplicate_metrics.get
        )
    return published_df


def refresh_training_features(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally refresh ``current_features`` from delivered price files.

    A late-arriving row can affect any row of its own sku but no other sku, so only skus with new
    lines are recomputed and upserted. Those lines are then appended to ``absorbed_prices`` and
    numbered after all existing rows, so no line is ingested twice and a run that fails between
    the two writes is safe to retry. Returns the full table, with ``is_new`` flagging inserted rows.
    """
    output = resolve_output_folder(spark, output)
    history = read_history(spark, data_dir)
    features_table = KeyedTable(spark, f"{output}/current_features", DAILY_KEY)
    ingested_table = Table(spark, f"{output}/absorbed_prices")
    if ingested_table.exists():
        history = history.extended_by(
            enforce_schema(ingested_table.read(), "product_prices")
        )
    if not features_table.exists():
        features_table.replace(build_training_features(history))
    existing_df = features_table.read()
    scratch = ScratchFolder(spark)

    new_lines_df = ingested_table.lacking(
        filter_valid_rows(
            parse_and_quarantine(spark, data_dir, "prices", files, output)
        ),
        LINE_ID,
    )
    next_ord = get_next_src_ord(history.prices)
    incoming_df = scratch.stage(
        with_global_row_number(new_lines_df, LINE_KEY, "src_ord", start=next_ord)
    )
    history = history.narrowed_to(incoming_df).extended_by(
        enforce_schema(incoming_df, "product_prices")
    )
    upserts_df = scratch.stage(
        _with_is_new(build_training_features(history), existing_df, history.tasks)
    )
    features_table.add(upserts_df.drop("is_new"))
    ingested_table.add(incoming_df)

    # Find the skus with retained rows using only key columns, to avoid shuffling replaced features.
    upsert_keys_df = upserts_df.select(*DAILY_KEY)
    retained_skus_df = existing_df.join(upsert_keys_df, DAILY_KEY, "left_anti").select(
        "sku"
    )
    retained_skus_df = scratch.stage(retained_skus_df.distinct())
    retained_df = filter_by_skus(existing_df, retained_skus_df).join(
        filter_by_skus(upsert_keys_df, retained_skus_df), DAILY_KEY, "left_anti"
    )
    return upserts_df.unionByName(assign(retained_df, is_new="false"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of month, weekday, month and national holiday flag for each price row."""
    return project(
        _read_prices(spark, data_dir),
        "src_ord",
        "time_key",
        **calendar_columns("time_key"),
    )


def encode_leaflets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each price row's leaflet text as the categorical code used by the models."""
    code_expr = leaflet_code("leaflet")
    return project(
        _read_prices(spark, data_dir),
        "src_ord",
        leaflet_text="leaflet",
        leaflet=code_expr,
    )


def campaign_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active campaign flag and campaign type for each price row's seller and day."""
    campaigns_df = read_table(spark, data_dir, "chain_campaigns")
    features_df = with_campaign(
        _read_prices(spark, data_dir), campaigns_df, salt_by="src_ord"
    )
    return project(
        features_df, "src_ord", *SELLER_DAY, "campaign_active", "campaign_type"
    )


def category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each price row's product category (null if unmatched), preserving the row count."""
    structures_df = read_table(spark, data_dir, "product_structures")
    features_df = categorise_observations(_read_prices(spark, data_dir), structures_df)
    return project(features_df, "src_ord", "sku", CATEGORY)


def rival_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competitor's daily price with both rivals' same-day or forward-filled prices."""
    features_df = _RIVAL_FEATURE_BUILDER.compare(_read_prices(spark, data_dir))
    return project(
        features_df, *DAILY_KEY, "pvp_was", *_RIVAL_FEATURE_BUILDER.price_columns
    )


def rival_lag_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each competitor's daily price with rival prices lagged by 1 and 7 observed days."""
    features_df = _RIVAL_FEATURE_BUILDER.compare(_read_prices(spark, data_dir))
    return project(
        features_df, *DAILY_KEY, "pvp_was", *_RIVAL_FEATURE_BUILDER.lag_columns
    )


def price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price rank and lowest/highest price flags per competitor, sku and day."""
    features_df = _RIVAL_FEATURE_BUILDER.compare(_read_prices(spark, data_dir))
    return project(
        features_df,
        *DAILY_KEY,
        "pvp_was",
        *_RIVAL_FEATURE_BUILDER.bound_columns,
        *_RIVAL_FEATURE_BUILDER.standing_columns,
    )


def chain_competitive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all rival features for the chain itself, with both competitors as its rivals."""
    builder = RivalFeatureBuilder(SELLERS.chain_rivalries)
    columns = [*builder.price_columns, *builder.lag_columns, *builder.standing_columns]
    return project(
        builder.compare(_read_prices(spark, data_dir)),
        "sku",
        "time_key",
        "pvp_was",
        *columns,
    )


def rival_list_features(
    spark: SparkSession, data_dir: str, *, rivals: RivalLists = RIVAL_LISTS
) -> DataFrame:
    """Build rival features for any seller-to-rivals mapping, with one row per rival and day."""
    if not rivals or not all(rivals.values()):
        raise ValueError(f"every seller needs at least one rival, got {rivals}")
    rivals_by_seller = {
        seller: {
            f"rival{index}": name for index, name in enumerate(dict.fromkeys(names))
        }
        for seller, names in rivals.items()
    }
    return RivalFeatureBuilder(rivals_by_seller).compare_by_rival(
        _read_prices(spark, data_dir)
    )


def rival_price_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the same-day, forward-filled and missing rival prices in the features by month.

    The forward fill has no age limit, so the age of the filled prices is also reported.
    """
    rival_structs = (
        struct(
            rival=case_when(
                "competitor",
                {
                    seller: literal(rivals[label])
                    for seller, rivals in _RIVAL_FEATURE_BUILDER.rivalries.items()
                },
            ),
            age=f"datediff(time_key, seen_on_{label})",
        )
        for label in _RIVAL_FEATURE_BUILDER.labels
    )
    features_df = _RIVAL_FEATURE_BUILDER.compare(_read_prices(spark, data_dir))
    return aggregate(
        project(
            features_df,
            "competitor",
            inline_structs(rival_structs),
            month_key=month_key("time_key"),
        ),
        ["competitor", "rival", "month_key"],
        n_fresh="count_if(age = 0)",
        n_carried="count_if(age > 0)",
        n_missing="count_if(age is null)",
        mean_age="avg(nullif(age, 0))",
        max_age="max(nullif(age, 0))",
    )


def derive_category_domains(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Index the distinct leaflet and category values in each competitor's training rows.

    Writes to ``category_domains``, partitioned by competitor. No window features are computed.
    """
    daily_df = aggregate(
        clean_observations(_read_prices(spark, data_dir), COMPETITORS),
        DAILY_KEY,
        leaflet=f"min_by({leaflet_code('leaflet')}, src_ord)",
        n_prices="count(pvp_was)",
    )
    structures_df = read_table(spark, data_dir, "product_structures")
    training_df = with_category(daily_df.filter("n_prices > 0"), structures_df)
    category_structs = (
        struct(feature=literal(name), category=f"bigint({name})")
        for name in ("leaflet", CATEGORY)
    )
    domains_df = aggregate(
        project(training_df, "competitor", inline_structs(category_structs)),
        ["competitor", "feature", "category"],
        category_index=f"row_number() {OrderedWindow(['competitor', 'feature'], ['category']).over} - 1",
        n_days="count(*)",
    )
    path = f"{resolve_output_folder(spark, output)}/category_domains"
    return publish(domains_df, path, "competitor")


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare statistics of each feature's finite values between training and serving rows.

    Features derived from the same-day price are 0 on unobserved days, which appears here as a
    jump in the share of zeros.
    """
    history = read_history(spark, data_dir).staged()
    serving_df = build_request_features(
        read_table(spark, data_dir, "forecast_requests"), history
    )
    report_keys = [(name, feature) for name in COMPETITORS for feature in FEATURES]
    report_df = create_small_dataframe(
        spark, report_keys, "competitor string, feature string"
    )
    for dataset_name, features_df in {
        "train": build_training_features(history),
        "serve": serving_df,
    }.items():
        report_df = report_df.join(
            _aggregate_feature_stats(features_df, dataset_name),
            ["competitor", "feature"],
            "left",
        )
    return report_df.fillna(0, ["n_train", "n_serve"])


def _aggregate_feature_stats(features_df: DataFrame, dataset_name: str) -> DataFrame:
    """Compute the count, mean and zero share of finite values per competitor and feature.

    Features are aggregated in wide format, so only the aggregates need to be unpivoted.
    """
    agg_exprs, stat_structs = {}, []
    for name in FEATURES:
        finite_value = finite_or_null(f"double({name})")
        agg_exprs |= {
            f"n_{name}": f"count({finite_value})",
            f"sum_{name}": f"sum({finite_value})",
            f"zeros_{name}": f"count({only_if(f'abs(double({name})) < 1e-9d', '1')})",
        }
        stat_exprs = {
            f"n_{dataset_name}": f"n_{name}",
            f"{dataset_name}_mean": f"try_divide(sum_{name}, n_{name})",
            f"{dataset_name}_zero_share": f"try_divide(zeros_{name}, n_{name})",
        }
        stat_structs.append(struct(feature=literal(name), **stat_exprs))
    wide_df = aggregate(features_df, ["competitor"], **agg_exprs)
    return project(wide_df, "competitor", inline_structs(stat_structs))


def _with_is_new(df: DataFrame, existing_df: DataFrame, tasks: int) -> DataFrame:
    """Add ``is_new`` for keys not in ``existing_df``, without reshuffling sku-partitioned input."""
    array_columns = {
        name: f"stored_days_{index}" for index, name in enumerate(COMPETITORS)
    }
    agg_exprs = {
        column: f"collect_list({only_if(f'competitor = {literal(name)}', 'time_key')})"
        for name, column in array_columns.items()
    }
    existing_days_df = aggregate(
        repartition_by_sku(existing_df.select(*DAILY_KEY), tasks), ["sku"], **agg_exprs
    )
    is_new = f"not coalesce(array_contains({case_when('competitor', array_columns)}, time_key), false)"
    return project(
        df.join(existing_days_df.hint("merge"), "sku", "left"),
        *df.columns,
        is_new=is_new,
    )


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_prices")
