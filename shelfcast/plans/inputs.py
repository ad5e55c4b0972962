"""Input helpers shared across job packages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.scoring import make_forecaster
from shelfcast.models.storage import load_models
from shelfcast.operators.calls import validate_requests
from shelfcast.operators.daily import get_last_observed_day
from shelfcast.operators.features import History
from shelfcast.operators.ledger import Forecaster
from shelfcast.plans.ingest.delivery import FEED_TABLES, union_delivered_rows
from shelfcast.schemas import LEDGER_KEY
from shelfcast.sellers import SELLERS, Sellers
from shelfcast.sources.publishing import publish
from shelfcast.sources.store import KeyedTable
from shelfcast.sources.tables import enforce_schema, read_table

# Number of days at the end of the history held out for validation and backtests.
HOLDOUT_DAYS = 28


def read_history(
    spark: SparkSession,
    data_dir: str,
    sellers: Sellers = SELLERS,
    extra_columns: Sequence[str] = (),
    delivered: str | None = None,
) -> History:
    """Read prices, campaigns and the hierarchy, validating each against its declared schema.

    ``extra_columns`` lists additional price table columns to use as features. ``delivered`` is the
    output folder of the CSV loaders, whose rows are appended after those of the base tables.
    """
    tables = {
        feed: read_table(
            spark, data_dir, table_name, extra_columns if feed == "prices" else ()
        )
        for feed, table_name in FEED_TABLES.items()
    }
    if delivered is not None:
        tables = {
            feed: union_delivered_rows(df, feed, delivered)
            for feed, df in tables.items()
        }
    return History(**tables, sellers=sellers, extras=tuple(extra_columns))


def quarantine_invalid_requests(requests_df: DataFrame, output: str) -> None:
    """Publish requests lacking a sku or valid date, with their error, to ``rejected_requests``."""
    rejected_df = validate_requests(requests_df).filter("error is not null")
    publish(
        rejected_df.select(*requests_df.columns, "error"), f"{output}/rejected_requests"
    )


def read_ledger(
    spark: SparkSession, data_dir: str, ledger_path: str | None
) -> DataFrame:
    """Read the service jobs' ledger at ``ledger_path``, defaulting to ``forecast_prices``."""
    if ledger_path is None:
        return read_table(spark, data_dir, "forecast_prices")
    return enforce_schema(
        KeyedTable(spark, ledger_path, LEDGER_KEY).read(), "forecast_prices"
    )


def load_forecaster(
    spark: SparkSession, history_dir: str, models_dir: str
) -> Forecaster:
    """Build a forecaster from the tables in ``history_dir`` and the models in ``models_dir``."""
    return make_forecaster(
        read_history(spark, history_dir), load_models(spark, models_dir)
    )


def get_cutoff_date_literal(history: History, days_back: int) -> str:
    """Return the date ``days_back`` days before the history ends, as a constant SQL expression."""
    return f"date_sub({get_last_observed_day(history.prices)}, {days_back})"
