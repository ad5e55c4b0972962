"""Jobs that load delivered CSV files.

The source is the ``files`` folder if given, otherwise the ``csv_lines`` table, which stores one
row per CSV line. ``file_name`` and ``line_no`` record each row's origin. A file is identified by
its full path and content: reloading the same file is a no-op, while a different file that reuses
a name is loaded in full. Jobs with a ``delivered`` option read the loaded tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.values import comma_separated
from shelfcast.operators.daily import (
    DAILY_KEY,
    DAILY_VALUES,
    aggregate_daily,
    compute_daily_upserts,
    clean_observations,
)
from shelfcast.operators.frames import assign, project
from shelfcast.plans.ingest.delivery import (
    filter_valid_rows,
    load_feed,
    parse_and_quarantine,
)
from shelfcast.sources.csv_files import LINE_KEY
from shelfcast.sources.scratch import ScratchFolder, resolve_output_folder
from shelfcast.sources.store import KeyedTable
from shelfcast.sources.tables import read_table


def load_price_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load price files into ``delivered_prices``; return every line's values or error."""
    return _run_load_job(spark, data_dir, "prices", files, output)


def load_campaign_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load campaign files into ``delivered_campaigns``; return every line's values or error."""
    return _run_load_job(spark, data_dir, "campaigns", files, output)


def load_structure_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load hierarchy files into ``delivered_structures``; return every line's values or error."""
    return _run_load_job(spark, data_dir, "structures", files, output)


def merge_price_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert price files into ``daily_prices``; return the table with each row's ``change``.

    The table is initialised from the history if it does not exist. Existing values take
    precedence, so late-arriving and resent rows insert days and fill nulls but never overwrite.
    Only changed rows are written, in a single commit, and the merge is idempotent.
    """
    output = resolve_output_folder(spark, output)
    table = KeyedTable(spark, f"{output}/daily_prices", DAILY_KEY)
    if not table.exists():
        daily_df = aggregate_daily(
            clean_observations(read_table(spark, data_dir, "product_prices"))
        )
        table.replace(project(daily_df, *DAILY_KEY, *DAILY_VALUES))

    valid_df = filter_valid_rows(
        parse_and_quarantine(spark, data_dir, "prices", files, output)
    )
    incoming_df = aggregate_daily(
        clean_observations(valid_df), order=f"struct({comma_separated(LINE_KEY)})"
    )
    upserts_df = ScratchFolder(spark).stage(
        compute_daily_upserts(table.read(among=valid_df), incoming_df)
    )
    table.add(upserts_df.drop("change"))
    merged_df = table.read().join(
        project(upserts_df, *DAILY_KEY, "change"), DAILY_KEY, "left"
    )
    return assign(merged_df, change="coalesce(change, 'unchanged')")


def _run_load_job(
    spark: SparkSession, data_dir: str, feed: str, files: str | None, output: str | None
) -> DataFrame:
    parsed_df = load_feed(
        spark, data_dir, feed, files, resolve_output_folder(spark, output)
    )
    return parsed_df.drop("line_text", "file_id")
