"""Parsing, quarantine and load steps shared by jobs that ingest delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.values import literal
from shelfcast.operators.frames import assign, project, aggregate_scalar
from shelfcast.operators.ordering import with_global_row_number
from shelfcast.sources.csv_files import LINE_ID, LINE_KEY, parse_lines, read_lines
from shelfcast.sources.folders import HadoopPath
from shelfcast.sources.scratch import ScratchFolder
from shelfcast.sources.store import Table
from shelfcast.sources.tables import enforce_schema, read_table

# Maps each feed to the table whose declared schema its files must match.
FEED_TABLES = {
    "prices": "product_prices",
    "campaigns": "chain_campaigns",
    "structures": "product_structures",
}


def parse_and_quarantine(
    spark: SparkSession, data_dir: str, feed: str, files: str | None, output: str
) -> DataFrame:
    """Parse a feed once and append invalid lines and their errors to ``quarantined_<feed>``."""
    if files is None:
        lines_df = read_table(spark, data_dir, "csv_lines").filter(
            f"feed = {literal(feed)}"
        )
        source_dir = ""
    else:
        lines_df = read_lines(spark, files)
        source_dir = HadoopPath(spark, files).full_path()
    parsed_df = ScratchFolder(spark).stage(
        parse_lines(lines_df, FEED_TABLES[feed], source_dir)
    )
    invalid_df = project(
        parsed_df.filter("error is not null"),
        *LINE_KEY,
        "line_text",
        "error",
        "file_id",
    )
    quarantine_table = Table(spark, f"{output}/quarantined_{feed}")
    quarantine_table.add(quarantine_table.lacking(invalid_df, LINE_ID))
    return parsed_df


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows that parsed without an error."""
    return parsed_df.filter("error is null").drop("error", "line_text")


def load_feed(
    spark: SparkSession, data_dir: str, feed: str, files: str | None, output: str
) -> DataFrame:
    """Parse a feed and append its new valid rows, with a ``src_ord``, to ``delivered_<feed>``."""
    parsed_df = parse_and_quarantine(spark, data_dir, feed, files, output)
    table = Table(spark, f"{output}/delivered_{feed}")
    next_ord = get_next_src_ord(table.read()) if table.exists() else 0
    table.add(
        with_global_row_number(
            table.lacking(filter_valid_rows(parsed_df), LINE_ID),
            LINE_KEY,
            "src_ord",
            next_ord,
        )
    )
    return parsed_df


def union_delivered_rows(df: DataFrame, feed: str, output: str) -> DataFrame:
    """Union ``df`` with the feed's rows ingested into ``output``, ordering those rows last."""
    table = Table(df.sparkSession, f"{output}/delivered_{feed}")
    if not table.exists():
        return df
    delivered_df = enforce_schema(table.read(), FEED_TABLES[feed])
    if "src_ord" in df.columns:
        delivered_df = assign(delivered_df, src_ord=f"src_ord + {get_next_src_ord(df)}")
    return df.unionByName(delivered_df, allowMissingColumns=True)


def get_next_src_ord(df: DataFrame) -> int:
    return aggregate_scalar(df, "coalesce(max(src_ord) + 1, 0)")
