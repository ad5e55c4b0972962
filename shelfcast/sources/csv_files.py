"""Line-based CSV ingestion and CSV export.

Spark's CSV reader gives no line numbers, assumes one column order for a whole folder and silently
repairs malformed quoting. Ingestion must handle all three strictly, so files are read as numbered
lines (``file_name``, ``line_no``, ``line_text``) and parsed against the table's declared schema.
Each record is a single line, so files of any size are read in parallel, one task per input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.text import csv_fields, decimal_number, iso_date, whole_number
from shelfcast.functions.values import literal, is_in, only_if, struct, nan_to_null
from shelfcast.functions.windows import OrderedWindow
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.operators.joins import fits_broadcast, lookup_join
from shelfcast.operators.ordering import with_position_in_group
from shelfcast.schemas import TABLE_SCHEMAS
from shelfcast.sources.publishing import publish_files
from shelfcast.sources.scratch import ScratchFolder

# Sort key for the lines within one delivery.
LINE_KEY = ["file_name", "line_no"]
# Identifies a line across deliveries: ``file_id`` is a hash of its file's full path and content.
LINE_ID = ["file_id", "line_no"]

# Field values that are parsed as null.
MISSING_MARKERS = ("", "NA", "NaN", "null")

# Parser and error code for each data type, in order of error precedence.
_TYPE_PARSERS = {
    "date": (iso_date, "bad_date"),
    "double": (decimal_number, "bad_number"),
    "bigint": (whole_number, "bad_number"),
}

_CSV_EXPORT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a folder as numbered lines."""
    lines_df = ScratchFolder(spark).stage(
        project(
            spark.read.text(str(folder)),
            file_name="url_decode(replace(_metadata.file_name, '+', '%2B'))",
            split_start="_metadata.file_block_start",
            row_id="monotonically_increasing_id()",
            line_text="value",
        )
    )
    numbered_df = with_position_in_group(
        lines_df, OrderedWindow(["file_name"], ["split_start"]), "line_no"
    )
    return project(numbered_df, *LINE_KEY, "line_text")


def parse_lines(lines_df: DataFrame, table: str, folder: str = "") -> DataFrame:
    """Parse each data line into the columns of ``table``, plus an ``error`` column.

    Line 1 is the header, with columns in any order; extra ones are ignored and missing ones null.
    Empty lines and repeated headers are skipped. A line with malformed quoting, the wrong field
    count or no header is ``bad_shape``. Invalid lines keep ``line_text`` and have null values.
    ``folder`` is the source directory and is included in the ``file_id`` hash.
    """
    schema = {
        name: dtype for name, dtype in TABLE_SCHEMAS[table].items() if name != "src_ord"
    }
    headers_df = ScratchFolder(lines_df.sparkSession).stage(
        _parse_headers(lines_df, list(schema), folder)
    )
    data_df = lines_df.filter("line_no > 1 and line_text != ''")
    df = lookup_join(
        data_df,
        headers_df,
        ["file_name"],
        small=fits_broadcast(headers_df),
        salt_by="line_no",
    )
    df = assign(
        df.filter("line_text is distinct from header"), fields=csv_fields("line_text")
    )
    raw_exprs = {name: f"get(fields, places.{name})" for name in schema}
    text_exprs = {
        name: only_if(f"not {is_in(expr, MISSING_MARKERS)}", expr)
        for name, expr in raw_exprs.items()
    }
    df = assign(df, texts=struct(**text_exprs))

    value_exprs = {name: f"texts.{name}" for name in schema}
    checks = [
        "when fields is null or width is null or size(fields) != width then 'bad_shape'"
    ]
    for dtype, (parse, error) in _TYPE_PARSERS.items():
        for name in (name for name in schema if schema[name] == dtype):
            value_exprs[name] = parse(value_exprs[name])
            checks.append(
                f"when texts.{name} is not null and {name} is null then '{error}'"
            )
    return project(
        assign(assign(df, **value_exprs), error=f"case {' '.join(checks)} end"),
        *LINE_KEY,
        **{name: only_if("error is null", name) for name in schema},
        error="error",
        line_text=only_if("error is not null", "line_text"),
        file_id="file_id",
    )


def export_csv(df: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files, each with a header.

    The previous export in ``folder`` is replaced once the write completes. Null and NaN become
    empty fields and empty strings become ``""``; strings are not trimmed, nor numbers rounded.
    """
    nan_to_null_exprs = {
        name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"
    }
    writer = assign(df, **nan_to_null_exprs).write.options(**_CSV_EXPORT_OPTIONS)
    publish_files(df.sparkSession, writer.csv, folder)


def read_export(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read ``export_csv`` output with an explicit schema. Spark reads empty strings as null."""
    return spark.read.options(
        **_CSV_EXPORT_OPTIONS, multiLine=True, mode="FAILFAST"
    ).csv(path, ddl)


def _parse_headers(lines_df: DataFrame, columns: list[str], folder: str) -> DataFrame:
    """Return each file's id, header line, header field count and the positions of ``columns``."""
    hash_inputs = (
        f"{literal(folder)}, file_name, count(*), bit_xor(xxhash64(line_no, line_text))"
    )
    files_df = aggregate(
        lines_df,
        ["file_name"],
        file_id=f"md5(concat_ws('/', {hash_inputs}))",
        header=f"get(collect_list({only_if('line_no = 1', 'line_text')}), 0)",
    )
    position_exprs = {
        name: f"int(array_position(names, {literal(name)}) - 1)" for name in columns
    }
    return project(
        assign(files_df, names=csv_fields("header")),
        *files_df.columns,
        width="array_size(names)",
        places=struct(**position_exprs),
    )
