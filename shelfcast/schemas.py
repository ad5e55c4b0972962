"""Input table schemas and column groups shared across jobs."""

from shelfcast.sellers import COMPETITORS

# The sku comes first so that windows over a series can reuse existing partitioning by sku.
SERIES_KEY = ["sku", "competitor"]
DAY_KEY = [*SERIES_KEY, "time_key"]
SERIES_ORDER = ["time_key", "src_ord"]

LEDGER_KEY = ["sku", "time_key"]
FORECAST_COLUMNS = {name: f"pvp_is_{name.lower()}" for name in COMPETITORS}
ACTUAL_COLUMNS = {name: f"{column}_actual" for name, column in FORECAST_COLUMNS.items()}
FORECASTS = list(FORECAST_COLUMNS.values())
ACTUALS = list(ACTUAL_COLUMNS.values())
LEDGER_COLUMNS = [*LEDGER_KEY, *FORECASTS, *ACTUALS]

TABLE_SCHEMAS = {
    "product_prices": {
        "src_ord": "bigint",
        "sku": "string",
        "time_key": "date",
        "competitor": "string",
        "pvp_was": "double",
        "leaflet": "string",
    },
    "chain_campaigns": {
        "competitor": "string",
        "start_date": "date",
        "end_date": "date",
        "chain_campaign": "string",
    },
    "product_structures": {
        "src_ord": "bigint",
        "sku": "string",
        "structure_level_2": "bigint",
    },
    "forecast_requests": {"seq": "bigint", "sku": "string", "time_key": "int"},
    "actual_prices": {
        "seq": "bigint",
        "sku": "string",
        "time_key": "int",
        **dict.fromkeys(ACTUALS, "double"),
    },
    "forecast_prices": {
        "sku": "string",
        "time_key": "int",
        **dict.fromkeys(FORECASTS + ACTUALS, "double"),
    },
    "service_calls": {
        "seq": "bigint",
        "sent_at": "timestamp_ntz",
        "endpoint": "string",
        "payload": "string",
    },
    "csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "feed": "string",
        "line_text": "string",
    },
    "model_columns": {
        "competitor": "string",
        "col_no": "int",
        "feature": "string",
        "dtype": "string",
        "categories": "array<bigint>",
    },
    "model_nodes": {
        "competitor": "string",
        "tree_no": "int",
        "node_no": "int",
        "node_kind": "string",
        "feature": "string",
        "threshold": "double",
        "categories": "array<bigint>",
        "null_left": "boolean",
        "left_node": "int",
        "right_node": "int",
        "leaf_value": "double",
    },
}


def table_ddl(table: str) -> str:
    """Return a table's schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in TABLE_SCHEMAS[table].items())
