"""Jobs that process forecast service calls and maintain the ledger.

``calls`` is a Parquet call log, ``history`` a folder with the three history tables and ``models``
a model location; each defaults to the data folder. See ``desk.Desk`` for the ledger jobs' outputs
and ``operators.ledger`` for the merge rules. All ledger updates are idempotent.
Each batch of calls is a separate run, unless several are given the same ``run`` name because they
share one ``seq`` numbering.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.values import only_if
from shelfcast.functions.windows import OrderedWindow
from shelfcast.operators.calls import (
    ACTUALS_ENDPOINT,
    ENDPOINTS,
    FORECAST_ENDPOINT,
    parse_calls,
    validate_reports,
    validate_requests,
    with_json_response,
)
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.ledger import (
    CALL_LINEAGE_TYPES,
    build_responses,
    backfill_actuals,
    latest_price_forecaster,
    apply_calls,
    with_call_lineage,
)
from shelfcast.operators.requests import filter_valid_requests
from shelfcast.plans.inputs import load_forecaster
from shelfcast.plans.service.desk import Desk, open_ledger
from shelfcast.schemas import ACTUALS, FORECASTS, LEDGER_COLUMNS, LEDGER_KEY
from shelfcast.sources.publishing import publish
from shelfcast.sources.scratch import ScratchFolder, resolve_output_folder
from shelfcast.sources.tables import read_table, read_table_at


def parse_forecast_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    calls: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse forecast calls into ``valid_requests`` and ``rejected_requests`` (with payloads)."""
    parsed_df = parse_calls(_read_call_log(spark, data_dir, calls), FORECAST_ENDPOINT)
    return _write_valid_and_rejected(
        parsed_df,
        ["seq", *LEDGER_KEY],
        resolve_output_folder(spark, output),
        "requests",
    )


def parse_actual_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    calls: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse actual-price calls into ``valid_reports`` and ``rejected_reports`` (with payloads)."""
    parsed_df = parse_calls(_read_call_log(spark, data_dir, calls), ACTUALS_ENDPOINT)
    columns = ["seq", *LEDGER_KEY, *ACTUALS]
    return _write_valid_and_rejected(
        parsed_df, columns, resolve_output_folder(spark, output), "reports"
    )


def rejected_calls_daily(
    spark: SparkSession, data_dir: str, *, calls: str | None = None
) -> DataFrame:
    """Compute the call count and share of each validation outcome per sent date and endpoint."""
    parsed_df = parse_calls(
        _read_call_log(spark, data_dir, calls).filter("sent_at is not null"), *ENDPOINTS
    )
    daily_window = OrderedWindow(["sent_date", "endpoint"], ["outcome"])
    return aggregate(
        assign(parsed_df, sent_date="date(sent_at)", outcome="coalesce(error, 'ok')"),
        [*daily_window.key, "outcome"],
        n_calls="count(*)",
        first_seq="min(seq)",
        call_share=f"count(*) / sum(count(*)) {daily_window.whole}",
    )


def forecast_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    calls: str | None = None,
    history: str | None = None,
    models: str | None = None,
    run: str | None = None,
    ledger: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score raw forecast calls with the stored models, and store each key's first forecast.

    Calls for keys already in the ledger still get fresh forecasts; the stored row is not updated.
    """
    processor = Desk(spark, data_dir, ledger, output)
    parsed_df = parse_calls(_read_call_log(spark, data_dir, calls), FORECAST_ENDPOINT)
    processor.handle(
        parsed_df, load_forecaster(spark, history or data_dir, models or data_dir), run
    )
    return project(
        processor.answers.read(), "seq", *LEDGER_KEY, *FORECASTS, "inserted", "error"
    )


def actuals_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    calls: str | None = None,
    run: str | None = None,
    ledger: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Apply raw actual-price calls to the ledger and return responses with the stored forecasts."""
    processor = Desk(spark, data_dir, ledger, output)
    processor.handle(
        parse_calls(_read_call_log(spark, data_dir, calls), ACTUALS_ENDPOINT), run=run
    )
    return project(
        processor.answers.read(), "seq", *LEDGER_COLUMNS, "is_final", "error"
    )


def replay_service_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    calls: str | None = None,
    history: str | None = None,
    models: str | None = None,
    run: str | None = None,
    ledger: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the ledger from the full call log, as if applied sequentially in arrival order."""
    processor = Desk(spark, data_dir, ledger, output)
    parsed_df = parse_calls(_read_call_log(spark, data_dir, calls))
    processor.handle(
        parsed_df, load_forecaster(spark, history or data_dir, models or data_dir), run
    )
    return processor.ledger_rows("forecast_seq", "actual_seq")


def apply_ledger_run(
    spark: SparkSession,
    data_dir: str,
    ledger: str,
    run: str,
    *,
    requests: str | None = None,
    reports: str | None = None,
    calls: str | None = None,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Apply a named run to a stored ledger, and return the ledger with run and call lineage.

    A run combines any of a requests table, a reports table and a call log that share one ``seq``
    numbering. Requests are applied before reports with the same ``seq``.
    """
    sources = [
        (requests, "forecast_requests", validate_requests),
        (reports, "actual_prices", validate_reports),
        (calls, "service_calls", parse_calls),
    ]
    validated_dfs = [
        validate(read_table_at(spark, path, data_dir, table))
        for path, table, validate in sources
        if path
    ]
    if not validated_dfs:
        raise ValueError("a run needs requests, reports or calls")
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), validated_dfs
    )
    forecaster = None
    if requests or calls:
        forecaster = load_forecaster(spark, data_dir, models or data_dir)
    processor = Desk(spark, data_dir, ledger, output)
    processor.handle(combined_df, forecaster, run)
    return processor.ledger_rows(*CALL_LINEAGE_TYPES)


def ledger_across_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Apply two runs to one ledger: ``bulk`` (both bulk tables), then ``calls`` (the call log).

    Each run writes its output to a subfolder named after the run.
    """
    output = resolve_output_folder(spark, output)
    ledger_path = f"{output}/ledger"
    runs = {
        "bulk": {"requests": "forecast_requests", "reports": "actual_prices"},
        "calls": {"calls": "service_calls"},
    }
    for run, tables in runs.items():
        input_paths = {
            source: f"{data_dir}/{table}.parquet" for source, table in tables.items()
        }
        ledger_df = apply_ledger_run(
            spark,
            data_dir,
            ledger_path,
            run,
            **input_paths,
            models=models,
            output=f"{output}/{run}",
        )
    return ledger_df


def service_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    calls: str | None = None,
    history: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Build the JSON response to every logged call, including errors, without persisting results.

    This is a dry run of ``replay_service_calls``, e.g. to preview responses from other models.
    """
    parsed_df = ScratchFolder(spark).stage(
        parse_calls(_read_call_log(spark, data_dir, calls))
    )
    ledger_df = with_call_lineage(read_table(spark, data_dir, "forecast_prices"))
    forecaster = load_forecaster(spark, history or data_dir, models or data_dir)
    merge_result = apply_calls(ledger_df, parsed_df, "dry run", forecaster)
    responses_df = with_json_response(
        build_responses(parsed_df, "dry run", merge_result)
    )
    return project(
        responses_df, "seq", "endpoint", accepted="error is null", response="response"
    )


def ledger_insert(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Insert ledger rows for new keys in the requests table, without using a model.

    Each competitor's latest observed price is used as its forecast.
    """
    processor = Desk(spark, data_dir, ledger, output)
    requests_df = validate_requests(read_table(spark, data_dir, "forecast_requests"))
    processor.handle(
        requests_df,
        latest_price_forecaster(read_table(spark, data_dir, "product_prices")),
    )
    return processor.ledger_rows("forecast_seq")


def ledger_apply_actuals(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the ledger's actuals with the latest record per key in the reports table."""
    processor = Desk(spark, data_dir, ledger, output)
    processor.handle(validate_reports(read_table(spark, data_dir, "actual_prices")))
    return processor.ledger_rows("actual_seq")


def backfill_ledger_actuals(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Backfill missing actuals from history where both competitors' prices were observed."""
    ledger_table = open_ledger(
        spark, data_dir, ledger or f"{resolve_output_folder(spark, output)}/ledger"
    )
    backfilled_df = ledger_table.add(
        backfill_actuals(
            ledger_table.read(), read_table(spark, data_dir, "product_prices")
        )
    )
    ledger_df = ledger_table.read().join(
        project(backfilled_df, *LEDGER_KEY, filled="true"), LEDGER_KEY, "left"
    )
    return project(ledger_df, *LEDGER_COLUMNS, backfilled="filled is not null")


def match_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each report's forecast as stored, already requested, requested later or missing."""
    stored_df = project(
        read_table(spark, data_dir, "forecast_prices"), *LEDGER_KEY, seq="null"
    )
    requests_df = filter_valid_requests(
        read_table(spark, data_dir, "forecast_requests")
    )
    forecast_keys_df = aggregate(
        requests_df.unionByName(stored_df),
        LEDGER_KEY,
        is_stored="bool_or(seq is null)",
        first_request="min(seq)",
    )
    reports_df = validate_reports(read_table(spark, data_dir, "actual_prices"))
    outcome_expr = """case
        when error is not null then 'invalid'
        when is_stored then 'stored'
        when first_request <= seq then 'requested'
        when first_request > seq then 'too_early'
        else 'never_forecast'
    end"""
    return project(
        lookup_join(reports_df, forecast_keys_df, LEDGER_KEY, salt_by="seq"),
        "seq",
        *LEDGER_KEY,
        outcome=outcome_expr,
        forecast_seq=only_if("error is null and not is_stored", "first_request"),
    )


def _read_call_log(spark: SparkSession, data_dir: str, calls: str | None) -> DataFrame:
    return read_table_at(spark, calls, data_dir, "service_calls")


def _write_valid_and_rejected(
    parsed_df: DataFrame, columns: list[str], output: str, table_suffix: str
) -> DataFrame:
    """Write valid and rejected calls to separate tables, and return all calls without payloads."""
    spark = parsed_df.sparkSession
    parsed_df = ScratchFolder(spark).stage(
        project(parsed_df, *columns, "error", "payload")
    )
    valid_df = parsed_df.filter("error is null")
    rejected_df = parsed_df.filter("error is not null")
    publish(project(valid_df, *columns), f"{output}/valid_{table_suffix}")
    publish(
        project(rejected_df, "seq", "error", "payload"),
        f"{output}/rejected_{table_suffix}",
    )
    return parsed_df.drop("payload")
