"""Operations on forecast requests: rows of ``seq``, ``sku`` and a yyyyMMdd ``time_key``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.dates import date_from_key
from shelfcast.operators.features import History, build_inference_features
from shelfcast.operators.frames import project
from shelfcast.operators.joins import lookup_join
from shelfcast.schemas import LEDGER_KEY

REQUEST_DAY = date_from_key("time_key")


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Keep requests with a non-null sku and a valid date."""
    return requests.filter(f"sku is not null and {REQUEST_DAY} is not null")


def get_distinct_request_keys(requests: DataFrame) -> DataFrame:
    """Deduplicate the requested (sku, date) keys so that each is computed only once."""
    return project(requests, *LEDGER_KEY).distinct()


def build_request_features(requests: DataFrame, history: History) -> DataFrame:
    """Build one feature row per valid request and competitor."""
    requests = filter_valid_requests(requests)
    features = build_inference_features(
        history.narrowed_to(requests), get_distinct_request_keys(requests)
    )
    joined = lookup_join(requests, features, LEDGER_KEY, salt_by="seq")
    return project(joined, "seq", "competitor", *LEDGER_KEY, *history.features)
