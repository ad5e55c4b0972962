"""Label encoding of leaflet and campaign types for model features."""

from shelfcast.functions.values import case_when

# Category codes used by the models. Unknown values and nulls are encoded as 0.
LEAFLET_CODES = {"themed": 1, "weekly": 2, "short": 3}
CAMPAIGN_CODES = {"C1": 1, "C2": 2, "A1": 3, "A2": 4, "A3": 5}


def leaflet_code(leaflet: str) -> str:
    return case_when(leaflet, LEAFLET_CODES, default=0)


def campaign_type(code: str) -> str:
    return case_when(code, CAMPAIGN_CODES, default=0)


def is_offer(leaflet: str) -> str:
    """Check whether the value exactly matches a known leaflet type. Never returns null."""
    return f"({leaflet_code(leaflet)} > 0)"
