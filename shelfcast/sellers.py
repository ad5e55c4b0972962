"""Seller definitions and the rivals each seller is compared with."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Maps each seller to its rivals, keyed by the label used in column names.
Rivalries = Mapping[str, Mapping[str, str]]
# Maps each seller to one or more rivals.
RivalLists = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Sellers:
    """The retail chain and the two competitors whose prices it forecasts."""

    chain: str = "chain"
    competitors: tuple[str, str] = ("competitorA", "competitorB")

    def __post_init__(self) -> None:
        if len(self.competitors) != 2 or len(set(self.everyone)) != 3:
            raise ValueError(
                f"expected a chain and two other sellers, got {self.everyone}"
            )

    @property
    def everyone(self) -> tuple[str, ...]:
        return (self.chain, *self.competitors)

    @property
    def competitor_rivalries(self) -> Rivalries:
        """Map each competitor to its peer (the other competitor) and the chain."""
        first, second = self.competitors
        return {
            first: {"peer": second, "chain": self.chain},
            second: {"peer": first, "chain": self.chain},
        }

    @property
    def chain_rivalries(self) -> Rivalries:
        """Map the chain to both competitors, labelled by their lower-case names."""
        return {self.chain: {name.lower(): name for name in self.competitors}}


SELLERS = Sellers()
COMPETITORS = SELLERS.competitors
RIVAL_LISTS: RivalLists = {
    "competitorA": ("chain", "competitorB", "competitorC"),
    "competitorB": ("chain",),
}
