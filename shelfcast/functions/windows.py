"""SQL window clause builders."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from shelfcast.functions.values import comma_separated


@dataclass(frozen=True)
class OrderedWindow:
    """Builder for ``over (...)`` clauses partitioned by ``key`` and ordered by ``order``.

    Within a projection, clauses from the same instance share one sort and are evaluated in one pass.
    """

    key: Sequence[str]
    order: Sequence[str]

    def frame(self, frame: str) -> str:
        return f"over (partition by {comma_separated(self.key)} order by {comma_separated(self.order)} {frame})"

    def last(self, n_rows: int) -> str:
        """Return a trailing window of ``n_rows`` rows, including the current row."""
        return self.frame(f"rows between {n_rows - 1} preceding and current row")

    @property
    def over(self) -> str:
        """The clause without a frame, as required by ``lag``, ``lead`` and ``row_number``."""
        return self.frame("")

    @property
    def before(self) -> str:
        return self.frame("rows between unbounded preceding and 1 preceding")

    @property
    def so_far(self) -> str:
        return self.frame("rows between unbounded preceding and current row")

    @property
    def after(self) -> str:
        return self.frame("rows between 1 following and unbounded following")

    @property
    def whole(self) -> str:
        return self.frame("rows between unbounded preceding and unbounded following")
