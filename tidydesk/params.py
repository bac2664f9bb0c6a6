"""Run parameters shared by the jobs, with the business defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def _today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


@dataclass(frozen=True)
class RunParams:
    """Parameters of one refresh.

    exclude_sheets: sheet names dropped before merging (exact, case-sensitive).
    as_of: date given to complaints that have no log date.
    region_threshold: minimum similarity score for a region correction.
    prefer_exact: let a region text that equals a valid name keep that name.
    category_limits: turnaround limits of the two lower report categories, compared with days.
    id_salt, id_time: fix the stable customer identifiers.
    day_first: read slash dates as day/month/year instead of month/day/year.
    country_code, national_digits: the phone plan.
    """

    exclude_sheets: tuple[str, ...] = ("Unresolved",)
    as_of: dt.date = field(default_factory=_today)
    region_threshold: float = 80.0
    prefer_exact: bool = False
    category_limits: tuple[int, int] = (24, 72)
    id_salt: str = "tidydesk"
    id_time: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    day_first: bool = False
    country_code: str = "233"
    national_digits: int = 9
    staging_table: str = "customer_support"
    namespace: str = "customer_model"

    @property
    def id_time_ms(self) -> int:
        return int(self.id_time.timestamp() * 1000)
