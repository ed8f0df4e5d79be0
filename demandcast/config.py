"""Run parameters of the seasonal demand forecast.

Every operator takes its parameters from a :class:`ForecastConfig`, so a job
is fully described by its input tables plus one frozen value.  Nothing here
reads the wall clock: the as-of date is always explicit.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Taxonomy level codes: 47 marks a segment (top-level shop category),
# 48 a subsegment and 49 a keyword leaf.
SEGMENT_LEVEL = 47
SUBSEGMENT_LEVEL = 48
KEYWORD_LEVEL = 49

# The source import keeps legacy-feed captures observed before this day.
IMPORT_CUT = dt.date(2015, 6, 1)

DEFAULT_AS_OF = dt.date(2016, 3, 15)
DEFAULT_RUN_TS = 1458000000  # 2016-03-15 00:00:00 UTC, in epoch seconds


@dataclass(frozen=True)
class ForecastConfig:
    """Parameters of one forecast run.

    ``history_months`` full calendar months before ``as_of``'s month feed the
    model; ``window`` is the number of trailing points averaged per forecast
    step and ``horizon`` the number of months forecast.
    """

    as_of: dt.date = DEFAULT_AS_OF
    history_months: int = 61
    window: int = 12
    horizon: int = 6
    segment_level: int = SEGMENT_LEVEL
    subsegment_level: int = SUBSEGMENT_LEVEL
    keyword_level: int = KEYWORD_LEVEL
    import_cut: dt.date = IMPORT_CUT

    def with_as_of(self, as_of: dt.date) -> "ForecastConfig":
        return replace(self, as_of=as_of)

    @property
    def window_end(self) -> dt.date:
        """First day of the as-of month; the window stops before it."""
        return self.as_of.replace(day=1)

    @property
    def window_start(self) -> dt.date:
        """First day of the month ``history_months`` before the as-of month."""
        months = self.as_of.year * 12 + (self.as_of.month - 1) - self.history_months
        return dt.date(months // 12, months % 12 + 1, 1)


def utc_date_of(epoch_seconds: int) -> dt.date:
    """UTC calendar date of an epoch-seconds run timestamp."""
    return dt.datetime.fromtimestamp(epoch_seconds, tz=dt.timezone.utc).date()
