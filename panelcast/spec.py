"""Column names and the dates that define the forecasting problem.

Everything date-like is a parameter with a default: the defaults describe a
weekly retail panel whose history ends on 2012-10-26 and whose scoring period
is the 39 weeks after it.  Jobs take a ``BacktestDates`` so that another panel
(another year, another horizon) needs no code change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

STORE = "Store"
DEPT = "Dept"
DATE = "Date"
SALES = "Weekly_Sales"
HOLIDAY = "IsHoliday"
LOADED_AT = "loaded_at"

SERIES_KEY = (STORE, DEPT)
CELL_KEY = (STORE, DEPT, DATE)

MARKDOWN_COLS = tuple(f"MarkDown{i}" for i in range(1, 6))

# Error weight of a holiday week against an ordinary one.
HOLIDAY_WEIGHT = 5.0

# A seasonal lag of 52 weeks is a date 364 days earlier.
SEASON_DAYS = 364

INPUT_LEN = 52
HORIZON = 39


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


@dataclass(frozen=True)
class Fold:
    fold: int
    valid_start: dt.date
    valid_end: dt.date


@dataclass(frozen=True)
class BacktestDates:
    """The time layout of one forecasting problem.

    history_end      last week of the delivered history
    dev_train_end    end of the development training part (a year earlier)
    dev_valid_start  first week of the year-back validation part
    dev_valid_end    last week of the year-back validation part (39 weeks)
    score_start/end  the requested forecast period
    origin           week 0 of the trend index
    """

    history_end: dt.date = _d("2012-10-26")
    dev_train_end: dt.date = _d("2011-10-28")
    dev_valid_start: dt.date = _d("2011-11-04")
    dev_valid_end: dt.date = _d("2012-07-27")
    score_start: dt.date = _d("2012-11-02")
    score_end: dt.date = _d("2013-07-26")
    origin: dt.date = _d("2010-02-05")
    n_folds: int = 3
    fold_weeks: int = 13

    def expanding_folds(self) -> list[Fold]:
        """Adjacent validation blocks ending at ``history_end``, oldest first."""
        out = []
        for k in range(self.n_folds, 0, -1):
            end = self.history_end - dt.timedelta(weeks=(k - 1) * self.fold_weeks)
            start = end - dt.timedelta(weeks=self.fold_weeks - 1)
            out.append(Fold(self.n_folds - k + 1, start, end))
        return out

    def valid_starts(self) -> list[dt.date]:
        """First validation week of the year-back split and of each fold."""
        return [self.dev_valid_start, *(f.valid_start for f in self.expanding_folds())]


DEFAULT_DATES = BacktestDates()
