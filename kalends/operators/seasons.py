"""The holiday season: Thanksgiving to the next 1 January, inclusive.

The season of year Y runs from the fourth Thursday of November of Y through
1 January of Y+1.  For a day d the only candidate season is that of
``year(d - 1)``, so membership is a closed-form test and the range join of
days against season intervals becomes a projection.

Default mode keeps the standard calendar's rule that a season exists only when
1 January of its year lies in the calendar (on or after ``start``), so
2000-01-01 is not in season in a calendar starting that day.  ``corrected=True``
drops that dependence on the range.
"""

from __future__ import annotations

import datetime as dt
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.functions.dates import ColumnOrValue, lit_or_col

DateCol = Union[str, Column]
DEFAULT_START = dt.date(2000, 1, 1)


def thanksgiving(year: Column) -> Column:
    """Fourth Thursday of November: the first Thursday after 21 November."""
    return F.next_day(F.make_date(year, F.lit(11), F.lit(21)), "Thu")


def in_holiday_season(d: Column, start: ColumnOrValue = DEFAULT_START, corrected: ColumnOrValue = False) -> Column:
    """True inside a season, NULL otherwise (never false)."""
    day_before = D.shift_days(d, -1)
    season_year = F.year(day_before)
    inside = d >= thanksgiving(season_year)
    exists = F.trunc(day_before, "year") >= F.to_date(lit_or_col(start))
    if isinstance(corrected, bool):
        cond = inside if corrected else inside & exists
    else:
        cond = inside & (F.coalesce(corrected, F.lit(False)) | exists)
    return F.when(cond, F.lit(True))


def with_holiday_season(
    df: DataFrame,
    col: DateCol,
    start: ColumnOrValue = DEFAULT_START,
    corrected: ColumnOrValue = False,
) -> DataFrame:
    """Adds ``is_holiday_season`` (true or NULL) and ``holiday_season_name`` (always NULL)."""
    d = D.to_day(col)
    return df.withColumns(
        {
            "is_holiday_season": in_holiday_season(d, start, corrected),
            "holiday_season_name": F.lit(None).cast("string"),
        }
    )
