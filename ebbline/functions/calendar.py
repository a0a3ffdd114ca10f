"""Calendar helpers for Sunday-based weeks. Week n of a year starts on its n-th Sunday; these are not ISO weeks."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(year_col: str = "year", week_col: str = "week") -> Column:
    """Return the Sunday that starts the week. Week 53 can have the same date as week 1 of the next year."""
    return F.expr(
        f"next_day(make_date(`{year_col}` - 1, 12, 31), 'SUN') + (`{week_col}` - 1) * 7"
    )


def start_of_week(year: int, week: int) -> date:
    """Return the Sunday that starts the week. Pure Python equivalent of `week_start`."""
    year_start = date(year, 1, 1)
    return year_start + timedelta(days=7 - year_start.isoweekday(), weeks=week - 1)


def truncate_to_sunday(date_col: Column) -> Column:
    """Return the Sunday on or before the given date."""
    return F.date_sub(date_col, F.dayofweek(date_col) - 1)


def weeks_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of weeks from `start` to `end`, rounding partial weeks up."""
    return F.ceil(F.datediff(end, start) / 7).cast("int")


def period_number() -> Column:
    """Combine the `year` and `week` columns into a sortable YYYYWW integer, such as 202144."""
    return F.expr("year * 100L + week")


def duration_to_grid_index(duration: Column, week_grid: range) -> Column:
    """Return the index of the first grid week at or after `duration`, or `len(week_grid)` if there is none."""
    grid_index = F.ceil((duration.cast("long") - week_grid.start) / week_grid.step)
    return F.least(F.greatest(grid_index, F.lit(0)), F.lit(len(week_grid))).cast("int")


def grid_index_to_week(grid_index: Column, week_grid: range) -> Column:
    """Return the week at `grid_index` in `week_grid`."""
    return grid_index * week_grid.step + week_grid.start
