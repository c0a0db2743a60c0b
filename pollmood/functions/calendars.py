"""ISO and legacy calendars for deriving week keys and advancing them by one week."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollmood.functions.dates import monday_week

WeekKey = dict[str, Column]


def year_week_key(day: Column) -> WeekKey:
    """Return the calendar year and ISO week number. Note that this maps 2024-12-30 to week 1 of 2024."""
    return {"year": F.year(day), "week": F.weekofyear(day)}


def shift_year_week(year: Column, week: Column) -> WeekKey:
    """Return the next week's key, assuming 52-week years: week 53 maps to week 2, and no week maps to week 53."""
    return {"year": year + (week >= 52).cast("int"), "week": week % 52 + 1}


def week_start_from_key(year: Column, week: Column) -> Column:
    """Return the week's nominal start date: 1 January plus `week - 1` weeks, which is not necessarily a Monday."""
    return F.date_add(F.make_date(year, F.lit(1), F.lit(1)), 7 * (week - 1))


@dataclass(frozen=True)
class Calendar:
    """A week key scheme. `key_of` takes a date; `following` and `start_date` take the key columns."""

    columns: tuple[str, ...]
    key_of: Callable[[Column], WeekKey]
    following: Callable[..., WeekKey]
    start_date: Callable[..., Column]


# Weeks keyed by their Monday, so year boundaries need no special handling.
ISO = Calendar(
    columns=("week",),
    key_of=lambda day: {"week": monday_week(day)},
    following=lambda week: {"week": F.date_add(week, 7)},
    start_date=lambda week: week,
)

# Weeks keyed by year and week number, for comparison with legacy reports. Misassigns weeks at year boundaries.
LEGACY = Calendar(
    columns=("year", "week"),
    key_of=year_week_key,
    following=shift_year_week,
    start_date=week_start_from_key,
)
