"""Parsers for the site's date, time and period label formats. Unparseable text returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    date_sub,
    expr,
    extract,
    find_in_set,
    lit,
    lower,
    lpad,
    next_day,
    sequence,
    substring,
    substring_index,
    trunc,
    weekday,
    weekofyear,
    when,
)

from sunledger.functions.text import as_column, matches_fully
from sunledger.schemas import PERIOD_SERIES, SERIES, validate_names

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
YEAR_PATTERN = "(?!0000)[0-9]{4}"

# In day labels, two-digit years at or above this pivot are parsed as 19xx.
TWO_DIGIT_YEAR_PIVOT = "69"


def _try_make_date(*date_parts: Column) -> Column:
    return concat_ws("-", *date_parts).try_cast("date")


def day(text: Column | str) -> Column:
    """Parse a day/month/year label such as `31/12/22` or `1/2/69` into a date."""
    short_year = substring(text, -2, 2)
    year = concat(
        when(short_year >= TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20"), short_year
    )
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    date = _try_make_date(year, month, substring_index(text, "/", 1))
    return when(matches_fully(text, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}"), date)


def clock(text: Column | str) -> Column:
    """Convert a 12-hour time such as `1:05PM` to a 24-hour string such as `13:05:00`."""
    hour = substring_index(text, ":", 1).try_cast("int") % 12
    hour += when(substring(text, -2, 1).isin("P", "p"), 12).otherwise(0)
    minute_with_am_pm = substring_index(text, ":", -1)
    minute = substring(lpad(minute_with_am_pm, 4, "0"), 1, 2)
    time = concat_ws(":", lpad(hour.cast("string"), 2, "0"), minute, lit("00"))
    return when(matches_fully(text, "(?:0?[1-9]|1[0-2]):[0-5]?[0-9][AaPp][Mm]"), time)


def week_start(text: Column | str) -> Column:
    """Parse a week label such as `2022-07` into the Monday that starts the week.

    The site's week 1 starts on the year's first Monday and its week 0 on the Monday on or before
    1 January, so the label does not always match the ISO year and week.
    """
    jan_first = substring(text, 1, 4).try_cast("date")
    week = substring(text, 6, 2).try_cast("int")
    first_monday = next_day(date_sub(jan_first, 1), "Mon")
    week_zero_start = date_sub(jan_first, weekday(jan_first))
    monday = when(week == 0, week_zero_start).otherwise(
        date_add(first_monday, (week - 1) * 7)
    )
    return when(matches_fully(text, f"{YEAR_PATTERN}-(?:[0-4]?[0-9]|5[0-3])"), monday)


def month_start(text: Column | str) -> Column:
    """Parse a month label such as `Jan 23` into the first day of the month. The year is always 20xx."""
    month = find_in_set(lower(substring(text, 1, 3)), lit(",".join(MONTH_NAMES)))
    date = _try_make_date(
        concat(lit("20"), substring(text, -2, 2)), month.cast("string")
    )
    return when(matches_fully(text, f"(?i:{'|'.join(MONTH_NAMES)}) [0-9]{{2}}"), date)


def year_start(text: Column | str) -> Column:
    """Parse a four-digit year into the first day of that year."""
    return when(matches_fully(text, YEAR_PATTERN), as_column(text).try_cast("date"))


def period_start(grain: str, text: Column | str) -> Column:
    """Parse a period label of the given grain into the period's start date."""
    validate_names("grain", [grain], SERIES)
    return {
        "daily": day,
        "weekly": week_start,
        "monthly": month_start,
        "yearly": year_start,
    }[grain](text)


def period_key_columns(grain: str, date: Column | str) -> dict[str, Column]:
    """Return a date's period key columns at the given grain, keyed by column name."""
    validate_names("grain", [grain], SERIES)
    if grain == "daily":
        return {"gen_date": as_column(date)}
    if grain == "weekly":
        return {
            "gen_year": extract(lit("YEAROFWEEK"), date),
            "gen_week": weekofyear(date),
        }
    if grain == "monthly":
        return {"gen_year": F.year(date), "gen_month": F.month(date)}
    return {"gen_year": F.year(date)}


def days_in_period(grain: str, date: Column | str) -> Column:
    """Return an array of all dates in the ISO week, month or year containing `date`."""
    validate_names("grain", [grain], PERIOD_SERIES)
    unit = {"weekly": "week", "monthly": "month", "yearly": "year"}[grain]
    start_date = trunc(date, unit)
    return sequence(start_date, date_sub(start_date + expr(f"INTERVAL 1 {unit}"), 1))


def period_no(period_keys: dict[str, Column]) -> Column:
    """Return a period's week or month number, or 0 for a yearly period."""
    return period_keys.get("gen_week", period_keys.get("gen_month", lit(0)))
