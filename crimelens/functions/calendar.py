"""Calendar parsing of the incident date and time text.

Dates arrive as month/day/four-digit-year text with optional zero padding; times as
H:mm or H:mm:ss. Both are parsed natively (no Python in the row path) and anything
that does not read exactly that way becomes null, regardless of the session's ANSI
setting. Date and time are never combined into one timestamp, so a daylight-saving
gap cannot move an hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crimelens.presets import OTHER_WEEKDAY, SEASON_LABELS, SEASON_STARTS, WEEKDAY_NUMBERS

# month/day/year, one- or two-digit month and day, four-digit year
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# H:mm or H:mm:ss, hour 0-23 in one or two digits, minute and second 00-59
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: str | Column) -> Column:
    """Date from month/day/year text; null when the text is not a real calendar date."""
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))


def dates_parse(text: str | Column) -> Column:
    """True, or an error for a text that is no date. Filter by it: unlike a column, a filter is never pruned."""
    t = _col(text)
    return F.when(t.isNotNull() & parse_date(t).isNull(),
                  F.raise_error(F.concat(F.lit("unparseable incident date: "), t)).cast("boolean")).otherwise(F.lit(True))


def _time_fields(text: str | Column) -> tuple[Column, Column]:
    """(valid, fields): whether the text reads H:mm or H:mm:ss, and its ':'-separated parts."""
    t = _col(text)
    return t.rlike(TIME_PATTERN), F.split(t, ":")


def hour_of(text: str | Column) -> Column:
    """Hour 0-23 of an H:mm or H:mm:ss time text, else null."""
    valid, parts = _time_fields(text)
    return F.when(valid, F.try_element_at(parts, F.lit(1)).cast("int"))


def seconds_of_day(text: str | Column) -> Column:
    """Seconds since midnight of an H:mm or H:mm:ss time text (one pattern test), else null."""
    valid, parts = _time_fields(text)
    h, m = F.try_element_at(parts, F.lit(1)).cast("int"), F.try_element_at(parts, F.lit(2)).cast("int")
    sec = F.coalesce(F.try_element_at(parts, F.lit(3)).cast("int"), F.lit(0))
    return F.when(valid, h * 3600 + m * 60 + sec)


def season(date: str | Column, starts: tuple[int, int, int] = SEASON_STARTS) -> Column:
    """Lower-case season from the day of year; winter does not wrap, so late December is fall."""
    doy = F.dayofyear(_col(date))
    spring, summer, fall = starts
    winter_l, spring_l, summer_l, fall_l = SEASON_LABELS
    return (
        F.when(doy < spring, F.lit(winter_l))
        .when(doy < summer, F.lit(spring_l))
        .when(doy < fall, F.lit(summer_l))
        .when(doy.isNotNull(), F.lit(fall_l))
    )


def weekday_number(name: str | Column) -> Column:
    """Monday-first number of a stored weekday name; anything else, null included, is 7."""
    lookup = F.create_map(*[x for k, v in WEEKDAY_NUMBERS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, _col(name)), F.lit(OTHER_WEEKDAY)).cast("int")


def weekday_name(date: str | Column) -> Column:
    """Capitalized English weekday name of a date."""
    return F.date_format(_col(date), "EEEE")


def calendar_columns(date_text: str = "date_text", time_text: str = "time_text") -> dict[str, Column]:
    """Calendar parts keyed by output name, all derived from one parsed date."""
    d = F.col("incident_date")
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day_of_month": F.dayofmonth(d),
        "day_of_year": F.dayofyear(d),
        "hour": hour_of(time_text),
        "season": season(d),
    }
