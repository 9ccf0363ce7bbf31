"""Date parsing and calendar columns."""

from pyspark.sql import Column, functions as F

# A sale day as written at the source: four-digit year, then one- or two-digit
# month and day, separated consistently by "/" or by "-".
SALES_DATE = r"^[0-9]{4}([/-])[0-9]{1,2}\1[0-9]{1,2}$"
DASH_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# White space trimmed from both ends of text cells: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_sales_date(c: Column) -> Column:
    """Text sale date -> date. Other forms, empty text and impossible days give NULL."""
    t = strip_space(c)
    return F.when(t.rlike(SALES_DATE), F.try_to_date(F.translate(t, "-", "/"), "yyyy/M/d"))


def parse_iso_date(c: Column) -> Column:
    """Text in year-month-day form -> date, else NULL."""
    t = strip_space(c)
    return F.when(t.rlike(DASH_DATE), F.try_to_date(t, "yyyy-M-d"))


def week_monday(d: Column) -> Column:
    """The Monday on or before ``d``."""
    return F.date_sub(d, F.weekday(d))


def week_number(d: Column) -> Column:
    """Monday-based week of the year, 1-53; week 1 starts on the year's first Monday.

    Days before the first Monday belong to the last week of the previous year
    (2021-01-01 is week 52, 2020-01-06 is week 1).
    """
    return (F.floor((F.dayofyear(week_monday(d)) - 1) / 7) + 1).cast("int")


def week_year(d: Column) -> Column:
    """Calendar year of the week's Monday."""
    return F.year(week_monday(d)).cast("int")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
