"""Column expressions for date parsing, seasons and monthly schedule page names."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_format,
    endswith,
    expr,
    format_string,
    lit,
    lower,
    regexp_extract,
    sequence,
    trunc,
    try_to_date,
    when,
)

from courtform.functions.binding import let

# A season is named for the year in which it ends. The next one starts in July, except after the
# interrupted season of 2020, which ran into October.
SEASON_START_MONTH = 7
LATE_SEASON_STARTS = {2020: 11}

# The schedule page year rolls over in October. For the two page years around the interrupted
# season, the October page name also includes the calendar year.
PAGE_YEAR_START_MONTH = 10
PAGE_YEARS_WITH_DATED_OCTOBER = (2020, 2021)

_SCHEDULE_DATE = r"^[A-Za-z]{3}, ([A-Za-z]{3} [0-9]{1,2}, (?!0000)[0-9]{4})\z"
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PAGE_NAME = r"_([0-9]{4}_games-[a-z]+)(?:-[0-9]{4})?\.html\z"


def parse_schedule_date(text: Column) -> Column:
    """``Mon, Mar 1, 2021`` as a date, or null. The weekday is not checked."""
    return try_to_date(regexp_extract(text, _SCHEDULE_DATE, 1), "MMM d, yyyy")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format; null if invalid."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def to_naive_timestamp(timestamp: datetime) -> Column:
    """Build a second-precision ``timestamp_ntz`` literal, independent of the session time zone."""
    return lit(f"{timestamp:%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz")


def season(day: Column) -> Column:
    """Return the season that a date belongs to."""
    start_month = lit(SEASON_START_MONTH)
    for year, month in LATE_SEASON_STARTS.items():
        start_month = when(F.year(day) == year, month).otherwise(start_month)
    return F.year(day) + (F.month(day) >= start_month).cast("int")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def months_in_range(start: Column | str, end: Column | str) -> Column:
    """Return the first day of each month in the inclusive range. Requires ``start <= end``."""
    return sequence(month_start(start), month_start(end), expr("INTERVAL 1 MONTH"))


def month_name(day: Column) -> Column:
    """Return the lowercase English month name for a date."""
    return lower(date_format(day, "MMMM"))


def page_year(day: Column) -> Column:
    """Return the year used in the schedule page path for a date."""
    return F.year(day) + (F.month(day) >= PAGE_YEAR_START_MONTH).cast("int")


def page_suffix(day: Column) -> Column:
    """How the paths of a month's schedule pages end, such as ``_2021_games-march.html``."""
    year = page_year(day)
    has_year_suffix = (F.month(day) == PAGE_YEAR_START_MONTH) & year.isin(
        *PAGE_YEARS_WITH_DATED_OCTOBER
    )
    year_suffix = when(has_year_suffix, format_string("-%d", F.year(day))).otherwise("")
    return format_string("_%d_games-%s%s.html", year, month_name(day), year_suffix)


def page_month(page_path: Column) -> Column:
    """Parse the month start date from a schedule page path. Inverse of `page_suffix`."""
    parsed_month = try_to_date(
        regexp_extract(page_path, _PAGE_NAME, 1), "yyyy'_games-'MMMM"
    )
    month_offset = when(F.month(parsed_month) >= PAGE_YEAR_START_MONTH, -12).otherwise(
        0
    )
    return let(
        add_months(parsed_month, month_offset),
        lambda month: when(endswith(page_path, page_suffix(month)), month),
    )
