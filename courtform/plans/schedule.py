"""Parse stored schedule pages into listed, finished and upcoming games."""

from datetime import date, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    date_format,
    get,
    isnotnull,
    isnull,
    posexplode_outer,
    substring_index,
    transform,
    when,
)

from courtform.functions import markup
from courtform.functions.dates import parse_schedule_date, page_month
from courtform.functions.keys import game_key
from courtform.operators.frames import repartition_for_parallelism
from courtform.operators.latest import keep_latest
from courtform.plans.pages import FETCH_ORDER, get_current_pages, with_outcome
from courtform.schemas import SCHEDULE_COLUMNS, UPCOMING_COLUMNS

SCHEDULE_DAYS = 14

# HTML cells whose text maps directly to the column of the same name.
_TEXT_CELLS = (
    "game_start_time",
    "visitor_team_name",
    "visitor_pts",
    "home_team_name",
    "home_pts",
    "attendance",
    "overtimes",
)
_ROW_FIELDS = (
    "date_text",
    "away_sort_key",
    "home_sort_key",
    "box_score_url",
    *_TEXT_CELLS,
)


def _parse_row_fields(row: Column) -> Column:
    custom_fields = array(
        markup.strip_tags(markup.extract_stat_cell(row, "th", "date_game")),
        markup.extract_attribute(
            markup.extract_stat_cell(row, "td", "visitor_team_name"), "csk"
        ),
        markup.extract_attribute(
            markup.extract_stat_cell(row, "td", "home_team_name"), "csk"
        ),
        markup.extract_first_link(
            markup.extract_stat_cell(row, "td", "box_score_text")
        ),
    )
    text_fields = transform(
        markup.extract_stat_contents(row, _TEXT_CELLS), markup.strip_tags
    )
    return transform(concat(custom_fields, text_fields), markup.decode)


@cache
def _parse_page_listings() -> Column:
    table = get(
        markup.extract_tables(markup.strip_comments(col("html")), "schedule"), 0
    )
    return transform(markup.extract_body_rows(table["markup"]), _parse_row_fields)


def get_current_schedules(fetches: DataFrame) -> DataFrame:
    """Return the current fetch of each path, with its parsed schedule rows in ``listings``.

    Schedules are fetched repeatedly, and shuffling a page is much cheaper than parsing it, so
    fetches are deduplicated before parsing.
    """
    pages = get_current_pages(
        with_outcome(repartition_for_parallelism(fetches, "page_path"))
    )
    return pages.select(
        "page_path", *FETCH_ORDER, _parse_page_listings().alias("listings")
    )


def explode_listings(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed schedule pages into one row per listing with a valid date."""
    # A non-outer explode would make Spark filter on the array first, parsing each page twice.
    exploded = parsed_pages.select(
        "page_path", posexplode_outer("listings")
    ).selectExpr(
        "page_path",
        "pos + 1 AS row_no",
        *(f"col[{index}] AS {name}" for index, name in enumerate(_ROW_FIELDS)),
    )
    listings = exploded.withColumns(
        {
            "game_date": parse_schedule_date(col("date_text")),
            "away_abbr": substring_index("away_sort_key", ".", 1),
            "home_abbr": substring_index("home_sort_key", ".", 1),
        }
    ).filter("game_date IS NOT NULL")
    key = game_key(
        *map(col, ["away_abbr", "game_date", "home_abbr", "game_start_time"])
    )
    return listings.withColumn("game_key", key).select(
        "page_path", "row_no", *SCHEDULE_COLUMNS
    )


def listed_games(fetches: DataFrame) -> DataFrame:
    """Return every game on the current schedule pages, including unplayed games and duplicates."""
    return explode_listings(get_current_schedules(fetches))


def filter_finished(listings: DataFrame) -> DataFrame:
    """Keep listings with a box-score link, which indicates that the game has been played."""
    return listings.filter("box_score_url != ''")


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Keep each game's last listing by page and row, and all listings with a null game key."""
    fallback_key = when(isnull("game_key"), concat_ws("#", "page_path", "row_no"))
    keyed_listings = listings.withColumn("_unkeyed", fallback_key)
    deduplicated = keep_latest(
        keyed_listings, ["game_key", "_unkeyed"], ["page_path", "row_no"]
    )
    return deduplicated.drop("_unkeyed")


def page_overlaps_range(start: date, end: date) -> Column:
    """Check whether the schedule month in ``page_path`` overlaps the date range."""
    return page_month(col("page_path")).between(start.replace(day=1), end)


def is_listed_between(start: date, end: date) -> Column:
    """Check whether a listing's date is in the inclusive range and its page overlaps that range."""
    return page_overlaps_range(start, end) & col("game_date").between(start, end)


def get_upcoming_date_range(
    today: date, days: int = SCHEDULE_DAYS
) -> tuple[date, date]:
    """Return the inclusive start and end dates of the published schedule."""
    if type(days) is not int:
        raise ValueError(
            f"the number of schedule days must be an integer, not {days!r}"
        )
    return today, today + timedelta(days=days)


def format_published_games(listings: DataFrame, start: date, end: date) -> DataFrame:
    """Return deduplicated games from ``start`` through ``end``, as strings for publishing."""
    in_range = listings.filter(
        col("game_date").between(start, end) & isnotnull("game_key")
    )
    formatted_dates = {
        "game_day": date_format("game_date", "EEEE"),
        "game_date": col("game_date").cast("string"),
    }
    return (
        deduplicate_listings(in_range)
        .withColumns(formatted_dates)
        .select(*UPCOMING_COLUMNS)
    )


def upcoming_games(
    fetches: DataFrame, today: date, days: int = SCHEDULE_DAYS
) -> DataFrame:
    """Return games for today and the next ``days`` days, parsing only those months' pages."""
    start, end = get_upcoming_date_range(today, days)
    return format_published_games(
        listed_games(fetches.filter(page_overlaps_range(start, end))), start, end
    )
