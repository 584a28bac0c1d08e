"""Deduplicate fetches to the current version of each page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from courtform.operators.latest import keep_latest

# Prefer successful fetches over failed ones, then the most recent.
FETCH_ORDER = ("succeeded", "fetched_at", "fetch_id")


def is_successful_fetch() -> Column:
    """Return whether a fetch has a status code below 400."""
    return expr("coalesce(status_code < 400, false)")


def with_outcome(fetches: DataFrame) -> DataFrame:
    """Replace the status code with a ``succeeded`` flag and null the HTML of failed fetches."""
    html = when(is_successful_fetch(), col("html"))
    flagged = fetches.withColumns({"succeeded": is_successful_fetch(), "html": html})
    return flagged.select("page_path", *FETCH_ORDER, "html")


def get_current_pages(outcomes: DataFrame) -> DataFrame:
    """Return the latest successful fetch per path, or the latest failed one if none succeeded."""
    return keep_latest(outcomes, ["page_path"], FETCH_ORDER)


def get_fetched_paths(fetches: DataFrame) -> DataFrame:
    """Return the distinct paths with at least one successful fetch, without reading the HTML."""
    return fetches.filter(is_successful_fetch()).select("page_path").distinct()
