"""Resolve ingest and schedule job requests into the date ranges, months and pages they need."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    expr,
    from_json,
    lit,
    map_contains_key,
    posexplode,
    schema_of_variant,
    to_date,
    when,
)

from courtform.functions import dates
from courtform.functions.json_text import parse_json_object
from courtform.plans.pages import get_fetched_paths
from courtform.plans.raw import get_last_game_date
from courtform.plans.schedule import SCHEDULE_DAYS

MAX_SCHEDULE_DAYS = 36_500


def resolve_requests(requests: DataFrame, games: DataFrame) -> DataFrame:
    """Return the inclusive date range and validation status of each ingest and schedule request.

    By default, an ingest covers the day after the last stored game through yesterday, and a
    schedule covers today through two weeks later. If a payload key is present, it must be valid.
    """
    payload = coalesce("payload", lit("{}"))
    parsed = requests.filter("job_name IN ('ingest', 'schedule')").select(
        "request_id",
        "job_name",
        to_date("received_at").alias("today"),
        date_add(get_last_game_date(games).scalar(), 1).alias("next_load_date"),
        parse_json_object(payload, "string").alias("texts"),
        from_json(payload, "ScheduleDays variant").alias("values"),
    )
    params = col("texts")

    def get_or_default(key: str, value: Column, default: Column) -> Column:
        return when(map_contains_key(params, key), value).when(
            params.isNotNull(), default
        )

    # The string value distinguishes 14 from 14.0, and the variant type distinguishes it from "14".
    days = params["ScheduleDays"].try_cast("int")
    is_integer = schema_of_variant(col("values")["ScheduleDays"]) == "BIGINT"
    valid_days = when(
        is_integer & days.between(-MAX_SCHEDULE_DAYS, MAX_SCHEDULE_DAYS), days
    )
    schedule_end = date_add(
        "today", get_or_default("ScheduleDays", valid_days, lit(SCHEDULE_DAYS))
    )
    load_start = get_or_default(
        "StartDate", dates.parse_iso_date(params["StartDate"]), col("next_load_date")
    )
    load_end = get_or_default(
        "EndDate", dates.parse_iso_date(params["EndDate"]), date_sub("today", 1)
    )

    is_ingest = col("job_name") == "ingest"
    date_ranges = parsed.withColumns(
        {
            "first_day": when(is_ingest, load_start).otherwise(col("today")),
            "last_day": when(is_ingest, load_end).otherwise(schedule_end),
        }
    )
    return date_ranges.selectExpr(
        "request_id",
        "job_name",
        "CASE WHEN last_day IS NOT NULL THEN first_day END AS start_date",
        "CASE WHEN first_day IS NOT NULL THEN last_day END AS end_date",
        """CASE WHEN first_day <= last_day THEN 'ok' WHEN first_day > last_day THEN 'reversed'
           ELSE 'bad_payload' END AS status""",
    )


def month_chunks(resolved_requests: DataFrame) -> DataFrame:
    """Split each valid request's date range into numbered chunks at month boundaries."""
    # Invalid requests explode to no rows. Filtering on status would parse the payloads again.
    months = when(
        col("status") == "ok", dates.months_in_range("start_date", "end_date")
    )
    return resolved_requests.select(
        "*", posexplode(months).alias("index", "month")
    ).selectExpr(
        "request_id",
        "index + 1 AS chunk_no",
        "greatest(month, start_date) AS chunk_start",
        "least(last_day(month), end_date) AS chunk_end",
    )


def count_stored_pages(schedule_fetches: DataFrame) -> DataFrame:
    """Count the successfully fetched schedule pages per month."""
    month = dates.page_month(col("page_path")).alias("month_start")
    counts = (
        get_fetched_paths(schedule_fetches)
        .groupBy(month)
        .agg(count("*").alias("stored_pages"))
    )
    return counts.filter("month_start IS NOT NULL")


def page_manifest(
    resolved_requests: DataFrame, schedule_fetches: DataFrame
) -> DataFrame:
    """Return the schedule page name and stored page count for each month of each valid request."""
    months = month_chunks(resolved_requests).withColumn(
        "month_start", dates.month_start("chunk_start")
    )
    month = col("month_start")
    # Safe to broadcast: one row per calendar month, regardless of the number of leagues.
    page_counts = broadcast(count_stored_pages(schedule_fetches))
    return months.join(page_counts, "month_start", "left").select(
        "request_id",
        "month_start",
        dates.page_year(month).alias("page_year"),
        dates.month_name(month).alias("month_name"),
        dates.page_suffix(month).alias("path_suffix"),
        expr("coalesce(stored_pages, 0) AS stored_pages"),
    )
