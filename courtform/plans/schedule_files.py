"""Parse and serialize column-oriented JSON schedule files: ``{column: {row index: text}}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    map_from_arrays,
    sort_array,
    struct,
    to_json,
    trim,
    when,
)

from courtform.functions.json_text import is_json, parse_json_object
from courtform.functions.verdicts import fixture_label
from courtform.operators.frames import repartition_for_parallelism
from courtform.operators.ordering import with_global_row_number
from courtform.schemas import UPCOMING_COLUMNS

GAMES_PER_FILE = 1_000

_ROW_INDEX_PATTERN = r"^(?:0|[1-9][0-9]{0,8})\z"


def _parse_file_json() -> Column:
    return parse_json_object(col("file_json"), "map<string, string>")


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the files that are not a JSON object of objects, with the reason in ``problem``."""
    failure_reason = (
        when(isnull("file_json"), "missing")
        .when(trim("file_json") == "", "empty")
        .when(is_json(col("file_json")), "wrong_layout")
        .otherwise("broken_json")
    )
    malformed = files.filter(isnull(_parse_file_json()))
    return malformed.select("file_id", "written_at", failure_reason.alias("problem"))


def parse_fixtures(files: DataFrame) -> DataFrame:
    """Parse schedule files into one row per file and row index, with a display label.

    Cells are exploded and regrouped by index. Looking each index up in Spark's maps instead would
    take quadratic time on a large file.
    """
    entries = explode(_parse_file_json()).alias("column_name", "cells")
    columns = repartition_for_parallelism(files, "file_id").select("file_id", entries)
    cells = columns.filter(col("column_name").isin(*UPCOMING_COLUMNS)).selectExpr(
        "file_id", "column_name", "explode(cells) AS (index, text)"
    )
    pivot_exprs = [
        expr(f"max(text) FILTER (WHERE column_name = '{name}') AS {name}")
        for name in UPCOMING_COLUMNS
    ]
    fixtures = (
        cells.filter(col("index").rlike(_ROW_INDEX_PATTERN))
        .groupBy("file_id", expr("int(index) AS row_index"))
        .agg(*pivot_exprs)
    )
    label = fixture_label(
        "visitor_team_name",
        "home_team_name",
        "game_start_time",
        "game_day",
        "game_date",
    )
    return fixtures.withColumn("fixture_label", label)


def build_schedule_files(
    upcoming: DataFrame, games_per_file: int = GAMES_PER_FILE
) -> DataFrame:
    """Serialize upcoming games in date order into numbered files small enough to read in full."""
    numbered = with_global_row_number(
        upcoming, [asc("game_date"), asc("game_key")], "place"
    )
    entries = numbered.selectExpr(
        f"(place - 1) DIV {games_per_file} + 1 AS file_id",
        f"struct((place - 1) % {games_per_file} AS index, *) AS game",
    )
    files = entries.groupBy("file_id").agg(
        sort_array(collect_list("game")).alias("games")
    )
    column_maps = [
        map_from_arrays("games.index", f"games.{name}").alias(name)
        for name in UPCOMING_COLUMNS
    ]
    return files.select("file_id", to_json(struct(*column_maps)).alias("file_json"))
