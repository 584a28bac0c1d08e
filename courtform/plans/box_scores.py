"""Parse stored box-score pages into period scores, rates and player lines.

A page is parsed into one row of nested arrays, and the functions below flatten one part each.
Column pruning lets Spark skip parsing the parts that a query does not use.

These pages are the bulk of the data and are seldom fetched twice. They are parsed in the task that
reads them and deduplication runs on the much smaller results, so no HTML is shuffled.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    expr,
    get,
    isnotnull,
    lit,
    size,
    transform,
    when,
)

from courtform.functions import markup
from courtform.functions.binding import let
from courtform.functions.numbers import read_int
from courtform.operators.frames import repartition_for_parallelism, with_keys
from courtform.operators.sieve import prefilter_by_keys
from courtform.plans.pages import FETCH_ORDER, get_current_pages, with_outcome
from courtform.schemas import PLAYER_LINE_COLUMNS, PLAYER_STATS, RATES, STORED_PERIODS

WHOLE_GAME = "game"
QUARTERS = ("q1", "q2", "q3", "q4")
NUM_STARTERS = 5

_SUMMARY_TABLES = ("line_score", "four_factors")
_HEADER_ROWS = 2
_PLAYER_TABLE_ID_PATTERN = r"(?s)^box-(.*)-([^-]*)-basic\z"


def player_table_id(team_code: Column) -> Column:
    """Return the HTML id of a team's whole-game player table."""
    return concat(lit("box-"), team_code, lit(f"-{WHOLE_GAME}-basic"))


def parse_box_fetches(
    fetches: DataFrame,
    periods: Sequence[str] = (WHOLE_GAME,),
    paths: DataFrame | None = None,
) -> DataFrame:
    """Parse each fetch into one row, optionally filtering to the ``page_path`` values in ``paths``.

    ``line_score`` and ``four_factors`` hold the away and then the home side's cells, and are null
    unless the page has both. ``player_tables`` holds table ids and ``player_lines`` their lines.
    """
    return _parse_pages(
        with_keys(repartition_for_parallelism(fetches, "fetch_id"), paths), periods
    )


def parse_sifted_fetches(fetches: DataFrame, paths: DataFrame) -> DataFrame:
    """Parse like `parse_box_fetches`, with a scalable ``paths`` filter that allows false positives.

    An exact join on paths too large to broadcast would shuffle the HTML of every fetch.
    """
    return _parse_pages(
        prefilter_by_keys(repartition_for_parallelism(fetches, "fetch_id"), paths),
        (WHOLE_GAME,),
    )


def get_current_box_pages(
    fetches: DataFrame,
    periods: Sequence[str] = (WHOLE_GAME,),
    paths: DataFrame | None = None,
) -> DataFrame:
    """Run `parse_box_fetches` and deduplicate to the current fetch of each path."""
    return get_current_pages(parse_box_fetches(fetches, periods, paths))


def period_columns() -> list[str]:
    """Return SQL expressions for the games table's twelve period columns, from ``line_score``."""
    return [
        f"nullif(get(line_score[{row}], {period - 1}), '') AS {side}_g{period}_score"
        for row, side in enumerate("ah")
        for period in STORED_PERIODS
    ]


def rate_columns() -> list[str]:
    """Return SQL expressions for the games table's twelve rate columns, from ``four_factors``."""
    return [
        f"four_factors[{row}][{cell}] AS {side}_ff_{rate}"
        for row, side in enumerate("ah")
        for cell, rate in enumerate(RATES)
    ]


def line_scores(pages: DataFrame) -> DataFrame:
    """Return both sides' first six period scores, one row per page that has them."""
    return pages.filter("line_score IS NOT NULL").selectExpr(
        "page_path", *period_columns()
    )


def four_factors(pages: DataFrame) -> DataFrame:
    """Return both sides' six rates, one row per page that has them."""
    return pages.filter("four_factors IS NOT NULL").selectExpr(
        "page_path", *rate_columns()
    )


def period_scores(pages: DataFrame) -> DataFrame:
    """Explode line scores into one row per page, side and period, including all overtimes."""
    sides = pages.selectExpr("page_path", "posexplode(line_score) AS (side, cells)")
    cells = sides.selectExpr("page_path", "side", "posexplode(cells) AS (cell, text)")
    return cells.filter("text IS NOT NULL").select(
        "page_path",
        expr("if(side = 0, 'a', 'h') AS h_or_a"),
        expr("cell + 1 AS period_no"),
        expr(f"cell >= {len(QUARTERS)} AS is_overtime"),
        read_int("text").alias("points"),
    )


def extract_player_lines(
    pages: DataFrame, keep_cols: Sequence[str] = ("page_path",)
) -> DataFrame:
    """Return one row per player and table, with ``keep_cols``. A table's first five are starters."""
    tables = pages.selectExpr(
        *keep_cols, "inline(arrays_zip(player_tables, player_lines))"
    ).selectExpr(
        *keep_cols,
        f"regexp_extract(player_tables, r'{_PLAYER_TABLE_ID_PATTERN}', 1) AS team_abbrev",
        f"regexp_extract(player_tables, r'{_PLAYER_TABLE_ID_PATTERN}', 2) AS stat_period",
        "player_lines",
    )
    return tables.selectExpr(
        "*", "posexplode(player_lines) AS (slot, line)"
    ).selectExpr(
        *keep_cols,
        "team_abbrev",
        "stat_period",
        "slot + 1 AS slot_no",
        *(f"line[{index}] AS {name}" for index, name in enumerate(PLAYER_LINE_COLUMNS)),
        f"slot < {NUM_STARTERS} AS starter_flag",
    )


def _parse_pages(fetches: DataFrame, periods: Sequence[str]) -> DataFrame:
    pages = with_outcome(fetches).withColumn("tables", _select_tables(periods))
    return pages.select("page_path", *FETCH_ORDER, *_table_contents())


def _select_tables(periods: Sequence[str]) -> Column:
    player_table_pattern = f"box-{markup.ANY_TEXT}-(?:{'|'.join(periods)})-basic"
    tables = markup.extract_tables(
        col("html"), "|".join([*_SUMMARY_TABLES, player_table_pattern])
    )
    return let(tables, _deduplicate_tables_by_id)


@cache
def _table_contents() -> tuple[Column, ...]:
    """Return the expressions that parse ``tables``. Cached because they are slow to build."""
    player_tables = F.filter(
        "tables", lambda table: ~table["id"].isin(*_SUMMARY_TABLES)
    )
    return (
        _parse_both_sides("line_score", _parse_period_cells).alias("line_score"),
        _parse_both_sides("four_factors", _parse_rate_cells).alias("four_factors"),
        player_tables["id"].alias("player_tables"),
        transform(player_tables["markup"], _parse_player_lines).alias("player_lines"),
    )


def _deduplicate_tables_by_id(tables: Column) -> Column:
    return F.filter(
        tables, lambda table, i: array_position(tables["id"], table["id"]) == i + 1
    )


def _parse_both_sides(table_id: str, parse_row: Callable[[Column], Column]) -> Column:
    table = get(F.filter("tables", lambda table: table["id"] == table_id), 0)
    sides = F.slice(markup.extract_rows(table["markup"]), _HEADER_ROWS + 1, 2)
    return let(sides, lambda rows: when(size(rows) == 2, transform(rows, parse_row)))


def _parse_period_cells(row: Column) -> Column:
    """Extract the text of each cell, returning null for the total, which is marked in bold."""
    return transform(
        markup.extract_data_cells(row),
        lambda cell: when(~markup.has_element(cell, "strong"), markup.text(cell)),
    )


def _parse_rate_cells(row: Column) -> Column:
    return transform(markup.extract_stat_contents(row, RATES), markup.text)


def _parse_player_lines(table: Column) -> Column:
    name_idx, key_idx = map(PLAYER_LINE_COLUMNS.index, ["player", "player_key"])
    lines = transform(markup.extract_body_rows(table), _parse_player_line)
    return F.filter(
        lines, lambda line: isnotnull(line[key_idx]) & (line[name_idx] != "Reserves")
    )


def _parse_player_line(row: Column) -> Column:
    """Parse a row into an array of values in `PLAYER_LINE_COLUMNS` order."""

    def parse_player_cell(cell: Column) -> Column:
        key = markup.extract_attribute(cell, "data-append-csv")
        return array(markup.strip_tags(cell), markup.extract_first_link(cell), key)

    texts = transform(
        markup.extract_stat_contents(row, ["reason", *PLAYER_STATS]), markup.strip_tags
    )
    stats = transform(texts, lambda text: when(text != "", text))
    player = let(markup.extract_stat_cell(row, "th", "player"), parse_player_cell)
    return transform(concat(player, stats), markup.decode)
