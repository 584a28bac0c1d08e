"""Compute team form (rest days, streaks and moving averages) and build the feature table.

The order of the steps matters. Rest days use every scored game. Streaks and averages use only
games with both lineups. The opponent's form is attached before warm-up rows are dropped, so that
a team keeps its row when its opponent is still in the warm-up period.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_format,
    datediff,
    expr,
    flatten,
    isnull,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from courtform.functions.keys import side_key, team_doc_id
from courtform.operators.latest import keep_latest
from courtform.operators.rolling import (
    KNOWN_RUN_LENGTH_COL,
    with_run_length,
    with_weighted_averages,
)
from courtform.operators.timeline import Timeline
from courtform.plans.raw import RawTables
from courtform.plans.team_games import explode_sides, build_scored_sides
from courtform.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    METRICS,
    MIRRORED_COLUMNS,
    TEXT,
    WINDOW,
    average_columns,
    model_game_schema,
    build_typed_schema,
)

GAME_ORDER = ("game_date", "game_key", "is_home_team")
FIRST_GAME_REST = -99
LIVE_METRICS = ("pace", "off_rtg", "opponent_off_rtg")
RECENT_GAME = build_typed_schema(
    game_date=DATE,
    game_key=TEXT,
    **dict.fromkeys(["is_home_team", "is_win", "streak_counter_is_win"], INT),
    **dict.fromkeys(LIVE_METRICS, DOUBLE),
)

# Optional column: the number of games that a row represents. Defaults to one.
_ROW_WEIGHT_COL = "_stands_for"


def build_team_timeline(rows: DataFrame) -> Timeline:
    """Build a per-team timeline from raw games or per-side rows, splitting long histories."""
    sides = rows if "team" in rows.columns else explode_sides(rows)
    return Timeline(("team",), GAME_ORDER).fitted_to(sides)


def rest_days(
    sides: DataFrame, timeline: Timeline, first_game_rest: int = FIRST_GAME_REST
) -> DataFrame:
    """Add the date of the team's previous game and the days since."""
    return timeline.scan(
        sides,
        lambda rows: _with_rest_days(rows, timeline.window(), first_game_rest),
        look_back=1,
    )


def win_streaks(sides: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the team's streak after and before each game, negative for losses."""
    return timeline.scan(
        sides,
        lambda rows: _with_streaks(rows, timeline.window()),
        look_back=1,
        run_of="is_win",
    )


def moving_averages(
    sides: DataFrame,
    timeline: Timeline,
    windows: Sequence[int] = (WINDOW,),
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Add the metrics' weighted averages after and before each game, for each window size."""

    def add_averages(rows: DataFrame) -> DataFrame:
        for size in windows:
            rows = with_weighted_averages(rows, timeline.window(), metrics, size)
        return rows

    return timeline.scan(sides, add_averages, look_back=max(windows))


def team_form_schema(window: int = WINDOW) -> StructType:
    """Return the `compute_team_form` schema: the feature table columns plus exclusion reasons."""
    return model_game_schema(window).add("has_lineups", BOOLEAN).add("coverage", TEXT)


def with_own_form(
    sides: DataFrame, timeline: Timeline, window: int = WINDOW
) -> DataFrame:
    """Add rest, streaks, averages and ``coverage`` to all `build_scored_sides` rows in one shuffle.

    A side without lineups has rest days, but its streaks and averages are null.
    """
    lineup_window = timeline.window("has_lineups")
    coverage = (
        when(~col("has_lineups"), "no_lineup")
        .when(isnull(lag("game_date", window).over(lineup_window)), "warm_up")
        .when(isnull(f"incoming_wma_{window}_pace"), "pace_gap")
        .otherwise("modelled")
    )

    def add_form(rows: DataFrame) -> DataFrame:
        with_rest = _with_rest_days(rows, timeline.window(), FIRST_GAME_REST)
        with_averages = with_weighted_averages(
            _with_streaks(with_rest, lineup_window), lineup_window, METRICS, window
        )
        form_cols = (
            name for name in with_averages.columns if name not in with_rest.columns
        )
        return with_averages.withColumn("coverage", coverage).selectExpr(
            *with_rest.columns,
            *(f"if(has_lineups, {name}, NULL) AS {name}" for name in form_cols),
            "coverage",
        )

    return timeline.scan(
        sides, add_form, look_back=window, run_of="is_win", within=["has_lineups"]
    )


def with_opponent_form(
    both_sides: DataFrame, window: int = WINDOW, *kept: str
) -> DataFrame:
    """Add the opponent's rest days and streaks to each of a game's two `with_own_form` rows.

    A window over the two rows takes one shuffle, whereas a self-join would compute the form twice.
    The result has the columns of `compute_team_form`, plus any named in ``kept``.
    """
    game_window = Window.partitionBy("game_key").orderBy("is_home_team")
    mirrored = struct(*MIRRORED_COLUMNS)
    opponent = coalesce(
        lead(mirrored).over(game_window), lag(mirrored).over(game_window)
    )
    key = col("game_key")
    is_home = col("is_home_team") == 1
    with_opponent = both_sides.withColumn("_other", opponent).withColumns(
        {
            "game_key_team": side_key(key, is_home),
            "game_key_opponent": side_key(key, ~is_home),
            **{f"{name}_opponent": col(f"_other.{name}") for name in MIRRORED_COLUMNS},
        }
    )
    return with_opponent.selectExpr(*team_form_schema(window).names, *kept)


def compute_team_form(
    sides: DataFrame, timeline: Timeline, window: int = WINDOW
) -> DataFrame:
    """Compute team and opponent form for every scored side, whether or not it can be modelled."""
    return with_opponent_form(with_own_form(sides, timeline, window), window)


def model_game(form: DataFrame) -> DataFrame:
    """Build the feature table from the `compute_team_form` rows with a full pre-game average."""
    return form.filter("coverage = 'modelled'").drop("has_lineups", "coverage")


def build_feature_table(
    raw: RawTables, timeline: Timeline, window: int = WINDOW
) -> DataFrame:
    """Build the feature table directly from the raw tables."""
    return model_game(
        compute_team_form(build_scored_sides(raw.games, raw.players), timeline, window)
    )


def team_snapshot(features: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return each team's post-game form from its latest row in the feature table."""
    return keep_latest(features, ["team"], GAME_ORDER).selectExpr(
        "team", "season", "game_date", "streak_counter_is_win", *average_columns(window)
    )


def build_team_documents(snapshot: DataFrame) -> DataFrame:
    """Key snapshots by document id. On an id collision, keep the team whose name sorts last."""
    keyed = snapshot.drop("team_doc_id").select(
        team_doc_id("team").alias("team_doc_id"), "*"
    )
    return keep_latest(keyed, ["team_doc_id"], ["team"]).drop("team")


def month_label(day: str) -> Column:
    """Format a date column as a month string that sorts chronologically, such as ``2021-03``."""
    return date_format(day, "yyyy-MM")


def select_live_form_columns(perspective: DataFrame) -> DataFrame:
    """Select the live form input columns from a team perspective or `build_carryover_sides`."""
    carryover_cols = [
        name
        for name in (KNOWN_RUN_LENGTH_COL, _ROW_WEIGHT_COL)
        if name in perspective.columns
    ]
    return perspective.select(
        "team", *GAME_ORDER, "is_win", *LIVE_METRICS, *carryover_cols
    )


def monthly_form(
    perspective: DataFrame, timeline: Timeline, window: int = WINDOW
) -> DataFrame:
    """Compute each team's streak and main averages at the end of every ``month`` it played in.

    Uses game results only, without lineups. ``recent_games`` holds the state needed to process
    later results incrementally: see `build_carryover_sides`.
    """

    def add_form(rows: DataFrame) -> DataFrame:
        window_spec = timeline.window()
        rows = with_weighted_averages(
            _with_streaks(rows, window_spec), window_spec, LIVE_METRICS, window
        )
        lead_in_same_month = (
            lead("month", window).over(window_spec).eqNullSafe(col("month"))
        )
        return rows.withColumn("_is_recent", ~lead_in_same_month)

    def get_latest_games(games: Column) -> Column:
        return F.slice(sort_array(games, asc=False), 1, window).cast(
            ArrayType(RECENT_GAME)
        )

    sides = select_live_form_columns(perspective).withColumn(
        "month", month_label("game_date")
    )
    games = (
        coalesce(_ROW_WEIGHT_COL, lit(1))
        if _ROW_WEIGHT_COL in sides.columns
        else lit(1)
    )
    form_cols = ["streak_counter_is_win", *average_columns(window, LIVE_METRICS)]
    month_end_games = collect_list(when(col("_is_recent"), struct(*RECENT_GAME.names)))
    monthly = (
        timeline.scan(sides, add_form, look_back=window, run_of="is_win")
        .groupBy("team", "month")
        .agg(
            F.sum(games).alias("games"),
            F.max(struct(*GAME_ORDER, *form_cols)).alias("last_game"),
            get_latest_games(month_end_games).alias("own_games"),
        )
    )
    team_window = Window.partitionBy("team").orderBy("month")
    recent_games = flatten(
        collect_list("own_games").over(team_window.rowsBetween(1 - window, 0))
    )
    return monthly.select(
        *["month", "team", F.sum("games").over(team_window).alias("games_played")],
        col("last_game.game_date").alias("last_game_date"),
        *(f"last_game.{name}" for name in form_cols),
        get_latest_games(recent_games).alias("recent_games"),
    )


def get_latest_monthly_form(monthly: DataFrame) -> DataFrame:
    """Return each team's live form, which is its latest `monthly_form` row."""
    return keep_latest(monthly, ["team"], ["month"]).drop("month")


def build_carryover_sides(live_form: DataFrame) -> DataFrame:
    """Build seed rows from `monthly_form` state, so later games do not need the full history."""
    return live_form.selectExpr(
        "team", "games_played", "posexplode(recent_games)"
    ).selectExpr(
        "team",
        "col.*",
        f"abs(col.streak_counter_is_win) AS {KNOWN_RUN_LENGTH_COL}",
        f"if(pos = 0, games_played, 0) AS {_ROW_WEIGHT_COL}",
    )


def recency_rank(games: DataFrame, timeline: Timeline) -> DataFrame:
    """Rank each team's games from newest to oldest, including unscored games."""
    unique_sides = explode_sides(games).filter("is_home_team = 1 OR team != opponent")
    ranked = timeline.numbered(
        unique_sides.select("team", *GAME_ORDER), "game_number", newest_first=True
    )
    return ranked.select("team", "game_key", "game_date", "game_number")


def _with_rest_days(
    rows: DataFrame, window_spec: WindowSpec, first_game_rest: int
) -> DataFrame:
    rest = coalesce(datediff("game_date", "previous_game_date"), lit(first_game_rest))
    with_previous = rows.withColumn(
        "previous_game_date", lag("game_date").over(window_spec)
    )
    return with_previous.withColumn("incoming_rest_days", rest)


def _with_streaks(rows: DataFrame, window_spec: WindowSpec) -> DataFrame:
    runs = with_run_length(rows, window_spec, "is_win", "streak_counter_is_win")
    signed = expr("if(is_win = 1, streak_counter_is_win, -streak_counter_is_win)")
    incoming = lag(signed, 1, 0).over(window_spec)
    return runs.withColumns(
        {"streak_counter_is_win": signed, "incoming_is_win_streak": incoming}
    )
