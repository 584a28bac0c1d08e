"""Column names and declared schemas of the tables that the jobs read and write."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Default moving average window size, in games.
WINDOW = 20

# Cell names on the scraped pages.
RATES = ("pace", "efg_pct", "tov_pct", "orb_pct", "ft_rate", "off_rtg")
PLAYER_STATS = (
    "mp",
    "fg",
    "fga",
    "fg_pct",
    "fg3",
    "fg3a",
    "fg3_pct",
    "ft",
    "fta",
    "ft_pct",
    "orb",
    "drb",
    "trb",
    "ast",
    "stl",
    "blk",
    "tov",
    "pf",
    "pts",
    "plus_minus",
)

# Per-game metrics whose moving averages describe a team's form.
METRICS = (
    "pace",
    "efg_pct",
    "tov_pct",
    "ft_rate",
    "off_rtg",
    "opponent_efg_pct",
    "opponent_tov_pct",
    "opponent_ft_rate",
    "opponent_off_rtg",
    "starter_minutes_played_proportion",
    "bench_plus_minus",
    "opponent_starter_minutes_played_proportion",
    "opponent_bench_plus_minus",
)

# The games table stores four quarters and two overtime periods.
STORED_PERIODS = range(1, 7)

SCHEDULE_COLUMNS = (
    "game_key",
    "game_date",
    "game_start_time",
    "visitor_team_name",
    "away_abbr",
    "visitor_pts",
    "home_team_name",
    "home_abbr",
    "home_pts",
    "box_score_url",
    "attendance",
    "overtimes",
)
PERIOD_COLUMNS = tuple(
    f"{side}_g{period}_score" for side in "ah" for period in STORED_PERIODS
)
RATE_COLUMNS = tuple(f"{side}_ff_{rate}" for side in "ah" for rate in RATES)
GAME_COLUMNS = (*SCHEDULE_COLUMNS, *PERIOD_COLUMNS, *RATE_COLUMNS)
REQUIRED_GAME_COLUMNS = (
    "game_key",
    "game_date",
    "home_team_name",
    "home_abbr",
    "visitor_team_name",
    "away_abbr",
)

PLAYER_LINE_COLUMNS = ("player", "player_link", "player_key", "reason", *PLAYER_STATS)
PLAYER_COLUMNS = (
    "player_stat_key",
    "game_key",
    "game_date",
    "h_or_a",
    "team_abbrev",
    "stat_period",
    *PLAYER_LINE_COLUMNS,
    "starter_flag",
)

UPCOMING_COLUMNS = (
    "game_key",
    "game_date",
    "game_day",
    "game_start_time",
    "visitor_team_name",
    "away_abbr",
    "home_team_name",
    "home_abbr",
)

OUTCOME_COLUMNS = (
    "game_key",
    "is_home_team",
    "team",
    "game_date",
    "opponent",
    "season",
    "spread",
    "is_win",
)

# Feature columns that each row also includes for the opponent, with the suffix ``_opponent``.
MIRRORED_COLUMNS = (
    "incoming_rest_days",
    "streak_counter_is_win",
    "incoming_is_win_streak",
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(columns: Iterable[str], **types: DataType) -> StructType:
    """Build a schema whose columns default to string unless overridden in ``types``."""
    return StructType([StructField(name, types.get(name, TEXT)) for name in columns])


def build_typed_schema(**types: DataType) -> StructType:
    """Build a schema from the given column names and types, preserving their order."""
    return build_schema(types, **types)


def average_columns(
    window: int = WINDOW, metrics: Iterable[str] = METRICS
) -> list[str]:
    """Return the column names of the moving averages that include the current game."""
    return [f"wma_{window}_{metric}" for metric in metrics]


def incoming_columns(
    window: int = WINDOW, metrics: Iterable[str] = METRICS
) -> list[str]:
    """Return the column names of the pregame moving averages."""
    return [f"incoming_{name}" for name in average_columns(window, metrics)]


def model_inputs(window: int = WINDOW) -> list[str]:
    """Return the spread models' input columns, all of which are known before a game starts."""
    return [
        "is_home_team",
        "incoming_is_win_streak",
        "incoming_is_win_streak_opponent",
        *incoming_columns(window),
        "rest_days_difference",
    ]


def model_game_schema(window: int = WINDOW) -> StructType:
    """Return the schema of the feature table, which has one row per game and team."""
    counter_columns = [
        *MIRRORED_COLUMNS,
        *(f"{name}_opponent" for name in MIRRORED_COLUMNS),
    ]
    wma_columns = [*average_columns(window), *incoming_columns(window)]
    reference_columns = ["game_key_team", "game_key_opponent", "previous_game_date"]
    return build_schema(
        [
            *OUTCOME_COLUMNS,
            *METRICS,
            *reference_columns,
            *counter_columns,
            *wma_columns,
        ],
        **dict.fromkeys(["game_date", "previous_game_date"], DATE),
        **dict.fromkeys(
            ["is_home_team", "season", "spread", "is_win", *counter_columns], INT
        ),
        **dict.fromkeys([*METRICS, *wma_columns], DOUBLE),
    )


def team_docs_schema(window: int = WINDOW) -> StructType:
    """Return the schema of the keyed document table that holds each team's latest form."""
    return build_typed_schema(
        team_doc_id=TEXT,
        season=INT,
        game_date=DATE,
        streak_counter_is_win=INT,
        **dict.fromkeys(average_columns(window), DOUBLE),
    )


def snapshot_schema(window: int = WINDOW) -> StructType:
    """Return the team document schema plus the team name, source game key and home team flag."""
    return (
        team_docs_schema(window)
        .add("team", TEXT)
        .add("game_key", TEXT)
        .add("is_home_team", INT)
    )


GAMES = build_schema(
    [*GAME_COLUMNS, "load_datetime"], game_date=DATE, load_datetime=TIMESTAMP
)
PLAYER_BOX = build_schema(
    [*PLAYER_COLUMNS, "load_datetime"],
    game_date=DATE,
    starter_flag=BOOLEAN,
    load_datetime=TIMESTAMP,
)
PAGES = build_typed_schema(
    fetch_id=LONG, page_path=TEXT, fetched_at=TIMESTAMP, status_code=INT, html=TEXT
)
UPCOMING = build_schema(UPCOMING_COLUMNS)
UPCOMING_FILES = build_typed_schema(file_id=LONG, written_at=TIMESTAMP, file_json=TEXT)
LOAD_REQUESTS = build_typed_schema(
    request_id=LONG, received_at=TIMESTAMP, job_name=TEXT, payload=TEXT
)
MATCHUPS = build_typed_schema(
    matchup_id=LONG,
    requested_at=TIMESTAMP,
    home_team=TEXT,
    away_team=TEXT,
    model_name=TEXT,
)
SPREAD_MODELS = build_typed_schema(
    model_name=TEXT,
    intercept=DOUBLE,
    inputs=ArrayType(build_typed_schema(input_name=TEXT, weight=DOUBLE)),
)
REJECTS = build_typed_schema(
    page_path=TEXT,
    row_no=INT,
    game_key=TEXT,
    game_date=DATE,
    box_score_url=TEXT,
    reject_reason=TEXT,
)
