"""Definitions of the tables maintained by the batch jobs."""

from datetime import date

from courtform import schemas
from courtform.plans.form import team_form_schema
from courtform.schemas import DATE, INT, TEXT, WINDOW
from courtform.sources.store import Table

GAMES = Table(
    "games",
    schemas.GAMES,
    key=("game_key",),
    required=schemas.REQUIRED_GAME_COLUMNS,
    dated_by="game_date",
    dated_keys=("game_key",),
    sorted_by=("game_key",),
)
PLAYER_BOX = Table(
    "player_box",
    schemas.PLAYER_BOX,
    key=("player_stat_key",),
    dated_by="game_date",
    dated_keys=("player_stat_key", "game_key"),
    sorted_by=("game_key", "player_stat_key"),
)
REJECTS = Table("rejected_games", schemas.REJECTS, key=("page_path", "row_no"))

# Games whose raw rows have changed since the last team form refresh.
CHANGED_GAMES = Table("changed_games", schemas.build_schema(["game_key"]))

_DOCUMENT_KEY = ("team_doc_id",)


def team_form_table(window: int = WINDOW) -> Table:
    """Return the table of feature rows, including the withheld rows that a refresh needs."""
    return Table(
        f"team_form_{window}",
        team_form_schema(window),
        key=("game_key", "is_home_team"),
        required=("game_key", "team", "opponent"),
        dated_by="game_date",
        dated_keys=("game_key",),
        sorted_by=("team", "game_key"),
    )


def team_docs_table(window: int = WINDOW) -> Table:
    """Return the table of each team's latest form, used for scoring. Each window has its own."""
    name = "team_docs" if window == WINDOW else f"team_docs_{window}"
    return Table(
        name, schemas.team_docs_schema(window), _DOCUMENT_KEY, sorted_by=_DOCUMENT_KEY
    )


def document_log_table(window: int = WINDOW) -> Table:
    """Return the change log table: every document written by a refresh, with its change type."""
    docs_table = team_docs_table(window)
    column_types = dict(
        refresh_no=INT, team_doc_id=TEXT, change_kind=TEXT, previous_game_date=DATE
    )
    column_types |= {field.name: field.dataType for field in docs_table.schema}
    key = "refresh_no", *docs_table.key
    return Table(
        f"{docs_table.name}_log", schemas.build_typed_schema(**column_types), key
    )


def snapshot_table(window: int = WINDOW) -> Table:
    """Return the table of each team's latest feature row."""
    schema = schemas.snapshot_schema(window)
    return Table(
        f"team_snapshots_{window}", schema, key=("team",), sorted_by=_DOCUMENT_KEY
    )


def training_table(as_of: date, window: int = WINDOW) -> Table:
    """Return the table for the training set snapshot taken on ``as_of``."""
    schema = schemas.model_game_schema(window)
    schema.add("season_game_number", INT).add("rest_days_difference", INT)
    return Table(
        f"training_set_{as_of:%Y%m%d}/window_{window}", schema, key=("game_key",)
    )
