"""Factories for synthetic test data: games, player stat lines and HTML pages."""

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from html import escape
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtform import schemas
from courtform.operators.frames import create_local_df
from courtform.sources.inputs import INPUT_SCHEMAS

LOADED_AT = datetime(2021, 1, 1, 6)
RELOADED_AT = datetime(2021, 2, 1, 6)

_fetch_ids = count(1)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    tuples = [
        [*map(row.get, schema.names)] if isinstance(row, dict) else row for row in rows
    ]
    return create_local_df(spark, tuples, schema)


def add_file(input_dir: Path, table: str, rows: Sequence[dict]) -> None:
    """Add one Parquet file to an input table."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table])), path
    )


def make_game(
    key: str,
    day: date,
    home: str,
    away: str,
    home_pts="100",
    visitor_pts="90",
    **overrides,
) -> dict:
    """Build a raw game record with parseable rate columns."""
    return {
        "game_key": key,
        "game_date": day,
        "home_team_name": home,
        "home_abbr": home[:3].upper(),
        "home_pts": home_pts,
        "visitor_team_name": away,
        "away_abbr": away[:3].upper(),
        "visitor_pts": visitor_pts,
        "load_datetime": LOADED_AT,
        **dict.fromkeys(schemas.RATE_COLUMNS, "50.0"),
        **overrides,
    }


def make_player_line(
    game: dict,
    side: str,
    player: str,
    is_starter: bool,
    mp="24:00",
    plus_minus="+1",
    **overrides,
) -> dict:
    """Build a raw player stat line for ``game``."""
    return {
        "player_stat_key": f"{game['game_key']}|{player}|game",
        "game_key": game["game_key"],
        "game_date": game["game_date"],
        "h_or_a": side,
        "team_abbrev": game["home_abbr" if side == "h" else "away_abbr"],
        "stat_period": "game",
        "player": player,
        "player_key": player,
        "mp": mp,
        "plus_minus": plus_minus,
        "starter_flag": is_starter,
        "load_datetime": game["load_datetime"],
        **overrides,
    }


def make_lineups(game: dict) -> list[dict]:
    """Build stat lines for one starter and one reserve on each team in ``game``."""
    rng = random.Random(game["game_key"])

    def make_random_line(side: str, slot: int) -> dict:
        mp = f"{rng.randint(5, 40)}:30"
        plus_minus = str(rng.randint(-9, 9))
        return make_player_line(game, side, f"{side}{slot}", slot == 0, mp, plus_minus)

    return [make_random_line(side, slot) for side in "ha" for slot in range(2)]


def make_league(seed: int, size: int = 90) -> tuple[list[dict], list[dict]]:
    """Generate random games and stat lines, skewed toward one team and with some missing values."""
    rng = random.Random(seed)
    teams = ["Rovers", "Rovers", "Owls", "Pikes", "North/South", "North\\South"]
    games, players = [], []
    for i in range(size):
        day = date(2019, 5, 1) + timedelta(days=rng.randrange(120))
        rates = {name: f"{rng.uniform(1, 120):.1f}" for name in schemas.RATE_COLUMNS}
        points = [str(rng.randint(95, 105)) for _ in "ha"]
        game = make_game(f"G{i:03d}", day, *rng.sample(teams, 2), *points, **rates)
        if rng.random() < 0.08:
            game[rng.choice(["home_pts", "h_ff_pace", "a_ff_off_rtg"])] = "n/a"
        games.append(game)
        players += make_lineups(game)[: 3 if rng.random() < 0.1 else 4]
    return games, players


def make_corrections(
    seed: int, games: list[dict], players: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Generate an incremental load of updated, invalid, late-arriving and new records."""
    rng = random.Random(seed)
    reloaded = [{**row, "load_datetime": RELOADED_AT} for row in rng.sample(games, 4)]
    first, second, third, fourth = reloaded
    late_game = make_game(
        f"L{seed}", date(2019, 6, 3), "Owls", "Pikes", load_datetime=RELOADED_AT
    )
    new_game = make_game(
        f"N{seed}", date(2019, 10, 2), "Rovers", "Owls", load_datetime=RELOADED_AT
    )
    game_updates = [
        {**first, "home_pts": "60"},
        {**second, "visitor_pts": None},
        {**third, "home_team_name": "Renamed"},
        {**fourth, "game_date": fourth["game_date"] + timedelta(days=45)},
        late_game,
        new_game,
    ]
    revised, invalid, reassigned = (
        {**row, "load_datetime": RELOADED_AT} for row in rng.sample(players, 3)
    )
    player_updates = [
        {**revised, "plus_minus": "+30", "mp": "1:00"},
        {**invalid, "mp": None},
        {**reassigned, "game_key": rng.choice(games)["game_key"]},
        *make_lineups(late_game),
        *make_lineups(new_game),
    ]
    return game_updates, player_updates


def make_fetch(
    path: str, html: str | None, at: datetime = LOADED_AT, status: int | None = 200
) -> dict:
    """Build a page fetch record with a unique fetch ID."""
    return {
        "fetch_id": next(_fetch_ids),
        "page_path": path,
        "fetched_at": at,
        "status_code": status,
        "html": html,
    }


def box_path(day: date, home: str) -> str:
    return f"/boxscores/{day:%Y%m%d}{home}.html"


def make_listing(
    day: date, away: str, home: str, home_pts: str | None = "101", name: str = ""
) -> str:
    """Build an HTML schedule row. Pass ``home_pts=None`` for a game not yet played."""
    link = f'<a href="{box_path(day, home)}">Box</a>' if home_pts else ""
    return (
        f'<tr><th data-stat="date_game">{day:%a, %b} {day.day}, {day.year}</th>'
        '<td data-stat="game_start_time">7:30p</td>'
        f'<td data-stat="visitor_team_name" csk="{away}.0">Team {away}</td>'
        f'<td data-stat="visitor_pts">{"99" if home_pts else ""}</td>'
        f'<td data-stat="home_team_name" csk="{home}.1">{escape(name) or f"Team {home}"}</td>'
        f'<td data-stat="home_pts">{home_pts or ""}</td>'
        f'<td data-stat="box_score_text">{link}</td></tr>'
    )


def make_schedule_page(name: str, *listings: str, **fetch_kwargs) -> dict:
    """Build a fetch record for the schedule page ``/leagues/L_<name>.html``."""
    html = f'<table id="schedule"><tbody>{"".join(listings)}</tbody></table>'
    return make_fetch(f"/leagues/L_{name}.html", html, **fetch_kwargs)


def make_box_page(
    day: date, away: str, home: str, without: str = "", players: int = 6, **fetch_kwargs
) -> dict:
    """Build a fetch record for a box score page, omitting the table whose ID is ``without``."""
    headers = "<thead><tr><th>Summary</th></tr><tr><th>Team</th></tr></thead>"
    rates = "".join(f'<td data-stat="{rate}">50.5</td>' for rate in schemas.RATES)
    tables = {
        "line_score": headers
        + 2 * f"<tr>{4 * '<td>25</td>'}<td><strong>100</strong></td></tr>",
        "four_factors": headers + 2 * f"<tr>{rates}</tr>",
    }
    for team_abbr in (away, home):
        tables[f"box-{team_abbr}-game-basic"] = "".join(
            f'<tr><th data-stat="player" data-append-csv="{team_abbr}{slot}">Player {slot}</th>'
            '<td data-stat="mp">20:00</td><td data-stat="plus_minus">+2</td></tr>'
            for slot in range(players)
        )
    tables.pop(without, None)
    html = "".join(
        f'<table id="{name}">{rows}</table>' for name, rows in tables.items()
    )
    return make_fetch(box_path(day, home), html, **fetch_kwargs)
