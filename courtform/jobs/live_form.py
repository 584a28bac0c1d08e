"""Incrementally update each team's live form using only game results.

If all of a team's new games come after its last stored game, the update continues from its stored
state. That state is also checkpointed at the end of each month, so a late-arriving game or a
correction replays the team from the preceding checkpoint without reading earlier game partitions.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType

from courtform.jobs.merge import Backlog, merge_latest, replace_keys, scan, stored_rows
from courtform.jobs.tables import GAMES
from courtform.operators.changes import IS_NEW, compute_changes
from courtform.operators.frames import union_by_name, with_keys
from courtform.operators.lookup import LookupTable
from courtform.operators.skipping import build_in_filter_or_true
from courtform.plans import form
from courtform.plans.team_games import team_perspective
from courtform.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    average_columns,
    build_typed_schema,
)
from courtform.sources.scratch import materialize, scratch_scope
from courtform.sources.store import Store, Table

_FORM_FIELDS = {
    "team": TEXT,
    "games_played": LONG,
    "last_game_date": DATE,
    "streak_counter_is_win": INT,
    **dict.fromkeys(average_columns(metrics=form.LIVE_METRICS), DOUBLE),
    "recent_games": ArrayType(form.RECENT_GAME),
}
LIVE_FORM = Table(
    "live_team_form",
    build_typed_schema(**_FORM_FIELDS),
    key=("team",),
    sorted_by=("team",),
)
CHECKPOINTS = Table(
    "live_form_checkpoints",
    build_typed_schema(month=TEXT, **_FORM_FIELDS),
    key=("month", "team"),
    sorted_by=("month", "team"),
)
# The job maintains its own games table so it can run concurrently with the feature stream.
LIVE_GAMES = replace(GAMES, name="live_games")

_CHANGED_SIDES = Table(
    "changed_sides", build_typed_schema(team=TEXT, game_date=DATE, game_key=TEXT)
)


@scratch_scope()
def take_in_results(store: Store, games: DataFrame) -> None:
    """Upsert a batch of loaded games and update `LIVE_FORM`. This operation is idempotent.

    A reload that changes none of the columns used by the live form only updates `LIVE_GAMES`.
    """
    backlog = Backlog(store, _CHANGED_SIDES)
    if store.exists(CHECKPOINTS) and store.exists(_CHANGED_SIDES):
        merge_latest(
            store,
            LIVE_GAMES,
            games,
            note=lambda rows: backlog.add(_get_changed_sides(rows)),
        )
        if not backlog.is_clear():
            _recompute_team_form(store, backlog.pending())
    else:
        merge_latest(store, LIVE_GAMES, games)
        all_games = stored_rows(store, LIVE_GAMES)
        monthly_form = form.monthly_form(
            team_perspective(all_games), form.build_team_timeline(all_games)
        )
        replace_keys(store, CHECKPOINTS, None, monthly_form)
        replace_keys(
            store,
            LIVE_FORM,
            None,
            form.get_latest_monthly_form(stored_rows(store, CHECKPOINTS)),
        )
    backlog.clear()


def _get_changed_sides(changes: DataFrame) -> DataFrame:
    old_rows, new_rows = (
        form.select_live_form_columns(
            team_perspective(changes.filter(col(IS_NEW) == is_new))
        )
        for is_new in (False, True)
    )
    return compute_changes(old_rows, new_rows, ["game_key", "is_home_team"])


def _recompute_team_form(store: Store, changed_keys: DataFrame) -> None:
    """Recompute each affected team's checkpoints and live form from its earliest changed month."""
    team_keys = changed_keys.select("team")
    first_changes = changed_keys.groupBy("team").agg(
        expr("min(struct(game_date, game_key)) AS change")
    )
    last_game_expr = "struct(recent_games[0].game_date, recent_games[0].game_key)"
    team_state = materialize(
        first_changes.join(
            stored_rows(store, LIVE_FORM, team_keys), "team", "left"
        ).withColumns(
            {
                "since": form.month_label("change.game_date"),
                "is_late": expr(
                    f"recent_games IS NOT NULL AND change <= {last_game_expr}"
                ),
            }
        )
    )
    refresh_lookup = LookupTable(
        team_state.select("team", "since", "is_late"), ["team"]
    )
    candidate_rows = team_perspective(
        stored_rows(store, LIVE_GAMES, changed_keys.select("game_key"))
    )
    changed_rows = with_keys(candidate_rows, changed_keys.select("team", "game_key"))
    input_dfs = [
        form.build_carryover_sides(team_state.filter("NOT is_late")),
        refresh_lookup.join(changed_rows, "inner").filter("NOT is_late"),
    ]
    if not (replay_teams := team_state.filter("is_late").select("team")).isEmpty():
        input_dfs += _resume_from_checkpoints(
            store, replay_teams, refresh_lookup, changed_keys
        )

    team_games = materialize(form.select_live_form_columns(union_by_name(input_dfs)))
    monthly_form = materialize(
        form.monthly_form(team_games, form.build_team_timeline(team_games))
    )
    checkpoints = (
        refresh_lookup.join(monthly_form, "inner")
        .filter("month >= since")
        .select(CHECKPOINTS.schema.names)
    )
    changed_months = changed_keys.select(
        form.month_label("game_date").alias("month"), "team"
    )
    replace_keys(
        store,
        CHECKPOINTS,
        changed_months.union(checkpoints.select("month", "team")),
        checkpoints,
    )
    replace_keys(
        store, LIVE_FORM, team_keys, form.get_latest_monthly_form(monthly_form)
    )


def _resume_from_checkpoints(
    store: Store,
    replay_teams: DataFrame,
    refresh_lookup: LookupTable,
    changed_keys: DataFrame,
) -> list[DataFrame]:
    """Return each replayed team's last checkpoint before its changes, and its subsequent games."""

    def filter_to_replay_range(rows: DataFrame) -> DataFrame:
        needs_replay = col("is_late") & (form.month_label("game_date") >= col("since"))
        return refresh_lookup.join(rows, "inner").filter(needs_replay)

    checkpoints = stored_rows(store, CHECKPOINTS, replay_teams)
    initial_state = form.get_latest_monthly_form(
        refresh_lookup.join(checkpoints, "inner").filter("month < since")
    )
    game_dates = union_by_name(
        [checkpoints.selectExpr("team", "last_game_date AS game_date"), changed_keys]
    )
    team_filter = build_in_filter_or_true(
        replay_teams, "home_team_name", "visitor_team_name"
    )
    games = scan(
        store,
        LIVE_GAMES,
        filter_to_replay_range(game_dates).select("game_date"),
        lambda rows: rows.filter(team_filter),
    )
    return [
        form.build_carryover_sides(initial_state),
        filter_to_replay_range(team_perspective(games)),
    ]
