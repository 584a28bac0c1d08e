"""Streaming ingestion of games and player lines, and maintenance of their derived tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courtform.jobs.features import take_in_loads
from courtform.jobs.ingest import merge_loads
from courtform.jobs.live_form import take_in_results
from courtform.jobs.merge import Backlog, replace_keys, stored_rows
from courtform.jobs.tables import PLAYER_BOX
from courtform.plans.audits import load_counts
from courtform.plans.raw import RawTables
from courtform.plans.team_games import lineup_stats
from courtform.schemas import DATE, DOUBLE, LONG, TEXT, build_typed_schema
from courtform.sources.store import Store, Table
from courtform.streaming.runner import start, start_micro_batch_query

LINEUPS = Table(
    "lineup_stats",
    build_typed_schema(
        game_key=TEXT,
        h_or_a=TEXT,
        game_date=DATE,
        starter_minutes_played_proportion=DOUBLE,
        bench_plus_minus=LONG,
    ),
    key=("game_key", "h_or_a"),
    dated_by="game_date",
    dated_keys=("game_key",),
    sorted_by=("game_key",),
)
LOAD_COUNTS = Table(
    "load_counts",
    build_typed_schema(
        table_name=TEXT,
        load_date=DATE,
        rows_loaded=LONG,
        late_rows=LONG,
        first_game_date=DATE,
        last_game_date=DATE,
    ),
    key=("table_name", "load_date"),
)

# The lineup stream has its own player table so it can run concurrently with the feature stream.
_LINEUP_PLAYERS = replace(PLAYER_BOX, name="lineup_players")
_CHANGED_LINEUPS = Table("changed_lineups", build_typed_schema(game_key=TEXT))


def maintain_players(
    store: Store, player_box: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert player lines, keeping the latest load for each key."""
    process_batch = partial(merge_loads, store, PLAYER_BOX)
    return start_micro_batch_query(store, "players", every, process_batch, player_box)


def maintain_features(
    store: Store, games: DataFrame, player_box: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update both raw tables, the feature table and the team documents."""

    def process_batch(games_batch_df: DataFrame, players_batch_df: DataFrame) -> None:
        take_in_loads(store, RawTables(games_batch_df, players_batch_df))

    return start_micro_batch_query(
        store, "features", every, process_batch, games, player_box
    )


def maintain_lineups(
    store: Store, player_box: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update `LINEUPS` by recomputing the games whose player lines have changed."""
    backlog = Backlog(store, _CHANGED_LINEUPS)

    def process_batch(batch_df: DataFrame) -> None:
        merge_loads(store, _LINEUP_PLAYERS, batch_df, _CHANGED_LINEUPS)
        if backlog.is_clear():
            return
        changed_games_df = backlog.pending()
        players_df = stored_rows(store, _LINEUP_PLAYERS, changed_games_df)
        replace_keys(store, LINEUPS, changed_games_df, lineup_stats(players_df))
        backlog.clear()

    return start_micro_batch_query(store, "lineups", every, process_batch, player_box)


def maintain_live_form(
    store: Store, games: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update each team's live form using only game results. See `jobs.live_form`."""
    return start_micro_batch_query(
        store, "live_form", every, partial(take_in_results, store), games
    )


def count_loads(
    store: Store, games: DataFrame, player_box: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update `LOAD_COUNTS`. State is only two rows per calendar day, so it is never evicted."""
    counts_writer = load_counts(games, player_box).writeStream.outputMode("complete")
    writer = counts_writer.foreachBatch(
        lambda counts_df, _batch_id: store.replace(LOAD_COUNTS, counts_df)
    )
    return start(writer, store, "load_counts", every)
