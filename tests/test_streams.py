"""Tests that streaming results match batch results for any arrival order and across restarts."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from courtform.jobs.live_form import LIVE_FORM
from courtform.jobs.merge import stored_rows
from courtform.jobs.publish import UPCOMING_GAMES, published_schedule
from courtform.jobs.tables import GAMES, PLAYER_BOX, REJECTS, team_docs_table
from courtform.models.catalog import import_models
from courtform.plans import assembly, audits, form, schedule, scoring, team_games
from courtform.queries.dataset import Dataset
from courtform.schemas import SPREAD_MODELS
from courtform.sources.inputs import InputTables
from courtform.streaming import loads, pages, requests
from tests.comparison import assert_same_table
from tests.conftest import Stopped
from tests.samples import (
    RELOADED_AT,
    add_file,
    make_box_page,
    make_corrections,
    make_df,
    make_game,
    make_league,
    make_listing,
    make_schedule_page,
)


@pytest.fixture
def inputs(spark, tmp_path) -> InputTables:
    return InputTables(spark, str(tmp_path / "arrivals"))


@pytest.fixture
def consume(inputs, tmp_path, stop_at):
    """Return a runner that restarts a stream for each batch and interrupts the last batch once."""

    def run_stream(start_query, batches: list[dict], failing_table: str) -> Dataset:
        for batch in batches:
            for table, rows in batch.items():
                add_file(tmp_path / "arrivals", table, rows)
            if batch is batches[-1]:
                stop_at(failing_table)
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    start_query().awaitTermination()
            start_query().awaitTermination()
        return Dataset(inputs.spark, inputs.folder)

    return run_stream


def make_load_batches(seed: int, size: int = 90) -> list[dict]:
    """Split a synthetic league into two batches.

    Most corrections arrive after their games, but some arrive before them.
    """
    rng = random.Random(seed)
    originals = make_league(seed, size)
    batches = [{"games": [], "player_box": []} for _ in range(2)]
    for tables, first_batch_share in (
        (originals, 0.85),
        (make_corrections(seed, *originals), 0.2),
    ):
        for name, rows in zip(("games", "player_box"), tables):
            for row in rows + rows[:2]:
                batches[rng.random() > first_batch_share][name].append(row)
    return batches


def make_page_batches() -> list[dict]:
    early, late, dropped, malformed, shared = (
        date(2021, 3, day) for day in range(11, 16)
    )
    march = "2021_games-march"
    last_fetch = datetime(2021, 3, 9)
    keyless = make_listing(early, "AAA", "BBB").replace("csk", "x")

    def make_listings(*days):
        return [make_listing(day, "AAA", "BBB") for day in days]

    return [
        {
            "schedule_pages": [
                make_schedule_page(
                    march,
                    *make_listings(late, dropped, malformed, shared),
                    keyless,
                    at=RELOADED_AT,
                ),
                make_schedule_page(
                    f"1_{march}", make_listing(shared, "AAA", "BBB", "55")
                ),
            ],
            "box_pages": [
                make_box_page(day, "AAA", "BBB")
                for day in (early, dropped, malformed, shared)
            ],
        },
        {
            "schedule_pages": [make_schedule_page(march, *make_listings(dropped))],
            "box_pages": [
                make_box_page(late, "AAA", "BBB"),
                make_box_page(
                    malformed, "AAA", "BBB", without="line_score", at=RELOADED_AT
                ),
                make_box_page(shared, "AAA", "BBB", players=2, at=RELOADED_AT),
                make_box_page(early, "AAA", "BBB", at=RELOADED_AT, status=503),
            ],
        },
        {
            "schedule_pages": [
                make_schedule_page(
                    march,
                    keyless,
                    *make_listings(early, late, malformed),
                    at=last_fetch,
                )
            ],
        },
    ]


def test_player_stream_matches_batch(store, inputs, consume):
    def start_query():
        return loads.maintain_players(store, inputs.stream("player_box"))

    dataset = consume(start_query, make_load_batches(1), PLAYER_BOX.name)
    assert_same_table(stored_rows(store, PLAYER_BOX), dataset.raw.players)


def test_lineup_stream_matches_batch(store, inputs, consume):
    def start_query():
        return loads.maintain_lineups(store, inputs.stream("player_box"))

    dataset = consume(start_query, make_load_batches(2), loads.LINEUPS.name)
    assert_same_table(
        stored_rows(store, loads.LINEUPS), team_games.lineup_stats(dataset.raw.players)
    )


def test_live_form_drops_team_when_its_only_game_is_reassigned(store, inputs, consume):
    def start_query():
        return loads.maintain_live_form(store, inputs.stream("games"))

    batches = make_load_batches(3)
    mislabeled_game = {**batches[1]["games"][0], "home_team_name": "Typo"}
    batches[0]["games"].append(
        {**mislabeled_game, "load_datetime": datetime(2020, 1, 1)}
    )
    dataset = consume(start_query, batches, LIVE_FORM.name)
    expected = form.get_latest_monthly_form(
        form.monthly_form(dataset.perspective, dataset.timeline)
    )
    assert_same_table(stored_rows(store, LIVE_FORM), expected)


def test_in_order_games_update_live_form_incrementally(
    store, inputs, consume, monkeypatch
):
    def start_query():
        return loads.maintain_live_form(store, inputs.stream("games"))

    days = [date(2020, 1, 1) + timedelta(days=offset) for offset in range(100)]
    games = [
        make_game(
            f"G{day:%Y%m%d}",
            day,
            "Tourists",
            f"Guest {index % 7}",
            h_ff_pace=str(index),
        )
        for index, day in enumerate(days)
    ]
    games[-1]["visitor_team_name"] = "Newcomers"
    row_counts, original = [], form.monthly_form
    monkeypatch.setattr(
        form,
        "monthly_form",
        lambda df, timeline: row_counts.append(df.count()) or original(df, timeline),
    )
    batches = [{"games": games[:98], "player_box": []}, {"games": games[98:]}]
    dataset = consume(start_query, batches, LIVE_FORM.name)
    # The Tourists' last 20 games, all 14 of their opponent's, and the four new team-game rows.
    assert row_counts[-1] == 20 + 14 + 4
    expected = form.get_latest_monthly_form(
        original(dataset.perspective, dataset.timeline)
    )
    assert_same_table(stored_rows(store, LIVE_FORM), expected)


def test_load_count_stream_matches_batch(store, inputs, consume):
    def start_query():
        return loads.count_loads(
            store, inputs.stream("games"), inputs.stream("player_box")
        )

    dataset = consume(start_query, make_load_batches(5), loads.LOAD_COUNTS.name)
    expected = audits.load_counts(dataset.raw.game_loads, dataset.raw.player_loads)
    assert_same_table(store.read(loads.LOAD_COUNTS), expected)


def test_raw_tables_reflect_current_pages(store, inputs, consume):
    def start_query():
        fetches = inputs.stream("schedule_pages"), inputs.stream("box_pages")
        return pages.maintain_raw_tables(store, *fetches)

    linked_df = consume(start_query, make_page_batches(), PLAYER_BOX.name).linked_games
    games_df = stored_rows(store, GAMES).drop("load_datetime")
    home_points_by_day = {row.game_date.day: row.home_pts for row in games_df.collect()}
    assert home_points_by_day == {11: "101", 12: "101", 15: "55"}
    assert_same_table(
        games_df, assembly.build_game_rows(linked_df).drop("box_fetch_id")
    )
    players_df = stored_rows(store, PLAYER_BOX).drop("load_datetime")
    assert_same_table(players_df, assembly.player_rows(linked_df))
    assert_same_table(stored_rows(store, REJECTS), assembly.rejected(linked_df))


def test_page_stream_preserves_games_from_other_loads(spark, store, inputs, tmp_path):
    store.replace(
        GAMES,
        make_df(spark, [make_game("OLD", date(2020, 1, 1), "A", "B")], GAMES.schema),
    )
    for table, rows in make_page_batches()[0].items():
        add_file(tmp_path / "arrivals", table, rows)
    fetches = inputs.stream("schedule_pages"), inputs.stream("box_pages")
    pages.maintain_raw_tables(store, *fetches).awaitTermination()
    days = [row.game_date.day for row in stored_rows(store, GAMES).collect()]
    assert sorted(days) == [1, 13, 14, 15]


def test_published_schedule_reflects_current_pages(store, inputs, consume, tmp_path):
    today = date(2021, 3, 10)
    path = str(tmp_path / "upcoming")

    def start_query():
        fetches_df = inputs.stream("schedule_pages")
        return pages.maintain_schedule(
            store, fetches_df, today=lambda: today, path=path
        )

    dataset = consume(start_query, make_page_batches(), UPCOMING_GAMES)
    assert published_schedule(store).count() == store.spark.read.json(path).count() == 4
    expected = schedule.upcoming_games(dataset.pages.schedules, today)
    assert_same_table(published_schedule(store), expected)


def test_each_request_is_scored_exactly_once(spark, store, inputs, tmp_path, tiny_dir):
    sample_tables = InputTables(spark, tiny_dir)
    lookups = sample_tables.read("team_docs"), sample_tables.read("spread_models")
    matchups = sample_tables.read("matchups").toArrow().to_pylist()
    for offsets in ((0, 1), (), (2,)):
        for offset in offsets:
            add_file(tmp_path / "arrivals", "matchups", matchups[offset::3])
        stream_df = inputs.stream("matchups", files_per_batch=1)
        requests.answer_stream(store, stream_df, *lookups).awaitTermination()
    expected = scoring.answer_requests(sample_tables.read("matchups"), *lookups)
    assert_same_table(requests.read_answers(store), expected)


def test_scoring_stream_picks_up_store_updates_without_duplicate_predictions(
    spark, store, inputs, tmp_path, monkeypatch
):
    def update_lookups(streak: int, intercept: float) -> None:
        document = {"team_doc_id": "Owls", "streak_counter_is_win": streak}
        store.replace(
            team_docs_table(), make_df(spark, [document], team_docs_table().schema)
        )
        model = ("streak", intercept, [("incoming_is_win_streak", 1.0)])
        import_models(store, make_df(spark, [model], SPREAD_MODELS))

    def submit_request(index: int) -> None:
        request = dict(
            matchup_id=index, home_team="Owls", away_team="Owls", model_name="streak"
        )
        add_file(tmp_path / "arrivals", "matchups", [request])

    def append_then_refresh(table, df):
        original_append(table, df)
        if store.read(table).count() == 1:
            return update_lookups(2, 10.0)
        update_lookups(3, 20.0)
        monkeypatch.undo()
        raise Stopped(table.name)

    def serve_requests() -> None:
        stream_df = inputs.stream("matchups", files_per_batch=1)
        requests.serve_current_form(store, stream_df).awaitTermination()

    update_lookups(1, 0.0)
    for index in range(3):
        submit_request(index)
    original_append = store.append
    monkeypatch.setattr(store, "append", append_then_refresh)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        serve_requests()
    serve_requests()
    predictions = store.read(requests.SERVED_ANSWERS).collect()
    assert sorted(row.matchup_id for row in predictions) == [0, 1, 2]
    assert sorted(row.predicted_spread for row in predictions) == [1, 12, 23]
