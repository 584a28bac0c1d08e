"""Test queries against their reference SQL, with history split into blocks, and on empty tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from courtform.queries import (
    daily,
    extraction,
    features,
    loading,
    modelling,
    profiling,
    publishing,
    scoring,
    streams,
)
from courtform.queries.index import get_all_queries
from courtform.queries.sql import build_statement
from courtform.sources.inputs import INPUT_SCHEMAS
from tests.comparison import assert_same_table, connect_duckdb
from tests.samples import add_file

STATEMENTS = {
    daily.daily_run: "documents_after_daily_run",
    extraction.extract_schedule: "listed_games",
    extraction.completed_games: "completed_games",
    extraction.extract_line_scores: "line_scores",
    extraction.extract_period_scores: "period_scores",
    extraction.extract_four_factors: "four_factors",
    extraction.extract_player_box: "whole_game_lines",
    extraction.extract_quarter_box: "quarter_lines",
    extraction.assemble_games: "assembled_games",
    extraction.assemble_player_box: "assembled_players",
    extraction.rejected_games: "rejected_games",
    extraction.check_required: "required_nulls",
    extraction.missing_games: "missing_games",
    features.team_perspective: "team_perspective",
    features.rest_days: "rest_days",
    features.lineup_stats: "lineup_stats",
    features.team_game_metrics: "team_game_metrics",
    features.win_streaks: "win_streaks",
    features.weighted_moving_averages: "moving_averages",
    features.model_game: "model_game",
    features.refresh_model_game: "refreshed_model_game",
    features.refresh_worklist: "refresh_worklist",
    features.team_snapshot: "team_snapshot",
    features.upsert_team_docs: "upserted_team_docs",
    features.team_doc_changes: "logged_documents",
    features.recency_rank: "recency_rank",
    features.feature_coverage: "feature_coverage",
    features.player_form: "player_form",
    features.opponent_adjusted_ratings: "adjusted_ratings",
    loading.daily_ingest: "ingested_games",
    loading.reload_date_range: "reloaded_games",
    loading.historical_backfill: "backfilled_months",
    loading.dedupe_games: "current_games",
    loading.dedupe_player_box: "current_players",
    loading.duplicate_audit: "duplicate_audit",
    loading.latest_day_games: "latest_day_games",
    loading.cast_games: "typed_games",
    loading.cast_player_box: "typed_players",
    loading.cast_failures: "unreadable_values",
    loading.load_consistency: "load_consistency",
    loading.resolve_load_requests: "resolved_requests",
    loading.page_manifest: "page_manifest",
    loading.month_chunks: "month_chunks",
    modelling.training_set: "training_set",
    modelling.audit_training_set: "training_set_changes",
    profiling.describe_numbers: "number_summaries",
    profiling.describe_text: "text_summaries",
    profiling.null_profile: "null_profile",
    profiling.correlation_pairs: "correlation_pairs",
    profiling.correlation_matrix: "correlation_matrix",
    profiling.rarest_spreads: "rarest_spreads",
    profiling.games_per_month_day: "games_per_month_day",
    profiling.drop_rare_spreads: "spread_frequencies",
    profiling.spread_histogram: "spread_histogram",
    profiling.spread_distribution: "spread_distribution",
    profiling.spread_density: "spread_density",
    profiling.pair_density: "pair_grids",
    profiling.slice_team_season: "busiest_team_wins",
    profiling.sort_by_feature: "wins_by_rating",
    profiling.window_size_comparison: "window_correlations",
    publishing.publish_upcoming_games: "upcoming_games",
    publishing.export_by_weekday: "weekday_exports",
    publishing.fixture_labels: "fixture_labels",
    publishing.unreadable_schedule_files: "unreadable_files",
    publishing.player_box_csv_round_trip: "players_after_csv",
    publishing.write_model_game_by_date: "features_per_date",
    scoring.model_catalog: "model_catalog",
    scoring.distinct_choices: "choices",
    scoring.matchup_features: "request_inputs",
    scoring.predict_spreads: "answers",
    scoring.predict_spreads_home_form: "home_form_answers",
    scoring.predict_all_pairings: "pairing_predictions",
    scoring.replay_matchups: "replayed_answers",
    scoring.backtest_stored_models: "model_errors",
    scoring.grade_served_predictions: "graded_answers",
    streams.stream_ingest: "assembled_games_with_counts",
    streams.stream_upcoming_games: "upcoming_games",
    streams.stream_model_game: "model_game",
    streams.stream_current_player_box: "current_players",
    streams.stream_lineup_stats: "lineup_stats",
    streams.stream_team_form: "live_team_form",
    streams.stream_load_counts: "load_counts",
    streams.stream_predict_spreads: "answers",
}
HISTORY_QUERIES = [
    features.rest_days,
    features.win_streaks,
    features.recency_rank,
    features.player_form,
    features.feature_coverage,
    modelling.training_set,
    profiling.window_size_comparison,
    streams.stream_team_form,
]
EMPTY_INPUT_ROW_COUNTS = {
    daily.initial_setup: 7,
    extraction.check_required: 6,
    loading.duplicate_audit: 2,
    profiling.approx_distinct_keys: 1,
    profiling.correlation_matrix: 16,
    profiling.correlation_pairs: 256,
    profiling.describe_numbers: 51,
    profiling.describe_text: 64,
    profiling.null_profile: 69,
    profiling.window_size_comparison: 26,
}

# Matches Python UDFs, Cartesian or nested loop joins, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"EvalPython|InPandas|InArrow|Cartesian|NestedLoop|Sort .*\n.*SinglePartition"
)


def name_of(query) -> str:
    return query.__name__


def expected_table(query, data_dir: str):
    return (
        connect_duckdb(data_dir)
        .sql(build_statement(STATEMENTS[query]))
        .to_arrow_table()
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_SCHEMAS:
        add_file(data_dir, table, [])
    return str(data_dir)


@pytest.fixture
def explained_writes(monkeypatch) -> None:
    """Print the physical plan of every DataFrame a job writes, including intermediate results."""

    def wrap_with_explain(write):
        return lambda writer, *args, **kwargs: writer._df.explain() or write(
            writer, *args, **kwargs
        )

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, wrap_with_explain(getattr(DataFrameWriter, method))
        )


@pytest.mark.usefixtures("explained_writes")
@pytest.mark.parametrize("query", STATEMENTS, ids=name_of)
def test_query_matches_reference_sql_and_has_scalable_plan(
    spark, small_dir, capsys, query
):
    result_df = query(spark, small_dir)
    result_df.explain()
    assert not UNSCALABLE_PLAN_PATTERN.search(capsys.readouterr().out)
    assert_same_table(result_df, expected_table(query, small_dir))


@pytest.mark.parametrize("query", HISTORY_QUERIES, ids=name_of)
def test_splitting_history_into_blocks_preserves_results(
    spark, tiny_dir, short_blocks, query
):
    assert_same_table(query(spark, tiny_dir), expected_table(query, tiny_dir))


@pytest.mark.parametrize("query", list(get_all_queries().values()), ids=name_of)
def test_query_handles_empty_tables(spark, empty_dir, query):
    assert len(query(spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        query, 0
    )
