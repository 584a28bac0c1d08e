"""Test models against NumPy reference fits and check their accuracy on held-out days."""

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, expr

from courtform.jobs import training as jobs
from courtform.jobs.merge import stored_rows
from courtform.models import catalog, evaluation, trees
from courtform.models.linear import Moments
from courtform.plans.training import assign_day_fold, split_by_day
from courtform.queries import daily, modelling, profiling, scoring
from courtform.queries.dataset import TODAY, Dataset
from courtform.queries.sql import build_statement
from courtform.schemas import average_columns, model_inputs
from courtform.sources.scratch import materialize
from courtform.sources.store import Table
from tests.comparison import assert_same_rows, assert_same_table, connect_duckdb

INPUTS = model_inputs()


def query_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(sql).to_arrow_table().to_pandas()


def predict_least_squares(
    train: pd.DataFrame, test: pd.DataFrame, feature_cols=INPUTS
) -> np.ndarray:
    """Fit least squares on ``train`` and predict ``test``, imputing nulls with training means."""
    means = train[feature_cols].mean()
    x_train, x_test = (
        (pdf[feature_cols] - means).fillna(0).to_numpy(float) for pdf in (train, test)
    )
    weights = np.linalg.lstsq(x_train, train.spread - train.spread.mean(), rcond=1e-10)[
        0
    ]
    return train.spread.mean() + x_test @ weights


def area_under_curve(labels: pd.Series, scores) -> float:
    ranks = pd.Series(np.asarray(scores)).rank()[labels.to_numpy() == 1]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(labels) - len(ranks))


@pytest.fixture(scope="module")
def rows(small_dir) -> pd.DataFrame:
    return query_to_pandas(small_dir, build_statement("training_set"))


@pytest.fixture(scope="module")
def many_rows(spark, large_dir):
    return materialize(split_by_day(Dataset(spark, large_dir).training(TODAY)))


def split_train_test(scored_df) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = scored_df.toArrow().to_pandas()
    train = pdf[pdf.data_split == "train"]
    test = pdf[pdf.data_split == "test"]
    assert len(test) >= 2_000
    return train, test


@pytest.mark.parametrize("size", [1, 3, 300])
def test_fit_handles_constant_null_and_duplicate_features(spark, size):
    rng = np.random.default_rng(size)
    large_mean = 1e7 + rng.normal(size=size)
    small_scale = 1e-4 * rng.normal(size=size)
    pdf = pd.DataFrame({"far": large_mean, "tiny": small_scale})
    pdf = pdf.assign(
        twin=pdf.far, constant=0.1, empty=np.nan, gappy=rng.normal(size=size)
    )
    pdf["spread"] = pdf.far - 1e7 + 1e4 * pdf.tiny + rng.normal(size=size)
    pdf.loc[1::3, "gappy"] = np.nan
    feature_cols = list(pdf.columns[:-1])
    train_df = spark.createDataFrame(pdf).replace(float("nan"), None)

    model = Moments.of(train_df, feature_cols).fit()
    assert model.weights[3:5] == [0, 0] and model.fill_values[4] is None
    predicted = model.predict(train_df).toPandas().predicted_spread
    np.testing.assert_allclose(
        predicted, predict_least_squares(pdf, pdf, feature_cols), atol=1e-6
    )


def test_baseline_model_matches_least_squares_fit(spark, small_dir, rows):
    terms = modelling.train_spread_model(spark, small_dir).toPandas().set_index("term")
    assert set(terms.training_rows) == {len(rows)} and terms.weight["is_home_team"] == 0
    np.testing.assert_allclose(terms.fill_value[INPUTS], rows[INPUTS].mean())
    imputed = rows[INPUTS].fillna(terms.fill_value)
    predicted = imputed @ terms.weight[INPUTS] + terms.weight["intercept"]
    np.testing.assert_allclose(predicted, predict_least_squares(rows, rows), atol=1e-7)


def test_train_test_split_is_grouped_by_day_and_deterministic(spark, small_dir, rows):
    split = modelling.split_by_day(spark, small_dir).toPandas()
    assert sorted(split.game_key) == sorted(rows.game_key)
    days = split[["game_date", "data_split"]].drop_duplicates()
    assert days.game_date.is_unique
    assert abs((days.data_split == "train").mean() - 0.7) <= 2 / len(days) ** 0.5
    resplit_df = split_by_day(
        spark.createDataFrame(days[["game_date"]][::-1]).repartition(3)
    )
    assert_same_rows(resplit_df.collect(), days.itertuples(index=False))


def test_daily_errors_use_model_fitted_on_train_split(spark, small_dir, rows):
    errors_df = modelling.evaluate_spread_model(spark, small_dir)
    days = errors_df.toPandas().set_index("game_date").sort_index()
    is_train = rows.game_date.map(days.data_split) == "train"
    abs_errors = (rows.spread - predict_least_squares(rows[is_train], rows)).abs()
    baseline_errors = (rows.spread - rows[is_train].spread.mean()).abs()
    np.testing.assert_allclose(
        days.mae, abs_errors.groupby(rows.game_date).mean(), atol=1e-7
    )
    np.testing.assert_allclose(
        days.baseline_mae, baseline_errors.groupby(rows.game_date).mean()
    )
    assert evaluation.compute_test_mae(errors_df) == pytest.approx(
        abs_errors[~is_train].mean()
    )


def test_walk_forward_backtest_trains_on_earlier_months_only(spark, small_dir, rows):
    expected = []
    for month, test in rows.groupby(rows.game_date.map(lambda day: day.replace(day=1))):
        train = rows[rows.game_date < month]
        if len(train) >= 40:
            predictions = predict_least_squares(train, test), train.spread.mean()
            errors = [
                float((test.spread - predicted).abs().mean())
                for predicted in predictions
            ]
            expected.append((month, len(train), len(test), *errors))
    assert_same_rows(
        modelling.walk_forward_backtest(spark, small_dir).collect(), expected
    )


def test_feature_ranking_matches_brute_force_forward_selection(spark, small_dir, rows):
    def compute_rmse(cols):
        return float(
            np.sqrt(
                np.mean((rows.spread - predict_least_squares(rows, rows, cols)) ** 2)
            )
        )

    selected, expected = [], []
    while remaining := sorted(set(INPUTS[1:]) - set(selected)):
        selected.append(
            min(remaining, key=lambda name: compute_rmse([*selected, name]))
        )
        expected.append((len(selected), selected[-1], compute_rmse(selected)))
    assert_same_rows(
        modelling.select_model_inputs(spark, small_dir).collect(), expected
    )


def test_upcoming_games_are_scored_with_home_team_averages(spark, small_dir, rows):
    teams = query_to_pandas(small_dir, build_statement("team_snapshot")).set_index(
        "team"
    )
    expected = []
    for game in query_to_pandas(
        small_dir, build_statement("upcoming_games")
    ).itertuples():
        if not {game.home_team_name, game.visitor_team_name} <= set(teams.index):
            expected.append((game.game_key, "unknown_team", None, None))
            continue
        home = teams.loc[game.home_team_name]
        away = teams.loc[game.visitor_team_name]
        streaks = home.streak_counter_is_win, away.streak_counter_is_win
        features = [
            1,
            *streaks,
            *home[average_columns()],
            (away.game_date - home.game_date).days,
        ]
        (spread,) = predict_least_squares(
            rows, pd.DataFrame([features], columns=INPUTS)
        ).tolist()
        winner = game.home_team_name if round(spread, 1) > 0 else game.visitor_team_name
        expected.append((game.game_key, "ok", spread, winner))
    predictions_df = scoring.predict_upcoming(spark, small_dir)
    actual_df = predictions_df.select(
        "game_key", "status", "predicted_spread", "winner"
    )
    assert_same_rows(actual_df.collect(), expected)


def test_initial_setup_matches_individual_step_outputs(spark, small_dir):
    def query_after_load(name: str) -> pd.DataFrame:
        games = build_statement("games_after_daily_load")
        players = build_statement("players_after_daily_load")
        load_ctes = f"g AS ({games}), p AS ({players})"
        alias_ctes = "games AS (FROM g), player_box AS (FROM p)"
        return query_to_pandas(
            small_dir,
            f"WITH {load_ctes} FROM (WITH {alias_ctes} FROM ({build_statement(name)}))",
        )

    def get_count_and_date_range(pdf: pd.DataFrame) -> tuple:
        days = pd.to_datetime(pdf.game_date).dt.date
        return len(pdf), days.min(), days.max()

    train = query_after_load("training_set")
    tables = {
        "games": query_after_load("current_games"),
        "player_box": query_after_load("current_players"),
        "model_game": query_after_load("model_game"),
        "team_docs": query_after_load("team_snapshot"),
        "upcoming_games": query_to_pandas(small_dir, build_statement("upcoming_games")),
        "training_set": train,
    }
    mae = float((train.spread - predict_least_squares(train, train)).abs().mean())
    expected = [
        (name, *get_count_and_date_range(table), None) for name, table in tables.items()
    ]
    expected.append((jobs.BASELINE_MODEL, *get_count_and_date_range(train), mae))
    assert_same_rows(daily.initial_setup(spark, small_dir).collect(), expected)


def test_saved_models_are_upserted_by_name_and_round_trip(store, many_rows):
    jobs.train_linear_model(store, many_rows, INPUTS[:2])
    other = jobs.train_linear_model(store, many_rows, INPUTS[:3], "other")
    baseline = jobs.train_linear_model(store, many_rows, INPUTS)
    assert store.read(catalog.MODELS).count() == 2
    assert catalog.load_model(store, jobs.BASELINE_MODEL) == baseline
    assert catalog.load_model(store, "other") == other


def test_classifier_holdout_auc_is_comparable_to_least_squares(store, many_rows):
    scored_df = jobs.train_classifier(store, many_rows, INPUTS)
    train, test = split_train_test(scored_df)
    assert test.win_probability.between(0, 1).all()
    linear_auc = area_under_curve(test.is_win, predict_least_squares(train, test))
    assert area_under_curve(test.is_win, test.win_probability) >= linear_auc - 0.04

    reloaded = catalog.load_model(store, jobs.WIN_CLASSIFIER)
    assert reloaded.inputs == INPUTS
    assert_same_table(
        reloaded.predict(many_rows, "win_probability"), scored_df.drop("predicted_win")
    )


def test_model_search_is_accurate_without_test_set_leakage(store, many_rows):
    train, test = split_train_test(jobs.tune_regressor(store, many_rows, INPUTS))
    linear_mae = (test.spread - predict_least_squares(train, test)).abs().mean()
    assert (test.spread - test.predicted_spread).abs().mean() <= 1.02 * linear_mae
    results = (
        stored_rows(store, jobs.SEARCH_RESULTS).orderBy("validation_mae").collect()
    )
    assert len(results) >= 3 and results[0].is_chosen
    assert set(test.chosen_model) == {results[0].candidate}

    corrupted_df = many_rows.withColumn(
        "spread", expr("if(data_split = 'test', 500, spread)")
    )
    jobs.tune_regressor(store, corrupted_df.repartition(5), INPUTS)
    assert_same_rows(stored_rows(store, jobs.SEARCH_RESULTS).collect(), results)


def test_model_search_selects_forest_for_nonlinear_spread(many_rows):
    nonlinear_df = many_rows.withColumn(
        "spread", expr("if(abs(incoming_is_win_streak) > 2, 20, -20)")
    )
    assert evaluation.search_regressors(nonlinear_df, INPUTS[:3]).description in map(
        str, trees.FOREST_PARAM_GRID
    )


def test_cross_validation_is_grouped_by_day_and_best_forest_is_saved(store, many_rows):
    train_df = evaluation.get_train_rows(many_rows)
    errors = evaluation.search_regressors(train_df, INPUTS).errors
    pdf = train_df.withColumn(
        "fold", assign_day_fold(evaluation.NUM_FOLDS, "validation")
    ).toPandas()
    fold_maes = [
        (held_out.spread - predict_least_squares(pdf[pdf.fold != fold], held_out))
        .abs()
        .mean()
        for fold, held_out in pdf.groupby("fold")
    ]
    assert pdf.groupby("game_date").fold.nunique().max() == 1
    assert errors["least squares"] == pytest.approx(np.mean(fold_maes))
    assert len({errors[str(params)] for params in trees.FOREST_PARAM_GRID}) == len(
        trees.FOREST_PARAM_GRID
    )

    jobs.train_forest(store, many_rows.drop("data_split"), INPUTS)
    saved = catalog.load_model(store, jobs.NONLINEAR_MODEL)
    best_params = min(trees.FOREST_PARAM_GRID, key=lambda params: errors[str(params)])
    assert (saved.ensemble.getMaxDepth(), saved.training_rows) == (
        best_params.depth,
        many_rows.count(),
    )


def test_prediction_intervals_have_80_percent_holdout_coverage(many_rows):
    train, test = split_train_test(
        evaluation.with_prediction_intervals(many_rows, INPUTS)
    )
    np.testing.assert_allclose(
        test.predicted_spread, predict_least_squares(train, test), atol=1e-7
    )
    assert 0.77 <= test.spread.between(test.spread_low, test.spread_high).mean() <= 0.83
    rmse = np.sqrt(np.mean((test.spread - test.predicted_spread) ** 2))
    assert (test.spread_high - test.spread_low).mean() <= 3 * rmse


@pytest.mark.parametrize("fit", [trees.fit_spread_forest, trees.fit_win_classifier])
def test_tree_models_are_independent_of_parallelism(many_rows, monkeypatch, fit):
    def fit_and_predict(parallelism: int):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        scored_df = fit(many_rows, INPUTS, trees=2, depth=3).predict(many_rows)
        return scored_df.select("game_key", "predicted_spread").toArrow()

    assert_same_table(fit_and_predict(1), fit_and_predict(4))


@pytest.mark.parametrize(
    "query, holds",
    [
        (
            modelling.train_win_classifier,
            "predicted_win == (0.5 < win_probability <= 1)",
        ),
        (modelling.tune_spread_regressor, "-60 < predicted_spread < 60"),
        (modelling.prediction_intervals, "spread_low < predicted_spread < spread_high"),
    ],
)
def test_model_queries_score_every_training_game(spark, small_dir, rows, query, holds):
    scored = query(spark, small_dir).toPandas()
    assert sorted(scored.game_key) == sorted(rows.game_key)
    assert set(scored.data_split) == {"train", "test"} and scored.eval(holds).all()


def test_games_with_common_spreads_are_stored(spark, small_dir, rows, store):
    profiling.drop_rare_spreads(spark, small_dir, store=store)
    stored_df = store.read(
        Table(f"common_spreads_{TODAY:%Y%m%d}", jobs.training_table(TODAY).schema)
    )
    expected = rows[rows.groupby("spread").spread.transform("size") > 5]
    assert 0 < len(expected) < len(rows)
    assert sorted(row.game_key for row in stored_df.collect()) == sorted(
        expected.game_key
    )


def test_forecast_includes_every_model_for_every_game(
    spark, small_dir, store, tmp_path
):
    path = str(tmp_path / "forecast")
    forecast_df = scoring.forecast_all_models(spark, small_dir, store=store, path=path)
    assert forecast_df.count() == spark.read.json(path).count()
    is_trained = col("model_name").isin(jobs.BASELINE_MODEL, jobs.NONLINEAR_MODEL)
    imported = (
        connect_duckdb(small_dir)
        .sql(build_statement("imported_forecasts"))
        .to_arrow_table()
    )
    assert_same_table(forecast_df.where(~is_trained), imported)

    baseline_df = forecast_df.where(col("model_name") == jobs.BASELINE_MODEL).drop(
        "model_name"
    )
    assert_same_table(baseline_df, scoring.predict_upcoming(spark, small_dir))

    teams = query_to_pandas(small_dir, build_statement("team_snapshot")).set_index(
        "team"
    )
    games = forecast_df.where(
        f"model_name = '{jobs.NONLINEAR_MODEL}' AND status = 'ok'"
    ).toPandas()
    assert len(games) == baseline_df.where("status = 'ok'").count() > 0
    team_names = games.home_team_name, games.visitor_team_name
    home, away = (teams.loc[names].reset_index() for names in team_names)
    rest_diff = (
        pd.to_datetime(away.game_date) - pd.to_datetime(home.game_date)
    ).dt.days
    streaks = home.streak_counter_is_win, away.streak_counter_is_win
    features = np.column_stack(
        [np.ones(len(games)), *streaks, home[average_columns()], rest_diff]
    )
    features_df = spark.createDataFrame(pd.DataFrame(features, columns=INPUTS)).replace(
        float("nan"), None
    )
    expected = (
        catalog.load_model(store, jobs.NONLINEAR_MODEL).predict(features_df).toPandas()
    )
    np.testing.assert_allclose(games.predicted_spread, expected.predicted_spread)
