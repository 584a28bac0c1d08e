"""Score matchups and historical games with stored models.

Models are stored as rows that list named inputs and their weights. Every supported input has an
index (``slot``) in one feature vector per matchup, so a single join and one expression score any
mix of linear models without row fan-out. Tree regressors have no weights; they are passed by name
in ``trees`` and score the rows with a matching ``model_name`` in the same pass.
"""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    nvl,
    replace,
    struct,
    to_date,
    transform,
    when,
)

from courtform.functions import verdicts
from courtform.functions.binding import let
from courtform.functions.keys import team_doc_id
from courtform.functions.numbers import finite
from courtform.models.trees import TreeModel
from courtform.operators.as_of import lookup_as_of
from courtform.operators.lookup import LookupTable
from courtform.schemas import WINDOW, average_columns, incoming_columns, model_inputs
from courtform.sources.scratch import materialize

# Legacy input names used by older models.
_LEGACY_STREAK_NAME = "opponent_incoming_is_win_streak"
_LEGACY_OPPONENT_SPELLING = "opponnent"

_SIDES = ("home", "away")

# The model catalog is maintained manually and does not grow with the data.
MAX_MODELS = 1_000

PREDICTION_COLUMNS = (
    "status",
    "predicted_spread",
    "point_spread",
    "winner",
    "loser",
    "message",
)

TreeModels = Mapping[str, TreeModel]
_NO_TREE_MODELS: TreeModels = MappingProxyType({})


def bind_models(
    models: DataFrame, window: int = WINDOW, trees: TreeModels = _NO_TREE_MODELS
) -> DataFrame:
    """Resolve model inputs to ``terms`` with a feature index (``slot``), null if unsupported."""

    def bind_term(term: Column) -> Column:
        name = term["input_name"]
        corrected_name = replace(name, lit(_LEGACY_OPPONENT_SPELLING), lit("opponent"))
        canonical_name = (
            when(name == _LEGACY_STREAK_NAME, "incoming_is_win_streak_opponent")
            .when(name.startswith("incoming_wma_"), corrected_name)
            .otherwise(name)
        )
        position = array_position(lit(model_inputs(window)), canonical_name).cast("int")
        # A trained model lacks a fill value only for inputs unseen in training, with zero weight.
        fill_value = lit(None)
        if "training_rows" in models.columns:
            fill_value = when(
                isnotnull("training_rows"), nvl(term["fill_value"], lit(0))
            )
        return struct(
            name.alias("input_name"),
            term["weight"].alias("weight"),
            fill_value.cast("double").alias("fill_value"),
            when(position > 0, position - 1).alias("slot"),
        )

    bound_models = models.select(
        "model_name", "intercept", transform("inputs", bind_term).alias("terms")
    )
    has_slots = expr("forall(terms, term -> term.slot IS NOT NULL)")
    has_weights = expr("forall(terms, term -> term.weight IS NOT NULL)")
    is_tree = col("model_name").isin(list(trees))
    return bound_models.withColumn("model_usable", has_slots & (has_weights | is_tree))


def build_input_catalog(
    models: DataFrame, averages_from: str = "away", window: int = WINDOW
) -> DataFrame:
    """Return one row per model input, with the side whose team document supplies it."""
    sources = {
        "is_home_team": "constant",
        "incoming_is_win_streak": "home",
        "incoming_is_win_streak_opponent": "away",
        "rest_days_difference": "both",
        **dict.fromkeys(incoming_columns(window), averages_from),
    }
    source = get(lit([sources[name] for name in model_inputs(window)]), "term.slot")
    return _explode_terms(bind_models(models, window)).select(
        "model_name",
        "input_no",
        "term.input_name",
        "term.weight",
        coalesce(source, lit("none")).alias("bound_to"),
        "model_usable",
    )


def with_current_form(
    matchups: DataFrame,
    forms: DataFrame,
    team_key: str = "team_doc_id",
    window: int = WINDOW,
) -> DataFrame:
    """Add ``home_form`` and ``away_form`` from one row per ``team_key``; null for unknown teams."""
    form_lookup = LookupTable(
        forms.select(col(team_key).alias("id"), _form_struct(window).alias("form")),
        ["id"],
    )
    return _with_both_forms(matchups, form_lookup)


def with_form_at_request(
    matchups: DataFrame, features: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Add each team's form after its last game before the request date, using an as-of join."""
    dated_matchups = matchups.withColumn("day", to_date("requested_at"))
    lookup_keys = dated_matchups.select(
        explode(array("home_team", "away_team")).alias("id"), "day"
    )
    history = features.withColumns(
        {
            "id": team_doc_id("team"),
            "day": col("game_date"),
            "form": _form_struct(window),
        }
    )
    forms = lookup_as_of(
        history, lookup_keys, "id", "day", ["game_key", "is_home_team"], "form"
    )
    return _with_both_forms(
        dated_matchups, LookupTable(materialize(forms), ["id", "day"])
    ).drop("day")


def with_named_model(
    df: DataFrame,
    models: DataFrame,
    window: int = WINDOW,
    trees: TreeModels = _NO_TREE_MODELS,
) -> DataFrame:
    """Join each row to its bound model on ``model_name``; unmatched rows get nulls."""
    return LookupTable(bind_models(models, window, trees), ["model_name"]).join(df)


def cross_join_models(df: DataFrame, bound_models: DataFrame) -> DataFrame:
    """Cross join rows with models. Raise ``ValueError`` if there are more than `MAX_MODELS`."""
    model_names = [
        name for (name,) in bound_models.select("model_name").take(MAX_MODELS + 1)
    ]
    if len(model_names) > MAX_MODELS:
        raise ValueError(f"cannot apply more than {MAX_MODELS} models to every row")
    exploded = df.withColumn(
        "model_name", explode(lit(model_names).cast("array<string>"))
    )
    return exploded.join(broadcast(bound_models), "model_name")


def get_input_values(matchups: DataFrame, averages_from: str = "away") -> DataFrame:
    """Return one row per matchup and model input, skipping unknown teams and models."""
    matched = matchups.filter("home_form IS NOT NULL AND away_form IS NOT NULL")
    return _explode_terms(
        matched.withColumn("_values", _matchup_values(averages_from))
    ).selectExpr(
        "matchup_id",
        "input_no",
        "term.input_name",
        "_values[term.slot] AS input_value",
        "term.slot IS NOT NULL AS is_bound",
    )


def score(
    matchups: DataFrame,
    averages_from: str = "away",
    trees: TreeModels = _NO_TREE_MODELS,
) -> DataFrame:
    """Add ``status`` and predictions to matchups already joined to both forms and a bound model.

    Models are trained on the home team's averages, but requests have always been served with the
    away team's (training-serving skew). ``averages_from`` selects which side to use.
    """
    status = expr("""CASE WHEN terms IS NULL THEN 'unknown_model'
           WHEN home_form IS NULL OR away_form IS NULL THEN 'unknown_team'
           WHEN NOT model_usable THEN 'bad_input'
           WHEN predicted_spread IS NULL THEN 'missing_value' ELSE 'ok' END""")
    has_both_forms = expr("home_form IS NOT NULL AND away_form IS NOT NULL")
    spread = col("point_spread")
    home = col("home_team")
    away = col("away_team")
    winner = verdicts.winner(spread, home, away)
    loser = verdicts.winner(spread, away, home)
    message = verdicts.prediction_message(winner, loser, spread, col("model_name"))
    feature_vector = _matchup_values(averages_from)
    scored = matchups.withColumn(
        "predicted_spread", when(has_both_forms, _apply_linear_model(feature_vector))
    )
    for name, model in trees.items():
        should_score = (
            has_both_forms & col("model_usable") & (col("model_name") == name)
        )
        scored = _apply_tree_model(scored, model, when(should_score, feature_vector))
    rounded = scored.withColumn(
        "point_spread", verdicts.point_spread(col("predicted_spread"))
    )
    return rounded.withColumns(
        {"status": status, "winner": winner, "loser": loser, "message": message}
    )


def answer_requests(
    matchups: DataFrame,
    team_docs: DataFrame,
    models: DataFrame,
    averages_from: str = "away",
    window: int = WINDOW,
    trees: TreeModels = _NO_TREE_MODELS,
    with_form_dates: bool = False,
) -> DataFrame:
    """Score each request in a batch or stream. Invalid requests get a status but no prediction."""
    enriched = with_current_form(matchups, team_docs, window=window)
    scored = score(
        with_named_model(enriched, models, window, trees), averages_from, trees
    )
    date_exprs = [
        f"{side}_form.game_date AS {side}_form_date"
        for side in _SIDES
        if with_form_dates
    ]
    return scored.selectExpr("matchup_id", *date_exprs, *PREDICTION_COLUMNS)


def compare_average_sources(matchups: DataFrame) -> DataFrame:
    """Compare predictions from the home team's averages with those served from the away team's."""
    served = score(matchups, "away").selectExpr(
        *matchups.columns,
        "point_spread AS served_point_spread",
        "winner AS served_winner",
    )
    return score(served, "home").selectExpr(
        "matchup_id",
        "status",
        "predicted_spread",
        "point_spread",
        "winner",
        "served_point_spread",
        "winner != served_winner AS winner_differs",
    )


def predict_pairings(
    pairs: DataFrame, snapshot: DataFrame, models: DataFrame
) -> DataFrame:
    """Score each distinct ``team`` and ``opponent`` pair with every usable model."""
    matchups = pairs.selectExpr("team AS home_team", "opponent AS away_team").distinct()
    enriched = with_current_form(
        matchups.filter("home_team != away_team"), snapshot, "team"
    ).dropna()
    return score(
        cross_join_models(enriched, bind_models(models).filter("model_usable")), "home"
    ).select(
        "home_team",
        "away_team",
        "model_name",
        "predicted_spread",
        "point_spread",
        "winner",
    )


def predict_fixtures(
    upcoming: DataFrame,
    snapshot: DataFrame,
    models: DataFrame,
    window: int = WINDOW,
    trees: TreeModels = _NO_TREE_MODELS,
) -> DataFrame:
    """Return each model's prediction and status per published game, using home team averages."""
    matchups = upcoming.selectExpr(
        "game_key",
        "game_date",
        "home_team_name AS home_team",
        "visitor_team_name AS away_team",
    )
    enriched = with_current_form(matchups, snapshot, "team", window)
    scoring_input = cross_join_models(enriched, bind_models(models, window, trees))
    return score(scoring_input, "home", trees).selectExpr(
        "game_key",
        "date(game_date) AS game_date",
        "home_team AS home_team_name",
        "away_team AS visitor_team_name",
        "model_name",
        "status",
        "predicted_spread",
        "point_spread",
        "winner",
    )


def backtest(training: DataFrame, models: DataFrame, window: int = WINDOW) -> DataFrame:
    """Compute each usable model's mean absolute error and bias on historical games, per season."""
    feature_vector = array(*model_inputs(window)).cast("array<double>")
    games = training.select("season", "spread", feature_vector.alias("_values"))
    error = _apply_linear_model(col("_values")) - col("spread")
    usable_models = bind_models(models, window).filter("model_usable")
    errors = cross_join_models(games, usable_models).withColumn("error", error)
    return errors.groupBy("model_name", "season").agg(
        count("error").alias("games_scored"),
        count_if(isnull("error")).alias("games_skipped"),
        avg(F.abs("error")).alias("mae"),
        avg("error").alias("bias"),
    )


def _with_both_forms(matchups: DataFrame, form_lookup: LookupTable) -> DataFrame:
    for side in _SIDES:
        matchups = form_lookup.join(matchups, id=f"{side}_team", form=f"{side}_form")
    return matchups


def _form_struct(window: int) -> Column:
    averages = array(*map(finite, average_columns(window))).alias("averages")
    return struct("game_date", expr("streak_counter_is_win AS streak"), averages)


def _matchup_values(averages_from: str) -> Column:
    """Build the feature vector, in `model_inputs` order, assuming the teams play each other next.

    Both teams rest until the same day, so the difference in rest days is the difference between
    their last game dates.
    """
    if averages_from not in _SIDES:
        raise ValueError(f"averages come from 'home' or 'away', not {averages_from!r}")
    return expr(
        f"""concat(array(1D, home_form.streak, away_form.streak), {averages_from}_form.averages,
            array(double(datediff(away_form.game_date, home_form.game_date))))"""
    )


def _apply_linear_model(feature_vector: Column) -> Column:
    """Apply the row's linear model to a feature vector; null if a required feature is missing."""

    def weighted_sum(inputs: Column) -> Column:
        def add_term(acc: Column, term: Column) -> Column:
            value = coalesce(get(inputs, term["slot"]), term["fill_value"])
            return acc + term["weight"] * value

        return aggregate("terms", lit(0.0), add_term)

    return col("intercept") + let(feature_vector, weighted_sum)


def _apply_tree_model(
    scored: DataFrame, model: TreeModel, feature_vector: Column
) -> DataFrame:
    """Set ``predicted_spread`` from a tree regressor where ``feature_vector`` is not null."""
    inputs = {
        name: get(feature_vector, get("terms", i)["slot"])
        for i, name in enumerate(model.inputs)
    }
    tree_scored = model.predict(scored.withColumns(inputs), "_from_trees")
    prediction = when(feature_vector.isNull(), col("predicted_spread")).otherwise(
        col("_from_trees")
    )
    return tree_scored.withColumn("predicted_spread", prediction).select(
        *scored.columns
    )


def _explode_terms(df: DataFrame) -> DataFrame:
    exploded = df.selectExpr("*", "posexplode(terms) AS (_index, term)")
    return exploded.withColumn("input_no", expr("_index + 1"))
