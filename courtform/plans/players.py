"""Compute player form and summary statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    expr,
    inline,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from courtform.operators.quantiles import QUARTILES
from courtform.operators.rolling import with_run_length, with_weighted_averages
from courtform.operators.timeline import Timeline
from courtform.plans.box_scores import WHOLE_GAME
from courtform.plans.raw import typed_players
from courtform.schemas import incoming_columns

PLAYER_WINDOW = 10
PLAYER_METRICS = ("seconds_played", "pts", "plus_minus")

# Limits the rank error to 0.1% of the group's size.
_QUANTILE_ACCURACY = 1_000
# Sketches keep 2 ** 14 hashes: exact below that cardinality, with about 0.8% error above it.
_SKETCH_BITS = 14
_COUNTED_KEYS = {
    "stat_keys": "player_stat_key",
    "game_keys": "game_key",
    "player_keys": "player_key",
    "team_codes": "team_abbrev",
}


def build_player_timeline(player_box: DataFrame) -> Timeline:
    """Build a per-player timeline, splitting the histories of skewed player keys."""
    return Timeline(("player_key",), ("game_date", "player_stat_key")).fitted_to(
        player_box
    )


def player_form(
    players: DataFrame, timeline: Timeline, window: int = PLAYER_WINDOW
) -> DataFrame:
    """Compute each player's starter or bench streak and pre-game averages per game played."""

    def add_form(df: DataFrame) -> DataFrame:
        runs = with_run_length(df, timeline.window(), "starter_flag", "role_run")
        return with_weighted_averages(runs, timeline.window(), PLAYER_METRICS, window)

    base_cols = ["player_stat_key", "player_key", "game_date", "starter_flag"]
    appearances = typed_players(players).filter(
        f"has_played AND stat_period = '{WHOLE_GAME}'"
    )
    form = timeline.scan(
        appearances.select(*base_cols, *PLAYER_METRICS),
        add_form,
        look_back=window,
        run_of="starter_flag",
    )
    return form.select(
        *base_cols, "role_run", *incoming_columns(window, PLAYER_METRICS)
    )


def approximate_quartiles(players: DataFrame) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max per team and statistic."""
    percentiles = ", ".join(f"{percentile}D" for percentile in QUARTILES.values())
    summaries = ", ".join(
        f"""struct('{stat}' AS stat_name, count({stat}) AS value_count, min({stat}) AS min_value,
            max({stat}) AS max_value,
            percentile_approx({stat}, array({percentiles}), {_QUANTILE_ACCURACY}) AS quartiles)"""
        for stat in PLAYER_METRICS
    )
    return (
        typed_players(players)
        .groupBy("team_abbrev")
        .agg(expr(f"array({summaries}) AS stats"))
        .select("team_abbrev", inline("stats"))
        .filter("value_count > 0")
        .selectExpr(
            "team_abbrev",
            "stat_name",
            "value_count",
            "min_value",
            *(f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)),
            "max_value",
        )
    )


def approximate_key_counts(player_box: DataFrame) -> DataFrame:
    """Count rows and estimate distinct keys per month and for ``all``, in one scan.

    The monthly sketches are merged for the total. Theta sketches keep the smallest hashes, so
    estimates are unaffected by row order or duplicates.
    """
    monthly = player_box.groupBy(trunc("game_date", "month").alias("month")).agg(
        count("*").alias("row_count"),
        *(
            theta_sketch_agg(key, _SKETCH_BITS).alias(name)
            for name, key in _COUNTED_KEYS.items()
        ),
    )
    labels = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    # Ensure the total row exists even when the table is empty.
    zero_total = player_box.sparkSession.sql(
        "SELECT 'all' AS game_month, 0L AS row_count"
    )
    return (
        monthly.withColumn("game_month", labels)
        .unionByName(zero_total, allowMissingColumns=True)
        .groupBy("game_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
                for name in _COUNTED_KEYS
            ),
        )
    )
