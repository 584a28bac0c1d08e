"""Build the training set and assign train/test splits by game date."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from courtform.operators.changes import differing_columns
from courtform.operators.timeline import Timeline
from courtform.schemas import WINDOW, model_inputs

# Exclude the most recent games, since their scores may still be corrected.
SETTLING_DAYS = 7
TRAIN_SHARE = 0.7

_NUM_HASH_BUCKETS = 1_000_000


def training_set(features: DataFrame, timeline: Timeline, as_of: date) -> DataFrame:
    """Return home team rows older than `SETTLING_DAYS`, excluding each team's season opener.

    The opener follows the off-season, so its rest days would skew the model.
    """
    settled_games = features.filter(
        col("game_date") < as_of - timedelta(days=SETTLING_DAYS)
    )
    numbered = timeline.numbered(settled_games, "season_game_number", within=["season"])
    return numbered.filter("season_game_number > 1 AND is_home_team = 1").withColumn(
        "rest_days_difference", expr("incoming_rest_days - incoming_rest_days_opponent")
    )


def compare_training_sets(
    baseline: DataFrame, rebuilt: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Diff two training sets by game key, and flag the changes that would affect a model."""
    old = baseline.select("game_key", struct("*").alias("old"))
    joined = old.join(
        rebuilt.select("game_key", struct("*").alias("new")), "game_key", "full"
    )
    diff = joined.withColumn(
        "differing", differing_columns(baseline.schema, "old", "new")
    )
    change_kind = expr(
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
           WHEN size(differing) > 0 THEN 'changed' ELSE 'unchanged' END"""
    )
    model_columns_changed = arrays_overlap(
        "differing", lit(["spread", *model_inputs(window)])
    )
    return diff.select(
        "game_key",
        coalesce("new.game_date", "old.game_date").alias("game_date"),
        change_kind.alias("change_kind"),
        when(change_kind == "changed", array_join("differing", ",")).alias(
            "changed_columns"
        ),
        (change_kind.isin("added", "removed") | model_columns_changed).alias(
            "affects_model"
        ),
    )


def is_day_sampled(fraction: float, seed: str) -> Column:
    """Return a predicate that samples a ``fraction`` of game dates by hashing the date and seed."""
    return (
        pmod(xxhash64(lit(seed), "game_date"), lit(_NUM_HASH_BUCKETS))
        < fraction * _NUM_HASH_BUCKETS
    )


def assign_day_fold(num_folds: int, seed: str) -> Column:
    """Assign each game date a fold in ``[0, num_folds)`` by hashing the date and seed."""
    return pmod(xxhash64(lit(seed), "game_date"), lit(num_folds)).cast("int")


def split_by_day(
    df: DataFrame, train_fraction: float = TRAIN_SHARE, seed: str = "train"
) -> DataFrame:
    """Add ``data_split`` (``train`` or ``test``), keeping each date's games in the same split."""
    split = when(is_day_sampled(train_fraction, seed), "train").otherwise("test")
    return df.withColumn("data_split", split)
