"""Queries for summary statistics and chart data on the raw tables and the training set."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from courtform.operators import distributions, moments, profile
from courtform.operators.frames import union_by_name, repartition_for_parallelism
from courtform.operators.ordering import rank_top_n
from courtform.plans import exploration, players, raw
from courtform.queries.dataset import TODAY, Dataset
from courtform.schemas import incoming_columns
from courtform.sources.inputs import InputTables
from courtform.sources.scratch import materialize
from courtform.sources.store import Store, Table

_PLOT_COLUMNS = (
    "spread",
    "incoming_is_win_streak",
    "rest_days_difference",
    *incoming_columns(),
)


def describe_numbers(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per numeric training column."""
    return profile.describe_numbers(Dataset(spark, data_dir).training(as_of))


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, distinct count and mode for each string column in the raw tables."""
    inputs = InputTables(spark, data_dir)
    return _summarize_raw_tables(
        inputs, lambda df: profile.describe_text(repartition_for_parallelism(df))
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and completeness of each column in the raw tables."""
    return _summarize_raw_tables(InputTables(spark, data_dir), profile.null_profile)


def correlation_pairs(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Compute correlations among the spread and model inputs, in long format for a heatmap."""
    return moments.correlation_pairs(
        Dataset(spark, data_dir).training(as_of), _PLOT_COLUMNS
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Compute correlations among the spread and model inputs, as a square matrix for display."""
    return moments.correlation_matrix(
        Dataset(spark, data_dir).training(as_of), _PLOT_COLUMNS
    )


def rarest_spreads(
    spark: SparkSession, data_dir: str, as_of: date = TODAY, count: int = 30
) -> DataFrame:
    """Return the least frequent spreads in the training set as outlier candidates."""
    training_df = Dataset(spark, data_dir).training(as_of)
    counts_df = distributions.value_counts(training_df, ["spread"], "game_count")
    return rank_top_n(counts_df, ["game_count", "spread"], count, "rarity_rank")


def games_per_month_day(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Count training games by month and day of month."""
    return exploration.games_per_month_day(Dataset(spark, data_dir).training(as_of))


def drop_rare_spreads(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TODAY,
    min_count: int = 6,
    store: Store | None = None,
) -> DataFrame:
    """Store training rows with spread frequency >= ``min_count``; return all games with ``is_kept``."""
    training_df = materialize(Dataset(spark, data_dir).training(as_of))
    with_counts_df = distributions.with_frequency(training_df, "spread", "spread_count")
    flagged_df = with_counts_df.withColumn("is_kept", col("spread_count") >= min_count)
    output_table = Table(
        f"common_spreads_{as_of:%Y%m%d}", training_df.schema, key=("game_key",)
    )
    store = store or Store.temporary(spark)
    store.replace(
        output_table, flagged_df.filter("is_kept").select(training_df.columns)
    )
    return flagged_df.select("game_key", "spread", "spread_count", "is_kept")


def spread_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Count games in equal-width bins of the home spread."""
    games_df = raw.typed_games(Dataset(spark, data_dir).raw.games)
    return distributions.histogram(games_df, "home_spread", bins, "game_count")


def spread_distribution(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Compute box plot statistics for the training spreads: overall, per season and per month."""
    return exploration.spread_distribution(Dataset(spark, data_dir).training(as_of))


def spread_density(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Compute a kernel density estimate of the spread per season, for a violin plot."""
    training_df = Dataset(spark, data_dir).training(as_of)
    density_df = distributions.kernel_density(training_df, "spread", "season")
    return density_df.withColumnRenamed("point", "spread_point")


def pair_density(
    spark: SparkSession, data_dir: str, as_of: date = TODAY, bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram for each pair of non-opponent variables, excluding blowout wins."""
    training_df = Dataset(spark, data_dir).training(as_of)
    games_df = training_df.filter(col("spread") <= exploration.BLOWOUT_SPREAD)
    team_columns = [name for name in _PLOT_COLUMNS if "opponent" not in name]
    return distributions.pair_grid(games_df, team_columns, bins, "game_count")


def slice_team_season(
    spark: SparkSession,
    data_dir: str,
    season: int = 2019,
    team: str | None = None,
    spread_above: int = 0,
    spread_up_to: int = exploration.BLOWOUT_SPREAD,
) -> DataFrame:
    """Filter games by team, season and spread range. Defaults to the team with the most games."""
    games_df = exploration.filter_team_season(
        Dataset(spark, data_dir).metrics, season, team
    )
    return exploration.filter_by_spread(games_df, spread_above, spread_up_to)


def sort_by_feature(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TODAY,
    feature: str = "incoming_wma_20_off_rtg",
) -> DataFrame:
    """Rank home wins by ``feature``, excluding blowouts."""
    wins_df = exploration.filter_by_spread(Dataset(spark, data_dir).training(as_of))
    return exploration.rank_by_feature(wins_df, feature)


def window_size_comparison(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (10, 20)
) -> DataFrame:
    """Compare how well each moving average window size predicts the next spread, per metric."""
    data = Dataset(spark, data_dir)
    return exploration.compare_windows(data.metrics, data.timeline, windows)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the player table's distinct stat lines, games, players and teams, monthly and overall."""
    return players.approximate_key_counts(
        InputTables(spark, data_dir).read("player_box")
    )


def approx_player_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of players' playing time, points and plus/minus per team."""
    return players.approximate_quartiles(Dataset(spark, data_dir).raw.players)


def _summarize_raw_tables(
    inputs: InputTables, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_by_name(
        summarize(inputs.read(name)).select(lit(name).alias("table_name"), "*")
        for name in ("games", "player_box")
    )
