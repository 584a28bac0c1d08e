"""Extract game and player data from stored pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtform.jobs.tables import REJECTS
from courtform.operators import checks
from courtform.plans import assembly, audits, box_scores, schedule
from courtform.queries.dataset import FIRST_DAY, TODAY, Dataset
from courtform.schemas import REQUIRED_GAME_COLUMNS
from courtform.sources.inputs import InputTables
from courtform.sources.store import Store


def extract_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every game on the current schedule pages, including unplayed games."""
    return Dataset(spark, data_dir).listings


def completed_games(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: date = TODAY
) -> DataFrame:
    """Return the deduplicated finished games that an ingest of the date range would try to load."""
    listings = Dataset(spark, data_dir).listings.filter(
        schedule.is_listed_between(start, end)
    )
    return assembly.get_finished_games(listings)


def extract_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract both teams' first six period scores from each current box-score page."""
    return box_scores.line_scores(Dataset(spark, data_dir).box_pages)


def extract_period_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all period scores in long format, including overtimes beyond the games schema."""
    return box_scores.period_scores(Dataset(spark, data_dir).box_pages)


def extract_four_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract both teams' pace and efficiency rates from each current box-score page."""
    return box_scores.four_factors(Dataset(spark, data_dir).box_pages)


def extract_player_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each player's full-game stat line, with a starter flag."""
    return box_scores.extract_player_lines(Dataset(spark, data_dir).box_pages).drop(
        "stat_period"
    )


def extract_quarter_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract per-quarter player stat lines from the pages that have them."""
    fetches = InputTables(spark, data_dir).read("box_pages")
    return box_scores.extract_player_lines(
        box_scores.get_current_box_pages(fetches, box_scores.QUARTERS)
    )


def assemble_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a games table row for every finished game with a complete box-score page."""
    return assembly.build_game_rows(Dataset(spark, data_dir).linked_games)


def assemble_player_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player table rows for the games in `assemble_games`."""
    return assembly.player_rows(Dataset(spark, data_dir).linked_games)


def rejected_games(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Store and return rejected finished games with reasons. If ``strict``, raise on any reject."""
    store = Store.temporary(spark)
    store.replace(REJECTS, assembly.rejected(Dataset(spark, data_dir).linked_games))
    if strict:
        checks.fail_on_violations(
            store.read(REJECTS), "some finished games cannot be loaded"
        )
    return store.read(REJECTS)


def check_required(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count nulls per required column of finished listings. If ``strict``, raise on any null."""
    batch = schedule.filter_finished(Dataset(spark, data_dir).listings)
    if strict:
        checks.require_non_null(batch, REQUIRED_GAME_COLUMNS, "the batch")
    return checks.build_null_report(batch, REQUIRED_GAME_COLUMNS)


def missing_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished games never loaded, flagging those that need an explicit backfill range."""
    dataset = Dataset(spark, data_dir)
    return audits.missing_games(
        dataset.listings, dataset.raw.game_loads, dataset.pages.box_scores
    )
