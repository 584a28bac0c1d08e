"""Access to a directory of input tables and the derived tables shared across queries."""

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from courtform.jobs.ingest import Pages
from courtform.operators.timeline import Timeline
from courtform.plans import assembly, box_scores, form, schedule, team_games, training
from courtform.plans.raw import RawTables
from courtform.sources.inputs import InputTables
from courtform.sources.scratch import materialize
from courtform.sources.store import Store, Table

# Default dates for queries, which never read the system clock.
FIRST_DAY = date(1999, 10, 1)
TODAY = date(2021, 3, 10)
RUN_AT = datetime(2021, 3, 10, 6)
LAST_FEATURE_BUILD = datetime(2021, 1, 18)
LATER_REFRESHES = tuple(datetime(2021, 1, day) for day in (19, 20, 21))


class Dataset:
    """Query plans over one directory of tables. Plans are memoized; their data is not cached."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.inputs = InputTables(spark, folder)

    def working_copy(self, *tables: Table) -> Store:
        """Create a temporary store seeded with the given input tables."""
        store = Store.temporary(self.spark)
        for table in tables:
            store.adopt(table, self.inputs.path(table.name))
        return store

    @cached_property
    def pages(self) -> Pages:
        return Pages.of(self.inputs)

    @cached_property
    def listings(self) -> DataFrame:
        return schedule.listed_games(self.inputs.read("schedule_pages"))

    @cached_property
    def box_pages(self) -> DataFrame:
        return box_scores.get_current_box_pages(self.inputs.read("box_pages"))

    @cached_property
    def linked_games(self) -> DataFrame:
        games = materialize(assembly.get_finished_games(self.listings))
        return assembly.join_box_pages(games, self.box_pages)

    @cached_property
    def raw(self) -> RawTables:
        return RawTables(self.inputs.read("games"), self.inputs.read("player_box"))

    @cached_property
    def timeline(self) -> Timeline:
        return form.build_team_timeline(self.raw.game_loads)

    @cached_property
    def perspective(self) -> DataFrame:
        return team_games.team_perspective(self.raw.games)

    @cached_property
    def metrics(self) -> DataFrame:
        return team_games.team_game_metrics(self.raw.games, self.raw.players)

    @cached_property
    def features(self) -> DataFrame:
        return form.build_feature_table(self.raw, self.timeline)

    def training(self, as_of: date) -> DataFrame:
        return training.training_set(self.features, self.timeline, as_of)
