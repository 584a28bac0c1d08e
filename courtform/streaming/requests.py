"""Streaming jobs that score prediction requests as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courtform.jobs.predictions import score_requests
from courtform.plans.scoring import PREDICTION_COLUMNS, answer_requests
from courtform.schemas import DATE, DOUBLE, LONG, build_schema
from courtform.sources.store import Store, Table
from courtform.streaming.runner import start

_ANSWERS = "answers"
_ANSWER_TYPES = {"matchup_id": LONG, "predicted_spread": DOUBLE, "point_spread": DOUBLE}
_ANSWER_SCHEMA = build_schema(["matchup_id", *PREDICTION_COLUMNS], **_ANSWER_TYPES)
_FORM_DATES = {"home_form_date": DATE, "away_form_date": DATE}

SERVED_ANSWERS = Table(
    "served_answers",
    build_schema(
        ["matchup_id", *_FORM_DATES, *PREDICTION_COLUMNS],
        **_ANSWER_TYPES,
        **_FORM_DATES,
    ),
    key=("matchup_id",),
)
_STARTED_BATCH_MARKER = "begun_answer_batch"


def serve_current_form(
    store: Store,
    matchups: DataFrame,
    averages_from: str = "home",
    every: str | None = None,
) -> StreamingQuery:
    """Score each batch with the latest team documents and models, appending to `SERVED_ANSWERS`.

    The table version is recorded before each append, so a batch replayed after a restart is skipped
    if it already committed. Predictions are never duplicated or changed by a later refresh.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        marker = store.recall(_STARTED_BATCH_MARKER)
        version = store.version(SERVED_ANSWERS.name)
        if marker and marker["batch"] == batch_id and marker["version"] != version:
            return
        store.record(_STARTED_BATCH_MARKER, {"batch": batch_id, "version": version})
        store.append(SERVED_ANSWERS, score_requests(store, batch_df, averages_from))

    return start(
        matchups.writeStream.foreachBatch(process_batch),
        store,
        SERVED_ANSWERS.name,
        every,
    )


def answer_stream(
    store: Store,
    matchups: DataFrame,
    team_docs: DataFrame,
    models: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Score requests with static documents and models, writing to an exactly-once file sink."""
    writer = answer_requests(matchups, team_docs, models).writeStream.format("parquet")
    return start(
        writer.option("path", f"{store.root}/{_ANSWERS}"), store, _ANSWERS, every
    )


def read_answers(store: Store) -> DataFrame:
    """Read all predictions written by `answer_stream` so far."""
    return store.spark.read.schema(_ANSWER_SCHEMA).parquet(f"{store.root}/{_ANSWERS}")
