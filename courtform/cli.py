"""Run a job against a folder of input tables and a store."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from inspect import signature

from courtform.jobs import (
    backfill,
    daily,
    features,
    ingest,
    predictions,
    publish,
    training,
)
from courtform.jobs.ingest import Pages, parse_day
from courtform.jobs.storage import find_unused_folders
from courtform.models.catalog import import_models
from courtform.plans.raw import RawTables
from courtform.plans.schedule import SCHEDULE_DAYS
from courtform.plans.training import split_by_day
from courtform.queries.index import get_all_queries
from courtform.schemas import model_inputs
from courtform.session import build_session
from courtform.sources.inputs import InputTables
from courtform.sources.store import Store
from courtform.streaming import loads, pages, requests

Options = argparse.Namespace


def _run_setup(store: Store, inputs: InputTables, options: Options) -> None:
    """Import the raw tables, run the daily jobs and train the baseline model."""
    raw_tables = RawTables(inputs.read("games"), inputs.read("player_box"))
    daily.set_up(store, raw_tables, Pages.of(inputs), options.today)
    daily.summarize_artifacts(store, options.today).show(truncate=False)


def _run_daily(store: Store, inputs: InputTables, options: Options) -> None:
    """Publish the schedule, load new games and refresh the features."""
    daily.run_daily_jobs(store, Pages.of(inputs), options.today)


def _run_ingest(store: Store, inputs: InputTables, options: Options) -> None:
    """Load finished games, by default from the last stored day through yesterday."""
    date_range = options.start, options.end
    ingest.ingest(
        store,
        Pages.of(inputs),
        _get_run_timestamp(options),
        *date_range,
        options.strict,
    )


def _run_backfill(store: Store, inputs: InputTables, options: Options) -> None:
    """Backfill a date range month by month, resuming if interrupted."""
    date_range = options.start, options.end
    backfill.backfill(
        store,
        Pages.of(inputs),
        _get_run_timestamp(options),
        *date_range,
        options.months_per_step,
    )


def _run_dedupe(store: Store, _inputs: InputTables, _options: Options) -> None:
    """Deduplicate game and player rows, keeping the latest load of each."""
    ingest.deduplicate_raw_tables(store)


def _run_schedule(store: Store, inputs: InputTables, options: Options) -> None:
    """Publish the upcoming games as JSON."""
    schedule_pages = inputs.read("schedule_pages")
    print(
        publish.publish_schedule(
            store, schedule_pages, options.today, options.days, options.to
        )
    )
    if options.by_weekday is not None:
        publish.export_weekdays(
            store, publish.published_schedule(store), options.by_weekday
        )


def _run_features(store: Store, _inputs: InputTables, options: Options) -> None:
    """Update the feature table and team documents."""
    features.update_features(store, options.window)


def _run_merge_batch(store: Store, inputs: InputTables, _options: Options) -> None:
    """Merge the input folder's game and player rows as one batch, and refresh the features."""
    features.take_in_loads(
        store, RawTables(inputs.read("games"), inputs.read("player_box"))
    )


def _run_audit(store: Store, _inputs: InputTables, options: Options) -> None:
    """Publish a diff of today's training set snapshot against a rebuild from the raw tables."""
    audit = training.audit_training_set(
        store, features.read_raw_tables(store), options.today
    )
    print(
        store.publish(
            f"audits/{options.today}", audit.write.format("parquet"), options.to
        )
    )


def _run_evaluate(store: Store, inputs: InputTables, _options: Options) -> None:
    """Evaluate predictions served by the request stream against subsequent game results."""
    served_predictions = inputs.read("matchups").join(
        store.read(requests.SERVED_ANSWERS), "matchup_id"
    )
    predictions.grade_answers(
        store, served_predictions, features.read_raw_tables(store).games
    )


def _run_unused_report(store: Store, _inputs: InputTables, options: Options) -> None:
    """Publish a CSV report of unused folders in the store."""
    print(
        publish.export(
            store, "unused_folders", find_unused_folders(store), "csv", path=options.to
        )
    )


def _run_freeze(store: Store, _inputs: InputTables, options: Options) -> None:
    """Save a dated snapshot of today's training set."""
    training.freeze_training_set(store, options.today)


def _run_train(store: Store, _inputs: InputTables, options: Options) -> None:
    """Train and save a model on today's training set snapshot."""
    training_df = training.read_training_set(store, options.today)
    inputs = options.input or model_inputs(
        training.get_frozen_window(store, options.today)
    )
    kwargs = {"name": options.name} if options.name else {}
    if options.kind == "linear":
        training.train_linear_model(store, training_df, inputs, **kwargs)
    elif options.kind == "forest":
        training.train_forest(store, training_df, inputs, **kwargs)
    elif options.kind == "classifier":
        training.train_classifier(store, split_by_day(training_df), inputs, **kwargs)
    else:
        training.tune_regressor(store, split_by_day(training_df), inputs, **kwargs)


def _run_import(store: Store, inputs: InputTables, _options: Options) -> None:
    """Import the input folder's models, and its documents for teams not yet in the store."""
    import_models(store, inputs.read("spread_models"))
    predictions.import_documents(store, inputs.read("team_docs"))


def _run_predict(store: Store, inputs: InputTables, options: Options) -> None:
    """Score all prediction requests using the stored team documents and models."""
    print(
        predictions.publish_predictions(store, inputs.read("matchups"), path=options.to)
    )


def _run_forecast(store: Store, _inputs: InputTables, options: Options) -> None:
    """Predict the published games with every saved model."""
    print(predictions.publish_forecast(store, options.to))


_STREAMS = {
    "pages": (pages.maintain_raw_tables, ["schedule_pages", "box_pages"], []),
    "schedule": (pages.maintain_schedule, ["schedule_pages"], []),
    "players": (loads.maintain_players, ["player_box"], []),
    "features": (loads.maintain_features, ["games", "player_box"], []),
    "lineups": (loads.maintain_lineups, ["player_box"], []),
    "live-form": (loads.maintain_live_form, ["games"], []),
    "load-counts": (loads.count_loads, ["games", "player_box"], []),
    "requests": (requests.serve_current_form, ["matchups"], []),
    "fixed-requests": (
        requests.answer_stream,
        ["matchups"],
        ["team_docs", "spread_models"],
    ),
}


def _run_stream(store: Store, inputs: InputTables, options: Options) -> None:
    """Run a streaming job over the files that arrive in the input folders."""
    start_query, stream_tables, static_tables = _STREAMS[options.job]
    streams = [inputs.stream(name, options.files_per_batch) for name in stream_tables]
    start_query(
        store, *streams, *map(inputs.read, static_tables), every=options.every
    ).awaitTermination()


def _run_query(store: Store, inputs: InputTables, options: Options) -> None:
    """Run a named query over the input tables and publish its result as Parquet."""
    query = get_all_queries()[options.name]
    date_args = {
        "today": options.today,
        "as_of": options.today,
        "run_at": _get_run_timestamp(options),
    }
    kwargs = {
        name: date_args[name]
        for name in signature(query).parameters
        if name in date_args
    }
    writer = query(inputs.spark, inputs.folder, **kwargs).write.format("parquet")
    print(store.publish(f"queries/{options.name}", writer, options.to))


def _parse_date_arg(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_run_timestamp(options: Options) -> datetime:
    return datetime.combine(options.today, datetime.now().time())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="courtform", description=__doc__)
    parser.add_argument("--store", required=True, help="folder that the jobs write to")
    parser.add_argument("--data", default=".", help="folder of input tables")
    parser.add_argument(
        "--today", type=_parse_date_arg, default=date.today(), help="YYYY-MM-DD"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, handler: Callable, publishes: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if publishes:
            subparser.add_argument(
                "--to", metavar="PATH", help="where to publish from now on"
            )
        return subparser

    add_command("setup", _run_setup)
    add_command("daily", _run_daily)

    ingest_parser = add_command("ingest", _run_ingest)
    ingest_parser.add_argument("--start", type=_parse_date_arg)
    ingest_parser.add_argument("--end", type=_parse_date_arg)
    ingest_parser.add_argument(
        "--strict", action="store_true", help="fail if any game cannot be loaded"
    )

    backfill_parser = add_command("backfill", _run_backfill)
    backfill_parser.add_argument("--start", type=_parse_date_arg, required=True)
    backfill_parser.add_argument("--end", type=_parse_date_arg, required=True)
    backfill_parser.add_argument(
        "--months-per-step", type=int, default=backfill.MONTHS_PER_STEP
    )

    add_command("dedupe", _run_dedupe)

    schedule_parser = add_command("schedule", _run_schedule, publishes=True)
    schedule_parser.add_argument("--days", type=int, default=SCHEDULE_DAYS)
    schedule_parser.add_argument(
        "--by-weekday",
        nargs="?",
        const="",
        metavar="PATH",
        help="also export each weekday",
    )

    add_command("features", _run_features).add_argument(
        "--window", type=int, help="games per average"
    )
    add_command("take", _run_merge_batch)
    add_command("freeze", _run_freeze)
    add_command("audit", _run_audit, publishes=True)

    train_parser = add_command("train", _run_train)
    train_parser.add_argument(
        "kind", choices=["linear", "forest", "classifier", "tuned"]
    )
    train_parser.add_argument("--name", help="name to save the model under")
    train_parser.add_argument(
        "--input", action="append", help="a column to learn from; repeatable"
    )

    add_command("import", _run_import)
    add_command("predict", _run_predict, publishes=True)
    add_command("forecast", _run_forecast, publishes=True)
    add_command("grade", _run_evaluate)
    add_command("unused", _run_unused_report, publishes=True)
    query_parser = add_command("query", _run_query, publishes=True)
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="by default, 1 GiB per core"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("courtform").setLevel(logging.INFO)
    spark = build_session()
    options.run(Store(spark, options.store), InputTables(spark, options.data), options)
