"""Shared fixtures for the Spark session, stores and test data directories."""

import os
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from courtform.operators.timeline import BLOCK_ROWS_SETTING
from courtform.session import build_session
from courtform.sources.store import Store


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def table_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return table_folder("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return table_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return table_folder("sf0.1")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark session options for the duration of one test."""
    overridden_keys = []

    def set_option(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_option
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def short_blocks(configure) -> None:
    """Lower the block size so that even short histories are split into multiple blocks."""
    configure(BLOCK_ROWS_SETTING, "7")


@pytest.fixture
def stop_at(monkeypatch) -> Callable[[str], None]:
    """Return a function that injects a one-time failure just before a commit to the given name."""

    def inject_failure(target_name: str) -> None:
        original_record = Store.record

        def fail_or_record(store: Store, name: str, value) -> None:
            if name in (target_name, f"{target_name}/corrections"):
                monkeypatch.setattr(Store, "record", original_record)
                raise Stopped(target_name)
            original_record(store, name, value)

        monkeypatch.setattr(Store, "record", fail_or_record)

    return inject_failure


@pytest.fixture
def rows_written(monkeypatch) -> Counter:
    """Count the rows written to each table, including its corrections."""
    row_counts = Counter()
    original_stage = Store.stage

    def stage_and_count(store: Store, table, df):
        layout, row_count = original_stage(store, table, df)
        if row_count:
            row_counts[table.name.removesuffix("/corrections")] += row_count
        return layout, row_count

    monkeypatch.setattr(Store, "stage", stage_and_count)
    return row_counts


def corrupt_parquet_files(paths: Iterable[str | Path]) -> Callable[[], None]:
    """Corrupt Parquet files or directories so reads fail, and return a callback to restore them."""
    local_paths = [Path(unquote(urlparse(str(path)).path)) for path in paths]
    files = [
        file
        for path in local_paths
        for file in [path, *path.glob("*.parquet")]
        if file.is_file()
    ]
    assert files
    originals = {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}

    def write_files(corrupt: bool = False) -> None:
        for file, (content, mtime_ns) in originals.items():
            file.write_bytes(bytes(len(content)) if corrupt else content)
            os.utime(file, ns=(mtime_ns, mtime_ns))

    write_files(corrupt=True)
    return write_files
