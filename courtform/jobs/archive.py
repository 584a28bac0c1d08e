"""Page lookups in a growing archive of fetched pages, without a full scan on every load.

A persisted index maps each page path to the files that contain it. It is updated incrementally,
so each file is indexed only once. File names are streamed through the Spark driver in chunks.
"""

import logging
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import concat_ws, unix_millis

from courtform.jobs.merge import stored_rows
from courtform.operators.frames import create_empty_df, create_local_df
from courtform.schemas import PAGES, build_schema
from courtform.sources.scratch import create_scratch_folder
from courtform.sources.store import Store, Table

log = logging.getLogger(__name__)

FILES_PER_READ = 5_000


@dataclass(frozen=True)
class PageIndex:
    """Index of the Parquet files in ``folder``, persisted in ``store`` under ``name``.

    Files are identified by path, size and modification time. Late-arriving files are therefore
    indexed regardless of timestamp, replaced files are reindexed, and deleted files are skipped.
    """

    store: Store
    name: str
    folder: str

    def extend(self) -> int:
        """Index new files and return their count. An interruption loses at most one chunk."""
        indexed_files = self.store.read(self._seen)
        count = 0
        for chunk in _chunk_files(
            self._listing().join(indexed_files, "file", "left_anti")
        ):
            entries = self._read(chunk).select("page_path", _file_identity()).distinct()
            self.store.append(self._entries, entries)
            files = create_local_df(
                self.store.spark, ([row.file] for row in chunk), self._seen.schema
            )
            count += self.store.append(self._seen, files.coalesce(1))
        log.info("%s: indexed %d new files", self.name, count)
        return count

    def read(
        self, wanted: DataFrame | Column, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the files that contain the requested pages and apply ``transform`` to their rows.

        Only files already indexed by `extend` are read. ``wanted`` is a DataFrame of ``page_path``
        values or a predicate on that column. ``transform`` must be row-wise: with many files, it is
        applied one chunk at a time and the results are materialized.
        """
        if isinstance(wanted, Column):
            entries = stored_rows(self.store, self._entries).filter(wanted)
        else:
            entries = stored_rows(self.store, self._entries, wanted)
        chunks = _chunk_files(
            self._listing().join(entries.select("file").distinct(), "file")
        )
        first_chunk = next(chunks, [])
        second_chunk = next(chunks, None)
        if second_chunk is None:
            return transform(self._read(first_chunk))
        path = f"{create_scratch_folder(self.store.spark)}/pages"
        for chunk in chain([first_chunk, second_chunk], chunks):
            transformed_df = transform(self._read(chunk))
            transformed_df.write.parquet(path, mode="append")
        return self.store.spark.read.schema(transformed_df.schema).parquet(path)

    @property
    def _entries(self) -> Table:
        table_options = dict.fromkeys(["dated_keys", "sorted_by"], ("page_path",))
        return Table(
            f"page_index/{self.name}",
            build_schema(["page_path", "file"]),
            **table_options,
        )

    @property
    def _seen(self) -> Table:
        return Table(f"indexed_files/{self.name}", build_schema(["file"]))

    def _listing(self) -> DataFrame:
        """List the folder's files as a DataFrame without opening them."""
        files = self.store.spark.read.format("binaryFile").load(self.folder)
        return files.select("path", _file_identity())

    def _read(self, files: list[Row]) -> DataFrame:
        if not files:
            return create_empty_df(self.store.spark, PAGES)
        escaped_paths = (
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in files
        )
        return self.store.spark.read.schema(PAGES).parquet(*escaped_paths)


def _file_identity() -> Column:
    mtime_ms = unix_millis("_metadata.file_modification_time")
    return concat_ws(" ", "_metadata.file_path", "_metadata.file_size", mtime_ms).alias(
        "file"
    )


def _chunk_files(files: DataFrame) -> Iterator[list[Row]]:
    rows = files.hint("rebalance").toLocalIterator()
    while chunk := list(islice(rows, FILES_PER_READ)):
        yield chunk
