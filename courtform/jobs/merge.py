"""Keyed reads and upserts whose cost scales with the size of the change rather than the table.

Updates and deletes are merge-on-read: instead of rewriting the base files, they are appended to a
small corrections table that `stored_rows` applies with an anti join. Corrections are compacted only
once they reach a set fraction of the table, which bounds the amortized rewrite cost of each one.

A table that is modified through this module must therefore also be read through it.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, least, lit, sequence
from pyspark.sql.types import StructType

from courtform.functions.dates import month_start
from courtform.operators.changes import (
    IS_NEW,
    REVISION,
    Changes,
    corrected,
    compute_changes,
    union_versions,
    compute_upsert_changes,
)
from courtform.operators.frames import align_to_schema, with_keys
from courtform.operators.latest import (
    DuplicateKeys,
    keep_latest,
    get_load_order_columns,
)
from courtform.operators.sieve import prefilter_by_keys, with_many_keys
from courtform.operators.skipping import (
    build_in_filter,
    build_in_filter_or_true,
    find_sparse_groups,
)
from courtform.operators.task_size import small_tasks
from courtform.schemas import BOOLEAN, LONG
from courtform.sources.scratch import materialize, scratch_scope
from courtform.sources.store import Store, Table

log = logging.getLogger(__name__)

# Compaction is considered after one large batch or many small ones. Corrections that have reached
# this fraction of the table's rows are compacted; otherwise they are at most merged into one folder.
COMPACTION_RATIO = 0.1
LARGE_BATCH_ROWS = 100_000
MAX_CORRECTION_FOLDERS = 32
# Up to this size, corrections use a plain join because Spark will broadcast them.
FEW_CORRECTION_BYTES = 256 << 10
# Up to this size, shuffling a table is cheaper than prefiltering it.
SMALL_TABLE_BYTES = 32 << 20
# Up to this row count, shuffling a whole batch is cheaper than finding the rows that need it.
SMALL_BATCH_ROWS = 10_000

KeyMatcher = Callable[[DataFrame, DataFrame], DataFrame]


def stored_rows(store: Store, table: Table, keys: DataFrame | None = None) -> DataFrame:
    """Return the table's current rows, optionally semi-joined to ``keys`` on all its columns.

    Month partitions that cannot match are pruned, and most row groups are skipped in partitions
    with few keys. A day with many new games and a few old corrections reads only one month in full.
    """
    if keys is None:
        return scan(store, table)
    return _lookup_rows(store, table, keys, with_keys, with_many_keys)


def read_candidate_rows(store: Store, table: Table, keys: DataFrame) -> DataFrame:
    """Like `stored_rows`, but allow a few extra rows to avoid a shuffle before joining ``keys``."""
    sort_col = next((name for name in table.sorted_by if name in keys.columns), None)
    if not sort_col or store.stored_bytes(table.name) <= SMALL_TABLE_BYTES:
        return stored_rows(store, table, keys)
    pushdown_filter = build_in_filter_or_true(keys.select(sort_col), sort_col)
    return scan(
        store,
        table,
        keys,
        lambda rows: prefilter_by_keys(rows.filter(pushdown_filter), keys),
    )


def read_rows_since(store: Store, table: Table, start_dates: DataFrame) -> DataFrame:
    """Read a date-partitioned table's current rows for each key, from that key's start date on.

    The result may include earlier rows. Partitions before the earliest start date are pruned.
    """
    date_col = table.dated_by
    last_month = store.last_month(table)
    if last_month is None:
        return stored_rows(store, table, start_dates.drop(date_col))
    # Corrections and irregular rows may be dated after the last month in the base files.
    month = least(month_start(date_col), lit(last_month))

    def match_by_month(rows: DataFrame, month_keys: DataFrame) -> DataFrame:
        rows_with_month = rows.withColumn("_month", month)
        return with_keys(
            rows_with_month, month_keys.withColumnRenamed(date_col, "_month")
        ).drop("_month")

    months = sequence(month, lit(last_month), expr("INTERVAL 1 MONTH"))
    return _lookup_rows(
        store,
        table,
        start_dates.withColumn(date_col, explode(months)),
        match_by_month,
        match_by_month,
    )


def scan(
    store: Store,
    table: Table,
    near: DataFrame | None = None,
    narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    is_narrow: bool = False,
) -> DataFrame:
    """Read current rows, filtered by ``narrow``, from at least the partitions covering ``near``.

    Set ``is_narrow`` if the filtered rows are few enough to shuffle when applying corrections.
    """
    # Read corrections first: after a concurrent compaction they are applied twice, which is safe.
    corrections = _read_pending_corrections(store, table)
    rows = narrow(store.read_files(table, near))
    if corrections is None:
        return rows
    use_prefilter = not is_narrow and _has_many_corrections(store, table)
    return corrected(narrow(corrections), table.key, rows, use_prefilter)


def corrections_table(table: Table) -> Table:
    """Return the table of changes not yet compacted into the base files of ``table``."""
    schema = StructType([*table.schema]).add(IS_NEW, BOOLEAN).add(REVISION, LONG)
    required = tuple(table.never_null())
    return Table(
        table.corrections_name, schema, required=required, sorted_by=table.sorted_by
    )


def has_no_data(store: Store, table: Table) -> bool:
    """Return whether the table has no base files and no corrections. Runs no Spark job."""
    return store.is_empty(table) and store.is_empty(corrections_table(table))


def is_known_unique(store: Store, table: Table) -> bool:
    """Return whether the table is empty or unchanged since its keys were verified as unique."""
    verified_version = store.recall(f"unique/{table.name}")
    return store.is_empty(table) or verified_version == store.version(table.name)


@scratch_scope()
def deduplicate(store: Store, table: Table) -> bool:
    """Keep the latest load per key, and return whether any duplicates were found.

    Rewrites the base partitions that contain duplicate keys. Once a table has been verified as
    unique, only rows added since then and rows sharing their keys are checked.
    """
    if is_known_unique(store, table):
        return False
    verified_version = store.recall(f"unique/{table.name}")
    keys = (
        None
        if verified_version is None
        else store.read_added(table, verified_version).select(*table.key)
    )
    rows = with_keys(store.read_files(table, near=keys), keys)
    with small_tasks(store.spark):
        duplicate_keys = DuplicateKeys.of(rows, table.key)
        log.info(
            "%s: checked %d rows for repeated keys",
            table.name,
            duplicate_keys.row_count,
        )
        duplicates = duplicate_keys.confirmed(rows)
        has_duplicates = duplicate_keys.hash_count > 0 and not duplicates.isEmpty()
    if has_duplicates:
        store.rewrite(table, duplicates, duplicate_keys.resolve)
    _mark_unique(store, table)
    return has_duplicates


@scratch_scope()
def merge_latest(
    store: Store,
    table: Table,
    batch: DataFrame,
    order: Sequence[str] | None = None,
    note: Callable[[DataFrame], None] = lambda changes: None,
    is_scan: bool = False,
) -> int:
    """Upsert a batch, keeping the latest row per key by ``order`` (load order by default).

    The result is independent of how rows are batched. Incoming rows that do not outrank the stored
    row are dropped, so merging a batch again writes nothing. If there are changes, the ``note``
    callback receives them before they are applied. Returns the number of rows written.

    The first batch is usually a full history. Set ``is_scan`` if the batch is cheap to re-read:
    deduplicating an initial or large batch then shuffles only the rows with duplicate keys.
    """
    order = order or get_load_order_columns(batch, table.key)
    incoming = align_to_schema(keep_latest(batch, table.key, order), table.schema)
    if has_no_data(store, table):
        if is_scan:
            incoming = _deduplicate_scan(table, batch, order)
        note(batch.withColumn(IS_NEW, lit(True)))
        with _preserve_uniqueness(store, table):
            return store.replace(table, incoming, source=batch if is_scan else None)
    if batch.isEmpty():
        return 0
    is_large_batch = is_scan and batch.count() > SMALL_BATCH_ROWS
    if is_large_batch:
        incoming = _deduplicate_scan(table, batch, order)
    incoming = materialize(incoming)
    existing = stored_rows(store, table, incoming.select(*table.key))
    if is_large_batch:
        existing = materialize(existing)
    if changes := Changes.of(
        compute_upsert_changes(existing, incoming, table.key, order, is_large_batch)
    ):
        note(changes.rows)
    return apply_changes(store, table, changes)


@scratch_scope()
def replace_keys(
    store: Store, table: Table, keys: DataFrame | None, rows: DataFrame
) -> int:
    """Replace the stored rows matching ``keys`` with ``rows``, or all rows if ``keys`` is None.

    With ``keys``, only rows that differ are written. Returns the number of rows written.
    """
    if keys is None or has_no_data(store, table):
        # Compact first, since replacing the rows and dropping their corrections cannot be atomic.
        compact_corrections(store, table)
        return store.replace(table, rows)
    changes = compute_changes(
        stored_rows(store, table, keys), align_to_schema(rows, table.schema), table.key
    )
    return apply_changes(store, table, Changes.of(changes))


def overwrite_rows(store: Store, table: Table, rows: DataFrame) -> int:
    """Like `replace_keys`, but skip the diff for ``rows`` known to differ from the stored ones."""
    if has_no_data(store, table):
        return store.replace(table, rows)
    superseded = stored_rows(store, table, rows.select(*table.key))
    return _append_corrections(store, table, union_versions(superseded, rows))


def apply_changes(store: Store, table: Table, changes: Changes) -> int:
    """Apply changes to a table atomically and return the number of rows written."""
    if not changes:
        return 0
    if (
        table.has_parts
        and not changes.removed
        and not _has_corrections_for(store, table, changes.rows)
    ):
        inserts = changes.rows.drop(IS_NEW)
        with _preserve_uniqueness(store, table):
            return store.rewrite(table, inserts.limit(0), inserts.unionByName)
    return _append_corrections(store, table, changes.rows)


def compact_corrections(store: Store, table: Table) -> int:
    """Merge corrections into the affected partitions, clear them, and return the rows written."""
    if (corrections := _read_pending_corrections(store, table)) is None:
        return 0
    keys = corrections.select(*table.key)
    use_prefilter = _has_many_corrections(store, table)
    match = with_many_keys if use_prefilter else with_keys
    superseded = match(store.read_files(table, near=keys), keys)
    apply_corrections = partial(
        corrected, corrections, table.key, are_many=use_prefilter
    )
    with _preserve_uniqueness(store, table):
        rows_written = store.rewrite(table, superseded, apply_corrections)
    store.clear(corrections_table(table))
    log.info("%s: folded in its corrections, writing %d rows", table.name, rows_written)
    return rows_written


def resolve_append_conflicts(store: Store, table: Table, rows: DataFrame) -> None:
    """Compact before appending ``rows`` if a pending correction with the same key would hide one."""
    if _has_corrections_for(store, table, rows):
        compact_corrections(store, table)


@dataclass(frozen=True)
class Backlog:
    """Tracks the keys for which a derived table is stale.

    Keys are added before their source rows change and cleared after the derived table is written,
    so a job that fails in between picks them up on its next run. Until the derived table's first
    full build, everything is considered pending and no keys are tracked.
    """

    store: Store
    table: Table

    def add(self, rows: DataFrame) -> None:
        """Mark the keys of ``rows`` as pending."""
        if self.store.exists(self.table):
            self.store.append(
                self.table, rows.select(*self.table.schema.names).distinct()
            )

    def pending(self) -> DataFrame | None:
        """Return the pending keys, or None if a full build is needed."""
        return self.store.read(self.table) if self.store.exists(self.table) else None

    def is_clear(self) -> bool:
        """Return whether the derived table is fully built and up to date."""
        return self.store.exists(self.table) and self.store.is_empty(self.table)

    def clear(self) -> None:
        """Mark the derived table as up to date."""
        if not self.is_clear():
            self.store.clear(self.table)


def _lookup_rows(
    store: Store,
    table: Table,
    keys: DataFrame,
    match: KeyMatcher,
    match_many: KeyMatcher,
) -> DataFrame:
    """Return the current rows selected by ``match``, pruning partitions and row groups by ``keys``.

    ``match_many`` is used instead when there are too many keys for an IN filter.
    """

    def scan_with_filter(key_subset: DataFrame, pushdown_filter: Column) -> DataFrame:
        return scan(
            store,
            table,
            key_subset,
            lambda rows: match(rows.filter(pushdown_filter), key_subset),
            is_narrow=True,
        )

    def scan_many_keys(key_subset: DataFrame) -> DataFrame:
        if store.stored_bytes(table.name) <= SMALL_TABLE_BYTES:
            return scan_with_filter(key_subset, lit(True))
        return scan(
            store,
            table,
            key_subset,
            lambda rows: match_many(rows, key_subset),
            is_narrow=True,
        )

    sort_col = next((name for name in table.sorted_by if name in keys.columns), None)
    if sort_col and not has_no_data(store, table):
        if (in_filter := build_in_filter(keys.select(sort_col), sort_col)) is not None:
            if keys.columns == [sort_col]:
                return scan(store, table, keys, lambda rows: rows.filter(in_filter))
            return scan_with_filter(keys, in_filter)
        month = table.month_of(keys)
        if month is not None and (
            sparse_months := find_sparse_groups(keys, month, sort_col)
        ):
            is_sparse = month.isin(sparse_months)
            sparse_keys = keys.filter(is_sparse)
            dense_keys = keys.filter(~is_sparse)
            sparse_rows = scan_with_filter(
                sparse_keys,
                build_in_filter_or_true(sparse_keys.select(sort_col), sort_col),
            )
            return sparse_rows.union(scan_many_keys(dense_keys))
        return scan_many_keys(keys)
    return scan_with_filter(keys, lit(True))


def _deduplicate_scan(table: Table, rows: DataFrame, order: Sequence[str]) -> DataFrame:
    with small_tasks(rows.sparkSession):
        duplicate_keys = DuplicateKeys.of(rows, table.key)
    return align_to_schema(duplicate_keys.resolve(rows, order), table.schema)


def _append_corrections(store: Store, table: Table, changes: DataFrame) -> int:
    corrections = corrections_table(table)
    revision = lit(store.version(corrections.name) + 1)
    rows_written = store.append(corrections, changes.withColumn(REVISION, revision))
    log.info("%s: wrote %d rows of corrections", table.name, rows_written)
    is_fragmented = len(store.folders(corrections.name)) >= MAX_CORRECTION_FOLDERS
    if is_fragmented or rows_written >= LARGE_BATCH_ROWS:
        pending = store.read(corrections)
        if pending.count() >= COMPACTION_RATIO * store.read_files(table).count():
            rows_written += compact_corrections(store, table)
        elif is_fragmented:
            rows_written += store.replace(corrections, pending.hint("rebalance"))
    return rows_written


def _read_pending_corrections(store: Store, table: Table) -> DataFrame | None:
    corrections = corrections_table(table)
    return None if store.is_empty(corrections) else store.read(corrections)


def _has_many_corrections(store: Store, table: Table) -> bool:
    return store.stored_bytes(table.corrections_name) > FEW_CORRECTION_BYTES


def _has_corrections_for(store: Store, table: Table, rows: DataFrame) -> bool:
    corrections = _read_pending_corrections(store, table)
    return (
        corrections is not None
        and not with_keys(corrections, rows.select(*table.key)).isEmpty()
    )


def _mark_unique(store: Store, table: Table) -> None:
    store.record(f"unique/{table.name}", store.version(table.name))


@contextmanager
def _preserve_uniqueness(store: Store, table: Table) -> Iterator[None]:
    """Keep a table marked unique across a write that adds no duplicate keys, avoiding a recheck."""
    was_unique = is_known_unique(store, table)
    yield
    if was_unique:
        _mark_unique(store, table)
