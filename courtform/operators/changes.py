"""Compute and apply row-level changes between two snapshots of a keyed table.

A change is a full row with an `IS_NEW` flag: true for an insert, false for a delete. An update is
a delete plus an insert. Deletes retain all their columns, so any filter on a table can also be
pushed down to its changes before the two are merged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    lag,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from courtform.operators.frames import without_keys
from courtform.operators.latest import keep_latest
from courtform.operators.sieve import transform_flagged_keys, without_many_keys
from courtform.sources.scratch import materialize

IS_NEW = "is_new"
REVISION = "revision"

# Doubles within this tolerance are treated as equal, since summation order affects rounding.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Changes:
    """A materialized change set with insert and delete counts. Falsy when empty."""

    rows: DataFrame
    added: int
    removed: int

    @classmethod
    def of(cls, changes: DataFrame) -> Self:
        observation = Observation()
        metrics = count_if(IS_NEW).alias("added"), count_if(~col(IS_NEW)).alias(
            "removed"
        )
        return cls(
            materialize(changes.observe(observation, *metrics)), **observation.get
        )

    def __len__(self) -> int:
        return self.added + self.removed


def union_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union both snapshots, flagging each row's source with `IS_NEW`."""
    return new_df.withColumn(IS_NEW, lit(True)).unionByName(
        old_df.withColumn(IS_NEW, lit(False))
    )


def compute_changes(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute the changes from ``old_df`` to ``new_df``, which must have unique keys."""
    return effective(union_versions(old_df, new_df), key)


def effective(
    changes: DataFrame, key: Sequence[str], are_many: bool = False
) -> DataFrame:
    """Drop no-op changes, where a key's only row is replaced by an identical row.

    With ``are_many``, ``changes`` is scanned three times and only potential no-ops are shuffled.
    """
    columns_sql = ", ".join(f"`{name}`" for name in changes.columns if name != IS_NEW)
    if are_many:
        may_be_noop = expr(f"count(*) > 2 OR bit_xor(hash({columns_sql})) = 0")
        return transform_flagged_keys(
            changes, key, may_be_noop, partial(effective, key=key)
        )
    key_window = Window.partitionBy(*key).orderBy(IS_NEW)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version = struct(IS_NEW, "row")
    other_version = coalesce(
        lead(version).over(key_window), lag(version).over(key_window)
    )
    return (
        changes.selectExpr(*key, IS_NEW, f"struct({columns_sql}) AS row")
        .withColumns(
            {"other": other_version, "rivals": count("*").over(unbounded_window)}
        )
        .filter(f"NOT (rivals = 2 AND other.{IS_NEW} != {IS_NEW} AND other.row = row)")
        .select("row.*", IS_NEW)
    )


def compute_upsert_changes(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    are_many: bool = False,
) -> DataFrame:
    """Compute the changes from upserting ``incoming_df``, which must have unique keys.

    An incoming row applies only if it is newer by ``order`` than all existing rows for its key.

    With ``are_many``, keys whose incoming row is newer by the first ``order`` column skip the
    shuffle. Both inputs are then scanned three times, and ``existing_df`` must contain only keys
    present in ``incoming_df``.
    """
    latest_first = Window.partitionBy(*key).orderBy(*map(desc, order), IS_NEW)

    def filter_upserted_keys(rows: DataFrame) -> DataFrame:
        flagged_df = rows.withColumn("_wins", first(IS_NEW).over(latest_first))
        return flagged_df.filter("_wins").drop("_wins")

    if not are_many:
        return filter_upserted_keys(union_versions(existing_df, incoming_df))
    is_new, order_col = col(IS_NEW), col(order[0])
    is_not_newer = F.min(when(is_new, order_col)) <= F.max(when(~is_new, order_col))
    may_be_stale = is_not_newer | bool_or(is_new & order_col.isNull())
    return transform_flagged_keys(
        union_versions(existing_df, incoming_df),
        key,
        may_be_stale,
        filter_upserted_keys,
    )


def corrected(
    corrections: DataFrame, key: Sequence[str], rows: DataFrame, are_many: bool = False
) -> DataFrame:
    """Apply ``corrections`` to ``rows`` in `REVISION` order. This operation is idempotent.

    Set ``are_many`` if the corrections may be too large to broadcast. ``rows`` is then scanned
    twice but not shuffled, and corrections are shuffled only for keys changed more than once.
    """
    deduplicate = partial(keep_latest, key=key, order=[REVISION, IS_NEW])
    needs_dedup = (F.min(REVISION) < F.max(REVISION)) | (count_if(IS_NEW) > 1)
    latest_df = (
        transform_flagged_keys(corrections, key, needs_dedup, deduplicate)
        if are_many
        else deduplicate(corrections)
    )
    anti_join = without_many_keys if are_many else without_keys
    inserts_df = latest_df.filter(IS_NEW).drop(REVISION, IS_NEW)
    return anti_join(rows, corrections.select(*key)).unionByName(inserts_df)


def differing_columns(schema: StructType, old_col: str, new_col: str) -> Column:
    """Return the sorted names of fields that differ between two structs, compared null-safely."""

    def build_diff_expr(name: str) -> str:
        old_field = f"{old_col}.`{name}`"
        new_field = f"{new_col}.`{name}`"
        is_equal = f"{old_field} <=> {new_field}"
        if isinstance(schema[name].dataType, DoubleType):
            is_equal += f" OR abs({old_field} - {new_field}) <= {TOLERANCE}"
        return f"if({is_equal}, NULL, '{name}')"

    diff_sql = ", ".join(map(build_diff_expr, sorted(schema.names)))
    return expr(f"array_compact(array({diff_sql}))")
