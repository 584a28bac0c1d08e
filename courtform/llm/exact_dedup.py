"""Exact deduplication using Patricia tries, which compare full texts rather than just hashes.

A text's trie key is its length and content hash, followed by all its bytes. Rows are sorted by that
prefix, so each prefix's subtree is complete before the next begins. When the trie exceeds its
memory budget, the completed subtrees are flushed to the task's output.

There are two passes. The first merges duplicates within each input partition, so that a text is
shuffled only once per partition. The second, partitioned by length and hash, selects the canonical
document from those local representatives. The other duplicates are then joined to their local
representative, without their text. The join key includes the input partition id, so even fully
identical rows stay distributed across tasks.
"""

import hashlib
import math
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    encode,
    is_valid_utf8,
    lit,
    lower,
    octet_length,
    spark_partition_id,
    translate,
    when,
    xxhash64,
)

from courtform.llm.batches import python_values
from courtform.llm.corpus import filter_kept_documents, row_key, text_or_empty
from courtform.llm.radix_trie import Node, MinIdRadixTrie
from courtform.sources.scratch import materialize

TRIE_BYTES = 4 << 20

# The first pass can flush an incomplete subtree, and does so above this multiple of the budget.
_HARD_LIMIT_MULTIPLIER = 8
_PREFIX = ">iq"
_PREFIX_BYTES = struct.calcsize(_PREFIX)


def lower_ascii(text: Column) -> Column:
    """Return the text as bytes with A-Z lowercased, preserving all others, even invalid UTF-8.

    Pure ASCII texts use Spark's much faster `lower`.
    """
    is_ascii = (octet_length(text) == F.length(text)) & is_valid_utf8(text)
    bytewise = translate(decode(text, "ISO-8859-1"), ascii_uppercase, ascii_lowercase)
    fast_path = when(is_ascii, lower(text).cast("binary"))
    return fast_path.otherwise(encode(bytewise, "ISO-8859-1"))


def find_canonical_documents(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = lower_ascii,
    keep_largest: bool = False,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Map each row to the canonical document among those with the same normalised text.

    The result has ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the
    normalised text) and ``row_key``. The smallest id is kept; with ``keep_largest`` the tries store
    negated ids, so the largest is kept. A null id is kept only if its group has no other id. Null
    and empty texts form one group. Duplicate rows are each counted, and exactly one row per group
    is ``kept``. Texts are compared in full, other columns are ignored, and empty input produces
    empty output.
    """
    sign = -1 if keep_largest else 1
    normalised = documents.select(
        normalise(text_or_empty()).cast("binary").alias("content"),
        row_key().alias("row_key"),
    )
    entries = normalised.withColumns(
        {
            "length": F.length("content"),
            "hash": xxhash64("content"),
            "owner": col("row_key"),
            "origin": spark_partition_id(),
            "copies": lit(1).cast("long"),
            "kept": lit(False),
            "sha256": lit(b""),
        }
    )

    def run_trie_pass(df: DataFrame, describe: Callable, **limits: int) -> DataFrame:
        merge_fn = partial(
            _merge_duplicates,
            describe=describe,
            sign=sign,
            trie_bytes=trie_bytes,
            **limits
        )
        sorted_df = df.sortWithinPartitions("length", "hash")
        return sorted_df.mapInArrow(merge_fn, entries.schema.toNullable())

    open_bytes = _HARD_LIMIT_MULTIPLIER * trie_bytes
    local_groups = run_trie_pass(entries, _emit_local_groups, open_bytes=open_bytes)
    merged = materialize(
        run_trie_pass(local_groups.repartition("length", "hash"), _emit_dedup_decisions)
    )

    representatives = merged.filter("copies > 0").drop("content", "length", "hash")
    join_keys = ["leader", "origin"]
    decisions = representatives.drop("kept").withColumnRenamed("row_key", "leader")
    duplicates = (
        merged.filter("copies = 0")
        .selectExpr("row_key", "kept", "owner AS leader", "origin")
        .join(decisions.dropDuplicates(join_keys), join_keys)
    )
    return representatives.unionByName(duplicates.drop("leader")).select(
        "row_key.doc_id",
        col("owner.doc_id").alias("keep_id"),
        col("copies").alias("group_size"),
        "kept",
        lower(F.hex("sha256")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one row per normalised text, with all its columns, using `find_canonical_documents`."""
    return filter_kept_documents(
        documents, find_canonical_documents(documents, **options)
    )


def _merge_duplicates(
    batches: Iterable[pa.RecordBatch],
    describe: Callable,
    sign: int,
    trie_bytes: int,
    open_bytes: float = math.inf,
) -> Iterator[pa.RecordBatch]:
    """Group rows by content in a trie and emit the output of ``describe`` for each terminal node.

    Rows with null content pass through. The trie is flushed between prefixes once it exceeds
    ``trie_bytes``, and within a prefix once it exceeds ``open_bytes`` plus the text's length.
    """
    trie, current_prefix, schema = MinIdRadixTrie(), None, None

    def flush_trie() -> pa.RecordBatch:
        rows = [row for string, node in trie.spill() for row in describe(string, node)]
        return pa.RecordBatch.from_pylist(rows, schema)

    for batch in batches:
        schema = schema or _with_nullable_fields(batch.schema)
        yield batch.filter(pc.is_null(batch["content"])).cast(schema)
        batch = batch.filter(pc.is_valid(batch["content"]))
        columns = batch.select(
            ["length", "hash", "content", "copies", "origin"]
        ).columns
        keys = zip(*(field.to_pylist() for field in batch["row_key"].flatten()))
        for length, content_hash, content, copies, partition_id, key in zip(
            *map(python_values, columns), keys
        ):
            prefix = struct.pack(_PREFIX, length, content_hash)
            doc_id = key[0]
            if trie.size > (
                open_bytes + length if prefix == current_prefix else trie_bytes
            ):
                yield flush_trie()
            current_prefix = prefix
            identifier = (doc_id is None, sign * (doc_id or 0), partition_id, key)
            trie.insert(prefix + content, identifier, copies)
    if trie.size:
        yield flush_trie()


def _emit_local_groups(string: bytes, node: Node) -> Iterator[dict]:
    """Emit the text once for the local representative, then a reference row for each duplicate.

    Reference rows are hashed by id and input partition to spread them across shuffle partitions.
    """
    length, content_hash = struct.unpack_from(_PREFIX, string)
    *_, partition_id, representative_key = node.owner
    content_fields = dict(
        content=string[_PREFIX_BYTES:], length=length, hash=content_hash
    )
    yield dict(
        content_fields,
        row_key=representative_key,
        origin=partition_id,
        copies=node.copies,
    )
    node.members.remove(node.owner)
    duplicate_fields = dict(
        owner=representative_key, origin=partition_id, length=-1, copies=0, kept=False
    )
    for _, signed_id, _, key in node.members:
        yield dict(duplicate_fields, row_key=key, hash=hash((signed_id, partition_id)))


def _emit_dedup_decisions(string: bytes, node: Node) -> Iterator[dict]:
    sha256 = hashlib.sha256(string[_PREFIX_BYTES:]).digest()
    decision = dict(owner=node.owner[-1], copies=node.copies, sha256=sha256)
    canonical_index = node.members.index(node.owner)
    for index, (*_, partition_id, key) in enumerate(node.members):
        yield dict(
            decision, row_key=key, origin=partition_id, kept=index == canonical_index
        )


def _with_nullable_fields(schema: pa.Schema) -> pa.Schema:
    key_type = pa.struct(
        [(field.name, field.type) for field in schema.field("row_key").type]
    )
    return pa.schema(
        (f.name, key_type if pa.types.is_struct(f.type) else f.type) for f in schema
    )
