"""Test exact deduplication against dictionary-based and SQL reference implementations."""

import hashlib
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtform.llm import exact_dedup, queries
from courtform.llm.exact_dedup import drop_exact_duplicates, find_canonical_documents
from courtform.llm.radix_trie import MinIdRadixTrie
from courtform.operators import lookup
from tests.comparison import assert_same_rows, assert_same_table
from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    random_text,
    table,
    with_clashing_columns,
)

ROWS = [
    *(
        (doc_id, "The SAME text" if doc_id % 2 else "the same TEXT")
        for doc_id in range(300)
    ),
    *((300 + doc_id, random_text(doc_id % 40, 20)) for doc_id in range(100)),
    (400, "Émile A"),
    (401, "Émile a"),
    (402, "émile a"),
    (403, random_text(901, 30)),
    *edge_case_rows(),
]


def group_duplicates(rows) -> dict[bytes, list]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return groups


@given(st.lists(st.text("ab", max_size=6).map(str.encode)))
def test_trie_tracks_min_id_and_count_per_string(strings):
    trie = MinIdRadixTrie()
    for i, string in reversed(list(enumerate(strings))):
        trie.insert(string, (i,), 1)
    actual = [(string, node.owner, node.copies) for string, node in trie.spill()]
    assert sorted(actual) == sorted(
        (s, (strings.index(s),), strings.count(s)) for s in set(strings)
    )
    assert trie.size == 0 and not list(trie.spill())


def make_entry(doc_id: int, content: bytes, partition_id: int = 0) -> dict:
    key = dict(doc_id=doc_id, text_hash=0)
    text_fields = dict(content=content, length=2, hash=7)
    return dict(
        text_fields, row_key=key, owner=key, origin=partition_id, copies=1, kept=False
    )


def run_first_pass(rows: list[dict], **limits: int) -> list[pa.RecordBatch]:
    batches = [pa.RecordBatch.from_pylist(rows)]
    emit = exact_dedup._emit_local_groups
    return list(
        exact_dedup._merge_duplicates(batches, emit, sign=1, trie_bytes=1, **limits)
    )


def test_partition_of_identical_texts_spills_in_bounded_batches():
    spills = run_first_pass(
        [make_entry(doc_id, b"ab") for doc_id in range(1000)], open_bytes=60_000
    )
    actual = pa.Table.from_batches(spills).to_pylist()
    assert max(map(len, spills)) <= 101 and sum(row["copies"] for row in actual) == 1000
    assert sorted(row["row_key"]["doc_id"] for row in actual) == list(range(1000))


def test_duplicates_from_different_partitions_get_distinct_shuffle_keys():
    spills = [
        batch
        for partition_id in range(5)
        for batch in run_first_pass([make_entry(1, b"ab", partition_id)] * 3)
    ]
    duplicates = [
        row for row in pa.Table.from_batches(spills).to_pylist() if not row["copies"]
    ]
    assert len(duplicates) == 10 and len({row["hash"] for row in duplicates}) == 5


def test_row_duplicated_across_partitions_is_kept_once(spark):
    df = spark.range(0, 900, numPartitions=4).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "if(id % 3 = 0, 'Same', string(id)) AS text",
    )
    result_df = find_canonical_documents(df, trie_bytes=500).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    expected = [
        (i, i, 1, True) if i % 3 else (None, None, 300, i == 0) for i in range(900)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_distinct_texts_with_same_length_and_hash_are_not_merged():
    rows = [
        make_entry(doc_id, content)
        for doc_id, content in enumerate([b"ab", b"ac", b"ab"])
    ]
    batches = [pa.RecordBatch.from_pylist([row]) for row in rows]
    merged = exact_dedup._merge_duplicates(
        batches, exact_dedup._emit_dedup_decisions, sign=1, trie_bytes=1
    )
    actual = pa.Table.from_batches(merged).to_pylist()
    assert {row["row_key"]["doc_id"]: row["owner"]["doc_id"] for row in actual} == {
        0: 0,
        1: 1,
        2: 0,
    }


@pytest.mark.parametrize(
    "choose, trie_bytes", [(min, 500), (max, exact_dedup.TRIE_BYTES)]
)
def test_finds_canonical_documents_with_and_without_spills(spark, choose, trie_bytes):
    df = with_clashing_columns(make_documents_df(spark, ROWS)).repartition(3)
    result_df = find_canonical_documents(
        df, keep_largest=choose is max, trie_bytes=trie_bytes
    )
    expected = []
    for content, ids in group_duplicates(ROWS).items():
        canonical_id = choose(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest, canonical_index = hashlib.sha256(content).hexdigest(), ids.index(
            canonical_id
        )
        expected += [
            (doc_id, canonical_id, len(ids), i == canonical_index, digest)
            for i, doc_id in enumerate(ids)
        ]
    assert_same_rows(result_df.drop("row_key").collect(), expected)


def test_keeps_one_row_per_text_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)
    df = with_clashing_columns(make_documents_df(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.columns == df.columns
    actual = group_duplicates(deduplicated_df.select("doc_id", "text").collect())
    assert actual == {
        content: [min((doc_id for doc_id in ids if doc_id is not None), default=None)]
        for content, ids in group_duplicates(ROWS).items()
    }


def test_query_matches_duckdb(spark, small_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_table(queries.exact_copies(spark, small_dir), expected)


def test_texts_differing_in_invalid_utf8_bytes_are_not_merged(spark):
    # Synthetic texts that are not valid UTF-8.
    texts = [b"a\xff", b"a\xfe", b"A\xfe", b"\xc3\x89A\xc3"]
    df = table(spark, enumerate(texts), "doc_id long, text binary")
    result_df = find_canonical_documents(
        df.selectExpr("doc_id", "string(text) AS text")
    )
    assert_same_rows(
        result_df.select("doc_id", "keep_id", "text_sha256").collect(),
        zip(
            range(4),
            [0, 1, 1, 3],
            (hashlib.sha256(text.lower()).hexdigest() for text in texts),
        ),
    )
