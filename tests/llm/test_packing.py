"""Tests for sequence packing: exact token ID round trips and brute-force checks of the plan."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from courtform.llm import packing, queries
from courtform.llm.tokenizer import Encoder, get_tokenizer_path
from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    random_text,
    table,
    with_clashing_columns,
)

TOKENIZER_PATH = get_tokenizer_path(queries.PACKING_TOKENIZER)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "'s",
    "a",
    "The",
    "é",
    "1",
    ".",
    "🙂",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(TOKENIZER_PATH)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3)
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer_ids(encoder, ids_of, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_special_tokens_map_to_their_ids_unless_encoded_as_text(spark, ids_of):
    texts = [
        "<|endoftext|> b",
        "a <|endoftext|> b",
        "a  <|endoftext|>",
        "<|endoftext|>",
        "a b",
    ]
    manifest = (
        queries.build_packing_manifest(make_documents_df(spark, enumerate(texts)))
        .sort("doc_id")
        .collect()
    )
    assert ids_of(texts[1]) == [64, 220, 50256, 275]
    assert [chunk.ids_crc32 for chunk in manifest] == [
        zlib.crc32(np.array([*ids_of(text), 0], "<u4")) for text in texts
    ]

    literal_tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    literal_tokenizer.encode_special_tokens = True
    expected = [
        encoding.ids
        for encoding in literal_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        Encoder(TOKENIZER_PATH, names_as_text=True).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_packing_preserves_extra_columns_and_empty_input_yields_no_sequences(spark):
    chunks_df = packing.tokenize_and_chunk(
        make_documents_df(spark, [(1, "a b"), (2, "c")]), TOKENIZER_PATH
    )
    columns = [
        "serial",
        "rank",
        "run",
        "block",
        "crowd",
        "pieces",
        "tokens",
        "offset",
        "sequence_id",
    ]
    packed_df = packing.pack_chunks(
        chunks_df.withColumns(dict.fromkeys(columns, lit("mine")))
    )
    assert packed_df.sort("doc_id").select(columns).collect() == [
        (*["mine"] * 7, offset, 0) for offset in (0, 3)
    ]
    assert packing.assemble_sequences(packed_df).first().tokens == 5
    assert packing.assemble_sequences(packed_df.limit(0)).collect() == []


def test_other_tokenizers_encode_unsplit_text():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = ["Some  Words\nhere.", ""]
    encoded = Encoder(path).encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encoded.to_pylist() == [encoding.ids for encoding in expected]


@given(
    st.dictionaries(st.integers(1, 20), st.integers(0, 4), max_size=5),
    st.integers(0, 30),
)
def test_best_packing_minimizes_unused_capacity(counts, capacity):
    pattern = packing.find_best_packing(counts, capacity)
    choices = product(
        *(range(0, length * count + 1, length) for length, count in counts.items())
    )
    assert sum(pattern.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )
    assert pattern <= Counter(counts)


def test_plan_stays_small_for_huge_counts():
    counts = {length: 10**12 // (length + 300) for length in range(1, 1025)}
    plan = list(packing.plan_windows(counts, 1024))
    packed_counts = Counter()
    for pattern, num_windows in plan:
        assert sum(pattern.elements()) <= 1024
        packed_counts.update(
            {length: num_chunks * num_windows for length, num_chunks in pattern.items()}
        )
    total_tokens = sum(length * count for length, count in counts.items())
    assert packed_counts == counts and len(plan) < 3 * 1024
    assert 1024 * sum(num_windows for _, num_windows in plan) < 1.001 * total_tokens


def test_sequences_round_trip_all_token_ids(spark, ids_of):
    rows = [
        (doc_id, random_text(doc_id, 3 * doc_id)) for doc_id in range(40)
    ] + edge_case_rows()
    chunks_df = packing.tokenize_and_chunk(
        with_clashing_columns(make_documents_df(spark, rows)),
        TOKENIZER_PATH,
        capacity=64,
    )
    sequences = packing.assemble_sequences(
        packing.pack_chunks(chunks_df, 64), 64, pad_id=7
    ).collect()

    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        padding = 0 if sequence.tokens.bit_count() == 1 else 64 - sequence.tokens
        assert ids[sequence.tokens :] == [7] * padding
        for offset, length, doc_id, start in sequence.pieces:
            actual[doc_id, start, *ids[offset : offset + length]] += 1
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 64])
        for doc_id, text in rows
        for ids in [[*ids_of(text), 0]]
        for start in range(0, len(ids), 64)
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )


def test_skewed_doc_id_is_spread_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    chunks_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "0L AS start",
        "2L AS length",
        "id AS serial",
    )
    packed = (
        packing.pack_chunks(chunks_df, 8)
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert (
        max(Counter(chunk.task for chunk in packed if chunk.doc_id is None).values())
        < 250
    )
    assert sorted(chunk.serial for chunk in packed) == list(range(3000))
    positions = sorted((chunk.sequence_id, chunk.offset) for chunk in packed)
    assert positions == list(product(range(750), range(0, 8, 2)))


def test_positions_of_distinct_chunks_are_independent_of_input_order(spark):
    chunks_df = spark.range(300).selectExpr(
        "id AS doc_id", "0L AS start", "id % 7 + 1 AS length"
    )
    packed_df, repacked_df = (
        packing.pack_chunks(df, 8) for df in (chunks_df, chunks_df.repartition(3))
    )
    assert sorted(packed_df.collect()) == sorted(repacked_df.collect())


def test_rejects_chunks_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="length"):
        packing.pack_chunks(
            table(spark, [(1, 0, 9)], "doc_id long, start long, length long"), 8
        )


def test_query_packs_efficiently_and_checksums_token_ids(spark, small_dir, ids_of):
    texts = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids_by_doc = {doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in texts}
    sequences = defaultdict(list)
    for chunk in queries.packed_pieces(spark, small_dir).collect():
        token_ids = ids_by_doc[chunk.doc_id]
        assert chunk.doc_tokens == len(token_ids)
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))

    total_tokens = 0
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= 1024
        total_tokens += sum(lengths)
    assert (
        total_tokens
        == sum(map(len, ids_by_doc.values()))
        > 0.98 * 1024 * len(sequences)
    )
