"""Test contamination detection against brute-force containment over all document-item pairs."""

import re
from collections import Counter
from functools import cache

import pytest

from courtform.llm import queries
from courtform.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    make_documents_df,
    mutate_text,
    edge_case_rows,
    random_text,
    uses_python_udf,
    shingles,
    table,
    with_clashing_columns,
)

TEMPLATE = "which of the following statements is true"
BENCHMARK_ITEMS = [
    *((size, random_text(size, size)) for size in (5, 9, 14, 36, 37, 70, 300)),
    *((400 + seed, f"{TEMPLATE} {random_text(400 + seed, 12)}") for seed in range(5)),
    (500, "Quartz sphinx"),
    (500, "Quartz sphinx"),
    (None, random_text(903, 30)),
    (501, None),
    (502, "?!"),
]
TEXTS = [
    *(
        f"{random_text(600, 3000)}. {text.upper()}\n{random_text(601, 50)}"
        for _, text in BENCHMARK_ITEMS[:7]
    ),
    *(
        f"{random_text(602, 40)} {mutate_text(random_text(70, 70), seed, seed % 5)}"
        for seed in range(15)
    ),
    # Matching 8 of 10 shingles is exactly at the threshold; 7 of 10 is below it.
    random_text(14, 12),
    random_text(14, 11),
    " / break / ".join(map(" ".join, sorted(shingles(random_text(36, 36))))),
    f"{TEMPLATE} {random_text(603, 30)}",
    f"a quartz, sphinx and {random_text(9, 9)}",
    "sphinx quartz",
]
ROWS = [*enumerate(TEXTS), *edge_case_rows(), (None, random_text(37, 37))]


def brute_force_leaks(rows=ROWS, items=BENCHMARK_ITEMS) -> list[tuple]:
    leaks, cached_shingles = [], cache(shingles)
    for item_id, item_text in set(items):
        if width := min(len(re.findall(r"\w+", item_text or "")), 5):
            item_shingles = shingles(item_text, width)
            for doc_id, text in set(rows):
                overlap = len(item_shingles & cached_shingles(text, width))
                if 5 * overlap >= 4 * len(item_shingles):
                    leaks.append((doc_id, item_id, overlap / len(item_shingles), text))
    return leaks


@pytest.fixture(scope="module")
def inputs(spark):
    dfs = make_documents_df(spark, ROWS), table(
        spark, BENCHMARK_ITEMS, "item_id long, text string"
    )
    return with_clashing_columns(dfs[0]), dfs[1]


def test_finds_contamination_across_multiple_benchmark_blocks(inputs):
    result_df = find_contamination(*inputs, shingles_per_block=400)
    assert not uses_python_udf(result_df)
    assert_same_rows(
        result_df.drop("row_key").collect(), [leak[:3] for leak in brute_force_leaks()]
    )


def test_flag_and_drop_contaminated_match_brute_force(inputs):
    contaminated_texts = {text for *_, text in brute_force_leaks()}
    flagged_rows = flag_contaminated(*inputs).collect()
    assert_same_rows(
        [(row.doc_id, row.contaminated) for row in flagged_rows],
        [(doc_id, text in contaminated_texts) for doc_id, text in ROWS],
    )
    tied_row = next(
        row for row in flagged_rows if (row.text or "").startswith("a quartz")
    )
    assert (tied_row.n_items, tied_row.item_id, tied_row.containment) == (2, 9, 1.0)

    clean_df = drop_contaminated(*inputs)
    assert clean_df.columns == inputs[0].columns
    expected = [row for row in ROWS if row[1] not in contaminated_texts]
    assert_same_rows(clean_df.select("doc_id", "text").collect(), expected)


def test_empty_benchmark_drops_no_documents(inputs):
    assert drop_contaminated(inputs[0], inputs[1].limit(0)).count() == len(ROWS)


def test_query_counts_leaked_items_per_document(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    items = (
        queries.read_table(spark, small_dir, "benchmark")
        .select("item_id", "text")
        .collect()
    )
    leak_counts = Counter(doc_id for doc_id, *_ in brute_force_leaks(rows, items))
    result_df = queries.benchmark_leaks(spark, small_dir).select(
        "doc_id", "contaminated", "n_items"
    )
    assert leak_counts
    assert_same_rows(
        result_df.collect(),
        [(doc_id, doc_id in leak_counts, leak_counts[doc_id]) for doc_id, _ in rows],
    )
