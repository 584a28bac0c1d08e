"""Detect benchmark contamination with a size-partitioned MinHash containment search.

A document contains an item if it has at least a threshold fraction of the item's word shingles.
Fixed-length signatures cannot detect this, since a short item and a long document have a Jaccard
similarity near 0. Instead, both are sketched by their smallest values under one hash function,
and the sketch length scales with the size of the set:

- Items are partitioned by size, in powers of two. A partition's sketches hold a few more values
  than its largest item is allowed to miss, so a document that contains an item always matches some.
- A document's sketch for a partition is all of its values up to that partition's maximum.

Candidate pairs that share enough values are verified against their full shingle sets. There are no
false negatives, and the corpus is never shuffled. Only built-in DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from courtform.llm.corpus import filter_by_row_keys, join_by_key, row_key, text_or_empty
from courtform.operators.frames import union_by_name
from courtform.sources.scratch import materialize

SHINGLES_PER_BLOCK = 4_000_000

_WORD = r"[\p{L}\p{M}\p{N}]+"
# Sketch values beyond the allowed misses. Requiring several matches filters out common phrases.
_SKETCH_MARGIN = 2


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs with exact ``containment`` >= ``threshold``.

    ``benchmark`` has ``item_id`` and ``text``. Words are lowercased runs of letters, marks and
    digits. An item with fewer than ``words`` words must match in full, and an item with no words
    or null text never matches. Duplicate documents and items produce a single pair, and each pair
    includes the ``row_key``. Texts are never truncated, other columns are ignored, and the result
    is empty if either input is empty.

    Shingles are counted up front so that items can be broadcast in blocks of about
    ``shingles_per_block`` shingles. The documents are searched once per block.
    """
    if not (0 < threshold <= 1 and words > 0):
        raise ValueError("threshold is above 0 and at most 1, and words is positive")
    items = materialize(
        benchmark.select("item_id", _extract_words().alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
        .withColumn("width", least(F.size("words"), lit(words)))
        .select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            "width",
            array_distinct(_shingle_hashes(col("width"), words)).alias("shingles"),
        )
    )
    total_shingles, widths = items.agg(
        F.sum(F.size("shingles")), collect_set("width")
    ).first()
    num_blocks = max(-(-(total_shingles or 0) // shingles_per_block), 1)
    item_block = pmod(xxhash64("item"), num_blocks)
    return union_by_name(
        _find_block_contamination(
            documents, items.filter(item_block == block), threshold, widths or [words]
        )
        for block in range(num_blocks)
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Annotate each row with a summary of its `find_contamination` matches.

    Adds ``contaminated``, the match count ``n_items``, and the ``item_id`` and ``containment`` of
    the item with the highest containment (smallest id on a tie). Clean rows get a null ``item_id``
    and zeros.
    """
    best_item = min_by("item_id", struct(-col("containment"), "item_id"))
    summary = (
        find_contamination(documents, benchmark, **options)
        .groupBy("row_key")
        .agg(
            lit(True).alias("contaminated"),
            count("*").alias("n_items"),
            best_item.alias("item_id"),
            F.max("containment").alias("containment"),
        )
    )
    flagged = join_by_key(documents, materialize(summary), "left")
    defaults = {"contaminated": False, "n_items": 0, "containment": 0.0}
    return flagged.withColumns(
        {name: coalesce(name, lit(defaults[name])) for name in defaults}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows matched by `find_contamination` and return the rest unchanged."""
    contaminated_keys = (
        find_contamination(documents, benchmark, **options).select("row_key").distinct()
    )
    return join_by_key(documents, materialize(contaminated_keys), "left_anti")


def _find_block_contamination(
    documents: DataFrame, items: DataFrame, threshold: float, widths: list[int]
) -> DataFrame:
    """Find the matches for one block of items, which must be small enough to broadcast."""
    candidates = materialize(
        _find_candidate_pairs(documents, _build_item_sketches(items, threshold), widths)
    )
    candidate_docs = filter_by_row_keys(documents, candidates)
    hashes = concat(*(_shingle_hashes(lit(width), width) for width in widths))
    doc_shingles = (
        _tokenize_documents(candidate_docs)
        .select("row_key", hashes.alias("held"))
        .dropDuplicates(["row_key"])
    )
    containment = F.size(array_intersect("held", "shingles")) / F.size("shingles")
    return (
        candidates.join(doc_shingles, "row_key")
        .join(broadcast(items), "item")
        .select(
            "row_key.doc_id", "item_id", containment.alias("containment"), "row_key"
        )
        .filter(col("containment") >= threshold)
    )


def _build_item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """Return each item's sketch values and the minimum number a document must match."""

    def max_misses(size: Column) -> Column:
        return floor(size * (1 - threshold) + 1e-9)

    size = F.size("shingles")
    partition = ceil(log2(size))
    sketch_length = least(size, max_misses(F.pow(2, partition)) + _SKETCH_MARGIN)
    item_hashes = items.select(
        "item",
        partition.alias("partition"),
        (size - max_misses(size)).alias("least_size"),
        sketch_length.alias("length"),
        (sketch_length - max_misses(size)).alias("needed"),
        explode("shingles").alias("value"),
    )
    # Rank shingles shared across items, such as a question template, last. Otherwise every
    # document containing one would be paired with all of those items.
    frequencies = item_hashes.groupBy("value").agg(count("*").alias("holders"))
    rank = row_number().over(Window.partitionBy("item").orderBy("holders", "value"))
    ranked = item_hashes.join(broadcast(frequencies), "value").withColumn("place", rank)
    return materialize(ranked.filter("place <= length"))


def _find_candidate_pairs(
    documents: DataFrame, sketches: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the document-item pairs whose sketches share enough values."""
    # Sketch a document only for the size partitions (at most 32) whose items could fit in it.
    partitions = (
        sketches.groupBy("partition").agg(F.min("least_size"), F.max("value")).collect()
    )
    min_long = lit(-(2**63))
    hash_cutoff = greatest(
        min_long,
        min_long,
        *(
            when(F.size("words") >= min_size, max_hash)
            for _, min_size, max_hash in partitions
        ),
    )
    width, start = col("width"), col("start")
    doc_hashes = (
        _tokenize_documents(documents)
        .withColumns({"ceiling": hash_cutoff, "width": explode(lit(widths))})
        .withColumn("start", explode(_shingle_starts(width)))
        .withColumn("value", _shingle_hash(start, width, max(widths)))
        .filter("value <= ceiling")
    )
    return (
        doc_hashes.join(broadcast(sketches.select("value", "item", "needed")), "value")
        .groupBy("row_key", "item", "needed")
        .agg(F.size(collect_set("value")).alias("shared"))
        .filter("shared >= needed")
        .select("row_key", "item")
    )


def _extract_words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(_WORD), 0)


def _tokenize_documents(documents: DataFrame) -> DataFrame:
    return documents.select(row_key().alias("row_key"), _extract_words().alias("words"))


def _shingle_starts(width: Column) -> Column:
    """Return shingle start indices in ``words``. A text below ``width`` words has one shingle."""
    return sequence(lit(0), greatest(F.size("words") - width, lit(0)))


def _shingle_hash(start: Column, width: Column, max_width: int) -> Column:
    """Hash ``width`` words. Nulls are skipped, so padding to ``max_width`` has no effect."""
    return xxhash64(
        *(when(width > i, get("words", start + i)) for i in range(max_width))
    )


def _shingle_hashes(width: Column, max_width: int) -> Column:
    return transform(
        _shingle_starts(width), lambda start: _shingle_hash(start, width, max_width)
    )
