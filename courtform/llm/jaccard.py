"""Jaccard similarity self-join over word shingles, with Bayesian candidate pruning.

1. Documents with identical shingle sets are deduplicated into one node, so duplicates never
   generate candidate pairs.
2. Nodes that share a MinHash band go into the same LSH bucket. Oversized buckets are split into
   blocks, and each pair of blocks forms a bounded-size tile processed by one task. Buckets are
   never truncated.
3. Within a tile, signatures are compared incrementally. A pair is pruned once the posterior
   probability that it meets the threshold falls below the tolerance (Satuluri and Parthasarathy,
   2012).
4. Shingles are fetched only for nodes in the remaining pairs, which are then verified exactly.
   Each tile returns link counts and a spanning forest, from which the clusters are derived.

Counting links requires every tile, which is quadratic in the size of a dense cluster. Clustering
alone needs far fewer: each block is first compared only with itself and adjacent blocks, which
connects most of an oversized bucket. A second pass compares only the nodes outside the bucket's
largest cluster with all other nodes in the bucket.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from courtform.llm import tiles
from courtform.llm.batches import python_values
from courtform.llm.components import find_component_roots
from courtform.llm.corpus import (
    valid_utf8_text,
    filter_by_row_keys,
    filter_kept_documents,
    row_key,
)
from courtform.llm.groups import with_group_totals
from courtform.llm.minhash import Similarity, Sketcher
from courtform.operators.lookup import LookupTable
from courtform.sources.scratch import materialize

BLOCK_ROWS = 1024
SHINGLES_PER_BLOCK_ROW = 1024

_BUCKET = ("band", "value")


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_rows: int = BLOCK_ROWS,
    count_links: bool = True,
) -> DataFrame:
    """Assign each row to a near-duplicate cluster and count its links to similar rows.

    Returns ``doc_id``, ``class_id`` (the smallest id in the cluster, or null if all ids are null),
    ``class_size``, ``n_links`` (the number of other rows at or above the similarity threshold,
    including duplicate texts and rows), ``kept`` (true for the cluster's document with the smallest
    id) and ``row_key``. A text shorter than the shingle size is treated as a single shingle. Texts
    without words, including null and empty ones, link only to exact duplicates. Texts are never
    truncated, other columns are ignored, and empty input gives an empty result. ``block_rows``
    limits the work per task and does not affect the result.

    Disabling ``count_links`` omits ``n_links`` and produces the same clusters at much lower cost.
    """
    sketches_df = materialize(
        _build_sketches(documents, similarity, with_shingles=False)
    )
    nodes_df = materialize(
        sketches_df.groupBy("digest")
        .agg(
            F.min(struct(isnull("row_key.doc_id").alias("no_id"), "row_key")).alias(
                "first"
            ),
            count("*").alias("copies"),
            F.first("size").alias("size"),
            F.first("bands").alias("bands"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    links_df, roots_df = _find_links_and_roots(
        documents, nodes_df, similarity, block_rows, count_links
    )
    cluster_lookup = LookupTable(
        materialize(_assign_clusters(nodes_df, links_df, roots_df)), ["digest"]
    )
    representative_key = coalesce("keeper", "row_key")
    clustered_df = cluster_lookup.join(sketches_df.select("digest", "row_key")).select(
        "row_key.doc_id",
        representative_key["doc_id"].alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (representative_key == col("row_key")).alias("kept"),
        "row_key",
    )
    return clustered_df if count_links else clustered_df.drop("n_links")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the full row with the smallest id from each `cluster_near_duplicates` cluster."""
    return filter_kept_documents(
        documents, cluster_near_duplicates(documents, count_links=False, **options)
    )


def _build_sketches(
    documents: DataFrame, similarity: Similarity, with_shingles: bool
) -> DataFrame:
    """Return the size, digest and signature of each row's shingle set, and optionally the set."""

    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = Sketcher(similarity)
        for batch in batches:
            shingle_sets = [
                sketcher.shingles(text) for text in python_values(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        sha256(shingles).digest()[:16] for shingles in shingle_sets
                    ],
                    "bands": [sketcher.bands(shingles) for shingles in shingle_sets],
                    "shingles": [
                        shingles.tobytes() if with_shingles else b""
                        for shingles in shingle_sets
                    ],
                }
            )

    texts_df = documents.select(
        row_key().alias("row_key"), valid_utf8_text().alias("text")
    )
    key_type = texts_df.schema["row_key"].dataType.simpleString()
    return texts_df.mapInArrow(
        sketch_partition,
        f"row_key {key_type}, size long, digest binary, bands array<long>, shingles binary",
    )


def _find_links_and_roots(
    documents: DataFrame,
    nodes_df: DataFrame,
    similarity: Similarity,
    block_rows: int,
    count_links: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the `_links` of all required tiles and the resulting connected component roots."""

    def compute_links(block_pairs_df: DataFrame) -> DataFrame:
        members_df = _assign_tiles(nodes_df, block_pairs_df)
        return materialize(_links(documents, members_df, similarity, count_links))

    def to_edges(links: DataFrame) -> DataFrame:
        return links.filter("node > root").select("node", "root")

    bands_df = nodes_df.select("node", "size", posexplode("bands").alias(*_BUCKET))
    num_blocks = _block_count(count("*"), F.sum("size"), block_rows).alias("blocks")
    oversized_buckets_df = materialize(
        bands_df.groupBy(*_BUCKET).agg(num_blocks).filter("blocks > 1")
    )
    max_distance = col("blocks") if count_links else lit(1)
    links_df = compute_links(
        _plan_nearby_block_pairs(max_distance, bands_df, oversized_buckets_df)
    )
    roots_df = find_component_roots(to_edges(links_df))

    pending_buckets_df = oversized_buckets_df.filter(
        col("blocks") > max_distance + 1
    ).select(*_BUCKET)
    if count_links or pending_buckets_df.isEmpty():
        return links_df, roots_df
    members_df = LookupTable(pending_buckets_df, _BUCKET).join(bands_df, "left_semi")
    remaining_links_df = compute_links(
        _plan_remaining_block_pairs(members_df, roots_df, block_rows)
    )
    return links_df.union(remaining_links_df), find_component_roots(
        roots_df.union(to_edges(remaining_links_df))
    )


def _block_count(rows: Column, shingles: Column, block_rows: int) -> Column:
    """Return the number of blocks needed. Long texts count as multiple rows to bound bytes too."""
    return least(
        rows, ceil(greatest(rows, shingles / SHINGLES_PER_BLOCK_ROW) / block_rows)
    )


def _plan_nearby_block_pairs(
    max_distance: Column, bands_df: DataFrame, oversized_buckets_df: DataFrame
) -> DataFrame:
    """Assign each node a ``block`` per bucket, paired with all blocks within ``max_distance``."""
    block = col("block")
    first = greatest(block - max_distance, lit(0))
    last = least(block + max_distance, col("blocks") - 1)
    return (
        LookupTable(oversized_buckets_df, _BUCKET)
        .join(bands_df.drop("size"))
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("node"), "blocks"))
        .withColumn("members", count("*").over(Window.partitionBy(*_BUCKET, "block")))
        .filter("members > 1 OR blocks > 1")
        .select(*_BUCKET, "node", "block", sequence(first, last).alias("met"))
    )


def _plan_remaining_block_pairs(
    members: DataFrame, roots_df: DataFrame, block_rows: int
) -> DataFrame:
    """Plan blocks covering all pairs in a bucket, except those within its current largest cluster.

    Nodes outside that cluster fill the first blocks, which are paired with every block. The largest
    cluster fills the remaining blocks, which are paired only with those first blocks. Buckets with
    a single cluster are skipped.
    """
    clustered_df = materialize(
        members.join(roots_df, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    num_rows = col("rows")
    num_shingles = col("shingles")
    largest = col("main")
    other_block_count = _block_count(
        num_rows - largest["rows"], num_shingles - largest["shingles"], block_rows
    )
    block_counts_df = materialize(
        clustered_df.groupBy(*_BUCKET, "root")
        .agg(count("*").alias("rows"), F.sum("size").alias("shingles"))
        .groupBy(*_BUCKET)
        .agg(
            F.max(struct(num_rows, num_shingles, "root")).alias("main"),
            F.sum(num_rows).alias("rows"),
            F.sum(num_shingles).alias("shingles"),
        )
        .filter(num_rows > largest["rows"])
        .select(
            *_BUCKET,
            largest["root"].alias("main_root"),
            _block_count(largest["rows"], largest["shingles"], block_rows).alias(
                "main_blocks"
            ),
            other_block_count.alias("stray_blocks"),
        )
    )
    in_largest = col("root") == col("main_root")
    node_hash = xxhash64("node")
    other_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    block = when(in_largest, other_blocks + pmod(node_hash, main_blocks)).otherwise(
        pmod(node_hash, other_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(in_largest, other_blocks).otherwise(other_blocks + main_blocks) - 1
    )
    joined_df = LookupTable(block_counts_df, _BUCKET).join(clustered_df, "inner")
    return joined_df.select(
        *_BUCKET, "node", block.alias("block"), paired_blocks.alias("met")
    )


def _assign_tiles(nodes_df: DataFrame, block_pairs_df: DataFrame) -> DataFrame:
    """Return one row per node and tile, pairing the node's block with each block in ``met``."""
    block, other = col("block"), col("other")
    side = when(block < other, tiles.LEFT_SIDE).when(block > other, tiles.RIGHT_SIDE)
    tile = concat_ws(" ", *_BUCKET, least(block, other), greatest(block, other))
    enriched_df = block_pairs_df.join(
        nodes_df.select("node", "copies", "first.row_key", "bands"), "node"
    )
    return enriched_df.withColumn("other", explode("met")).select(
        tile.alias("tile"),
        side.otherwise(tiles.BOTH_SIDES).alias("side"),
        *["band", "node", "copies", "row_key", "bands"],
    )


def _links(
    documents: DataFrame, members: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return the verified ``links`` and smallest connected node (``root``) per node and tile."""

    def partition_by_tile(rows: DataFrame) -> DataFrame:
        return rows.repartition("tile").sortWithinPartitions("tile", "side")

    prune = partial(tiles.promising_rows, similarity=similarity)
    pruned_df = materialize(
        partition_by_tile(members).mapInArrow(prune, members.drop("bands").schema)
    )

    candidate_docs_df = filter_by_row_keys(documents, pruned_df)
    shingles_df = _build_sketches(
        candidate_docs_df, similarity, with_shingles=True
    ).select("row_key", "bands", "shingles")
    candidates_df = pruned_df.join(
        shingles_df.dropDuplicates(["row_key"]), "row_key"
    ).drop("row_key")
    verify = partial(
        tiles.verified_links, similarity=similarity, count_links=count_links
    )
    return partition_by_tile(candidates_df).mapInArrow(
        verify, "node long, links long, root long"
    )


def _assign_clusters(
    nodes_df: DataFrame, links: DataFrame, roots_df: DataFrame
) -> DataFrame:
    """Return the cluster and link count for each shingle set that has duplicates or links."""
    linked_nodes_df = materialize(
        nodes_df.drop("bands")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .filter("copies > 1 OR links > 0")
        .join(roots_df, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    clustered_df = with_group_totals(
        linked_nodes_df,
        "root",
        "node",
        keeper=(F.min, "first"),
        class_size=(F.sum, "copies"),
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    return clustered_df.select(
        "digest",
        col("keeper.row_key").alias("keeper"),
        "class_size",
        n_links.alias("n_links"),
    )
