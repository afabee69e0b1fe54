"""Detect near-duplicates with weighted MinHash: LSH banding finds candidates and exact similarity verifies them.

Exact duplicates are collapsed into one node before any comparison. Candidate pairs are never materialised. Buckets with
the same minimum node form a group, each group is partitioned into tiles of bounded size, and each task returns only a
spanning forest of its tile. This connects most of a multi-tile group, so only the remaining nodes are compared against
every tile.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from boxmart.functions.columns import alias_columns, record
from boxmart.llm.components import connected_components
from boxmart.llm.hashing import mix64
from boxmart.llm.rows import (
    salted_join,
    salted_join_by_counts,
    eager_shuffle_cleanup,
    row_key,
    unique_column_name,
    text_digest,
)
from boxmart.llm.shingles import fit_shingle_weights, weighted_samples
from boxmart.llm.tasks import Batches, split_batches, map_batches, map_rows
from boxmart.sources.scratch import (
    delete_materialised,
    materialise,
    materialise_with_metrics,
)

# Allow for floating-point error in weight sums, so that a similarity equal to the threshold still matches.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Texts match if their TF-IDF shingles have weighted Jaccard similarity >= ``threshold``.

    With 25 bands of 5 samples, the false negative rate is 5 in 100,000 at a similarity of 0.8 and negligible at 0.9.
    See ``fit_shingle_weights`` for ``rare_share``. ``tile_shingles`` controls task size and does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_samples: int = 5
    rare_share: float = 0.005
    tile_shingles: int = 1 << 18
    seed: int = 0


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``class_size`` and ``kept``.

    A class is a connected component of the similarity graph. Its id is its minimum ``doc_id``, and exactly one row,
    which has that id, is marked as kept. Words are split on whitespace and lowercased.

    Null and empty texts are duplicates of each other; other texts with no words match only exact duplicates. A text
    shorter than a shingle becomes a single shingle, and long texts are never truncated. Null ids sort last, so
    ``class_id`` is null only if every id in the class is null. Repeated rows count as ordinary duplicates, and rows
    that share only an id are distinct documents. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    return _assign_classes(docs, config).select(
        "row_key.doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, returning the unmodified row that ``near_duplicate_classes`` keeps for each class.

    Ties between rows with the same id and text are broken by sorting on the other columns and keeping the first.
    """
    key_col = unique_column_name(docs, "row_key")
    row_number_col = unique_column_name(docs, "number")
    canonical_keys = materialise(
        _assign_classes(docs, config)
        .filter("kept")
        .select(col("row_key").alias(key_col)),
        "keepers",
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        to_json(struct("*").dropFields("text"))
    )
    unique_docs = (
        docs.withColumn(key_col, row_key())
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
    )
    return unique_docs.join(canonical_keys, key_col, "left_semi").drop(
        key_col, row_number_col
    )


def _assign_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    spark = docs.sparkSession
    docs = docs.select(
        *alias_columns(row_key=row_key(), text=col("text").cast("string"))
    )
    key_type = docs.schema["row_key"].dataType.simpleString()
    with eager_shuffle_cleanup(spark):
        fitted_weights = fit_shingle_weights(
            docs, config.shingle_words, config.rare_share
        )
        weights = spark.sparkContext.broadcast(fitted_weights)
        signatures = map_batches(
            docs.withColumn("digest", text_digest()),
            partial(_compute_signatures, weights, config),
            f"row_key {key_type}, digest binary, size long, buckets array<long>",
        )
        row_id = monotonically_increasing_id()
        sort_key = record(
            unnamed=isnull("row_key.doc_id"), row_key=col("row_key"), row=row_id
        )
        rows = materialise(signatures.withColumn("order", sort_key), "signatures")
        unique_texts = rows.groupBy("digest").agg(
            *alias_columns(
                first=F.min("order"),
                copies=count("*"),
                size=first("size"),
                buckets=first("buckets"),
            )
        )
        indexed_texts = unique_texts.withColumn("node", monotonically_increasing_id())
        nodes, metrics = materialise_with_metrics(
            indexed_texts, "texts", nodes=count("*")
        )
        members = _get_group_members(nodes, metrics["nodes"] * config.bands)
        nodes_with_roots = _with_roots(
            nodes,
            _find_group_components(
                members, _get_candidate_texts(members, nodes, docs), weights, config
            ),
        )
        classes = nodes_with_roots.groupBy("root").agg(
            *alias_columns(keeper=F.min("first"), class_size=F.sum("copies"))
        )
        classes_by_digest = materialise(
            salted_join(
                nodes_with_roots.select("digest", "root"), classes, "root", "digest"
            ),
            "classes",
        )
    delete_materialised(nodes, members)
    assignments = salted_join(
        rows.select("row_key", "digest", "order"),
        classes_by_digest,
        "digest",
        spread_by="order",
    )
    is_canonical = col("order.row") == col("keeper.row")
    return assignments.select(
        "row_key",
        "class_size",
        *alias_columns(class_id=col("keeper.row_key.doc_id"), kept=is_canonical),
    )


def _get_group_members(nodes: DataFrame, num_entries: int) -> DataFrame:
    """Return the ``node`` and ``size`` of each group member, keyed by ``pivot``, the group's minimum node."""
    node_buckets = nodes.select("node", "size", explode("buckets").alias("bucket"))
    buckets = (
        node_buckets.groupBy("bucket")
        .agg(*alias_columns(pivot=F.min("node"), count=count("*")))
        .filter("count > 1")
    )
    members = salted_join_by_counts(
        node_buckets, materialise(buckets, "buckets"), ["bucket"], num_entries
    )
    return materialise(members.select("pivot", "node", "size").distinct(), "members")


def _get_candidate_texts(
    members: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    candidate_keys = nodes.join(members, "node", "left_semi").select(
        "node", "first.row_key"
    )
    return materialise(
        docs.join(candidate_keys, "row_key").select("node", "text").distinct(),
        "candidates",
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _find_group_components(
    members: DataFrame, texts: DataFrame, weights: Broadcast, config: SimilarityConfig
) -> DataFrame:
    """Return the connected components formed by similarity edges between members of the same group."""

    def find_edges(cells: DataFrame) -> DataFrame:
        partitioned = (
            cells.join(texts, "node")
            .repartition("cell")
            .sortWithinPartitions("cell", "node")
        )
        return map_rows(
            partitioned,
            partial(_link_cells, weights, config.threshold),
            "a long, b long",
        )

    tiled, metrics = materialise_with_metrics(
        _assign_tiles(members, config), "tiles", split=count_if(col("tiles") > 1)
    )
    # Replicate the pivot to every tile in its group to connect large duplicate clusters across tiles.
    tile_ids = when(col("node") == col("pivot"), _index_range("tiles")).otherwise(
        array("tile")
    )
    cells = tiled.withColumn("tile", explode(tile_ids)).select(
        "node", array("pivot", "tile").alias("cell")
    )
    roots = connected_components(find_edges(cells))
    if metrics["split"]:
        multi_tile_members = materialise(
            _with_roots(tiled.filter("tiles > 1"), roots), "split"
        )
        unlinked = _find_unlinked_candidates(
            multi_tile_members, texts, weights, config.threshold
        )
        if not unlinked.isEmpty():
            roots = connected_components(
                find_edges(
                    _cross_join_tiles(
                        _assign_tiles(unlinked, config), multi_tile_members
                    )
                ).union(roots)
            )
    delete_materialised(texts)
    return roots


def _assign_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add each member's ``tile`` and its group's ``tiles`` count. Sizes are capped so about eight always fit a tile."""
    tiles_needed = (
        F.sum(least("size", lit(config.tile_shingles / 8))) / config.tile_shingles
    )
    tile_counts = members.groupBy("pivot").agg(ceil(tiles_needed).alias("tiles"))
    return salted_join(members, tile_counts, "pivot", "node").withColumn(
        "tile", pmod(xxhash64("node", "pivot"), "tiles")
    )


def _index_range(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _find_unlinked_candidates(
    members: DataFrame, texts: DataFrame, weights: Broadcast, threshold: float
) -> DataFrame:
    """Return members outside their group's largest component that could still match another member.

    Members with too much weight in shingles unique to them cannot reach the threshold and are pruned. This avoids
    comparing documents that only share a passage.
    """
    component_sizes = members.groupBy("pivot", "root").count()
    largest_components = component_sizes.groupBy("pivot").agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    unlinked = salted_join(members, largest_components, "pivot", "node").filter(
        col("root") != col("largest")
    )
    shingle_shares = map_batches(
        texts.join(members, "node", "left_semi"),
        partial(_emit_shingle_weights, weights),
        "node long, shingle long, share double",
    )
    shingle_stats = shingle_shares.groupBy("shingle").agg(
        *alias_columns(owners=count("*"), node=F.min("node"), share=F.min("share"))
    )
    unique_shares = (
        shingle_stats.filter("owners = 1")
        .groupBy("node")
        .agg(F.sum("share").alias("share"))
    )
    pruned = unique_shares.filter(
        col("share") > 1 - threshold + 2 * _ROUNDING_TOLERANCE
    )
    return materialise(
        unlinked.join(pruned, "node", "left_anti").select("pivot", "node", "size"),
        "strays",
    )


def _cross_join_tiles(unlinked: DataFrame, members: DataFrame) -> DataFrame:
    """Return cells that pair each tile of unlinked candidates with each member tile in the same group."""

    def replicate_across_tiles(rows: DataFrame, other: DataFrame) -> DataFrame:
        tile_counts = other.select("pivot", col("tiles").alias("others")).distinct()
        return salted_join(rows, tile_counts, "pivot", "node").withColumn(
            "other", explode(_index_range("others"))
        )

    unlinked = materialise(unlinked, "stray-tiles")
    unlinked_cells = replicate_across_tiles(unlinked, members).select(
        "node", array("pivot", "tile", "other").alias("cell")
    )
    return unlinked_cells.union(
        replicate_across_tiles(members, unlinked).select(
            "node", array("pivot", "other", "tile")
        )
    )


def _compute_signatures(
    weights: Broadcast, config: SimilarityConfig, batches: Batches
) -> Iterator[dict]:
    num_samples = config.bands * config.band_samples
    salts = mix64(np.arange(1, num_samples + 1))

    def compute_buckets(shingles: np.ndarray, vector: np.ndarray) -> np.ndarray | None:
        if not len(shingles):
            return None
        signature = mix64(
            weighted_samples(shingles, vector, num_samples, config.seed) ^ salts
        )
        return signature.reshape(config.bands, -1).sum(axis=1).view(np.int64)

    for chunk in split_batches(batches):
        vectors = list(weights.value.vectors(chunk["text"]))
        yield {
            "row_key": chunk["row_key"],
            "digest": chunk["digest"],
            "size": [len(shingles) for shingles, _ in vectors],
            "buckets": [compute_buckets(*vector) for vector in vectors],
        }


def _emit_shingle_weights(weights: Broadcast, batches: Batches) -> Iterator[dict]:
    for chunk in split_batches(batches):
        shingles, vectors = zip(*weights.value.vectors(chunk["text"]))
        yield {
            "node": np.repeat(
                chunk["node"].to_numpy(), [len(vector) for vector in vectors]
            ),
            "shingle": np.concatenate(shingles).view(np.int64),
            "share": np.concatenate([vector / vector.sum() for vector in vectors]),
        }


def _link_cells(
    weights: Broadcast, threshold: float, rows: Iterator[dict]
) -> Iterator[dict]:
    for _, cell_rows in groupby(rows, itemgetter("cell")):
        nodes, texts = zip(*{row["node"]: row["text"] for row in cell_rows}.items())
        for src, dst in _spanning_forest(
            list(weights.value.vectors(pa.array(texts))),
            threshold - _ROUNDING_TOLERANCE,
        ):
            yield {"a": nodes[src], "b": nodes[dst]}


def _spanning_forest(
    vectors: list[tuple[np.ndarray, np.ndarray]], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield index pairs connecting the first vector of each component to every other vector in it.

    Each vector is compared only with unvisited vectors, so a cluster of duplicates takes just a few iterations.
    """
    shingles, weights = (np.concatenate(part) for part in zip(*vectors))
    vector_ids = np.repeat(
        np.arange(len(vectors)), [len(vector) for _, vector in vectors]
    )
    totals = np.bincount(vector_ids, weights)
    _, columns, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = doc_freqs[columns] > 1
    vector_ids = vector_ids[is_shared]
    columns = columns[is_shared]
    weights = weights[is_shared]
    offsets = np.searchsorted(vector_ids, np.arange(len(vectors) + 1))

    unvisited = np.bincount(vector_ids, weights, len(vectors)) >= threshold * totals
    remaining, dense = (vector_ids, columns, weights), np.zeros(len(doc_freqs))
    while unvisited.any():
        root = int(unvisited.argmax())
        frontier, discovered = [root], [root]
        while frontier and unvisited.any():
            if discovered:
                unvisited[discovered] = False
                unvisited_mask = unvisited[remaining[0]]
                remaining = tuple(part[unvisited_mask] for part in remaining)
            current = frontier.pop()
            current_slice = slice(offsets[current], offsets[current + 1])
            dense[columns[current_slice]] = weights[current_slice]
            intersection = np.bincount(
                remaining[0],
                np.minimum(dense[remaining[1]], remaining[2]),
                len(vectors),
            )
            dense[columns[current_slice]] = 0
            discovered = np.flatnonzero(
                unvisited
                & (
                    intersection
                    >= threshold * (totals + totals[current] - intersection)
                )
            ).tolist()
            frontier += discovered
            yield from ((root, neighbour) for neighbour in discovered)
