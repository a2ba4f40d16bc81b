"""Near-duplicate clustering using DartMinHash LSH, with exact verification of every edge.

Two texts share an edge if the weighted Jaccard similarity of their word shingles meets the
threshold, and each cluster is a connected component. Identical texts are treated as one node.
Similar texts that share a band are always connected, without expanding buckets into all pairs:

1. Select the most central text in each bucket as its *hub* and compare the other members with it.
   This clusters a group of duplicates of any size in linear time.
2. If a hub's members still span multiple clusters, prune those with too many shingles that occur
   in no other cluster. This filters out texts that only share a passage.
3. Compare the remaining candidates in bounded-size tiles, each returning only a spanning forest.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewick.llm import arrays, darts
from tapewick.llm.frames import (
    left_join_as_struct,
    digest,
    disable_broadcast,
    staged,
    stored,
    text_or_empty,
)
from tapewick.operators.components import connected_components
from tapewick.operators.joins import join_aggregates

# Fixed per-text overhead: bytes for its darts when sizing slices, and shingles when sizing tiles.
_DART_BYTES = 16_384
_TILE_ROW_SHINGLES = 256
_SHINGLES_PER_MATMUL = 4096

# Floating-point tolerance so that a similarity exactly at the threshold still matches.
_EPSILON = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Texts with similarity ``s`` share a band with probability ``1 - (1 - s**rows)**bands``, by
    default 0.99994 at the threshold. ``block_shingles`` sets tile size and does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    seed: int = 0
    block_shingles: int = 1 << 17

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all counts be positive"
            )


def with_duplicate_clusters(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id`` (the cluster's minimum ``doc_id``) and ``class_size`` (its row count).

    Matching ignores case and whitespace type. Null text is treated as empty, and texts without
    words match only if identical. Duplicate rows are counted individually. A cluster's ID is null
    only if all its document IDs are null. Existing output columns are overwritten, and empty input
    produces empty output.
    """
    joined, struct_name = left_join_as_struct(
        docs, disable_broadcast(_cluster_texts(docs, likeness)), content=_content_hash()
    )
    columns = {
        column: F.col(struct_name)[column] for column in ("class_id", "class_size")
    }
    return joined.withColumns(columns).drop(struct_name)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per cluster, as defined by ``with_duplicate_clusters``.

    Selects the row with the lowest ``doc_id``, nulls last. The remaining columns break ties.
    """
    canonical_hashes = (
        _cluster_texts(docs, likeness).filter("is_chosen").select("content")
    )
    rows = docs.select(_content_hash().alias("content"), F.struct("*").alias("row"))
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    sort_key = F.struct(F.isnull("row.doc_id"), "row.doc_id", tiebreaker)
    deduplicated = rows.groupBy("content").agg(F.min_by("row", sort_key).alias("row"))
    return deduplicated.join(disable_broadcast(canonical_hashes), "content").select(
        "row.*"
    )


def _content_hash() -> Column:
    return digest(text_or_empty())


def _cluster_texts(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Assign each distinct text to a cluster and flag the canonical text of each cluster."""
    band_keys_udf = arrays.make_sliced_udf(
        partial(_compute_band_keys, likeness), "array<long>", _DART_BYTES
    )
    distinct_texts = (
        docs.select(
            _content_hash().alias("content"),
            "doc_id",
            band_keys_udf("text").alias("buckets"),
        )
        .groupBy("content", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    with staged(distinct_texts) as nodes, staged(
        _assign_bucket_hubs(nodes)
    ) as hub_members:
        candidate_ids = hub_members.select(
            F.explode(F.array("hub", "node")).alias("node")
        ).distinct()
        candidate_nodes = nodes.join(candidate_ids, "node").select("content", "node")
        texts = (
            docs.select(_content_hash().alias("content"), "text")
            .dropDuplicates(["content"])
            .join(disable_broadcast(candidate_nodes), "content")
        )
        with staged(texts.select("node", "text")) as candidates:
            roots = _find_components(
                hub_members, disable_broadcast(candidates), likeness
            )
        members = _with_root(nodes, roots)
        sort_key = F.struct(F.isnull("doc_id"), "doc_id", "content")
        clusters = members.groupBy("root").agg(
            F.min(sort_key).alias("chosen"), F.sum("copies").alias("class_size")
        )
        return stored(
            join_aggregates(members, clusters, "root").selectExpr(
                "content",
                "chosen.doc_id AS class_id",
                "class_size",
                "content = chosen.content AS is_chosen",
            )
        )


def _assign_bucket_hubs(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` in a bucket with its ``hub``, the member with the most LSH collisions."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().filter("count > 1")
    with staged(join_aggregates(node_buckets, shared_buckets, "bucket")) as members:
        collision_counts = members.groupBy("node").agg(
            F.sum(F.col("count") - 1).alias("mates")
        )
        hub_scores = collision_counts.join(
            nodes.select("node", F.xxhash64("content").alias("lot")), "node"
        )
        hubs = (
            members.join(hub_scores, "node")
            .groupBy("bucket")
            .agg(F.max_by("node", F.struct("mates", "lot")).alias("hub"))
        )
        pairs = (
            join_aggregates(members, hubs, "bucket")
            .filter("node <> hub")
            .select("hub", "node")
        )
        return stored(pairs.distinct())


def _find_components(
    hub_members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compute connected components over the similarity edges among each hub and its members."""

    @F.arrow_udf("double")
    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return _weighted_jaccard(
            arrays.fill_null_strings(left),
            arrays.fill_null_strings(right),
            likeness.shingle_words,
        )

    def build_tile_forest(tile: pa.Table) -> pa.Table:
        return _tile_spanning_forest(tile, likeness)

    pairs = hub_members.join(texts, "node").join(texts.toDF("hub", "hub_text"), "hub")
    is_similar = compute_similarity("text", "hub_text") >= likeness.threshold - _EPSILON
    roots = connected_components(stored(pairs.filter(is_similar).select("hub", "node")))
    unresolved = _filter_multi_cluster_hubs(_with_root(hub_members, roots))
    unresolved = _filter_multi_cluster_hubs(
        _prune_candidates(unresolved, texts, likeness)
    )
    if unresolved.isEmpty():
        return roots
    tiles = _assign_tiles(unresolved, likeness.block_shingles).join(texts, "node")
    edges = stored(
        tiles.groupBy("hub", "low", "high").applyInArrow(
            build_tile_forest, "node long, least long"
        )
    )
    return roots if edges.isEmpty() else connected_components(roots.union(edges))


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, "node", "left")
    return joined.withColumn("root", F.coalesce("least", "node")).drop("least")


def _filter_multi_cluster_hubs(members: DataFrame) -> DataFrame:
    """Keep the rows of hubs whose members span more than one cluster."""
    members = stored(members)
    hubs = members.groupBy("hub").agg((F.min("root") < F.max("root")).alias("is_mixed"))
    return stored(join_aggregates(members, hubs.filter("is_mixed"), "hub", "left_semi"))


def _prune_candidates(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return members that could still match another cluster, with their ``size`` in shingles.

    A shingle is *private* if it occurs in only one cluster. For texts in different clusters, private
    weight adds to the union but never the intersection, giving an upper bound on their similarity.
    """
    shingle_fn = partial(_build_shingle_lists, likeness.shingle_words)
    shingle_udf = arrays.make_sliced_udf(
        shingle_fn, "array<struct<shingle: long, weight: long>>"
    )
    clustered_texts = members.select("node", "root").distinct().join(texts, "node")
    with staged(
        clustered_texts.select("node", "root", F.inline(shingle_udf("text")))
    ) as node_shingles:
        shared_shingles = (
            node_shingles.groupBy("shingle")
            .agg((F.min("root") < F.max("root")).alias("is_shared"))
            .filter("is_shared")
        )
        private_weights = join_aggregates(
            node_shingles, shared_shingles, "shingle", "anti"
        ).selectExpr("node", "weight AS private")
        weights = stored(
            node_shingles.unionByName(private_weights, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.sum("weight").alias("size"),
                F.expr("coalesce(sum(private), 0) AS private"),
            )
        )
    members = members.join(weights, "node")
    min_private = members.groupBy("hub").agg(F.min("private").alias("least_private"))
    upper_bound = F.expr("(size - private) / (size + least_private)")
    candidates = join_aggregates(members, min_private, "hub").filter(
        upper_bound >= likeness.threshold - _EPSILON
    )
    return candidates.select("hub", "node", "root", "size")


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each hub's members into blocks and replicate them to ``(low, high)`` tiles.

    The hub's largest cluster gets dedicated blocks, which need no comparison with each other.
    """
    cluster_loads = members.groupBy("hub", "root").agg(
        (F.sum(F.col("size") + _TILE_ROW_SHINGLES) / block_shingles).alias("load")
    )
    layout = cluster_loads.groupBy("hub").agg(
        F.max_by("root", F.struct("load", "root")).alias("largest"),
        F.ceil(F.max("load")).alias("inner"),
        F.greatest(F.ceil(F.sum("load") - F.max("load")), F.lit(1)).alias("outer"),
    )
    in_largest = F.col("root") == F.col("largest")
    node_hash = F.xxhash64("node")
    n_largest_blocks = F.col("inner")
    n_other_blocks = F.col("outer")
    block = F.when(
        in_largest, n_other_blocks + F.pmod(node_hash, n_largest_blocks)
    ).otherwise(F.pmod(node_hash, n_other_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, n_other_blocks).otherwise(n_other_blocks + n_largest_blocks)
        - 1,
    )
    return (
        join_aggregates(members, layout, "hub")
        .select(
            "hub",
            "node",
            "root",
            block.alias("block"),
            F.explode(paired_blocks).alias("partner"),
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("block", "partner")
    )


def _compute_band_keys(likeness: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Compute one LSH bucket key per signature band. Texts without words get no keys."""
    shingles = darts.build_shingles(texts, likeness.shingle_words)
    signatures = darts.compute_signatures(
        shingles, len(texts), likeness.bands * likeness.rows, likeness.seed
    )
    row_ids = np.flatnonzero(signatures[:, 0] != darts.NO_DART)
    keys = arrays.mix64(signatures[row_ids]).reshape(-1, likeness.rows).sum(axis=1)
    return arrays.to_list_array(
        keys.view(np.int64), np.repeat(row_ids, likeness.bands), len(texts)
    )


def _build_shingle_lists(width: int, texts: pa.Array) -> pa.Array:
    shingles = darts.build_shingles(texts, width)
    fields = [shingles.element.view(np.int64), shingles.weight]
    entries = pa.StructArray.from_arrays(fields, ["shingle", "weight"])
    return arrays.to_list_array(entries, shingles.owner, len(texts))


def _weighted_jaccard(left: pa.Array, right: pa.Array, width: int) -> pa.Array:
    """Compute the weighted Jaccard similarity of each pair of texts."""
    sizes = pc.add(pc.binary_length(left), pc.binary_length(right)).to_numpy() + 64
    result = np.zeros(len(left))
    for rows in arrays.slice_by_size(sizes, arrays.SLICE_BYTES):
        shingle_sets = [
            darts.build_shingles(texts[rows], width) for texts in (left, right)
        ]
        row_ids, elements, weights = map(np.concatenate, zip(*shingle_sets))
        keys = row_ids.view(np.uint64) << darts.ELEMENT_BITS | elements
        order = np.argsort(keys, kind="stable")
        matches = np.flatnonzero(np.diff(keys[order]) == 0)
        left_idx = order[matches]
        right_idx = order[matches + 1]
        n_pairs = rows.stop - rows.start
        intersection = np.bincount(
            row_ids[left_idx],
            np.minimum(weights[left_idx], weights[right_idx]),
            n_pairs,
        )
        result[rows] = intersection / np.maximum(
            np.bincount(row_ids, weights, n_pairs) - intersection, 1
        )
    arrays.release_memory()
    return pa.array(result)


def _tile_spanning_forest(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Return spanning forest edges connecting the clusters that have similar texts in a tile."""
    roots, n_rows = tile["root"].to_numpy(), len(tile)
    shingles = darts.build_shingles(
        arrays.fill_null_strings(tile["text"]), likeness.shingle_words
    )
    # Treat each repeat of a shingle as its own feature, making weighted overlap a 0/1 matrix product.
    shingle_idx, occurrence = arrays.expand_counts(shingles.weight)
    features = (
        shingles.element[shingle_idx]
        + occurrence.view(np.uint64) * arrays.HASH_INCREMENT
    )
    _, feature_ids, doc_freq = np.unique(
        features, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[feature_ids] > 1
    row_ids = shingles.owner[shingle_idx][is_shared]
    col_ids = np.cumsum(doc_freq > 1)[feature_ids[is_shared]] - 1
    chunk_ids, col_ids = np.divmod(col_ids, _SHINGLES_PER_MATMUL)
    intersection = np.zeros((n_rows, n_rows))
    chunk_order = np.argsort(chunk_ids)
    for indices in np.split(
        chunk_order, arrays.find_run_starts(chunk_ids[chunk_order])
    )[1:]:
        incidence = np.zeros((n_rows, col_ids[indices].max() + 1), np.float32)
        incidence[row_ids[indices], col_ids[indices]] = 1
        intersection += incidence @ incidence.T
    sizes = np.bincount(shingles.owner, shingles.weight, n_rows)
    adjacency = (
        intersection / (sizes[:, None] + sizes - intersection)
        >= likeness.threshold - _EPSILON
    )
    adjacency |= roots[:, None] == roots
    labels = roots
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) < labels
    ).any():
        labels = new_labels
    return pa.table({"node": roots[labels < roots], "least": labels[labels < roots]})
