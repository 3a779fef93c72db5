"""Connected components of a multi-index Hamming join, computed without enumerating all pairs.

Two nodes have an edge if their signatures are within the index's radius, which guarantees a shared
bucket, and their full shingle sets meet the Jaccard threshold. A bucket of near-duplicates has
quadratically many edges, so the join only makes comparisons that can change a component:

1. Compare each member of a bucket with the bucket's most central member. This resolves every
   bucket whose members end up in a single component.
2. In the remaining buckets, prune members with too few shingles in other components for an edge
   to be possible. This resolves buckets whose members only have a common passage.
3. Compare the remaining members exhaustively across components, in tiles of bounded size.

No step drops an edge that would have merged two components.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, expr, struct

from hearthline.llm.arrays import lengths_to_offsets, ranges, row_sums
from hearthline.llm.frames import look_up
from hearthline.llm.minhash import MultiIndex, hamming_distance
from hearthline.operators.components import connected_components
from hearthline.operators.joins import add_group_aggregates
from hearthline.workspace import Materialized, materialize_to_parquet

TILE_SHINGLES = 500_000

_NODE_WEIGHT = 250
_SIGNATURE_BATCH_SIZE = 2000


@dataclass(frozen=True)
class HammingJoin:
    """Similarity join that links sets with a Jaccard similarity of at least ``percent`` percent."""

    index: MultiIndex
    percent: int
    tile_shingles: int = TILE_SHINGLES

    def bucket_members(self, signatures: DataFrame) -> Materialized:
        """Return ``key``, ``node`` and ``bucket_size`` for buckets with more than one member."""
        index = self.index

        def generate_bucket_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _SIGNATURE_BATCH_SIZE):
                    chunk = batch.slice(start, _SIGNATURE_BATCH_SIZE)
                    keys = index.keys(
                        chunk["signature"].flatten().to_numpy().reshape(len(chunk), -1)
                    )
                    nodes = np.repeat(chunk["node"].to_numpy(), keys.shape[1])
                    yield pa.record_batch({"key": keys.ravel(), "node": nodes})

        keys = signatures.select("node", "signature").mapInArrow(
            generate_bucket_keys, "key long, node long"
        )
        with_bucket_size = add_group_aggregates(keys, "key", bucket_size=count("*"))
        return materialize_to_parquet(
            with_bucket_size.filter("bucket_size > 1"), "bucket-members"
        )

    def components(self, members: DataFrame, profiles: Materialized) -> DataFrame:
        """Return a component ``label`` for each ``node`` with an edge; other nodes are singletons.

        Args:
            members: Output of ``bucket_members``.
            profiles: One row per member node, with its ``signature``, ``shingles``, ``size``
                (the shingle count) and ``centrality`` (the sum of the sizes of its buckets).
        """
        with self._links_to_centers(members, profiles) as edges:
            labels = connected_components(edges.frame)
        with materialize_to_parquet(
            _filter_unresolved_buckets(_attach_labels(members, labels)), "unsettled"
        ) as unresolved:
            if not unresolved.rows:
                return labels.frame
            candidates = self._linkable(unresolved.frame, profiles)
        with candidates:
            if not candidates.rows:
                return labels.frame
            merged_labels = connected_components(
                self._links_in_tiles(candidates.frame, profiles)
            )
        # Labels are node ids, so the merged labels also cover nodes that had no edge in step 1.
        relabelled = _attach_labels(labels.frame.toDF("member", "node"), merged_labels)
        return (
            relabelled.selectExpr("member AS node", "label")
            .union(merged_labels.frame)
            .distinct()
        )

    def _links_to_centers(
        self, members: DataFrame, profiles: Materialized
    ) -> Materialized:
        with_centrality = look_up(
            members, profiles.frame.select("node", "centrality"), "node"
        )
        with_center = add_group_aggregates(
            with_centrality, "key", center=F.max(struct("centrality", "node"))
        )
        center_pairs = with_center.selectExpr("node", "center.node AS neighbor").filter(
            "node != neighbor"
        )
        with materialize_to_parquet(center_pairs.distinct(), "pairs") as pairs:
            with_signatures = _join_pair_profiles(pairs, profiles, "signature")
            within_radius = with_signatures.filter(
                hamming_distance("own", "other") <= self.index.radius
            )
            candidates = materialize_to_parquet(
                within_radius.select("node", "neighbor"), "close-pairs"
            )
        with candidates:
            with_shingles = _join_pair_profiles(candidates, profiles, "shingles")
            overlap_sql = "size(array_intersect(own, other))"
            edges = with_shingles.filter(
                f"{100 + self.percent}L * {overlap_sql} >= {self.percent}L * (size(own) + size(other))"
            )
            return materialize_to_parquet(edges.select("node", "neighbor"), "links")

    def _linkable(self, members: DataFrame, profiles: Materialized) -> Materialized:
        """Return the members that could still have an edge to another component in their bucket."""
        nodes = look_up(
            profiles.frame, members.select("node", "label").distinct(), "node"
        )
        node_shingles = nodes.select(
            "node", "label", explode("shingles").alias("shingle")
        )
        shingle_counts = (
            add_group_aggregates(
                node_shingles, "shingle", lowest=F.min("label"), highest=F.max("label")
            )
            .groupBy("node")
            .agg(expr("count(*) AS size"), expr("count_if(lowest < highest) AS shared"))
        )
        # An intersection cannot exceed the shared count, which bounds the size of any matching set.
        max_match_size_sql = (
            f"{100 + self.percent} * shared DIV {self.percent} - size AS reach"
        )
        candidates = shingle_counts.filter(f"100 * shared >= {self.percent} * size")
        with materialize_to_parquet(
            candidates.selectExpr("node", "size", max_match_size_sql), "reaches"
        ) as size_bounds:
            with_bounds = materialize_to_parquet(
                look_up(members, size_bounds, "node"), "bounded"
            )
        with with_bounds:
            bucket_bounds = with_bounds.frame.groupBy("key").agg(
                F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
            )
            within_bounds = (
                look_up(with_bounds.frame, bucket_bounds, "key")
                .filter("reach >= least_size AND size <= most_reach")
                .select("key", "node", "label", "size")
            )
            return materialize_to_parquet(
                _filter_unresolved_buckets(within_bounds), "doubtful"
            )

    def _links_in_tiles(self, members: DataFrame, profiles: Materialized) -> DataFrame:
        """Find edges between component labels by comparing the members in tiles.

        Overlapping buckets form a pool, whose sets are shuffled together. Each pool is partitioned
        into blocks, with those of its largest component last. A tile pairs a block outside that
        component with itself or a later block, so the component is never compared with itself.
        """
        min_labels = members.groupBy("key").agg(F.min("label").alias("neighbor"))
        overlap_edges = look_up(members, min_labels, "key").selectExpr(
            "label AS node", "neighbor"
        )
        pools = connected_components(overlap_edges).frame.toDF("label", "pool")
        nodes = look_up(
            members.select("node", "label", "size").distinct(), pools, "label"
        )
        weight_sql = f"sum(size + {_NODE_WEIGHT}) / {self.tile_shingles} AS weight"
        pool_layouts = (
            nodes.groupBy("pool", "label")
            .agg(expr(weight_sql))
            .groupBy("pool")
            .agg(
                expr("max(struct(weight, label)).label AS largest"),
                expr("greatest(ceil(sum(weight) - max(weight)), 1) AS outer_blocks"),
                expr("ceil(max(weight)) AS inner_blocks"),
            )
        )
        block_assignments = look_up(nodes, pool_layouts, "pool").selectExpr(
            "node",
            "label",
            "pool",
            "IF(label = largest, outer_blocks + pmod(xxhash64(node), inner_blocks),"
            " pmod(xxhash64(node), outer_blocks)) AS block",
            "IF(label = largest, outer_blocks, outer_blocks + inner_blocks) AS partners",
        )
        tiles = (
            look_up(
                profiles.frame.select("node", "signature", "shingles"),
                block_assignments,
                "node",
            )
            .withColumn("partner", expr("explode(sequence(0, partners - 1))"))
            .selectExpr(
                "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
            )
        )
        radius, percent = self.index.radius, self.percent

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            return _spanning_forest_edges(tile, radius, percent)

        return tiles.groupBy("pool", "low", "high").applyInArrow(
            find_tile_edges, "node long, neighbor long"
        )


def _attach_labels(df: DataFrame, labels: Materialized) -> DataFrame:
    return look_up(df, labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    buckets = members.groupBy("key").agg(expr("min(label) < max(label) AS is_split"))
    return look_up(members, buckets.filter("is_split").select("key"), "key")


def _join_pair_profiles(
    pairs: Materialized, profiles: Materialized, column: str
) -> DataFrame:
    """Join a profile column onto each pair: the node's as ``own``, the neighbor's as ``other``."""
    values = profiles.frame.select("node", column)
    # A node has at most one center per key, but a center can have any number of nodes.
    with_node_values = look_up(values.toDF("node", "own"), pairs, "node")
    return look_up(
        with_node_values,
        replace(profiles, frame=values.toDF("neighbor", "other")),
        "neighbor",
    )


def _spanning_forest_edges(tile: pa.Table, radius: int, percent: int) -> pa.Table:
    """Return a minimal set of edges that connects the same labels as the tile's matching pairs."""
    labels = tile["label"].to_numpy()
    blocks = tile["block"].to_numpy()
    signatures = pc.list_flatten(tile["signature"]).to_numpy().reshape(len(tile), -1)
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    encoded = pc.list_flatten(tile["shingles"]).combine_chunks().dictionary_encode()
    shingles = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(sizes)

    shingle_mask = np.zeros(len(encoded.dictionary), bool)
    merged_labels = labels.copy()
    edges = []
    right_rows = np.flatnonzero(blocks == tile["high"][0].as_py())
    for row in np.flatnonzero(blocks == tile["low"][0].as_py()):
        right_rows = right_rows[right_rows != row]
        candidates = right_rows[merged_labels[right_rows] != merged_labels[row]]
        candidates = candidates[
            (signatures[candidates] != signatures[row]).sum(axis=1) <= radius
        ]
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        shingle_mask[row_shingles] = True
        candidate_shingles = shingles[ranges(offsets[candidates], sizes[candidates])]
        overlap = row_sums(
            shingle_mask[candidate_shingles], lengths_to_offsets(sizes[candidates])
        )
        shingle_mask[row_shingles] = False
        matches = candidates[
            100 * overlap >= percent * (sizes[candidates] + sizes[row] - overlap)
        ]
        matched_labels = np.unique(merged_labels[matches])
        edges += [
            {"node": merged_labels[row], "neighbor": label} for label in matched_labels
        ]
        merged_labels[np.isin(merged_labels, matched_labels)] = merged_labels[row]
    return pa.Table.from_pylist(
        edges, pa.schema({"node": pa.int64(), "neighbor": pa.int64()})
    )
