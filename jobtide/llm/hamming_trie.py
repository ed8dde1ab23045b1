"""Find pairs of 64-bit fingerprints within a small Hamming distance using a binary trie self-join.

Node pairs are traversed together while accumulating the Hamming distance between their prefixes, and pruned as soon
as it exceeds the maximum. Spark joins the top levels of the trie, descending further wherever a node is too large.
Once both nodes of a pair are small enough, a single task traverses them down to the leaves.
"""

import functools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.operators.joins import (
    lookup,
    get_shuffle_partitions,
    repartition_for_fanout,
)
from jobtide.workspace import materialize, release_materialized

# Bounds on the node size per task. Use the largest size that still keeps every partition busy, because each extra
# level multiplies the number of pairs a fingerprint is replicated to.
_NODE_SIZES = (2**16, 2**19)

_BITS_PER_JOIN = 4
_PAIR_BATCH_SIZE = 2**15
_EDGE_BATCH_SIZE = 2**20


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_node_size: int | None = None
) -> DataFrame:
    """Return ``src``, ``dst`` edges spanning the connected components of the distinct ``fingerprint`` values.

    Every pair within ``max_distance`` is found, but a task emits at most one edge per linked fingerprint.
    """
    lower_bound, upper_bound = _NODE_SIZES
    rows_per_partition = fingerprints.count() // get_shuffle_partitions(
        fingerprints.sparkSession
    )
    max_node_size = max_node_size or min(
        max(rows_per_partition, lower_bound), upper_bound
    )
    pairs = fingerprints.sparkSession.range(1).selectExpr(
        "id AS one", "id AS other", "0 AS errors"
    )
    task_inputs, materialized_dfs = [], []
    for depth in range(_BITS_PER_JOIN, 65, _BITS_PER_JOIN):
        members = fingerprints.withColumn(
            "node", F.shiftrightunsigned("fingerprint", 64 - depth)
        )
        child_pairs = materialize(
            _expand_child_pairs(pairs, members.groupBy("node").count(), max_distance)
        )
        materialized_dfs.append(child_pairs)
        task_inputs.append(
            _join_members(child_pairs.filter(F.col("size") <= max_node_size), members)
        )
        pairs = child_pairs.filter(F.col("size") > max_node_size)
        if pairs.isEmpty():
            break
        fingerprints = materialize(
            _filter_paired_members(members, pairs).select("fingerprint")
        )
        materialized_dfs.append(fingerprints)

    def find_local_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_members, right_members in zip(batch["ones"], batch["others"]):
                leaves = np.union1d(
                    left_members.values.to_numpy().view(np.uint64),
                    right_members.values.to_numpy().view(np.uint64),
                )
                roots = _find_roots(
                    len(leaves),
                    Trie.of(leaves).links(
                        max_distance, across_root=len(leaves) > len(left_members)
                    ),
                )
                non_roots = np.flatnonzero(roots != np.arange(len(leaves)))
                signed_leaves = leaves.view(np.int64)
                yield pa.record_batch(
                    {
                        "src": signed_leaves[non_roots],
                        "dst": signed_leaves[roots[non_roots]],
                    }
                )

    partitioned_pairs = repartition_for_fanout(
        functools.reduce(DataFrame.union, task_inputs), "one", "other"
    )
    edges = materialize(
        partitioned_pairs.mapInArrow(find_local_edges, "src long, dst long")
    )
    release_materialized(*materialized_dfs)
    return edges


def _expand_child_pairs(
    pairs: DataFrame, nodes: DataFrame, max_distance: int
) -> DataFrame:
    """Expand ``pairs`` into pairs of existing child ``nodes`` within ``max_distance``, with the larger ``size``."""

    def explode_children(node_col: str) -> Column:
        first_child = F.shiftleft(node_col, _BITS_PER_JOIN)
        return F.explode(
            F.sequence(first_child, first_child + (2**_BITS_PER_JOIN - 1))
        ).alias(node_col)

    added_distance = F.bit_count(
        F.col("one").bitwiseXOR(F.col("other")).bitwiseAND(2**_BITS_PER_JOIN - 1)
    )
    child_pairs = (
        pairs.select(explode_children("one"), "other", "errors")
        .select("one", explode_children("other"), "errors")
        .withColumn("errors", F.col("errors") + added_distance)
        .filter((F.col("one") <= F.col("other")) & (F.col("errors") <= max_distance))
    )
    pairs_with_sizes = child_pairs.join(nodes.toDF("one", "ones"), "one").join(
        nodes.toDF("other", "others"), "other"
    )
    return pairs_with_sizes.select(
        "one", "other", "errors", F.greatest("ones", "others").alias("size")
    )


def _filter_paired_members(members: DataFrame, pairs: DataFrame) -> DataFrame:
    return lookup(
        members,
        pairs.select(F.explode(F.array("one", "other")).alias("node")),
        ["node"],
        "left_semi",
    )


def _join_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    members_by_node = (
        _filter_paired_members(members, pairs)
        .groupBy("node")
        .agg(F.collect_list("fingerprint"))
    )
    joined = pairs.join(members_by_node.toDF("one", "ones"), "one").join(
        members_by_node.toDF("other", "others"), "other"
    )
    return joined.select("one", "other", "ones", "others")


class Trie(NamedTuple):
    """A path-compressed binary trie, stored as arrays with the leaves first and the internal nodes after them.

    Each node has a fingerprint from its subtree and a mask of the low bits that its prefix does not determine.
    """

    fingerprint: np.ndarray
    undecided: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, leaves: np.ndarray) -> "Trie":
        """Build a trie from sorted, distinct fingerprints, with one internal node per adjacent pair."""
        num_leaves = len(leaves)
        branch_masks = leaves[:-1] ^ leaves[1:]
        for shift in (1, 2, 4, 8, 16, 32):
            branch_masks |= branch_masks >> shift
        fingerprint = np.concatenate([leaves, leaves[:-1]])
        suffix_masks = np.concatenate([np.zeros(num_leaves, np.uint64), branch_masks])
        left_boundary = np.searchsorted(leaves, fingerprint & ~suffix_masks) - 1
        right_boundary = (
            np.searchsorted(leaves, fingerprint | suffix_masks, "right") - 1
        )
        # A node's parent is the deeper of the two internal nodes bounding its leaf range. Only the root has neither.
        heights = np.append(np.bitwise_count(branch_masks), 65)
        children = np.zeros((2, len(fingerprint)), np.int64)
        for side, parent, other_boundary in (
            (0, right_boundary, left_boundary),
            (1, left_boundary, right_boundary),
        ):
            child_indices = np.flatnonzero(heights[parent] < heights[other_boundary])
            children[side, num_leaves + parent[child_indices]] = child_indices
        return cls(fingerprint, suffix_masks, children)

    def links(
        self, max_distance: int, across_root: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of leaf pairs within ``max_distance``. If ``across_root``, only those split at the root."""
        internal_nodes = np.flatnonzero(
            self.undecided == self.undecided.max() if across_root else self.undecided
        )
        stack = [tuple(self.children[:, internal_nodes])]
        while stack:
            left, right = stack.pop()
            if len(left) > _PAIR_BATCH_SIZE:
                stack += zip(np.array_split(left, 2), np.array_split(right, 2))
                continue
            left_mask = self.undecided[left]
            right_mask = self.undecided[right]
            suffix_mask = left_mask | right_mask
            within_distance = (
                np.bitwise_count(
                    (self.fingerprint[left] ^ self.fingerprint[right]) & ~suffix_mask
                )
                <= max_distance
            )
            if (is_leaf_match := within_distance & (suffix_mask == 0)).any():
                yield left[is_leaf_match], right[is_leaf_match]
            if len(to_expand := np.flatnonzero(within_distance & ~is_leaf_match)):
                shallower = np.where(left_mask > right_mask, left, right)[to_expand]
                deeper = (left + right)[to_expand] - shallower
                stack.append(
                    (self.children.take(shallower, axis=1).ravel(), np.tile(deeper, 2))
                )


def _find_roots(
    num_leaves: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Map each leaf to the smallest leaf index in its connected component, using union-find."""
    roots = np.arange(num_leaves)
    buffer = []
    num_buffered = 0
    for batch in edge_batches:
        buffer.append(batch)
        num_buffered += len(batch[0])
        if num_buffered >= _EDGE_BATCH_SIZE:
            roots = _union_components(roots, *np.hstack(buffer))
            buffer = []
            num_buffered = 0
    return _union_components(roots, *np.hstack(buffer)) if buffer else roots


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
