"""Algorithms on undirected graphs, given as DataFrames with one row of ``src`` and ``dst`` per edge.

Every step is a join and a partial aggregation, so a high-degree node does not bottleneck a single task.
Intermediate results are materialized to shared storage.
"""

import functools
import itertools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.operators.joins import lookup
from jobtide.workspace import materialize, release_materialized, replace_materialized

# A node's scores take 24 bytes, so this caps a broadcast at 24 MB of data.
BROADCAST_NODES = 1_000_000

_STEPS_PER_CHECK = 8


def symmetrize_pairs(
    pairs: DataFrame, left_col: str = "src", right_col: str = "dst"
) -> DataFrame:
    """Return each row both unchanged and with the two columns swapped, in a single scan of ``pairs``."""
    both_directions = F.stack(F.lit(2), left_col, right_col, right_col, left_col).alias(
        left_col, right_col
    )
    return pairs.select(
        both_directions,
        *[name for name in pairs.columns if name not in (left_col, right_col)],
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, labelled by its smallest node, and the component's ``size``.

    Uses randomized contraction: every node takes three hops, each to the neighbour with the lowest hash, and
    nodes that reach the same target are merged. A star contracts in one iteration, and even a long path shrinks
    by a constant factor, so the number of iterations is logarithmic.
    """
    edges = materialize(edges.select("src", "dst"))
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mapping = _compute_contraction(edges, seed=len(mappings))
        mappings.append(mapping)
        endpoints = lookup(
            lookup(edges, mapping.toDF("src", "one"), ["src"]),
            mapping.toDF("dst", "other"),
            ["dst"],
        )
        cross_edges = endpoints.filter(F.col("one") != F.col("other")).select(
            F.least("one", "other"), F.greatest("one", "other")
        )
        edges = replace_materialized(edges, cross_edges.toDF("src", "dst").distinct())
    roots = materialize(
        functools.reduce(
            lambda acc, mapping: _follow_pointers(mapping, acc), reversed(mappings)
        )
    )
    release_materialized(edges, *mappings)
    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots, components, ["target"]).select("node", "component", "size")


def _compute_contraction(edges: DataFrame, seed: int) -> DataFrame:
    def hash_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"),
            F.col(node_col).alias("node"),
        )

    min_neighbour = F.min(hash_key("dst"))["node"]
    pointers = materialize(
        symmetrize_pairs(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(min_neighbour.alias("target"))
    )
    walks = lookup(
        _follow_pointers(pointers, pointers),
        pointers.toDF("target", "onward"),
        ["target"],
    )
    # Every walk eventually enters a two-node cycle, so pick the node with the lower hash as the representative.
    return replace_materialized(
        pointers,
        walks.select(
            "node",
            F.least(hash_key("target"), hash_key("onward"))["node"].alias("target"),
        ),
    )


def _follow_pointers(pointers: DataFrame, next_pointers: DataFrame) -> DataFrame:
    """Advance each node's ``target`` by one hop through ``next_pointers``, leaving unmatched targets unchanged."""
    joined = lookup(
        pointers, next_pointers.toDF("target", "onward"), ["target"], "left"
    )
    return joined.select("node", F.coalesce("onward", "target").alias("target"))


def find_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its root by following its single ``target`` pointer transitively.

    The pointers must be acyclic. Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    pointers = materialize(pointers)
    while not lookup(
        pointers,
        pointers.select(F.col("node").alias("target")),
        ["target"],
        "left_semi",
    ).isEmpty():
        pointers = replace_materialized(pointers, _follow_pointers(pointers, pointers))
    return pointers


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    broadcast_nodes: int = BROADCAST_NODES,
) -> DataFrame:
    """Compute the ``degree`` and weighted PageRank of each ``node``. Every edge must have a positive ``weight``.

    The scores sum to 1, and every ``score`` has a relative error of at most ``tolerance``. For graphs of up to
    ``broadcast_nodes`` nodes, each iteration broadcasts the scores; larger graphs shuffle both scores and edges.
    """
    edges = materialize(edges.select("src", "dst", "weight"))
    directed_edges = symmetrize_pairs(edges)
    nodes = materialize(
        directed_edges.groupBy(F.col("src").alias("node"))
        .agg(F.sum("weight").alias("strength"), F.count("*").alias("degree"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    node_count, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
    teleport = (1 - damping) / max(node_count, 1)
    sources = nodes.withColumnRenamed("node", "src")
    targets = nodes.selectExpr("node AS dst", "id AS target")
    # A self-loop on each node carries its last two estimates through the aggregation.
    transitions = materialize(
        lookup(lookup(directed_edges, sources, ["src"]), targets, ["dst"])
        .select(
            "id",
            "target",
            (damping * F.col("weight") / F.col("strength")).alias("share"),
        )
        .union(nodes.select("id", "id", F.lit(None)))
    )
    release_materialized(edges)
    initial_score = teleport + damping * F.col("strength") / (total_strength or 1)
    scores = nodes.select(
        "id", initial_score.alias("guess"), initial_score.alias("guess_before")
    )
    weights = _generate_chebyshev_weights(damping)
    use_broadcast = node_count <= broadcast_nodes
    while True:
        previous_scores = scores
        for weight in itertools.islice(weights, _STEPS_PER_CHECK):
            joined = (
                transitions.join(F.broadcast(scores), "id")
                if use_broadcast
                else lookup(transitions, scores, ["id"])
            )
            scores = _run_pagerank_iteration(joined, teleport, weight)
        scores = replace_materialized(previous_scores, scores)
        ranked = nodes.join(scores, "id")
        if _has_converged(ranked, teleport, damping, tolerance):
            release_materialized(transitions)
            return ranked.select("node", "degree", "score")


def _has_converged(
    ranked: DataFrame, teleport: float, damping: float, tolerance: float
) -> bool:
    """Check whether the last iteration's residuals guarantee that all scores are within the tolerance.

    Residuals within a fraction of the teleport term cause errors within that fraction of the scores. Residuals
    proportional to node strength stay proportional as they propagate, and accumulate to ``1 / (1 - damping)``
    times their size. Each kind is allowed just under half of the tolerance.
    """
    min_score_ratio = ranked.select(F.min(F.col("score") / F.col("strength"))).scalar()
    max_residual = (
        tolerance
        / (2 + tolerance)
        * (teleport + (1 - damping) * min_score_ratio * F.col("strength"))
    )
    return ranked.filter(
        F.abs(F.col("score") - F.col("guess_before")) > max_residual
    ).isEmpty()


def _generate_chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights, which cut power iteration to about a third of the steps.

    They apply because the transition matrix of an undirected graph has only real eigenvalues.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _run_pagerank_iteration(
    scored_transitions: DataFrame, teleport: float, weight: float
) -> DataFrame:
    aggregated = scored_transitions.groupBy("target").agg(
        F.expr(f"{teleport!r}D + sum(share * guess) AS score"),
        F.expr("max(guess) FILTER (WHERE share IS NULL) AS own"),
        F.expr("max(guess_before) FILTER (WHERE share IS NULL) AS own_before"),
    )
    return aggregated.selectExpr(
        "target AS id",
        "score",
        f"own_before + {weight!r}D * (score - own_before) AS guess",
        "own AS guess_before",
    )
