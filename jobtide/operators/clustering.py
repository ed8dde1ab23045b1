"""k-means clustering for token sets, each represented as a unit vector.

Spark ML initializes k-means from individual rows, which for small sets overlap too little to find the clusters, and
its result depends on row order. This implementation initializes by randomly assigning every set to a cluster and
uses integer sums, so results are deterministic regardless of ordering, partitioning or recomputation.

Each token is a separate dimension, and centroids are stored as a table with one row per token. Sets are shuffled as
arrays of token IDs, with large sets split into chunks, and are exploded only in the task that aggregates them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.joins import lookup, repartition_for_aggregation
from jobtide.workspace import materialize, release_materialized, replace_materialized

# Fixed-point scale factor for coordinates.
_RESOLUTION = 2**22

# Approximate maximum number of tokens per row. Larger sets are split into chunks.
PIECE_TOKENS = 1_000

# Broadcast the centroids if they have at most this many coordinates (64 MB). Otherwise use a shuffle join.
BROADCAST_COORDINATES = 8_000_000


def cluster_sets(
    members: DataFrame,
    id_col: str,
    token_col: str,
    k: int,
    min_gain: float = 0.02,
    seed: int = 42,
) -> DataFrame:
    """Return ``id_col``, ``size`` and a ``cluster`` in [0, ``k``) for each set, given one row per set and token.

    Stop when an iteration improves the between-cluster sum of squares by less than the fraction ``min_gain``.
    """
    members = materialize(members.select(id_col, F.col(token_col).alias("token")))
    initial_cluster = F.pmod(
        F.xxhash64(F.lit(seed), F.bit_xor(F.xxhash64("token"))), k
    ).cast("int")
    sets = members.groupBy(id_col).agg(
        F.count("*").cast("int").alias("size"), initial_cluster.alias("cluster")
    )
    sets = materialize(sets.withColumn("point", F.monotonically_increasing_id()))
    chunks = _pieces(members, sets, id_col)
    num_points = sets.count()
    release_materialized(members)
    token_totals = (
        _explode_tokens(chunks).groupBy("token").agg(F.sum("weight").alias("total"))
    )
    num_tokens, sum_squared_totals = token_totals.agg(
        F.count("*"), F.zeroifnull(F.sum(F.pow("total", 2).cast("decimal(38,0)")))
    ).first()
    assignments = sets.select("point", "cluster")
    previous_score = -1.0
    score = 0.0
    while score > (1 + min_gain) * previous_score and (
        sizes := dict(assignments.groupBy("cluster").count().collect())
    ):
        centroids = materialize(
            _compute_centroids(
                _explode_tokens(chunks.join(assignments.hint("merge"), "point")), sizes
            )
        )
        squared_norms = centroids.agg(
            *[F.expr(f"sum(at_{cluster} * at_{cluster})") for cluster in sizes]
        ).first()
        between_ss = sum(
            size * squared_norm
            for size, squared_norm in zip(sizes.values(), squared_norms)
        ) - int(sum_squared_totals) / sum(sizes.values())
        previous_score = score
        score = max(between_ss, 0.0)
        # Each point needs one sum per cluster, and four sums use as much memory as a typical aggregation group.
        entries = _explode_tokens(
            repartition_for_aggregation(chunks, num_points * len(sizes) // 4, "point")
        )
        hinted_centroids = (
            F.broadcast(centroids)
            if num_tokens * len(sizes) <= BROADCAST_COORDINATES
            else centroids
        )
        assignments = replace_materialized(
            assignments,
            _assign_nearest_cluster(
                lookup(entries, hinted_centroids, ["token"]),
                dict(zip(sizes, squared_norms)),
            ),
        )
        release_materialized(centroids)
    release_materialized(chunks)
    return sets.drop("cluster").join(assignments.hint("merge"), "point").drop("point")


def _pieces(members: DataFrame, sets: DataFrame, id_col: str) -> DataFrame:
    """Return the token IDs (``tokens``) of each ``point`` in one or more chunks, with their shared ``weight``."""
    vocabulary = materialize(
        members.select("token")
        .distinct()
        .withColumn("_number", F.monotonically_increasing_id())
    )
    indexed = lookup(members, vocabulary, ["token"]).join(sets.hint("merge"), id_col)
    chunk_id = F.pmod(F.xxhash64("_number"), F.ceil(F.col("size") / PIECE_TOKENS))
    chunks = indexed.groupBy("point", "size", chunk_id).agg(
        F.collect_list("_number").alias("tokens")
    )
    weight = F.round(_RESOLUTION / F.sqrt("size")).cast("bigint")
    return replace_materialized(
        vocabulary, chunks.select("point", weight.alias("weight"), "tokens")
    )


def _explode_tokens(chunks: DataFrame) -> DataFrame:
    return chunks.withColumn("token", F.explode("tokens")).drop("tokens")


def _compute_centroids(entries: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Return one row per token with each cluster centroid's coordinate in that dimension."""
    means = [
        F.expr(
            f"bigint(round(sum(if(cluster = {cluster}, weight, 0)) / {size})) AS at_{cluster}"
        )
        for cluster, size in sorted(sizes.items())
    ]
    return entries.groupBy("token").agg(*means)


def _assign_nearest_cluster(
    entries: DataFrame, squared_norms: dict[int, int]
) -> DataFrame:
    distances = ", ".join(
        f"struct({squared_norm}L - 2 * sum(weight * at_{cluster}) AS distance, {cluster} AS cluster)"
        for cluster, squared_norm in sorted(squared_norms.items())
    )
    return entries.groupBy("point").agg(
        F.expr(f"array_min(array({distances})).cluster AS cluster")
    )
