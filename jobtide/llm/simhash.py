"""Near-duplicate removal based on the Hamming distance between SimHash fingerprints (Charikar, 2002)."""

import itertools

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.corpus import document_key, map_texts, null_to_empty, row_struct
from jobtide.llm.hamming_trie import find_spanning_edges
from jobtide.operators.graph import connected_components
from jobtide.operators.joins import lookup
from jobtide.operators.ranking import top_k_per_group
from jobtide.workspace import materialize, release_materialized

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Each key is 16 bytes, so this limits a broadcast to 16 MB of data.
BROADCAST_KEYS = 1_000_000

# Matches the seed of Spark's built-in xxhash64.
_SEED = 42

# Small enough that per-bit counts fit in a uint16.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle is counted. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), itertools.repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(itertools.islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch) // 8
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``document_key``, ``fingerprint``, ``component_id`` and ``component_key``.

    Clusters are the connected components of the graph linking fingerprints within Hamming distance ``max_distance``.
    A component takes the id and key of its document with the smallest id, which is null only if all its ids are null.
    Null, empty and blank texts have fingerprint 0 and are linked like any other. Fingerprints are deduplicated
    before the search.
    """
    texts = docs.select(
        "doc_id", document_key(), null_to_empty("text").cast("binary").alias("text")
    )
    fingerprints = materialize(
        map_texts(
            texts,
            ["text"],
            lambda text: (fingerprint(text, shingle_words),),
            "fingerprint long",
        )
    )
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    edges = find_spanning_edges(distinct_fingerprints, max_distance)
    components = connected_components(edges).select(
        F.col("node").alias("fingerprint"), "component"
    )
    with_components = lookup(fingerprints, components, ["fingerprint"], "left")
    clusters = materialize(
        with_components.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    release_materialized(fingerprints, distinct_fingerprints, edges)
    min_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "document_key"))
    canonical_docs = clusters.groupBy("component").agg(
        min_doc["doc_id"].alias("component_id"),
        min_doc["document_key"].alias("component_key"),
    )
    return lookup(clusters, canonical_docs, ["component"]).select(
        *fingerprints.columns, "component_id", "component_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the one with the smallest id.

    Ties between rows with the same id and text are broken deterministically by a hash of all columns.
    Duplicate keys are broadcast if there are at most ``BROADCAST_KEYS``; otherwise the documents are shuffled.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    key_counts = clusters.groupBy(
        "document_key", (F.col("document_key") == F.col("component_key")).alias("leads")
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"))
    rows = docs.select(document_key(), row_struct())
    has_canonical_ties = not duplicate_keys.filter("leads").isEmpty()
    if duplicate_keys.count() <= BROADCAST_KEYS:
        duplicate_keys = F.broadcast(duplicate_keys)
    deduped = lookup(rows, duplicate_keys, ["document_key"], "left_anti")
    if has_canonical_ties:
        tied_rows = lookup(
            rows, duplicate_keys.filter("leads"), ["document_key"], "left_semi"
        )
        deduped = deduped.union(
            top_k_per_group(
                tied_rows, ["document_key"], [F.xxhash64(F.to_json("row"))], 1
            )
        )
    return deduped.select("row.*")
