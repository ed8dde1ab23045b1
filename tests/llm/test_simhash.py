import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from jobtide.llm import jobs, simhash
from jobtide.llm.corpus import read_corpus
from jobtide.llm.hamming_trie import Trie, find_spanning_edges
from jobtide.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    collect_document_rows,
    make_empty_corpus,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    executed_plan,
    collect_sorted_rows,
    settings,
    make_dataframe,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match.group().lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def pairs_within_distance(fingerprints, max_distance: int) -> set[tuple[int, int]]:
    pairs = itertools.combinations(sorted(set(fingerprints)), 2)
    return {
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    }


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def make_clustered_fingerprints(seed: int) -> list[int]:
    """Generate chains of fingerprints at Hamming distance 1 to 3, plus a dense cluster that varies only within a 14-bit range."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    return sorted(
        {*fingerprints, *(7 << 60 | rng.getrandbits(14) << 40 for _ in range(200))}
    )


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "ÄB\xa0c\x0bD", "a b c a b c a b", generate_text(2, 70_000)],
    ids=len,
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_trie_finds_each_pair_within_distance_once(distance):
    fingerprints = make_clustered_fingerprints(distance)
    batches = Trie.of(np.array(fingerprints, np.uint64)).links(distance)
    pairs = [
        tuple(sorted((fingerprints[left], fingerprints[right])))
        for batch in batches
        for left, right in zip(*batch)
    ]
    assert sorted(pairs) == sorted(pairs_within_distance(fingerprints, distance))


@pytest.mark.parametrize("node_size", [None, 60])
def test_distributed_join_components_match_brute_force(spark, node_size):
    fingerprints = (
        np.array(make_clustered_fingerprints(9), np.uint64).view(np.int64).tolist()
    )
    edges = find_spanning_edges(
        make_dataframe(spark, zip(fingerprints), "fingerprint long"), 2, node_size
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs_within_distance(fingerprints, 2)
    )


def brute_force_clusters(rows) -> list[tuple]:
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    fingerprints = [value for _, value in doc_fingerprints]
    components = reference_components(
        fingerprints, pairs_within_distance(fingerprints, 2)
    )
    rows_with_id = [row for row in doc_fingerprints if row[0] is not None]
    return [
        (
            doc_id,
            f"{value:016x}",
            min(
                (
                    other_id
                    for other_id, other_value in rows_with_id
                    if other_value in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


def test_sample_clusters_match_brute_force(spark, sample_data):
    expected = brute_force_clusters(
        read_corpus(spark, sample_data, "documents").collect()
    )
    assert_same_rows(jobs.run_simhash_dedup(spark, sample_data).collect(), expected)


def test_edge_case_rows_match_brute_force(spark):
    cluster_rows = cluster_near_duplicates(make_edge_case_documents(spark)).collect()
    actual = [
        (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
        for row in cluster_rows
    ]
    assert_same_rows(actual, brute_force_clusters(make_edge_case_rows()))


def test_keeps_exactly_one_row_per_cluster(spark):
    duplicates = [
        (21, ""),
        (22, " \t\n\x0b\x0c\r"),
        (24, generate_text(1)),
        (None, generate_text(2)),
        (None, None),
    ]
    expected = {row for row in make_edge_case_rows() if row[:2] not in duplicates}
    assert_same_rows(
        collect_document_rows(drop_near_duplicates(make_edge_case_documents(spark))),
        expected,
    )


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    rows = [(1, generate_text(1), f"site{i}") for i in range(6)]
    forward_result, reversed_result = (
        drop_near_duplicates(
            make_dataframe(
                spark, ordered_rows, "doc_id long, text string, source string"
            ).coalesce(1)
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert len(forward_result) == 1 and forward_result == reversed_result


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(make_empty_corpus(spark)).collect() == []


def test_texts_are_shuffled_only_when_duplicates_exceed_broadcast_limit(
    spark, monkeypatch
):
    texts = ["red fox runs far", "blue owl sits still", "green frog jumps high"]
    docs = make_dataframe(
        spark,
        [(doc_id, texts[doc_id % 3]) for doc_id in [0, *range(9)]],
        "doc_id bigint, text string",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduplicated_df = drop_near_duplicates(docs)
        assert "SortMergeJoin" not in executed_plan(deduplicated_df)
        monkeypatch.setattr(simhash, "BROADCAST_KEYS", 0)
        assert (
            collect_sorted_rows(deduplicated_df)
            == collect_sorted_rows(drop_near_duplicates(docs))
            == list(enumerate(texts))
        )
