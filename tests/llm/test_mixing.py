import random
import re
from collections import Counter

import pytest

from jobtide.llm import jobs
from jobtide.llm.corpus import read_corpus
from jobtide.llm.mixing import MixConfig, apply_mix, named_weights, plan_mix, water_fill
from tests.llm.corpora import (
    collect_document_rows,
    make_empty_corpus,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import (
    assert_same_rows,
    executed_plan,
    group_by_first_column,
    make_dataframe,
)


def compute_reference_targets(
    sizes: dict, weights: dict, volume: float, max_epochs: float
) -> dict:
    """Allocate the volume by weight, repeatedly clamping sources at ``max_epochs`` and redistributing the remainder."""
    targets = {}
    while remaining := [
        source for source in sizes if source not in targets and weights[source]
    ]:
        share_per_weight = (volume * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        shares = {source: share_per_weight * weights[source] for source in remaining}
        clamped = {
            source: max_epochs * sizes[source]
            for source in remaining
            if shares[source] > max_epochs * sizes[source]
        }
        targets |= clamped or shares
    return dict.fromkeys(sizes, 0.0) | targets


def assert_matches_mixture_spec(plan_rows: list, input_rows: list[tuple]) -> None:
    word_counts = [
        (row[0], row[3], len(re.findall(r"[^ \t-\r]+", row[1] or "")))
        for row in input_rows
    ]
    assert_same_rows(
        [(row.doc_id, row.source, row.size) for row in plan_rows], word_counts
    )
    by_source = group_by_first_column((row.source, row) for row in plan_rows)
    sizes = {
        source: sum(row.size for (row,) in source_rows)
        for source, source_rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_reference_targets(
        sizes,
        {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    for source, source_rows in by_source.items():
        for (row,) in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert 0 <= row.copies <= 2
        sampled_size = sum(row.size * row.copies for (row,) in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for (row,) in source_rows) / 2
        )


@pytest.mark.parametrize("volume", [0.3, 1.9, 5.0])
def test_water_fill_matches_iterative_clamping(spark, volume):
    rng = random.Random(1)
    sources = [
        (source_id, rng.choice([0, 5, 70, 900, 20_000]), float(rng.randint(0, 9)))
        for source_id in range(60)
    ]
    targets = water_fill(
        make_dataframe(spark, sources, "source long, source_size long, weight double"),
        volume,
        2,
    )
    sizes, weights = (
        {source[0]: source[column] for source in sources} for column in (1, 2)
    )
    assert dict(targets.select("source", "target").collect()) == pytest.approx(
        compute_reference_targets(sizes, weights, volume, 2)
    )


def test_sample_mix_meets_targets_and_is_independent_of_partitioning(
    spark, sample_data
):
    docs = read_corpus(spark, sample_data, "documents")
    report = jobs.run_source_mixing(spark, sample_data)
    assert not re.search("Python|Arrow", executed_plan(report))
    assert_matches_mixture_spec(report.collect(), docs.collect())
    repartitioned_plan = plan_mix(docs.repartition(7), jobs.MIX_CONFIG).selectExpr(
        "doc_id", "size * copies"
    )
    assert_same_rows(
        repartitioned_plan.collect(), report.select("doc_id", "taken").collect()
    )


def test_edge_case_rows_are_replicated_according_to_plan(spark):
    plan_rows = plan_mix(make_edge_case_documents(spark), jobs.MIX_CONFIG).collect()
    assert_matches_mixture_spec(plan_rows, make_edge_case_rows())
    mixed_rows = collect_document_rows(
        apply_mix(make_edge_case_documents(spark), jobs.MIX_CONFIG)
    )
    assert set(mixed_rows) <= set(make_edge_case_rows())
    assert_same_rows(
        [(row[0], row[3]) for row in mixed_rows],
        [row[:2] for row in plan_rows for _ in range(row.copies)],
    )


def test_source_of_duplicate_rows_supports_fractional_epochs(spark):
    rows = [(1, "a b", "echo")] * 100 + [(2, "c " * 200, "unwanted")]
    config = MixConfig(named_weights({"echo": 1}), volume=0.65)
    mixed_docs = apply_mix(
        make_dataframe(
            spark, rows, "doc_id long, text string, source string"
        ).repartition(3),
        config,
    )
    assert Counter(mixed_docs.collect()) == {rows[0]: 130}


def test_empty_corpus_returns_no_rows(spark):
    assert apply_mix(make_empty_corpus(spark), jobs.MIX_CONFIG).collect() == []
