import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from jobtide.llm import jobs
from jobtide.llm.corpus import read_corpus
from jobtide.llm.suffix_dedup import remove_repeats
from jobtide.llm.suffixes import FREQUENT_TABLE_BITS, AnchorSelector, frequent_slots
from tests.llm.corpora import (
    documents,
    make_empty_corpus,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def brute_force_dedup(rows, min_length: int) -> list[tuple]:
    encoded_texts = [(row[0], (row[1] or "").encode()) for row in rows]
    window_counts = Counter(
        hash(text[i : i + min_length])
        for _, text in encoded_texts
        for i in range(len(text) - min_length + 1)
    )
    results = []
    for doc_id, text in encoded_texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if window_counts[hash(text[i : i + min_length])] > 1:
                removal_mask[i : i + min_length] = b"x" * min_length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained_bytes,
            )
        )
    return results


def found(result_df) -> list[tuple]:
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    ]


def test_repeats_must_meet_min_length_and_not_span_documents(spark):
    texts = [
        "<0123456789>",
        "(0123456789)",
        "[012345678]",
        "abcde",
        "fghij",
        "-abcdefghij-",
        "z" * 11,
        "y" * 10,
    ]
    retained_by_id = {
        row[0]: row[3] for row in found(remove_repeats(documents(spark, texts), 10))
    }
    assert retained_by_id == dict(
        enumerate(text.encode() for text in ["<>", "()", *texts[2:6], "", texts[7]])
    )


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [(1, "aé"), (7, "abcd"), (16, "ab"), (50, "aé€"), (400, "ab c")],
)
def test_texts_with_shared_fragments_match_brute_force(spark, length, alphabet):
    rng = random.Random(length)
    source_text = "".join(rng.choices(alphabet, k=40 * length))

    def make_fragment() -> str:
        start = rng.randrange(len(source_text))
        size = rng.randint(0, 2 * length)
        return rng.choice(
            [source_text[start : start + size]] * 3
            + ["".join(rng.choices(alphabet, k=size)), "ab" * size]
        )

    texts = [
        "".join(make_fragment() for _ in range(rng.randint(0, 5))) for _ in range(90)
    ]
    result_df = remove_repeats(documents(spark, texts), length, suffixes_per_run=150)
    assert_same_rows(found(result_df), brute_force_dedup(enumerate(texts), length))


def test_passage_shared_by_all_documents_has_exact_byte_spans(spark):
    texts = [
        generate_text(seed, 70) + generate_text(0, 90) + generate_text(seed + 5000, 70)
        for seed in range(1, 600)
    ]
    result_df = remove_repeats(documents(spark, texts), suffixes_per_run=250)
    assert_same_rows(found(result_df), brute_force_dedup(enumerate(texts), 400))


def test_windows_extending_beyond_frequent_passage_are_anchored_outside_it():
    passage = generate_text(0, 90).encode()
    default_selector = AnchorSelector(400)
    frequent_mask = np.zeros(2**FREQUENT_TABLE_BITS, bool)
    frequent_mask[frequent_slots(default_selector.gram_hashes(passage))] = True
    text = generate_text(1).encode() + passage + generate_text(2).encode()
    for start, anchor, end in AnchorSelector(400, frequent_mask).stretches(text):
        assert (text[anchor : anchor + default_selector.gram] in passage) == (
            text[start:end] in passage
        )


def test_edge_case_rows_match_brute_force(spark):
    assert_same_rows(
        found(remove_repeats(make_edge_case_documents(spark))),
        brute_force_dedup(make_edge_case_rows(), 400),
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(make_empty_corpus(spark)).collect() == []


def test_sample_report_matches_brute_force(spark, sample_data):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_dedup(
            read_corpus(spark, sample_data, "documents").collect(), 400
        )
    ]
    assert_same_rows(jobs.run_suffix_dedup(spark, sample_data).collect(), expected)
