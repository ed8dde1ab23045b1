import os

from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import sorted_runs

KEYS = st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"a" * 11]), max_size=6).map(
    b"".join
)
RUNS = st.lists(
    st.lists(st.tuples(KEYS, st.binary(max_size=2)), max_size=12).map(sorted),
    max_size=9,
)


@settings(database=None, deadline=None)
@given(RUNS)
def test_merge_sorts_all_entries_and_reports_common_prefix_lengths(runs):
    merged = list(sorted_runs.merge_runs([sorted_runs.encode_run(run) for run in runs]))
    keys = [key for _, key, _ in merged]
    assert keys == sorted(keys)
    assert sorted((key, value) for _, key, value in merged) == sorted(
        entry for run in runs for entry in run
    )
    assert [prefix_length for prefix_length, _, _ in merged] == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *keys], keys)
    ]


def test_long_common_prefix_is_compared_once_per_run(monkeypatch):
    prefix, run_count = os.urandom(1000), 8
    runs = [
        sorted_runs.encode_run(
            [(prefix + i.to_bytes(2), b"") for i in range(run_index, 800, run_count)]
        )
        for run_index in range(run_count)
    ]
    bytes_compared = []
    original_common_prefix = sorted_runs.common_prefix

    def common_prefix_spy(left, right, known=0):
        bytes_compared.append(original_common_prefix(left, right, known) - known)
        return known + bytes_compared[-1]

    monkeypatch.setattr(sorted_runs, "common_prefix", common_prefix_spy)
    assert len(list(sorted_runs.merge_runs(runs))) == 800
    assert sum(bytes_compared) < run_count * len(prefix)
    assert max(map(len, runs)) < 2 * len(prefix)


def test_each_splitter_starts_a_new_partition():
    entries = [(key, b"") for key in (b"a", b"b", b"ba", b"x")]
    runs_by_partition = dict(sorted_runs.partition_runs(entries, [b"b", b"c", b"d"]))
    keys_by_partition = {
        partition: [key for _, key, _ in sorted_runs.decode_run(run)]
        for partition, run in runs_by_partition.items()
    }
    assert keys_by_partition == {0: [b"a"], 1: [b"b", b"ba"], 3: [b"x"]}
