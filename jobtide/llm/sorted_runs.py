"""Distributed merge sort of byte strings that uses longest common prefixes (LCPs) to skip redundant comparisons.

Each task sorts its input, range-partitions it by shared splitters and emits each range as one front-coded run.
After the shuffle, each partition's runs are merged with a loser tree that tracks the LCP of each run's head with
the last output key (Ng and Kakehi, 2008; Bingmann, Sanders and Schimek, 2020).
"""

import bisect
import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.joins import get_shuffle_partitions

SAMPLES_PER_PARTITION = 32

# Together these limit the size of the broadcast splitters. They affect only partition balance.
MAX_PARTITIONS = 2**20
_SPLITTER_BYTES = 512

_COMPRESSION_LEVEL = 6

# (sort key, value)
Entry = tuple[bytes, bytes]

# (LCP length with the previous key, sort key, value)
PrefixCodedEntry = tuple[int, bytes, bytes]


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the LCP length of two byte strings, assuming their first ``known`` bytes are equal."""
    end = min(len(one), len(other))
    for stop in (min(known + 8, end), end):
        if diff_bits := int.from_bytes(one[known:stop]) ^ int.from_bytes(
            other[known:stop]
        ):
            return stop - (diff_bits.bit_length() + 7) // 8
        known = stop
    return end


def common_prefix_lengths(keys: Sequence[bytes]) -> list[int]:
    """Return the LCP length of each key with the previous key."""
    return list(map(common_prefix, [b"", *keys], keys))


def encode_run(entries: Sequence[Entry]) -> bytes:
    """Encode sorted entries as one compressed block, omitting the prefix each key shares with the previous key."""
    lcps = common_prefix_lengths([key for key, _ in entries])
    fields = [
        field
        for (key, value), lcp in zip(entries, lcps)
        for field in (key[lcp:], value)
    ]
    header = np.array([len(entries), *lcps, *map(len, fields)], "<u4")
    return zstandard.compress(header.tobytes() + b"".join(fields), _COMPRESSION_LEVEL)


def decode_run(run: bytes) -> Iterator[PrefixCodedEntry]:
    block = zstandard.decompress(run)
    count = int.from_bytes(block[:4], "little")
    header = np.frombuffer(block, "<u4", 3 * count, 4).tolist()
    key, offset = b"", 4 + 12 * count
    for lcp, suffix_length, value_length in zip(
        header, header[count::2], header[count + 1 :: 2]
    ):
        value_start = offset + suffix_length
        key = key[:lcp] + block[offset:value_start]
        offset = value_start + value_length
        yield lcp, key, block[value_start:offset]


def merge_runs(runs: Sequence[bytes]) -> Iterator[PrefixCodedEntry]:
    """Merge encoded runs with an LCP-aware loser tree and yield their entries in key order.

    Each tree node stores the run that lost there, and ``lcps`` stores the LCP of that run's head with the winning
    head. Of two heads, the one that shares a longer prefix with the last output key is smaller. Bytes are compared
    only when the LCPs tie, starting after the known common prefix.
    """
    sentinel = (-1, b"", b"")
    readers = [decode_run(run) for run in runs]
    num_runs = len(readers)
    lcps = [0] * num_runs
    keys = [b""] * num_runs
    values = [b""] * num_runs
    losers: list[int | None] = [None] * num_runs

    def advance(run: int) -> int | None:
        """Sift a run's next entry up the tree and return the winning run, or None until all runs are inserted."""
        lcps[run], keys[run], values[run] = next(readers[run], sentinel)
        node = num_runs + run
        while node := node >> 1:
            other_run = losers[node]
            if other_run is None:
                losers[node] = run
                return None
            if lcps[other_run] > lcps[run]:
                losers[node], run = run, other_run
            elif lcps[other_run] == lcps[run] >= 0:
                lcp = common_prefix(keys[run], keys[other_run], lcps[run])
                if keys[other_run][lcp : lcp + 1] < keys[run][lcp : lcp + 1]:
                    losers[node], run = run, other_run
                lcps[losers[node]] = lcp
        return run

    winner = None
    for run_index in range(num_runs):
        winner = advance(run_index)
    while winner is not None and lcps[winner] >= 0:
        yield lcps[winner], keys[winner], values[winner]
        winner = advance(winner)


def compute_partition_count(
    spark: SparkSession, entries: float, entries_per_part: int
) -> int:
    return min(
        MAX_PARTITIONS,
        max(get_shuffle_partitions(spark), math.ceil(entries / entries_per_part)),
    )


def choose_splitters(sample: DataFrame) -> Broadcast:
    """Broadcast partition lower bounds chosen from a ``key`` column of ``SAMPLES_PER_PARTITION`` keys per partition."""
    sorted_keys = (
        sample.select(F.substring("key", 1, _SPLITTER_BYTES).alias("key"))
        .distinct()
        .orderBy("key")
    )
    splitters = sorted_keys.filter(
        (F.monotonically_increasing_id() + 1) % SAMPLES_PER_PARTITION == 0
    )
    return sample.sparkSession.sparkContext.broadcast(
        sorted(bytes(row.key) for row in splitters.collect())
    )


def partition_runs(
    entries: Sequence[Entry], splitters: Sequence[bytes]
) -> Iterator[tuple[int, bytes]]:
    """Range-partition sorted entries and yield ``(partition_id, encoded_run)`` for each non-empty partition."""
    for partition_id, group in itertools.groupby(
        entries, lambda entry: bisect.bisect_right(splitters, entry[0])
    ):
        yield partition_id, encode_run(list(group))


def shuffle_runs(runs: DataFrame, splitters: Broadcast) -> DataFrame:
    """Shuffle each row to the partition given by ``part``, so that partitions are ordered by key range."""
    return runs.repartitionById(len(splitters.value) + 1, "part")


def sorted_chunks(entries: Iterator[Entry], chunk_size: int) -> Iterator[list[Entry]]:
    """Iterate over sorted chunks of up to ``chunk_size`` entries, without retaining one while reading the next."""
    return iter(lambda: sorted(itertools.islice(entries, chunk_size)), [])
