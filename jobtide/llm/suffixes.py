"""Minimizer-based suffix selection and repeat detection over sorted suffixes.

Each fixed-length window has an anchor: the start of its minimizer, the n-gram with the lowest hash. The anchor
depends only on the window's bytes, so identical windows have anchors at the same offset, and sorting only the
anchored suffixes finds every repeat. Adjacent windows usually share an anchor, which leaves about two suffixes per
window length.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from jobtide.llm.sorted_runs import common_prefix_lengths

FREQUENT_TABLE_BITS = 22

_HASH_BASE = 0x9E3779B97F4A7C15
_BLOCK_WINDOWS = 2**16
_POSITION_MASK = np.uint64(2**31 - 1)


class AnchorSelector(NamedTuple):
    """Selects anchors for windows of ``length`` bytes. N-grams flagged in ``frequent`` have the lowest priority."""

    length: int
    frequent: np.ndarray | None = None

    @property
    def gram(self) -> int:
        return min(32, 1 << (self.length // 8).bit_length())

    @property
    def bytes_per_anchor(self) -> float:
        return (self.length - self.gram + 2) / 2

    def gram_hashes(self, data: bytes) -> np.ndarray:
        hashes = np.frombuffer(data, np.uint8) * np.uint64(_HASH_BASE)
        span = 1
        while span < self.gram:
            hashes = (
                hashes[:-span] * np.uint64(pow(_HASH_BASE, span, 2**64)) + hashes[span:]
            )
            span *= 2
        return hashes

    def stretches(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, anchor, end)`` for each range of consecutive windows that share an anchor."""
        for offset in range(0, len(text) - self.length + 1, _BLOCK_WINDOWS):
            anchors = self._anchors(
                text[offset : offset + _BLOCK_WINDOWS + self.length - 1]
            )
            starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
            for start, anchor, next_start in zip(
                starts, anchors[starts].tolist(), [*starts[1:], len(anchors)]
            ):
                yield offset + start, offset + anchor, offset + next_start - 1 + self.length

    def _anchors(self, data: bytes) -> np.ndarray:
        hashes = self.gram_hashes(data)
        ranks = (hashes >> 1) & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        if self.frequent is not None:
            ranks[self.frequent[frequent_slots(hashes)]] |= np.uint64(2**63)
        span = 1
        grams_per_window = self.length - self.gram + 1
        while step := min(span, grams_per_window - span):
            ranks = np.minimum(ranks[:-step], ranks[step:])
            span += step
        return ranks & _POSITION_MASK


def frequent_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - FREQUENT_TABLE_BITS)).view(np.int64)


class Repeats(NamedTuple):
    """Per-suffix match lengths before and after the anchor, and whether a later entry contains all its bytes."""

    before: np.ndarray
    after: np.ndarray
    contained: np.ndarray


def find_repeats(
    suffixes: Sequence[bytes],
    lcps: Sequence[int],
    contexts: Sequence[bytes],
    selector: AnchorSelector,
) -> Repeats:
    """Find repeats in sorted suffixes, given their longest common prefix (LCP) array and reversed left contexts.

    Two suffixes belong to a repeat if their matches before and after the anchor add up to at least the window
    length. The context trie is traversed one branching level at a time. Within a branch, a suffix has its longest
    match with a neighbour in suffix order, so only adjacent pairs are compared.
    """
    lcps = np.array(lcps, np.int32)
    repeats = Repeats(
        np.zeros_like(lcps), np.zeros_like(lcps), np.zeros(len(lcps), bool)
    )
    sizes = np.array(
        [len(suffix) + len(context) for suffix, context in zip(suffixes, contexts)]
    )
    range_min_table = _build_range_min_table(lcps)
    indices, context_lcps = _sort_by_context(lcps, contexts, selector.gram)
    while len(indices):
        is_start = context_lcps < 0
        branch = np.cumsum(is_start) - 1
        depth = np.minimum.reduceat(
            np.where(is_start, selector.length, context_lcps), np.flatnonzero(is_start)
        )[branch]
        sorted_indices = np.sort(branch * len(lcps) + indices) % len(lcps)
        pair_ends = np.flatnonzero(~is_start)
        first = sorted_indices[pair_ends - 1]
        second = sorted_indices[pair_ends]
        before = depth[pair_ends]
        level = np.frexp(second - first)[1] - 1
        after = np.minimum(
            range_min_table[level, first + 1],
            range_min_table[level, second + 1 - (1 << level)],
        )
        is_repeat = before + after >= selector.length
        for matched_indices in (first[is_repeat], second[is_repeat]):
            repeats.before[matched_indices] = before[is_repeat]
            repeats.after[matched_indices] = np.maximum(
                repeats.after[matched_indices], after[is_repeat]
            )
        repeats.contained[first] |= before + after == sizes[first]
        context_lcps[context_lcps == depth] = -1
        indices, context_lcps = _drop_singletons(
            context_lcps >= 0, indices, context_lcps
        )
    return repeats


def _sort_by_context(
    lcps: np.ndarray, contexts: Sequence[bytes], gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes by leading n-gram, drop singleton groups and sort each group by context.

    Returns the suffix indices and each context's LCP with the previous one, or -1 at the start of a group.
    """
    gram_ids, indices = _drop_singletons(
        lcps >= gram_size, np.cumsum(lcps < gram_size), np.arange(len(lcps))
    )
    entries = sorted(
        (gram_id, contexts[index], index)
        for gram_id, index in zip(gram_ids.tolist(), indices.tolist())
    )
    context_lcps = np.array(
        common_prefix_lengths([context for _, context, _ in entries]), np.int32
    )
    context_lcps[np.diff(gram_ids, prepend=-1) > 0] = -1
    return np.array([index for _, _, index in entries], np.int64), context_lcps


def _drop_singletons(
    continues_group: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Filter ``columns`` to rows in groups with more than one member."""
    keep_mask = continues_group | np.roll(continues_group, -1)
    return [column[keep_mask] for column in columns]


def _build_range_min_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table whose row ``k`` holds the minimum of the ``2**k`` values starting at each position."""
    rows = [values]
    while (span := 2 ** (len(rows) - 1)) < len(values):
        rows.append(np.minimum(rows[-1], np.roll(rows[-1], -span)))
    return np.array(rows)
