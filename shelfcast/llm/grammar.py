"""Re-Pair compression (Larsson and Moffat, 1999) of token ids, with random access to the result."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shelfcast.llm.arrays import offsets_from_lengths, run_starts, mix64

# A rule stores two symbols and a length, so it only saves space if used at least four times.
MIN_USES = 4


@dataclass(frozen=True)
class Grammar:
    """A token sequence compressed with Re-Pair.

    Symbols below ``first_rule`` are terminals (token ids). Symbol ``first_rule + r`` expands to the
    pair ``rules[r]``, and ``lengths[r]`` is the number of ids in its full expansion.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, min_uses: int = MIN_USES) -> Grammar:
        """Replace frequent pairs with new symbols until no pair occurs ``min_uses`` times.

        Each round replaces many pairs at once. Where occurrences overlap, the more frequent pair
        takes priority, as it would if they were replaced one at a time.
        """
        sequence = ids.astype(np.uint32)
        first_rule = int(sequence.max(initial=0)) + 1
        rules = [np.empty((0, 2), np.uint32)]
        widths = np.ones(first_rule, np.uint32)
        # Counts of existing pairs never increase, so skip a position once its pair is infrequent.
        is_active = np.ones(len(sequence), bool)
        while len(positions := np.flatnonzero(is_active[:-1])):
            positions, pair_ids, counts = _group_frequent_pairs(
                sequence, positions, len(widths), min_uses
            )
            is_active[:] = False
            is_active[positions] = True
            positions, pair_ids = _select_non_overlapping_occurrences(
                sequence, positions, pair_ids, counts, min_uses
            )
            if not len(positions):
                break
            group_starts = run_starts(pair_ids)
            new_rules = np.column_stack(
                [
                    sequence[positions[group_starts]],
                    sequence[positions[group_starts] + 1],
                ]
            )
            symbols = np.arange(
                len(widths), len(widths) + len(new_rules), dtype=np.uint32
            )
            sequence[positions] = np.repeat(
                symbols, np.diff(group_starts, append=len(positions))
            )
            rules.append(new_rules)
            widths = np.append(
                widths, widths[new_rules[:, 0]] + widths[new_rules[:, 1]]
            )

            is_active[positions - 1] = True
            keep_mask = np.ones(len(sequence), bool)
            keep_mask[positions + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            sequence = sequence.take(keep_indices)
            is_active = is_active.take(keep_indices)
        return cls(first_rule, np.concatenate(rules), widths[first_rule:], sequence)

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def extract(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the symbols that overlap the range."""
        stop = len(self) if stop is None else min(stop, len(self))
        ids = np.empty(max(stop - start, 0), np.uint32)
        first = np.searchsorted(self._offsets, start, side="right") - 1
        last = np.searchsorted(self._offsets, stop)
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - start
        while len(symbols):
            if len(ids) < len(self):
                in_range = (positions < len(ids)) & (
                    positions + self._widths.take(symbols) > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            is_terminal = symbols < self.first_rule
            terminal_indices = np.flatnonzero(is_terminal)
            nonterminal_indices = np.flatnonzero(~is_terminal)
            ids[positions.take(terminal_indices)] = symbols.take(terminal_indices)
            left, right = self.rules.take(
                symbols.take(nonterminal_indices) - self.first_rule, axis=0
            ).T
            positions = positions.take(nonterminal_indices)
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + self._widths.take(left)])
        return ids

    @cached_property
    def _widths(self) -> np.ndarray:
        return np.append(np.ones(self.first_rule, np.uint32), self.lengths)

    @cached_property
    def _offsets(self) -> np.ndarray:
        return offsets_from_lengths(self._widths.take(self.sequence))


def _group_frequent_pairs(
    sequence: np.ndarray, positions: np.ndarray, n_symbols: int, min_uses: int
):
    """Return frequent pair positions (sorted by pair), their pair ids and the count per pair."""
    keys = sequence.take(positions) * np.uint64(n_symbols) + sequence[1:].take(
        positions
    )
    position_bits = len(sequence).bit_length()
    if n_symbols**2 << position_bits < 2**64:
        # Sorting packed values is several times faster than argsort and gives the same order.
        packed = keys << position_bits | positions.view(np.uint64)
        packed.sort()
        keys = packed >> position_bits
        positions = (packed & (2**position_bits - 1)).view(np.int64)
    else:
        order = np.argsort(keys, kind="stable")
        keys, positions = keys[order], positions[order]
    counts = np.diff(run_starts(keys), append=len(keys))
    is_frequent = counts >= min_uses
    positions = positions[np.repeat(is_frequent, counts)]
    counts = counts[is_frequent]
    return positions, np.repeat(np.arange(len(counts)), counts), counts


def _select_non_overlapping_occurrences(
    sequence, positions, pair_ids, counts, min_uses: int
):
    """Select the occurrences that outrank both overlapping neighbours.

    Pairs with fewer than ``min_uses`` selected occurrences are dropped.
    """
    # In a run of one symbol, a pair overlaps itself and only every other occurrence counts.
    repeat_indices = (
        np.flatnonzero((np.diff(positions) == 1) & (pair_ids[1:] == pair_ids[:-1])) + 1
    )
    starts = run_starts(repeat_indices - np.arange(len(repeat_indices)))
    offset_in_run = np.arange(len(repeat_indices)) - np.repeat(
        starts, np.diff(starts, append=len(repeat_indices))
    )
    overlap_indices = repeat_indices[offset_in_run % 2 == 0]
    usable_counts = counts - np.bincount(
        pair_ids[overlap_indices], minlength=len(counts)
    )

    # Break ties by hash so that a long repeat shrinks by a fraction of its length in every round.
    order = np.lexsort([mix64(np.arange(len(counts), dtype=np.uint64)), usable_counts])
    pair_ranks = np.zeros(len(counts), np.int32)
    pair_ranks[order] = np.arange(1, len(counts) + 1)
    ranks = np.repeat(np.where(usable_counts >= min_uses, pair_ranks, 0), counts)
    ranks[overlap_indices] = 0

    position_ranks = np.zeros(len(sequence) + 1, np.int32)
    position_ranks[1:][positions] = ranks
    is_local_max = (position_ranks[1:-1] > position_ranks[:-2]) & (
        position_ranks[1:-1] > position_ranks[2:]
    )
    selected = np.flatnonzero(is_local_max.take(positions))
    selected_counts = np.bincount(pair_ids.take(selected), minlength=len(counts))
    selected = selected[np.repeat(selected_counts >= min_uses, selected_counts)]
    return positions.take(selected), pair_ids.take(selected)
