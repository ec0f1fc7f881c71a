"""Wu-Manber (1994) multi-pattern search over integer sequences, for patterns of equal length."""

import numpy as np

_BLOCK_SIZE = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The scan is vectorized: many cursors advance in lockstep, each over a segment of this many positions.
_SEGMENT_LENGTH = 256


class WuManber:
    """Finds the patterns `source[start : start + length]`. Duplicates share an id, given by `pattern_of_start`."""

    def __init__(self, source: np.ndarray, starts: np.ndarray, length: int):
        self.length = length
        self._source = source
        self._block = min(_BLOCK_SIZE, (length + 1) // 2)
        self._bits = (16 * len(starts)).bit_length()

        # Assign ids to successively longer prefixes to deduplicate the patterns without copying them.
        pattern_ids = np.zeros(len(starts), np.int64)
        for offset in range(length):
            _, first_indices, pattern_ids = np.unique(
                pattern_ids << 32 | source[starts + offset], True, True
            )
        starts = starts[first_indices]

        # Shift table: how far a cursor can skip from the end of a block. Later blocks overwrite with smaller shifts.
        self._shifts = np.full(
            1 << self._bits, length - self._block + 1, np.min_scalar_type(length)
        )
        for end in range(self._block, length + 1):
            self._shifts[self._hashes(source, starts + end)] = length - end

        buckets = self._buckets_at(source, starts)
        order = np.argsort(buckets)
        self._buckets = buckets[order]
        self._starts = starts[order].astype(np.int32)
        self.pattern_of_start = np.argsort(order).astype(np.int32)[pattern_ids]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match, including overlapping matches."""
        starts = self._candidates(text)
        buckets = self._buckets_at(text, starts)
        pattern_ids, bucket_ends = (
            np.searchsorted(self._buckets, buckets, side) for side in ("left", "right")
        )

        matches = [np.empty((2, 0), np.int64)]
        while (in_bucket := pattern_ids < bucket_ends).any():
            starts = starts[in_bucket]
            pattern_ids = pattern_ids[in_bucket]
            bucket_ends = bucket_ends[in_bucket]
            is_match = np.ones(len(starts), bool)
            pattern_starts = self._starts[pattern_ids]
            for offset in range(self.length):
                is_match &= (
                    text[starts + offset] == self._source[pattern_starts + offset]
                )
            matches.append(np.stack([starts[is_match], pattern_ids[is_match]]))
            pattern_ids = np.where(is_match, bucket_ends, pattern_ids + 1)
        return tuple(np.concatenate(matches, axis=1))

    def _candidates(self, text: np.ndarray) -> np.ndarray:
        """Return the start positions that the shift table can't rule out."""
        cursors = np.arange(self.length, len(text) + 1, _SEGMENT_LENGTH)
        segment_ends = np.minimum(cursors + _SEGMENT_LENGTH, len(text) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hashes(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, segment_ends = (
                cursors[cursors < segment_ends],
                segment_ends[cursors < segment_ends],
            )
        return np.concatenate(candidate_ends) - self.length

    def _buckets_at(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return bucket keys, with the last block's hash in the high bits and the first block's in the low bits."""
        return self._hashes(text, starts + self.length) << 32 | self._hashes(
            text, starts + self._block
        )

    def _hashes(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block, 0, -1):
            hashes = (
                hashes ^ hashes >> np.uint64(32) ^ text[ends - offset].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)
