"""Featurize texts as bags of hashed character n-grams (Bojanowski et al., 2017)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratelake.llm import ragged

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_BLOCK = 1 << 13


@dataclass(frozen=True)
class SubwordBags:
    """A batch of texts as word id sequences (`words`), with each distinct word's embedding table indices (`rows`)."""

    words: np.ndarray
    text_bounds: np.ndarray
    rows: np.ndarray
    word_bounds: np.ndarray

    def means(self, row_values: np.ndarray) -> np.ndarray:
        """Mean-pool `row_values` over the embedding rows of each text's words. Texts with no words get 0."""
        word_stats = (
            ragged.segment_sums(row_values[self.rows], self.word_bounds).astype(float),
            np.diff(self.word_bounds),
        )
        totals, n_rows = (
            ragged.segment_sums(values[self.words], self.text_bounds)
            for values in word_stats
        )
        return totals / np.maximum(n_rows, 1)

    def shares(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's embedding row indices, which may repeat, and their pooling weights in `means`."""
        word_ids, counts = np.unique(
            self.words[self.text_bounds[text_index] : self.text_bounds[text_index + 1]],
            return_counts=True,
        )
        starts = self.word_bounds[word_ids]
        lengths = self.word_bounds[word_ids + 1] - starts
        return self.rows[ragged.concat_ranges(starts, lengths)], np.repeat(
            counts / (counts @ lengths), lengths
        )


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes each lowercased `<word>` and its character n-grams of the given `sizes` into `2**bits` embedding rows."""

    sizes: tuple[int, ...] = (3, 4, 5, 6)
    bits: int = 22

    def bags(self, texts: pa.Array) -> SubwordBags:
        words, text_offsets = ragged.split_words(pc.utf8_lower(texts), _SEPARATORS)
        encoded = words.dictionary_encode()
        block_starts = range(0, max(len(encoded.dictionary), 1), _WORDS_PER_BLOCK)
        hashed_blocks = [
            self._rows(encoded.dictionary[start : start + _WORDS_PER_BLOCK])
            for start in block_starts
        ]
        row_indices, n_rows = map(np.concatenate, zip(*hashed_blocks))
        return SubwordBags(
            encoded.indices.to_numpy(),
            text_offsets,
            row_indices,
            ragged.lengths_to_offsets(n_rows),
        )

    def _rows(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened embedding row indices of all words and the number of indices per word."""
        delimited_words = pc.binary_join_element_wise(
            "<", words.cast(pa.string()), ">", ""
        )
        code_points = np.frombuffer(
            ragged.from_strings(delimited_words)[0]
            .tobytes()
            .decode()
            .encode("utf-32-le"),
            "<u4",
        )
        offsets = ragged.lengths_to_offsets(pc.utf8_length(delimited_words).to_numpy())
        remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(code_points)
        )

        # One row per character, holding the hashes of the n-grams that start there. The last column holds the
        # whole-word hash at the word's first character.
        hashes = np.zeros((len(code_points), len(self.sizes) + 1), np.uint64)
        valid_mask = np.zeros(hashes.shape, bool)
        rolling_hash = np.zeros(len(code_points), np.uint64)
        for size in range(1, max(self.sizes) + 1):
            rolling_hash = (
                rolling_hash + np.roll(code_points, 1 - size)
            ) * _HASH_MULTIPLIER
            if size in self.sizes:
                column = self.sizes.index(size)
                hashes[:, column], valid_mask[:, column] = (
                    rolling_hash,
                    remaining_chars >= size,
                )
        hashes[offsets[:-1], -1] = ragged.segment_sums(
            code_points * _HASH_MULTIPLIER ** remaining_chars.astype(np.uint64), offsets
        )
        valid_mask[offsets[:-1], -1] = True

        n_rows = 1 + sum(
            np.maximum(np.diff(offsets) - size + 1, 0) for size in self.sizes
        )
        return (hashes[valid_mask] >> np.uint64(64 - self.bits)).astype(
            np.int32
        ), n_rows
