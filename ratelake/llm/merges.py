"""Linear-time byte-pair encoding (BPE) of a single word, using dynamic programming over its prefixes.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*: encoding the pair's
concatenated text yields the same two tokens. Each prefix therefore has exactly one last token: the one that ends
there and is compatible with the last token of the prefix preceding it.
"""

from functools import lru_cache

import ahocorasick
from tokenizers.pre_tokenizers import ByteLevel

# A symbol with the end-of-word suffix is represented as one character, with its code point shifted by this offset.
_WORD_END_SHIFT = 0x1000
_PAIR_CACHE_SIZE = 1 << 16


class MergeTable:
    """A merge table built from the `model` section of a byte-level BPE tokenizer file.

    Tokens are indexed in creation order: base symbols first, then merges by rank.
    """

    def __init__(self, model: dict):
        unsupported = [
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(name)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"only plain BPE models are supported, not {model['type']} with {unsupported}"
            )

        self._suffix = model.get("end_of_word_suffix")
        symbols = {symbol: symbol for symbol in ByteLevel.alphabet()}
        if self._suffix:
            symbols |= {
                symbol + self._suffix: self._spelled(symbol) for symbol in symbols
            }
        if not symbols.keys() <= model["vocab"].keys():
            raise ValueError("the vocabulary lacks a token for some bytes")

        self._symbols = len(symbols)
        self._parts: list[tuple[int, int] | None] = [None] * len(symbols)
        self._merged: dict[tuple[int, int], int] = {}
        token_to_index = {token: index for index, token in enumerate(symbols)}
        patterns = list(symbols.values())
        self._add_merges(model["merges"], token_to_index, patterns)

        self._ids = [model["vocab"][token] for token in token_to_index]
        self._lengths = [len(pattern) for pattern in patterns]
        self._is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, pattern in enumerate(patterns):
            self._automaton.add_word(pattern, index)
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Encode a word of byte-level symbols as token IDs by backtracking from its end."""
        last_tokens = self._last_tokens(self._spelled(word))
        ids = []
        end = len(word)
        while end:
            token = last_tokens[end - 1]
            ids.append(self._ids[token])
            end -= self._lengths[token]
        return ids[::-1]

    def prefix_counts(self, word: str) -> list[int]:
        """Return the token count of each prefix, starting with the empty one. Assumes no end-of-word suffix."""
        counts = [0]
        for token in self._last_tokens(word):
            counts.append(counts[-self._lengths[token]] + 1)
        return counts

    def _last_tokens(self, word: str) -> list[int]:
        """Return the last token of each non-empty prefix, chosen from the automaton's matches that end there."""
        last_tokens = []
        next_position = 0
        lengths = self._lengths
        is_compatible = self._is_compatible
        for end, token in self._automaton.iter(word):
            if end == next_position and (
                lengths[token] > end
                or is_compatible(last_tokens[end - lengths[token]], token)
            ):
                last_tokens.append(token)
                next_position += 1
        return last_tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes their merges in reverse order, checking for a merge across their boundary that would apply first.
        """
        rank_limit = len(self._parts)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < self._symbols and right < self._symbols:
                return True
            # Equal-rank merges apply left to right, so a boundary merge loses ties on its left and wins on its right.
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _add_merges(
        self, merges: list, token_to_index: dict[str, int], patterns: list[str]
    ) -> None:
        """Index the reachable merges: those whose parts exist and that no earlier merge preempts."""
        missing_parts = set()
        for merge in merges:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in token_to_index or right not in token_to_index:
                missing_parts.update(
                    part for part in (left, right) if part not in token_to_index
                )
            elif self._stay_apart(
                *(parts := (token_to_index[left], token_to_index[right]))
            ):
                if left + right in missing_parts:
                    raise ValueError(
                        f"a merge uses {left + right!r} before the merge that makes it"
                    )
                token_to_index[left + right] = self._merged[parts] = len(self._parts)
                self._parts.append(parts)
                patterns.append(patterns[parts[0]] + patterns[parts[1]])

    def _spelled(self, word: str) -> str:
        return (
            word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT) if self._suffix else word
        )
