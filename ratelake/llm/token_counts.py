"""Exact token counts for texts and all their prefixes, used to truncate texts and fill token budgets.

A prefix's count is the result of encoding that prefix on its own. It is not the number of the full text's tokens
that end before the cut, and it can decrease as the prefix grows. A single dynamic programming pass computes all
prefix counts. Each task processes only its own rows, so there is no shuffle.
"""

import json
from collections.abc import Sequence
from functools import partial
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.llm import ragged
from ratelake.llm.bpe import PreTokenizer
from ratelake.llm.columns import with_struct_fields
from ratelake.llm.merges import MergeTable
from ratelake.llm.pieces import PieceCache, read_tokenizer
from ratelake.llm.workers import LazyBroadcast, map_texts

# The byte-level split looks at most this many characters ahead to decide where a word begins, as in "'ll".
_LOOKAHEAD = 2


def count_tokens(
    docs: DataFrame, tokenizer_file: str, budgets: Sequence[int] = ()
) -> DataFrame:
    """Add `n_tokens` and `fitting_chars`, the length of the longest prefix that fits each token budget.

    Null and empty texts have no tokens, and a special token's string counts as one token. Runtime is linear in
    the text length. Duplicate rows are counted independently.
    """
    return with_struct_fields(
        docs, _compute_token_counts(docs, tokenizer_file, budgets)
    )


def truncate(docs: DataFrame, tokenizer_file: str, budget: int) -> DataFrame:
    """Truncate each `text` to its longest prefix that encodes to at most `budget` tokens. Nulls are preserved."""
    return docs.withColumn(
        "text",
        F.left(
            "text",
            _compute_token_counts(docs, tokenizer_file, [budget])["fitting_chars"][0],
        ),
    )


def prefix_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `prefix_tokens`, where element `i` is the token count of the text's first `i` characters."""
    counter = _broadcast_counter(docs, tokenizer_file)
    counts_col = map_texts(
        lambda texts: ragged.to_lists(*counter.value.table(texts)), "array<int>"
    )
    return docs.withColumn("prefix_tokens", counts_col)


class PrefixTokenCounter:
    """Counts prefix tokens within one Python worker, caching the per-character count deltas of each piece."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self._reader = PreTokenizer(spec)
        self._merges = MergeTable(spec["model"])
        self._steps = PieceCache(
            lambda pieces: pa.array(
                map(self._piece_steps, pieces), pa.list_(pa.int16())
            )
        )

    def table(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token counts of all prefixes, including empty ones, and the offsets of each text."""
        deltas, offsets = ragged.from_lists(self._steps(texts))
        running_totals = np.insert(deltas, offsets[:-1], 0).cumsum(dtype=np.int32)
        offsets = offsets + np.arange(len(offsets))
        return (
            running_totals - np.repeat(running_totals[offsets[:-1]], np.diff(offsets)),
            offsets,
        )

    def _piece_steps(self, piece: str) -> list[int]:
        piece_bytes = piece.encode()
        is_char_boundary = [byte & 0xC0 != 0x80 for byte in piece_bytes] + [True]
        counts, total, previous_start, previous_total = [0], 0, 0, 0
        for word, is_special in self._reader.read(piece):
            start = len(counts) - 1
            word_prefix_counts = (
                [1] * len(word.encode())
                if is_special
                else self._merges.prefix_counts(word)[1:]
            )
            counts += [total + count for count in word_prefix_counts]
            # A prefix that ends early in a word, or inside a special token, may be pre-tokenized differently
            # from the previous word onward. This can't happen if the word begins with a letter.
            if (
                is_special
                or word[0] == "'"
                or (start and not piece_bytes[start : start + 1].isalpha())
            ):
                ends = [
                    end
                    for end in range(start + 1, len(counts))
                    if is_char_boundary[end]
                ]
                for end in ends if is_special else ends[:_LOOKAHEAD]:
                    if end < len(piece_bytes):
                        counts[end] = previous_total + self._count(
                            piece_bytes[previous_start:end].decode()
                        )
            previous_start, previous_total, total = (
                start,
                total,
                total + word_prefix_counts[-1],
            )
        if len(piece) < len(piece_bytes):
            counts = [
                count
                for count, is_boundary in zip(counts, is_char_boundary)
                if is_boundary
            ]
        return list(map(sub, counts[1:], counts))

    def _count(self, text: str) -> int:
        words = self._reader.read(text)
        return sum(
            1 if is_special else self._merges.prefix_counts(word)[-1]
            for word, is_special in words
        )


def _compute_token_counts(
    docs: DataFrame, tokenizer_file: str, budgets: Sequence[int]
) -> Column:
    if any(budget < 0 for budget in budgets):
        raise ValueError("a token budget can't be negative")
    counter = _broadcast_counter(docs, tokenizer_file)

    def count_chunk_tokens(texts: pa.Array) -> pa.Array:
        counts, offsets = counter.value.table(texts)
        prefix_lengths = np.empty((len(texts), len(budgets)), np.int64)
        for i, budget in enumerate(budgets):
            within_budget = np.flatnonzero(counts <= budget)
            prefix_lengths[:, i] = (
                within_budget[np.searchsorted(within_budget, offsets[1:]) - 1]
                - offsets[:-1]
            )
        totals = pa.array(counts[offsets[1:] - 1], pa.int64())
        fitting_chars = ragged.to_lists(
            prefix_lengths.ravel(), len(budgets) * np.arange(len(offsets))
        )
        return pa.StructArray.from_arrays(
            [totals, fitting_chars], ["n_tokens", "fitting_chars"]
        )

    return map_texts(count_chunk_tokens, "n_tokens bigint, fitting_chars array<bigint>")


def _broadcast_counter(
    docs: DataFrame, tokenizer_file: str
) -> LazyBroadcast[PrefixTokenCounter]:
    tokenizer_json = read_tokenizer(tokenizer_file)
    spec = json.loads(tokenizer_json)
    if (
        spec["normalizer"]
        or spec["pre_tokenizer"]["type"] != "ByteLevel"
        or spec["model"].get("end_of_word_suffix")
    ):
        raise ValueError(
            f"{tokenizer_file}: prefix counts need a byte-level tokenizer that keeps its text unchanged"
        )
    return LazyBroadcast(docs.sparkSession, partial(PrefixTokenCounter, tokenizer_json))
