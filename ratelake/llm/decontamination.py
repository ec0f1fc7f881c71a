"""Benchmark decontamination: detect n-gram overlap with benchmark items to keep test data out of training data."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.llm import ragged
from ratelake.llm.columns import TEXT, unique_column_name, with_struct_fields
from ratelake.llm.workers import LazyBroadcast, map_texts
from ratelake.llm.wu_manber import WuManber
from ratelake.workspace import materialize

WINDOW_WORDS = 13
HIT_THRESHOLD_PERCENT = 5
BYTES_PER_PASS = 16 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OVERLAP_SCHEMA = (
    "struct<n_words: bigint, hit_words: array<int>, item_ids: array<string>>"
)
_NUM_HASH_BUCKETS = 1 << 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = HIT_THRESHOLD_PERCENT,
    pass_bytes: int = BYTES_PER_PASS,
) -> DataFrame:
    """Add columns describing the overlap of each document's full text with the benchmark items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    `window_words` consecutive words of an item, or the whole item if it is shorter. The added columns are:

    - `n_words`: the number of words in the document.
    - `hit_words`: the zero-based positions of the words covered by any matching n-gram.
    - `item_ids`: the distinct IDs of the items with a matching n-gram, sorted as strings.
    - `contaminated`: whether at least `threshold_percent` percent of the words are covered.

    Null and empty texts have no words and are not contaminated. An item with a null ID contributes to `hit_words`
    but is omitted from `item_ids`.

    Documents are never shuffled. At most `pass_bytes` of items are broadcast at a time, unless a single item exceeds
    that limit. A larger benchmark is processed in multiple passes, with the same result.
    """
    overlap_df, overlap_col = _with_overlap(docs, benchmark, window_words, pass_bytes)
    flagged_overlap = F.col(overlap_col).withField(
        "contaminated", _is_contaminated(F.col(overlap_col), threshold_percent)
    )
    return with_struct_fields(overlap_df, flagged_overlap).drop(overlap_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = HIT_THRESHOLD_PERCENT,
    pass_bytes: int = BYTES_PER_PASS,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving the input schema."""
    overlap_df, overlap_col = _with_overlap(docs, benchmark, window_words, pass_bytes)
    return overlap_df.filter(
        ~_is_contaminated(F.col(overlap_col), threshold_percent)
    ).drop(overlap_col)


class NgramIndex:
    """An index of benchmark n-grams, encoded as sequences of word IDs.

    Uses one Wu-Manber matcher per n-gram length, so short patterns don't limit the shift distance for longer ones.
    """

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int):
        words, offsets = ragged.split_words(texts, _SEPARATORS)
        self._vocabulary = words.unique()
        self._item_ids = item_ids
        self._searches: list[tuple[WuManber, np.ndarray, np.ndarray]] = []

        word_ids = self._numbers(words)
        n_words = np.diff(offsets)
        lengths = np.minimum(n_words, window_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            ngram_counts = n_words[item_indices] - length + 1
            matcher = WuManber(
                word_ids,
                ragged.concat_ranges(offsets[item_indices], ngram_counts),
                length,
            )
            pattern_ids = matcher.pattern_of_start
            self._searches.append(
                (
                    matcher,
                    *_group_distinct_members(
                        pattern_ids,
                        np.repeat(item_indices, ngram_counts),
                        pattern_ids.max() + 1,
                    ),
                )
            )

    def overlap(self, texts: pa.Array) -> pa.StructArray:
        words, offsets = ragged.split_words(texts, _SEPARATORS)
        word_ids = self._numbers(words)
        is_hit = np.zeros(len(words), bool)
        items_by_text = [np.empty(0, np.int64)] * len(texts)
        for matcher, item_indices, item_offsets in self._searches:
            starts, pattern_ids = matcher.search(word_ids)
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            within_one_text = starts + matcher.length <= offsets[text_indices + 1]
            for i in range(matcher.length):
                is_hit[starts[within_one_text] + i] = True

            pattern_ids, pattern_offsets = _group_distinct_members(
                text_indices[within_one_text], pattern_ids[within_one_text], len(texts)
            )
            for text_index in np.flatnonzero(np.diff(pattern_offsets)):
                text_patterns = pattern_ids[
                    pattern_offsets[text_index] : pattern_offsets[text_index + 1]
                ]
                positions = ragged.concat_ranges(
                    item_offsets[text_patterns],
                    item_offsets[text_patterns + 1] - item_offsets[text_patterns],
                )
                items_by_text[text_index] = np.union1d(
                    items_by_text[text_index], item_indices[positions]
                )

        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, offsets)
        hit_words = ragged.to_lists(
            (hits - offsets[ragged.offsets_to_segment_ids(hit_offsets)]).astype(
                np.int32
            ),
            hit_offsets,
        )
        item_ids = ragged.to_lists(
            self._item_ids.take(np.concatenate(items_by_text)),
            ragged.lengths_to_offsets(list(map(len, items_by_text))),
        )
        fields = {
            "n_words": pa.array(np.diff(offsets)),
            "hit_words": hit_words,
            "item_ids": item_ids,
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Map words to vocabulary IDs. All out-of-vocabulary words share one ID."""
        return (
            pc.index_in(words, value_set=self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int, pass_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column with the overlap merged across all passes. Return the DataFrame and the column name."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    overlap_col = unique_column_name(docs, "overlap")
    pass_col = unique_column_name(docs, "latest")
    overlap_df = docs.withColumn(
        overlap_col, F.struct(F.lit(0), F.array(), F.array()).cast(_OVERLAP_SCHEMA)
    )
    for pass_index, items in enumerate(_split_benchmark(benchmark, pass_bytes)):
        overlap_df = materialize(overlap_df) if pass_index else overlap_df
        merged_fields = [
            F.array_sort(
                F.array_compact(
                    F.array_union(f"{overlap_col}.{field}", f"{pass_col}.{field}")
                )
            ).alias(field)
            for field in ("hit_words", "item_ids")
        ]
        overlap_df = overlap_df.withColumn(
            pass_col, F.explode(F.array(_compute_overlap(items, window_words)))
        )
        overlap_df = overlap_df.withColumn(
            overlap_col, F.struct(f"{pass_col}.n_words", *merged_fields)
        ).drop(pass_col)
    return overlap_df, overlap_col


def _split_benchmark(benchmark: DataFrame, pass_bytes: int) -> Iterator[DataFrame]:
    """Deduplicate the items, hash them into a fixed number of buckets, and pack the buckets into batches by size."""
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", f"make_valid_utf8({TEXT}) AS text"
    ).distinct()
    bucket = F.expr(f"pmod(xxhash64(item_id, text), {_NUM_HASH_BUCKETS})")
    bucket_sizes = (
        items.groupBy(bucket)
        .agg(F.expr("sum(octet_length(concat_ws(' ', item_id, text)))"))
        .collect()
    )
    first_bucket, batch_bytes = 0, 0
    for bucket_id, bucket_bytes in sorted(bucket_sizes):
        if batch_bytes and batch_bytes + bucket_bytes > pass_bytes:
            yield items.filter(bucket.between(first_bucket, bucket_id - 1))
            first_bucket, batch_bytes = bucket_id, 0
        batch_bytes += bucket_bytes
    yield items.filter(bucket >= first_bucket)


def _compute_overlap(items: DataFrame, window_words: int) -> Column:
    rows = items.collect()
    item_ids, texts = (
        pa.array([row[name] for row in rows], pa.string())
        for name in ("item_id", "text")
    )
    index = NgramIndex(item_ids, texts, window_words)
    broadcast_index = LazyBroadcast(items.sparkSession, lambda: index)
    return map_texts(
        lambda chunk: broadcast_index.value.overlap(chunk), _OVERLAP_SCHEMA
    )


def _is_contaminated(overlap: Column, threshold_percent: int) -> Column:
    n_hits = F.size(overlap["hit_words"]).cast("bigint")
    return (n_hits > 0) & (100 * n_hits >= threshold_percent * overlap["n_words"])


def _group_distinct_members(
    group_ids: np.ndarray, members: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the members of each group and return them as a flat array with group offsets."""
    packed_pairs = np.unique(group_ids.astype(np.int64) << 32 | members)
    return (packed_pairs & 0xFFFFFFFF).astype(np.int32), np.searchsorted(
        packed_pairs >> 32, np.arange(n_groups + 1)
    )
