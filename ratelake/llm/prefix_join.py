"""A sort-merge range join that matches keys to their prefixes. Neither side is broadcast.

In sorted order, the keys with a given prefix form an interval starting at that prefix, and any two such intervals
are either nested or disjoint. A single sweep over both sides, with a stack of open intervals, therefore finds every
match. The stack depth is bounded by the key length.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.workers import map_chunks
from ratelake.session import shuffle_partitions

_SPLIT_POINTS_PER_TASK = 16
_MAX_SPLIT_POINTS = 1 << 16
_SPLIT_POINT_BYTES = 512
_ROWS_PER_BATCH = 4096
# 0xFF exceeds every valid UTF-8 byte, so a prefix followed by it sorts after all keys with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def prefix_join(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each distinct non-null `key` to every distinct `prefix` that it starts with.

    The key space is range-partitioned on a bounded sample of split points, which balances tasks even when keys are
    skewed. Each prefix is replicated to every range that its interval overlaps. Sampling doesn't affect the result.
    """
    key_entries = keys.selectExpr("binary(key) AS bound", "true AS is_key")
    entries = key_entries.union(prefixes.selectExpr("binary(prefix)", "false")).filter(
        "bound IS NOT NULL"
    )
    range_ids = map_chunks(
        partial(_find_overlapping_ranges, _cuts(entries)),
        "array<int>",
        F.struct("bound", "is_key"),
    )
    return (
        entries.distinct()
        .select(F.explode(range_ids).alias("range"), "bound", "is_key")
        .repartition("range")
        .sortWithinPartitions("range", "bound", "is_key")
        .mapInArrow(_match_prefix_batches, "key string, prefix string")
    )


def _cuts(entries: DataFrame) -> list[bytes]:
    """Return sorted split points, sampled uniformly from the distinct `bound` values.

    Values are hashed into a fixed number of buckets, and the value with the lowest hash is taken from each.
    """
    n_buckets = min(
        _SPLIT_POINTS_PER_TASK * shuffle_partitions(entries.sparkSession),
        _MAX_SPLIT_POINTS,
    )
    sampled_bound = F.expr(
        f"min_by(substring(bound, 1, {_SPLIT_POINT_BYTES}), xxhash64(bound))"
    )
    sample_df = entries.groupBy(F.expr(f"pmod(xxhash64(bound), {n_buckets})")).agg(
        sampled_bound
    )
    return sorted(bytes(split_point) for _, split_point in sample_df.collect())


def _find_overlapping_ranges(cuts: list[bytes], entries: pa.StructArray) -> pa.Array:
    range_ids = (
        list(
            range(
                bisect_right(cuts, bound),
                bisect_right(cuts, bound if is_key else bound + _UPPER_BOUND_SENTINEL)
                + 1,
            )
        )
        for bound, is_key in zip(*(field.to_pylist() for field in entries.flatten()))
    )
    return pa.array(range_ids, pa.list_(pa.int32()))


def _match_prefix_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in zip(*batch.to_pydict().values()))
    for matches in batched(_match_sorted_prefixes(entries), _ROWS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(column, pa.string()) for column in zip(*matches)],
            ["key", "prefix"],
        )


def _match_sorted_prefixes(
    entries: Iterable[tuple[int, bytes, bool]],
) -> Iterator[tuple[bytes, bytes]]:
    current_range_id, prefix_stack = None, []
    for range_id, bound, is_key in entries:
        if range_id != current_range_id:
            current_range_id, prefix_stack = range_id, []
        while prefix_stack and not bound.startswith(prefix_stack[-1]):
            prefix_stack.pop()
        if is_key:
            yield from ((bound, prefix) for prefix in prefix_stack)
        else:
            prefix_stack.append(bound)
