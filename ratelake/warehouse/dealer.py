"""Balanced repartitioning, so that computing and writing a table's rows share a single shuffle."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.operators.dealing import (
    PARTITION_COLUMN,
    repartition_by_id,
    choose_num_partitions,
)
from ratelake.warehouse.layouts import PartitionLevel, Partition

# Broadcasting this many keys takes a few tens of MB.
BROADCAST_ROWS = 500_000


class BalancedPartitioner:
    """Distributes rows across similarly sized tasks, each covering only a few table partitions.

    Table partitions get contiguous ranges based on their row counts in `sizes`, and the total range is split evenly
    into tasks. Small partitions share a task and large ones are split, keeping rows with equal `together` expressions
    co-located. `sizes` affects only the balance: rows of an unlisted partition are spread across all tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        layout: Sequence[PartitionLevel],
        sizes: Mapping[Partition, int],
        together: Sequence[str],
    ):
        date_level, *bucket_levels = layout
        known_partitions = sorted(
            partition for partition in sizes if None not in partition
        )
        *offsets, total_rows = accumulate(
            (sizes[partition] for partition in known_partitions), initial=0
        )
        offset_by_partition, total_rows = dict(zip(known_partitions, offsets)), max(
            total_rows, 1
        )
        self._tasks = choose_num_partitions(spark, total_rows)

        periods = sorted({partition[0] for partition in known_partitions}) or [0]
        # array_position returns 0 for an unlisted period, which maps to "other".
        partitions = list(
            product(
                ["other", *periods], *(range(level.buckets) for level in bucket_levels)
            )
        )
        index_expr = (
            f"array_position({_array_literal(periods)}, {date_level.expression})"
        )
        for level in bucket_levels:
            index_expr = f"{index_expr} * {level.buckets} + {level.expression}"
        offset_expr = f"{_array_literal(offset_by_partition.get(partition, 0) for partition in partitions)}[int({index_expr})]"
        size_expr = f"{_array_literal(sizes.get(partition) or total_rows for partition in partitions)}[int({index_expr})]"
        self._task = f"({offset_expr} + pmod(xxhash64({', '.join(together)}), {size_expr})) * {self._tasks} div {total_rows}"

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` and add `PARTITION_COLUMN`. Skip the shuffle if that column is already present."""
        return (
            rows
            if PARTITION_COLUMN in rows.columns
            else repartition_by_id(rows, self._task, self._tasks)
        )

    def joiner(
        self,
        lookup_df: DataFrame,
        join_keys: Sequence[str],
        dated_by: str = "rate_date",
    ) -> Callable[[DataFrame, str], DataFrame]:
        """Return a function that joins rows to the materialized `lookup_df`, leaving them partitioned for writing.

        A small lookup is broadcast to avoid a shuffle. Otherwise both sides are co-partitioned, so rows with equal
        `join_keys` must share a table partition and `together` values. The lookup uses `dated_by` as its rate date.
        """
        if lookup_df.count() <= BROADCAST_ROWS:
            return lambda rows, how: rows.coalesce(self._tasks).join(
                F.broadcast(lookup_df), list(join_keys), how
            )
        partitioned_df = self.deal(
            lookup_df.withColumn("rate_date", F.col(dated_by))
        ).select(*lookup_df.columns, PARTITION_COLUMN)
        return lambda rows, how: self.deal(rows).join(
            partitioned_df.hint("shuffle_hash"), [*join_keys, PARTITION_COLUMN], how
        )


def group_partitions_for_broadcast(
    sizes: Mapping[Partition, int],
) -> list[list[Partition]]:
    """Pack partitions into groups within the broadcast row limit. An oversized partition gets its own group."""
    groups, remaining_capacity = [], -1
    for partition, size in sorted(sizes.items()):
        if size > remaining_capacity:
            groups.append([])
            remaining_capacity = BROADCAST_ROWS
        groups[-1].append(partition)
        remaining_capacity -= size
    return groups


def can_broadcast_each_bucket(sizes: Mapping[Partition, int]) -> bool:
    """Return whether every source bucket's row count, summed over all periods, is within the broadcast limit."""
    bucket_sizes = Counter()
    for partition, size in sizes.items():
        bucket_sizes[partition[1:]] += size
    return all(size <= BROADCAST_ROWS for size in bucket_sizes.values())


def _array_literal(values: Iterable[int]) -> str:
    """Build a constant SQL array from a single string, which parses much faster than thousands of numeric literals."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS array<bigint>)"
