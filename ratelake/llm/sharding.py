"""Stratified sharding: each shard preserves the corpus's source mixture, in a seeded random order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.session import shuffle_partitions
from ratelake.workspace import ScratchFolder, materialize

_BLOCKS_PER_TASK = 16


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, source_col: str = "source"
) -> DataFrame:
    """Add `shard` and `slot` (the row's contiguous index within its shard), both zero-based.

    Each source's rows are randomly permuted and spread evenly between 0 and 1 by fractional rank. All rows are
    then ordered by that fraction and split into shards whose row counts differ by at most one. Every shard, and
    every range of slots, therefore contains each source in roughly its overall proportion.

    The result depends on the row values and the seed, not on partitioning. Null is treated as a regular source.
    Duplicate rows are permuted independently, and ties in the fraction are broken by a seeded hash. With fewer rows
    than shards, some shards are empty. Ranking uses only a few numeric columns, in blocks that hot sources and
    duplicate rows cannot skew; the full rows are shuffled once, to join them to their assignments.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_blocks = _BLOCKS_PER_TASK * shuffle_partitions(df.sparkSession)
    df = df.drop("shard", "slot")
    # Generated row ids are only stable once materialized.
    indexed_df = materialize(
        df.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.xxhash64(F.lit(seed), source_col).alias("stratum"),
            F.xxhash64(F.struct("*").cast("string")).alias("content"),
            F.struct("*").alias("row"),
        )
    )
    with ScratchFolder(df.sparkSession) as scratch:
        duplicate_ranks_df = _with_group_rank(
            indexed_df.drop("row"),
            ["content"],
            _hash_to_unit_interval("xxhash64(row_id)"),
            "row_id",
            n_blocks,
        )
        sort_keys_df = scratch.keep(
            duplicate_ranks_df.selectExpr(
                "row_id", "stratum", "xxhash64(stratum, content, rank) AS lot"
            )
        )
        # Give each source its own offset; otherwise all small sources would cluster in the middle.
        fraction_expr = (
            f"(rank + {_hash_to_unit_interval('stratum')}) / total AS fraction"
        )
        permuted_df = _with_group_rank(
            sort_keys_df, ["stratum"], _hash_to_unit_interval("lot"), "lot", n_blocks
        ).selectExpr("row_id", "lot", fraction_expr)
        interleaved_df = _with_group_rank(
            scratch.keep(permuted_df), [], "fraction", "lot", n_blocks
        )

        sharded_df = interleaved_df.selectExpr(
            "*", f"rank * {n_shards} div total AS shard"
        )
        slot_expr = f"rank - (shard * total + {n_shards - 1}) div {n_shards} AS slot"
        assignments_df = materialize(
            sharded_df.selectExpr("row_id", "int(shard) AS shard", slot_expr)
        )
    return indexed_df.join(assignments_df, "row_id").select("row.*", "shard", "slot")


def write_shards(
    df: DataFrame,
    output_dir: str,
    n_shards: int,
    seed: int = 0,
    source_col: str = "source",
) -> None:
    """Write Parquet to a new directory, partitioned by `shard`. Reading a shard's files by name gives slot order."""
    assign_shards(df, n_shards, seed, source_col).orderBy(
        "shard", "slot"
    ).write.parquet(output_dir, partitionBy="shard")


def _with_group_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    position_expr: str,
    tiebreak_col: str,
    n_blocks: int,
) -> DataFrame:
    """Add each row's zero-based `rank` in its group and the group's `total` row count.

    Rows are ordered by `position_expr`, which must be between 0 and 1. They are sorted only within a block of
    positions, and each block's starting rank is a prefix sum over at most `n_blocks` counts per group.
    """
    blocks_df = df.selectExpr("*", f"{position_expr} AS position").selectExpr(
        "*", f"int(position * {n_blocks}) AS block"
    )
    group_window = Window.partitionBy(*group_cols)
    block_offset = F.sum("count").over(group_window.orderBy("block")) - F.col("count")
    counts_df = blocks_df.groupBy(*group_cols, "block").count()
    counts_df = counts_df.select(
        *group_cols,
        "block",
        block_offset.alias("before"),
        F.sum("count").over(group_window).alias("total"),
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy(*group_cols, "block").orderBy("position", tiebreak_col)
    )
    return blocks_df.join(counts_df, [*group_cols, "block"]).withColumn(
        "rank", F.col("before") + rank_in_block - 1
    )


def _hash_to_unit_interval(hash_expr: str) -> str:
    """Return SQL that maps a 64-bit hash to a double in [0, 1)."""
    return f"shiftrightunsigned({hash_expr}, 11) / {2**53}D"
