"""Repartitioning helpers that size partitions by row count.

Rates are many times larger in a sort than in a compressed shuffle, so partitions sized by shuffle bytes spill.
Repartitioned rows include `PARTITION_COLUMN`; a window, aggregation or join keyed on it needs no further shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

PARTITION_COLUMN = "_task"
MONTH = "trunc(rate_date, 'month')"

# This many rows of the widest fact table (year-to-date) take a few hundred MB to compute and sort.
ROWS_PER_TASK = 1_200_000
_MIN_ROWS_PER_PARTITION = 5_000


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count that targets at most `ROWS_PER_TASK` rows each and uses all cores given enough rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_PARTITION
    )
    return max(1, parallelism, math.ceil(n_rows / ROWS_PER_TASK))


def repartition_by_id(
    rows: DataFrame, partition_expr: str, num_partitions: int
) -> DataFrame:
    """Repartition by the ID that `partition_expr` evaluates to, adding it as `PARTITION_COLUMN`."""
    return rows.selectExpr(
        "*", f"int(coalesce({partition_expr}, 0)) AS {PARTITION_COLUMN}"
    ).repartitionById(num_partitions, PARTITION_COLUMN)


def deal(rows: DataFrame, key_exprs: Sequence[str], num_partitions: int) -> DataFrame:
    """Hash-partition by `key_exprs`, so that rows with equal keys are in the same partition."""
    return repartition_by_id(
        rows,
        f"pmod(xxhash64({', '.join(key_exprs)}), {num_partitions})",
        num_partitions,
    )


def join_facts(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two stored fact tables on a key that includes `rate_date`. Counting their rows costs an extra scan of both.

    Rows are partitioned by series and month, since similar rows compress better when co-located.
    """
    num_partitions = choose_num_partitions(
        left.sparkSession, left.select().union(right.select()).count()
    )
    # Cast to a common type, since equal values of different types can hash differently.
    series_exprs = [
        f"try_cast({name} AS {dtype})"
        for name, dtype in right.dtypes
        if name in key and name != "rate_date"
    ]
    left, right = (
        deal(df, [*series_exprs, MONTH], num_partitions) for df in (left, right)
    )
    return left.join(right.hint("merge"), [*key, PARTITION_COLUMN], how).drop(
        PARTITION_COLUMN
    )
