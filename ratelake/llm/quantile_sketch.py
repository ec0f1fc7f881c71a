"""Mergeable quantile sketches for non-negative values, stored as rows of (keys, `bucket`, `count`).

Buckets grow geometrically, as in DDSketch (Masson, Rim and Lee, 2019), so every quantile is accurate to within
`RELATIVE_ERROR`. Merging sums the bucket counts. It is lossless and order-independent, so quantiles are identical
across reruns and partitionings. Sketch size is bounded by the range of the values, regardless of how many there are.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Far enough below all other buckets that its value underflows to exactly 0.
_ZERO_BUCKET = -(2**30)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of `value_col` per key, ignoring nulls."""
    bucket = F.expr(
        f"if({value_col} > 0, int(ceil(ln({value_col}) / {math.log(_GAMMA)}D)), {_ZERO_BUCKET}) AS bucket"
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .select(*keys, bucket)
        .groupBy(*keys, "bucket")
        .count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per key, e.g. to roll up finer-grained keys or combine multiple batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the `count` of values and the estimated quantiles for each key.

    `probabilities` maps output column names to quantile probabilities. Each quantile is the smallest value whose
    cumulative fraction reaches its probability.
    """
    key_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(key_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(key_window)
    bucket_value = f"2 * pow({_GAMMA}D, bucket) / {1 + _GAMMA}D"
    quantile_exprs = (
        F.expr(f"min(if(reached >= {p}D, {bucket_value}, NULL)) AS {name}")
        for name, p in probabilities.items()
    )
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_exprs)
    )
