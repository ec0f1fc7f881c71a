"""Joins and window operations that stay parallel on skewed keys."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratelake.functions.sql import bind
from ratelake.session import shuffle_partitions

# A key is hot if sampled at least this often; at 32 samples per task that is an eighth of an average partition.
_HOT_KEY_MIN_SAMPLES = 4
_SAMPLES_PER_TASK = 32
# Block boundaries are embedded in the plan, so beyond this size sample only enough to find keys that fill a partition.
_SUFFICIENT_SAMPLE_SIZE = 16_384


def skew_join(
    skewed_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `skewed_df` to `lookup_df`, which has one row per join key.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise adaptive query execution splits the skewed
    partitions of `skewed_df`, unless the join shares its shuffle with an aggregate or a window before or
    after it. Adding a hash of the key to the join keys forces a separate shuffle.
    """
    # Equal values have the same hash only if they have the same type.
    key_casts = (
        f"try_cast({name} AS {data_type})"
        for name, data_type in lookup_df.dtypes
        if name in on
    )
    key_hash = f"xxhash64({', '.join(key_casts)}) AS _key_hash"
    joined_df = skewed_df.selectExpr("*", key_hash).join(
        lookup_df.selectExpr("*", key_hash), [*on, "_key_hash"], how
    )
    return joined_df.drop("_key_hash")


class SkewAwareWindow:
    """A window over the preceding rows of each key that spreads hot keys across tasks.

    A bounded sample of `df` identifies the hot keys, and the sampled rows split each into blocks of roughly
    equal size. The window is partitioned by key and block, and seeded with one extra row that aggregates the
    key's earlier blocks. Other keys are not split and cost no more than a regular window. Sampling affects
    only load balancing, never the result.

    `order` lists non-null bigint expressions that together uniquely identify a row within its key.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        descending: bool = False,
    ):
        self._keys = list(keys)
        self._order = [f"~({expr})" if descending else expr for expr in order]
        self._key_hash = f"xxhash64({', '.join(keys)})"
        self._position = f"array({self._key_hash}, {', '.join(self._order)})"

        samples = _sample_distinct(df, [self._key_hash, *self._order])
        key_counts = Counter(key_hash for key_hash, *_ in samples)
        self._cuts = sorted(
            position
            for position in samples
            if key_counts[position[0]] >= _HOT_KEY_MIN_SAMPLES
        )

    def with_previous(self, df: DataFrame, value_expr: str, name: str) -> DataFrame:
        """Add column `name` with the last non-null `value_expr` among the preceding rows of the same key."""
        block_agg = f"max_by(_value, if(_value IS NOT NULL, {self._position}, NULL))"
        return self._scan(
            df, self._keys, value_expr, name, block_agg, "last(_value, true)"
        )

    def with_row_number(
        self, df: DataFrame, name: str, restart_by: Sequence[str] = ()
    ) -> DataFrame:
        """Add column `name` with the 1-based row number among rows with the same key and `restart_by` values."""
        counted_df = self._scan(
            df, [*self._keys, *restart_by], "1L", name, "count(*)", "sum(_value)"
        )
        return counted_df.withColumn(name, F.expr(f"coalesce({name}, 0) + 1"))

    def _scan(
        self,
        df: DataFrame,
        keys: Sequence[str],
        value_expr: str,
        name: str,
        block_agg: str,
        window_agg: str,
    ) -> DataFrame:
        values_df = df.selectExpr("*", f"{value_expr} AS _value")
        if not self._cuts:
            return values_df.withColumn(
                name, F.expr(window_agg).over(_preceding_window(keys, self._order))
            ).drop("_value")

        hot_hashes = sorted({f"{boundary[0]}L" for boundary in self._cuts})
        is_hot = f"{self._key_hash} IN ({', '.join(hot_hashes)})"
        block_id = f"if({is_hot}, {_binary_search_expr(self._cuts, self._position)}, 0) AS _block"
        seed_df = (
            values_df.filter(is_hot)
            .selectExpr("*", block_id)
            .groupBy(*keys, "_block")
            .agg(F.expr(f"{block_agg} AS _value"), F.expr("true AS _is_opening"))
            .withColumn(
                "_value", F.expr(window_agg).over(_preceding_window(keys, ["_block"]))
            )
        )
        # A seed row is null in all other columns, so it sorts first in its block.
        return (
            values_df.selectExpr("*", block_id)
            .unionByName(seed_df, allowMissingColumns=True)
            .withColumn(
                name,
                F.expr(window_agg).over(
                    _preceding_window([*keys, "_block"], self._order)
                ),
            )
            .filter("_is_opening IS NULL")
            .drop("_value", "_block", "_is_opening")
        )


def _sample_distinct(df: DataFrame, exprs: Sequence[str]) -> list[list[int]]:
    """Take a bounded uniform sample of distinct tuples in one pass, keeping the lowest-hash tuple per bucket."""
    num_partitions = shuffle_partitions(df.sparkSession)
    num_buckets = max(
        min(_SAMPLES_PER_TASK * num_partitions, _SUFFICIENT_SAMPLE_SIZE),
        _HOT_KEY_MIN_SAMPLES * num_partitions,
    )
    row_hash = f"xxhash64({', '.join(exprs)})"
    min_hash_tuple = F.expr(
        "array({})".format(", ".join(f"min_by({expr}, {row_hash})" for expr in exprs))
    )
    return [
        row[1]
        for row in df.groupBy(F.expr(f"pmod({row_hash}, {num_buckets})"))
        .agg(min_hash_tuple)
        .collect()
    ]


def _preceding_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(F.expr, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _binary_search_expr(boundaries: list[list[int]], position: str) -> str:
    """Build a SQL expression that counts the sorted `boundaries` at or before `position`."""
    boundary_array = f"from_json('{boundaries}', 'array<array<bigint>>')"
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    next_index = (
        f"if(get({boundary_array}, found + step - 1) <= position, found + step, found)"
    )
    return bind(
        "position",
        position,
        f"aggregate(array({steps}), 0, (found, step) -> {next_index})",
    )
