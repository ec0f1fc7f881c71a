"""Exact medians of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.operators.skew import skew_join
from ratelake.workspace import materialize


class MedianPreprocessor:
    """Prepares values for Spark's exact `median`, which holds all distinct values of a group in one task.

    For each group of `rows` with more than `max_values` rows, a quantile sketch finds bounds that are
    guaranteed to enclose the middle values, since its rank error is at most 1 / accuracy. Clamping to that band
    preserves the median while leaving only about 6 / accuracy of the values distinct.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        max_values: int = 50_000,
        accuracy: int = 10_000,
    ):
        self._group = group_cols
        # At an accuracy of 6, the band already spans the whole group.
        self._accuracy = max(accuracy, 6)
        large_groups = (
            rows.groupBy(*group_cols)
            .count()
            .filter(f"count > {max_values:d}")
            .drop("count")
        )
        self._large = None if large_groups.isEmpty() else materialize(large_groups)

    def band(self, rows: DataFrame, value_expr: str) -> DataFrame:
        """Add the clamped `value_expr` as `banded`, preserving group medians, even under an increasing transform."""
        if self._large is None:
            return rows.selectExpr("*", f"{value_expr} AS banded")
        margin = 3 / self._accuracy
        bounds_expr = f"percentile_approx({value_expr}, array({0.5 - margin}D, {0.5 + margin}D), {self._accuracy}) AS band"
        bands = (
            skew_join(rows, self._large, self._group, "left_semi")
            .groupBy(*self._group)
            .agg(F.expr(bounds_expr))
        )
        # Small groups have a null band, which `greatest` and `least` skip.
        return skew_join(rows, bands, self._group).selectExpr(
            "* EXCEPT (band)",
            f"least(greatest({value_expr}, band[0]), band[1]) AS banded",
        )
