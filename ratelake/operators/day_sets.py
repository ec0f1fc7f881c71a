"""Monthly bitmaps for comparing date keys. Encoding a group's days in one integer shuffles far fewer rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.operators.dealing import MONTH


def build_day_bitmaps(
    df: DataFrame, key: Sequence[str], *measures: Column
) -> DataFrame:
    """Group by `key`, with `month` in place of `rate_date`. Bit n of `days` is set if day n + 1 is present."""
    grouped = df.groupBy(
        *(name for name in key if name != "rate_date"), F.expr(f"{MONTH} AS month")
    )
    return grouped.agg(
        F.expr("bit_or(shiftleft(1L, day(rate_date) - 1)) AS days"), *measures
    )


def join_distinct_days(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join the distinct rows of two DataFrames on `on` and `rate_date`."""
    left, right = (build_day_bitmaps(df, df.columns) for df in (left, right))
    return (
        left.join(right.withColumnRenamed("days", "other_days"), [*on, "month"])
        .filter("days & other_days != 0")
        .selectExpr("*", "explode(sequence(0, 30)) AS place")
        .filter("getbit(days & other_days, place) = 1")
        .selectExpr(
            "* EXCEPT (month, days, other_days, place)",
            "date_add(month, place) AS rate_date",
        )
    )
