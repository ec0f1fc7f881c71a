"""Reconciliation of two versions of the daily fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.exact import from_units, quotient_units
from ratelake.schemas import RATE_KEY


def reconcile(stored_df: DataFrame, derived_df: DataFrame) -> DataFrame:
    """Count unmatched keys and equal and differing rates per source and month, and report the largest difference."""
    joined_df = stored_df.selectExpr(*RATE_KEY, "exchange_rate AS stored").join(
        derived_df.selectExpr(*RATE_KEY, "exchange_rate AS derived"),
        list(RATE_KEY),
        "full",
    )
    relative_diff = quotient_units("abs(derived - stored)", "stored", scale=8)
    return joined_df.groupBy(
        "source_id", F.trunc("rate_date", "month").alias("month_start")
    ).agg(
        F.expr("count_if(derived IS NULL) AS only_stored"),
        F.expr("count_if(stored IS NULL) AS only_derived"),
        F.expr("count_if(stored = derived) AS same_rate"),
        F.expr("count_if(stored != derived) AS different_rate"),
        F.expr(f"{from_units(f'max({relative_diff})', 18, 6)} AS max_difference_pct"),
    )
