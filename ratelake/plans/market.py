"""Market consensus across sources and per-source quote statistics."""

from pyspark.sql import DataFrame, SparkSession

from ratelake.operators import consensus, quotes, routes, sketches
from ratelake.operators.currencies import collect_dimension_codes
from ratelake.operators.ticks import filter_valid_ticks
from ratelake.plans.starting_points import stored_rates
from ratelake.sources.tables import read_table


def quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes revised after first delivery. The warehouse stores only their latest value."""
    return quotes.quote_revisions(
        quotes.usable_quotes(read_table(spark, data_dir, "raw_quotes"))
    )


def consensus_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median euro rate across sources for each date and currency."""
    return consensus.consensus_rates(_read_source_votes(spark, data_dir))


def source_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the deviation of each source's quotes from the consensus."""
    return consensus.source_deviation(_read_source_votes(spark, data_dir))


def weighted_consensus(
    spark: SparkSession, data_dir: str, iterations: int = 5
) -> DataFrame:
    """Compute a consensus that gives more weight to accurate sources and less to outlier quotes."""
    return consensus.weighted_consensus(_read_source_votes(spark, data_dir), iterations)


def pivot_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a euro rate for every currency reachable from the euro in each day's graph of closing ticks."""
    return routes.find_pivot_routes(
        routes.build_closing_rate_edges(
            filter_valid_ticks(read_table(spark, data_dir, "rate_ticks"))
        )
    )


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each pair's daily changes across all sources."""
    return sketches.change_quantiles(stored_rates(spark, data_dir))


def approx_tick_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate hourly median rate and spread from the ticks of all sources."""
    return sketches.tick_consensus(
        filter_valid_ticks(read_table(spark, data_dir, "rate_ticks")).distinct()
    )


def approx_quote_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of sources and quotes, per month and overall."""
    return sketches.quote_coverage(read_table(spark, data_dir, "raw_quotes"))


def _read_source_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = collect_dimension_codes(read_table(spark, data_dir, "dim_currencies"))
    return consensus.get_final_source_rates(
        read_table(spark, data_dir, "raw_quotes"), codes
    )
