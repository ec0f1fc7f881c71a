"""Warehouse creation, staged batch validation and standalone fact table write operations."""

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.etl.load import append_staged, upsert_staged
from ratelake.functions.codes import CURRENCY_PAIR
from ratelake.operators import batches, constraints
from ratelake.operators.checklist import audit_ytd
from ratelake.operators.coverage import row_counts
from ratelake.operators.currencies import collect_dimension_codes, with_normalized_codes
from ratelake.operators.dealing import (
    PARTITION_COLUMN,
    deal,
    join_facts,
    choose_num_partitions,
)
from ratelake.operators.skew import skew_join
from ratelake.operators.ytd import SALTED_SERIES_KEY, compute_ytd_metrics_since
from ratelake.plans.defaults import AS_OF
from ratelake.plans.starting_points import (
    open_warehouse,
    get_pending_rates,
    open_seeded_warehouse,
    open_warehouse_with_history,
)
from ratelake.schemas import DAILY_COLUMNS, RATE_KEY, SERIES_KEY, YTD_COLUMNS
from ratelake.session import run_concurrently
from ratelake.sources.tables import read_table
from ratelake.warehouse import facts
from ratelake.warehouse.star import VIEWS
from ratelake.workspace import materialize


def create_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    drop_existing: bool = False,
    run_time: datetime | None = None,
) -> DataFrame:
    """Create the star schema and views in the catalog, load historical data, and return each object's row count."""
    database = database or f"rates_{uuid.uuid4().hex}"
    warehouse = open_warehouse(spark, output_dir, run_time)
    warehouse.create(database, drop_existing)
    run_concurrently(
        spark,
        lambda: warehouse.seed_currencies(
            read_table(spark, data_dir, "dim_currencies")
        ),
        lambda: warehouse.import_history(read_table(spark, data_dir, "daily_rates")),
        lambda: warehouse.import_run_log(read_table(spark, data_dir, "run_log")),
    )
    counts = row_counts(
        {
            name: spark.table(f"{database}.{name}")
            for name in (*warehouse.tables, *VIEWS)
        }
    )
    kind = F.when(F.col("table_name").isin(*VIEWS), "view").otherwise("table")
    return counts.select(
        F.col("table_name").alias("object_name"), kind.alias("object_kind"), "row_count"
    )


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range, and distinct date and pair counts of each staged batch."""
    return batches.profile_batches(_read_staged_rates(spark, data_dir))


def staged_rate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staged line and violated warehouse constraint."""
    rules = constraints.daily_rules(
        collect_dimension_codes(read_table(spark, data_dir, "dim_currencies"))
    )
    violations = constraints.violations(_read_staged_rates(spark, data_dir), rules)
    return violations.select("line_id", "rule", "batch_id", "source_id")


def staged_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged keys that are duplicated or already exist in the daily table."""
    return batches.find_key_conflicts(
        _read_staged_rates(spark, data_dir), read_table(spark, data_dir, "daily_rates")
    )


def upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each staged batch that a load would insert, update or reject, without writing them."""
    staged_rates = _read_staged_rates(spark, data_dir)
    rejected_batches = batches.find_rejected_batches(
        staged_rates,
        collect_dimension_codes(read_table(spark, data_dir, "dim_currencies")),
    )
    return batches.upsert_counts(
        staged_rates, rejected_batches, read_table(spark, data_dir, "daily_rates")
    )


def append_daily_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append staged batches that contain only new keys, and return the daily table with the new rows flagged."""
    warehouse = open_seeded_warehouse(spark, data_dir, output_dir, run_time)
    warehouse.import_daily(read_table(spark, data_dir, "daily_rates"))
    load_id = append_staged(read_table(spark, data_dir, "staged_rates"), warehouse)
    return warehouse.daily.read().selectExpr(
        *DAILY_COLUMNS, f"created_by <=> {load_id} AS appended"
    )


def upsert_daily_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert staged batches and return the daily table with each row marked `inserted`, `updated` or `kept`."""
    warehouse = open_seeded_warehouse(spark, data_dir, output_dir, run_time)
    warehouse.import_daily(read_table(spark, data_dir, "daily_rates"))
    load_id = upsert_staged(read_table(spark, data_dir, "staged_rates"), warehouse)
    return warehouse.daily.read().selectExpr(
        *DAILY_COLUMNS, f"{facts.load_action_expr(load_id)} AS action"
    )


def replace_ytd_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Overwrite entire dates with the staged keys' metrics, and return the YTD table with those rows flagged."""
    warehouse = open_seeded_warehouse(spark, data_dir, output_dir, run_time)
    warehouse.import_ytd(read_table(spark, data_dir, "daily_rates"))
    load_id = facts.replace_ytd_dates(
        warehouse, _compute_staged_ytd_metrics(spark, data_dir)
    )
    return warehouse.ytd.read().selectExpr(
        *RATE_KEY, *YTD_COLUMNS, f"created_by = {load_id} AS from_batch"
    )


def stored_ytd_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert the staged rates, overwrite only their dates in the YTD table, and audit the result."""
    warehouse = open_warehouse_with_history(spark, data_dir, output_dir, run_time)
    run_concurrently(
        spark,
        lambda: upsert_staged(read_table(spark, data_dir, "staged_rates"), warehouse),
        lambda: facts.replace_ytd_dates(
            warehouse, _compute_staged_ytd_metrics(spark, data_dir)
        ),
    )
    return audit_ytd(warehouse.daily.read(), warehouse.ytd.read())


def ytd_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = AS_OF,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build a YTD table for dates before `since`, load the rest incrementally, and return the added rows."""
    daily = read_table(spark, data_dir, "daily_rates")
    is_new = F.col("rate_date") >= since
    warehouse = open_warehouse(spark, output_dir, run_time)
    warehouse.import_ytd(daily.filter(~is_new))
    facts.refresh_ytd(warehouse, daily.filter(is_new), history=daily)
    return (
        warehouse.ytd.read_dates(since)
        .filter(is_new)
        .selectExpr(*RATE_KEY, *YTD_COLUMNS)
    )


def ytd_recompute_from(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Apply staged corrections, then refresh and return each source's YTD rows from its earliest corrected date."""
    warehouse = open_warehouse_with_history(spark, data_dir, output_dir, run_time)
    changes = batches.detect_rate_changes(
        get_pending_rates(spark, data_dir), warehouse.daily.read()
    )
    corrections = materialize(changes.filter("old_rate IS NOT NULL"))
    start_dates = materialize(
        corrections.groupBy("source_id").agg(
            F.expr("min(rate_date) AS start_date"),
            F.expr(f"collect_set({CURRENCY_PAIR}) AS corrected_pairs"),
        )
    )

    def read_ytd_since_start() -> DataFrame:
        return skew_join(
            warehouse.ytd.read(), start_dates, ["source_id"], "inner"
        ).filter("rate_date >= start_date")

    # Only rows of corrected pairs are replaced, so snapshot and compare only those.
    metrics_expr = f"struct({', '.join(YTD_COLUMNS)})"
    affected_rows = read_ytd_since_start().filter(
        f"array_contains(corrected_pairs, {CURRENCY_PAIR})"
    )
    previous_metrics = materialize(
        affected_rows.selectExpr(*RATE_KEY, f"{metrics_expr} AS before")
    )
    facts.upsert_daily(warehouse, corrections)
    is_replaced = F.col("created_by").eqNullSafe(
        facts.refresh_ytd(warehouse, corrections)
    )
    output_cols = (*RATE_KEY, "start_date", *YTD_COLUMNS)
    return (
        join_facts(
            read_ytd_since_start().filter(is_replaced), previous_metrics, RATE_KEY
        )
        .selectExpr(*output_cols, f"{metrics_expr} IS DISTINCT FROM before AS changed")
        .union(
            read_ytd_since_start()
            .filter(~is_replaced)
            .selectExpr(*output_cols, "false AS changed")
        )
    )


def _read_staged_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_normalized_codes(read_table(spark, data_dir, "staged_rates"))


def _compute_staged_ytd_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute YTD metrics for the staged keys after merging the staged rates with the stored rates."""
    daily = read_table(spark, data_dir, "daily_rates").select(
        *RATE_KEY, "exchange_rate"
    )
    incoming = materialize(get_pending_rates(spark, data_dir))
    combined = daily.selectExpr("*", "false AS is_staged").unionByName(
        incoming.selectExpr("*", "true AS is_staged")
    )
    # Repartition by series so that merging, computing metrics and filtering need no further shuffle.
    merged = (
        deal(combined, SERIES_KEY, choose_num_partitions(spark, combined.count()))
        .withColumn(
            "is_replaced",
            F.max("is_staged").over(Window.partitionBy(*RATE_KEY, PARTITION_COLUMN))
            & ~F.col("is_staged"),
        )
        .filter("NOT is_replaced")
    )
    return materialize(
        compute_ytd_metrics_since(merged, F.col("is_staged"), SALTED_SERIES_KEY).drop(
            PARTITION_COLUMN
        )
    )
