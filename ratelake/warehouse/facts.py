"""Write operations for the two fact tables. Each can be retried after a failure and produces the same facts.

Each operation returns its *load id*, which is stored in `created_by` or `updated_by` on the rows it wrote.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.operators import constraints
from ratelake.operators.day_sets import join_distinct_days
from ratelake.operators.dealing import PARTITION_COLUMN
from ratelake.operators.ytd import (
    SALTED_SERIES_KEY,
    with_year,
    ytd_metrics,
    compute_ytd_metrics_since,
)
from ratelake.schemas import RATE_KEY, SERIES_KEY, SOURCE_DAY_KEY
from ratelake.warehouse.dealer import can_broadcast_each_bucket
from ratelake.warehouse.layouts import Partition
from ratelake.warehouse.star import Warehouse, new_load_id
from ratelake.warehouse.table import Table
from ratelake.workspace import ScratchFolder

# An upsert that updates less than this fraction of its partitions' rows scans them twice to avoid shuffling them.
_SPARSE_THRESHOLD = 0.1


@dataclass(frozen=True)
class UpsertResult:
    """The load id and row counts of an upsert. An existing key counts as updated even if its rate is unchanged."""

    load_id: int
    rows_inserted: int
    rows_updated: int


def load_action_expr(load_id: int) -> str:
    """Return a SQL expression that labels a row as `inserted`, `updated` or `kept` by the given load."""
    return f"CASE {load_id} WHEN created_by THEN 'inserted' WHEN updated_by THEN 'updated' ELSE 'kept' END"


def append_daily(warehouse: Warehouse, rates_df: DataFrame) -> int:
    """Append valid rates whose keys are known to be new, without rewriting existing rows."""
    load_id = new_load_id()
    new_df = warehouse.daily.dealt(rates_df).selectExpr(
        *RATE_KEY, "exchange_rate", "NULL AS payload_id"
    )
    warehouse.daily.append(warehouse.stamped(new_df, load_id), gather=False)
    return load_id


def upsert_daily(
    warehouse: Warehouse, rates_df: DataFrame, keep_newer_payloads: bool = False
) -> UpsertResult:
    """Upsert valid rates with unique keys into the daily fact. Materialize `rates_df` first, as it is read repeatedly.

    Updated rows keep their id and `created_at`. Only partitions containing updated rows are rewritten; new keys in
    other partitions are appended. The incoming rates and the rewritten partitions are shuffled once, to the tasks
    that merge and write them. If updates are sparse, the unchanged rows are not shuffled at all.

    With `keep_newer_payloads`, rates must have a `payload_id`, which is stored, and never overwrite a row with a
    higher one. This is only meaningful if all payload ids come from the same sequence.
    """
    table, load_id = warehouse.daily, new_load_id()
    payload_expr = "payload_id" if keep_newer_payloads else "bigint(NULL) AS payload_id"
    incoming_df = rates_df.selectExpr(*RATE_KEY, "exchange_rate", payload_expr)
    table.recover()
    incoming_counts = table.rows_by_partition(rates_df)
    overlapping_partitions = table.partitions().intersection(incoming_counts)
    num_incoming = incoming_counts.total()
    if not overlapping_partitions:
        table.overwrite_partitions(
            (),
            warehouse.stamped(table.dealer(incoming_counts).deal(incoming_df), load_id),
            gather=False,
        )
        return UpsertResult(load_id, num_incoming, 0)

    stored_payload_expr = "payload_id" if keep_newer_payloads else "bigint(NULL)"
    existing_keys_df = table.read(overlapping_partitions).selectExpr(
        *RATE_KEY, f"{stored_payload_expr} AS stored_payload_id"
    )
    with ScratchFolder(warehouse.spark) as scratch:
        matched_df = scratch.keep(
            join_distinct_days(
                existing_keys_df, incoming_df.drop("exchange_rate"), SERIES_KEY
            ),
            compression="zstd",
        )
        update_keys_df = matched_df.filter(
            "(payload_id < stored_payload_id) IS NOT TRUE"
        ).select(*RATE_KEY)
        update_counts = table.rows_by_partition(update_keys_df)
        existing_df, unchanged_dfs = table.read(update_counts), ()
        shuffle_counts = table.rows_by_partition(existing_df)
        if (
            update_counts.total() < _SPARSE_THRESHOLD * shuffle_counts.total()
            and can_broadcast_each_bucket(update_counts)
        ):
            chunk_dfs = map(
                scratch.keep,
                _join_in_chunks(table, update_counts, update_keys_df, "left_semi"),
            )
            existing_df = reduce(lambda acc, df: acc.union(df), chunk_dfs)
            shuffle_counts, unchanged_dfs = update_counts, _join_in_chunks(
                table, update_counts, update_keys_df, "left_anti"
            )

        repartition = table.dealer(incoming_counts + shuffle_counts).deal
        incoming_df, num_matched = repartition(incoming_df), update_counts.total()
        if keep_newer_payloads:
            outdated_keys_df = matched_df.filter(
                "payload_id < stored_payload_id"
            ).select(*RATE_KEY)
            # Spark would push an anti join below the repartition, shuffling the rates twice.
            outdated_flags_df = (
                repartition(outdated_keys_df)
                .selectExpr("*", "true AS is_outdated")
                .hint("merge")
            )
            incoming_df = incoming_df.join(
                outdated_flags_df, [*RATE_KEY, PARTITION_COLUMN], "left"
            ).filter("is_outdated IS NULL")
            num_matched += outdated_keys_df.count()

        preserved_cols = ("created_at", "created_by")
        updated_cols = ("exchange_rate", "payload_id", "updated_at", "updated_by")
        merged_df = (
            repartition(existing_df)
            .selectExpr("*", "true AS is_stored")
            .alias("old")
            .join(
                warehouse.stamped(incoming_df, load_id).alias("new"),
                [*RATE_KEY, PARTITION_COLUMN],
                "full",
            )
            # A non-nullable id lets the table skip looking up its max id.
            .selectExpr(
                (
                    "if(is_stored, coalesce(id, 0), NULL) AS id"
                    if num_matched < num_incoming
                    else "coalesce(id, 0) AS id"
                ),
                *RATE_KEY,
                *(
                    f"if(is_stored, old.{name}, new.{name}) AS {name}"
                    for name in preserved_cols
                ),
                *(
                    f"coalesce(new.{name}, old.{name}) AS {name}"
                    for name in updated_cols
                ),
            )
        )
        table.overwrite_partitions(
            update_counts, merged_df, gather=False, kept=unchanged_dfs
        )
    return UpsertResult(load_id, num_incoming - num_matched, update_counts.total())


def is_upsert_intact(warehouse: Warehouse, result: UpsertResult) -> bool:
    """Return whether every row written by the upsert is still in the daily fact, unmodified."""
    warehouse.daily.recover()
    written_df = warehouse.daily.read().filter(F.col("updated_by") == result.load_id)
    return written_df.count() == result.rows_inserted + result.rows_updated


def rebuild_ytd(warehouse: Warehouse) -> int:
    """Rebuild the entire year-to-date fact from the daily fact."""
    load_id = new_load_id()
    warehouse.daily.recover()
    rates_df = warehouse.daily.read()
    metrics_df = ytd_metrics(
        warehouse.ytd.year_dealer(rates_df, SERIES_KEY).deal(rates_df),
        SALTED_SERIES_KEY,
    )
    warehouse.ytd.overwrite(warehouse.stamped(metrics_df, load_id), gather=False)
    return load_id


def refresh_ytd(
    warehouse: Warehouse, changed_keys_df: DataFrame, history: DataFrame | None = None
) -> int:
    """Incrementally refresh the year-to-date fact after the keys in `changed_keys_df` were written to the daily fact.

    A rate affects all later rows of its pair and year, so rows are recomputed from each year's earliest changed date,
    taking earlier rates into account. If `changed_keys_df` has no currency columns, all pairs of its sources are
    refreshed. Rates are read from `history` if given, otherwise from the daily fact. Only partitions containing stale
    rows are rewritten, so new dates are simply appended. New rows are computed in the tasks that write them.
    Unchanged rows in those partitions are not shuffled, unless a source bucket has too many changes to broadcast.
    """
    daily = warehouse.daily
    ytd = warehouse.ytd
    load_id = new_load_id()
    daily.recover()
    ytd.recover()
    series_cols = [name for name in SERIES_KEY if name in changed_keys_df.columns]
    join_keys = [*series_cols, "rate_year"]
    year_start = "trunc(stale_from, 'year')"
    year_end = "make_date(rate_year, 12, 31)"
    with ScratchFolder(warehouse.spark) as scratch:
        stale_ranges_df = scratch.keep(
            with_year(changed_keys_df)
            .groupBy(*join_keys)
            .agg(F.expr("min(rate_date) AS stale_from"))
        )
        if history is None:
            history = daily.read(
                daily.partitions_spanned(stale_ranges_df, year_start, year_end)
            )
        partitioner = ytd.year_dealer(history, series_cols)
        join_stale_ranges = partitioner.joiner(
            stale_ranges_df, join_keys, dated_by="stale_from"
        )
        is_stale = F.expr("(rate_date >= stale_from) IS TRUE")
        rates_df = partitioner.deal(join_stale_ranges(with_year(history), "inner"))
        recomputed_df = warehouse.stamped(
            compute_ytd_metrics_since(rates_df, is_stale, SALTED_SERIES_KEY), load_id
        )

        last_dates_df = ytd.last_dates(
            ytd.partitions_spanned(stale_ranges_df, "stale_from", year_end), series_cols
        )
        stale_partitions = ytd.partitions_of(
            join_stale_ranges(with_year(last_dates_df), "inner").filter(is_stale)
        )
        unchanged_dfs = (
            partitioner.joiner(chunk_ranges_df, join_keys, dated_by="stale_from")(
                with_year(chunk_df), "left"
            ).filter(~is_stale)
            for chunk_df, chunk_ranges_df in ytd.slices(
                stale_partitions, stale_ranges_df
            )
        )
        ytd.overwrite_partitions(
            stale_partitions, recomputed_df, gather=False, kept=unchanged_dfs
        )
    return load_id


def replace_ytd_dates(warehouse: Warehouse, batch_df: DataFrame) -> int:
    """Delete all year-to-date rows for each source and date in the batch, then insert the batch.

    Validation runs first, so an invalid batch deletes nothing.
    """
    constraints.enforce(
        batch_df, constraints.ytd_rules(warehouse.known_codes()), RATE_KEY
    )
    load_id = new_load_id()
    warehouse.ytd.replace_days(warehouse.stamped(batch_df, load_id), batch_df)
    return load_id


def find_days_missing_ytd(warehouse: Warehouse, start_date: date) -> DataFrame:
    """Return the daily fact's sources and dates, from `start_date` on, without a matching year-to-date row count."""
    daily_counts_df, ytd_counts_df = (
        table.read_dates(start_date)
        .filter(F.col("rate_date") >= start_date)
        .groupBy(*SOURCE_DAY_KEY)
        .count()
        for table in (warehouse.daily, warehouse.ytd)
    )
    return daily_counts_df.join(
        ytd_counts_df, [*SOURCE_DAY_KEY, "count"], "left_anti"
    ).drop("count")


def _join_in_chunks(
    table: Table, partitions: Collection[Partition], keys_df: DataFrame, how: str
) -> Iterator[DataFrame]:
    """Join the partitions to the materialized `keys_df` in chunks, broadcasting the keys to avoid a shuffle."""
    return (
        chunk_df.join(F.broadcast(chunk_keys_df), list(RATE_KEY), how)
        for chunk_df, chunk_keys_df in table.slices(partitions, keys_df)
    )
