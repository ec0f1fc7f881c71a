"""A partitioned Parquet table that supports appends, upserts and deletes. Assumes a single writer at a time."""

import json
import logging
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratelake.functions.sql import literal
from ratelake.operators.day_sets import join_distinct_days
from ratelake.operators.dealing import PARTITION_COLUMN
from ratelake.schemas import SOURCE_DAY_KEY
from ratelake.session import clone_session
from ratelake.warehouse import staging
from ratelake.warehouse.dealer import (
    BalancedPartitioner,
    group_partitions_for_broadcast,
)
from ratelake.warehouse.layouts import SourceBucketing, PartitionLevel, Partition
from ratelake.workspace import Folder, ScratchFolder

logger = logging.getLogger(__name__)

_NUM_SALTS = 4
_MAX_WRITE_TASKS = 2**20

# Rates are too high-cardinality for dictionary encoding. Small row groups let a task keep many files open.
_COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
}

# Unpublished staging directories written by this process, keyed by name. Only these may be deleted.
_owned_staging_dirs: dict[str, ScratchFolder] = {}


class Table:
    """A Parquet table with a declared schema, stored at `path`. Writes rewrite only the affected partitions.

    Spark's partition overwrite deletes a directory before moving its replacement in, so new partitions are
    first written in full to a staging directory, which is retained until they are published. If a writer crashes
    in between, reads fail until the next writer republishes them, and no existing data is lost.

    `layout` is one or more partition levels; date-based methods require the first to be a date level.
    Files are sorted by `sort_by` to enable data skipping on those columns. Rows written without a value in
    `id_column` are assigned an id above all existing ids. `compact` selects Parquet options tuned for rate tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: PartitionLevel | Sequence[PartitionLevel] = (),
        sort_by: Sequence[str] = (),
        id_column: str | None = None,
        compact: bool = False,
    ):
        self.spark = spark
        self.path = path
        self._layout = [layout] if isinstance(layout, PartitionLevel) else list(layout)
        self._partition_by = [level.column for level in self._layout]
        self._sort_by = sort_by
        self._id_column = id_column
        self._id_floor = 0
        self._encoding = _COMPACT_PARQUET_OPTIONS if compact else {}
        self._types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        self._stored_schema = ", ".join(
            [schema, *(f"{column} int" for column in self._partition_by)]
        )
        self._folder = Folder(spark, path)
        self._catalog_name: str | None = None

    def partitions(self) -> set[Partition]:
        return self._partitions_in(self._folder)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the existing partitions that the rows of `df` map to."""
        existing = self.partitions()
        return existing and existing.intersection(self.rows_by_partition(df))

    def rows_by_partition(self, df: DataFrame) -> Counter[Partition]:
        """Count the rows of `df` per partition. The result size is bounded by the number of periods and buckets."""
        return _count_by_partition(df, self._layout)

    def last_dates(
        self, partitions: Collection[Partition], group_by: Sequence[str]
    ) -> DataFrame:
        """Return the latest `rate_date` per group in each of the given partitions."""
        grouped = self.read(partitions).groupBy(
            *group_by, F.expr(self._layout[0].expression)
        )
        return grouped.agg(F.expr("max(rate_date) AS rate_date")).select(
            *group_by, "rate_date"
        )

    def dealer(
        self,
        row_counts: Counter[Partition],
        colocate_by: Sequence[str] = ("source_id",),
    ) -> BalancedPartitioner:
        """Build a partitioner from approximate per-partition row counts."""
        return BalancedPartitioner(
            self.spark, self._layout, row_counts, self._typed(colocate_by)
        )

    def year_dealer(
        self, df: DataFrame, colocate_by: Sequence[str]
    ) -> BalancedPartitioner:
        """Build a partitioner that colocates each group's full year in one task. Counts `df` to estimate sizes."""
        yearly_layout = [replace(self._layout[0], grain="year"), *self._layout[1:]]
        return BalancedPartitioner(
            self.spark,
            yearly_layout,
            _count_by_partition(df, yearly_layout),
            self._typed(colocate_by),
        )

    def dealt(self, df: DataFrame, fan_out: int = 1) -> DataFrame:
        """Count `df` and repartition it into write tasks, assuming `fan_out` output rows per input row."""
        if PARTITION_COLUMN in df.columns:
            return df
        row_counts = Counter(
            {
                partition: count * fan_out
                for partition, count in self.rows_by_partition(df).items()
            }
        )
        return self.dealer(row_counts).deal(df)

    def partitions_spanned(
        self,
        df: DataFrame,
        first: str = f"DATE '{date.min}'",
        last: str = f"DATE '{date.max}'",
    ) -> set[Partition]:
        """Return the existing partitions of each row's source that overlap the range between two date expressions."""
        existing = self.partitions()
        if not existing:
            return existing
        date_level, *other_levels = self._layout
        group_exprs = (
            f"{date_level.expression_of(last)} AS high",
            *(level.expression for level in other_levels),
        )
        ranges = (
            df.groupBy(*map(F.expr, group_exprs))
            .agg(F.expr(f"min({date_level.expression_of(first)})"))
            .collect()
        )
        periods = {partition[0] for partition in existing}
        return existing.intersection(
            (period, *bucket)
            for high, *bucket, low in ranges
            for period in periods
            if low <= period <= high
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The DataFrame is valid only until the next write."""
        staging.require_published(self._folder)
        if (partitions is not None and not partitions) or not self._folder.exists():
            return self._no_rows()
        return self._scan(self.spark, partitions).drop(*self._partition_by)

    def read_dates(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read the full partitions that overlap a date range, without listing the files of other periods."""
        low, high = map(self._layout[0].period_of, (first, last))
        return self.read(
            {(period,) for period in self._periods() if low <= period <= high}
        )

    def read_for_update(self, df: DataFrame) -> DataFrame:
        """Recover any interrupted write, then read the partitions that the rows of `df` map to."""
        self.recover()
        return self.read(self.partitions_of(df) if self._layout else None)

    def slices(
        self, partitions: Collection[Partition], lookup_df: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the partitions' rows for copying, with their sources' stored lookup rows, batched by source bucket.

        Each batch has at least one bucket, and as many as keep its share of `lookup_df` small enough to broadcast.
        """
        if not partitions:
            return
        source_levels = self._layout[1:]
        row_counts = _count_by_partition(lookup_df, source_levels)
        for buckets in group_partitions_for_broadcast(
            {partition[1:]: row_counts[partition[1:]] for partition in partitions}
        ):
            batch_df = self._scan(
                self._copier,
                [partition for partition in partitions if partition[1:] in buckets],
            )
            bucket_filter = _partition_predicate(
                [level.expression for level in source_levels], buckets
            )
            yield batch_df.drop(*self._partition_by), lookup_df.filter(bucket_filter)

    def missing(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose key is not in the table."""
        return df.join(self.read_for_update(df), list(key), "left_anti")

    def append(self, df: DataFrame, gather: bool = True) -> None:
        """Append rows. With `gather=False`, each task writes its own rows without a shuffle."""
        self.recover()
        self._write(self._prepared(df, gather), self.path, "append")

    def insert_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append only the rows whose key is not in the table, making the insert idempotent."""
        self.append(self.missing(df, key))

    def replace(
        self, df: DataFrame, key: Sequence[str], scope: DataFrame | None = None
    ) -> None:
        """Delete the existing rows that match `scope` on `key`, and insert `df`.

        `scope` defaults to `df`, which makes this an upsert. It must cover every key in `df`, and rows with the
        same key must belong to the same partition.
        """
        self.recover()
        scope = df if scope is None else scope
        affected = self.partitions_of(scope)
        retained_df = self.read(affected).join(
            scope.selectExpr(*key), list(key), "left_anti"
        )
        self.overwrite_partitions(
            affected, retained_df.unionByName(df.selectExpr(*self._types))
        )

    def replace_days(self, df: DataFrame, days_df: DataFrame) -> None:
        """Delete the existing rows for each source and date in `days_df`, which must cover `df`, and insert `df`.

        Only partitions containing those days are rewritten. Both DataFrames are evaluated multiple times.
        """
        self.recover()
        days_df = days_df.select(*SOURCE_DAY_KEY)
        df = self.dealt(df).selectExpr(*self._types)
        with ScratchFolder(self.spark) as scratch:
            if affected := self.partitions_of(days_df):
                replaced_df = scratch.keep(
                    join_distinct_days(
                        self.read(affected).select(*SOURCE_DAY_KEY),
                        days_df,
                        ["source_id"],
                    )
                )
                affected = self.partitions_of(replaced_df)
                existing_df = self.read(affected)
                # Spark would push an anti join below the repartition, shuffling the existing rows twice.
                flags_df = replaced_df.selectExpr("*", "true AS _is_replaced")
                flagged_df = self.dealer(self.rows_by_partition(existing_df)).joiner(
                    flags_df, SOURCE_DAY_KEY
                )(existing_df, "left")
                df = (
                    flagged_df.filter("_is_replaced IS NULL")
                    .selectExpr(*self._types)
                    .unionByName(df)
                )
            self.overwrite_partitions(affected, df, gather=False)

    def delete(self, scope: DataFrame, key: Sequence[str]) -> None:
        """Delete the existing rows that match `scope` on `key`."""
        if not scope.isEmpty():
            self.replace(self._no_rows(), key, scope)

    def overwrite(self, df: DataFrame, gather: bool = True) -> None:
        """Overwrite the entire table with `df`."""
        self.recover()
        if self._layout:
            self.overwrite_partitions(self.partitions(), df, gather)
        else:
            self._write(self._prepared(df, gather), self.path, "overwrite")

    def clear(self) -> None:
        self.overwrite(self._no_rows())

    def overwrite_partitions(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        gather: bool = True,
        kept: Iterable[DataFrame] = (),
    ) -> None:
        """Overwrite the given existing partitions with `df`, which may be derived from them.

        Rows that belong to other partitions are appended. Unlike `append`, this operation is atomic.
        `kept` holds batches from `slices` to retain. They are copied one at a time, preserving their stored order.
        """
        staging_dir = ScratchFolder(self.spark, f"{self.path}/{staging.STAGING_DIR}")
        try:
            self._write(self._prepared(df, gather), staging_dir.path, "error")
            for retained_df in kept:
                self._write(
                    self._with_partition(retained_df), staging_dir.path, "append"
                )
        except Exception:
            staging_dir.remove()
            raise
        _owned_staging_dirs[staging_dir.path.rpartition("/")[2]] = staging_dir
        staging_dir.mark(staging.REPLACED_MARKER, json.dumps(sorted(partitions)))
        staging_dir.mark(staging.READY_MARKER)
        self.recover()

    def recover(self) -> None:
        """Publish pending staged writes. Call before reading rows to rewrite, in case a previous writer crashed."""
        for name in staging.list_unpublished_stages(self._folder):
            staging_dir = Folder(
                self.spark, f"{self.path}/{staging.STAGING_DIR}/{name}"
            )
            self._publish(staging_dir)
            if name in _owned_staging_dirs:
                _owned_staging_dirs.pop(name).remove()
            else:
                logger.warning(
                    "finished another run's interrupted write; %s is no longer needed",
                    staging_dir.path,
                )

    def register(self, name: str) -> None:
        """Register the table in the session catalog as `name`, and refresh the entry after each write."""
        self._folder.create()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self._partition_by)})" if self._layout else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self._stored_schema}) USING parquet {partition_clause} "
            f"LOCATION {literal(self._folder.uri)}"
        )
        self._catalog_name = name
        self._refresh_catalog()

    def _typed(self, columns: Sequence[str]) -> list[str]:
        """Return casts to the columns' declared types, since equal values hash equally only if their types match."""
        return [f"CAST({name} AS {self._types[name]})" for name in columns]

    def _prepared(self, df: DataFrame, gather: bool = True) -> DataFrame:
        """Prepare `df` for writing: cast to the declared schema, add partition columns and assign ids."""
        if self._id_column and self._id_column not in df.columns:
            df = df.selectExpr("*", f"NULL AS {self._id_column}")
        needs_ids = self._id_column and df.schema[self._id_column].nullable
        df = self._with_partition(df)
        if gather:
            df = self._gathered(df)
        if self._sort_by:
            df = df.sortWithinPartitions(*self._partition_by, *self._sort_by)
        return self._numbered(df) if needs_ids else df

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self._types.items()
            ),
            *(f"{level.expression} AS {level.column}" for level in self._layout),
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance for well-sized output files, coalescing small partitions and splitting large ones."""
        if not self._layout or isinstance(self._layout[-1], SourceBucketing):
            return df.hint("rebalance", *self._partition_by)
        # Salting spreads a hot period across tasks even before it is large enough to be split. Doubles are
        # excluded from the hash because their last digits can change when a task is retried.
        hash_columns = ", ".join(
            name for name, data_type in self._types.items() if data_type != "double"
        )
        salted_df = df.selectExpr(
            "*", f"pmod(hash({hash_columns}), {_NUM_SALTS}) AS _salt"
        )
        return salted_df.hint("rebalance", *self._partition_by, "_salt").drop("_salt")

    def _numbered(self, df: DataFrame) -> DataFrame:
        """Assign missing ids. Each task uses its own offset with a fixed stride, so ids stay unique across retries."""
        row_index = f"monotonically_increasing_id() % {2**33}"
        task_id = (
            f"if(spark_partition_id() < {_MAX_WRITE_TASKS}, spark_partition_id(), NULL)"
        )
        new_id = f"try_add({self._highest_id()}L, 1 + {row_index} * {_MAX_WRITE_TASKS} + {task_id})"
        overflow_error = (
            f"raise_error({literal(f'the ids of {self.path} are used up')})"
        )
        return df.withColumn(
            self._id_column,
            F.expr(f"coalesce({self._id_column}, {new_id}, {overflow_error})"),
        )

    def _highest_id(self) -> int:
        """Return the maximum id, filtering above a high-water mark so that Parquet statistics skip most rows."""
        periods = self._periods()
        initial_scans = (
            [{(max(periods),)}] if len(periods) > 1 and not self._id_floor else []
        )
        for partitions in (*initial_scans, None):
            higher_ids_df = (
                self.read(partitions)
                .selectExpr(self._id_column)
                .filter(f"{self._id_column} > {self._id_floor}")
            )
            if max_row := higher_ids_df.orderBy(F.desc(self._id_column)).first():
                self._id_floor = max_row[0]
        return self._id_floor

    def _publish(self, staging_dir: Folder) -> None:
        """Publish a staged write. Only Spark's writer overwrites existing files; append-only files are just moved."""
        replaced = set(
            map(tuple, json.loads(staging_dir.note(staging.REPLACED_MARKER)))
        )
        staged = self._partitions_in(staging_dir)
        existing = self.partitions()
        periods = {partition[0] for partition in existing | replaced}
        for partition in {
            partition if partition[0] in periods else partition[:1]
            for partition in staged - replaced
        }:
            partition_dir = self._folder_of(partition)
            paths = (
                map("/".join, staging_dir.glob(f"{partition_dir}/part-*"))
                if partition in existing
                else [partition_dir]
            )
            for path in paths:
                staging_dir.move(path, self._folder)
        # Dynamic partition overwrite skips partitions with no incoming rows, so clear those explicitly.
        for partition in replaced - staged:
            self._no_rows().write.parquet(
                f"{self.path}/{self._folder_of(partition)}", mode="overwrite"
            )
        if replaced & staged:
            self._write(
                self._copier.read.schema(self._stored_schema).parquet(staging_dir.path),
                self.path,
                "overwrite",
            )
        else:
            self._refresh_catalog()
        staging_dir.mark(staging.PUBLISHED_MARKER)

    @cached_property
    def _copier(self) -> SparkSession:
        """A session with concurrent output file writers, so that copying partitions does not require a sort."""
        return clone_session(
            self.spark, {"spark.sql.maxConcurrentOutputFileWriters": "40"}
        )

    def _scan(
        self, spark: SparkSession, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Scan the whole table or the given partitions, which may be specified by their leading levels only."""
        reader = spark.read.schema(self._stored_schema)
        if partitions is None:
            return reader.parquet(self.path)
        paths = sorted(
            {
                f"{self.path}/{self._folder_of(partition[:1])}"
                for partition in partitions
            }
        )
        partition_filter = _partition_predicate(
            self._partition_by[: len(min(partitions))], partitions
        )
        return (
            reader.option("basePath", self.path)
            .parquet(*paths)
            .filter(partition_filter)
        )

    def _folder_of(self, partition: Partition) -> str:
        return "/".join(
            f"{column}={value}" for column, value in zip(self._partition_by, partition)
        )

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        writer = df.write.options(partitionOverwriteMode="dynamic", **self._encoding)
        writer.parquet(path, mode=mode, partitionBy=self._partition_by)
        if path == self.path:
            self._refresh_catalog()

    def _refresh_catalog(self) -> None:
        if self._catalog_name:
            self.spark.sql(
                f"{'REPAIR' if self._layout else 'REFRESH'} TABLE {self._catalog_name}"
            )

    def _periods(self) -> list[int]:
        """Return the top-level partition values without listing the contents of their directories."""
        return [int(name.partition("=")[2]) for (name,) in self._folder.glob("*=*")]

    def _partitions_in(self, folder: Folder) -> set[Partition]:
        pattern = "/".join(["*=*", *["[^_.]*"] * (len(self._layout) - 1)])
        partition_specs = [
            dict(name.partition("=")[::2] for name in names)
            for names in folder.glob(pattern)
        ]
        if any(list(spec) != self._partition_by for spec in partition_specs):
            raise ValueError(
                f"{folder.path} is not partitioned by {self._partition_by}"
            )
        return {tuple(map(int, spec.values())) for spec in partition_specs}

    def _no_rows(self) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self._types.items()
        )
        return self.spark.sql(f"SELECT {null_columns} WHERE false")


def _partition_predicate(
    level_exprs: Sequence[str], partitions: Collection[Partition]
) -> str:
    """Build a SQL predicate matching rows whose `level_exprs` values identify one of the given partitions."""
    in_list = ", ".join(
        literal("/".join(map(str, partition))) for partition in sorted(partitions)
    )
    return (
        f"concat_ws('/', {', '.join(level_exprs)}) IN ({in_list})"
        if level_exprs
        else "true"
    )


def _count_by_partition(
    df: DataFrame, layout: Sequence[PartitionLevel]
) -> Counter[Partition]:
    counts_df = df.groupBy(*(F.expr(level.expression) for level in layout)).count()
    return Counter(
        {tuple(partition): count for *partition, count in counts_df.collect()}
    )
