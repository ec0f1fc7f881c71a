"""An aggregate table that merges each streaming micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.warehouse.layouts import PartitionLevel
from ratelake.warehouse.table import Table


class RunningTotals:
    """Incremental aggregates whose rows store the id of the batch that wrote them, to prevent double counting.

    A batch's partitions are published atomically, so finding its id in any of them means it was already applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: PartitionLevel | Sequence[PartitionLevel],
    ):
        self._table = Table(spark, path, f"{schema}, batch_id bigint", layout)

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def add(
        self,
        updates_df: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame], DataFrame],
        reaches_from: str | None = None,
    ) -> None:
        """Overwrite the affected partitions with `merge_fn` applied to the union of their rows and `updates_df`.

        If the date expression `reaches_from` is set, an update may merge with any row of its source from that date on.
        """
        table = self._table
        table.recover()
        affected_partitions = (
            table.partitions_spanned(updates_df, reaches_from)
            if reaches_from
            else table.partitions_of(updates_df)
        )
        existing_df = table.read(affected_partitions)
        if (
            not affected_partitions
            or existing_df.filter(f"batch_id = {batch_id}").isEmpty()
        ):
            merged_df = merge_fn(existing_df.drop("batch_id").unionByName(updates_df))
            table.overwrite_partitions(
                affected_partitions, merged_df.withColumn("batch_id", F.lit(batch_id))
            )
