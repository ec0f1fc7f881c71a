"""Archive of raw feed responses, used to rebuild rates as of any point in time."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.dates import utc_date
from ratelake.schemas import INPUT_SCHEMAS
from ratelake.session import shuffle_partitions
from ratelake.warehouse.layouts import DatePartitioning
from ratelake.warehouse.table import Table


class PayloadArchive:
    """Stores raw payloads, including failed ones, partitioned by UTC fetch date."""

    def __init__(self, spark: SparkSession, folder: str):
        layout = DatePartitioning("fetch_date", utc_date("fetched_at"), "day")
        self._table = Table(spark, folder, INPUT_SCHEMAS["feed_payloads"], layout)

    def add(self, payloads: DataFrame) -> None:
        """Append the payloads that are not already archived."""
        new_payloads = self._table.missing(
            payloads.dropDuplicates(["payload_id"]), ["payload_id"]
        )
        # Range partitioning by time balances the tasks, whether the data spans many dates or one high-volume day.
        num_partitions = shuffle_partitions(payloads.sparkSession)
        self._table.append(
            new_payloads.repartitionByRange(num_partitions, "fetched_at", "payload_id"),
            gather=False,
        )

    def read(self, before: datetime | None = None) -> DataFrame:
        """Read all archived payloads, or only those fetched earlier than `before`, pruning later partitions."""
        if before is None:
            return self._table.read()
        return self._table.read_dates(last=before.astimezone(UTC).date()).filter(
            F.col("fetched_at") < before
        )
