"""Base class and state store settings for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratelake.session import shuffle_partitions
from ratelake.workspace import ScratchFolder

# State can outgrow the heap, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The settings are session-wide, so only one job at a time may set and unset them.
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Transforms a stream into updates and applies each micro-batch to tables under `folder`.

    Spark replays interrupted batches, so `apply` must be idempotent. Together with checkpointing,
    this gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def updates(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformation. If it aggregates, each batch contains the groups that changed."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        """Apply one micro-batch of `updates` to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output tables."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query or resume from its checkpoint. Without a `trigger`, process available data and stop."""
        writer = (
            self.updates(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._apply_pinned)
        )
        with _QUERY_START_LOCK, _use_default_state_settings(stream.sparkSession):
            return writer.start()

    def _apply_pinned(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so repeated reads don't rerun its stateful operators. The copy is also a regular
        # DataFrame, so adaptive query execution can optimize its joins and split skewed partitions.
        with ScratchFolder(self.spark) as scratch:
            self.apply(scratch.keep(batch), batch_id, scratch)


@contextmanager
def _use_default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state settings, so a starting query can copy them."""
    settings = {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": shuffle_partitions(spark),
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
