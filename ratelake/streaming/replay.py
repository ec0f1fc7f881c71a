"""Replay historical data through a streaming job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratelake.streaming.job import StreamJob
from ratelake.workspace import Folder

_SPLIT_MARKER = "_CUT"


def replay(
    history: DataFrame, arrival_column: str, job: StreamJob, num_deliveries: int = 3
) -> DataFrame:
    """Replay `history` through the job in deliveries of roughly equal size, and return the job's result.

    `arrival_column` must be numeric and increase with arrival time. Like a scheduled job, the job stops after
    each delivery and resumes from its checkpoint for the next. Calling this again with the same job folder
    continues with the remaining deliveries, so no row is delivered twice.
    """
    pending = Folder(job.spark, f"{job.folder}/pending")
    inbox = Folder(job.spark, f"{job.folder}/inbox")
    if _SPLIT_MARKER not in pending.names():
        bounds = history.approxQuantile(
            arrival_column, [i / num_deliveries for i in range(1, num_deliveries)], 0.01
        )
        delivery = sum(
            ((F.col(arrival_column) > bound).cast("int") for bound in bounds), F.lit(0)
        )
        history.withColumn("delivery", delivery).write.parquet(
            pending.path, mode="overwrite", partitionBy="delivery"
        )
        pending.mark(_SPLIT_MARKER)

    inbox.create()
    pending_partitions = [
        name for name in pending.names() if name.startswith("delivery=")
    ]
    for name in pending_partitions:
        pending.move(name, inbox)
        run_available_now(job, history.schema)
    if not pending_partitions:
        run_available_now(job, history.schema)
    return job.result()


def run_available_now(job: StreamJob, schema: StructType) -> None:
    """Run the job on the unprocessed Parquet files under its `inbox` folder, then stop."""
    stream = job.spark.readStream.schema(schema).parquet(
        f"{job.folder}/inbox", recursiveFileLookup=True
    )
    job.start(stream).awaitTermination()
