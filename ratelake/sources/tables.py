"""Readers for input tables in a data directory and for raw files delivered by a source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratelake.schemas import INPUT_SCHEMAS
from ratelake.warehouse.staging import require_published
from ratelake.workspace import Folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a Parquet file or directory, selecting exactly its declared columns."""
    schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    path = table_path(data_dir, name)
    require_published(Folder(spark, path))
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_text_files(spark: SparkSession, folder: str, source_id: int) -> DataFrame:
    """Read each text file in a folder as one row: `id`, `source_id`, `delivered_at` and the full `text`.

    An id combines the file's modification time in seconds, a hash of its path, and a row number that breaks
    ties. This makes ids unique, deterministic across reads, and higher for later files.
    """
    files = spark.read.text(folder, wholetext=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS delivered_at",
        "value AS text",
    )
    id_prefix = (
        f"shiftleft(unix_seconds(delivered_at), 19) + pmod(xxhash64(path), {2**19})"
    )
    return files.selectExpr(
        f"shiftleft({id_prefix}, 12) + row_number() OVER (PARTITION BY {id_prefix} ORDER BY path) AS id",
        f"{source_id:d}L AS source_id",
        "delivered_at",
        "text",
    )
