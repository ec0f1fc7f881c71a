"""Helpers for running NumPy code over a partition's rows in size-bounded chunks."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.columns import TEXT

# Processing a chunk uses roughly 20 times its size in memory.
CHUNK_BYTES = 2 << 20


class LazyBroadcast[T]:
    """Broadcasts a factory for a value of bounded size. Each Python worker builds the value once and caches it."""

    def __init__(self, spark: SparkSession, factory: Callable[[], T]):
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    @property
    def value(self) -> T:
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["recipe"])()
            del cache["recipe"]
        return cache["value"]


def map_chunks(
    func: Callable[[pa.Array], pa.Array], result_type: str, values: Column
) -> Column:
    """Apply `func` to `values` as an Arrow UDF, in chunks of about `CHUNK_BYTES`. A single value is never split."""

    @F.arrow_udf(result_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch))

    return apply_in_chunks(values)


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply `func` to the text column in chunks. Its input is always valid UTF-8 and never null."""
    return map_chunks(func, result_type, F.expr(f"make_valid_utf8({TEXT})"))


def iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `CHUNK_BYTES`. An oversized value gets its own slice."""
    if len(values) > 1 and values.nbytes > CHUNK_BYTES:
        yield from iter_chunks(values[: len(values) // 2])
        yield from iter_chunks(values[len(values) // 2 :])
    elif len(values):
        yield values
