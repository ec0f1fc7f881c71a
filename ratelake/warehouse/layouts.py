"""Table partition layouts. A partition is identified by one integer per directory level."""

from dataclasses import dataclass
from datetime import date

# A change to one source rewrites at most its bucket. Choose a count that gives one or a few files per bucket per month.
SOURCE_BUCKETS = 32

# Divisors that truncate a yyyyMMdd integer to each grain.
_GRAINS = {"day": 1, "month": 100, "year": 10_000}

Partition = tuple[int, ...]


@dataclass(frozen=True)
class DatePartitioning:
    """Partitions by the day, month or year of a date expression, with values like 20241216, 202412 or 2024."""

    column: str
    of: str
    grain: str = "month"

    @property
    def expression(self) -> str:
        return self.expression_of(self.of)

    def expression_of(self, date_expr: str) -> str:
        return f"int((year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr})) div {_GRAINS[self.grain]})"

    def period_of(self, day: date) -> int:
        return (day.year * 10_000 + day.month * 100 + day.day) // _GRAINS[self.grain]


@dataclass(frozen=True)
class SourceBucketing:
    """Hash-partitions by `source_id` into a fixed number of buckets.

    The bucket count is part of the column name, so a table can't accidentally be opened with a different count.
    """

    buckets: int = SOURCE_BUCKETS

    @property
    def column(self) -> str:
        return f"source_bucket_of_{self.buckets}"

    @property
    def expression(self) -> str:
        return f"int(pmod(xxhash64(bigint(source_id)), {self.buckets}))"


PartitionLevel = DatePartitioning | SourceBucketing


def with_buckets(
    date_level: DatePartitioning, buckets: int
) -> tuple[PartitionLevel, ...]:
    """Return a layout partitioned by date, then by source bucket. The bucket level is omitted for a single bucket."""
    if buckets < 1:
        raise ValueError("there must be at least one source bucket")
    return (date_level, SourceBucketing(buckets)) if buckets > 1 else (date_level,)
