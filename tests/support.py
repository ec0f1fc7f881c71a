"""Helpers for building small test tables and comparing results."""

import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratelake.config import CURRENCY_NAMES
from ratelake.operators.ytd import ytd_metrics
from ratelake.plans import sql
from ratelake.schemas import INPUT_SCHEMAS, RATE_KEY, YTD_COLUMNS
from ratelake.warehouse.star import Warehouse

DAY = date(2024, 3, 4)


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 4 March 2024."""
    return DAY + timedelta(days=offset)


def make_timestamp(minutes: float = 0) -> datetime:
    """Return the timestamp `minutes` after midnight UTC on `DAY`."""
    return datetime(DAY.year, DAY.month, DAY.day, tzinfo=UTC) + timedelta(
        minutes=minutes
    )


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table using a DDL schema or an input table name. Missing trailing values are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_data_dir(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the input tables as Parquet. Omitted tables are empty, except `dim_currencies`, which defaults to the configured currencies."""
    tables = {"dim_currencies": CURRENCY_NAMES.items()} | tables
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*.parquet"))


def daily(
    spark: SparkSession, rates: Iterable[tuple[date, str, object]], source_id: int = 1
) -> DataFrame:
    """Build a `daily_rates` DataFrame from (date, 'BASE/QUOTE', rate) tuples."""
    rows = (
        (n, source_id, rate_date, *pair.split("/"), Decimal(str(rate)))
        for n, (rate_date, pair, rate) in enumerate(rates, 1)
    )
    return make_df(spark, "daily_rates", rows)


def make_rate_series(spark: SparkSession, rates: Iterable[object]) -> DataFrame:
    """Build a `daily_rates` DataFrame for EUR/NOK on consecutive days."""
    return daily(spark, ((day(n), "EUR/NOK", rate) for n, rate in enumerate(rates)))


def make_payload_row(
    payload_id: int, rates: Mapping[date, Mapping[str, object]]
) -> tuple:
    """Build a `feed_payloads` row for source 1."""
    return (
        payload_id,
        1,
        make_timestamp(),
        200,
        json.dumps(
            {"rates": {str(rate_date): quotes for rate_date, quotes in rates.items()}}
        ),
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timezone-aware timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return _to_tuples(_sort_table(table.select(columns) if columns else table))


def column(df: DataFrame, name: str, order: str = "rate_date") -> list:
    return [value for _, value in collect_sorted_rows(df, order, name)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert _schema_signature(actual) == _schema_signature(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    if all(
        actual_col.equals(expected_col.cast(actual_col.type))
        for actual_col, expected_col in zip(actual.columns, expected.columns)
    ):
        return
    for actual_row, expected_row in zip(_to_tuples(actual), _to_tuples(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_ytd_is_current(warehouse: Warehouse) -> None:
    """Assert that the year-to-date fact table matches a full rebuild from the stored daily rates."""
    assert_same_rows(
        warehouse.ytd.read().select(*RATE_KEY, *YTD_COLUMNS),
        ytd_metrics(warehouse.daily.read()),
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_sql(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's DuckDB statements against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql.load_statement(name)).to_arrow_table()


def round_half_up(value: Fraction, scale: int, precision: int = 18) -> Decimal | None:
    """Round an exact value half away from zero. Return None if it overflows `precision`."""
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return (
        Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)
        if unscaled < 10**precision
        else None
    )


def rounded_sqrt(value: Fraction, scale: int) -> Decimal:
    """Return the square root of an exact value, rounded half up."""
    return Decimal((math.isqrt(math.floor(4 * value * 100**scale)) + 1) // 2).scaleb(
        -scale
    )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(values.to_pylist() for values in table.columns)))


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    types = (
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    )
    return list(zip(table.schema.names, types))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
