"""The star schema: a currency dimension, the daily and year-to-date facts, and the run log."""

import secrets
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.config import CURRENCY_NAMES
from ratelake.functions.codes import CURRENCY_PAIR
from ratelake.functions.dates import utc_date
from ratelake.functions.sql import literal
from ratelake.operators.coverage import load_summary
from ratelake.operators.currencies import collect_dimension_codes
from ratelake.operators.dealing import PARTITION_COLUMN, join_facts
from ratelake.operators.ytd import SALTED_SERIES_KEY, ytd_metrics
from ratelake.operators.ytd_reports import LATEST_YTD_COLUMNS
from ratelake.schemas import (
    AUDIT_FIELDS,
    INPUT_SCHEMAS,
    RATE_KEY,
    PAIR_KEY,
    PAYLOAD_FIELDS,
    SERIES_KEY,
    SOURCE_DAY_KEY,
    YTD_COLUMNS,
    YTD_RATES,
)
from ratelake.session import run_concurrently
from ratelake.sources.tables import table_path
from ratelake.warehouse.layouts import SOURCE_BUCKETS, DatePartitioning, with_buckets
from ratelake.warehouse.run_log import RunLog
from ratelake.warehouse.table import Table
from ratelake.workspace import Folder

# Each view selects these columns from the latest row per source and currency pair in a fact table.
VIEWS = {
    "latest_rates": (
        "daily_rates",
        (*RATE_KEY, "exchange_rate", f"{CURRENCY_PAIR} AS currency_pair"),
    ),
    "latest_ytd": ("ytd_rates", LATEST_YTD_COLUMNS),
}

_LINEAGE_FIELDS = "created_by bigint, updated_by bigint"


def new_load_id() -> int:
    """Generate a random id that identifies the rows written by one load."""
    return secrets.randbits(63)


class Warehouse:
    """The tables under one root directory. Instantiation writes nothing; each table is created on first write.

    The root has the same layout as a data directory, so plans that read only these tables can use it as input.
    A fact partition holds one `grain` period (`day`, `month` or `year`) for one of `buckets` source buckets, and
    is the smallest unit a correction rewrites. Both settings default to the existing layout, or for a new warehouse
    to `month` and `SOURCE_BUCKETS`. `run_time` populates the audit columns and defaults to the time of each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: str | None = None,
        run_time: datetime | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self.run_time = run_time

        existing_layout = _infer_partition_layout(spark, root)
        default_grain, default_buckets = existing_layout or ("month", SOURCE_BUCKETS)
        self.grain = grain or default_grain
        self.buckets = buckets or default_buckets
        if existing_layout and existing_layout != (self.grain, self.buckets):
            raise ValueError(
                f"{root} is not partitioned by {self.grain} and {self.buckets} buckets, but by {existing_layout}"
            )
        layout = with_buckets(
            DatePartitioning(f"rate_{self.grain}", "rate_date", self.grain),
            self.buckets,
        )
        sort_cols = (*PAIR_KEY, *SOURCE_DAY_KEY)
        daily_schema = (
            f"{INPUT_SCHEMAS['daily_rates']}, payload_id bigint, {_LINEAGE_FIELDS}"
        )
        ytd_schema = f"{YTD_RATES}, {AUDIT_FIELDS}, {_LINEAGE_FIELDS}"
        self.currencies = Table(
            spark, table_path(root, "dim_currencies"), INPUT_SCHEMAS["dim_currencies"]
        )
        self.daily = Table(
            spark,
            table_path(root, "daily_rates"),
            daily_schema,
            layout,
            sort_cols,
            id_column="id",
            compact=True,
        )
        self.ytd = Table(
            spark,
            table_path(root, "ytd_rates"),
            ytd_schema,
            layout,
            sort_cols,
            compact=True,
        )
        self.log = RunLog(spark, table_path(root, "run_log"))

        staged_schema = INPUT_SCHEMAS["staged_rates"]
        self.refused_lines = Table(
            spark, table_path(root, "refused_lines"), f"{staged_schema}, rule string"
        )
        self.deferred_lines = Table(
            spark, table_path(root, "deferred_lines"), staged_schema
        )

        by_fetch_month = DatePartitioning("fetch_month", utc_date("fetched_at"))
        self.seen_payloads = Table(
            spark, table_path(root, "seen_payloads"), PAYLOAD_FIELDS, by_fetch_month
        )

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self | None:
        """Return the warehouse rooted at `path`, or None if it is a plain data directory."""
        has_facts = (
            _infer_partition_layout(spark, path)
            or Folder(spark, table_path(path, "ytd_rates")).exists()
        )
        return cls(spark, path) if has_facts else None

    @property
    def tables(self) -> dict[str, Table]:
        return {
            "dim_currencies": self.currencies,
            "daily_rates": self.daily,
            "ytd_rates": self.ytd,
            "run_log": self.log.table,
        }

    def create(self, database: str, drop_existing: bool = False) -> None:
        """Register the four tables and the two latest-row views under `database` in the session catalog.

        Idempotent: existing rows are preserved unless `drop_existing` is set.
        """
        run_sql = self.spark.sql
        run_sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(Folder(self.spark, self.root).uri)}"
        )
        for name, table in self.tables.items():
            if drop_existing:
                table.clear()
                run_sql(f"DROP TABLE IF EXISTS {database}.{name}")
            table.register(f"{database}.{name}")
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY rate_date DESC)"
        for name, (fact_table, columns) in VIEWS.items():
            run_sql(
                f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {', '.join(columns)} "
                f"FROM (SELECT *, {row_number_expr} AS recency FROM {database}.{fact_table}) WHERE recency = 1"
            )

    def seed_currencies(self, currencies_df: DataFrame | None = None) -> None:
        """Insert missing currencies from `currencies_df`, or from the config if omitted. They are active by default."""
        if currencies_df is None:
            values_sql = ", ".join(
                f"({literal(code)}, {literal(name)})"
                for code, name in CURRENCY_NAMES.items()
            )
            currencies_df = self.spark.sql(
                f"VALUES {values_sql} AS configured(currency_code, currency_name)"
            )
        if "is_active" not in currencies_df.columns:
            currencies_df = currencies_df.withColumn("is_active", F.lit(True))
        self.currencies.insert_missing(
            self.stamped(currencies_df, new_load_id()), ["currency_code"]
        )

    def import_history(self, daily_df: DataFrame) -> None:
        """Import another warehouse's daily rows unchanged and compute their YTD rows, skipping existing keys."""
        run_concurrently(
            self.spark,
            lambda: self.import_daily(daily_df),
            lambda: self.import_ytd(daily_df),
        )

    def import_run_log(self, run_log_df: DataFrame) -> None:
        """Import the rows of another run log, skipping existing ids."""
        self.log.table.insert_missing(run_log_df, ["id"])

    def import_daily(self, daily_df: DataFrame) -> None:
        """Insert the missing daily rows for `import_history`."""
        null_lineage_exprs = (
            f"NULL AS {name}" for name in ("payload_id", "created_by", "updated_by")
        )
        missing_df = self.daily.dealer(self.daily.rows_by_partition(daily_df)).deal(
            self.daily.missing(daily_df, RATE_KEY)
        )
        self.daily.append(missing_df.selectExpr("*", *null_lineage_exprs), gather=False)

    def import_ytd(self, daily_df: DataFrame) -> None:
        """Compute and insert the missing year-to-date rows for `import_history`."""
        repartition = self.ytd.year_dealer(daily_df, SERIES_KEY).deal
        existing_keys_df = repartition(
            self.ytd.read_for_update(daily_df).select(*RATE_KEY)
        ).hint("merge")
        missing_df = ytd_metrics(repartition(daily_df), SALTED_SERIES_KEY).join(
            existing_keys_df, [*RATE_KEY, PARTITION_COLUMN], "left_anti"
        )
        self.ytd.append(self.stamped(missing_df, new_load_id()), gather=False)

    def stamped(self, df: DataFrame, load_id: int) -> DataFrame:
        """Set the created and updated audit columns to the run time and `load_id`."""
        run_time_col = F.lit(self.run_time or datetime.now(UTC))
        load_id_col = F.lit(load_id)
        return df.withColumns(
            {
                "created_at": run_time_col,
                "updated_at": run_time_col,
                "created_by": load_id_col,
                "updated_by": load_id_col,
            }
        )

    def known_codes(self) -> list[str]:
        return collect_dimension_codes(self.currencies.read())

    def with_ytd(self, rates_df: DataFrame) -> DataFrame:
        """Left join daily fact rows to their stored year-to-date columns."""
        return join_facts(
            rates_df,
            self.ytd.read().selectExpr(*RATE_KEY, *YTD_COLUMNS),
            RATE_KEY,
            "left",
        )

    def summary(self) -> DataFrame:
        """Return the row counts of both fact tables, the latest date and the number of currency pairs."""
        return load_summary(self.daily.read(), self.ytd.read())


def _infer_partition_layout(spark: SparkSession, root: str) -> tuple[str, int] | None:
    """Infer the grain and bucket count from the fact partition directory names, or return None if there are none."""
    period_paths = Folder(spark, root).glob(
        "{daily,ytd}_rates.parquet/rate_{day,month,year}=*"
    )
    if not period_paths:
        return None
    table_dir, period_dir = period_paths[0]
    bucket_paths = Folder(spark, f"{root}/{table_dir}/{period_dir}").glob(
        "source_bucket_of_*=*"
    )
    buckets = (
        int(bucket_paths[0][0].partition("=")[0].rpartition("_")[2])
        if bucket_paths
        else 1
    )
    return period_dir.partition("=")[0].removeprefix("rate_"), buckets
