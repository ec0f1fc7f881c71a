"""Tests for streaming jobs with late-arriving data, duplicates and restarts."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from ratelake.plans.defaults import END_DATE
from ratelake.plans.streams import stream_sales_eur
from ratelake.sources.tables import read_table
from ratelake.streaming.failures import FailureAlerts
from ratelake.streaming.job import StreamJob
from ratelake.streaming.rates import CrossRates, DailyClose, PayloadIngest, YtdMetrics
from ratelake.streaming.replay import run_available_now
from ratelake.streaming.sales import SalesTotals
from ratelake.streaming.ticks import FeedSessions, HourlyBars, JumpAlerts, LatestRates
from ratelake.warehouse.layouts import SourceBucketing
from ratelake.warehouse.star import Warehouse
from ratelake.workspace import ScratchFolder
from tests.awkward_tables import write_tables
from tests.support import (
    DAY,
    assert_same_rows,
    assert_ytd_is_current,
    daily,
    list_data_files,
    make_df,
    make_timestamp,
    make_payload_row,
    collect_sorted_rows,
    run_sql,
)


def process_batch(batch_df, job: StreamJob) -> None:
    batch_df.write.parquet(f"{job.folder}/inbox", mode="append")
    run_available_now(job, batch_df.schema)


def daily_close(spark, folder, rates, with_ytd=False) -> DailyClose:
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    warehouse.import_daily(rates)
    return DailyClose(warehouse, folder, with_ytd)


# Plan name -> (source table, job factory). Each factory takes a Spark session, a folder and the daily rates.
JOBS = {
    "stream_cross_rates": (
        "raw_quotes",
        lambda spark, folder, _: CrossRates(spark, folder),
    ),
    "stream_ytd_metrics": (
        "daily_rates",
        lambda spark, folder, _: YtdMetrics(spark, folder),
    ),
    "stream_latest_rates": (
        "rate_ticks",
        lambda spark, folder, _: LatestRates(spark, folder),
    ),
    "stream_hourly_bars": (
        "rate_ticks",
        lambda spark, folder, _: HourlyBars(spark, folder),
    ),
    "stream_feed_sessions": (
        "rate_ticks",
        lambda spark, folder, _: FeedSessions(spark, folder),
    ),
    "stream_jump_alerts": (
        "rate_ticks",
        lambda spark, folder, _: JumpAlerts(spark, folder),
    ),
    "stream_failure_alerts": (
        "run_log",
        lambda spark, folder, _: FailureAlerts(spark, folder),
    ),
    "stream_sales_eur": (
        "local_sales",
        lambda spark, folder, rates: SalesTotals(spark, folder, lambda *_: rates),
    ),
    "stream_daily_close": ("rate_ticks", daily_close),
    "stream_payload_ingest": (
        "feed_payloads",
        lambda spark, folder, _: PayloadIngest(
            Warehouse(spark, folder), folder, end_date=END_DATE
        ),
    ),
}


def inject_crash_before_commit(job: StreamJob) -> StreamJob:
    """Patch the job to fail after writing its tables but before committing the micro-batch, forcing a replay."""
    original_apply = job.apply

    def apply_and_crash(*args):
        original_apply(*args)
        raise OSError("made-up crash")

    job.apply = apply_and_crash
    return job


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), seed=2)


@pytest.fixture(scope="module")
def rough_runs(spark, awkward, tmp_path_factory):
    """Run every job with out-of-order input and an injected crash. Jobs run concurrently to save time."""
    rates = read_table(spark, awkward, "daily_rates")

    def run_job(folder, table_name, job_factory):
        source_df = read_table(spark, awkward, table_name)
        first_batch, second_batch, third_batch = (
            source_df.filter(f"pmod(xxhash64({source_df.columns[0]}), 3) = {i}")
            for i in range(3)
        )
        if table_name in ("raw_quotes", "rate_ticks", "feed_payloads"):
            third_batch = third_batch.union(first_batch)
        process_batch(first_batch, job_factory(spark, folder, rates))
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            process_batch(
                second_batch,
                inject_crash_before_commit(job_factory(spark, folder, rates)),
            )
        job = job_factory(spark, folder, rates)
        process_batch(third_batch, job)
        return job.result().toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {
            plan: pool.submit(run_job, str(tmp_path_factory.mktemp(plan)), *job_spec)
            for plan, job_spec in JOBS.items()
        }


@pytest.mark.parametrize("plan", JOBS)
def test_result_is_unaffected_by_out_of_order_data_duplicates_and_crash(
    rough_runs, awkward, plan
):
    assert_same_rows(rough_runs[plan].result(), run_sql(awkward, plan))


def test_replay_into_same_folder_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        totals = stream_sales_eur(spark, awkward, str(tmp_path))
    assert_same_rows(totals, run_sql(awkward, "stream_sales_eur"))


def make_ticks(spark, *rows):
    """Build a DataFrame of EUR/NOK ticks for source 1 from (id, minute, rate) tuples."""
    return make_df(
        spark,
        "rate_ticks",
        [
            (tick_id, 1, make_timestamp(minute), "EUR", "NOK", rate)
            for tick_id, minute, rate in rows
        ],
    )


def test_late_tick_retracts_and_adds_alerts_across_multi_day_gaps(spark, tmp_path):
    job = JumpAlerts(spark, str(tmp_path))
    minutes_per_day = 1440
    process_batch(
        make_ticks(
            spark,
            (1, 0, 100.0),
            (2, 9 * minutes_per_day, 101.5),
            (3, 9 * minutes_per_day + 1, 101.5),
        ),
        job,
    )
    assert collect_sorted_rows(job.result(), "tick_id", "previous_rate") == [(2, 100)]
    process_batch(make_ticks(spark, (4, 4 * minutes_per_day, 100.75)), job)
    assert job.result().isEmpty()
    process_batch(make_ticks(spark, (5, -minutes_per_day, 50.0)), job)
    assert collect_sorted_rows(job.result(), "tick_id", "previous_rate") == [(1, 50)]


def test_late_tick_merges_sessions_at_exact_gap_boundary(spark, tmp_path):
    job = FeedSessions(spark, str(tmp_path))
    process_batch(
        make_ticks(spark, (1, 10, 1.0), (2, 70, None), (3, 100.001, 1.0)), job
    )
    assert job.result().count() == 3
    process_batch(make_ticks(spark, (4, 40, 1.0), (1, 10, 1.0)), job)
    assert collect_sorted_rows(job.result()) == [
        (1, make_timestamp(10), make_timestamp(70), 3),
        (1, make_timestamp(100.001), make_timestamp(100.001), 1),
    ]


def test_sessions_around_midnight_are_independent_of_batch_boundaries_and_order(
    spark, tmp_path
):
    minutes = [-100, -69, -40, -30, -20, -1, 0, 29, 60]
    splits = [(minutes[:i], minutes[i:]) for i in range(1, len(minutes))]
    scenarios = [([-40], [-20]), *splits, *(batches[::-1] for batches in splits)]

    def run_scenario(index: int) -> list[tuple]:
        job = FeedSessions(spark, f"{tmp_path}/{index}")
        for batch_id, batch_minutes in enumerate(scenarios[index]):
            batch_df = make_ticks(
                spark, *((minute, minute, 1.0) for minute in batch_minutes)
            )
            with ScratchFolder(spark) as scratch:
                job.apply(job.updates(batch_df), batch_id, scratch)
        return collect_sorted_rows(job.result())

    def compute_expected_sessions(tick_minutes: list[int]) -> list[tuple]:
        sessions = []
        for minute in sorted(tick_minutes):
            if not sessions or minute - sessions[-1][-1] > 30:
                sessions.append([])
            sessions[-1].append(minute)
        return [
            (1, make_timestamp(session[0]), make_timestamp(session[-1]), len(session))
            for session in sessions
        ]

    with ThreadPoolExecutor(6) as pool:
        actual = list(pool.map(run_scenario, range(len(scenarios))))
    assert actual == [
        compute_expected_sessions(first_batch + second_batch)
        for first_batch, second_batch in scenarios
    ]


def test_deduplicates_arbitrarily_late_ticks_without_state_store(spark, tmp_path):
    job = HourlyBars(spark, str(tmp_path))
    minutes_per_year = 365 * 1440
    process_batch(make_ticks(spark, (1, 0, 1.0), (2, minutes_per_year, 1.0)), job)
    process_batch(make_ticks(spark, (3, 1, 1.0), (3, 1, 1.0), (1, 0, 1.0)), job)
    assert collect_sorted_rows(job.result(), "hour_start", "tick_count") == [
        (make_timestamp(0), 2),
        (make_timestamp(minutes_per_year), 1),
    ]
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_single_source_batch_changes_only_its_bucket(spark, awkward, tmp_path):
    rates = read_table(spark, awkward, "daily_rates")

    def find_changed_buckets(plan: str) -> set[str]:
        (table_name, job_factory), folder = JOBS[plan], tmp_path / plan
        source_df = read_table(spark, awkward, table_name)
        job = job_factory(spark, str(folder), rates)
        is_late = f"source_id = 1 AND pmod(xxhash64({source_df.columns[0]}), 2) = 0"
        process_batch(source_df.filter(f"NOT ({is_late})"), job)
        files_before = list_data_files(folder)
        process_batch(source_df.filter(is_late), job)
        return {path.parent.name for path in files_before ^ list_data_files(folder)} - {
            "inbox",
            "failed_payloads",
        }

    # Exclude sales totals because they aggregate across all sources.
    plans = JOBS.keys() - {"stream_sales_eur"}
    expected_bucket = f"{SourceBucketing().column}={rates.filter('source_id = 1').selectExpr(SourceBucketing().expression).first()[0]}"
    with ThreadPoolExecutor(5) as pool:
        assert dict(zip(plans, pool.map(find_changed_buckets, plans))) == dict.fromkeys(
            plans, {expected_bucket}
        )


def test_concurrent_streams_all_use_rocksdb_state_store(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        list(
            pool.map(
                lambda n: process_batch(
                    make_ticks(spark, (1, 0, 1.0)),
                    LatestRates(spark, f"{tmp_path}/{n}"),
                ),
                range(8),
            )
        )
    offset_logs = [path.read_text() for path in tmp_path.glob("*/checkpoint/offsets/0")]
    assert len(offset_logs) == 8 and all(
        "RocksDBStateStoreProvider" in text for text in offset_logs
    )
    assert all(
        list(tmp_path.glob(f"{n}/checkpoint/state/**/1.changelog")) for n in range(8)
    )


def test_local_session_can_commit_state_snapshot(spark, tmp_path):
    config_key = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    spark.conf.set(config_key, "false")
    try:
        process_batch(make_ticks(spark, (1, 0, 1.0)), LatestRates(spark, str(tmp_path)))
    finally:
        spark.conf.unset(config_key)
    assert list(tmp_path.glob("checkpoint/state/**/1.zip"))


def test_out_of_range_closing_rate_restores_original_rate(spark, tmp_path):
    job = daily_close(
        spark, str(tmp_path), daily(spark, [(DAY, "EUR/NOK", 11)]), with_ytd=True
    )
    process_batch(make_ticks(spark, (1, 0, 10.0)), job)
    assert collect_sorted_rows(job.result(), "base_currency", "previous_rate") == [
        ("EUR", 11),
        ("NOK", None),
    ]
    process_batch(make_ticks(spark, (2, 5, 1e12)), job)
    assert job.result().isEmpty()
    assert collect_sorted_rows(job.warehouse.daily.read(), "id", "exchange_rate") == [
        (1, 11)
    ]
    assert_ytd_is_current(job.warehouse)


def test_late_older_payload_only_inserts_missing_rates(spark, tmp_path):
    job = PayloadIngest(Warehouse(spark, str(tmp_path)), str(tmp_path), with_ytd=True)
    process_batch(
        make_df(
            spark,
            "feed_payloads",
            [
                make_payload_row(5, {DAY: {"NOK": 11}}),
                make_payload_row(6, {DAY: {"NOK": -1}}),
            ],
        ),
        job,
    )
    process_batch(
        make_df(
            spark, "feed_payloads", [make_payload_row(1, {DAY: {"NOK": 10, "SEK": 9}})]
        ),
        job,
    )
    euro_rates = job.result().filter("base_currency = 'EUR'")
    assert collect_sorted_rows(
        euro_rates, "quote_currency", "exchange_rate", "payload_id"
    ) == [("NOK", 11, 5), ("SEK", 9, 1)]
    assert collect_sorted_rows(job.failed.read(), "payload_id") == [(6,)]
    assert_ytd_is_current(job.warehouse)
