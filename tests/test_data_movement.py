"""Tests for shuffles, writes and task sizing in loads and reports. All rates are synthetic."""

import gzip
import re
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from ratelake.etl import transform
from ratelake.operators import dealing
from ratelake.operators.checklist import audit_ytd
from ratelake.operators.day_sets import join_distinct_days
from ratelake.operators.timeseries import find_constant_rate_runs
from ratelake.operators.triangles import audit_triangulation
from ratelake.operators.ytd import ytd_metrics
from ratelake.plans import learning, maintenance
from ratelake.schemas import RATE_KEY, SERIES_KEY
from ratelake.streaming.rates import CrossRates, PayloadIngest
from ratelake.warehouse import dealer, facts
from ratelake.warehouse.star import Warehouse
from ratelake.warehouse.table import Table
from ratelake.workspace import ScratchFolder
from tests.support import (
    assert_ytd_is_current,
    column,
    daily,
    make_data_dir,
    day,
    make_df,
    make_timestamp,
    make_payload_row,
    get_physical_plan,
    collect_sorted_rows,
    make_rate_series,
    settings,
)

KEYS = [
    (source, day(n), "EUR", code)
    for source in range(1, 7)
    for n in (-90, 0, 2, 40)
    for code in ("NOK", "SEK")
]
HISTORY = [(n, *key, Decimal(10 + n % 3)) for n, key in enumerate(KEYS, 1)]
QUOTES = [(n, 1, day(n), "EUR", "NOK", 16.0, make_timestamp()) for n in range(4)]


def get_shuffle_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle in the physical plan."""
    return re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df, "formatted")
    )


def count_shuffles_with_column(column_name: str, shuffles: list[str]) -> int:
    return sum(f"{column_name}#" in columns for columns in shuffles)


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 16)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    seeded_warehouse = Warehouse(spark, f"{tmp_path}/warehouse", buckets=2)
    seeded_warehouse.import_history(make_df(spark, "daily_rates", HISTORY))
    return seeded_warehouse


@pytest.fixture
def moved(monkeypatch) -> list[str]:
    """Record the shuffle columns of every subsequent table write."""
    shuffles, original_write = [], Table._write

    def spy_write(table, df, *args):
        shuffles.extend(get_shuffle_columns(df))
        original_write(table, df, *args)

    monkeypatch.setattr(Table, "_write", spy_write)
    return shuffles


@pytest.fixture
def kept(monkeypatch) -> list[tuple[list[str], DataFrame]]:
    """Record the shuffle columns and materialized DataFrame of every subsequent scratch write."""
    calls, original_keep = [], ScratchFolder.keep

    def spy_keep(scratch, df, **options):
        calls.append(
            (
                get_shuffle_columns(df),
                materialized_df := original_keep(scratch, df, **options),
            )
        )
        return materialized_df

    monkeypatch.setattr(ScratchFolder, "keep", spy_keep)
    return calls


@pytest.fixture
def one_correction(tmp_path) -> str:
    return make_data_dir(
        tmp_path,
        daily_rates=HISTORY,
        staged_rates=[(1, 1, 1, day(2), "EUR", "NOK", 20.0)],
        dim_currencies=[(code, code) for code in ("EUR", "NOK", "SEK")],
    )


@pytest.mark.parametrize(("scope", "stale"), [(RATE_KEY, 12), (RATE_KEY[:2], 24)])
def test_refresh_without_broadcast_replaces_only_stale_rows(
    warehouse, monkeypatch, scope, stale
):
    monkeypatch.setattr(dealer, "BROADCAST_ROWS", 0)
    changed_df = warehouse.daily.read().filter(
        f"rate_date = '{day(2)}' AND quote_currency = 'NOK'"
    )
    load_id = facts.refresh_ytd(warehouse, changed_df.select(*scope))
    assert warehouse.ytd.read().filter(f"created_by = {load_id}").count() == stale
    assert_ytd_is_current(warehouse)


@pytest.mark.parametrize(("scope", "stale"), [(RATE_KEY, 12), (RATE_KEY[:2], 24)])
def test_multi_broadcast_refresh_does_not_shuffle_stored_metrics(
    warehouse, moved, monkeypatch, scope, stale
):
    monkeypatch.setattr(dealer, "BROADCAST_ROWS", 5)
    before = set(collect_sorted_rows(warehouse.ytd.read()))
    changed_df = warehouse.daily.read().filter(
        f"rate_date = '{day(2)}' AND quote_currency = 'NOK'"
    )
    facts.refresh_ytd(warehouse, changed_df.select(*scope))
    assert count_shuffles_with_column("ytd_min_rate", moved) == 0
    assert len(before - set(collect_sorted_rows(warehouse.ytd.read()))) == stale
    assert_ytd_is_current(warehouse)


def test_refresh_failure_between_slices_leaves_table_unchanged(warehouse, monkeypatch):
    before = collect_sorted_rows(warehouse.ytd.read())
    original_slices = Table.slices

    def fail_after_first_slice(*args):
        yield next(original_slices(*args))
        raise OSError("made-up crash")

    monkeypatch.setattr(dealer, "BROADCAST_ROWS", 5)
    monkeypatch.setattr(Table, "slices", fail_after_first_slice)
    with pytest.raises(OSError, match="made-up crash"):
        facts.refresh_ytd(
            warehouse,
            warehouse.daily.read()
            .filter(f"rate_date = '{day(2)}'")
            .select(*RATE_KEY[:2]),
        )
    warehouse.ytd.recover()
    assert collect_sorted_rows(warehouse.ytd.read()) == before


def test_large_partition_is_split_by_series(spark, tmp_path):
    rates_df = make_df(spark, "daily_rates", HISTORY).filter("year(rate_date) = 2024")
    repartitioned_df = (
        Warehouse(spark, str(tmp_path), buckets=1)
        .ytd.year_dealer(rates_df, SERIES_KEY)
        .deal(rates_df)
    )
    assignments = set(
        collect_sorted_rows(
            repartitioned_df.selectExpr("spark_partition_id() AS task", *SERIES_KEY)
        )
    )
    assert len(assignments) == 12 and {
        partition_id for partition_id, *_ in assignments
    } == {0, 1, 2}


def test_reimporting_history_inserts_only_missing_rows(spark, warehouse):
    warehouse.import_history(
        make_df(
            spark, "daily_rates", [*HISTORY, (99, 1, day(41), "EUR", "NOK", Decimal(9))]
        )
    )
    assert warehouse.daily.read().count() == len(KEYS) + 1
    assert_ytd_is_current(warehouse)


def test_join_distinct_days_matches_join_of_distinct_rows(spark):
    left_df, right_df = (
        make_df(
            spark,
            "source_id bigint, rate_date date",
            [(1, None), *((n % 2, day(n)) for n in days)] * 2,
        )
        for days in (range(-70, 70), range(-91, 90, 3))
    )
    expected_df = left_df.distinct().join(
        right_df.distinct(), ["source_id", "rate_date"]
    )
    assert collect_sorted_rows(
        join_distinct_days(left_df, right_df, ["source_id"])
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(("broadcast_rows", "moves"), [(10, 1), (0, 2)])
def test_replace_ytd_dates_shuffles_each_row_at_most_once(
    spark, warehouse, moved, monkeypatch, broadcast_rows, moves
):
    monkeypatch.setattr(dealer, "BROADCAST_ROWS", broadcast_rows)
    warehouse.seed_currencies()
    facts.replace_ytd_dates(
        warehouse, ytd_metrics(daily(spark, [(day(0), "EUR/PLN", 4)]))
    )
    assert count_shuffles_with_column("ytd_avg_rate", moved) == moves
    unaffected_keys = [key for key in KEYS if key[:2] != (1, day(0))]
    assert collect_sorted_rows(warehouse.ytd.read(), *RATE_KEY) == sorted(
        [*unaffected_keys, (1, day(0), "EUR", "PLN")]
    )


def test_upsert_shuffles_stored_and_incoming_rates_once_each(spark, warehouse, moved):
    rates_df = daily(
        spark,
        [(day(0), "EUR/NOK", 7), (day(1), "EUR/NOK", 8), (day(400), "EUR/NOK", 9)],
    )
    result = facts.upsert_daily(warehouse, rates_df)
    assert len(moved) == 2 and (result.rows_inserted, result.rows_updated) == (2, 1)
    counts_df = warehouse.daily.read().selectExpr(
        "count(*)", "count(DISTINCT id)", "count_if(exchange_rate < 10)"
    )
    assert collect_sorted_rows(counts_df) == [(len(KEYS) + 2, len(KEYS) + 2, 3)]


@pytest.mark.parametrize(("broadcast_rows", "n_picked"), [(100, 6), (5, 6), (0, 0)])
def test_small_upsert_materializes_only_matched_rows(
    spark, tmp_path, monkeypatch, broadcast_rows, n_picked
):
    sources = range(1, 7)
    history = [
        (100 * source + n, source, day(n), "EUR", "NOK", Decimal(10))
        for source in sources
        for n in range(20)
    ]
    warehouse = Warehouse(spark, str(tmp_path), buckets=2)
    original_keep = ScratchFolder.keep
    materialized_counts = []
    warehouse.import_daily(make_df(spark, "daily_rates", history))
    before = set(collect_sorted_rows(warehouse.daily.read()))

    def spy_keep(scratch, df, **options):
        if "id" in df.columns:
            materialized_counts.append(df.count())
        return original_keep(scratch, df, **options)

    monkeypatch.setattr(ScratchFolder, "keep", spy_keep)
    monkeypatch.setattr(dealer, "BROADCAST_ROWS", broadcast_rows)
    rates = [
        (None, source, day(n), "EUR", "NOK", Decimal(7))
        for source in sources
        for n in (3, 20)
    ]
    result = facts.upsert_daily(warehouse, make_df(spark, "daily_rates", rates))
    assert sum(materialized_counts) == n_picked and (
        result.rows_inserted,
        result.rows_updated,
    ) == (6, 6)

    after = collect_sorted_rows(warehouse.daily.read())
    assert (
        len(after) == len({row[0] for row in after}) == 126
        and len(before.intersection(after)) == 114
    )
    updated_df = warehouse.daily.read().filter(
        f"{facts.load_action_expr(result.load_id)} = 'updated'"
    )
    assert collect_sorted_rows(updated_df, "id", "exchange_rate") == [
        (100 * source + 3, 7) for source in sources
    ]


def test_ytd_audit_does_not_shuffle_expected_metrics(warehouse):
    audit_df = audit_ytd(warehouse.daily.read(), warehouse.ytd.read())
    assert count_shuffles_with_column("expected", get_shuffle_columns(audit_df)) == 0
    assert (
        collect_sorted_rows(audit_df, "daily_rows", "ytd_rows", "rebuild_from")
        == [(4, 4, None)] * 12
    )


def test_ytd_metrics_for_staged_rates_use_one_shuffle(spark, one_correction, kept):
    inserted_df = maintenance.replace_ytd_dates(spark, one_correction).filter(
        "from_batch"
    )
    assert collect_sorted_rows(inserted_df, "ytd_avg_rate", "ytd_days_count") == [
        (15, 2)
    ]
    assert [len(shuffles) for shuffles, df in kept if "ytd_avg_rate" in df.columns] == [
        1
    ]


def test_ytd_recompute_materializes_only_corrected_pairs_for_comparison(
    spark, one_correction, kept
):
    recomputed_df = maintenance.ytd_recompute_from(spark, one_correction)
    assert (
        collect_sorted_rows(recomputed_df, "quote_currency", "changed")
        == [("NOK", True)] * 2 + [("SEK", False)] * 2
    )
    assert [df.count() for _, df in kept if "before" in df.columns] == [2]


@pytest.mark.parametrize(
    ("min_days", "lengths"), [(1, [1, 2, 1, 3, 1]), (2, [2, 3]), (3, [3])]
)
def test_constant_rate_runs_partition_count_scales_with_input(spark, min_days, lengths):
    runs_df = find_constant_rate_runs(
        make_rate_series(spark, [1, 2, 2, 3, 2, 2, 2, 4] * 6), min_days
    )
    assert column(runs_df, "days", "from_date") == lengths * 6
    assert runs_df.rdd.getNumPartitions() == 3


def test_triangulation_audit_partition_count_scales_with_input(spark):
    inconsistent_rates = (("EUR/NOK", 12), ("EUR/SEK", 10), ("SEK/NOK", 1))
    audit_df = audit_triangulation(
        daily(
            spark, [(day(n), *rate) for n in range(16) for rate in inconsistent_rates]
        )
    )
    assert (
        collect_sorted_rows(audit_df, "quote_currency", "broken_triangles")
        == [("NOK", 1)] * 16
    )
    assert audit_df.rdd.getNumPartitions() == 9


def test_label_join_does_not_shuffle_quote_features(spark, tmp_path, kept):
    data_dir = make_data_dir(
        tmp_path,
        raw_quotes=QUOTES * 2,
        quote_reviews=[(0, False), (1, None), (9, True)],
    )
    splits = column(
        learning.erroneous_quote_classifier(spark, data_dir), "split", "quote_id"
    )
    assert splits == ["train", *["unlabelled"] * 3]
    (shuffles,) = (shuffles for shuffles, df in kept if "split" in df.columns)
    assert (
        count_shuffles_with_column("from_market", shuffles) == 0
        and count_shuffles_with_column("quote_id", shuffles) == 3
    )


def test_late_older_payload_rewrites_no_files_and_shuffles_rates_once(
    spark, warehouse, moved
):
    def upsert_payload(payload_id: int, *rates) -> facts.UpsertResult:
        rates_df = daily(spark, rates).selectExpr("*", f"{payload_id}L AS payload_id")
        return facts.upsert_daily(warehouse, rates_df, keep_newer_payloads=True)

    upsert_payload(5, (day(0), "EUR/NOK", 5), (day(40), "EUR/NOK", 5))
    assert count_shuffles_with_column("exchange_rate", moved) == 2
    files = set(warehouse.daily.read().inputFiles())
    late = upsert_payload(4, (day(0), "EUR/NOK", 4), (day(1), "EUR/NOK", 4))
    assert (late.rows_inserted, late.rows_updated) == (1, 0) and files < set(
        warehouse.daily.read().inputFiles()
    )
    mixed = upsert_payload(
        4, (day(1), "EUR/NOK", 3), (day(0), "EUR/NOK", 3), (day(40), "EUR/NOK", 3)
    )
    assert (mixed.rows_inserted, mixed.rows_updated) == (0, 1)
    assert column(
        warehouse.daily.read().filter("payload_id IS NOT NULL"), "exchange_rate"
    ) == [5, 3, 5]


def test_payload_ingest_expands_deduplicated_rates_without_extra_shuffle(
    spark, tmp_path, kept
):
    job = PayloadIngest(Warehouse(spark, str(tmp_path), buckets=2), str(tmp_path))
    payloads = [
        make_payload_row(seq, {day(n): {"NOK": 10 + seq} for n in range(0, 120, 10)})
        for seq in (1, 2, 3)
    ]
    with ScratchFolder(spark) as scratch:
        job.apply(make_df(spark, "feed_payloads", payloads), 0, scratch)
        ((shuffles, rates_df),) = (
            (shuffles, df) for shuffles, df in kept if "exchange_rate" in df.columns
        )
        assert count_shuffles_with_column("base_currency", shuffles) == 0
        file_months = set(
            collect_sorted_rows(rates_df.selectExpr("input_file_name()", dealing.MONTH))
        )
        assert len(file_months) == 4 and len({name for name, _ in file_months}) > 1
        assert [df.count() for _, df in kept if "legs" in df.columns] == [12]
    assert (
        collect_sorted_rows(
            job.result().filter("base_currency = 'EUR'"), "exchange_rate", "payload_id"
        )
        == [(13, 3)] * 12
    )


def test_cross_rates_stream_appends_new_days_and_rewrites_revised_days(
    spark, tmp_path, moved
):
    job = CrossRates(spark, str(tmp_path))

    def apply_and_list_files(*quotes) -> set[str]:
        with ScratchFolder(spark) as scratch:
            job.apply(
                scratch.keep(job.updates(make_df(spark, "raw_quotes", quotes))),
                0,
                scratch,
            )
        return set(job.result().inputFiles())

    assert apply_and_list_files(*QUOTES[:2]) < apply_and_list_files(*QUOTES[2:])
    apply_and_list_files((9, 1, day(1), "EUR", "NOK", 8.0, make_timestamp()))
    assert column(job.result().filter("base_currency = 'EUR'"), "exchange_rate") == [
        16,
        8,
        16,
        16,
    ]
    assert count_shuffles_with_column("exchange_rate", moved) == 0
