"""End-to-end ETL job tests on a few synthetic payloads."""

from decimal import Decimal

import pytest

from ratelake.cli import main
from ratelake.etl.extract import extract
from ratelake.etl.quarantine import Quarantine
from ratelake.etl.transform import transform
from ratelake.plans.monitoring import run_attempts
from ratelake.warehouse.run_log import OUTCOME_SCHEMA
from ratelake.warehouse.star import Warehouse
from tests.support import (
    column,
    daily,
    day,
    make_df,
    make_timestamp,
    make_payload_row,
    collect_sorted_rows,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    seeded_warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    seeded_warehouse.seed_currencies()
    return seeded_warehouse


def get_log_entries(warehouse: Warehouse, condition: str = "true") -> list[str]:
    entries = collect_sorted_rows(
        warehouse.log.table.read().filter(condition),
        "id",
        "etl_step",
        "status",
        "rows_processed",
    )
    return [f"{step} {status} {row_count}" for _, step, status, row_count in entries]


def get_eur_nok_rates(warehouse: Warehouse) -> list[Decimal]:
    return column(
        warehouse.daily.read().filter(
            "base_currency = 'EUR' AND quote_currency = 'NOK'"
        ),
        "exchange_rate",
    )


def test_run_log_preserves_row_counts_beyond_32_bits(spark, warehouse):
    with warehouse.log.step("load") as step:
        step.finish(make_df(spark, OUTCOME_SCHEMA, [(1, 1, 5_000_000_000)]))
    assert get_log_entries(warehouse) == ["load success 5000000000"]


def test_quarantine_deduplicates_quotes_within_and_across_runs(spark, tmp_path):
    quotes = [
        (1, " eur", "nok ", 1),
        (2, "NOK", None, 1),
        (3, "usd", "?", 0),
        (4, "EUR", "", 0),
        (5, "EUR", "nok", 0),
    ]
    raw_df = make_df(
        spark,
        "raw_quotes",
        [(n, 1, day(0), *quote, make_timestamp()) for n, *quote in quotes * 2],
    )
    quarantine = Quarantine(spark, str(tmp_path))
    for _ in range(2):
        quarantine.screen(raw_df, ["EUR", "NOK"])
    assert collect_sorted_rows(
        quarantine.accepted.read(), "base_currency", "quote_currency"
    ) == [("EUR", "NOK")]
    assert collect_sorted_rows(
        quarantine.rejected.read(), "quote_id", "quote_currency", "reason"
    ) == [
        (2, None, "missing_field"),
        (3, "?", "wrong_base"),
        (4, "", "unknown_currency"),
        (5, "nok", "bad_rate"),
    ]


def test_cli_runs_individual_steps_and_reports_results(spark, tmp_path, capsys):
    for subdir, content in (
        (
            "answers",
            make_payload_row(0, {day(0): {"NOK": 10}, day(9): {"NOK": 99}})[-1],
        ),
        (
            "files",
            f"rate_date,base_currency,quote_currency,exchange_rate\n{day(1)},EUR,NOK,12.5\n",
        ),
    ):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "delivery").write_text(content)
    for command in (
        "extract --input @/answers --source-id 7 --end-date 2024-03-08 --output @/quotes",
        "transform --input @/quotes --output @/pairs --output-ytd @/ytd",
        "load --input @/pairs",
        "transform --input @/files --source-id 7 --output @/pairs",
        "load --input @/pairs",
    ):
        main(
            f"{command} --warehouse @/warehouse".replace("@", str(tmp_path)).split(),
            spark,
        )
    main(
        f"run ytd_snapshot --data {tmp_path}/warehouse --set base=nok --set quote=eur".split(),
        spark,
    )
    stdout = capsys.readouterr().out
    assert "NOK/EUR" in stdout and "-20.0000" in stdout
    with pytest.raises(SystemExit, match="no parameter 'colour'"):
        main(
            f"run ytd_snapshot --data {tmp_path}/warehouse --set colour=red".split(),
            spark,
        )
