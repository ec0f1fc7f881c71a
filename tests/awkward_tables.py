"""Generate a small dataset dense in edge cases. All content, including malformed text, is synthetic."""

import json
import random
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from itertools import permutations
from pathlib import Path

import pyarrow.parquet as pq

from ratelake.config import CURRENCIES
from ratelake.plans.defaults import RUN_TIME
from ratelake.schemas import INPUT_SCHEMAS
from tests.support import make_arrow_table

RATE_LEVELS = {"EUR": 1.0, "NOK": 11.5, "SEK": 11.25, "PLN": 4.3, "QAA": 512.0}
SOURCE_IDS = (-3, 1, 2, 2**62)
DIRTY_CODES = (
    None,
    "",
    " ",
    "nok",
    " Sek ",
    "\tNOK",
    "NØK",
    "KRONER",
    "XXX",
    "EUR",
    "O'K",
)
DIRTY_RATES = (None, float("nan"), float("inf"), float("-inf"), 0.0, -2.5)
EDGE_CASE_NUMBERS = ("", "0", "1,5", "NaN", "1d", "+.5e1", "2.")
DATES = sorted(
    {date(2023, 12, 27) + timedelta(days=n) for n in range(9)}
    | {date(2024, 2, 29), date(2024, 9, 30), date(2024, 10, 1)}
    | {date(2024, 11, 10) + timedelta(days=n) for n in range(39)}
    | {date(2024, 12, 31), date(2025, 1, 10), date(2025, 1, 11)}
)


def write_tables(output_dir: Path, seed: int | None) -> str:
    """Write all input tables as Parquet. The tables are empty if `seed` is None."""
    for name in INPUT_SCHEMAS:
        rows = (
            []
            if seed is None
            else list(getattr(_TableGenerator(f"{seed}{name}"), name)())
        )
        random.Random(seed).shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


class _TableGenerator(random.Random):
    def sometimes(
        self, default: object, edge_cases: tuple, probability: float = 0.04
    ) -> object:
        return self.choice(edge_cases) if self.random() < probability else default

    def rate(self, base: str, quote: str, decimals: int = 4) -> float:
        factor = self.sometimes(
            self.choice((1, 1, 1.0001, 1.005, 0.99)), (100, 0.01, 1.05, 1.06)
        )
        return round(RATE_LEVELS[quote] / RATE_LEVELS[base] * factor, decimals)

    def tick_time(self) -> datetime | None:
        """Sample a timestamp from a coarse grid to produce ties and hit hour, gap and age boundaries exactly."""
        timestamp = datetime(2024, 12, 15, tzinfo=UTC) + timedelta(
            minutes=30 * self.randrange(140)
        )
        return self.sometimes(
            timestamp,
            (
                None,
                timestamp + timedelta(microseconds=1),
                timestamp - timedelta(seconds=1),
            ),
            0.2,
        )

    def repeated(self, row: tuple) -> list[tuple]:
        return [row] * self.sometimes(1, (2, 3), 0.1)

    def dim_currencies(self):
        active_flags = dict.fromkeys((*CURRENCIES, "QAA"), True) | {
            "EUR": False,
            "PLN": None,
            "CZK": False,
        }
        return [
            (code, f"Żab {code}", is_active) for code, is_active in active_flags.items()
        ]

    def market_holidays(self):
        return [
            (date(2024, 1, 1), "New Year"),
            (date(2024, 11, 12), None),
            (date(2024, 12, 16), "Ledger Rest"),
        ]

    def daily_rates(self):
        ids = iter(range(2**63 - 2**40, 0, -7))
        for source_id, density in zip(SOURCE_IDS[:3], (0.3, 0.97, 0.8)):
            for rate_date in self.sample(DATES, int(len(DATES) * density)):
                for base, quote in permutations(("EUR", "NOK", "SEK", "QAA"), 2):
                    timestamp = self.sometimes(
                        datetime.combine(rate_date, time(17), UTC), (None, RUN_TIME)
                    )
                    is_pegged = (source_id, quote) == (2, "SEK")
                    rate = (
                        7.5
                        if is_pegged
                        else self.sometimes(self.rate(base, quote, 8), (1e-8,), 0.01)
                    )
                    if self.random() < density:
                        yield next(ids), source_id, rate_date, base, quote, Decimal(
                            f"{rate:.8f}"
                        ), timestamp, timestamp

    def raw_quotes(self):
        for quote_id in self.sample(range(-(2**40), 2**40), 1500):
            code = self.choice(("NOK", "SEK", "PLN", "QAA"))
            rate_date = self.choice(DATES)
            received_at = datetime.combine(rate_date, time(), UTC) + timedelta(
                hours=self.choice((0, 1, 23, 24))
            )
            pair = (
                self.sometimes("EUR", DIRTY_CODES),
                self.sometimes(code, DIRTY_CODES, 0.1),
            )
            rate = self.sometimes(self.rate("EUR", code), DIRTY_RATES)
            source_day = (self.choice(SOURCE_IDS), self.sometimes(rate_date, (None,)))
            yield from self.repeated((quote_id, *source_day, *pair, rate, received_at))

    def quote_reviews(self):
        return [(quote_id, self.choice((True, False, None))) for quote_id in range(20)]

    def staged_rates(self):
        for line_id in range(400):
            base, quote = self.sample(("EUR", "NOK", "SEK"), 2)
            rate_date = self.sometimes(self.choice(DATES[::3]), (None,), 0.01)
            pair = (
                self.sometimes(base, DIRTY_CODES, 0.02),
                self.sometimes(f" {quote.lower()}", DIRTY_CODES, 0.02),
            )
            rate = self.sometimes(
                self.rate(base, quote, 9), (*DIRTY_RATES, 1e10, 9e-9, 1e-8, 1.000000005)
            )
            yield line_id, self.randrange(120), self.choice(
                SOURCE_IDS
            ), rate_date, *pair, rate

    def rate_ticks(self):
        for tick_id in self.sample(range(2**50), 900):
            base, quote = self.sometimes(
                ("EUR", self.choice(("NOK", "SEK"))),
                tuple(permutations(RATE_LEVELS, 2)),
                0.3,
            )
            pair = (
                self.sometimes(base, DIRTY_CODES),
                self.sometimes(quote, DIRTY_CODES),
            )
            rate = self.sometimes(
                self.rate(base, quote, 6), (*DIRTY_RATES, 1e-12, 1e12), 0.1
            )
            received_at = datetime(2024, 12, 18, tzinfo=UTC)
            yield from self.repeated(
                (
                    tick_id,
                    self.choice(SOURCE_IDS),
                    self.tick_time(),
                    *pair,
                    rate,
                    received_at,
                )
            )

    def local_sales(self):
        edge_case_amounts = (
            None,
            Decimal("0.00"),
            Decimal("9999999999999999.99"),
            Decimal("-0.06"),
            Decimal("2.56"),
        )
        for sale_id in range(700):
            sale_date = self.sometimes(
                self.choice(DATES) + timedelta(days=self.choice((0, 0, 3))),
                (None, date(2020, 1, 1)),
            )
            amount = self.sometimes(
                Decimal(self.randrange(-10_000, 1_000_000)).scaleb(-2),
                edge_case_amounts,
                0.1,
            )
            currency = self.sometimes(self.choice(tuple(RATE_LEVELS)), DIRTY_CODES, 0.1)
            yield sale_id, self.sometimes(
                self.choice(SOURCE_IDS), (None,)
            ), sale_date, self.tick_time(), None, amount, currency

    def run_log(self):
        for log_id in self.sample(range(-1000, 1000), 400):
            logged_at = datetime(2024, 10, 31, 22, tzinfo=UTC) + timedelta(
                seconds=599.75 * self.randrange(30)
            )
            step = self.sometimes(
                self.choice(("extract", "transform", "load")), ("Load",)
            )
            status = self.sometimes(
                self.choice(("running", "running", "success", "failed")),
                ("FAILED", "paused"),
            )
            row_count = self.choice((None, 0, 2**31 - 1))
            seconds = self.choice((None, *range(9)))
            message = self.choice((None, "zeitüberschreitung\nline two"))
            source_id = self.choice(SOURCE_IDS[1:])
            yield log_id, source_id, self.sometimes(
                logged_at, (None,)
            ), step, status, row_count, message, None, None, seconds

    def feed_payloads(self):
        for payload_id in range(90):
            rates = {
                self.sometimes(
                    str(rate_date), ("2024-02-30", "2024-1-5", "soon"), 0.02
                ): {
                    self.sometimes(code, DIRTY_CODES[1:], 0.1): self.sometimes(
                        self.rate("EUR", code), (None, 0, -1, "11.5", 11, True), 0.02
                    )
                    for code in self.sample(tuple(RATE_LEVELS), self.randrange(5))
                }
                for rate_date in self.sample(DATES[::2], self.randrange(5))
            }
            body = json.dumps(
                {"note": {"rates": 1}, "rates": rates}, indent=self.choice((None, 2))
            )
            corrupted_bodies = (body[:-1], f"{body} x", f"{body}}}", f"[{body}]")
            invalid_bodies = (
                None,
                "",
                "null",
                "{}",
                "<html>",
                *corrupted_bodies,
                '{"rates":[]}',
            )
            fetched_at = datetime(2024, 10, 1, tzinfo=UTC) + timedelta(
                hours=self.choice((-30, -1, 0, 2))
            )
            status = self.sometimes(200, (None, 404, 503), 0.1)
            source_id = self.choice(SOURCE_IDS)
            yield from self.repeated(
                (
                    payload_id,
                    source_id,
                    fetched_at,
                    status,
                    self.sometimes(body, invalid_bodies, 0.15),
                )
            )

    def quote_files(self):
        for file_id in range(60):
            header = self.sample(
                ("rate_date", "base_currency", "quote_currency", "exchange_rate"), 4
            )
            lines = [
                self.sometimes(
                    header, (header[:3], [*header, "note"], [header[0]] * 4), 0.1
                )
            ]
            for _ in range(self.randrange(9)):
                code = self.choice(tuple(RATE_LEVELS))
                fields = {
                    "rate_date": self.sometimes(
                        self.choice(DATES[3:7]), ("", "2024-02-30", "2024-1-5"), 0.02
                    ),
                    "base_currency": self.sometimes("EUR", ("", "eur", "NOK"), 0.03),
                    "quote_currency": self.sometimes(code, ("", "nok", "NØK")),
                    "exchange_rate": self.sometimes(
                        self.rate("EUR", code), EDGE_CASE_NUMBERS
                    ),
                }
                values = [fields[name] for name in header]
                lines.append(
                    self.sometimes(values, (values[:2], [*values, ""], [], [" "]), 0.03)
                )
            field_template = self.choice(("{}", '"{}"', " {} ", '" {}"'))
            text = self.choice(("\n", "\r\n")).join(
                ",".join(map(field_template.format, line)) for line in [[], *lines, []]
            )
            yield file_id, self.choice(SOURCE_IDS), datetime(
                2025, 1, 1, tzinfo=UTC
            ), self.sometimes(text, (None, ""))
