"""Helpers for normalising and filtering by currency codes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.codes import normalize_code, is_one_of
from ratelake.schemas import PAIR_KEY

Codes = str | Iterable[str]

# Codes have three letters, which bounds the size of the currency dimension.
MAX_CODES = 26**3


def normalize_codes(codes: Codes) -> list[str]:
    """Trim, uppercase and deduplicate one or more codes, preserving their order."""
    raw_codes = [codes] if isinstance(codes, str) else codes
    return list(dict.fromkeys(code.strip(" ").upper() for code in raw_codes))


def collect_dimension_codes(
    currencies: DataFrame, active_only: bool = False
) -> list[str]:
    """Collect the dimension's codes to the driver, so that membership tests need no join."""
    selected = currencies.filter("is_active") if active_only else currencies
    rows = selected.select("currency_code").take(MAX_CODES + 1)
    if len(rows) > MAX_CODES:
        raise ValueError(
            f"the currency dimension has more rows than there are three-letter codes ({MAX_CODES})"
        )
    return sorted(row.currency_code for row in rows)


def with_normalized_codes(df: DataFrame) -> DataFrame:
    """Trim spaces from the base and quote currency codes and convert them to uppercase."""
    return df.withColumns(
        {column: F.expr(normalize_code(column)) for column in PAIR_KEY}
    )


def filter_pairs(
    rates: DataFrame, bases: Codes | None = None, quotes: Codes | None = None
) -> DataFrame:
    """Keep rows whose base currency is in `bases` and whose quote currency is in `quotes`; None allows any."""
    for column, codes in zip(PAIR_KEY, (bases, quotes)):
        if codes is not None:
            rates = rates.filter(is_one_of(column, normalize_codes(codes)))
    return rates
