"""Normalization and validation of incoming currency codes and rates."""

from collections.abc import Sequence

from ratelake.functions.sql import literal

CURRENCY_PAIR = "concat(base_currency, '/', quote_currency)"


def normalize_code(code: str) -> str:
    """Trim surrounding spaces and uppercase the code."""
    return f"upper(trim({code}))"


def is_one_of(code: str, codes: Sequence[str]) -> str:
    """Check whether the code is in `codes`; null if the code is null."""
    return (
        f"({code} IN ({', '.join(map(literal, codes))}))"
        if codes
        else f"({code} != {code})"
    )


def is_usable_rate(rate: str) -> str:
    """Check that the rate is non-null, finite and positive. NaN fails because Spark orders it above infinity."""
    return f"({rate} IS NOT NULL AND {rate} > 0 AND {rate} < double('Infinity'))"
