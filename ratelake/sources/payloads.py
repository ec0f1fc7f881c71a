"""Read and parse feed responses: JSON bodies whose `rates` member maps dates to currencies to numbers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.config import CURRENCIES, PIVOT_CURRENCY
from ratelake.functions.codes import normalize_code, is_one_of
from ratelake.functions.dates import parse_iso_date
from ratelake.functions.sql import bind, literal
from ratelake.operators.currencies import Codes, normalize_codes
from ratelake.schemas import INPUT_SCHEMAS, PAYLOAD_COLUMNS
from ratelake.session import ensure_parallelism
from ratelake.sources.tables import read_text_files

# The JSON parser ignores trailing content after the first value. To detect it, each body is parsed inside an envelope
# whose last member is the body's own hash, which the body cannot forge. A body could still inject extra members into
# the envelope, so it must also parse as the only element of an array.
_IS_SINGLE_JSON_VALUE = "json_array_length(concat('[', body, ']')) = 1"
_STRICT_JSON_OPTIONS = "map('columnNameOfCorruptRecord', 'corrupt', 'allowNonNumericNumbers', 'false', 'allowSingleQuotes', 'false')"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def read_payload_table(spark: SparkSession, path: str) -> DataFrame:
    """Read stored responses from a Parquet table, such as the output of a backfill."""
    return spark.read.schema(INPUT_SCHEMAS["feed_payloads"]).parquet(path)


def read_payload_files(spark: SparkSession, folder: str, source_id: int) -> DataFrame:
    """Read a source's stored responses as one payload row per JSON file. Later files get higher ids."""
    return read_text_files(spark, folder, source_id).selectExpr(
        "id AS payload_id",
        "source_id",
        "delivered_at AS fetched_at",
        "200 AS http_status",
        "text AS body",
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads and parse each into a `status` and a `quotes` array, empty unless the status is `ok`.

    The other statuses are `http_error`, `malformed` and `empty`. A single invalid date or non-numeric rate
    makes the whole body malformed. Currency codes are normalized, and duplicate keys keep their last value.
    """
    is_invalid_day = f"{parse_iso_date('day.key')} IS NULL OR day.value IS NULL"
    quote = "struct(date(day.key) AS rate_date, kept.key AS quote_currency, kept.value AS exchange_rate)"
    all_quotes = (
        f"flatten(transform(days, day -> transform(day.value, kept -> {quote})))"
    )
    days = f"if(http_status = 200 AND {_IS_SINGLE_JSON_VALUE}, coalesce({_parse_days_expr()}, {_parse_days_fallback_expr()}), NULL)"
    return (
        ensure_parallelism(payloads.dropDuplicates(["payload_id"]))
        # Using a generator prevents the optimizer from inlining the parse expression into downstream filters.
        .selectExpr("*", f"explode(array({days})) AS days")
        .selectExpr(
            "*",
            f"""CASE
                WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN days IS NULL OR exists(days, day -> {is_invalid_day}) THEN 'malformed'
                WHEN forall(days, day -> size(day.value) = 0) THEN 'empty'
                ELSE 'ok'
            END AS status""",
        )
        .selectExpr(
            *PAYLOAD_COLUMNS,
            "status",
            f"if(status = 'ok', {all_quotes}, array()) AS quotes",
        )
    )


def filter_payload_quotes(
    parsed: DataFrame, start_date: date, end_date: date, currencies: Codes = CURRENCIES
) -> DataFrame:
    """Filter `quotes` to the given date range and currencies, excluding the pivot currency."""
    symbols = [code for code in normalize_codes(currencies) if code != PIVOT_CURRENCY]
    is_in_range = f"quote.rate_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    is_requested_currency = is_one_of("quote.quote_currency", symbols)
    return parsed.withColumn(
        "quotes",
        F.expr(f"filter(quotes, quote -> {is_in_range} AND {is_requested_currency})"),
    )


def summarize_payloads(parsed: DataFrame) -> DataFrame:
    """Return each payload's status, date and quote counts, and date range."""
    return parsed.selectExpr(
        "payload_id",
        "source_id",
        "status",
        "bigint(size(array_distinct(quotes.rate_date))) AS date_count",
        "bigint(size(quotes)) AS quote_count",
        "array_min(quotes.rate_date) AS first_date",
        "array_max(quotes.rate_date) AS last_date",
    )


def flatten_payloads(parsed: DataFrame) -> DataFrame:
    """Explode payloads into one row per quote, with the pivot currency as the base."""
    # An outer explode prevents the optimizer from inlining the parse expression into an empty-array filter.
    return (
        parsed.selectExpr(*PAYLOAD_COLUMNS, "inline_outer(quotes)")
        .filter("rate_date IS NOT NULL")
        .selectExpr(
            *PAYLOAD_COLUMNS,
            "rate_date",
            f"'{PIVOT_CURRENCY}' AS base_currency",
            "quote_currency",
            "exchange_rate",
        )
    )


def _parse_days_expr() -> str:
    """Build SQL for the deduplicated days (`key`) and their quotes (`value`); null if any value has the wrong type."""
    quotes = _deduplicate_quotes_expr("map_entries(day.value)", "raw.key")
    days = _deduplicate_entries_expr(
        f"map_entries({_json_member_expr('body', 'rates', 'map<string, map<string, double>>')})"
    )
    return f"transform({days}, day -> struct(day.key AS key, {quotes} AS value))"


def _parse_days_fallback_expr() -> str:
    """Build a fallback for `_parse_days_expr` that tolerates wrongly typed values superseded by a duplicate key.

    Each level is parsed as text and cast only after deduplication; a day that still has an invalid value gets null
    quotes. Every JSON string is first prefixed with a tilde to distinguish the string "1.5" from the number.
    """

    def parse_entries_expr(json_expr: str) -> str:
        parsed = "if(startswith(json, '{'), map_entries(from_json(json, 'map<string, string>')), NULL)"
        return bind("json", json_expr, parsed)

    tagged_body = f"""regexp_replace(body, {literal(_JSON_STRING_PATTERN)}, '"~$1"')"""
    typed_quotes = "transform(texts, quote -> struct(quote.key AS key, try_cast(quote.value AS double) AS value))"
    numeric_quotes = f"if(exists(texts, quote -> left(quote.value, 1) IN ('~', '{{', '[', 't', 'f')), NULL, {typed_quotes})"
    quotes = bind(
        "texts",
        _deduplicate_quotes_expr(
            parse_entries_expr("day.value"), "substring(raw.key, 2)"
        ),
        numeric_quotes,
    )
    days = _deduplicate_entries_expr(
        parse_entries_expr(_json_member_expr(tagged_body, "~rates", "string"))
    )
    return f"transform({days}, day -> struct(substring(day.key, 2) AS key, {quotes} AS value))"


def _json_member_expr(json_expr: str, name: str, data_type: str) -> str:
    """Build SQL for the last member called `name` in a JSON object; null unless the whole text parses cleanly."""
    envelope = f"""concat('{{"body":', {json_expr}, ',"seal":"', md5(body), '"}}')"""
    schema = f"body struct<`{name}`: {data_type}>, seal string, corrupt string"
    member = f"if(parsed.seal = md5(body) AND parsed.corrupt IS NULL, parsed.body.`{name}`, NULL)"
    return bind(
        "parsed", f"from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})", member
    )


def _deduplicate_quotes_expr(entries: str, code: str) -> str:
    return _deduplicate_entries_expr(
        f"transform({entries}, raw -> struct({normalize_code(code)} AS key, raw.value AS value))"
    )


def _deduplicate_entries_expr(entries: str) -> str:
    is_superseded = (
        "array_contains(slice(listed.key, place + 2, size(listed)), entry.key)"
    )
    has_unique_keys = "size(array_distinct(listed.key)) = size(listed)"
    return bind(
        "listed",
        entries,
        f"if({has_unique_keys}, listed, filter(listed, (entry, place) -> NOT {is_superseded}))",
    )
