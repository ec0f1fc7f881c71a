"""Key columns and explicit schemas. The library never infers a schema from data."""

PAIR_KEY = ("base_currency", "quote_currency")
SERIES_KEY = ("source_id", *PAIR_KEY)
SOURCE_DAY_KEY = ("source_id", "rate_date")
RATE_KEY = (*SOURCE_DAY_KEY, *PAIR_KEY)
DAILY_COLUMNS = ("id", *RATE_KEY, "exchange_rate", "created_at", "updated_at")
PAYLOAD_COLUMNS = ("payload_id", "source_id", "fetched_at")

YTD_TYPES = {
    "ytd_avg_rate": "decimal(18,8)",
    "ytd_min_rate": "decimal(18,8)",
    "ytd_max_rate": "decimal(18,8)",
    "ytd_first_rate": "decimal(18,8)",
    "ytd_last_rate": "decimal(18,8)",
    "ytd_days_count": "int",
    "ytd_variance": "decimal(18,8)",
    "ytd_std_dev": "decimal(18,8)",
    "ytd_change_pct": "decimal(10,4)",
}
YTD_COLUMNS = tuple(YTD_TYPES)

KEY_FIELDS = (
    "source_id bigint, rate_date date, base_currency string, quote_currency string"
)
YTD_FIELDS = ", ".join(f"{name} {data_type}" for name, data_type in YTD_TYPES.items())
PAYLOAD_FIELDS = "payload_id bigint, source_id bigint, fetched_at timestamp"
AUDIT_FIELDS = "created_at timestamp, updated_at timestamp"

QUOTES = f"{KEY_FIELDS}, exchange_rate double"
PAIR_RATES = f"{KEY_FIELDS}, exchange_rate decimal(18,8)"
YTD_RATES = f"{KEY_FIELDS}, {YTD_FIELDS}"

INPUT_SCHEMAS = {
    "feed_payloads": f"{PAYLOAD_FIELDS}, http_status int, body string",
    "quote_files": "file_id bigint, source_id bigint, delivered_at timestamp, csv_text string",
    "raw_quotes": f"quote_id bigint, {QUOTES}, received_at timestamp",
    "quote_reviews": "quote_id bigint, is_erroneous boolean",
    "staged_rates": f"line_id bigint, batch_id bigint, {QUOTES}",
    "daily_rates": f"id bigint, {PAIR_RATES}, {AUDIT_FIELDS}",
    "rate_ticks": (
        "tick_id bigint, source_id bigint, quoted_at timestamp, base_currency string, quote_currency string, "
        "exchange_rate double, received_at timestamp"
    ),
    "local_sales": (
        "sale_id bigint, source_id bigint, sale_date date, sold_at timestamp, product_id bigint, "
        "amount_local_currency decimal(18,2), local_currency string"
    ),
    # `run_id` distinguishes runs that are processed together. It is null for logs without that column.
    "run_log": (
        "id bigint, source_id bigint, execution_date timestamp, etl_step string, status string, "
        "rows_processed bigint, error_message string, start_time timestamp, end_time timestamp, "
        "duration_seconds int, run_id bigint"
    ),
    "dim_currencies": f"currency_code string, currency_name string, is_active boolean, {AUDIT_FIELDS}",
    "market_holidays": "holiday_date date, holiday_name string",
}
