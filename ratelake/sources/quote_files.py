"""Read delivered CSV quote files and parse them line by line, using each file's own header."""

from pyspark.sql import DataFrame, SparkSession

from ratelake.functions.dates import parse_iso_date
from ratelake.functions.sql import bind
from ratelake.session import ensure_parallelism
from ratelake.sources.tables import read_text_files

HEADER = ("rate_date", "base_currency", "quote_currency", "exchange_rate")

# Column order can vary, so each line is read as four strings, mapped to columns by the header and then cast.
_LINE_SCHEMA = (
    "field_0 string, field_1 string, field_2 string, field_3 string, misshapen string"
)
_CSV_OPTIONS = (
    r"""map('columnNameOfCorruptRecord', 'misshapen', 'escape', '"', 'lineSep', '\n')"""
)
_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def read_quote_files(spark: SparkSession, folder: str, source_id: int) -> DataFrame:
    """Read a source's CSV files from a folder, one row per file. Later files get higher ids."""
    return read_text_files(spark, folder, source_id).toDF(
        "file_id", "source_id", "delivered_at", "csv_text"
    )


def parse_quote_files(files: DataFrame) -> DataFrame:
    """Parse each data line into a row with a `status` and, if it is `ok`, typed values and normalized codes.

    The other statuses are `bad_header`, `bad_shape` and `bad_value`. Empty lines are skipped, and
    empty fields become null.
    """
    column_positions = ", ".join(f"array_position(header, '{name}')" for name in HEADER)
    lines = (
        ensure_parallelism(files)
        .selectExpr(
            "file_id",
            "source_id",
            r"array_remove(split(csv_text, '\r?\n'), '') AS lines",
        )
        .selectExpr("*", f"{_parse_fields_expr('get(lines, 0)')} AS header")
        .selectExpr(
            "file_id", "source_id", f"array({column_positions}) AS places", "lines"
        )
        .selectExpr(
            "file_id",
            "source_id",
            "places",
            "posexplode_outer(lines) AS (line_no, line)",
        )
        .filter("line_no > 0")
        .selectExpr("*", f"{_parse_fields_expr('line')} AS fields")
    )
    records = lines.selectExpr(
        "*",
        *(
            f"get(fields, int(places[{i}]) - 1) AS {name}"
            for i, name in enumerate(HEADER)
        ),
    )
    validated = records.selectExpr(
        "*",
        f"""CASE
            WHEN coalesce(array_min(places), 0) = 0 THEN 'bad_header'
            WHEN fields IS NULL THEN 'bad_shape'
            WHEN rate_date IS NOT NULL AND {parse_iso_date('rate_date')} IS NULL THEN 'bad_value'
            WHEN exchange_rate NOT RLIKE r'{_DECIMAL_PATTERN}' THEN 'bad_value'
            ELSE 'ok'
        END AS status""",
    )
    return validated.selectExpr(
        "file_id",
        "line_no",
        "source_id",
        "status",
        "if(status = 'ok', date(rate_date), NULL) AS rate_date",
        "if(status = 'ok', upper(base_currency), NULL) AS base_currency",
        "if(status = 'ok', upper(quote_currency), NULL) AS quote_currency",
        "if(status = 'ok', double(exchange_rate), NULL) AS exchange_rate",
    )


def _parse_fields_expr(line: str) -> str:
    """Build SQL that splits a line into four trimmed fields; null if the field count differs."""
    # The CSV parser treats a quote character as literal text if a space precedes it.
    unpadded_line = f"""if(contains({line}, ' "'), regexp_replace({line}, '(^|,) +"', '$1"'), {line})"""
    trimmed_fields = ", ".join(
        f"nullif(trim(record.field_{i}), '')" for i in range(len(HEADER))
    )
    record = f"from_csv({unpadded_line}, '{_LINE_SCHEMA}', {_CSV_OPTIONS})"
    return bind(
        "record", record, f"if(record.misshapen IS NULL, array({trimmed_fields}), NULL)"
    )
