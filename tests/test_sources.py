"""Tests for payload, quote file, CSV directory, archive and database sources. All malformed input is synthetic."""

from datetime import date

import pytest

from ratelake.operators.ytd import ytd_metrics
from ratelake.schemas import QUOTES, YTD_RATES
from ratelake.sources.archive import PayloadArchive
from ratelake.sources.payloads import flatten_payloads, parse_payloads
from ratelake.sources.quote_files import parse_quote_files
from tests.support import DAY, column, make_df, make_timestamp, collect_sorted_rows

HEADER = "rate_date,base_currency,quote_currency,exchange_rate"


def parse_bodies(spark, *bodies):
    return parse_payloads(
        make_df(
            spark,
            "feed_payloads",
            [(n, 1, make_timestamp(), 200, body) for n, body in enumerate(bodies)],
        )
    )


def test_payload_status_is_ok_only_for_valid_json_with_numeric_rates(spark):
    status_by_body = {
        ' {"rates": {"2024-01-02": {"NOK": null}}, "x": [1]}\n': "ok",
        '{"rates": {"2024-01-02": {}}}': "empty",
        '{"rates": {}}': "empty",
        '{"rates": {"2024-01-02": null}}': "malformed",
        '{"rates": {"2024-01-02": {"NOK": "11.5"}}}': "malformed",
        '{"rates": {"2024-01-02": {"NOK": "NaN"}}}': "malformed",
        '{"rates": {"2024-01-02": {"NOK": NaN}}}': "malformed",
        '{"rates": {"2023-02-29": {}}}': "malformed",
        '{"rates": {"2024-01-02\\n": {}}}': "malformed",
        '{"rates": {}} {}': "malformed",
        "{'rates': {}}": "malformed",
        '{"Rates": {}}': "malformed",
        None: "malformed",
        '{"rates": {}},"x":1': "malformed",
        '{"rates": {}},"complete":true} junk': "malformed",
        '{"rates": {}}] junk': "malformed",
        '{"rates": 5, "rates": {"2024-01-02": {"NOK": 1}}}': "ok",
        '{"rates": {"2024-01-02": {"NOK": 1}}, "rates": 5}': "malformed",
        '{"rates": 5, "rates": "{}"}': "malformed",
        '{"rates": {"2024-01-02": [], "2024-01-02": {}}}': "empty",
        '{"rates": {"2024-01-02": {"NOK": "x", "NOK": 9.8}}}': "ok",
        '{"rates": {"2024-01-02": {"NOK": 9.8, "NOK": "9.8"}}}': "malformed",
        '{"rates": {"2024-01-02": {"NOK": 9.8, "SEK": true}}}': "malformed",
    }
    assert column(parse_bodies(spark, *status_by_body), "status", "payload_id") == list(
        status_by_body.values()
    )


@pytest.mark.parametrize("loser", ["1", r'"a \" quote"', '{"a": [1]}'])
def test_duplicate_json_keys_keep_last_value_regardless_of_earlier_values(spark, loser):
    body = '{"rates": {"2024-01-02": {"PLN": 4}, "2024-01-02": {"NOK": @, "SEK": 11, " nok": 1.15e1}}}'
    flattened_df = flatten_payloads(parse_bodies(spark, body.replace("@", loser)))
    quotes = collect_sorted_rows(
        flattened_df, "rate_date", "quote_currency", "exchange_rate"
    )
    assert quotes == [(date(2024, 1, 2), "NOK", 11.5), (date(2024, 1, 2), "SEK", 11.0)]


def test_parse_quote_files_assigns_status_to_each_line(spark):
    expected_by_line = {
        ' "2024-03-04" , eur,"N""K",1.5e1': ("ok", DAY, "EUR", 'N"K', 15.0),
        ',"", ,': ("ok", None, None, None, None),
        "2024-03-04,EUR,NOK,11,5": ("bad_shape", None, None, None, None),
        " ": ("bad_shape", None, None, None, None),
        '2024-03-04,EUR,NOK,"11,5"': ("bad_value", None, None, None, None),
        "2024-03-04,EUR,NOK,Infinity": ("bad_value", None, None, None, None),
        "2024-3-4,EUR,NOK,1": ("bad_value", None, None, None, None),
    }
    files_df = make_df(
        spark,
        "quote_files",
        [(1, 1, make_timestamp(), "\r\n\n".join(["", HEADER, *expected_by_line]))],
    )
    actual = collect_sorted_rows(parse_quote_files(files_df))
    assert [row[1] for row in actual] == list(range(1, len(expected_by_line) + 1))
    assert [row[3:] for row in actual] == list(expected_by_line.values())


def test_archive_deduplicates_and_partitions_by_utc_date(spark, tmp_path):
    rows = [
        (1, 1, make_timestamp(-1), 200, "{}"),
        (2, 1, make_timestamp(0), None, None),
        (3, 1, make_timestamp(90), 503, "<html>"),
    ]
    archive = PayloadArchive(spark, str(tmp_path))
    archive.add(make_df(spark, "feed_payloads", rows[:2] * 2))
    archive.add(make_df(spark, "feed_payloads", rows))
    assert collect_sorted_rows(archive.read()) == rows
    assert collect_sorted_rows(archive.read(before=make_timestamp(90))) == rows[:2]
    assert sorted(path.name for path in tmp_path.glob("fetch*")) == [
        "fetch_date=20240303",
        "fetch_date=20240304",
    ]
