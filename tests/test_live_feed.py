"""Tests for the live feed client. Feeds and responses are mocked, so no test opens a network connection."""

import io
import urllib.error
import urllib.request

import pytest

from ratelake.sources.live_feed import (
    FeedClient,
    backfill,
    http_get,
    build_slice_requests,
)
from ratelake.sources.payloads import flatten_payloads, parse_payloads
from tests.support import day, make_df, collect_sorted_rows


def make_requests(spark, *source_ids):
    feeds_df = make_df(
        spark,
        "source_id bigint, feed_url string",
        [(n, f"https://{n}.invalid/v1") for n in source_ids],
    )
    return build_slice_requests(
        feeds_df, day(0), day(24), slice_days=10, currencies=["eur", "nok", "SEK"]
    )


def test_slices_cover_date_range_without_overlap(spark):
    assert collect_sorted_rows(make_requests(spark, 1), "url") == [
        ("https://1.invalid/v1/2024-03-04..2024-03-13?symbols=NOK,SEK",),
        ("https://1.invalid/v1/2024-03-14..2024-03-23?symbols=NOK,SEK",),
        ("https://1.invalid/v1/2024-03-24..2024-03-28?symbols=NOK,SEK",),
    ]


@pytest.mark.parametrize(
    ("statuses", "delays"),
    [
        ([200], []),
        ([404], []),
        ([None, 429, 200], [5, 10]),
        ([503, 503, None], [5, 10]),
    ],
)
def test_retries_only_transient_errors_with_backoff(monkeypatch, statuses, delays):
    status_iter, sleep_calls = iter(statuses), []
    monkeypatch.setattr("time.sleep", sleep_calls.append)

    def transport(request, timeout):
        assert timeout == 30
        if status := next(status_iter):
            return status, "body"
        raise TimeoutError

    response = FeedClient(transport).ask({})
    assert (response["http_status"], response["attempts"], sleep_calls) == (
        statuses[-1],
        len(statuses),
        delays,
    )


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_not_found(url, timeout):
        raise urllib.error.HTTPError(
            url, 404, "Not Found", {}, io.BytesIO(b"no such range")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_not_found)
    assert http_get({"url": "https://feed.invalid"}, 30) == (404, "no such range")


def test_backfill_rerun_fetches_only_failed_slices(spark, tmp_path):
    def make_client(broken_source):
        def transport(request, timeout):
            if request["source_id"] == broken_source:
                raise ConnectionResetError
            return 200, f'{{"rates": {{"{request["slice_start"]}": {{"NOK": 11}}}}}}'

        return FeedClient(transport, first_delay_seconds=0)

    backfill(make_requests(spark, 1, 2), str(tmp_path), make_client(broken_source=2))
    payloads_df = backfill(
        make_requests(spark, 1, 2), str(tmp_path), make_client(broken_source=1)
    )
    assert collect_sorted_rows(
        payloads_df.groupBy("source_id", "http_status", "attempts").count()
    ) == [
        (1, 200, 1, 3),
        (2, 200, 1, 3),
        (2, None, 3, 3),
    ]
    assert payloads_df.select("payload_id").distinct().count() == 9
    assert flatten_payloads(parse_payloads(payloads_df)).count() == 6


def test_backfill_refetches_truncated_but_not_empty_payloads(spark, tmp_path):
    def make_client(body):
        return FeedClient(lambda request, timeout: (200, body))

    for body in ('{"rates": {"2024-03-04": {"NO', '{"rates": {}}', "never asked for"):
        payloads_df = backfill(
            make_requests(spark, 1), str(tmp_path), make_client(body)
        )
    assert collect_sorted_rows(
        parse_payloads(payloads_df).groupBy("status").count()
    ) == [("empty", 3), ("malformed", 3)]
