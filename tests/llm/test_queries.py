"""Check reports on the supplied tables against pure Python references, the tokenizers library or SQL."""

import re
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ratelake.llm import queries, sql
from tests.llm import plain
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def documents(small_data) -> list[tuple[int, str]]:
    return collect_sorted_rows(
        pq.read_table(f"{small_data}/documents.parquet"), "doc_id", "text"
    )


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.url_verdicts, sql.URL_VERDICTS),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
    ],
    ids=["url_verdicts", "benchmark_overlap"],
)
def test_report_matches_reference_sql(spark, medium_data, report, statement):
    with duckdb.connect() as conn:
        for table in queries.TABLES:
            conn.read_parquet(f"{medium_data}/{table}.parquet").create_view(table)
        assert_same_rows(
            report(spark, medium_data), conn.sql(statement).to_arrow_table()
        )


def test_personal_data_spans(spark, small_data, documents):
    for row, (doc_id, text) in zip(
        collect_sorted_rows(queries.personal_data_spans(spark, small_data)),
        documents,
        strict=True,
    ):
        base_spans = plain.personal_spans(text)
        labels, kind_counts = [
            f"{kind}:{start}:{end}" for kind, start, end in base_spans
        ], Counter(kind for kind, _, _ in base_spans)
        assert row[:6] == (
            doc_id,
            *(kind_counts[kind] for kind in plain.PATTERNS),
            plain.digest(labels, ","),
        )
        secrets = [
            f"secret:{token.start()}:{token.end()}"
            for token in re.finditer("[0-9a-fA-F]{40}", text)
        ]
        assert row[6] == ",".join(labels + secrets)


def test_mixture_shards(spark, small_data, documents):
    actual = collect_sorted_rows(queries.mixture_shards(spark, small_data))
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in documents
    ]
    assert [row[:4] for row in actual] == expected
    assert sorted(row[4:6] for row in actual) == [
        divmod(index, len(actual) // 40) for index in range(len(actual))
    ]


def test_token_file_index(spark, small_data, documents, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokens = [
        np.array([*tokenizer.encode(text).ids, 0], "<u4") for _, text in documents
    ]
    offsets = accumulate(map(len, tokens), initial=0)
    expected = [
        (row[0], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(documents, offsets, tokens)
    ]
    assert collect_sorted_rows(queries.token_file_index(spark, small_data)) == expected


def test_quality_counts(spark, small_data, documents):
    actual = collect_sorted_rows(queries.quality_verdicts(spark, small_data))
    assert [row[:6] for row in actual] == [
        (doc_id, *plain.quality_counts(text)) for doc_id, text in documents
    ]


def test_quality_verdicts_agree_with_held_out_labels(spark, medium_data):
    verdicts_df = queries.quality_verdicts(spark, medium_data).filter("NOT base_failed")
    labelled_df = verdicts_df.join(
        queries.read_corpus_table(spark, medium_data, "labels"), "doc_id"
    )
    retention_df = (
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    (_, low_quality_retention), (_, high_quality_retention) = collect_sorted_rows(
        retention_df
    )
    assert low_quality_retention <= 0.1 and high_quality_retention >= 0.98


def test_bpe_round_trip(spark, small_data, documents, word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    encoded = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in documents
    ]
    expected = [
        (
            n,
            len(ids),
            plain.digest(ids, " "),
            plain.digest(tokenizer.decode(ids, False)),
        )
        for n, ids in encoded
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, small_data)) == expected


def test_token_budgets(spark, small_data, documents, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    for row, (doc_id, text) in zip(
        collect_sorted_rows(queries.token_budgets(spark, small_data)),
        documents,
        strict=True,
    ):
        n_tokens = len(tokenizer.encode(text))
        assert row[:4] == (doc_id, len(text.encode()), n_tokens, n_tokens > 1024)
        assert min(n_tokens, 1023) <= len(tokenizer.encode(text[: row[4]])) <= 1024


def test_simhash_groups(spark, small_data, documents):
    fingerprints = [plain.simhash(text) for _, text in documents]
    groups = zip(documents, fingerprints, plain.find_connected_components(fingerprints))
    expected = [
        (doc_id, f"{fingerprint:016x}", documents[root][0])
        for (doc_id, _), fingerprint, root in groups
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, small_data)) == expected
