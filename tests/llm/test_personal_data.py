"""All addresses, numbers and credentials in these tests are synthetic."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratelake.llm import spans
from ratelake.llm.bootstrapping import BootstrapConfig
from ratelake.llm.personal_data import (
    extract_credential_seeds,
    find_personal_data,
    redact,
)
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_corpus,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows

NO_LEARNING = BootstrapConfig(rounds=0)
CALLS = [f"Please call us on +44 20 7946 01{n:02}." for n in range(12)]
LOCAL_NUMBERS = [f"555-01{n:02}" for n in range(8)]


def spans_to_tuples(spans_by_doc: list[list[dict]]) -> list[list[tuple]]:
    return [[tuple(span.values()) for span in doc_spans] for doc_spans in spans_by_doc]


def learned_values(spark, texts: list[str], **options) -> set[tuple[str, str]]:
    spans_by_doc = spans_to_tuples(
        collect_column_by_id(
            find_personal_data(make_corpus(spark, texts), **options), "learned_spans"
        )
    )
    return {
        (kind, text[start:end])
        for text, doc_spans in zip(texts, spans_by_doc)
        for kind, start, end in doc_spans
    }


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(12)
    fragments = [
        *"..@@+-_ ()é😀\n",
        "a",
        "b.c",
        "1",
        "0255",
        "256",
        "1.2.3",
        "4111 1111 1111 1111",
        "+1 555 010 99",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f a@b@c.d",
        "1.2.3.4.5.6.7.8",
        "99999999999.1.1.1",
        "4111111111111112",
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    result_df = find_personal_data(make_corpus(spark, texts), bootstrap=NO_LEARNING)
    expected = list(map(plain.personal_spans, texts))
    assert {
        kind for doc_spans in expected for kind, _, _ in doc_spans
    } == plain.PATTERNS.keys()
    assert spans_to_tuples(collect_column_by_id(result_df, "base_spans")) == expected
    assert "Python" not in get_physical_plan(result_df)


def test_long_runs_and_many_spans_do_not_overflow_or_hang(spark):
    runs = ["a" * 200_000 + " @", "1" * 200_000 + ".1", "1 " * 100_000 + "1x"]
    texts = [*runs, "x@y" + ".z" * 100_000, "é a@b.test" * 5000]
    redacted = collect_column_by_id(
        redact(make_corpus(spark, texts), bootstrap=NO_LEARNING), "text"
    )
    assert redacted == [*runs, "[EMAIL]", "é [EMAIL]" * 5000]


@pytest.mark.parametrize(("rounds", "beyond"), [(1, []), (3, ["(020) 555 0199"])])
def test_additional_bootstrap_rounds_learn_more_values(spark, rounds, beyond):
    texts = [
        *CALLS,
        *(f"Or call us on {number}!" for number in LOCAL_NUMBERS),
        *(f"Hotline: {number}" for number in (*LOCAL_NUMBERS, "(020) 555 0199")),
        "Order 20240304 has shipped.",
    ]
    actual = learned_values(spark, texts, bootstrap=BootstrapConfig(rounds))
    assert actual == {("phone", number) for number in (*LOCAL_NUMBERS, *beyond)}


def test_learns_no_pattern_from_duplicate_ambiguous_or_low_precision_contexts(spark):
    texts = [
        *["ring +44 20 7946 0100"] * 50,
        "ring 1234567",
        *(f"the user{n}@mail.test, the 10.0.0.{n}, the 2024{n:04}" for n in range(10)),
        *(f"number +44 20 7946 02{n:02}" for n in range(6)),
        *(f"number {n:07}" for n in range(100)),
    ]
    assert learned_values(spark, texts) == set()


def test_custom_seeds_bootstrap_new_entity_kind(spark):
    texts = [f"Staff badge QX{n:05} was seen." for n in range(10)]
    seeds = make_df(
        spark,
        "kind string, value string",
        [*(("badge", f"qx{n:05}") for n in range(7)), (None, None)],
    )
    assert learned_values(spark, texts, seeds=seeds) == {
        ("badge", f"QX{n:05}") for n in range(10)
    }


def test_credential_seeds_require_long_assigned_values_with_letters_and_digits(spark):
    api_key = "madeup0000000001"
    password = "MADE-UP_000000002"
    texts = [
        *EDGE_CASE_TEXTS,
        *[f'api_key = "{api_key}"'] * 2,
        f"{{'Password': '{password}'}}",
        f'token = "{api_key[:-1]}" token = "YOUR_TOKEN_GOES_HERE" token = "{"1" * 20}" commit = "{api_key}"',
        'token = "' + "a" * 200_000,
    ]
    seeds = extract_credential_seeds(
        with_conflicting_columns(make_corpus(spark, texts))
    )
    assert collect_sorted_rows(seeds) == [
        ("secret", password),
        ("secret", api_key),
        ("secret", api_key),
    ]
    assert extract_credential_seeds(make_corpus(spark, [])).collect() == []


def test_credential_seeds_detect_repeated_and_unquoted_secrets(spark):
    credentials = [f"madeup{n:010}" for n in range(6)]
    texts = [
        *(f'token = "{value}"' for value in credentials),
        f"Try {credentials[0]}.",
        "My token: xy12345",
        "Gate xy54321",
    ]
    actual = learned_values(
        spark, texts, seeds=extract_credential_seeds(make_corpus(spark, texts))
    )
    assert actual == {("secret", value) for value in (*credentials, "xy12345")}


def test_redaction_preserves_rows_and_columns_with_null_or_duplicate_ids(spark):
    texts = [*CALLS, *["😀 call us on 555-0100, or a@b.test"] * 2, "nothing here", None]
    docs = with_conflicting_columns(
        make_corpus(spark, texts, [*range(len(CALLS)), None, None, None, 0])
    )
    redacted_df = redact(docs)
    assert redacted_df.columns == docs.columns
    expected = [
        *["Please call us on [PHONE]."] * 12,
        "nothing here",
        *["😀 call us on [PHONE], or [EMAIL]"] * 2,
        None,
    ]
    assert collect_sorted_rows(redacted_df, "text", "key") == [
        (text, "mine") for text in expected
    ]


def test_merges_overlapping_but_not_adjacent_spans(spark):
    input_spans = [
        ("b", 3, 5),
        ("a", 1, 8),
        ("c", 6, 9),
        ("d", 9, 10),
        ("e", 1020, 1030),
        ("f", 3000, 3001),
    ]
    schema = "text string, marked array<struct<kind: string, start: int, end: int>>"
    df = make_df(spark, schema, [("é" * 3001, input_spans)])
    replaced = df.select(F.expr(spans.replace_spans("text", "marked"))).first()[0]
    assert replaced == f"é[A][D]{'é' * 1010}[E]{'é' * 1970}[F]"


def test_empty_corpus(spark):
    assert find_personal_data(make_corpus(spark, [])).collect() == []


def test_seeding_half_the_access_tokens_finds_all_without_false_positives(
    spark, medium_data
):
    texts = pq.read_table(f"{medium_data}/documents.parquet")["text"].to_pylist()
    tokens = sorted(
        {token for text in texts for token in re.findall("[0-9a-fA-F]{40}", text)}
    )
    seeds = make_df(
        spark, "kind string, value string", [("secret", token) for token in tokens[::2]]
    )
    assert len(tokens) >= 10 and learned_values(spark, texts, seeds=seeds) == {
        ("secret", token) for token in tokens
    }
