import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratelake.llm.pieces import read_tokenizer
from ratelake.llm.token_counts import (
    PrefixTokenCounter,
    count_tokens,
    prefix_counts,
    truncate,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_corpus,
    with_conflicting_columns,
)

FRAGMENTS = st.sampled_from(
    [*" \n\u00a0's.,!é7", "\n\n", "ll", "re", "thing", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def library(byte_tokenizer) -> Tokenizer:
    return Tokenizer.from_file(byte_tokenizer)


@pytest.fixture(scope="module")
def counter(byte_tokenizer) -> PrefixTokenCounter:
    return PrefixTokenCounter(read_tokenizer(byte_tokenizer))


def count_prefix_tokens_by_reencoding(
    tokenizer: Tokenizer, text: str | None
) -> list[int]:
    return [
        len(tokenizer.encode((text or "")[:end], add_special_tokens=False))
        for end in range(len(text or "") + 1)
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(FRAGMENTS | st.text(max_size=3), max_size=12).map("".join))
def test_prefix_counts_match_reencoding_each_prefix(counter, library, text):
    counts, _ = counter.table(pa.array([text]))
    assert counts.tolist() == count_prefix_tokens_by_reencoding(library, text)


def test_prefix_counts_on_edge_cases(spark, byte_tokenizer, library):
    actual = collect_column_by_id(
        prefix_counts(make_corpus(spark, EDGE_CASE_TEXTS), byte_tokenizer),
        "prefix_tokens",
    )
    assert actual == [
        count_prefix_tokens_by_reencoding(library, text) for text in EDGE_CASE_TEXTS
    ]


def test_truncate_keeps_longest_prefix_within_budget_with_non_monotonic_counts(
    spark, byte_tokenizer, library
):
    texts = [*EDGE_CASE_TEXTS, "the international community"]
    counts_by_doc = [count_prefix_tokens_by_reencoding(library, text) for text in texts]
    max_lengths = [
        max(end for end, count in enumerate(counts) if count <= 2)
        for counts in counts_by_doc
    ]
    truncated = collect_column_by_id(
        truncate(make_corpus(spark, texts), byte_tokenizer, 2), "text"
    )
    assert truncated == [text and text[:end] for text, end in zip(texts, max_lengths)]
    assert (
        truncated[-1] == "the international"
        and max(counts_by_doc[-1][: max_lengths[-1]]) > 2
    )


def test_count_tokens_handles_long_texts_duplicates_and_conflicting_columns(
    spark, byte_tokenizer, library
):
    texts = [None, "same", "same", "xy" * 50_000, "many short words " * 20_000]
    docs = with_conflicting_columns(make_corpus(spark, texts, [0, 1, 1, 2, 3]))
    table = count_tokens(docs, byte_tokenizer, [0, 10**9]).toArrow().sort_by("doc_id")
    assert table["n_tokens"].to_pylist() == [
        len(library.encode(text or "")) for text in texts
    ]
    assert table["fitting_chars"].to_pylist() == [
        [0, len(text or "")] for text in texts
    ]


def test_empty_corpus_and_invalid_arguments(spark, byte_tokenizer, word_tokenizer):
    docs = make_corpus(spark, [])
    assert count_tokens(docs, byte_tokenizer).collect() == []
    with pytest.raises(ValueError, match="negative"):
        truncate(docs, byte_tokenizer, -1)
    with pytest.raises(ValueError, match="unchanged"):
        count_tokens(docs, word_tokenizer)
