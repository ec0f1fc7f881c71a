import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models
from tokenizers.pre_tokenizers import ByteLevel

from ratelake.llm import bpe
from ratelake.llm.merges import MergeTable
from ratelake.llm.pieces import PieceCache, split_into_pieces, read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_corpus,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan

FRAGMENTS = st.sampled_from(
    [*" \n\u00a0\u2009'sé\u0301.;?", "  ", "ll", "the", "<|endoftext|>"]
)


@pytest.fixture(scope="module", params=["byte_tokenizer", "word_tokenizer"])
def pair(request) -> tuple[bpe.Codec, Tokenizer]:
    path = request.getfixturevalue(request.param)
    return bpe.Codec(read_tokenizer(path)), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=6), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encode_and_decode_match_reference_tokenizer(pair, texts):
    codec, reference = pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == expected
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_decode_matches_reference_for_partial_characters_and_unknown_ids(pair):
    codec, reference = pair
    id_lists = [
        random.Random(seed).choices([*range(90, 400), 49407, 50256, 70000], k=8)
        for seed in range(300)
    ]
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [
        reference.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


@pytest.mark.parametrize("seed", range(20))
def test_merge_table_matches_reference_for_random_merges_over_two_letters(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 15:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    vocab = {
        token: token_id
        for token_id, token in enumerate([*ByteLevel.alphabet(), *tokens[2:]])
    }
    merge_table = MergeTable({"type": "BPE", "vocab": vocab, "merges": merges})
    reference = models.BPE(vocab, merges)
    for word in ("".join(rng.choices("aab", k=rng.randint(1, 25))) for _ in range(200)):
        assert merge_table.encode(word) == [
            token.id for token in reference.tokenize(word)
        ]


def test_cache_eviction_does_not_change_results():
    cache_misses = []

    def compute_lengths(pieces):
        cache_misses.extend(pieces)
        return pa.array([[len(piece)] for piece in pieces], pa.list_(pa.int32()))

    cache = PieceCache(compute_lengths, capacity=200)
    for n in range(1, 40):
        assert cache(pa.array([f"often {'x' * n}", ""])).to_pylist() == [[5, n + 1], []]
    cache(pa.array(["often x"]))
    assert (cache_misses.count("often"), cache_misses.count(" x")) == (1, 2)


def test_splits_words_from_trailing_punctuation():
    pieces, offsets = split_into_pieces(pa.array(["so, so. so?! 3.5 a.b", ".", ""]))
    assert pieces.to_pylist() == [
        b"so",
        b",",
        b" so",
        b".",
        b" so",
        b"?!",
        b" 3.5",
        b" a",
        b".b",
        b".",
    ]
    assert offsets.tolist() == [0, 9, 10, 10]


def test_rejects_added_token_spanning_multiple_pieces(byte_tokenizer, tmp_path):
    spec = json.loads(read_tokenizer(byte_tokenizer))
    spec["added_tokens"][0]["content"] = "<role:user>"
    (tmp_path / "roles.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="added token"):
        read_tokenizer(f"{tmp_path}/roles.json")


def test_rejects_tokenizer_with_add_prefix_space(byte_tokenizer, tmp_path):
    spec = json.loads(read_tokenizer(byte_tokenizer))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="white space"):
        read_tokenizer(f"{tmp_path}/prefixed.json")


def test_round_trip_handles_edge_cases_duplicates_and_conflicting_columns(
    spark, word_tokenizer
):
    reference = Tokenizer.from_file(word_tokenizer)
    texts = [*EDGE_CASE_TEXTS, "word", "ab" * 50_000, "a few words. " * 20_000]
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    docs_df = with_conflicting_columns(make_corpus(spark, texts))
    result_df = bpe.round_trip(docs_df.union(docs_df), word_tokenizer)
    table = result_df.toArrow().sort_by("doc_id")
    assert table["ids"].to_pylist() == [ids for ids in expected for _ in range(2)]
    assert table["decoded"].to_pylist()[::2] == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]
    assert set(table["fields"].to_pylist()) == {"mine"}
    assert "Exchange" not in get_physical_plan(result_df)


def test_byte_level_ids_decode_to_original_text(spark, byte_tokenizer):
    encoded_df = bpe.encode(
        make_corpus(spark, EDGE_CASE_TEXTS).coalesce(1), byte_tokenizer
    ).select("doc_id", "ids")
    invalid_df = make_df(
        spark, "doc_id bigint, ids array<int>", [(100, None), (101, [None, -1, 64])]
    )
    decoded = collect_column_by_id(
        bpe.decode(encoded_df.union(invalid_df).coalesce(1), byte_tokenizer), "decoded"
    )
    assert decoded == [*(text or "" for text in EDGE_CASE_TEXTS), "", "a"]


def test_round_trip_handles_empty_corpus(spark, word_tokenizer):
    assert bpe.round_trip(make_corpus(spark, []), word_tokenizer).collect() == []
