import random

import numpy as np
import pytest

from ratelake.llm.decontamination import (
    BYTES_PER_PASS,
    drop_contaminated,
    find_contamination,
)
from ratelake.llm.wu_manber import WuManber
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_corpus,
    collect_doc_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan

ITEM_SCHEMA = "item_id bigint, text string"
PASSAGE = " ".join(f"w{n}" for n in range(13))


@pytest.mark.parametrize("length", [1, 2, 3, 5, 13])
def test_wu_manber_matches_brute_force_search(length):
    rng = np.random.default_rng(length)
    source = rng.integers(0, 2, 200, np.int32)
    text = rng.integers(0, 2, 5000, np.int32)
    matcher = WuManber(source, np.arange(len(source) - length + 1), length)
    pattern_ids = {
        tuple(source[pos : pos + length]): pattern_id
        for pos, pattern_id in enumerate(matcher.pattern_of_start)
    }
    windows = (tuple(text[pos : pos + length]) for pos in range(len(text)))
    expected = [
        (pos, pattern_ids[window])
        for pos, window in enumerate(windows)
        if window in pattern_ids
    ]
    assert sorted(zip(*matcher.search(text))) == expected != []


def test_wu_manber_skips_most_positions_in_unrelated_text(monkeypatch):
    matcher = WuManber(np.arange(500), np.arange(488), 13)
    text = np.arange(1000, 101_000)
    probe_counts = []
    original_hashes = matcher._hashes
    monkeypatch.setattr(
        matcher,
        "_hashes",
        lambda symbols, ends: probe_counts.append(len(ends))
        or original_hashes(symbols, ends),
    )
    assert len(matcher.search(text)[0]) == 0 and sum(probe_counts) < len(text) / 8


@pytest.mark.parametrize(
    "pass_bytes", [BYTES_PER_PASS, 700], ids=["one pass", "several passes"]
)
def test_contamination_matches_reference_on_edge_cases(spark, pass_bytes):
    rng = random.Random(2)
    items = [(n, generate_text(rng, 25)) for n in range(8, 16)]
    items += [
        (1, "Café, E\u0301!"),
        (2, "WORD"),
        (3, None),
        (4, "?!"),
        (None, "it's"),
        (100, items[0][1]),
        items[1],
    ]
    words = items[2][1].split()
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 40)} {items[0][1].upper()}; {items[1][1]}",
        "-".join(words[3:16]),
        # A match window must not cross a document boundary.
        " ".join(words[:12]),
        " ".join(words[12:24]),
        f"{generate_text(rng, 100_000)} {items[3][1]}",
        "word " * 5000,
    ]
    result_df = find_contamination(
        make_corpus(spark, texts),
        make_df(spark, ITEM_SCHEMA, items),
        pass_bytes=pass_bytes,
    )
    assert result_df.orderBy("doc_id").select(
        "n_words", "hit_words", "item_ids"
    ).collect() == plain.find_overlaps(texts, items)


def test_five_percent_threshold_is_inclusive_and_clean_rows_are_unchanged(spark):
    texts = [
        f"{PASSAGE} {'x ' * 247}",
        f"{PASSAGE} {'x ' * 248}",
        None,
        "clean",
        "clean",
        PASSAGE,
    ]
    docs = with_conflicting_columns(make_corpus(spark, texts, [1, 2, None, 4, 4, 4]))
    benchmark = make_df(spark, ITEM_SCHEMA, [(1, PASSAGE)])
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and collect_doc_ids(clean_df) == [
        2,
        4,
        4,
        None,
    ]
    assert collect_doc_ids(
        find_contamination(docs, benchmark).filter("contaminated")
    ) == [1, 4]
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_corpus(spark, []), make_df(spark, ITEM_SCHEMA, [(1, PASSAGE)])
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_corpus(spark, [PASSAGE, ""]), make_df(spark, ITEM_SCHEMA, [])
    )
    assert collect_column_by_id(result_df, "contaminated") == [False, False]
