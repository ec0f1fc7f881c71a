import random
from collections import Counter

import pytest

from ratelake.llm import hamming_tiles
from ratelake.llm.components import connected_components
from ratelake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from ratelake.workspace import ScratchFolder
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_doc_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def flip_random_bits(rng: random.Random, fingerprint: int, n_bits: int) -> int:
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def signed(fingerprint: int) -> int:
    return (fingerprint + 2**63) % 2**64 - 2**63


def test_groups_match_brute_force_on_edge_cases_and_duplicates(spark):
    rng = random.Random(3)
    original = generate_text(rng, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original.upper(),
        f"{original} and more",
        "a b c d e",
        generate_text(rng, 30_000),
    ]
    fingerprints = list(map(plain.simhash, texts))
    roots = plain.find_connected_components(fingerprints)
    assert roots[:3] == [0, 0, 0] and roots.count(len(EDGE_CASE_TEXTS)) == 3
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_corpus(spark, texts))
    )
    assert collect_sorted_rows(groups_df) == list(
        zip(range(len(texts)), map(signed, fingerprints), roots)
    )


@pytest.mark.parametrize(
    ("tile_size", "sheet_size"),
    [(40, 10_000), (5, 10)],
    ids=["one sheet", "many sheets"],
)
def test_small_tiles_and_buckets_preserve_connected_components(
    spark, tile_size, sheet_size
):
    rng, fingerprints = random.Random(4), [0, 2**64 - 1, 2**63]
    fingerprints += [rng.getrandbits(64) for _ in range(60)]
    while len(fingerprints) < 700:
        fingerprints.append(
            flip_random_bits(rng, rng.choice(fingerprints), rng.choice((1, 4, 4, 5)))
        )
    fingerprints = sorted(set(map(signed, fingerprints)))
    roots = plain.find_connected_components(fingerprints)
    with ScratchFolder(spark) as scratch:
        fingerprints_df = make_df(spark, "fingerprint bigint", zip(fingerprints))
        edges = hamming_tiles.find_hamming_edges(
            fingerprints_df, 4, scratch, tile_size, sheet_size
        )
        actual = collect_sorted_rows(connected_components(edges, scratch))
    assert actual == [
        (fingerprints[index], fingerprints[root])
        for index, root in enumerate(roots)
        if root != index
    ]


def test_prunes_tile_pairs_with_distant_popcounts(spark):
    rng = random.Random(5)
    fingerprints = [
        signed(flip_random_bits(rng, 0, popcount))
        for popcount in (10, 14, 19, 40)
        for _ in range(40)
    ]
    tiles = hamming_tiles._build_tiles(
        make_df(spark, "fingerprint bigint", zip(fingerprints)), [0], 4, 20
    )
    pair_popcounts = (
        hamming_tiles.build_tile_pairs(tiles)
        .dropna()
        .selectExpr("bit_count(members[0])", "bit_count(partners[0])")
    )
    assert Counter(collect_sorted_rows(pair_popcounts)) == {
        (10, 10): 1,
        (10, 14): 4,
        (14, 14): 1,
        (19, 19): 1,
        (40, 40): 1,
    }


@pytest.mark.parametrize("radius", [0, 3, 4, 10])
@pytest.mark.parametrize("sheets", [0, 1, 3, 200, 10**6])
def test_fingerprints_within_radius_share_a_bucket(sheets, radius):
    rng = random.Random(6)
    masks = hamming_tiles.build_bucket_masks(sheets, radius)
    assert all(mask < 2**64 for mask in masks)
    for diff_bits in (flip_random_bits(rng, 0, radius) for _ in range(2000)):
        assert any(diff_bits & mask == 0 for mask in masks)


def test_comparisons_per_fingerprint_stay_bounded_as_corpus_grows():
    for n_buckets in (1, 100, 10**4, 10**6):
        assert (
            sum(
                n_buckets / 2 ** mask.bit_count()
                for mask in hamming_tiles.build_bucket_masks(n_buckets, 4)
            )
            <= 15
        )


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = [
        *((n, n + 1) for n in range(40)),
        *((5000, n) for n in range(100, 1100)),
        (7, 7),
        (-1, -1),
        (1, 0),
    ]
    with ScratchFolder(spark) as scratch:
        actual = collect_sorted_rows(
            connected_components(
                make_df(spark, "node bigint, other bigint", edges), scratch
            )
        )
    assert actual == [
        *((n, 0) for n in range(1, 41)),
        *((n, 100) for n in (*range(101, 1100), 5000)),
    ]


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(random.Random(seed), 50) for seed in range(4))
    rows = [
        (3, a),
        (3, a),
        (5, a),
        (None, a),
        (3, b),
        (None, c),
        (None, c),
        *((n, d) for n in range(100, 400)),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == Counter(
        [(3, a), (3, b), (None, c), (100, d)]
    )


def test_empty_corpus(spark):
    assert collect_doc_ids(drop_near_duplicates(make_corpus(spark, []))) == []
