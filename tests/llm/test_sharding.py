from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratelake.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows, settings

GROUP_SIZES = {"hot": 1500, "medium": 403, None: 90, "rare": 8, "single": 1}
NUM_SHARDS = 7


@pytest.fixture(scope="module")
def docs(spark):
    """Build a skewed corpus in which half of the "hot" source is duplicates of one row."""
    rows = [
        (min(n, 750), source)
        for source, size in GROUP_SIZES.items()
        for n in range(size)
    ]
    return make_df(spark, "doc_id bigint, source string", rows)


@pytest.fixture(scope="module")
def placed(docs) -> list[tuple]:
    return collect_sorted_rows(
        assign_shards(docs, NUM_SHARDS), "shard", "slot", "source", "doc_id"
    )


def test_assigns_all_rows_to_balanced_shards_with_contiguous_slots(docs, placed):
    assert Counter(row[2:] for row in placed) == Counter(
        collect_sorted_rows(docs, "source", "doc_id")
    )
    sizes = Counter(shard for shard, *_ in placed)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert [row[:2] for row in placed] == [
        (shard, slot) for shard in range(NUM_SHARDS) for slot in range(sizes[shard])
    ]


def test_shards_and_sliding_windows_preserve_source_proportions(placed):
    shards = [[row for row in placed if row[0] == shard] for shard in range(NUM_SHARDS)]
    for rows in (
        *shards,
        *(placed[start : start + 50] for start in range(0, len(placed), 37)),
    ):
        source_counts = Counter(source for _, _, source, _ in rows)
        assert all(
            abs(source_counts[source] - size * len(rows) / len(placed)) < 3
            for source, size in GROUP_SIZES.items()
        )


def test_shuffles_rows_and_distributes_duplicates_across_shards(placed):
    medium_ids = [doc_id for _, _, source, doc_id in placed if source == "medium"]
    assert (
        150
        < sum(prev_id < next_id for prev_id, next_id in zip(medium_ids, medium_ids[1:]))
        < 250
    )
    assert all(
        70 < count < 150
        for count in Counter(row[0] for row in placed if row[3] == 750).values()
    )


def test_assignment_depends_on_seed_but_not_partitioning(spark, docs, placed):
    columns = ("shard", "slot", "source", "doc_id")
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(
                assign_shards(docs.repartition(5), NUM_SHARDS), *columns
            )
            == placed
        )
    assert (
        collect_sorted_rows(assign_shards(docs, NUM_SHARDS, seed=1), *columns) != placed
    )


def test_write_shards_preserves_edge_case_rows_in_slot_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000]
    docs = with_conflicting_columns(make_corpus(spark, texts, [None] * len(texts)))
    write_shards(
        docs.withColumns({"slot": F.lit("old"), "tags": F.expr("map('a', 1)")}),
        f"{tmp_path}/out",
        3,
    )
    shard_tables = [
        pq.read_table(path) for path in sorted(tmp_path.glob("out/shard=*/*.parquet"))
    ]
    assert [slot for table in shard_tables for slot in table["slot"].to_pylist()] == [
        0,
        1,
        2,
        3,
    ] * 3
    assert Counter(
        text for table in shard_tables for text in table["text"].to_pylist()
    ) == Counter(texts)
    assert {value for table in shard_tables for value in table["rank"].to_pylist()} == {
        "mine"
    }


@pytest.mark.parametrize("n_rows", [0, 2])
def test_fewer_rows_than_shards(spark, n_rows):
    actual = collect_sorted_rows(
        assign_shards(make_corpus(spark, ["a"] * n_rows), 40), "shard", "slot"
    )
    assert actual == [(0, 0), (20, 0)][:n_rows]
