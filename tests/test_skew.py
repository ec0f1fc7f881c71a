"""Check that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratelake.operators.medians import MedianPreprocessor
from ratelake.operators.skew import SkewAwareWindow, skew_join
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_df,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(scope="module")
def events(spark):
    """Generate events skewed to one key and time, with ids spanning the bigint range and one key mostly null-valued."""
    rng = random.Random(4)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(10**6), 3000)]
    keys = rng.choices(["hot", "sparse", "rare", None], [80, 15, 1, 4], k=len(ids))
    times = [rng.choice((5, 5, 5, rng.randrange(99))) for _ in ids]
    values = [
        n if rng.random() < (0.01 if key == "sparse" else 0.7) else None
        for key, n in zip(keys, ids)
    ]
    rows = zip(keys, times, ids, values)
    return make_df(spark, "key string, time bigint, id bigint, value bigint", rows)


@pytest.mark.parametrize("descending", [False, True])
def test_skew_aware_window_matches_standard_window(events, descending):
    skew_window = SkewAwareWindow(events, ["key"], ["time", "id"], descending)
    standard_window = Window.partitionBy("key").orderBy(
        *map(F.desc if descending else F.asc, ("time", "id"))
    )
    previous = F.last("value", ignorenulls=True).over(
        standard_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        skew_window.with_previous(events, "value", "found"),
        events.withColumn("found", previous),
    )
    expected_df = events.withColumn(
        "found", F.row_number().over(standard_window).cast("bigint")
    )
    assert_same_rows(skew_window.with_row_number(events, "found"), expected_df)


def test_skew_aware_window_distributes_hot_key_across_partitions(spark, events):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = SkewAwareWindow(events, ["key"], ["time", "id"]).with_previous(
            events, "value", "found"
        )
        partition_sizes_df = result_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.count("found")
        )
        assert (
            max(collect_sorted_rows(partition_sizes_df, "rows"))[0]
            < events.count() * 0.4
        )


@pytest.mark.parametrize(("tasks", "is_cut"), [(4096, False), (25_000, True)])
def test_skew_aware_window_splits_rare_key_exceeding_partition_size(
    spark, monkeypatch, tasks, is_cut
):
    monkeypatch.setattr("ratelake.operators.skew.shuffle_partitions", lambda _: tasks)
    df = spark.range(200_000, numPartitions=4).selectExpr(
        "id", "if(id % 10000 = 0, -1, id) AS key"
    )
    numbered_df = SkewAwareWindow(df, ["key"], ["id"]).with_row_number(
        df.filter("key = -1"), "place"
    )
    assert ("_block" in get_final_plan(numbered_df)) == is_cut
    assert sorted(collect_sorted_rows(numbered_df, "id", "place")) == [
        (10_000 * n, n + 1) for n in range(20)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join_with_nulls_and_mixed_key_types(spark, how):
    df = make_df(spark, "key bigint, id int", [(1, 1), (1, 2), (None, 3), (2**40, 4)])
    lookup_df = make_df(spark, "key int, name string", [(1, "one"), (None, "none")])
    assert_same_rows(
        skew_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_skew_join_allows_aqe_to_split_skewed_partition(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, id, 0) AS key"
    )
    lookup_df = df.groupBy("key").agg(F.min("id").alias("first_id"))
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_threshold_conf):
        assert "skew=true" in get_final_plan(
            skew_join(df, lookup_df, ["key"]).groupBy("key").sum("id", "first_id")
        )


@pytest.mark.parametrize("accuracy", [1, 20, 10_000])
def test_banded_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(5)
    groups = {
        size: [rng.lognormvariate(0, 2) for _ in range(size)]
        for size in (*range(1, 60), 4000, 4001)
    }
    groups[0] = [float(rng.randrange(3)) for _ in range(500)]
    df = make_df(
        spark,
        "g int, x double",
        ((g, x) for g, values in groups.items() for x in values),
    ).repartition(7)
    banded = defaultdict(list)
    for g, value in collect_sorted_rows(
        MedianPreprocessor(df, ["g"], max_values=0, accuracy=accuracy).band(df, "x"),
        "g",
        "banded",
    ):
        banded[g].append(value)
    assert {g: statistics.median(x) for g, x in banded.items()} == {
        g: statistics.median(x) for g, x in groups.items()
    }
    assert len(set(banded[4000])) <= 4000 * 8 / accuracy + 2
