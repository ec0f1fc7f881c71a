import random

import numpy as np
import pytest

from ratelake.llm import quantile_sketch
from ratelake.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    with_quality_metrics,
)
from ratelake.llm.queries import TABLES
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_corpus,
    collect_doc_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_reference_on_edge_cases_and_long_texts(spark):
    rng = random.Random(8)
    # The long text has enough word n-grams to cause 32-bit hash collisions.
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c x a b c",
        "x\n\nx\n \n \nx \ny\ny",
        "#a* $%& |<>",
        generate_text(rng, 300_000),
    ]
    metrics_df = with_quality_metrics(
        with_conflicting_columns(make_corpus(spark, texts))
    )
    assert collect_sorted_rows(metrics_df.select("doc_id", *COUNT_COLUMNS)) == [
        (n, *plain.quality_counts(t)) for n, t in enumerate(texts)
    ]
    assert "Python" not in get_physical_plan(
        metrics_df
    ) and "Exchange" not in get_physical_plan(metrics_df)


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = np.concatenate(
        [np.zeros(300), np.random.default_rng(9).lognormal(0, 4, 2000)]
    )
    df = make_df(
        spark,
        "part int, value double",
        [*((n % 7, float(value)) for n, value in enumerate(values)), (0,)],
    )
    merged_df = quantile_sketch.merge_sketches(
        quantile_sketch.build_sketches(df, ["part"], "value"), []
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        quantile_sketch.build_sketches(df, [], "value")
    )

    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    count, *estimates = quantile_sketch.estimate_quantiles(
        merged_df, [], quantiles
    ).first()
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert count == len(values) and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_outlier_thresholds_are_computed_per_group(spark):
    rng = random.Random(10)

    def make_markup_text() -> str:
        return generate_text(rng, 80).replace(" ", " | ")

    def make_long_word_text() -> str:
        return generate_text(rng, 80, syllables=9)

    baseline_rows = [
        *((generate_text(rng, 80), "en", "news") for _ in range(60)),
        *((make_markup_text(), "en", None) for _ in range(12)),
        *((make_long_word_text(), "fi", "news") for _ in range(12)),
    ]
    outliers_by_row = {
        (make_markup_text(), "en", "news"): ["symbols"],
        (make_long_word_text(), "en", "news"): ["word_length"],
        (generate_text(rng, 80), "fi", "news"): ["word_length"],
        (generate_text(rng, 80).upper(), "en", "news"): ["capitals"],
        # These groups are too small to have their own thresholds.
        (make_long_word_text(), "fi", "blog"): [],
        (make_long_word_text(), "xx", "blog"): ["word_length"],
    }
    docs = make_df(
        spark,
        TABLES["documents"],
        [(n, *row) for n, row in enumerate([*baseline_rows, *outliers_by_row])],
    )
    verdicts_df = evaluate_quality(docs, min_group_docs=10)
    expected = [*[[]] * len(baseline_rows), *outliers_by_row.values()]
    assert collect_column_by_id(verdicts_df, "outliers") == expected
    assert collect_column_by_id(verdicts_df, "kept") == [
        not outliers for outliers in expected
    ]


def test_base_rule_boundaries_with_many_duplicates(spark):
    words = generate_text(random.Random(11), 400).split()
    half_repeated = [*words[:25], "one", *words[:25], *words[100:149]]
    rows = [
        (1, " ".join(words[:50])),
        (1, " ".join(words[:49])),
        (2, " ".join(half_repeated)),
        (3, " ".join(half_repeated[:-1])),
        (4, None),
        (None, " ".join(words[200:300])),
        *[(5, " ".join(words))] * 200,
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    assert collect_sorted_rows(
        evaluate_quality(docs).filter("base_failed"), "doc_id", "n_words"
    ) == [(1, 49), (3, 99), (4, 0)]
    filtered_df = drop_low_quality(docs, spreads=6)
    assert filtered_df.columns == docs.columns and collect_doc_ids(filtered_df) == [
        1,
        2,
        *[5] * 200,
        None,
    ]
    assert (
        "Exchange hashpartitioning" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count("xxhash64") == 1
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no documents", "no words"])
def test_handles_no_data_for_threshold_estimation(spark, texts):
    assert collect_column_by_id(
        evaluate_quality(make_corpus(spark, texts)), "kept"
    ) == [False] * len(texts)
