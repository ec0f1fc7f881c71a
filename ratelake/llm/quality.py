"""Quality filters with adaptive thresholds per language and source, implemented entirely in Spark SQL.

Signal distributions vary by language and by source (e.g. a forum vs. a code host), so each document is evaluated
against its own group: a signal is an outlier if it falls far outside the group's interquartile range (IQR). Unlike
a fixed percentile cutoff, this rejects nothing from a group that has no outliers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.functions.sql import literal
from ratelake.llm import quantile_sketch
from ratelake.llm.columns import TEXT, let, unique_column_name, with_struct_fields
from ratelake.operators.skew import skew_join
from ratelake.workspace import ScratchFolder, materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
IQR_MULTIPLIER = 4.0
MIN_GROUP_DOCS = 100

_WHITESPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two document metrics, flagged when too high or, if `two_sided`, also when too low.

    `least_spread` is the minimum IQR. It prevents the thresholds from collapsing when most values are equal,
    e.g. for a signal that is usually 0 or a group that consists mostly of duplicates.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def ratio(self, counts_col: str) -> str:
        """Return SQL for the ratio over a counts struct. Text with no words yields null, which is never an outlier."""
        return f"try_divide({counts_col}.{self.count}, {counts_col}.{self.per})"


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualitySignal("symbols", "n_symbols", "word_chars", 0.01),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.05),
    QualitySignal("non_letters", "n_non_letters", "word_chars", 0.05),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.125),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.1),
)


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metric columns used by the quality rules. Words are split on ASCII whitespace; null text has none.

    Adds `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`), `n_capitals`,
    `n_non_letters` (in words), `n_lines` (non-blank lines), `n_dup_lines` (duplicates of an earlier line) and
    `n_repeat_words` (words in a trigram that occurs more than once). Requires no shuffle and takes O(n log n)
    time for a text of n words.
    """
    return with_struct_fields(docs, _compute_text_counts())


def sketch_signals(
    metrics_df: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `signal`, excluding documents with no words."""
    stack_args = ", ".join(
        f"{literal(signal.name)}, {signal.ratio('counts')}" for signal in signals
    )
    counts_df = metrics_df.select("lang", "source", F.struct("*").alias("counts"))
    unpivoted_df = counts_df.selectExpr(
        "lang", "source", f"stack({len(signals)}, {stack_args}) AS (signal, value)"
    )
    return quantile_sketch.build_sketches(
        unpivoted_df, ["lang", "source", "signal"], "value"
    )


def compute_thresholds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    spreads: float = IQR_MULTIPLIER,
    min_group_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Compute `low` and `high` thresholds per group and `signal`, set `spreads` IQRs beyond the quartiles.

    Groups with fewer than `min_group_docs` documents fall back to the language-level sketch, then to the
    corpus-level sketch. `sketches` may be a union of sketches from multiple batches.
    """
    scopes_expr = """explode(array(
        struct(2 AS detail, lang, source), struct(1 AS detail, lang, NULL AS source),
        struct(0 AS detail, NULL AS lang, NULL AS source))) AS scope"""
    merged_df = quantile_sketch.merge_sketches(
        sketches.selectExpr("*", scopes_expr), ["scope", "signal"]
    )
    quartiles_df = quantile_sketch.estimate_quantiles(
        merged_df, ["scope", "signal"], {"q1": 0.25, "q3": 0.75}
    )
    eligible_df = quartiles_df.filter(f"count >= {min_group_docs} OR scope.detail = 0")
    groups_df = (
        sketches.select("lang", "source", "signal")
        .distinct()
        .selectExpr("*", scopes_expr)
    )
    group_quartiles_df = (
        skew_join(groups_df, eligible_df, ["scope", "signal"], "inner")
        .groupBy("lang", "source", "signal")
        .agg(
            *(
                F.expr(f"max_by({name}, scope.detail) AS {name}")
                for name in ("q1", "q3")
            )
        )
    )

    def lookup_setting(name: str) -> str:
        return f"map({', '.join(f'{literal(signal.name)}, {getattr(signal, name)}' for signal in signals)})[signal]"

    margin = f"{spreads} * greatest(q3 - q1, {lookup_setting('least_spread')})"
    low_expr = f"if({lookup_setting('two_sided')}, q1 - {margin}, 0) AS low"
    return group_quartiles_df.selectExpr(
        "lang", "source", "signal", low_expr, f"q3 + {margin} AS high"
    )


def evaluate_quality(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    spreads: float = IQR_MULTIPLIER,
    min_group_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `source`, metrics from `with_quality_metrics`, and quality result.

    `base_failed` is true if the text has fewer than 50 words (including null or empty text) or more than half of
    its words are repeated. `outliers` lists the signals outside the group's inclusive bounds from
    `compute_thresholds`. `kept` is true if both checks pass. A null language or source forms its own group,
    duplicate rows count separately, and other columns are ignored. The text is read once and never shuffled.
    """
    metrics_df = materialize(
        with_quality_metrics(docs.select("doc_id", "lang", "source", "text")).drop(
            "text"
        )
    )
    bounds_df = _compute_group_bounds(metrics_df, signals, spreads, min_group_docs)
    evaluated_df, result_col = _with_quality_result(
        metrics_df, F.struct("*"), bounds_df, signals
    )
    return evaluated_df.select("*", f"{result_col}.*").drop(result_col)


def drop_low_quality(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    spreads: float = IQR_MULTIPLIER,
    min_group_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving the input schema.

    Metrics are computed twice: once to build the sketches and once to apply the thresholds. The join then needs one
    row per group instead of one per document, which avoids shuffling the text if Spark can broadcast those rows.
    """
    bounds_df = _compute_group_bounds(
        with_quality_metrics(docs.select("lang", "source", "text")),
        signals,
        spreads,
        min_group_docs,
    )
    evaluated_df, result_col = _with_quality_result(
        docs, _compute_text_counts(), bounds_df, signals
    )
    return evaluated_df.filter(f"{result_col}.kept").drop(result_col)


def _compute_group_bounds(
    metrics_df: DataFrame,
    signals: Sequence[QualitySignal],
    spreads: float,
    min_group_docs: int,
) -> DataFrame:
    with ScratchFolder(metrics_df.sparkSession) as scratch:
        bounds_df = compute_thresholds(
            scratch.keep(sketch_signals(metrics_df, signals)),
            signals,
            spreads,
            min_group_docs,
        )
        bounds_by_signal = F.expr(
            "map_from_entries(collect_list(struct(signal, struct(low, high)))) AS bounds"
        )
        return materialize(
            bounds_df.groupBy(F.struct("lang", "source").alias("group")).agg(
                bounds_by_signal
            )
        )


def _with_quality_result(
    df: DataFrame,
    counts_expr: Column,
    bounds_df: DataFrame,
    signals: Sequence[QualitySignal],
) -> tuple[DataFrame, str]:
    """Add a struct column of `base_failed`, `outliers` and `kept`. Return the DataFrame and the column's name."""
    group_col, bounds_col, counts_col, result_col = (
        unique_column_name(df, name)
        for name in ("group", "bounds", "counts", "verdict")
    )

    def flag_outlier(signal: QualitySignal) -> str:
        bounds = f"{bounds_col}[{literal(signal.name)}]"
        return f"if({signal.ratio(counts_col)} NOT BETWEEN {bounds}.low AND {bounds}.high, {literal(signal.name)}, NULL)"

    too_repetitive = f"100 * {counts_col}.n_repeat_words > {MAX_REPEAT_PERCENT} * {counts_col}.n_words"
    checks = {
        "failed": f"{counts_col}.n_words < {MIN_WORDS} OR {too_repetitive}",
        "beyond": f"array_compact(array({', '.join(map(flag_outlier, signals))}))",
    }
    result_expr = "named_struct('base_failed', failed, 'outliers', beyond, 'kept', NOT failed AND size(beyond) = 0)"
    evaluated_df = (
        df.withColumn(group_col, F.struct("lang", "source"))
        .join(bounds_df.toDF(group_col, bounds_col), group_col, "left")
        .withColumn(counts_col, F.explode(F.array(counts_expr)))
        .withColumn(result_col, F.expr(let(checks, result_expr)))
    )
    return evaluated_df.drop(group_col, bounds_col, counts_col), result_col


def _compute_text_counts() -> Column:
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": _char_count_expr("[#*$%&|<>]", "marks"),
        "n_capitals": _char_count_expr(r"\p{Lu}", "marks"),
        "n_non_letters": _char_count_expr(r"[^\p{L}\p{M}]", "marks"),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_words_expr("words"),
    }
    bindings = {
        "words": f"array_remove(split({TEXT}, r'[{_WHITESPACE}]+'), '')",
        "lines": rf"filter(split({TEXT}, '\n'), line -> line RLIKE r'[^{_WHITESPACE}]')",
        # Strip lowercase ASCII letters and whitespace: they make up most of the text and match no counted class.
        "marks": f"regexp_replace({TEXT}, r'[a-z{_WHITESPACE}]+', '')",
    }
    fields = ", ".join(
        f"'{name}', bigint({expr})" for name, expr in count_exprs.items()
    )
    return F.expr(let(bindings, f"named_struct({fields})"))


def _char_count_expr(char_class: str, text: str) -> str:
    return f"length({text}) - length(regexp_replace({text}, r'{char_class}+', ''))"


def _repeated_words_expr(words: str) -> str:
    """Return SQL that counts the words covered by a repeated trigram.

    Sorting makes duplicates adjacent. A cheap first pass sorts bigints with the hash in the high bits and the
    position in the low bits. A second pass sorts only the candidates by their text to rule out hash collisions.
    """

    def find_duplicates(sorted_entries: str, key_template: str) -> str:
        key, prev_key, next_key = map(
            key_template.format,
            ("entry", f"get({sorted_entries}, i - 1)", f"get({sorted_entries}, i + 1)"),
        )
        return f"filter({sorted_entries}, (entry, i) -> {key} = {prev_key} OR {key} = {next_key})"

    trigram = f"{words}[at], {words}[at + 1], {words}[at + 2]"
    bindings = {
        "hashed": f"sort_array(transform(sequence(0, size({words}) - 3), at -> shiftleft(xxhash64({trigram}), 32) + at))",
        "suspects": f"transform({find_duplicates('hashed', 'shiftright({}, 32)')}, entry -> int(entry & {2**32 - 1}))",
        "spelled": f"sort_array(transform(suspects, at -> named_struct('run', concat_ws(' ', {trigram}), 'at', at)))",
    }
    positions = f"transform({find_duplicates('spelled', '{}.run')}, entry -> array(entry.at, entry.at + 1, entry.at + 2))"
    return f"if(size({words}) < 3, 0, {let(bindings, f'size(array_distinct(flatten({positions})))')})"
