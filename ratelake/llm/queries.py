"""Predefined reports for the corpus operators. Each takes a SparkSession and a data directory and scans a full table.

Large outputs, such as spans and token ids, are summarized as counts and digests to make runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.sql import literal
from ratelake.llm import (
    bpe,
    decontamination,
    personal_data,
    quality,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from ratelake.llm.columns import TEXT
from ratelake.llm.pieces import tokenizer_path
from ratelake.llm.token_counts import count_tokens
from ratelake.llm.token_files import read_token_files, write_token_files
from ratelake.session import ensure_parallelism
from ratelake.sources.tables import table_path
from ratelake.workspace import ScratchFolder

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Built-in URL filter rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `TABLES` using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII match counts by kind, a digest of those matches, and all `spans` as `kind:start:end`.

    Credentials assigned in the texts are also used as seeds. Their spans are listed last, with kind `secret`.
    """
    docs = _read_documents(spark, data_dir)
    kinds = [detector.kind for detector in personal_data.DETECTORS]

    def format_spans(spans: str) -> str:
        kind_order = f"array_position(array({', '.join(map(literal, kinds))}, 'secret'), span.kind)"
        entry = f"struct({kind_order}, span.start, concat_ws(':', span.kind, span.start, span.end) AS label)"
        return f"array_join(sort_array(transform({spans}, span -> {entry})).label, ',')"

    return personal_data.find_personal_data(
        docs, personal_data.extract_credential_seeds(docs)
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans('base_spans')}, 256) AS base_sha256",
        f"{format_spans('concat(base_spans, learned_spans)')} AS spans",
        "bigint(size(learned_spans)) AS n_learned",
    )


def mixture_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40, seed: int = 0
) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by row count; `size` includes 16 bytes of overhead."""
    records_df = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "source",
        f"octet_length({TEXT}) + 16L AS size",
        f"crc32({TEXT}) AS text_crc32",
    )
    return sharding.assign_shards(records_df, n_shards, seed).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page. Pages that match no rule are allowed."""
    values_sql = ", ".join(f"({', '.join(map(literal, rule))})" for rule in URL_RULES)
    rules_df = spark.sql(f"VALUES {values_sql} AS rules(verdict, host, path)")
    evaluated_df = url_filter.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), rules_df
    )
    return evaluated_df.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for the 20% of ids marked `held_out` are excluded from training."""
    is_held_out = F.expr("(crc32(string(doc_id)) % 5 = 0) IS TRUE")
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    model = toxicity.train(
        read_corpus_table(spark, data_dir, "documents"), train_labels_df
    )
    scored_df = toxicity.score(_read_documents(spark, data_dir), model)
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, length and checksum.

    If `output_dir` is not set, the files are temporary and are deleted when the application exits.
    """
    if output_dir is None:
        scratch = ScratchFolder(spark)
        scratch.remove_at_exit()
        output_dir = scratch.path
    write_token_files(
        _read_documents(spark, data_dir),
        output_dir,
        tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and contamination flag."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark_df
    ).select(
        "doc_id",
        "n_words",
        F.expr("bigint(size(hit_words)) AS n_hit"),
        F.expr("bigint(size(item_ids)) AS n_items"),
        _digest("item_ids", ",").alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it passes, and the signals that are outliers in its group."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = quality.evaluate_quality(_read_documents(spark, data_dir))
    return evaluated_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return token_digests(
        bpe.round_trip(
            _read_documents(spark, data_dir),
            tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        )
    )


def token_digests(encoded_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Summarize the output of `bpe.round_trip` as token counts and digests, followed by `extra_cols`."""
    return encoded_df.select(
        "doc_id",
        F.expr("bigint(size(ids)) AS n_tokens"),
        _digest("ids", " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def token_budgets(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds `limit` tokens, and how many characters fit."""
    token_counts_df = count_tokens(
        _read_documents(spark, data_dir),
        tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        [limit],
    )
    return token_counts_df.selectExpr(
        "doc_id",
        f"bigint(octet_length({TEXT})) AS n_bytes",
        "n_tokens",
        f"n_tokens > {limit} AS over_limit",
        "fitting_chars[0] AS fitting_chars",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))


def _digest(array_col: str, separator: str) -> Column:
    return F.sha2(F.array_join(F.col(array_col).cast("array<string>"), separator), 256)
