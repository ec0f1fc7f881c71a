"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve the
input schema, so a stage can be run or rerun independently. The first stage drops null and empty texts, though
every stage accepts them, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm import bpe, decontamination, personal_data, quality, simhash
from ratelake.llm.columns import unique_column_name
from ratelake.llm.pieces import tokenizer_path
from ratelake.llm.queries import WORD_TOKENIZER, read_corpus_table, token_digests
from ratelake.session import ensure_parallelism
from ratelake.workspace import ScratchFolder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return quality.drop_low_quality(ensure_parallelism(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(
        ensure_parallelism(docs), shingle_words=4, radius=4
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the benchmark in the data directory."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with type placeholders. Keeps all rows and updates `n_chars` for changed texts."""
    original_hash_col = unique_column_name(docs, "original")
    redacted = personal_data.redact(
        docs.withColumn(original_hash_col, F.xxhash64("text")),
        personal_data.extract_credential_seeds(docs),
    )
    n_chars = F.expr(f"if(xxhash64(text) = {original_hash_col}, n_chars, length(text))")
    return redacted.withColumn("n_chars", n_chars).drop(original_hash_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count, and digests of the ids and the decoded text."""
    return token_digests(
        bpe.round_trip(ensure_parallelism(docs), tokenizer_path(WORD_TOKENIZER)), "ids"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_redaction", redact_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the data directory.

    Each stage's output is checkpointed as Parquet in shared storage, so executor loss recomputes at most part of
    one stage. A checkpoint is deleted once the next is written; the last is kept until the application exits.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchFolder(spark)
        scratch.remove_at_exit()
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs
