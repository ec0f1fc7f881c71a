"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.llm import ragged
from ratelake.llm.columns import document_key, unique_column_name
from ratelake.llm.components import connected_components
from ratelake.llm.hamming_tiles import find_hamming_edges
from ratelake.llm.workers import map_texts
from ratelake.operators.skew import skew_join
from ratelake.workspace import ScratchFolder, materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

_SEED = 42
_WHITE_SPACE = b" \t\n\v\f\r"
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full `text` as a bigint.

    Words are split on ASCII whitespace and ASCII-lowercased. Each shingle of `shingle_words` words (or the whole
    text, if shorter) is joined with spaces and hashed with XXH64. A bit is set if it is set in more than half of
    the hashes, so ties yield 0. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(partial(_compute_fingerprints, shingle_words), "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    A group is a connected component of documents linked by a Hamming distance of at most `radius`. Texts with no
    words are linked like any others. `component_id` is null if all ids in the group are null. Other columns are
    ignored.

    The text is read once and never shuffled. Fingerprints are deduplicated before they are compared.
    """
    return _assign_duplicate_groups(docs, shingle_words, radius).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each group, breaking ties by hash. Preserves the input schema."""
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    canonical_keys_df = (
        _assign_duplicate_groups(docs, shingle_words, radius)
        .filter("key = keeper")
        .select(F.col("key").alias(key_col))
    )
    non_text_values = F.struct("*").dropFields("text").cast("string")
    # Spark drops duplicate rows before the shuffle, and the join reuses that shuffle.
    ranked_df = docs.withColumns(
        {key_col: document_key("text"), rank_col: F.xxhash64(non_text_values)}
    )
    ranked_df = ranked_df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return (
        ranked_df.filter(F.col(rank_col) == 1)
        .join(canonical_keys_df.distinct(), key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's `doc_id`, `key` and `fingerprint`, plus its group's canonical id and key (`keeper`)."""
    if radius < 0:
        raise ValueError("the radius can't be negative")
    fingerprints_df = docs.select(
        "doc_id",
        document_key("text").alias("key"),
        fingerprint(shingle_words).alias("fingerprint"),
    )
    fingerprints_df = materialize(fingerprints_df)
    with ScratchFolder(docs.sparkSession) as scratch:
        first_row = F.expr(
            "min(struct(doc_id IS NULL AS lacks_id, doc_id, key)) AS first_row"
        )
        distinct_df = scratch.keep(
            fingerprints_df.groupBy("fingerprint").agg(first_row)
        )
        components_df = connected_components(
            find_hamming_edges(distinct_df, radius, scratch), scratch
        )
        members_df = distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        members_df = members_df.withColumn("root", F.coalesce("root", "fingerprint"))
        canonical_df = members_df.groupBy("root").agg(
            F.expr("min(first_row) AS leader")
        )
        groups_df = skew_join(members_df.drop("first_row"), canonical_df, ["root"])
        groups_df = materialize(
            groups_df.selectExpr(
                "fingerprint", "leader.doc_id AS component_id", "leader.key AS keeper"
            )
        )
    return skew_join(fingerprints_df, groups_df, ["fingerprint"])


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    hashes, offsets = _hash_shingles(texts, shingle_words)
    bin_offsets = 256 * ragged.offsets_to_segment_ids(offsets)
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    fingerprint_bytes = np.empty((len(texts), 8), np.uint8)
    for byte_index in range(8):
        histogram = np.bincount(
            bin_offsets + hash_bytes[:, byte_index], minlength=256 * len(texts)
        ).reshape(-1, 256)
        fingerprint_bytes[:, byte_index] = np.packbits(
            2 * (histogram @ _BITS_OF_BYTE) > np.diff(offsets)[:, None]
        )
    return pa.array(fingerprint_bytes.view(np.int64).ravel())


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text offsets. Words are joined into one buffer so each shingle is a slice."""
    words, offsets = ragged.split_words(texts, _WHITE_SPACE)
    joined_words = pc.binary_join(
        ragged.to_lists(words, np.array([0, len(words)])), pa.scalar(b" ")
    )[0].as_py()
    word_starts = ragged.lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    n_words = np.diff(offsets)
    shingle_sizes = np.clip(n_words, 1, shingle_words)
    n_shingles = n_words - shingle_sizes + 1
    first_word_indices = ragged.concat_ranges(offsets[:-1], n_shingles)
    starts = word_starts[first_word_indices]
    stops = word_starts[first_word_indices + np.repeat(shingle_sizes, n_shingles)] - 1
    shingles = map(
        joined_words.__getitem__, map(slice, memoryview(starts), memoryview(stops))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)),
        np.uint64,
        len(first_word_indices),
    )
    return hashes, ragged.lengths_to_offsets(n_shingles)
