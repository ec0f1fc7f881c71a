"""Compact storage for a tokenized corpus. Token ids are replaced by their frequency rank, so most take one byte.

A token file directory contains three Parquet tables:

- `vocabulary`: `rank`, `token_id` and `frequency` of every id in the corpus, most frequent first.
- `streams`: one row per document in ascending `doc_id` order, with its ranks as Stream VByte `control` and `data`
  bytes, its `n_tokens`, the `part` (file) that contains it, and its `offset` in tokens within that part.
- `parts`: the `part_start` of each part in the global token sequence. It is written last, so it also serves as
  the completion marker.

Files are written with Spark's writer, so any storage backend works and failed tasks leave no partial output.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratelake.llm import ragged, stream_vbyte
from ratelake.llm.columns import with_struct_fields
from ratelake.llm.pieces import PieceCache, read_tokenizer
from ratelake.llm.workers import LazyBroadcast, map_chunks, map_texts
from ratelake.workspace import ScratchFolder

_VOCABULARY_SCHEMA = "rank int, token_id int, frequency bigint"
_PACKED_STREAM_SCHEMA = "n_tokens bigint, control binary, data binary"
_STREAMS_TABLE_SCHEMA = (
    f"doc_id bigint, {_PACKED_STREAM_SCHEMA}, part int, offset bigint"
)
_PARTS_SCHEMA = "part int, part_start bigint"

_PIECES_PER_CALL = 256


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0
) -> None:
    """Tokenize each full text, append `end_id`, and write the ids to a new directory in ascending `doc_id` order.

    A null or empty text encodes to just `end_id`. Null `doc_id`s sort first. Rows with a duplicate `doc_id` are all
    written, ordered by a hash of their tokens. Frequency ties are broken by token id. Other columns are ignored.

    Texts are tokenized once into a scratch table, which is then used to count and re-encode the ids. The corpus is
    shuffled only once, in its packed form.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_file)
    spec = json.loads(tokenizer_json)
    vocab_size = (
        max(
            end_id,
            *spec["model"]["vocab"].values(),
            *(token["id"] for token in spec["added_tokens"]),
        )
        + 1
    )
    id_dtype = np.min_scalar_type(vocab_size - 1)
    encoder = LazyBroadcast(
        spark,
        lambda: PieceCache(partial(_encode_pieces, Tokenizer.from_str(tokenizer_json))),
    )

    def tokenize(texts: pa.Array) -> pa.Array:
        ids, offsets = ragged.from_lists(encoder.value(texts))
        terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
        return ragged.to_binaries(
            terminated_ids, id_dtype.itemsize * (offsets + np.arange(len(offsets)))
        )

    with ScratchFolder(spark) as scratch:
        tokens = docs.select(
            F.col("doc_id").cast("bigint"), map_texts(tokenize, "binary").alias("ids")
        )
        tokens = scratch.keep(tokens, compression="zstd")
        _vocabulary(tokens, id_dtype, vocab_size).write.parquet(f"{folder}/vocabulary")
        streams = _partition_and_sort(
            _pack_token_ranks(
                tokens, id_dtype, vocab_size, _read_ids_by_rank(spark, folder)
            )
        )
        streams.write.parquet(f"{folder}/streams", compression="zstd")

    part_sizes = (
        _read_table(spark, folder, "streams", _STREAMS_TABLE_SCHEMA)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start` in the global token sequence, `n_tokens` and original `ids`.

    With `as_bytes`, the ids are returned as little-endian unsigned 32-bit integers instead of an array.
    """
    ids_by_rank = _read_ids_by_rank(spark, folder)

    def decode(streams: pa.StructArray) -> pa.Array:
        n_tokens, control, data = streams.flatten()
        ids = ids_by_rank.take(stream_vbyte.unpack(control, data, n_tokens.to_numpy()))
        offsets = ragged.lengths_to_offsets(n_tokens.to_numpy())
        return (
            ragged.to_binaries(ids, 4 * offsets)
            if as_bytes
            else ragged.to_lists(ids, offsets)
        )

    ids = map_chunks(
        decode,
        "binary" if as_bytes else "array<int>",
        F.struct("n_tokens", "control", "data"),
    )
    streams = _read_table(spark, folder, "streams", _STREAMS_TABLE_SCHEMA).join(
        _read_table(spark, folder, "parts", _PARTS_SCHEMA), "part"
    )
    return streams.select(
        "doc_id", F.expr("part_start + offset AS start"), "n_tokens", ids.alias("ids")
    )


def _encode_pieces(tokenizer: Tokenizer, pieces: list[str]) -> pa.ListArray:
    ids, lengths = [], []
    for start in range(0, len(pieces), _PIECES_PER_CALL):
        batch = pieces[start : start + _PIECES_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        lengths += np.bincount(
            np.array(encoding.word_ids, int), minlength=len(batch)
        ).tolist()
    return ragged.to_lists(np.array(ids, np.int32), ragged.lengths_to_offsets(lengths))


def _vocabulary(tokens: DataFrame, id_dtype: np.dtype, vocab_size: int) -> DataFrame:
    """Rank token ids by frequency. Each task pre-aggregates its counts, so it shuffles at most `vocab_size` rows."""

    def count_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = np.zeros(vocab_size, np.int64)
        for batch in batches:
            np.add.at(frequency, ragged.from_strings(batch["ids"])[0].view(id_dtype), 1)
        seen_ids = np.flatnonzero(frequency).astype(np.int32)
        yield pa.record_batch({"token_id": seen_ids, "frequency": frequency[seen_ids]})

    partial_counts = tokens.select("ids").mapInArrow(
        count_token_ids, "token_id int, frequency bigint"
    )
    totals = partial_counts.groupBy("token_id").agg(
        F.sum("frequency").alias("frequency")
    )
    rank = F.row_number().over(Window.orderBy(F.desc("frequency"), "token_id")) - 1
    return totals.select(rank.alias("rank"), "token_id", "frequency")


def _pack_token_ranks(
    tokens: DataFrame, id_dtype: np.dtype, vocab_size: int, ids_by_rank: np.ndarray
) -> DataFrame:
    ranks = np.zeros(vocab_size, np.uint32)
    ranks[ids_by_rank] = np.arange(len(ids_by_rank))

    def pack_chunk(ids: pa.Array) -> pa.Array:
        id_bytes, offsets = ragged.from_strings(ids)
        offsets //= id_dtype.itemsize
        control, data = stream_vbyte.pack(ranks.take(id_bytes.view(id_dtype)), offsets)
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(offsets)), control, data], ["n_tokens", "control", "data"]
        )

    return with_struct_fields(
        tokens, map_chunks(pack_chunk, _PACKED_STREAM_SCHEMA, F.col("ids"))
    ).drop("ids")


def _partition_and_sort(streams: DataFrame) -> DataFrame:
    """Range-partition and sort the streams. The last sort key lets duplicate rows span multiple partitions."""

    def add_part_and_offset(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in batches:
            offsets = offset + ragged.lengths_to_offsets(batch["n_tokens"].to_numpy())
            offset = offsets[-1]
            partition_ids = pa.array(np.full(len(batch), partition_id, np.int32))
            yield batch.append_column("part", partition_ids).append_column(
                "offset", pa.array(offsets[:-1])
            )

    keyed = streams.selectExpr(
        "*", "xxhash64(control, data) AS content", "spark_partition_id() AS origin"
    )
    return (
        keyed.orderBy("doc_id", "content", "origin")
        .drop("content", "origin")
        .mapInArrow(add_part_and_offset, _STREAMS_TABLE_SCHEMA)
    )


def _read_ids_by_rank(spark: SparkSession, folder: str) -> np.ndarray:
    """Collect the rank-to-id lookup table to the driver. Its size is bounded by the tokenizer's vocabulary."""
    vocabulary = _read_table(spark, folder, "vocabulary", _VOCABULARY_SCHEMA).select(
        "rank", "token_id"
    )
    return np.array([token_id for _, token_id in sorted(vocabulary.collect())], "<i4")


def _read_table(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{table}")
